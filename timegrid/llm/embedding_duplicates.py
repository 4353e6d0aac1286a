"""Detect near-duplicate embeddings using cross-polytope LSH candidates verified by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.cross_polytope import CrossPolytopeLSH, max_hamming_distance
from timegrid.llm.hashing import to_list_array, run_offsets
from timegrid.llm.tiles import (
    TileSides,
    map_tiles,
    assign_tiles,
    assign_tiles_by_sampling,
)
from timegrid.operators.components import (
    connected_components,
    local_connected_components,
    spanning_forest,
)
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

# ``array_contains`` returns null if there is no match and an element is null, so vectors with nulls are rejected too.
_IS_FINITE_NONZERO = """NOT array_contains(embedding, float('nan'))
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) <> 0 OR array_min(embedding) <> 0)"""
_SKETCH_COLUMNS = ("sketch_high", "sketch_low")


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    lsh: CrossPolytopeLSH | None = None,
    block_vectors: int = 512,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold`` and group them into connected components.

    Identical vectors are hashed once. Two distinct vectors are candidates if one probes the other's primary bucket in
    any table, and are linked if their double-precision cosine similarity meets the threshold. Only the sketch is
    shuffled to every probed bucket; the full vector is sent only to buckets that contain a similar sketch. A pair is
    counted only in the first bucket where it collides, which a task can determine from the two vectors' codes, so pairs
    are never shuffled. For pairs at a similarity of exactly 0.9, the default LSH parameters give over 99% recall with
    64 dimensions and over 95% with 1,536. Recall is higher for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked; neither are vectors
    of different dimensions. Each row counts as a separate vector, so duplicate rows link to each other. A null id is
    used as a component id only if the component has no other id. Other columns are ignored.

    Args:
        vectors: Rows with ``vec_id`` and a numeric array column ``embedding``.
        threshold: Minimum cosine similarity for a link.
        lsh: The LSH family. By default, the number of tables is based on the largest vector dimension.
        block_vectors: Approximate number of vectors on each side of a tile. Does not affect the result.

    Returns:
        One row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.
    """
    keyed = vectors.selectExpr(
        "vec_id",
        "embedding",
        f"if({_IS_FINITE_NONZERO}, xxhash64(embedding), NULL) AS member",
    )
    lsh = lsh or CrossPolytopeLSH.for_length(
        vectors.selectExpr("nvl(max(size(embedding)), 1)").first()[0]
    )
    with scratch_tables(vectors.sparkSession) as keep:
        encoded = keep(_with_lsh_codes(keyed, lsh))
        probes = keep(
            _find_candidate_buckets(
                encoded,
                lsh.tables,
                max_hamming_distance(threshold),
                block_vectors,
                keep,
            )
        )
        members = keep(_deduplicate_buckets(probes)).withColumn("load", F.lit(1))
        tiled = assign_tiles(members, block_vectors, keep).join(
            encoded.drop("least_id", *_SKETCH_COLUMNS), "member"
        )
        verify = partial(_verify_tiles, threshold=threshold, tables=lsh.tables)
        links = keep(
            map_tiles(tiled, verify, "member bigint, linked bigint, near bigint")
        )

        components = connected_components(links.select("member", "linked")).toDF(
            "member", "component"
        )
        summary = keep(
            encoded.join(
                links.groupBy("member").agg(F.sum("near").alias("near")),
                "member",
                "left",
            )
            .join(components, "member", "left")
            .selectExpr(
                "member",
                "least_id",
                "copies - 1 + nvl(near, 0) AS n_links",
                "nvl(component, member) AS component",
            )
        )
        component_ids = keep(
            summary.groupBy("component").agg(F.min("least_id").alias("component_id"))
        )
        result = keyed.join(
            summary.join(component_ids, "component"), "member", "left"
        ).selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        return staged(
            result.withColumn("kept", F.expr("vec_id <=> component_id")),
            "similar-vectors",
        )


def _rescale_vectors(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat values, offsets and lengths. Scaling by powers of two avoids overflow and preserves cosines."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    starts = run_offsets(lengths)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))[1]
    return np.ldexp(values, -np.repeat(exponents, lengths), out=values), starts, lengths


def _with_lsh_codes(df: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Deduplicate vectors and add their sketches and LSH codes, ordered by table. Duplicate probes get code 0."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                matrix = _rescale_vectors(group["embedding"])[0].reshape(-1, length)
                codes = lsh.codes(matrix) | 1
                codes[
                    np.tril(codes[..., None] == codes[..., None, :], -1).any(axis=-1)
                ] = 0
                lsh_columns = [
                    to_list_array(codes.reshape(len(group), -1)),
                    *lsh.sketches(matrix).view(np.int64).T,
                ]
                yield pa.record_batch(
                    [*group.columns, *lsh_columns],
                    [*group.column_names, "codes", *_SKETCH_COLUMNS],
                )

    distinct = (
        df.filter("member IS NOT NULL")
        .groupBy("member", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    )
    lsh_fields = ["codes array<int>", *(f"{name} bigint" for name in _SKETCH_COLUMNS)]
    return distinct.mapInArrow(
        encode, ", ".join([distinct.schema.toDDL(), *lsh_fields])
    )


def _find_candidate_buckets(
    encoded: DataFrame, tables: int, radius: int, block_vectors: int, keep: StagingArea
) -> DataFrame:
    """Return the buckets in which each member collides with another within a sketch Hamming distance of ``radius``."""
    is_core_expr = "place % probes = 0 AS is_core"
    with_sizes = encoded.selectExpr(
        "*", "size(embedding) AS length", f"size(codes) div {tables} AS probes"
    )
    probes = (
        with_sizes.selectExpr(
            "member",
            "length",
            "probes",
            *_SKETCH_COLUMNS,
            "posexplode(codes) AS (place, code)",
        )
        .filter("code <> 0")
        .selectExpr(
            "xxhash64(place div probes, code, length) AS bucket",
            "member",
            is_core_expr,
            "place",
            *_SKETCH_COLUMNS,
        )
    )
    tiled = assign_tiles_by_sampling(probes, block_vectors, keep).drop(
        "bucket", "is_core"
    )
    candidates = map_tiles(
        tiled, partial(_prefilter_tiles, radius=radius), "member bigint, place int"
    )
    return (
        with_sizes.join(
            keep(
                candidates.groupBy("member").agg(F.collect_set("place").alias("places"))
            ),
            "member",
        )
        .withColumn("place", F.explode("places"))
        .withColumn("code", F.expr("codes[place]"))
        .selectExpr(
            "(int(place div probes) AS table, code, length) AS bucket",
            "member",
            is_core_expr,
        )
    )


def _prefilter_tiles(
    batch: pa.RecordBatch, tiles: TileSides, radius: int
) -> pa.RecordBatch:
    high, low = (batch[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS)
    is_candidate = np.zeros(len(batch), bool)
    for left, right in tiles:
        left_col = left[:, None]
        hamming = np.bitwise_count(high[left_col] ^ high[right]) + np.bitwise_count(
            low[left_col] ^ low[right]
        )
        in_radius = (hamming <= radius) & (left_col != right)
        if in_radius.any():
            is_candidate[left[in_radius.any(axis=1)]] = is_candidate[
                right[in_radius.any(axis=0)]
            ] = True
    return batch.select(["member", "place"]).filter(is_candidate)


def _deduplicate_buckets(probes: DataFrame) -> DataFrame:
    """Keep the first of any buckets with identical primary and probing members; no pair first collides in the rest."""
    fingerprints = probes.groupBy("bucket").agg(
        F.expr("bit_xor(xxhash64(member, is_core)) AS company")
    )
    return probes.join(
        fingerprints.groupBy("company").agg(F.min("bucket").alias("bucket")),
        "bucket",
        "semi",
    )


def _verify_tiles(
    batch: pa.RecordBatch, tiles: TileSides, threshold: float, tables: int
) -> pa.RecordBatch:
    """Return each linked member's count of similar rows (``near``) and one member of its component (``linked``)."""
    values, starts, lengths = _rescale_vectors(batch["embedding"])
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    members = batch["member"].to_numpy()
    copies = batch["copies"].to_numpy()
    is_primary = batch["is_core"].to_numpy(zero_copy_only=False)
    table_ids = batch["bucket"].field("table").to_numpy()
    codes = batch["codes"].flatten().to_numpy().reshape(len(batch), tables, -1)
    link_counts = np.zeros(len(batch), np.int64)
    labels = members.copy()

    for left, right in tiles:
        axes = np.arange(lengths[left[0]])
        dot_products = (
            values[starts[left, None] + axes] @ values[starts[right, None] + axes].T
        )
        is_similar = dot_products / (norms[left, None] * norms[right]) >= threshold
        left_idx, right_idx = np.nonzero(
            is_similar & (~is_primary[right] | (members[left, None] < members[right]))
        )
        targets, queries = _filter_first_collisions(
            left[left_idx], right[right_idx], codes, table_ids[left[0]]
        )
        if len(targets):
            np.add.at(link_counts, targets, copies[queries])
            np.add.at(link_counts, queries, copies[targets])
            start = min(left[0], right[0])
            end = max(left[-1], right[-1]) + 1
            labels[start:end] = members[
                start
                + local_connected_components(
                    end - start, targets - start, queries - start
                )
            ]

    linked_members, inverse = np.unique(members[link_counts > 0], return_inverse=True)
    totals = np.zeros_like(linked_members)
    parent_ids = linked_members.copy()
    np.add.at(totals, inverse, link_counts[link_counts > 0])
    children, parents = spanning_forest(
        members[link_counts > 0], labels[link_counts > 0]
    )
    parent_ids[np.searchsorted(linked_members, children)] = parents
    return pa.record_batch(
        {"member": linked_members, "linked": parent_ids, "near": totals}
    )


def _filter_first_collisions(
    targets: np.ndarray, queries: np.ndarray, codes: np.ndarray, table: int
) -> tuple[np.ndarray, ...]:
    """Keep pairs whose first collision, ordered by table and then code, is the target's primary bucket in ``table``."""

    def probes_primary_bucket(
        src: np.ndarray, dst: np.ndarray, table_idx: int
    ) -> np.ndarray:
        return (codes[src, table_idx] == codes[dst, table_idx, :1]).any(axis=1)

    for i in range(table + 1):
        if not len(targets):
            break
        if i < table:
            seen = probes_primary_bucket(targets, queries, i) | probes_primary_bucket(
                queries, targets, i
            )
        else:
            seen = probes_primary_bucket(targets, queries, i) & (
                codes[queries, i, 0] < codes[targets, i, 0]
            )
        targets, queries = targets[~seen], queries[~seen]
    return targets, queries
