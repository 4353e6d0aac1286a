"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Two texts are linked if they share an LSH band and their weighted Jaccard similarity meets the threshold. Clusters are
the connected components of those links, and are computed without materializing all pairs of any bucket:

1. Texts with identical shingles are deduplicated into one *member*.
2. Each member of a bucket is compared with one hub. This resolves large groups of near duplicates in linear time.
3. In buckets that still span several clusters, members are pruned if their overlap with all other clusters combined
   is too small to meet the threshold. This resolves documents that only share a passage, also in linear time.
4. Remaining members outside a bucket's largest cluster are compared with the whole bucket, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.dart_minhash import compute_signatures, count_shingles
from timegrid.llm.filtering import split_by_bloom_filter
from timegrid.llm.hashing import expand_runs, hash_columns, to_list_array, run_offsets
from timegrid.llm.tables import pack_row, row_key, unpack_row
from timegrid.llm.tiles import TileSides, map_tiles, assign_tiles
from timegrid.llm.words import text_slices
from timegrid.operators.components import connected_components, spanning_forest
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

# Each text counts as at least this many shingles, which also bounds the number of texts per tile.
_MIN_LOAD = 512
_MAX_MATRIX_CELLS = 1 << 22


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates.

    Texts are split on whitespace with A-Z lowercased, and shingles are weighted by frequency. Pairs below the threshold
    are never linked. With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no band.

    A text shorter than one shingle matches only texts with the same words; null, empty and blank texts match each
    other. Long texts are not truncated. Null ids sort last, and ``row_key`` breaks ties between equal ids. Duplicate
    input rows produce duplicate output rows, and other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        threshold: Minimum weighted Jaccard similarity for two texts to be linked.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands, i.e. buckets per text.
        band_size: Number of signature values hashed into each bucket key.
        block_shingles: Approximate number of shingles on each side of a tile. Does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``row_key``, ``class_id``, ``class_size`` and ``kept``, which is true
        for the first document of each cluster.
    """
    rows = docs.select("doc_id", row_key(), "text")
    with scratch_tables(docs.sparkSession) as stage:
        sketch_fn = partial(
            _compute_lsh_buckets,
            shingle_words=shingle_words,
            bands=bands,
            band_size=band_size,
        )
        sketches = stage(
            rows.mapInArrow(
                sketch_fn,
                "doc_id bigint, row_key bigint, member bigint, buckets array<bigint>",
            )
        )
        candidates = _find_candidate_buckets(sketches, stage)
        shingle_fn = partial(_list_shingles, shingle_words=shingle_words)
        texts = _fetch_candidate_texts(candidates, rows, stage)
        shingles = stage(
            texts.mapInArrow(shingle_fn, "member bigint, shingles array<bigint>")
        )

        hub_components = connected_components(
            _link_to_hubs(candidates, shingles, threshold)
        )
        cross_links = _link_across_clusters(
            _with_cluster_id(candidates, hub_components),
            shingles,
            threshold,
            block_shingles,
            stage,
        )
        clustered_df = stage(
            _with_cluster_id(
                sketches.drop("buckets"),
                connected_components(hub_components.union(cross_links)),
            )
        )
        representatives = clustered_df.groupBy("class").agg(
            F.expr("min((doc_id IS NULL AS nameless, doc_id, row_key)) AS first"),
            F.expr("count(*) AS class_size"),
        )
        result_df = clustered_df.join(stage(representatives), "class").selectExpr(
            "doc_id",
            "row_key",
            "first.doc_id AS class_id",
            "class_size",
            "row_key = first.row_key AS kept",
        )
        return staged(result_df, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return one row, with all input columns, for each cluster found by ``cluster_near_duplicates``."""
    duplicates = cluster_near_duplicates(docs, **options).filter("class_size > 1")
    possible_duplicates, unique_df = split_by_bloom_filter(
        pack_row(docs, row_key=row_key()), duplicates
    )
    keys_to_drop = duplicates.filter("NOT kept").select("row_key").distinct()
    return unpack_row(
        unique_df.unionByName(
            possible_duplicates.dropDuplicates(["row_key"]).join(
                keys_to_drop, "row_key", "anti"
            )
        )
    )


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles = count_shingles(batch["text"], shingle_words)
        signatures = compute_signatures(shingles, bands * band_size).view(np.uint64)
        buckets = hash_columns(
            [*np.hsplit(signatures, band_size), np.arange(bands)]
        ).view(np.int64)
        columns = [
            batch["doc_id"],
            batch["row_key"],
            shingles.fingerprints(),
            to_list_array(buckets),
        ]
        yield pa.record_batch(columns, ["doc_id", "row_key", "member", "buckets"])


def _list_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles = count_shingles(batch["text"], shingle_words)
        shingle_lists = to_list_array(
            shingles.occurrences(), shingles.sum_per_text(shingles.weights)
        )
        yield pa.record_batch(
            {"member": shingles.fingerprints(), "shingles": shingle_lists}
        )


def _find_candidate_buckets(sketches: DataFrame, stage: StagingArea) -> DataFrame:
    """Return the members of buckets with at least two members, deduplicating buckets with identical membership."""
    members = (
        sketches.groupBy("member")
        .agg(F.min("row_key").alias("row_key"), F.any_value("buckets").alias("buckets"))
        .select("member", "row_key", F.explode("buckets").alias("band"))
    )
    hubs = members.groupBy("band").agg(
        F.expr("min(member) AS hub"), F.expr("bit_xor(member) AS bucket")
    )
    # Drop singleton buckets, the only ones where the XOR of the members equals the smallest member.
    return stage(
        members.join(stage(hubs.filter("bucket <> hub")), "band")
        .drop("band")
        .distinct()
    )


def _fetch_candidate_texts(
    candidates: DataFrame, rows: DataFrame, stage: StagingArea
) -> DataFrame:
    """Fetch each candidate's text once. A Bloom filter drops most other texts before the join's shuffle."""
    candidate_keys = stage(candidates.select("row_key").distinct())
    prefiltered_df, _ = split_by_bloom_filter(
        rows.select("row_key", "text"), candidate_keys
    )
    return prefiltered_df.dropDuplicates(["row_key"]).join(
        candidate_keys, "row_key", "semi"
    )


def _link_to_hubs(
    candidates: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.filter("member <> hub").select("member", "hub").distinct()
    joined_df = pairs.join(shingles, "member").join(
        shingles.toDF("hub", "hub_shingles"), "hub"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    return joined_df.filter(
        _meets_jaccard_threshold(
            overlap, F.size("shingles") + F.size("hub_shingles"), threshold
        )
    ).select("member", "hub")


def _meets_jaccard_threshold(overlap, total_size, threshold: float):
    """Check ``overlap / (total_size - overlap) >= threshold`` for columns or arrays, tolerating rounding error."""
    return overlap >= total_size * (threshold / (1 + threshold) * (1 - 1e-14))


def _with_cluster_id(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled_df = members.join(components.toDF("member", "class"), "member", "left")
    return labelled_df.withColumn("class", F.coalesce("class", "member"))


def _link_across_clusters(
    members: DataFrame,
    shingles: DataFrame,
    threshold: float,
    block_shingles: int,
    stage: StagingArea,
) -> DataFrame:
    """Find links between clusters that share a bucket."""
    members = stage(members.select("bucket", "member", "class"))
    counts_by_bucket = members.groupBy("bucket", "class").count().groupBy("bucket")
    bucket_stats = counts_by_bucket.agg(
        F.expr("max((count, class)).class AS largest"),
        F.expr("count(*) > 1 AS is_mixed"),
    )
    unresolved_df = stage(
        members.join(stage(bucket_stats.filter("is_mixed")), "bucket")
    )
    member_shingles = stage(
        shingles.join(unresolved_df.select("member", "class").distinct(), "member")
    )

    occurrences = member_shingles.selectExpr(
        "member", "class", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(F.expr("min(class) <> max(class) AS crosses"))
        .filter("crosses")
    )
    shared_counts = (
        occurrences.drop("class")
        .join(stage(shared_shingles), "shingle", "semi")
        .groupBy("member", "size")
        .count()
    )
    eligible_df = shared_counts.filter(F.col("count") / F.col("size") >= threshold)

    candidates = unresolved_df.join(eligible_df, "member").selectExpr(
        "bucket",
        "member",
        "class <> largest AS is_core",
        f"greatest(size, {_MIN_LOAD}) AS load",
    )
    tiled_df = assign_tiles(stage(candidates), block_shingles, stage).join(
        member_shingles, "member"
    )
    return map_tiles(
        tiled_df,
        partial(_compare_tiles, threshold=threshold),
        "node bigint, component bigint",
    )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: TileSides, threshold: float
) -> pa.RecordBatch:
    cluster_ids = batch["class"].to_numpy()
    shingles = batch["shingles"].flatten().to_numpy()
    sizes = batch["shingles"].value_lengths().to_numpy()
    starts = run_offsets(sizes)
    links = [np.empty((2, 0), np.int64)]

    def gather_shingles(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_indices, positions = expand_runs(sizes[rows])
        return text_indices, shingles[starts[rows][text_indices] + positions]

    for left, right in tiles:
        overlap = _count_common_shingles(
            *gather_shingles(left), *gather_shingles(right)
        )
        left_matches, right_matches = np.nonzero(
            _meets_jaccard_threshold(
                overlap, sizes[left, None] + sizes[right], threshold
            )
        )
        links.append(
            np.stack(
                spanning_forest(
                    cluster_ids[left[left_matches]], cluster_ids[right[right_matches]]
                )
            )
        )
    return pa.record_batch(
        list(spanning_forest(*np.hstack(links))), ["node", "component"]
    )


def _count_common_shingles(
    left_text_indices: np.ndarray,
    left_shingles: np.ndarray,
    right_text_indices: np.ndarray,
    right_shingles: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right texts by multiplying binary incidence matrices."""

    def build_incidence(
        text_indices: np.ndarray, values: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        positions = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        is_present = columns[positions] == values
        matrix = np.zeros((text_indices[-1] + 1, len(columns)), np.float32)
        matrix[text_indices[is_present], positions[is_present]] = 1
        return matrix

    overlap = np.zeros((left_text_indices[-1] + 1, right_text_indices[-1] + 1))
    shared_shingles = np.intersect1d(left_shingles, right_shingles)
    chunk_size = _MAX_MATRIX_CELLS // max(overlap.shape)
    for start in range(0, len(shared_shingles), chunk_size):
        columns = shared_shingles[start : start + chunk_size]
        overlap += (
            build_incidence(left_text_indices, left_shingles, columns)
            @ build_incidence(right_text_indices, right_shingles, columns).T
        )
    return overlap
