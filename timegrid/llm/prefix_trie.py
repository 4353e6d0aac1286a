"""Build a prefix trie of conversations to find shared prefixes and the training cost saved by deduplicating them.

Every prefix has a 128-bit fingerprint, so a trie of any depth is built with aggregations instead of tree traversal:

1. Deduplicate identical conversations into one *sequence*, with their count as its weight and their ids as its end
   list. After this step, a conversation that makes up a third of the table costs no more than any other.
2. Anti-join away the sequences that are proper prefixes of others. The remaining sequences end at leaves.
3. Aggregate the weighted prefixes of the sequences into nodes.
4. Assign each node to the sequence with its lowest member id. A subtree total is then the sum, over the sequences that
   pass through the subtree's root, of the nodes assigned to each sequence at that depth or deeper.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.hot_keys import adaptive_salted_join
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

_FINGERPRINT_FIELDS = ("high", "low")
_ROOT_FINGERPRINT = "named_struct('high', 0L, 'low', 0L)"
# Each part of an end list covers a range of 2 ** _PART_BITS consecutive ids.
_PART_BITS = 14
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie stored as two materialized tables. A node's *members* are the conversations that start with its prefix.

    Attributes:
        nodes: One row per ``node`` (fingerprint), with ``conv_id`` (lowest member id), ``depth`` (number of turns),
            ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``, and two subtree totals
            that include the node itself: ``n_leaves`` and ``saved_chars``. Each node saves the length of its last
            turn, in code points, times ``n_convs - 1``.
        ends: The members that end at each ``node``, as sorted ``conv_ids`` split into bounded chunks by ``part``.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation, returning ``conv_id``, ``depth`` (1-based), ``role`` and ``text``.

    Null roles and texts become empty strings. Rows are ordered by ``turn``, nulls first, with ties broken by role and
    text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    cleaned = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    depth = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
        .cast("bigint")
    )
    return cleaned.select("conv_id", depth.alias("depth"), "role", "text")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns, including the empty prefix.

    See ``number_turns`` for how nulls, ties and duplicate rows are handled. Texts are compared in full regardless of
    length, and an empty text still counts as a turn. A conversation's turns are sorted once, but never need to fit in
    a single row or in memory. If there are no conversations, the trie has no nodes, not even a root.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``text``.
        conversations: The ``conv_id`` values to include even if they have no turns, in which case they end at the root.
    """
    with scratch_tables(turns.sparkSession) as keep:
        prefixes = keep(_hash_prefixes(number_turns(turns)))
        ends = staged(_build_end_lists(prefixes, conversations), "trie-ends")
        paths = keep(_build_sequence_paths(prefixes, ends, keep))
        nodes = keep(
            paths.groupBy("node", "parent", "depth", "chars").agg(
                F.min("conv_id").alias("conv_id"),
                F.sum("weight").alias("n_convs"),
                F.count_if("reaches_leaf").alias("n_leaves"),
            )
        )
        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        enriched = adaptive_salted_join(nodes, parents, "parent", "conv_id").join(
            _compute_subtree_sums(paths, nodes), "node"
        )
        columns = (
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_chars",
        )
        return PrefixTrie(staged(enriched.select(*columns), "trie"), ends)


def with_last_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to its last turn's ``role`` and ``text``, giving all turns with shared prefixes deduplicated."""
    return trie.nodes.join(number_turns(turns), ["conv_id", "depth"], "left")


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of each end list as comma-separated, ascending decimal ids.

    SHA-256 cannot be parallelized across tasks, so each list is hashed part by part instead of being collected.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            _build_digest_row(node, node_parts)
            for node, node_parts in groupby(parts, key=lambda part: part[0])
        )
        while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    sorted_ends = trie.ends.repartition("node").sortWithinPartitions("node", "part")
    serialized = sorted_ends.selectExpr(
        "node", "array_join(CAST(conv_ids AS array<string>), ',') AS ids"
    )
    digests = serialized.mapInArrow(
        hash_partition, "node struct<high: bigint, low: bigint>, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_digest_row(
    node: dict[str, int], parts: Iterator[tuple[dict[str, int], str]]
) -> dict[str, object]:
    hasher = hashlib.sha256()
    for i, (_, ids) in enumerate(parts):
        hasher.update(f"{',' if i else ''}{ids}".encode())
    return {"node": node, "ends_sha256": hasher.hexdigest()}


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``node`` and ``parent`` fingerprints as a cumulative XOR of (depth, role, text) hashes."""
    turn_window = Window.partitionBy("conv_id").orderBy("depth")

    def fingerprint(frame_end: int) -> Column:
        frame = turn_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.struct(
            *(
                F.coalesce(F.bit_xor(field).over(frame), F.lit(0)).alias(field)
                for field in _FINGERPRINT_FIELDS
            )
        )

    hashes = (
        F.xxhash64(F.lit(field), "depth", "role", "text").alias(field)
        for field in _FINGERPRINT_FIELDS
    )
    return turns.select(
        "conv_id", "depth", F.length("text").alias("chars"), *hashes
    ).select(
        "conv_id",
        "depth",
        "chars",
        fingerprint(Window.currentRow).alias("node"),
        fingerprint(-1).alias("parent"),
        F.isnull(F.lead("depth").over(turn_window)).alias("is_whole"),
    )


def _build_end_lists(prefixes: DataFrame, conversations: DataFrame | None) -> DataFrame:
    end_nodes = prefixes.filter("is_whole").select("conv_id", "node")
    if conversations is not None:
        conv_ids = (
            conversations.filter("conv_id IS NOT NULL")
            .selectExpr("bigint(conv_id) AS conv_id")
            .distinct()
        )
        end_nodes = end_nodes.join(conv_ids, "conv_id", "full").selectExpr(
            "conv_id", f"nvl(node, {_ROOT_FINGERPRINT}) AS node"
        )
    parts = end_nodes.groupBy("node", F.shiftright("conv_id", _PART_BITS).alias("part"))
    return parts.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


def _build_sequence_paths(
    prefixes: DataFrame, ends: DataFrame, keep: StagingArea
) -> DataFrame:
    """Return all prefixes of each distinct sequence, including the empty prefix, keyed by its lowest ``conv_id``."""
    sequences = keep(
        ends.groupBy("node").agg(
            F.expr("min(conv_ids[0]) conv_id"), F.expr("sum(size(conv_ids)) weight")
        )
    )
    sequence_prefixes = keep(
        prefixes.drop("is_whole").join(sequences.select("conv_id"), "conv_id", "semi")
    )
    proper_prefixes = sequence_prefixes.selectExpr("parent AS node").distinct()
    leaves = sequences.join(proper_prefixes, "node", "anti").selectExpr(
        "conv_id", "true AS reaches_leaf"
    )
    roots = sequences.selectExpr(
        "conv_id", "0L AS depth", "0 AS chars", f"{_ROOT_FINGERPRINT} AS node"
    )
    weights = sequences.drop("node").join(leaves, "conv_id", "left")
    return sequence_prefixes.unionByName(roots, allowMissingColumns=True).join(
        weights, "conv_id"
    )


def _compute_subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    node_savings = nodes.selectExpr(
        "conv_id", "depth", "(n_convs - 1) * chars AS saved"
    )
    bottom_up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return (
        paths.select("conv_id", "depth", "node")
        .join(node_savings, ["conv_id", "depth"], "left")
        .select(
            "node",
            F.sum("saved").over(bottom_up).alias("from_here"),
            F.lag("saved").over(bottom_up).alias("in_child"),
        )
        .groupBy("node")
        .agg(
            F.count("in_child").alias("n_children"),
            F.expr("nvl(sum(from_here), 0) AS saved_chars"),
        )
    )
