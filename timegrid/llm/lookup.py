"""Join each document's hashed words or n-grams with a lookup table that may be as large as the corpus.

A plain join would shuffle one row per token and be heavily skewed by the most common words. Instead, a fixed-size
broadcast cache resolves the most frequent keys map-side, a Bloom filter drops most keys that are not in the table, and
only the remainder is joined, once per document and key. Neither optimization changes the result.

An n-gram table quickly outgrows any Bloom filter that fits on the driver. It is therefore stored as packets and queried
without a filter, directly in the buckets where it is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.hashing import run_offsets
from timegrid.llm.parcels import (
    PACKET_SCHEMA,
    SHARD_KEYS,
    pack_by_key_range,
    sort_and_group,
    map_packets,
    filter_by_kind,
    unpack_columns,
    pack_columns,
    get_shard_ids,
    sum_by_key,
)
from timegrid.llm.tables import row_key
from timegrid.llm.words import text_slices
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, short_lived_shuffles

register_pickle_by_value(__name__)

# Broadcast size limits: 8 MB for the frequent keys and their weights, and 32 MB for the Bloom filter.
FREQUENT_SLOT_BITS = 19
MAX_FILTER_SLOT_BITS = 22
# Offsets of the six-bit key fields that select which bits to set within a Bloom filter slot.
_BLOOM_SHIFTS = (12, 18, 24, 30)
# Rows per additional pass, and the maximum number of passes.
_PASS_ROWS, _MOST_PASSES = 1_500_000, 8
# Approximate number of keys a task buffers before emitting a block.
_BLOCK_KEYS = 1 << 19
# Typical word length, including the trailing space. Only used to size passes and shards.
_BYTES_PER_WORD = 6
_REQUEST_SCHEMA = (
    "row_key bigint, key bigint, times bigint, "
    "local struct<n_tokens: bigint, own_score: double, n_found: bigint, weight: double>"
)
_SUM_SCHEMA = "row_key bigint, n_tokens bigint, own_score double, weight double"


class LookupKeys(NamedTuple):
    """The ``keys`` to look up, each key's text index (``owners``), and per-text ``n_tokens`` and ``own_score``."""

    keys: np.ndarray
    owners: np.ndarray
    n_tokens: np.ndarray
    own_score: np.ndarray


class PackedWeights(NamedTuple):
    """Packets of keys, weights and counts, partitioned into ``ranges`` key ranges, built from about ``tokens`` tokens.

    A key may have multiple entries. They share the same count, and their weights are summed.
    """

    parcels: DataFrame
    ranges: int
    tokens: int

    def rows(self, least_count: int = 0) -> DataFrame:
        """Return one row per ``key``, with its ``weight`` and ``count``."""

        def unpack_entries(parcels: pa.Table) -> pa.Table:
            columns = unpack_columns(parcels, 3).view(np.int64)
            keys, weights, counts = columns.compress(columns[2] >= least_count, axis=1)
            return pa.table(
                {"key": keys, "weight": weights.view(float), "count": counts}
            )

        entries = map_packets(
            self.parcels, unpack_entries, "key bigint, weight double, count bigint"
        )
        return entries.groupBy("key").agg(
            F.sum("weight").alias("weight"), F.max("count").alias("count")
        )


def build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the hashes in ``key``. Exceeding the size limit only raises the false positive rate."""
    slot_bits = min(max(table.count().bit_length() - 1, 1), MAX_FILTER_SLOT_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    by_slot = table.groupBy(F.shiftrightunsigned("key", 64 - slot_bits).alias("slot"))
    with short_lived_shuffles(table.sparkSession):
        slot_masks = by_slot.agg(F.expr(f"bit_or({mask_expr}) AS marks")).toArrow()
    bits = np.zeros(1 << slot_bits, np.int64)
    bits[slot_masks["slot"].to_numpy()] = slot_masks["marks"].to_numpy()
    return bits.view(np.uint64)


def might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key against the Bloom filter. False positives are possible, but false negatives are not."""
    slots = bloom[_slot_indices(keys, len(bloom))]
    matches = np.ones(len(keys), np.uint64)
    for shift in _BLOOM_SHIFTS:
        matches &= slots >> ((keys >> shift) & 63)
    return matches.astype(bool)


def get_num_passes(n_keys: int) -> int:
    """Return the number of passes for ``n_keys`` keys. Only one pass's shuffle files are on disk at a time."""
    return min(n_keys // _PASS_ROWS + 1, _MOST_PASSES)


def get_num_shards(n_keys: int) -> int:
    """Return the number of shards needed for ``n_keys`` keys."""
    return n_keys // SHARD_KEYS + 1


def estimate_token_count(texts: DataFrame) -> int:
    """Estimate the number of words and end tokens in the ``text`` column."""
    return (
        texts.agg(
            F.expr(f"sum(coalesce(octet_length(text), 0) div {_BYTES_PER_WORD} + 1)")
        ).first()[0]
        or 0
    )


def concat_into_blocks(
    pieces: Iterable[list[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate the pieces column by column, yielding a block whenever their longest arrays total ``_BLOCK_KEYS``."""
    block, size = [], 0
    for piece in pieces:
        block.append(piece)
        size += max(map(len, piece))
        if size >= _BLOCK_KEYS:
            yield [np.concatenate(arrays) for arrays in zip(*block, strict=True)]
            block, size = [], 0
    if block:
        yield [np.concatenate(arrays) for arrays in zip(*block, strict=True)]


def sum_weights(
    docs: DataFrame,
    table: DataFrame,
    extract_keys: Callable[[pa.Array], LookupKeys],
    slot_bits: int = FREQUENT_SLOT_BITS,
) -> DataFrame:
    """Look up the keys extracted from each text and sum their weights.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        table: One row per hashed ``key``, with its ``weight`` and its frequency in ``count``.
        extract_keys: Returns the lookup keys for a slice of texts. Runs on the executors.
        slot_bits: Up to 2 ** ``slot_bits`` frequent keys are broadcast.

    Returns:
        One row per ``row_key``: the number of matched keys (``n_found``), their total ``weight``, and the ``n_tokens``
        and ``own_score`` returned by ``extract_keys``.
    """
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (*_build_frequent_key_cache(table, slot_bits), build_bloom_filter(table))
    )

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield from _lookup_in_cache(
                batch["row_key"].to_numpy(),
                extract_keys(batch["text"]),
                *broadcast_lookups.value,
            )

    return _lookup_by_join(
        docs.select(row_key(), "text").mapInArrow(lookup_partition, _REQUEST_SCHEMA),
        table,
    )


def sum_packed_weights(
    docs: DataFrame,
    table: PackedWeights,
    extract_keys: Callable[[pa.Array], LookupKeys],
    slot_bits: int = FREQUENT_SLOT_BITS,
    keep: StagingArea | None = None,
) -> DataFrame:
    """Like ``sum_weights``, but for a packed table and without ``n_found``. The driver collects only frequent keys.

    Each block of documents requests its distinct keys from the shards and maps the responses back to its texts. If
    ``keep`` is given, documents are processed in passes with their sums staged there, reducing disk use. Keys are
    extracted once per text, regardless of the number of passes.
    """
    # Looking up a token takes less space than building a table from one, so scale the estimate down.
    estimated_load = estimate_token_count(docs) // 3
    n_passes, n_shards, entries = (
        get_num_passes(estimated_load) if keep else 1,
        table.ranges,
        table.parcels,
    )
    if get_num_shards(estimated_load) > 2 * n_shards:
        # A table this small has too few shards for the request volume, and is cheap to reshard.
        n_shards = get_num_shards(estimated_load)
        entries = map_packets(entries, partial(_reshard_weights, n_shards))
    # Most keys of a large table are too rare to be worth ranking for a cache slot.
    cache = _build_frequent_key_cache(
        table.rows(least_count=2 + (table.tokens >> (slot_bits + 2))), slot_bits
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(cache)
    texts = docs.select(row_key(), "text")

    def resolve_cached_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        (keys, owners, n_tokens, own_score), (cached_keys, cached_weights) = (
            extract_keys(batch["text"]),
            broadcast_cache.value,
        )
        slots = _slot_indices(keys, len(cached_keys))
        is_cached = cached_keys[slots] == keys
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        sums = (
            np.bincount(owners[hits], cached_weights[slots[hits]], batch.num_rows) * 1.0
        )
        sizes = [np.array([len(misses)]), np.array([batch.num_rows])]
        return [
            keys[misses],
            owners[misses],
            *sizes,
            batch["row_key"].to_numpy().copy(),
            n_tokens,
            own_score,
            sums,
        ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = concat_into_blocks(map(resolve_cached_keys, text_slices(batches)))
        for block_index, (keys, owners, n_keys, n_texts, *text_columns) in enumerate(
            blocks
        ):
            block_id = (TaskContext.get().partitionId() << 32) + block_index
            owners += np.repeat(run_offsets(n_texts), n_keys)
            yield from _build_lookup_requests(
                block_id, n_shards, keys, owners, text_columns
            ).to_batches()

    def compute_pass_sums(pass_id: int) -> DataFrame:
        pass_texts = (
            texts.filter(F.pmod("row_key", F.lit(n_passes)) == pass_id)
            if n_passes > 1
            else texts
        )
        # Sort so that a retried task produces the same blocks.
        requests = pass_texts.sortWithinPartitions("row_key").mapInArrow(
            build_requests, PACKET_SCHEMA
        )
        responses = (
            requests.groupBy("shard")
            .cogroup(entries.groupBy("shard"))
            .applyInArrow(_build_lookup_responses, PACKET_SCHEMA)
        )
        return responses.groupBy("shard").applyInArrow(
            _aggregate_responses, _SUM_SCHEMA
        )

    if keep:
        doc_sums = reduce(
            DataFrame.union,
            [keep(compute_pass_sums(pass_id)) for pass_id in range(n_passes)],
        )
        broadcast_cache.destroy()
    else:
        doc_sums = compute_pass_sums(0)
    # Deduplicate by row key; duplicate rows have identical sums.
    return doc_sums.groupBy("row_key").agg(
        *(F.max(name).alias(name) for name in ("n_tokens", "own_score", "weight"))
    )


def _reshard_weights(shards: int, parcels: pa.Table) -> pa.Table:
    keys, weights = unpack_columns(parcels, 2)
    return pack_by_key_range(
        "weights", shards, sum_by_key([keys], [weights.view(float)])
    )


def _build_lookup_requests(
    block: int,
    shards: int,
    keys: np.ndarray,
    owners: np.ndarray,
    text_columns: list[np.ndarray],
) -> pa.Table:
    """Route a block's distinct keys to their shards, plus metadata that one shard echoes back with its responses."""
    sort_order, group_starts = sort_and_group(keys)
    distinct_keys = keys[sort_order[group_starts]]
    shard_ids = get_shard_ids(distinct_keys, shards)
    seed = int(text_columns[0][0]) + block
    metadata_shard = (
        shard_ids[seed % len(shard_ids)] if len(shard_ids) else seed % shards
    )
    metadata = {
        "texts": text_columns,
        "owners": [owners[sort_order]],
        "times": [np.diff(group_starts, append=len(keys))],
    }
    metadata_packets = [
        pack_columns(kind, metadata_shard, columns, block)
        for kind, columns in metadata.items()
    ]
    return pa.concat_tables(
        [pack_columns("keys", shard_ids, [distinct_keys], block), *metadata_packets]
    )


def _find_candidate_indices(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys found in ``other_keys``, with a few false positives. Much faster than a search."""
    mask = (8 << len(other_keys).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[other_keys.view(np.int64) & mask] = True
    return np.flatnonzero(bitmap[keys.view(np.int64) & mask])


def _build_lookup_responses(parcels: pa.Table, entries: pa.Table) -> pa.Table:
    """Return to each block the positions and weights of its requested keys that exist in this shard."""
    requests = filter_by_kind(parcels, "keys")
    (request_keys,), (keys, weights) = unpack_columns(requests, 1), unpack_columns(
        entries, 2
    )
    candidates = _find_candidate_indices(keys, request_keys)
    keys, weights = sum_by_key([keys[candidates]], [weights[candidates].view(float)])
    request_indices = _find_candidate_indices(request_keys, keys)
    entry_indices = np.minimum(
        np.searchsorted(keys, request_keys[request_indices]), len(keys) - 1
    )
    matches = np.flatnonzero(keys[entry_indices] == request_keys[request_indices])
    request_indices = request_indices[matches]
    entry_indices = entry_indices[matches]
    packet_starts = run_offsets(requests["size"].to_numpy())
    n_found = np.diff(
        np.searchsorted(request_indices, packet_starts), append=len(request_indices)
    )
    positions = request_indices + np.repeat(
        requests["offset"].to_numpy() - packet_starts, n_found
    )
    responses = pack_columns(
        "found",
        np.repeat(requests["sender"].to_numpy(), n_found),
        [positions, weights[entry_indices]],
    )
    metadata = parcels.filter(pc.not_equal(parcels["kind"], "keys"))
    return pa.concat_tables(
        [
            responses,
            metadata.set_column(0, "shard", metadata["sender"]).cast(responses.schema),
        ]
    )


def _aggregate_responses(parcels: pa.Table) -> pa.Table:
    """Add the weights in a block's responses to its per-text sums."""
    row_keys, n_tokens, own_score, sums = unpack_columns(
        filter_by_kind(parcels, "texts"), 4
    ).view(np.int64)
    (owners,), (key_counts,) = (
        unpack_columns(filter_by_kind(parcels, kind), 1).view(np.int64)
        for kind in ("owners", "times")
    )
    positions, matched_weights = unpack_columns(filter_by_kind(parcels, "found"), 2)
    weights = np.zeros(len(key_counts))
    weights[positions] = matched_weights.view(float)
    sums = sums.view(float) + np.bincount(
        owners, np.repeat(weights, key_counts), len(row_keys)
    )
    return pa.table(
        {
            "row_key": row_keys,
            "n_tokens": n_tokens,
            "own_score": own_score.view(float),
            "weight": sums,
        }
    )


def _lookup_by_join(requests: DataFrame, table: DataFrame) -> DataFrame:
    joined = requests.join(table.select("key", "weight"), "key", "left")
    # Duplicate rows share a row key, so divide each sum by the number of copies.
    return joined.groupBy("row_key").agg(
        F.expr("max(local.n_tokens) AS n_tokens"),
        F.expr("max(local.own_score) AS own_score"),
        F.expr(
            "sum(coalesce(local.n_found, nvl2(weight, times, 0))) div count(local) AS n_found"
        ),
        F.expr("sum(coalesce(local.weight, weight * times)) / count(local) AS weight"),
    )


def _slot_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys >> (65 - size.bit_length())).view(np.int64)


def _build_frequent_key_cache(
    table: DataFrame, slot_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign keys to slots by their leading bits, and return each slot's most frequent key and its weight."""
    by_slot = table.groupBy(F.shiftrightunsigned("key", 64 - slot_bits).alias("slot"))
    with short_lived_shuffles(table.sparkSession):
        top_entries = (
            by_slot.agg(F.expr("max((count, key, weight)) AS best"))
            .select("slot", "best.*")
            .toArrow()
        )
    # Fill empty slots with a sentinel key that maps to a different slot, so it can never match.
    keys = ~(np.arange(1 << slot_bits, dtype=np.uint64) << (64 - slot_bits))
    weights = np.zeros(1 << slot_bits)
    keys[top_entries["slot"].to_numpy()] = top_entries["key"].to_numpy().view(np.uint64)
    weights[top_entries["slot"].to_numpy()] = top_entries["weight"].to_numpy()
    return keys, weights


def _lookup_in_cache(
    row_keys: np.ndarray,
    lookup_keys: LookupKeys,
    cached_keys: np.ndarray,
    weights: np.ndarray,
    bloom: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text with its sums over cache hits, then one row per text and key that still needs the join."""
    slots = _slot_indices(lookup_keys.keys, len(cached_keys))
    is_cached = cached_keys[slots] == lookup_keys.keys
    hit_doc_indices = lookup_keys.owners[is_cached]
    sums = [
        np.bincount(hit_doc_indices, minlength=len(row_keys)),
        np.bincount(hit_doc_indices, weights[slots[is_cached]], len(row_keys)) * 1.0,
    ]
    local_sums = pa.StructArray.from_arrays(
        [lookup_keys.n_tokens, lookup_keys.own_score, *sums],
        ["n_tokens", "own_score", "n_found", "weight"],
    )
    yield pa.record_batch(
        {
            "row_key": row_keys,
            "key": row_keys,
            "times": np.zeros_like(row_keys),
            "local": local_sums,
        }
    )

    misses = np.flatnonzero(~is_cached)
    misses = misses[might_contain(bloom, lookup_keys.keys[misses])]
    miss_row_keys = row_keys[lookup_keys.owners[misses]]
    keys = lookup_keys.keys[misses].view(np.int64)
    _, first_indices, key_counts = np.unique(
        miss_row_keys ^ keys, return_index=True, return_counts=True
    )
    yield pa.record_batch(
        {
            "row_key": miss_row_keys[first_indices],
            "key": keys[first_indices],
            "times": key_counts,
            "local": pa.nulls(len(first_indices), local_sums.type),
        }
    )
