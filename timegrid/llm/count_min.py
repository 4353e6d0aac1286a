"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus and stays on executors.

A sketch small enough to broadcast saturates on a large corpus and then reports every key as a duplicate, so the key
range is split into shards with separate counters. Each partition's sketch is nearly empty and is shuffled in sparse
form: four bytes per key, encoding the hash that selects its counters and the increment. One task merges all partial
sketches of a shard and reports to each partition which of its keys have an estimated count of at least two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from timegrid.llm.hashing import hash_columns, to_list_array, run_offsets
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "shard bigint, block bigint, first_place bigint, additions array<int>"


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions. Counts are never underestimated; the defaults flag 1 in 90 unique keys as a duplicate.

    Attributes:
        depth: Number of counter rows. A key maps to one counter per row, and its estimate is their minimum.
        width_per_key: Number of counters per row for each inserted key.
    """

    depth: int = 3
    width_per_key: float = 4.0

    def of_partition(
        self, block_id: int, keys: np.ndarray, is_repeated: np.ndarray, num_shards: int
    ) -> pa.Table:
        """Sketch the sorted, hashed ``keys`` of partition ``block_id``, returning one row per non-empty shard."""
        shard_ids, starts, sizes = np.unique(
            _scale_hashes(keys, num_shards), return_index=True, return_counts=True
        )
        updates = (keys << 1).astype(np.int32) | is_repeated
        return pa.table(
            [
                shard_ids,
                np.full(len(shard_ids), block_id),
                starts,
                to_list_array(updates, sizes),
            ],
            ["shard", "block", "first_place", "additions"],
        )

    def merged(self, sketches: DataFrame) -> DataFrame:
        """Merge the partial sketches by shard and return a bitmap of candidate duplicate keys for each input row."""
        schema = "block bigint, first_place bigint, bits binary"
        return sketches.groupBy("shard").applyInArrow(
            lambda partials: self._merge_shard(partials), schema
        )

    def _merge_shard(self, partials: pa.Table) -> pa.Table:
        update_lists = partials["additions"].combine_chunks()
        updates = update_lists.flatten().to_numpy().view(np.uint32)
        key_hashes = updates >> 1
        counts = (updates & 1) + 1
        width = int(self.width_per_key * len(updates)) + 1
        is_candidate = np.ones(len(updates), bool)
        for row in range(1, self.depth + 1):
            buckets = _scale_hashes(hash_columns([key_hashes], row), width)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, buckets, counts)
            is_candidate &= counters[buckets] > 1
        bits = _pack_bits(is_candidate, update_lists.value_lengths().to_numpy())
        return partials.select(["block", "first_place"]).append_column("bits", bits)


def find_candidate_duplicate_indices(bitmaps: pa.Table) -> np.ndarray:
    """Decode one partition's bitmaps into the indices of its keys with an estimated count of at least two."""
    bits = bitmaps["bits"].combine_chunks()
    flagged = np.flatnonzero(
        np.unpackbits(
            np.frombuffer(b"".join(bits.to_numpy(zero_copy_only=False)), np.uint8)
        )
    )
    return _remap_indices(
        flagged,
        8 * run_offsets(pc.binary_length(bits).to_numpy()),
        bitmaps["first_place"].to_numpy(),
    )


def _pack_bits(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each run of ``sizes`` flags into whole bytes. Vectorized because runs get shorter as the corpus grows."""
    offsets = np.append(0, np.cumsum(-(-sizes // 8)))
    padded = np.zeros(8 * offsets[-1], bool)
    padded[
        _remap_indices(np.flatnonzero(flags), run_offsets(sizes), 8 * offsets[:-1])
    ] = True
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.packbits(padded)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _remap_indices(
    indices: np.ndarray, starts: np.ndarray, new_starts: np.ndarray
) -> np.ndarray:
    """Translate indices from consecutive runs at offsets ``starts`` to the same runs at offsets ``new_starts``."""
    return (
        indices
        + (new_starts - starts)[np.searchsorted(starts, indices, side="right") - 1]
    )


def _scale_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes uniformly to the range ``[0, size)``, preserving their order."""
    return (((hashes >> 32) * np.uint64(size)) >> 32).view(np.int64)
