"""Pack hashed keys and their values into binary rows, so that Spark shuffles and stores one row per thousands of keys.

Each such row is a *packet*. It holds a slice of several equal-length columns of 64-bit values, along with its
destination ``shard``, its ``kind``, its ``sender`` and its ``offset`` in the sender's columns. A sender emits each key
only once, so even the hottest key adds at most one entry per sender to its shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from timegrid.llm.hashing import run_offsets
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

PACKET_SCHEMA = "shard bigint, kind string, sender bigint, offset bigint, size bigint, planes binary, content binary"
# Target number of keys per shard, and maximum number of keys per packet.
SHARD_KEYS = 1 << 18
_PARCEL_KEYS = 1 << 13

Columns = Sequence[np.ndarray]


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition keys into ``shards`` equal ranges. Sorted keys yield sorted shard ids."""
    scaled = keys >> 32
    scaled *= shards
    scaled >>= 32
    return scaled.view(np.int64)


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashed keys, and the start offset of each distinct key in that order."""
    # Sorting is several times faster than argsort, so overwrite the low bits of each key with its index and sort that.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    indexed_keys = keys & ~index_mask
    indexed_keys |= np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    indexed_keys &= index_mask
    order = indexed_keys.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        full_key_order = np.argsort(keys, kind="stable")
        order = order[full_key_order]
        keys = keys[full_key_order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return order, np.flatnonzero(is_group_start)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hashed key."""
    order, group_starts = sort_and_group(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    return ranks


def sum_by_key(label_columns: Columns, value_columns: Columns) -> list[np.ndarray]:
    """Group by the first label column and return each group's labels and summed values, sorted by that key."""
    order, group_starts = sort_and_group(label_columns[0])
    if len(group_starts) == len(order):
        return [column[order] for column in (*label_columns, *value_columns)]
    first_rows = order[group_starts]
    group_ends = np.append(group_starts[1:], len(order)) - 1

    def sum_groups(values: np.ndarray) -> np.ndarray:
        if values.dtype.kind == "f":
            return np.add.reduceat(values[order], group_starts)
        # For integers, differencing a cumulative sum is exact and faster than reduceat on small groups.
        sums = np.cumsum(values[order])[group_ends]
        sums[1:] -= sums[:-1].copy()
        return sums

    return [labels[first_rows] for labels in label_columns] + [
        sum_groups(values) for values in value_columns
    ]


def pack_columns(
    kind: str, shards: np.ndarray | int, columns: Columns, sender: int = 0
) -> pa.Table:
    """Pack columns into packets, given one shard id or one per entry. Each shard's entries should be contiguous."""
    shard_boundaries = np.flatnonzero(np.ravel(shards)[1:] != np.ravel(shards)[:-1]) + 1
    shards = np.broadcast_to(shards, len(columns[0]))
    starts = np.union1d(shard_boundaries, np.arange(0, len(shards), _PARCEL_KEYS))
    return _build_packet_table(
        kind,
        shards[starts],
        sender,
        starts,
        np.diff(starts, append=len(shards)),
        columns,
    )


def pack_by_key_range(
    kind: str, shards: int, columns: Columns, sender: int = 0
) -> pa.Table:
    """Pack columns into packets, range-partitioned into ``shards`` shards by the sorted keys in the first column."""
    return pack_columns(kind, get_shard_ids(columns[0], shards), columns, sender)


def pack_responses(kind: str, requests: pa.Table, columns: Columns) -> pa.Table:
    """Pack one response per entry of ``requests``, addressed so that each sender unpacks them in request order."""
    senders, offsets, sizes = (
        requests[name].to_numpy() for name in ("sender", "offset", "size")
    )
    return _build_packet_table(kind, senders, 0, offsets, sizes, columns)


def filter_by_kind(packets: pa.Table, kind: str) -> pa.Table:
    """Return the packets of the given kind, sorted by sender and offset."""
    indices = np.flatnonzero(pc.equal(packets["kind"], kind).to_numpy())
    return packets.take(
        indices[
            np.lexsort(
                [packets[name].to_numpy()[indices] for name in ("offset", "sender")]
            )
        ]
    )


def unpack_columns(packets: pa.Table, width: int) -> np.ndarray:
    """Decode the first ``width`` columns as unsigned integers, concatenated across packets."""
    sizes = packets["size"].to_numpy()
    planes = np.zeros((8 * width, sizes.sum()), np.uint8)
    layouts = packets["planes"].to_pylist()
    planes_by_layout = {
        layout: np.array([plane_id for plane_id in layout if plane_id < 8 * width])
        for layout in set(layouts)
    }
    packet_slices = zip(
        run_offsets(sizes).tolist(),
        sizes.tolist(),
        map(planes_by_layout.get, layouts),
        strict=True,
    )
    for (start, size, plane_ids), content in zip(
        packet_slices, packets["content"], strict=True
    ):
        planes[plane_ids, start : start + size] = np.ndarray(
            (len(plane_ids), size), np.uint8, content.as_buffer()
        )
    columns = np.zeros((width, sizes.sum()), "<u8")
    for plane_id in set().union(*planes_by_layout.values()):
        columns[plane_id // 8].view(np.uint8)[plane_id % 8 :: 8] = planes[plane_id]
    return columns


def map_packets(
    packets: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to the packets without a shuffle, in chunks of about ``SHARD_KEYS`` keys."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_starts = np.flatnonzero(
                np.diff(run_offsets(batch["size"].to_numpy()) // SHARD_KEYS, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, batch.num_rows]):
                yield from func(pa.table(batch[start:end])).to_batches()

    return packets.mapInArrow(process_batches, schema)


def _build_packet_table(
    kind: str,
    shards: np.ndarray,
    sender: int,
    offsets: np.ndarray,
    sizes: np.ndarray,
    columns: Columns,
) -> pa.Table:
    # A byte plane holds the same byte of every value. Small counts need few planes, and sorted keys compress well.
    planes = {}
    for column_index, column in enumerate(columns):
        values = np.ascontiguousarray(column).view("<u8")
        for byte_index in range((int(values.max(initial=1)).bit_length() + 7) // 8):
            planes[8 * column_index + byte_index] = values.view(np.uint8)[byte_index::8]
    stacked = np.array(list(planes.values()))
    # Copy first, otherwise ``tobytes`` would read the non-contiguous slice byte by byte.
    contents = [
        stacked[:, start:end].copy().tobytes()
        for start, end in pairwise([0, *np.cumsum(sizes)])
    ]
    return pa.table(
        {
            "shard": shards,
            "kind": pa.repeat(kind, len(sizes)),
            "sender": np.full(len(sizes), sender, np.int64),
            "offset": offsets,
            "size": sizes,
            "planes": pa.repeat(bytes(list(planes)), len(sizes)),
            "content": pa.array(contents, pa.binary()),
        }
    )
