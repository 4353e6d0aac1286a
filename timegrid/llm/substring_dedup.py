"""Exact substring deduplication across documents (Lee et al., "Deduplicating Training Data", 2022).

Nearly every word starts a window, and most windows are unique, so grouping all of them would shuffle several times the
corpus size. Instead, documents are hash-partitioned into blocks of bounded size and processed in three passes:

1. Each block builds a count-min sketch of its windows, and the merged sketches identify candidate duplicates.
2. Only the candidates are grouped exactly, to find the earliest document for each. The sketch never underestimates, so
   there are no false negatives. Windows are pre-aggregated per block, so even very common passages do not cause skew.
3. Each block removes the words of the duplicate windows from all but the earliest document.

A block's distinct windows are sorted by fingerprint, so a *position* in that list identifies one window across passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.count_min import (
    SKETCH_SCHEMA,
    CountMinSketch,
    find_candidate_duplicate_indices,
)
from timegrid.llm.hashing import expand_runs, hash_columns, run_offsets
from timegrid.llm.repeats import salt_duplicate_keys
from timegrid.llm.tables import quoted, row_key
from timegrid.llm.words import (
    CASE_SENSITIVE_TABLE,
    HashedWords,
    split_words,
    text_slices,
)
from timegrid.session import register_pickle_by_value
from timegrid.staging import scratch_tables

register_pickle_by_value(__name__)

_RESULT_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start: bigint, end: bigint>>",
}
_CANDIDATE_SCHEMA = (
    "high bigint, low bigint, entry bigint, first_id bigint, is_shared boolean"
)
# An ``entry`` packs the block id into its high bits and the window's position into this many low bits.
_POSITION_BITS = 32
_MAX_ID = np.iinfo(np.int64).max
# Each text counts as at least this many bytes, which also bounds the number of rows per block.
_MIN_BYTES = 64
_BLOCKS_PER_SHARD = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    sketch: CountMinSketch = CountMinSketch(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization; windows are compared by 128-bit fingerprint.
    All duplicates are detected on the original input. Each word is removed along with its trailing whitespace, and the
    rest of the text is unchanged.

    Null text stays null and, like empty text, has no words. Texts of any length are processed without splitting.
    Passages repeated only within one document, or only across rows with the same id, are kept, so duplicate rows
    produce identical results. Null ids sort last. Output columns overwrite input columns of the same name, and all
    other columns pass through.

    Args:
        docs: Rows with an integer ``doc_id`` and ``text``.
        window: Minimum passage length in words.
        sketch: The prefilter; does not affect the result.
        block_bytes: Approximate amount of text a task processes at once; does not affect the result.

    Returns:
        The documents with deduplicated ``text``, the original word count ``n_words``, ``n_removed``, and the
        ``removed`` word spans (``start`` and exclusive ``end``).
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    input_cols = [name for name in docs.columns if name.lower() not in _RESULT_TYPES]
    internal_cols = [
        name.lower() if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(input_cols)
    ]
    blocked_df, n_blocks = _assign_blocks(
        docs.select(*map(quoted, input_cols)).toDF(*internal_cols), block_bytes
    )
    texts_by_block = blocked_df.select("block", "doc_id", "text").groupBy("block")
    n_shards = -(-n_blocks // _BLOCKS_PER_SHARD)

    def sketch_block(block: pa.Table) -> pa.Table:
        windows = _Windows.of(block, window)
        return sketch.of_partition(
            block["block"][0].as_py(), windows.high, windows.is_shared, n_shards
        )

    estimates_df = sketch.merged(
        texts_by_block.applyInArrow(sketch_block, SKETCH_SCHEMA)
    )
    candidates_df = texts_by_block.cogroup(estimates_df.groupBy("block")).applyInArrow(
        lambda block, estimates: _find_candidate_windows(block, estimates, window),
        _CANDIDATE_SCHEMA,
    )
    duplicates_df = (
        candidates_df.withColumn(
            "earliest_id", F.min("first_id").over(Window.partitionBy("high", "low"))
        )
        .filter("is_shared OR earliest_id < first_id")
        .selectExpr(
            f"shiftright(entry, {_POSITION_BITS}) AS block",
            "entry",
            "earliest_id < first_id AS began_elsewhere",
        )
    )
    output_schema = ", ".join(
        [
            blocked_df.schema.toDDL(),
            *(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()),
        ]
    )
    cogrouped = blocked_df.groupBy("block").cogroup(duplicates_df.groupBy("block"))
    deduped_df = cogrouped.applyInArrow(
        lambda block, duplicates: _remove_repeated_windows(block, duplicates, window),
        output_schema,
    )
    return deduped_df.select(*internal_cols, *_RESULT_TYPES).toDF(
        *input_cols, *_RESULT_TYPES
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition rows into blocks, salting duplicates to avoid skew. Return the rows and the number of blocks."""
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES)).alias("size")
    with scratch_tables(docs.sparkSession) as stage:
        salted_df, sizes_df = salt_duplicate_keys(
            docs.select("*", row_key(), size), "row_key", ["row_key", "size"], stage
        )
        [(total_bytes,)] = sizes_df.selectExpr("nvl(sum(size), 0)").collect()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(-(-total_bytes // block_bytes), _BLOCKS_PER_SHARD * n_partitions)
    return (
        salted_df.select(
            F.pmod("row_key", F.lit(n_blocks)).alias("block"), *docs.columns
        ),
        n_blocks,
    )


class _Windows(NamedTuple):
    """A block's distinct windows and their occurrences, with each window's min doc id and whether others share it."""

    high: np.ndarray
    low: np.ndarray
    first_id: np.ndarray
    is_shared: np.ndarray
    n_words: np.ndarray
    places: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _Windows:
        """Index a block's windows. ``places`` and ``ids`` hold each occurrence's position and doc id, in row order."""
        word_batches = [
            split_words(batch["text"], CASE_SENSITIVE_TABLE)
            for batch in text_slices(block.to_batches())
        ]
        high, low = (
            np.concatenate(
                [_fingerprints(words, window, seed) for words in word_batches]
            )
            for seed in (1, 2)
        )
        n_words = np.concatenate([words.counts for words in word_batches])
        doc_ids = block["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        ids = np.repeat(doc_ids, np.maximum(n_words - window + 1, 0))

        order = np.argsort(high)
        is_new = _differs_from_previous(high[order])
        # Sorting by both halves of the fingerprint is much slower, and only needed if the high halves collide.
        if (_differs_from_previous(low[order]) & ~is_new).any():
            order = np.lexsort([low, high])
            is_new |= _differs_from_previous(low[order])
        group_starts = np.flatnonzero(is_new)
        positions = np.empty(len(order), np.int32)
        positions[order] = np.cumsum(is_new) - 1
        min_ids, max_ids = (
            ufunc.reduceat(ids[order], group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            high[order[group_starts]],
            low[order[group_starts]],
            min_ids,
            min_ids < max_ids,
            n_words,
            positions,
            ids,
        )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=~values[:1]) != 0


def _fingerprints(words: HashedWords, window: int, seed: int) -> np.ndarray:
    """Hash every window by prefix doubling: combine two n-gram hashes into one for an n-gram up to twice as long."""
    hashes = hash_columns([words.hashes], seed)
    ngram_size = 1
    while ngram_size < window:
        shift = min(ngram_size, window - ngram_size)
        hashes = hash_columns([hashes[:-shift], hashes[shift:]])
        ngram_size = ngram_size + shift
    text_indices, starts = expand_runs(np.maximum(words.counts - window + 1, 0))
    return hashes[run_offsets(words.counts)[text_indices] + starts]


def _find_candidate_windows(
    block: pa.Table, estimates: pa.Table, window: int
) -> pa.Table:
    windows = _Windows.of(block, window)
    positions = find_candidate_duplicate_indices(estimates)
    return pa.table(
        {
            "high": windows.high[positions].view(np.int64),
            "low": windows.low[positions].view(np.int64),
            "entry": (block["block"][0].as_py() << _POSITION_BITS) + positions,
            "first_id": windows.first_id[positions],
            "is_shared": windows.is_shared[positions],
        }
    )


def _remove_repeated_windows(
    block: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    windows = _Windows.of(block, window)
    is_duplicate, first_in_other_block = np.zeros((2, len(windows.high)), bool)
    positions = duplicates["entry"].to_numpy() % (1 << _POSITION_BITS)
    is_duplicate[positions], first_in_other_block[positions] = (
        True,
        duplicates["began_elsewhere"].to_numpy(),
    )
    in_earliest_doc = ~first_in_other_block[windows.places] & (
        windows.first_id[windows.places] == windows.ids
    )
    should_remove = is_duplicate[windows.places] & ~in_earliest_doc
    rows, starts = (
        values[should_remove]
        for values in expand_runs(np.maximum(windows.n_words - window + 1, 0))
    )

    # Merge overlapping or adjacent windows into a single span.
    is_span_start = _differs_from_previous(rows) | (np.diff(starts, prepend=0) > window)
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )
    span_offsets = np.searchsorted(rows, np.arange(block.num_rows + 1)).astype(np.int32)
    texts = block["text"].cast(pa.binary()).to_pylist()
    for row in np.unique(rows):
        spans = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_word_ranges(texts[row], starts[spans], ends[spans])

    results = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": windows.n_words,
        "n_removed": np.bincount(rows, ends - starts, block.num_rows).astype(np.int64),
        "removed": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
    }
    return pa.table(dict(zip(block.column_names, block.columns, strict=True)) | results)


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    in_word = np.frombuffer(
        b" " + text.translate(CASE_SENSITIVE_TABLE), np.uint8
    ) != ord(" ")
    offsets = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    return b"".join(
        map(
            text.__getitem__,
            map(slice, [0, *offsets[ends]], [*offsets[starts], len(text)]),
        )
    )
