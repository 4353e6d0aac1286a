"""Detect benchmark contamination in training documents using spaced seeds.

Documents and benchmark items are joined on seed hashes, and each hit is verified by comparing the surrounding words.
Benchmarks often repeat one instruction in every item, which skews the join key and would turn verification into a
Cartesian product. Seeds with identical contexts are therefore deduplicated, and a hot seed that still has many contexts
is *completed*: it is hashed together with each combination of additional words that would confirm an overlap. This
bounds the join fan-out per document seed for any benchmark, without missing overlaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.llm.arrays import let
from timegrid.llm.filtering import exclude_rows
from timegrid.llm.hashing import hash_columns, to_list_array, run_offsets
from timegrid.llm.lookup import build_bloom_filter, might_contain
from timegrid.llm.spaced_seeds import SpacedSeeds, offsets_of
from timegrid.llm.tables import row_key
from timegrid.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    HashedWords,
    split_words,
    text_slices,
)
from timegrid.operators.keyed import first_per_key, salted_join
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

# Seeds with more contexts than this are completed instead of compared with each one; the same documents are flagged.
MAX_COMPARED_CONTEXTS = 32
# Matches a character from a script written without spaces, or non-ASCII punctuation or whitespace.
_EXTRA_TOKEN_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}])|[^\P{P}\x00-\x7F]|[^\P{Z} ]"
_SEED_SCHEMA = (
    "owner bigint, start_word bigint, end_word bigint, key bigint, around array<int>"
)
_SEED_BATCH_SIZE = 1 << 13
# Sentinels for out-of-bounds positions in an item and in a document. They differ so that padding never matches.
_BEYOND_ITEM, _BEYOND_DOCUMENT = -1, -2


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all overlaps between documents and benchmark items, regardless of their lengths.

    Matching is case-insensitive and treats whitespace and punctuation as word separators. In scripts without spaces,
    such as Chinese, Japanese and Thai, each character is a word. There is no minimum item length, so remove items that
    are just a common phrase from the benchmark. Null and empty texts never match, and duplicate rows count once.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Only seeds that pass a Bloom filter of benchmark seeds are shuffled.
        benchmark: Rows with ``item_id`` and ``text``. May be arbitrarily large.
        seeds: The overlap criteria and the seed masks used to detect overlaps.

    Returns:
        One row per document, item and alignment: the document's ``row_key``, ``item_id``, and ``start_word`` and
        ``end_word`` (exclusive) in the document, from the first verified seed to the last. If several items share the
        overlapping words, only the one with the smallest id may be reported.
    """
    sc = docs.sparkSession.sparkContext
    with scratch_tables(docs.sparkSession) as keep:
        index, hot_keys, spans = _build_benchmark_index(benchmark, seeds, keep)
        bloom_filters = sc.broadcast(
            (build_bloom_filter(index), build_bloom_filter(hot_keys))
        )
        candidates = docs.select(row_key().alias("owner"), "text").mapInArrow(
            lambda batches: _generate_candidate_seeds(
                batches, seeds, spans, *bloom_filters.value
            ),
            _SEED_SCHEMA,
        )
        hits = salted_join(
            candidates, index.hint("merge"), ["key"], spread_by="owner", salts=8
        )
        overlaps = (
            hits.filter(
                F.isnull("in_item")
                | (_max_matching_words(seeds) >= F.col("equal_words"))
            )
            .groupBy(
                F.col("owner").alias("row_key"),
                "item_id",
                F.expr("start_word - item_word AS alignment"),
            )
            .agg(
                F.min("start_word").alias("start_word"),
                F.max("end_word").alias("end_word"),
            )
        )
        return staged(overlaps.drop("alignment"), "overlaps")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Aggregate the results of ``find_overlaps`` per document.

    Duplicate rows produce duplicate results, null ids are preserved, and other columns are ignored.

    Returns:
        One row per document: ``doc_id``, ``contaminated``, ``n_overlaps`` and ``longest_overlap`` (in words).
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, seeds).groupBy("row_key")
    stats = overlaps_by_doc.agg(
        F.expr("count(*) AS n_overlaps"),
        F.expr("max(end_word - start_word) AS longest"),
    )
    return (
        docs.select("doc_id", row_key())
        .join(staged(stats, "overlaps"), "row_key", "left")
        .selectExpr(
            "doc_id",
            "n_overlaps IS NOT NULL AS contaminated",
            "nvl(n_overlaps, 0) AS n_overlaps",
            "nvl(longest, 0) AS longest_overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents in which ``find_overlaps`` finds an overlap, preserving all columns."""
    return exclude_rows(docs, find_overlaps(docs, benchmark, seeds))


class _SeedBatch(NamedTuple):
    """Seeds for one mask, each with its source row index, start and end word positions, join key and context."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    around: np.ndarray | None

    def chosen(self, selector: np.ndarray) -> _SeedBatch:
        """Return the subset of seeds indexed by ``selector``."""
        return _SeedBatch(
            *(None if values is None else values[selector] for values in self)
        )

    def completed(self, completions: np.ndarray) -> _SeedBatch:
        """Expand each seed to one per completion. The new key covers all required words, so the context is dropped."""
        word_hashes = hash_columns(
            np.broadcast_arrays(self.around, np.arange(self.around.shape[1]))
        )
        keys = hash_columns(
            np.broadcast_arrays(self.keys[:, None], word_hashes @ completions.T)
        )
        return _SeedBatch(
            *(np.repeat(values, len(completions)) for values in self[:3]),
            keys.ravel(),
            None,
        )

    def columns(self, owners: pa.Array) -> dict[str, object]:
        """Return the seeds as record batch columns matching ``_SEED_SCHEMA``."""
        contexts = (
            pa.nulls(len(self.keys), pa.list_(pa.int32()))
            if self.around is None
            else to_list_array(self.around)
        )
        positions = {"start_word": self.starts, "end_word": self.ends}
        return {
            "owner": owners.take(self.rows),
            **positions,
            "key": self.keys.view(np.int64),
            "around": contexts,
        }


def _build_benchmark_index(
    benchmark: DataFrame, seeds: SpacedSeeds, keep: StagingArea
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the index to join document seeds against, the hot keys that were completed, and the distinct spans."""

    def extract_item_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = _tokenize(batch["text"])
            spans = np.repeat(np.minimum(words.counts, seeds.window), words.counts)
            for span in np.unique(spans):
                for mask in seeds.masks_by_span[span]:
                    for chunk in _extract_seeds(
                        words,
                        mask,
                        seeds,
                        _BEYOND_ITEM,
                        lambda _, sel=spans == span: sel,
                    ):
                        metadata = {
                            "span": np.full(len(chunk.keys), span),
                            "mask": [mask] * len(chunk.keys),
                        }
                        yield pa.record_batch(chunk.columns(batch["owner"]) | metadata)

    def complete_hot_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, span in set(
                zip(batch["mask"].to_pylist(), batch["span"].to_pylist(), strict=True)
            ):
                group = batch.filter(
                    pc.and_(
                        pc.equal(batch["mask"], mask), pc.equal(batch["span"], span)
                    )
                )
                starts, ends, keys = (
                    group[name].to_numpy() for name in ("start_word", "end_word", "key")
                )
                context_words = (
                    group["around"].flatten().to_numpy().reshape(len(group), -1)
                )
                hot_seeds = _SeedBatch(
                    np.arange(len(group)),
                    starts,
                    ends,
                    keys.view(np.uint64),
                    context_words,
                )
                yield pa.record_batch(
                    hot_seeds.completed(seeds.completions(mask, span)).columns(
                        group["owner"]
                    )
                )

    items = benchmark.selectExpr("bigint(item_id) AS owner", "text")
    order_by = ["owner", "start_word"]
    item_seeds = items.mapInArrow(
        extract_item_seeds, f"{_SEED_SCHEMA}, span bigint, mask string"
    )
    contexts = keep(first_per_key(item_seeds, ["key", "span", "around"], order_by))
    hot_keys = keep(
        contexts.groupBy("key").count().filter(F.col("count") > MAX_COMPARED_CONTEXTS)
    )
    completed_seeds = contexts.join(hot_keys, "key", "semi").mapInArrow(
        complete_hot_seeds, _SEED_SCHEMA
    )
    min_matching_words = F.lit(
        [seeds.equal_words(span) for span in range(seeds.window + 1)]
    )[F.expr("int(span)")]
    index = (
        contexts.join(hot_keys, "key", "anti")
        .withColumn("equal_words", min_matching_words)
        .unionByName(
            first_per_key(completed_seeds, ["key"], order_by), allowMissingColumns=True
        )
        .selectExpr(
            "key",
            "owner AS item_id",
            "start_word AS item_word",
            "around AS in_item",
            "equal_words",
        )
    )
    return (
        keep(index),
        hot_keys,
        [span for (span,) in contexts.select("span").distinct().collect()],
    )


def _generate_candidate_seeds(
    batches: Iterator[pa.RecordBatch],
    seeds: SpacedSeeds,
    spans: list[int],
    index_bloom: np.ndarray,
    hot_bloom: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the document seeds and completed seeds that pass the Bloom filters."""
    completions_by_mask: dict[str, np.ndarray] = {}
    for span in spans:
        for mask in seeds.masks_by_span[span]:
            new_completions = seeds.completions(mask, span)
            completions_by_mask[mask] = np.vstack(
                [completions_by_mask.get(mask, new_completions[:0]), new_completions]
            )

    def is_candidate(keys: np.ndarray) -> np.ndarray:
        return might_contain(index_bloom, keys) | (
            hot_bloom.any() and might_contain(hot_bloom, keys)
        )

    for batch in text_slices(batches):
        words = _tokenize(batch["text"])
        for mask, completions in completions_by_mask.items():
            for chunk in _extract_seeds(
                words, mask, seeds, _BEYOND_DOCUMENT, is_candidate
            ):
                for group in (
                    chunk,
                    chunk.chosen(might_contain(hot_bloom, chunk.keys)).completed(
                        completions
                    ),
                ):
                    yield pa.record_batch(
                        group.chosen(might_contain(index_bloom, group.keys)).columns(
                            batch["owner"]
                        )
                    )


def _tokenize(texts: pa.Array) -> HashedWords:
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _EXTRA_TOKEN_BOUNDARY_PATTERN, r" \1 "
        ),
        STRIP_PUNCTUATION_TABLE,
    )


def _extract_seeds(
    words: HashedWords,
    mask: str,
    seeds: SpacedSeeds,
    sentinel: int,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Iterator[_SeedBatch]:
    """Yield the seeds for ``mask`` whose keys satisfy ``predicate``, in batches of bounded size."""
    offsets = offsets_of(mask)
    row_starts = run_offsets(words.counts)
    padded = np.pad(words.hashes, (0, seeds.window))
    keys = hash_columns(
        (padded[offset : offset + len(words.hashes)] for offset in offsets),
        zlib.crc32(mask.encode()),
    )
    all_positions = np.flatnonzero(predicate(keys))
    deltas = np.arange(-seeds.lead, seeds.window)
    all_rows = np.searchsorted(row_starts, all_positions, side="right") - 1
    in_bounds = np.flatnonzero(
        all_positions + offsets[-1] < (row_starts + words.counts)[all_rows]
    )
    for i in range(0, len(in_bounds), _SEED_BATCH_SIZE):
        positions, rows = (
            values[in_bounds[i : i + _SEED_BATCH_SIZE]]
            for values in (all_positions, all_rows)
        )
        starts = positions - row_starts[rows]
        contexts = padded[positions[:, None] + deltas].astype(np.int32)
        contexts[
            (starts[:, None] + deltas < 0)
            | (starts[:, None] + deltas >= words.counts[rows, None])
        ] = sentinel
        yield _SeedBatch(
            rows, starts, starts + offsets[-1] + 1, keys[positions], contexts
        )


def _max_matching_words(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of words that match between the document and the item in any window around a hit."""
    bit_exprs = (
        f"if(around[{i}] = in_item[{i}], {1 << i}L, 0L)"
        for i in range(seeds.lead + seeds.window)
    )
    window_masks = F.lit(
        [((1 << seeds.window) - 1) << shift for shift in range(seeds.lead + 1)]
    )
    return let(
        F.expr(" | ".join(bit_exprs)),
        lambda matches: F.array_max(
            F.transform(
                window_masks, lambda window: F.bit_count(matches.bitwiseAND(window))
            )
        ),
    )
