"""Sharded training and scoring for an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

For an n-gram ``g`` with context ``h`` (its first n - 1 tokens) and suffix ``g'`` (its last n - 1 tokens)::

    p(g) = (count(g) - discount) / count(h) + backoff(h) * p(g')

So ``log p(g) - log p(g')`` is ``log backoff(h)`` if ``h`` was seen, plus an extra term if ``g`` was also seen. Each
context is itself the n-gram that ends one token earlier. The log probability of a text is therefore a sum of one weight
per known n-gram in it, and scoring needs neither word order nor a second join for the backoff weights.

N-grams are shuffled in packets holding the keys of their last n, n - 1, ... 1 tokens, their adjusted count, and their
raw occurrence count. Each n-gram is counted in the shard of its own key, which requests the statistics of ``h`` and
``g'`` from their shards. This avoids skew, since no shard has to hold all n-grams of a common word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.hashing import hash_columns
from timegrid.llm.lookup import (
    FREQUENT_SLOT_BITS,
    PackedWeights,
    LookupKeys,
    estimate_token_count,
    concat_into_blocks,
    get_num_passes,
    get_num_shards,
    sum_packed_weights,
)
from timegrid.llm.parcels import (
    PACKET_SCHEMA,
    pack_responses,
    pack_by_key_range,
    map_packets,
    filter_by_kind,
    unpack_columns,
    pack_columns,
    dense_ranks,
    get_shard_ids,
    sum_by_key,
)
from timegrid.llm.words import (
    CASE_SENSITIVE_TABLE,
    HashedWords,
    split_words,
    text_slices,
)
from timegrid.session import register_pickle_by_value
from timegrid.staging import BucketSpec, StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

# Arbitrary hashes for the start-of-text and end-of-text tokens.
_START = 0x3C6EF372FE94F82B
_END = 0x510E527FADE682D1
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# An n-gram's key is the XOR of its token hashes, each rotated by this many bits per token that follows it.
_ROTATION_BITS = 7


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the weights of all known n-grams and the log10 probability of an unknown token."""

    order: int
    table: PackedWeights
    unknown_log10: float

    @property
    def weights(self) -> DataFrame:
        """One row per known n-gram: ``key``, ``weight`` and ``count``."""
        return self.table.rows()


class _SmoothingParams(NamedTuple):
    """``discounts`` for counts 0 to 3 by n-gram length, ``total`` unigram count and ``unknown`` token probability."""

    discounts: dict[int, np.ndarray]
    total: int
    unknown: float

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[length][np.minimum(counts, 3)]

    def token_chances(self, counts: np.ndarray) -> np.ndarray:
        return self.discounted(1, counts) / self.total + self.unknown

    def usual_backoff(self, length: int) -> float:
        """Return the default log10 backoff: that of a context of this length whose continuations all have count 1.

        This covers most contexts. The default is included in the weight of every n-gram that can be a context, so only
        the remaining contexts need to store a residual.
        """
        return (
            math.log10(self.discounts[length + 1][1])
            if length + 1 in self.discounts
            else 0.0
        )


def train_kneser_ney(
    texts: DataFrame, order: int = 3, keep: StagingArea | None = None
) -> NgramModel:
    """Train a model on the ``text`` column. Counts are not pruned, and the model remains a distributed table.

    Tokens are case-sensitive, whitespace-delimited words followed by an end token. Consecutive repeats of a word get a
    distinct token for each position in the run; otherwise a model limited to ``order`` tokens would find an arbitrarily
    long run no more surprising than a short one. Null text is treated as empty. With no training rows, every perplexity
    is 1.

    The model's tables are written to ``keep`` if given, and to the default staging area otherwise.
    """
    if not 1 <= order <= 8:
        raise ValueError("The order must be from 1 to 8.")
    spark = texts.sparkSession
    keep = keep or partial(staged, purpose="ngram-model")
    with ExitStack() as stack:
        with scratch_tables(spark) as stage_texts:
            texts = stage_texts(texts.select("text"))
            n_tokens = estimate_token_count(texts)
            n_passes = get_num_passes(n_tokens)
            n_shards = get_num_shards(n_tokens // n_passes)
            pass_stacks = [stack.enter_context(ExitStack()) for _ in range(n_passes)]
            pass_counts = [
                pass_stack.enter_context(scratch_tables(spark))(
                    _count_ngrams(texts, order, pass_id, n_passes, n_shards)
                )
                for pass_id, pass_stack in enumerate(pass_stacks)
            ]
        stats = _compute_count_stats(
            reduce(DataFrame.union, pass_counts), order, n_passes, n_shards
        )
        stats = stack.enter_context(scratch_tables(spark))(stats)
        smoothing = _estimate_smoothing(stats.filter("kind = 'tally'"), order)
        unigrams = stats.filter("kind = 'grams'")

        def iter_higher_order_weights() -> Iterator[DataFrame]:
            for ngrams, pass_stack in zip(pass_counts, pass_stacks, strict=True):
                with stack.enter_context(ExitStack()) as weights_stack:
                    # Delete each pass's counts and shuffle files before writing its weights to the bucketed table.
                    with pass_stack:
                        weights = _interpolate_ngrams(
                            ngrams, order, unigrams, smoothing, n_ranges, n_shards
                        )
                        weights = weights_stack.enter_context(scratch_tables(spark))(
                            weights
                        )
                    yield weights

        n_ranges = n_shards * n_passes
        buckets = BucketSpec(
            "shard", n_shards, iter_higher_order_weights() if order > 1 else ()
        )
        packets = keep(
            map_packets(
                unigrams, partial(_compute_unigram_weights, smoothing, n_ranges)
            ),
            buckets=buckets,
        )
    return NgramModel(
        order, PackedWeights(packets, n_ranges, n_tokens), math.log10(smoothing.unknown)
    )


def compute_log_perplexities(
    docs: DataFrame,
    model: NgramModel,
    slot_bits: int = FREQUENT_SLOT_BITS,
    keep: StagingArea | None = None,
) -> DataFrame:
    """Return ``n_tokens`` and ``log10_perplexity`` of the full text for each ``row_key`` of ``docs``.

    If ``keep`` is given, large inputs are scored in multiple passes with partial sums staged there, reducing disk use.
    """
    order = model.order
    unknown_log10 = model.unknown_log10

    def extract_keys(texts: pa.Array) -> LookupKeys:
        words = _tokenize(texts)
        ngram_keys = _suffix_keys([words.shifted(-lag, _START) for lag in range(order)])
        start_keys = _suffix_keys(
            [np.full(len(texts), _START, np.uint64)] * (order - 1)
        )
        doc_indices = [words.owners()] * order + [np.arange(len(texts))] * (order - 1)
        keys = np.concatenate(ngram_keys + start_keys)
        return LookupKeys(
            keys,
            np.concatenate(doc_indices),
            words.counts,
            words.counts * unknown_log10,
        )

    sums = sum_packed_weights(docs, model.table, extract_keys, slot_bits, keep)
    return sums.selectExpr(
        "row_key", "n_tokens", "-(own_score + weight) / n_tokens AS log10_perplexity"
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    hashes, counts = words = split_words(texts, CASE_SENSITIVE_TABLE)
    repeat_indices = np.flatnonzero(hashes == words.shifted(-1, _START))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeat_indices, prepend=-2) > 1, repeat_indices, 0)
    )
    hashes[repeat_indices] = hash_columns(
        [hashes[repeat_indices], repeat_indices - run_starts]
    )
    return HashedWords(hashes, counts).ended_by(_END)


def _suffix_keys(tokens: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the key of each suffix, shortest first. ``tokens`` is ordered from the last token to the first."""
    keys = list(tokens[:1])
    for lag, token in enumerate(tokens[1:], 1):
        keys.append(
            keys[-1]
            ^ (
                (token << (lag * _ROTATION_BITS))
                | (token >> (64 - lag * _ROTATION_BITS))
            )
        )
    return keys


def _count_ngrams(
    texts: DataFrame, order: int, pass_id: int, n_passes: int, shards: int
) -> DataFrame:
    """Count the highest-order n-grams assigned to one pass."""

    def extract_ngrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = _tokenize(batch["text"])
        tokens = [words.shifted(-lag, _START) for lag in range(order)]
        # Partition by the second-to-last token, which an n-gram shares with its context and its suffixes of length 2+.
        selected = np.flatnonzero(
            get_shard_ids(tokens[min(order - 1, 1)], n_passes) == pass_id
        )
        return _suffix_keys([token[selected] for token in tokens])[::-1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in concat_into_blocks(map(extract_ngrams, text_slices(batches))):
            *keys, counts = sum_by_key(keys, [np.ones_like(keys[0])])
            yield from pack_by_key_range(
                "grams", shards, [*keys, counts, counts]
            ).to_batches()

    counts = (
        texts.coalesce(shards)
        .mapInArrow(count_partition, PACKET_SCHEMA)
        .groupBy("shard")
    )
    return counts.applyInArrow(
        lambda parcels: pack_by_key_range(
            "grams", shards, _unpack_ngrams(parcels, order)
        ),
        PACKET_SCHEMA,
    )


def _unpack_ngrams(parcels: pa.Table, length: int) -> list[np.ndarray]:
    """Unpack packets into distinct n-grams with summed counts, sorted by key."""
    columns = unpack_columns(parcels, length + 2)
    return sum_by_key(columns[:length], columns[length:])


def _continuation_counts(ngrams: list[np.ndarray]) -> list[np.ndarray]:
    """Drop each n-gram's first token and count the distinct tokens that precede each resulting suffix."""
    _, *keys, counts, occurrences = ngrams
    return sum_by_key(keys, [np.ones_like(counts), occurrences])


def _context_keys(ngrams: list[np.ndarray]) -> np.ndarray:
    """Return the key of each n-gram's context (all tokens but the last)."""
    rotated = ngrams[0] ^ ngrams[-3]
    return (rotated >> _ROTATION_BITS) | (rotated << (64 - _ROTATION_BITS))


def _compute_count_stats(
    highest_order_ngrams: DataFrame, order: int, n_passes: int, shards: int
) -> DataFrame:
    """Return the unigram counts and a count-of-counts histogram for each n-gram length."""

    def summarize_shard(length: int, parcels: pa.Table) -> pa.Table:
        ngrams = _unpack_ngrams(filter_by_kind(parcels, "grams"), length)
        counts = ngrams[-2]
        histogram = np.bincount(np.minimum(counts, 5).view(np.int64))
        bins = np.flatnonzero(histogram)
        stats = [
            bins,
            histogram[bins],
            np.where(bins < 5, bins * histogram[bins], int(counts[counts >= 5].sum())),
        ]
        stats = pack_columns(
            "tally",
            parcels["shard"][0].as_py(),
            [np.full_like(stats[0], length), *stats],
        )
        next_ngrams = pack_by_key_range(
            "grams",
            shards * n_passes if length > 2 else shards,
            _continuation_counts(ngrams) if length > 1 else ngrams,
        )
        return pa.concat_tables(
            [stats, next_ngrams, filter_by_kind(parcels, "tally").cast(stats.schema)]
        )

    def summarize_order(parcels: DataFrame, length: int) -> DataFrame:
        return parcels.groupBy("shard").applyInArrow(
            lambda group: summarize_shard(length, group), PACKET_SCHEMA
        )

    return reduce(
        summarize_order,
        range(order - 1, 0, -1),
        map_packets(highest_order_ngrams, partial(summarize_shard, order)),
    )


def _estimate_smoothing(histograms: DataFrame, order: int) -> _SmoothingParams:
    names = ["length", "times", "grams", "total"]
    schema = ", ".join(f"{name} bigint" for name in names)
    rows = map_packets(
        histograms,
        lambda parcels: pa.table(
            list(unpack_columns(parcels, 4).view(np.int64)), names
        ),
        schema,
    )
    rows = (
        rows.groupBy("length", "times")
        .agg(*(F.sum(name).alias(name) for name in names[2:]))
        .collect()
    )
    discounts = {
        length: _estimate_discounts(
            {
                row.times: row.grams
                for row in rows
                if row.length == length and row.times <= 4
            }
        )
        for length in range(1, order + 1)
    }
    unigram_rows = [row for row in rows if row.length == 1]
    vocab_size = sum(row.grams for row in unigram_rows)
    total = sum(row.total for row in unigram_rows)
    discount_mass = math.fsum(
        row.grams * discounts[1][min(row.times, 3)] for row in unigram_rows
    )
    return _SmoothingParams(
        discounts,
        total,
        discount_mass / total / (vocab_size + 1) if vocab_size else 1.0,
    )


def _estimate_discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    discounts = FALLBACK_DISCOUNTS
    if len(count_of_counts) == 4:
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0, *discounts])


def _compute_unigram_weights(
    smoothing: _SmoothingParams, ranges: int, parcels: pa.Table
) -> pa.Table:
    keys, counts, occurrences = _unpack_ngrams(parcels, 1)
    log_ratios = np.log10(smoothing.token_chances(counts) / smoothing.unknown)
    return pack_by_key_range(
        "weights",
        ranges,
        [keys, log_ratios + smoothing.usual_backoff(1) * (keys != _END), occurrences],
    )


def _interpolate_ngrams(
    ngrams: DataFrame,
    length: int,
    unigrams: DataFrame,
    smoothing: _SmoothingParams,
    ranges: int,
    shards: int,
) -> DataFrame:
    """Interpolate one pass's n-grams with all lower orders, and return the n-gram and context weights.

    Below the highest order, the n-grams are suffixes, and their probabilities are also returned to the requesting
    shards.
    """
    by_shard = ngrams.repartition("shard").groupBy("shard")

    def lookup_unigram_probs(requests: pa.Table, unigram_packets: pa.Table) -> pa.Table:
        keys, counts, _ = _unpack_ngrams(unigram_packets, 1)
        return pack_responses(
            "chances",
            requests,
            [
                smoothing.token_chances(
                    counts[np.searchsorted(keys, unpack_columns(requests, 1)[0])]
                )
            ],
        )

    if length == 1:
        return by_shard.cogroup(unigrams.groupBy("shard")).applyInArrow(
            lookup_unigram_probs, PACKET_SCHEMA
        )

    def build_suffix_requests(parcels: pa.Table) -> pa.Table:
        return pack_by_key_range(
            "grams",
            shards,
            _continuation_counts(_unpack_ngrams(parcels, length)),
            parcels["shard"][0].as_py(),
        )

    def build_context_requests(parcels: pa.Table) -> pa.Table:
        shard_ngrams = _unpack_ngrams(parcels, length)
        count_indicators = [
            (np.minimum(shard_ngrams[-2], 3) == k).astype(np.uint64) for k in (1, 2, 3)
        ]
        return pack_by_key_range(
            "contexts",
            shards,
            sum_by_key(
                [_context_keys(shard_ngrams)], shard_ngrams[-2:] + count_indicators
            ),
            parcels["shard"][0].as_py(),
        )

    def compute_discount_mass(count_of_counts: Sequence[np.ndarray]) -> np.ndarray:
        return sum(
            n_ngrams * smoothing.discounts[length][k]
            for k, n_ngrams in enumerate(count_of_counts, 1)
        )

    def aggregate_contexts(requests: pa.Table) -> pa.Table:
        request_keys, *partial_sums = unpack_columns(requests, 6)
        keys, totals, occurrences, *count_of_counts = sum_by_key(
            [request_keys], partial_sums
        )
        indices = dense_ranks(request_keys)
        # The start-of-text padding is a context but not an n-gram, so no default backoff has been added for it.
        is_start = (
            keys == _suffix_keys([np.array([_START], np.uint64)] * (length - 1))[-1]
        )
        residuals = (
            np.log10(compute_discount_mass(count_of_counts) / totals)
            - smoothing.usual_backoff(length - 1) * ~is_start
        )
        has_residual = is_start | (totals > count_of_counts[0])
        weights = pack_columns(
            "weights",
            requests["shard"][0].as_py(),
            [column[has_residual] for column in (keys, residuals, occurrences)],
        )
        return pa.concat_tables(
            [
                weights,
                pack_responses(
                    "contexts",
                    requests,
                    [column[indices] for column in (totals, *count_of_counts)],
                ),
            ]
        )

    def interpolate(requests: pa.Table, responses: pa.Table) -> pa.Table:
        forwarded_weights = filter_by_kind(responses, "weights")
        shard_ngrams = _unpack_ngrams(requests, length)
        keys, (last_tokens, counts, occurrences) = shard_ngrams[0], shard_ngrams[-3:]
        totals, *count_of_counts = unpack_columns(
            filter_by_kind(responses, "contexts"), 4
        )
        context_indices = dense_ranks(_context_keys(shard_ngrams))
        suffix_indices = dense_ranks(shard_ngrams[1])
        backoff_mass = (
            compute_discount_mass(count_of_counts)[context_indices]
            * unpack_columns(filter_by_kind(responses, "chances"), 1)[0].view(float)[
                suffix_indices
            ]
        )
        mass = smoothing.discounted(length, counts) + backoff_mass
        entries = [
            keys,
            np.log10(mass / backoff_mass)
            + smoothing.usual_backoff(length) * (last_tokens != _END),
            occurrences,
        ]
        if length == len(smoothing.discounts):
            lower_columns = unpack_columns(forwarded_weights, 3)
            lower_keys, lower_counts, lower_weights = sum_by_key(
                [lower_columns[0], lower_columns[2]], [lower_columns[1].view(float)]
            )
            lower_entries = [lower_keys, lower_weights, lower_counts]
            return pa.concat_tables(
                pack_by_key_range("weights", ranges, columns)
                for columns in (entries, lower_entries)
            )
        indices = dense_ranks(unpack_columns(requests, 1)[0])
        probs = pack_responses(
            "chances", requests, [(mass / totals[context_indices])[indices]]
        )
        return pa.concat_tables(
            [
                probs,
                pack_by_key_range("weights", shards, entries),
                forwarded_weights.cast(probs.schema),
            ]
        )

    contexts = (
        by_shard.applyInArrow(build_context_requests, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_contexts, PACKET_SCHEMA)
    )
    suffixes = _interpolate_ngrams(
        by_shard.applyInArrow(build_suffix_requests, PACKET_SCHEMA),
        length - 1,
        unigrams,
        smoothing,
        ranges,
        shards,
    )
    return by_shard.cogroup(contexts.union(suffixes).groupBy("shard")).applyInArrow(
        interpolate, PACKET_SCHEMA
    )
