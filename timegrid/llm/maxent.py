"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Each token maps to an output *unit*: frequent tokens get their own unit, and the rest are bucketed into shared units by
suffix. Units of similar frequency form a class, and::

    p(token | history) = p(class | history) * p(unit | class, history) * p(token | unit)

The first two factors are softmaxes over hashed n-gram and skip-gram features, whose weights are a fixed-size broadcast
table. The last comes from exact counts of all training tokens, with add-0.5 smoothing that includes one unknown token
per shared unit. The count table grows with the corpus and remains distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.hashing import HASH_INCREMENT, hash_columns
from timegrid.llm.lookup import FREQUENT_SLOT_BITS, LookupKeys, sum_weights
from timegrid.llm.tables import row_key
from timegrid.llm.words import LOWERCASE_TABLE, HashedWords, split_words, text_slices
from timegrid.session import register_pickle_by_value
from timegrid.staging import short_lived_shuffles, staged

register_pickle_by_value(__name__)

# Lags used by each feature. N-gram features use the tokens at those lags; skip-gram features use their units.
NGRAM_FEATURES = ((1,), (1, 2))
SKIP_FEATURES = ((2,), (3,))

# Arbitrary hashes for the start-of-text and end-of-text tokens.
_START = 0x1F83D9ABFB41BD6B
_END = 0x5BE0CD19137E2179
_SUFFIX_BITS = 10
# Tokens per softmax batch, and target tokens per training task to amortize the cost of shuffling its partial sums.
_BATCH_TOKENS = 8192
_TASK_TOKENS = 2_500_000
_GRADIENT_BLOCKS = 64
# Maximum number of partial sums per block that one task merges in the tree aggregation.
_FAN_IN = 256
_SLICES_PER_COUNT_BATCH = 32
# The features overlap, so each takes only a fraction of the step it would take on its own.
_STEP_SIZE = 0.5
# Pseudo-count added to both observed and expected counts, which damps updates to rarely seen weights.
_DAMPING = 3.0
# Keeps the product of one token's factors within float32 range.
_MAX_FACTOR = 1e7


class Softmax(NamedTuple):
    """The fixed-size parameters of a model.

    ``unit_of`` holds the unit ids of the ``frequent`` tokens, followed by those of the suffix buckets. ``masses`` holds
    the smoothed count of every unit, one row per class. ``factors`` are the exponentiated weights, so that prediction
    only needs to multiply them.
    """

    frequent: np.ndarray
    unit_of: np.ndarray
    masses: np.ndarray
    factors: np.ndarray

    def units(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unit id of each token."""
        rank = (
            pc.index_in(pa.array(tokens), pa.array(self.frequent))
            .fill_null(-1)
            .to_numpy()
        )
        suffix_bucket = (tokens.view(np.int64) & ((1 << _SUFFIX_BITS) - 1)) % (
            len(self.unit_of) - len(self.frequent)
        )
        return self.unit_of[
            np.where(rank < 0, len(self.frequent) + suffix_bucket, rank)
        ]

    def predictions(self, words: HashedWords, units: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight row indices, probabilities and targets for each softmax level and batch."""
        sources = [
            (words, NGRAM_FEATURES),
            (HashedWords(units.view(np.uint64), words.counts), SKIP_FEATURES),
        ]
        contexts = [
            [source.shifted(-lag, _START) for lag in lags]
            for source, templates in sources
            for lags in templates
        ]
        features = np.stack(
            [hash_columns(tokens, seed) for seed, tokens in enumerate(contexts, 1)]
        )
        classes, members = np.divmod(units, len(self.masses))
        # Softmax 0 predicts the class, and softmax c + 1 the unit within class c. Untrained, both equal the priors.
        priors = np.vstack([self.masses.sum(axis=1), self.masses])
        priors = (priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        for softmax_ids, targets in (
            (np.zeros_like(classes), classes),
            (classes + 1, members),
        ):
            rows = (
                (features + softmax_ids.view(np.uint64) * HASH_INCREMENT)
                >> (65 - len(self.factors).bit_length())
            ).view(np.int64)
            for start in range(0, len(units), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                probs = priors.take(softmax_ids[batch], axis=0)
                for feature_rows in rows[:, batch]:
                    probs *= self.factors.take(feature_rows, axis=0)
                probs /= np.einsum("ij->i", probs)[:, None]
                yield batch, rows[:, batch], probs, targets[batch]


@dataclass(frozen=True)
class MaxentModel:
    """A trained model. ``counts`` has one row per distinct training token, with its hash ``key`` and ``count``."""

    softmax: Softmax
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_maxent(
    docs: DataFrame, fanout: int = 20, hash_bits: int = 17, steps: int = 8
) -> MaxentModel:
    """Train on every token of ``docs`` for one epoch of synchronous mini-batch steps.

    Tokens are whitespace-delimited words with A-Z lowercased, followed by an end token; null text is treated as empty.
    In each step, the tasks sum the observed and expected event counts for every weight. Their difference is the
    gradient, which the update scales per weight as in iterative scaling. The sums are independent of partitioning and
    task retries, so the model is deterministic up to floating-point rounding.

    Args:
        docs: Rows with ``doc_id`` and ``text``; duplicate rows are each counted.
        fanout: The number of classes, and of units per class. Time per token grows linearly with it.
        hash_bits: The weight table has 2 ** ``hash_bits`` rows of ``fanout`` floats.
        steps: The number of mini-batches to split the documents into.
    """
    if fanout < 2 or hash_bits < 6:
        raise ValueError(
            "A model needs a fanout of at least 2 and at least 6 hash bits."
        )
    docs = docs.select("doc_id", "text")
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "key bigint, count bigint"
    )
    counts = staged(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "token-counts"
    )
    n_distinct, n_tokens = counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    softmax = Softmax(
        *_assign_units(counts, fanout), np.ones((1 << hash_bits, fanout), np.float32)
    )
    pseudo_counts = np.full_like(softmax.factors, _DAMPING)
    n_tasks = max(math.ceil(n_tokens / steps / _TASK_TOKENS), 2)
    for step in range(steps if n_tokens else 0):
        batch = docs.filter(F.pmod(row_key(), F.lit(steps)) == step)
        _apply_gradient_step(
            softmax.factors,
            pseudo_counts,
            *_aggregate_event_counts(batch, softmax, n_tasks),
        )
    return MaxentModel(softmax, counts, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame, model: MaxentModel, slot_bits: int = FREQUENT_SLOT_BITS
) -> DataFrame:
    """Return the log10 probability of each document's full text.

    Null or empty text is scored as a single end token. Duplicate rows produce duplicate results, null ids are
    preserved, and other columns are ignored. A model trained on no documents treats every token as unknown.

    Returns:
        Per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
        (under the smoothed unigram counts alone) and ``score`` (under the full model).
    """
    broadcast_softmax = docs.sparkSession.sparkContext.broadcast(tuple(model.softmax))

    def extract_keys(texts: pa.Array) -> LookupKeys:
        softmax = Softmax(*broadcast_softmax.value)
        words = _tokenize(texts)
        units = softmax.units(words.hashes)
        doc_indices = words.owners()
        unknown_probs = 0.5 / softmax.masses.ravel()[units]
        for batch, _, probs, targets in softmax.predictions(words, units):
            unknown_probs[batch] *= np.maximum(
                probs[np.arange(len(targets)), targets], np.finfo(np.float32).tiny
            )
        return LookupKeys(
            words.hashes,
            doc_indices,
            words.counts,
            np.bincount(doc_indices, np.log10(unknown_probs)),
        )

    # A token with count c is 2c + 1 times as likely as an unknown token.
    token_weights = model.counts.withColumn("weight", F.log10(2 * F.col("count") + 1))
    sums = staged(sum_weights(docs, token_weights, extract_keys, slot_bits), "scores")
    base_unknown_log10 = math.log10(
        0.5 / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    )
    return (
        docs.select("doc_id", row_key())
        .join(sums, "row_key")
        .select(
            "doc_id",
            "n_tokens",
            F.col("n_found").alias("n_known"),
            F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            (F.col("weight") + F.col("n_tokens") * base_unknown_log10).alias(
                "base_score"
            ),
            (F.col("weight") + F.col("own_score")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    return split_words(texts, LOWERCASE_TABLE, _SUFFIX_BITS).ended_by(_END)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (
        _tokenize(batch["text"]).hashes.view(np.int64) for batch in text_slices(batches)
    )
    while chunk := list(islice(tokens, _SLICES_PER_COUNT_BATCH)):
        keys, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})


def _assign_units(
    counts: DataFrame, fanout: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign half the units to the most frequent tokens and the rest to suffix buckets, numbered by descending mass."""
    top_tokens = counts.orderBy(F.desc("count"), "key").take(fanout**2 // 2)
    frequent_keys = [row["key"] for row in top_tokens]
    suffix_bucket = F.col("key").bitwiseAND((1 << _SUFFIX_BITS) - 1) % (
        fanout**2 - len(top_tokens)
    )
    bucket_masses = (
        counts.filter(~F.col("key").isin(frequent_keys))
        .groupBy(suffix_bucket)
        .agg(F.sum(F.col("count") + 0.5))
    )
    masses = np.full(fanout**2, 0.5)
    masses[: len(top_tokens)] += [row["count"] for row in top_tokens]
    for bucket_id, mass in bucket_masses.collect():
        masses[len(top_tokens) + bucket_id] += mass
    by_mass = np.argsort(-masses, kind="stable")
    return (
        np.array(frequent_keys, np.int64).view(np.uint64),
        np.argsort(by_mass),
        masses[by_mass].reshape(fanout, fanout),
    )


def _apply_gradient_step(
    factors: np.ndarray,
    pseudo_counts: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> None:
    """Update each weight in place by its gradient, damped by ``pseudo_counts``, which grow to shrink later steps."""
    factors *= ((observed + pseudo_counts) / (expected + pseudo_counts)) ** _STEP_SIZE
    factors.clip(1 / _MAX_FACTOR, _MAX_FACTOR, out=factors)
    pseudo_counts += _STEP_SIZE**2 * np.minimum(observed, expected)


def _count_partition_events(
    batches: Iterator[pa.RecordBatch], softmax: Softmax, sender: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's observed counts followed by its expected counts, split into blocks."""
    n_rows, fanout = softmax.factors.shape
    observed, expected = sums = np.zeros((2, fanout, n_rows), np.float32)
    for batch in text_slices(batches):
        words, pending = _tokenize(batch["text"]), []
        for _, rows, probs, targets in softmax.predictions(
            words, softmax.units(words.hashes)
        ):
            np.add.at(
                observed.ravel(),
                (targets * n_rows + rows).ravel(),
                np.ones(rows.size, np.float32),
            )
            pending.append((rows, probs.T.copy()))
        # Accumulate one outcome at a time so that its sums stay in the CPU cache.
        for outcome in range(fanout):
            for rows, probs in pending:
                for feature_rows in rows:
                    np.add.at(expected[outcome], feature_rows, probs[outcome])
    for block, values in enumerate(sums.reshape(_GRADIENT_BLOCKS, -1)):
        yield pa.record_batch(
            {"block": [block], "sender": [sender], "sums": [values.tobytes()]}
        )


def _aggregate_event_counts(
    docs: DataFrame, softmax: Softmax, n_tasks: int
) -> np.ndarray:
    """Return the observed and expected counts for every weight.

    At most ``n_tasks`` tasks compute partial sums, which are merged per block in a tree aggregation whose depth grows
    with the number of tasks.
    """
    broadcast_softmax = docs.sparkSession.sparkContext.broadcast(tuple(softmax))
    n_rows, fanout = softmax.factors.shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_partition_events(
            batches, Softmax(*broadcast_softmax.value), TaskContext.get().partitionId()
        )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], group_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _decode_floats(sums).astype(float)
            for batch in group_batches
            for sums in batch["sums"]
        )
        block, sender = (field.as_py() for field in key)
        yield pa.record_batch(
            {
                "block": [block],
                "sender": [sender],
                "sums": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "block bigint, sender bigint, sums binary"
    partial_sums = (
        docs.select("text").coalesce(n_tasks).mapInArrow(count_partition, schema)
    )
    while n_tasks > 1:
        grouped = partial_sums.withColumn(
            "sender", F.expr(f"sender div {_FAN_IN}")
        ).groupBy("block", "sender")
        partial_sums = grouped.applyInArrow(merge_partial_sums, schema)
        n_tasks = math.ceil(n_tasks / _FAN_IN)
    with short_lived_shuffles(docs.sparkSession):
        blocks = partial_sums.toArrow()
    broadcast_softmax.destroy()
    totals = np.zeros(
        (_GRADIENT_BLOCKS, 2 * fanout * n_rows // _GRADIENT_BLOCKS), np.float32
    )
    for block, sums in zip(blocks["block"].to_pylist(), blocks["sums"], strict=True):
        totals[block] = _decode_floats(sums)
    return totals.reshape(2, fanout, n_rows).transpose(0, 2, 1)


def _decode_floats(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.float32)
