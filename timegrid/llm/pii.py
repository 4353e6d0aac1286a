"""Detect PII using weak supervision (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates each labeler's
reliability from their agreement across the corpus, with no hand-labelled data. The resulting labels train a logistic
classifier on the votes and span shape features, which makes the final decision. When all labelers abstain, it falls
back on hashed context words, whose weights are learned from the same labels.

Executors run only built-in functions. Votes and shape features are a few flags, so Spark aggregates the corpus to one
count per combination. That table is bounded in size and sufficient to fit both models exactly. Contexts are aggregated
the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.llm.arrays import let, running, extract_spans
from timegrid.llm.pii_contexts import ContextModel, fit_context_model
from timegrid.llm.pii_gazetteers import find_candidates_with_gazetteer
from timegrid.llm.pii_labelers import (
    FINDERS,
    KINDS,
    PRIOR_RELIABILITY,
    SHAPE_FEATURES,
    VALUE_LABELERS,
    find_candidate_spans,
)
from timegrid.llm.tables import unpack_row
from timegrid.models.arrays import array_literal
from timegrid.staging import staged

# Strength of the prior reliabilities, as a pseudo-count of votes.
_PRIOR_VOTES = 50
# Initial log odds of a candidate on which every labeler abstains.
_ABSTAIN_LOG_ODDS = -1.0
# L2 regularisation strength, which shrinks the classifier towards the weighted vote.
_SHRINKAGE = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """Per-finder labeler ``reliabilities`` and logistic ``weights`` for the intercept, votes and shape features."""

    reliabilities: np.ndarray
    weights: np.ndarray
    contexts: ContextModel = ContextModel()

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        features = F.concat(F.array(F.lit(1)), candidate["votes"], candidate["shapes"])
        feature_prob = 1 / (
            1 + F.exp(-_weighted_sum(self.weights, candidate["finder"], features))
        )
        all_abstain = F.forall(candidate["votes"], lambda vote: vote == 0)
        return F.greatest(
            feature_prob,
            F.when(all_abstain, self.contexts.probability(candidate["contexts"])),
        )

    def with_contexts_of(self, candidates: DataFrame) -> SpanClassifier:
        """Return a copy with a fitted context model, using the value labelers' weighted vote as positive labels."""
        value_weights = _logit(self.reliabilities) * np.isin(
            list(PRIOR_RELIABILITY), VALUE_LABELERS
        )
        is_known_pii = _weighted_sum(value_weights, F.col("finder"), F.col("votes")) > 0
        return replace(self, contexts=fit_context_model(candidates, is_known_pii))


def find_personal_data(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    threshold: float = 0.5,
    names: Collection[str] | DataFrame = (),
) -> DataFrame:
    """Fit a span classifier on all of ``docs`` and use it to detect PII in the full text of each document.

    Email addresses, valid IPv4 addresses, Luhn-valid card numbers of 16 to 19 digits and international phone numbers
    are marked ``certain`` and reported regardless of the classifier's score. The classifier adds spelled-out addresses,
    other card numbers, national phone numbers, social security numbers, IBANs, secrets and names, unless they are
    contained in another span. ``names`` extends the small built-in gazetteer of given names and surnames. It is either
    a small collection or a DataFrame of any size with a ``name`` column.

    Null or empty texts have no spans. Duplicate rows produce duplicate results, and each one counts in the fit. If
    there are no candidates, the prior reliabilities are used. Columns other than ``text`` and ``carry`` are ignored.

    Returns:
        The ``carry`` columns and ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end exclusive),
        ``certain`` and ``probability``, sorted by kind in ``KINDS`` order and then by start.
    """
    texts = docs.select(F.struct(*carry).alias("row"), "text")
    if isinstance(names, DataFrame):
        doc_candidates = find_candidates_with_gazetteer(texts, names)
    else:
        doc_candidates = staged(
            texts.select(
                "row", find_candidate_spans(F.col("text"), names).alias("found")
            ),
            "spans",
        )
    candidates = doc_candidates.select(F.inline("found"))
    classifier = fit_span_classifier(candidates).with_contexts_of(candidates)
    return unpack_row(
        doc_candidates.withColumn(
            "spans", _select_accepted_spans(F.col("found"), classifier, threshold)
        ),
        "spans",
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit labeler reliabilities and classifier weights per finder from ``finder``, ``votes`` and ``shapes``."""
    combination_counts = (
        candidates.groupBy("finder", "votes", "shapes").count().collect()
    )
    rows = sorted(
        [finder, count, 1, *votes, *shapes]
        for finder, votes, shapes, count in combination_counts
    )
    table = np.array(rows, float).reshape(
        -1, 3 + len(PRIOR_RELIABILITY) + len(SHAPE_FEATURES)
    )
    reliabilities, weights = [], []
    for finder_index in range(len(FINDERS)):
        finder_rows = table[table[:, 0] == finder_index]
        counts = finder_rows[:, 1]
        features = finder_rows[:, 2:]
        reliabilities.append(
            _estimate_reliabilities(features[:, 1 : -len(SHAPE_FEATURES)], counts)
        )
        weights.append(_train_classifier(features, counts, _logit(reliabilities[-1])))
    return SpanClassifier(np.array(reliabilities), np.array(weights))


def build_masking_edits(spans: Column) -> Column:
    """Build sorted, non-overlapping edits (``start``, ``end``, ``replacement``) that mask each span as ``[KIND]``."""

    def build_edit(span: Column, max_prev_end: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        start = F.greatest(span["start"], max_prev_end)
        return F.struct(
            start.alias("start"), span["end"].alias("end"), tag.alias("replacement")
        )

    return F.filter(
        _map_spans_in_order(spans, build_edit), lambda edit: edit["start"] < edit["end"]
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Apply the edits from ``build_masking_edits`` to the text. A null text stays null."""

    def apply_edits(edits: Column) -> Column:
        starts = F.array_prepend(edits["end"], 0)
        ends = F.array_append(edits["start"], F.length(text))
        unmasked_spans = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        pieces = F.zip_with(
            extract_spans(text, unmasked_spans),
            edits["replacement"],
            lambda segment, tag: F.concat_ws("", segment, tag),
        )
        return F.array_join(pieces, "")

    return F.when(
        F.size(spans) > 0, let(build_masking_edits(spans), apply_edits)
    ).otherwise(text)


def _weighted_sum(weights: np.ndarray, finder: Column, features: Column) -> Column:
    terms = F.zip_with(
        array_literal(weights)[finder],
        features,
        lambda weight, feature: weight * feature,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation.

    Assumes independent labelers and a uniform class prior, under which single-vote candidates carry no information.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    prior = np.array(list(PRIOR_RELIABILITY.values()))
    previous, current = np.zeros_like(prior), prior
    while np.abs(current - previous).max() > 1e-7:
        pii_prob = _sigmoid(votes @ _logit(current))[:, None]
        expected_correct = counts @ np.where(
            votes > 0, pii_prob, (votes < 0) * (1 - pii_prob)
        )
        estimate = (expected_correct + _PRIOR_VOTES * prior) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = current
        current = estimate.clip(0.5, 0.99)
    return current


def _train_classifier(
    features: np.ndarray, counts: np.ndarray, vote_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on each candidate's most likely label, weighted by the confidence in that label."""
    label_model_weights = np.concatenate(
        [[0], vote_weights, np.zeros(len(SHAPE_FEATURES))]
    )
    pii_prob = _sigmoid(features @ label_model_weights)
    sample_weights = counts * np.abs(2 * pii_prob - 1)
    sample_weights /= sample_weights.sum() + _PRIOR_VOTES
    initial_weights = np.concatenate([[_ABSTAIN_LOG_ODDS], label_model_weights[1:]])
    weights = initial_weights
    gradient = np.ones_like(initial_weights)
    # Gradient descent converges: the loss is strictly convex and the step is below the inverse of its maximum curvature.
    while np.abs(gradient).max() > 1e-9:
        errors = _sigmoid(features @ weights) - (pii_prob > 0.5)
        gradient = (sample_weights * errors) @ features + _SHRINKAGE * (
            weights - initial_weights
        )
        weights = weights - gradient / (len(initial_weights) / 4 + _SHRINKAGE)
    return weights


def _sort_spans(spans: Column, key_fn: Callable[[Column], Sequence[Column]]) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(F.array(*key_fn(span)).alias("keys"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _map_spans_in_order(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort spans by start, longest first on ties, and call ``func`` with each span and the maximum preceding end."""

    def map_sorted(sorted_spans: Column) -> Column:
        return F.zip_with(sorted_spans, running(sorted_spans["end"], F.greatest), func)

    return let(
        _sort_spans(spans, lambda span: (span["start"], -span["end"])), map_sorted
    )


def _select_accepted_spans(
    candidates: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            F.lit([finder.kind for finder in FINDERS])[candidate["finder"]].alias(
                "kind"
            ),
            *(candidate[name].alias(name) for name in ("start", "end", "certain")),
            classifier.probability(candidate).alias("probability"),
        )

    accepted = F.filter(
        F.transform(candidates, score_candidate),
        lambda span: span["certain"] | (span["probability"] > threshold),
    )
    deduplicated = _map_spans_in_order(
        accepted,
        lambda span, max_prev_end: F.when(
            span["certain"] | (span["end"] > max_prev_end), span
        ),
    )
    kinds = F.lit(list(KINDS))
    return _sort_spans(
        F.array_compact(deduplicated),
        lambda span: (F.array_position(kinds, span["kind"]), span["start"]),
    )
