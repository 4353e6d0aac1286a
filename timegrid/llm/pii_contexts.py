"""Learn from the corpus which context words predict PII, in order to detect spans that every labeler misses.

Labelers that look only at a span's value have roughly the same recall in any context. A hashed context in which they
fire significantly more often than chance therefore indicates PII, and its firing rate divided by that recall estimates
the probability that a span in that context is PII (Yarowsky, 1995; Elkan and Noto, 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_SLOTS = 1 << 16
# Context features: the last word before a span, the last two words before it, and the first word after it.
_CONTEXT_PATTERNS = (
    ("before", r"\S*+\s*+\z"),
    ("before", r"(?:\S++\s++)?\S*+\s*+\z"),
    ("after", r"\A\s*+\S*+"),
)
# Significance thresholds for a context: the number of distinct known PII values in it, and the z-score of that count.
_LEAST_KNOWN_VALUES, _LEAST_DEVIATIONS = 5, 3
# Lower bound on the labelers' estimated recall, so that a few spurious votes do not inflate the probabilities.
_MIN_KNOWN_FRACTION = 0.1


@dataclass(frozen=True)
class ContextModel:
    """Lookup table of the percentage of spans that are PII per context hash slot; empty if no slot is significant."""

    percentages: bytes = b""

    def probability(self, slots: Column) -> Column:
        """Return the highest PII probability among a span's context ``slots``."""
        lookup_table = F.lit(self.percentages)
        slot_percentages = F.transform(
            slots,
            lambda slot: F.ascii(F.substring(lookup_table, slot + 1, 1).cast("string")),
        )
        return F.array_max(slot_percentages) / 100


def hash_contexts(match: Column, finder_index: int) -> Column:
    """Hash the context words in a match's ``before`` and ``after`` fields to an array of slots."""
    words = (
        F.lower(F.regexp_extract(match[side], pattern, 0))
        for side, pattern in _CONTEXT_PATTERNS
    )
    return F.array(
        *(
            F.pmod(F.hash(F.lit(finder_index), F.lit(i), word), CONTEXT_SLOTS)
            for i, word in enumerate(words)
        )
    )


def fit_context_model(candidates: DataFrame, is_known_pii: Column) -> ContextModel:
    """Fit a context model on all candidates (``finder``, ``value_hash``, ``contexts``).

    ``is_known_pii`` must depend only on the span's value. Values are deduplicated per context, so duplicate documents
    add no evidence. One row per finder and slot is collected to the driver.
    """
    occurrences = candidates.select(
        "finder",
        "value_hash",
        is_known_pii.alias("known"),
        F.explode("contexts").alias("slot"),
    )
    slot_counts = (
        occurrences.distinct()
        .groupBy("finder", "slot")
        .agg(F.count("*"), F.count_if("known"))
        .collect()
    )
    table = np.array(slot_counts, np.int64).reshape(-1, 4)
    percentages = np.zeros(CONTEXT_SLOTS, np.uint8)
    for finder_index in np.unique(table[:, 0]):
        _, slots, value_counts, known_counts = table[table[:, 0] == finder_index].T
        base_rate = known_counts.sum() / value_counts.sum()
        is_significant = (
            known_counts - value_counts * base_rate
            > _LEAST_DEVIATIONS * np.sqrt(value_counts * base_rate * (1 - base_rate))
        )
        is_significant &= known_counts >= _LEAST_KNOWN_VALUES
        if is_significant.any():
            rates = known_counts[is_significant] / value_counts[is_significant]
            recall = max(
                np.average(rates, weights=known_counts[is_significant]),
                _MIN_KNOWN_FRACTION,
            )
            np.maximum.at(
                percentages,
                slots[is_significant],
                np.minimum(100 * rates / recall, 95).astype(np.uint8),
            )
    return ContextModel(percentages.tobytes().rstrip(b"\0"))
