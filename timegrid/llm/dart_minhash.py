"""DartMinHash signatures of weighted word shingles (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each shingle's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart hits a text
if it falls below the shingle's weight in that text. Each dart is assigned to one signature coordinate, which stores
the minimum rank of its hits. Two texts match in a coordinate with probability equal to their weighted Jaccard
similarity. Only low-rank darts are generated, so a text with n shingles costs about n + k log k hashes, not n * k.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from timegrid.llm.hashing import expand_runs, hash_columns, run_offsets
from timegrid.llm.words import LOWERCASE_TABLE, split_words
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Inverse CDF lookup table that maps 16 random bits to the Poisson-distributed dart count of a unit-area region.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


class Shingles(NamedTuple):
    """Each text's distinct shingles as a ragged array: flattened hashes, their frequencies, and the count per text."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values by text."""
        return np.add.reduceat(values, run_offsets(self.counts))

    def fingerprints(self) -> np.ndarray:
        """Return one hash per text, equal for texts with the same shingles and weights."""
        return self.sum_per_text(hash_columns([self.hashes, self.weights])).view(
            np.int64
        )

    def occurrences(self) -> np.ndarray:
        """Return one hash per shingle occurrence. Their Jaccard similarity equals the texts' weighted Jaccard."""
        shingle_idx, occurrence_idx = expand_runs(self.weights)
        return hash_columns([self.hashes[shingle_idx], occurrence_idx]).view(np.int64)


def count_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Count the word n-grams in each text. A text shorter than ``ngram_size``, even if empty, yields one shingle."""
    words = split_words(texts, LOWERCASE_TABLE).ended_by(0)
    sizes = np.maximum(words.counts - ngram_size, 1)
    text_idx, positions = expand_runs(sizes)
    hashes = hash_columns(words.shifted(i, 0) for i in range(ngram_size))[
        run_offsets(words.counts)[text_idx] + positions
    ]
    for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1]):
        text_hashes.sort()
    run_starts = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.bincount(text_idx[run_starts]),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Return each text's signature: the minimum dart rank in each of ``size`` coordinates."""
    # Strip s covers the weights from 2 ** s - 1 to 2 ** (s + 1) - 1, so even a high-weight shingle needs few strips.
    shingle_idx, strip_levels = expand_runs(np.frexp(shingles.weights)[1])
    seeds, heights = hash_columns([shingles.hashes[shingle_idx], strip_levels]), (
        1 << strip_levels
    ).astype(float)
    coverage = (shingles.weights[shingle_idx] + 1 - heights) / heights
    text_idx = expand_runs(shingles.counts)[0][shingle_idx]

    min_ranks = np.full((len(shingles.counts), size), np.inf)
    rank_limits = size * (math.log(size) + 2) / shingles.sum_per_text(shingles.weights)
    while len(text_idx):
        strip_idx, ranks, coordinates = _generate_darts(
            seeds, heights, coverage, rank_limits[text_idx], size
        )
        np.minimum.at(
            min_ranks.ravel(), text_idx[strip_idx] * size + coordinates, ranks
        )
        is_pending = np.isinf(min_ranks).any(axis=1)[text_idx]
        seeds, heights, coverage, text_idx = (
            values[is_pending] for values in (seeds, heights, coverage, text_idx)
        )
        rank_limits *= 2
    return min_ranks


def _generate_darts(
    seeds: np.ndarray,
    heights: np.ndarray,
    coverage: np.ndarray,
    rank_limits: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, rank and coordinate of each dart within its strip's covered fraction and rank limit."""
    strip_idx, region_numbers = expand_runs(
        np.ceil(rank_limits * heights).astype(np.int64)
    )
    region_hashes = hash_columns([seeds[strip_idx], region_numbers])
    region_idx, dart_numbers = expand_runs(
        _POISSON_DART_COUNTS[(region_hashes >> 48).view(np.int64)]
    )
    darts = hash_columns([region_hashes[region_idx], dart_numbers]).view(np.int64)
    strip_idx = strip_idx[region_idx]
    # Dart hash layout: 32 bits for the rank within the region, 16 for the height and 16 for the coordinate.
    ranks = (region_numbers[region_idx] + (darts & 0xFFFFFFFF) * 2.0**-32) / heights[
        strip_idx
    ]
    hits = np.flatnonzero(
        (ranks < rank_limits[strip_idx])
        & (((darts >> 32) & 0xFFFF) < coverage[strip_idx] * 0x10000)
    )
    return strip_idx[hits], ranks[hits], (((darts[hits] >> 48) & 0xFFFF) * size) >> 16
