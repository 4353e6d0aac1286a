"""Benchmark overlap criteria and lossless spaced-seed masks for detecting overlaps (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's ``#`` positions and ignores those at its ``-`` positions, so it tolerates
substitutions that would break every contiguous n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for detecting overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    An item's *span* is the window length, or the item length if shorter. Shorter spans allow proportionally fewer
    substitutions, rounded down. By default, items of 7 to 12 words allow one, and shorter items must match exactly.

    Attributes:
        masks: Masks for a full window. At least one seed must match regardless of where the substitutions occur.
        short_masks: Masks for shorter spans that allow substitutions, used where they are lossless. All other short
            spans use a contiguous n-gram.
    """

    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")
    window: int = 13
    substitutions: int = 2
    short_masks: tuple[str, ...] = ("#####", "##-###", "###-##")

    def __post_init__(self) -> None:
        if not _masks_are_lossless(self.masks, self.window, self.substitutions):
            raise ValueError(
                "The masks can miss a window with that many substitutions."
            )
        if self.lead + self.window > 63:
            raise ValueError("The window is too long for masks this short.")

    def equal_words(self, span: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of words that must match in a span."""
        return span - span * self.substitutions // self.window

    @cached_property
    def masks_by_span(self) -> dict[int, tuple[str, ...]]:
        """The masks for each span length from one word to a full window."""

        def select_masks(span: int) -> tuple[str, ...]:
            max_mismatches = span - self.equal_words(span)
            if max_mismatches and _masks_are_lossless(
                self.short_masks, span, max_mismatches
            ):
                return self.short_masks
            return ("#" * (span // (max_mismatches + 1)),)

        return {
            **{span: select_masks(span) for span in range(1, self.window)},
            self.window: self.masks,
        }

    @cached_property
    def lead(self) -> int:
        """The maximum number of words by which a span can start before its seed.

        A seed's *context* is these leading words plus one window starting at the seed.
        """
        return max(
            span - 1 - offsets_of(mask)[-1]
            for span, masks in self.masks_by_span.items()
            for mask in masks
        )

    def completions(self, mask: str, span: int) -> np.ndarray:
        """Return all minimal sets of context positions that contain the seed and prove an overlap, as 0/1 rows."""
        seed_positions = {self.lead + offset for offset in offsets_of(mask)}
        position_sets = {
            frozenset((*seed_positions, *extra_positions))
            for start in range(max(seed_positions) + 1 - span, self.lead + 1)
            for extra_positions in combinations(
                set(range(start, start + span)) - seed_positions,
                max(self.equal_words(span) - len(seed_positions), 0),
            )
        }
        rows = [
            [i in positions for i in range(self.lead + self.window)]
            for positions in position_sets
        ]
        return np.array(rows, np.uint64).reshape(-1, self.lead + self.window)


def offsets_of(mask: str) -> list[int]:
    """Return the offsets of a mask's ``#`` positions, relative to the first one."""
    return [offset for offset, char in enumerate(mask.strip("-")) if char == "#"]


def _masks_are_lossless(masks: tuple[str, ...], span: int, max_mismatches: int) -> bool:
    seeds = [
        {shift + offset for offset in offsets}
        for offsets in map(offsets_of, masks)
        for shift in range(span - offsets[-1])
    ]
    return all(
        any(seed.isdisjoint(mismatches) for seed in seeds)
        for mismatches in combinations(range(span), max_mismatches)
    )
