"""Vectorized tokenization of text batches into word hashes, without creating a Python object per word.

Words and word sequences are compared by 64-bit hashes throughout the package.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timegrid.llm.hashing import expand_runs, hash_columns, mix, run_offsets
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Limit how much a task processes at once, so its arrays stay small regardless of Spark's batch size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256


def _build_translation_table(separators: str, lower: bool) -> bytes:
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Byte translation tables for tokenization: any byte mapped to a space is a word separator.
CASE_SENSITIVE_TABLE = _build_translation_table(string.whitespace, lower=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The concatenated word hashes of a batch of texts, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ended_by(self, end_token: int) -> HashedWords:
        """Append the hash ``end_token`` to every text as an extra word."""
        return HashedWords(
            np.insert(self.hashes, np.cumsum(self.counts), end_token), self.counts + 1
        )

    def shifted(self, offset: int, fill_value: int) -> np.ndarray:
        """Return the hash ``offset`` words ahead (behind if negative) in the same text, or else ``fill_value``."""
        result = np.roll(self.hashes, -offset)
        text_idx, pos = expand_runs(np.minimum(self.counts, abs(offset)))
        result[
            run_offsets(self.counts)[text_idx]
            + (pos if offset < 0 else self.counts[text_idx] - 1 - pos)
        ] = fill_value
        return result


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into slices of bounded size. Individual texts are never split."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
            SLICE_BYTES // SLICE_ROWS,
        )
        starts = np.flatnonzero(np.diff(run_offsets(sizes) // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch[start:end]


def split_words(
    texts: pa.Array, translation_table: bytes, suffix_bits: int = 0
) -> HashedWords:
    """Tokenize each text and hash its words. A null text has no words.

    The lowest ``suffix_bits`` of a hash depend only on the word's last three bytes.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = (
        b" "
        + padded.buffers()[2][: offsets[-1]].to_pybytes().translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return hash_columns(
            [
                uint64_view[positions] & _BYTE_MASKS[np.minimum(bytes_left, 8)],
                bytes_left,
            ]
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_runs((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[word_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        mix(
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
        ),
    )
    if suffix_bits:
        suffix_lengths = np.minimum(lengths, 3)
        hashes = (hashes << suffix_bits) | (
            hash_chunks(ends - suffix_lengths, suffix_lengths) >> (64 - suffix_bits)
        )
    return HashedWords(hashes, np.diff(np.searchsorted(starts, offsets + 1)))
