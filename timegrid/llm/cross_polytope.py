"""Multiprobe cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform. Its hash is the nearest vertex
of the cross-polytope: the axis and sign of its largest component. Several hashes are combined into one code per table.
Additional probes use the codes of the next nearest vertices, whose buckets most likely hold the vector's neighbours.

A vector's *sketch* (SimHash) records which side of 128 random hyperplanes it lies on. Each bit differs between two
vectors with probability angle / pi (Charikar, 2002), so 16 bytes are enough to filter out most false bucket collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from timegrid.llm.hashing import hash_columns
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectors are padded to at least this dimension; below it, Hadamard rounds approximate a random rotation poorly.
_MIN_DIMENSIONS = 32
# Number of nearest vertices per hash used to generate probes.
_NUM_VERTICES = 4
# Vectors with more than 2 ** 8 dimensions get extra tables for each doubling of the dimension.
_SHORT_LENGTH_BITS, _TABLES_PER_DOUBLING = 8, 5
_MAX_BUFFER_FLOATS = 1 << 18
SKETCH_BITS = 128


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """A cross-polytope locality-sensitive hash family.

    Attributes:
        tables: Number of independent hash tables.
        hashes: Number of rotations per table. Each reduces random collisions by a factor of twice the dimension.
        probes: Number of buckets a vector probes in each table, including its primary bucket.
        seed: Random seed for the rotations and hyperplanes.
    """

    tables: int = 16
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    @classmethod
    def for_length(cls, dim: int) -> CrossPolytopeLSH:
        """Create a family with enough tables for ``dim`` dimensions, since per-table recall drops as ``dim`` grows."""
        return cls(
            tables=cls.tables
            + _TABLES_PER_DOUBLING * max((dim - 1).bit_length() - _SHORT_LENGTH_BITS, 0)
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash the rows of a matrix to 32-bit codes of shape (vector, table, probe). Probe 0 is the primary bucket."""
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_DIMENSIONS)
        draws = hash_columns(
            [np.arange(3 * padded_dim * self.hashes * self.tables)], self.seed + 1
        )
        signs = np.where(draws >> 63, np.float32(1), np.float32(-1)).reshape(
            3, padded_dim, self.hashes, self.tables, 1
        )
        chunk_size = max(_MAX_BUFFER_FLOATS // signs[0].size, 1)
        chunks = (
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        )
        return np.concatenate(
            [
                self._nearest_codes(_rotate(chunk, signs), vectors.shape[1])
                for chunk in chunks
            ]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's SimHash sketch as two 64-bit words.

        Uses Gaussian hyperplanes because the signs of Hadamard rotations are not independent in low dimensions.
        """
        hyperplanes = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], SKETCH_BITS)
        )
        return np.packbits(vectors @ hyperplanes < 0, axis=1).view(np.uint64)

    def _nearest_codes(self, rotated: np.ndarray, dim: int) -> np.ndarray:
        axes = _top_k_axes(rotated)
        components = np.take_along_axis(rotated, axes, axis=-1)
        vertices = 2 * axes + (components < 0)
        distances = (np.abs(components[..., :1]) - np.abs(components)) ** 2

        # Beam search: for each hash, extend every partial code by every vertex and keep the lowest-cost codes.
        shape = (*rotated.shape[1:3], -1)
        codes = np.full((*shape[:2], 1), dim, np.uint64)
        costs = np.zeros((*shape[:2], 1), np.float32)
        for vertex, distance in zip(vertices, distances, strict=True):
            costs = (costs[..., None] + distance[..., None, :]).reshape(shape)
            codes = hash_columns(
                np.broadcast_arrays(codes[..., None], vertex[..., None, :])
            ).reshape(shape)
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return codes.astype(np.int32)


def max_hamming_distance(cosine: float, false_negative_rate: float = 1e-5) -> int:
    """Return the sketch Hamming distance that pairs at ``cosine`` exceed at a rate of at most ``false_negative_rate``."""
    p_flip = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    p_tail = 1.0
    for bits in range(SKETCH_BITS):
        p_tail -= (
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if p_tail <= false_negative_rate:
            return bits
    return SKETCH_BITS


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unnormalized Hadamard transform in place along the first axis, whose length must be a power of two."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply the pseudo-random rotations and return an array of shape (hash, vector, table, axis)."""
    values = np.zeros((*signs.shape[1:4], len(vectors)), np.float32)
    values[: vectors.shape[1]] = vectors.T[:, None, None, :]
    for round_signs in signs:
        values *= round_signs
        hadamard_transform(values)
    return np.ascontiguousarray(values.transpose(1, 3, 2, 0))


def _top_k_axes(rotated: np.ndarray) -> np.ndarray:
    """Return each rotation's top axes by descending magnitude. A few argmax passes are far cheaper than sorting."""
    magnitudes, top_axes = np.abs(rotated), []
    for _ in range(_NUM_VERTICES):
        top_axes.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, top_axes[-1], -1, axis=-1)
    return np.concatenate(top_axes, axis=-1)
