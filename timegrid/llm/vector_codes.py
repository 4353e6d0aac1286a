"""Compress embeddings to a few bytes using product quantization (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
codebook. The codebooks are trained on all vectors with k-means: each task computes partial sums per centroid, and only
those sums are shuffled. All arithmetic uses integers, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.llm.grid_cells import CellSearch
from timegrid.llm.hashing import to_list_array
from timegrid.llm.tables import unpack_row
from timegrid.session import register_pickle_by_value
from timegrid.staging import short_lived_shuffles

register_pickle_by_value(__name__)

# ``array_contains`` returns null if there is no match and a component is null, so those vectors are filtered out too.
_IS_FINITE = """NOT array_contains(embedding, float('nan'))
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')"""
# Number of components searched at once, chosen so that the search tables fit in the CPU cache.
_SLICE_COMPONENTS = 1 << 13
_CODEBOOK_SCHEMA = (
    "shape array<int>, components array<bigint>, scale bigint, cell_width bigint"
)


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, no larger than 256 vectors regardless of the number of rows.

    Attributes:
        entries: The centroids, indexed by subvector, centroid and component.
        scale: Fixed-point scale factor; a component x is stored as the integer floor(scale * x).
        cell_width: Grid cell width in scaled units. Only affects search speed.
    """

    entries: np.ndarray
    scale: int
    cell_width: int

    @property
    def length(self) -> int:
        """The dimension of the vectors that these codebooks can encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks saved by ``write``."""
        shape, components, scale, cell_width = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        )
        return cls(np.array(components, np.int64).reshape(shape), scale, cell_width)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to a new Parquet directory so that later jobs can decode codes and encode more rows.

        Fails if the directory exists, because overwriting its codebooks would invalidate the codes created with them.
        """
        row = (
            list(self.entries.shape),
            self.entries.ravel().tolist(),
            self.scale,
            self.cell_width,
        )
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).write.parquet(path)

    def sha256(self) -> str:
        """Return the SHA-256 digest of ``entries``, serialized as comma-separated decimals in row-major order."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decoded(self, code: Column | str) -> Column:
        """Reconstruct the vector for a code. Null codes, e.g. invalid vectors after an outer join, decode to null."""

        @F.arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, len(self.entries))
            components = self.entries[
                np.arange(len(self.entries)), centroid_ids
            ].ravel()
            has_code = codes.is_valid().to_numpy(zero_copy_only=False)
            return pc.if_else(
                has_code,
                to_list_array((components + 0.5) / self.scale, has_code * self.length),
                None,
            )

        return decode(code)


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    cell_width: int = 32,
) -> Codebooks:
    """Split all valid vectors into ``parts`` contiguous, equal-length subvectors and train a codebook for each.

    Centroids are initialized from the vectors with the smallest ids, so there are fewer than ``entries`` if there are
    too few vectors. Null ids sort last, and ties are broken by embedding. Each k-means iteration assigns every
    subvector to its nearest centroid (the lowest index on a tie) and updates each centroid to its cluster mean, rounded
    down. Centroids of empty clusters are unchanged.

    A vector is invalid if it is null or empty, has a null or non-finite component, or does not have the most common
    dimension divisible by ``parts``. Rows are not deduplicated. If there are no valid vectors, the codebooks are empty.
    An error is raised if components are large enough that a squared distance could overflow 64 bits.

    Args:
        vectors: Rows with ``vec_id`` and a numeric array ``embedding``. Other columns are ignored.
    """
    if not (parts >= 1 and 1 <= entries <= 256 and cell_width >= 1):
        raise ValueError(
            "There must be a part, 1 to 256 entries, and cells with a positive width."
        )
    length_counts_df = (
        vectors.filter(_IS_FINITE).groupBy(F.size("embedding").alias("length")).count()
    )
    most_common = (
        length_counts_df.filter(F.col("length") % parts == 0)
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale, cell_width)

    valid_df = vectors.filter(_is_valid_vector(most_common["length"]))
    initial_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _to_integer_subvectors(
            initial_vectors["embedding"].combine_chunks(), parts, scale
        ),
        scale,
        cell_width,
    )
    for _ in range(rounds):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Encode the vectors that match the codebook dimension and have only finite components, without a shuffle.

    Returns:
        The ``carry`` columns, followed by ``code`` (one byte per subvector) and ``error`` (the squared quantization
        error in scaled units), which overwrite input columns of the same name.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, centroid_ids, distances in _assign_centroids(batches, codebooks):
            codes = pa.array(map(bytes, centroid_ids.T.astype(np.uint8)), pa.binary())
            yield pa.record_batch(
                {"row": batch["row"], "code": codes, "error": distances.sum(axis=0)}
            )

    valid_df = vectors.filter(_is_valid_vector(codebooks.length)).select(
        F.struct(*carry).alias("row"), "embedding"
    )
    output_schema = (
        valid_df.select("row").schema.add("code", "binary").add("error", "long")
    )
    return unpack_row(valid_df.mapInArrow(encode, output_schema), "code", "error")


def _is_valid_vector(length: int) -> Column:
    return F.expr(_IS_FINITE) & (F.size("embedding") == length)


def _to_integer_subvectors(vectors: pa.ListArray, parts: int, scale: int) -> np.ndarray:
    """Convert vectors to scaled integers, indexed by subvector, row and component."""
    scaled = np.floor(vectors.flatten().to_numpy().astype(float) * scale).reshape(
        len(vectors), parts, -1
    )
    if np.abs(scaled).max() > 2**30 / math.sqrt(scaled[0].size):
        raise ValueError(
            "A component is too large for exact distances; choose a smaller scale."
        )
    return np.ascontiguousarray(scaled.transpose(1, 0, 2), np.int64)


def _assign_centroids(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their subvectors, nearest centroid ids and distances, indexed by subvector and row."""
    searchers = [
        CellSearch(centroids, codebooks.cell_width) for centroids in codebooks.entries
    ]
    for batch in batches:
        chunk_size = max(_SLICE_COMPONENTS // codebooks.entries.shape[2], 64)
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            subvectors = _to_integer_subvectors(
                chunk["embedding"], len(searchers), codebooks.scale
            )
            centroid_ids, distances = np.stack(
                list(map(CellSearch.nearest, searchers, subvectors)), axis=1
            )
            yield chunk, subvectors, centroid_ids, distances


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. The last element of each centroid's sums holds its cluster size."""
    n_subvectors, n_centroids, subvector_dim = codebooks.entries.shape
    shape = (n_subvectors, n_centroids, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for _, subvectors, centroid_ids, _ in _assign_centroids(batches, codebooks):
            np.add.at(
                sums,
                (np.arange(n_subvectors)[:, None], centroid_ids),
                np.insert(subvectors, subvector_dim, 1, axis=2),
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"position": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    partial_sums_df = vectors.mapInArrow(
        compute_partial_sums, "position bigint, total bigint"
    )
    with short_lived_shuffles(vectors.sparkSession):
        sparse_totals = (
            partial_sums_df.groupBy("position")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
    totals = np.zeros(shape, np.int64)
    totals.ravel()[sparse_totals["position"].to_numpy()] = sparse_totals[
        "total"
    ].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )
