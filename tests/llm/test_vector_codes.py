"""Tests for product quantisation with cached grid cells against brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpora import table
from timegrid.llm.grid_cells import CellSearch
from timegrid.llm.queries import embedding_codes
from timegrid.llm.vector_codes import Codebooks, encode_vectors, train_codebooks


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force(ids, vectors, labels):
    """Compute the expected rows with plain k-means. The vectors must be valid and sorted by ID."""
    codes, errors, codebook_values = [], 0, []
    for points in np.hsplit(
        np.floor(np.array(vectors, float) * 1024).astype(np.int64), 4
    ):
        centroids = points[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codes.append(pairwise_squared_distances(points, centroids).argmin(axis=1))
        errors, codebook_values = (
            errors + pairwise_squared_distances(points, centroids).min(axis=1),
            codebook_values + centroids.ravel().tolist(),
        )
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    hex_codes = (
        "".join(f"{cluster:02x}" for cluster in code)
        for code in zip(*codes, strict=True)
    )
    return [
        (*row, error_by_label[label], digest)
        for *row, label in zip(ids, hex_codes, errors, labels, strict=True)
    ]


@pytest.mark.parametrize(("width", "slots"), [(1, 64), (4, 2), (4, 4096), (1000, 8)])
def test_search_is_exact_with_ties_for_any_cell_width_and_cache_size(width, slots):
    rng = np.random.default_rng(width)
    centroids = rng.integers(-9, 9, (40, 3)).repeat(2, axis=0)
    points = rng.integers(-12, 12, (900, 3))
    search = CellSearch(centroids, width, slots)
    for batch in np.split(points, 3):
        distances = pairwise_squared_distances(batch, centroids)
        np.testing.assert_array_equal(
            search.nearest(batch), [distances.argmin(axis=1), distances.min(axis=1)]
        )


@pytest.mark.parametrize("offset", [0, 2**27], ids=["near zero", "where doubles round"])
@pytest.mark.parametrize(("axes", "width"), [(1, 1), (2, 2), (3, 7), (16, 4)])
def test_cell_candidates_are_exactly_the_non_dominated_centroids(axes, width, offset):
    rng = np.random.default_rng(axes)
    centroids = rng.integers(-20, 20, (60, axes)) + offset
    cells = (rng.integers(-25, 25, (500, axes)) + offset) // width
    low = cells[:, None] * width
    high = low + width - 1
    min_distances = ((centroids.clip(low, high) - centroids) ** 2).sum(axis=2)
    max_distances = np.maximum((low - centroids) ** 2, (high - centroids) ** 2).sum(
        axis=2
    )
    np.testing.assert_array_equal(
        CellSearch(centroids, width).candidates(cells),
        min_distances <= max_distances.min(axis=1)[:, None],
    )


def test_cells_are_computed_once_and_prune_most_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 1024, (256, 2))
    points = rng.integers(0, 1024, (20_000, 2))
    search = CellSearch(centroids, cell_width=64, slots=1 << 20)
    for batch in np.split(points, 10):
        search.nearest(batch)
    assert (
        search.cells_worked_out == 16 * 16
        and search.distances_measured < 0.05 * len(centroids) * len(points)
    )


def test_sample_matches_reference_k_means(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = brute_force(
        embeddings.vec_id, embeddings.embedding.tolist(), embeddings.label
    )
    assert sorted(embedding_codes(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("size", [9, 700])
def test_handles_ties_null_labels_and_invalid_vectors(spark, tmp_path, size):
    rng = np.random.default_rng(size)
    valid_vectors = (rng.integers(-3, 4, (size, 12)) / 700).tolist()
    invalid_vectors = [
        None,
        [],
        [0.5] * 8,
        [0.5] * 13,
        *([0.5] * 11 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    labels = [[None, 1, 2][i % 3] for i in range(len(invalid_vectors) + size)]
    df = table(
        spark,
        vec_id=range(-len(invalid_vectors), size),
        embedding=invalid_vectors + valid_vectors,
        label=labels,
        code=labels,
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(embedding_codes(spark, str(tmp_path)).collect()) == brute_force(
        range(size), valid_vectors, labels[-size:]
    )


def test_duplicate_rows_and_null_ids_round_trip(spark):
    vectors = [[0.25, -1.0], [0.25, -1.0], [3.0, 0.0]]
    df = table(
        spark,
        vec_id=[1, 1, None],
        embedding=vectors,
        error=["replaced"] * 3,
        row=["extra"] * 3,
    )
    codebooks = train_codebooks(df, parts=2, rounds=1)
    rows = (
        encode_vectors(df, codebooks, carry=["*"])
        .withColumn("back", codebooks.decoded("code"))
        .collect()
    )
    assert sorted(row.code.hex() for row in rows) == ["0000", "0000", "0202"]
    assert {(row.error, row.row) for row in rows} == {(0, "extra")}
    assert all(row.back == pytest.approx(row.embedding, abs=1 / 1024) for row in rows)
    with pytest.raises(PythonException, match="too large"):
        encode_vectors(
            table(spark, vec_id=[1], embedding=[[1e30, 0.0]]), codebooks
        ).collect()


@pytest.mark.parametrize("usable", [[[1.0, 2.0], [3.0, 4.0]], []])
def test_null_code_decodes_to_null(spark, usable):
    df = table(
        spark, vec_id=range(len(usable) + 2), embedding=[[np.nan, 1.0], *usable, None]
    )
    codebooks = train_codebooks(df, parts=2, rounds=0, scale=1)
    joined_df = df.join(encode_vectors(df, codebooks), "vec_id", "left").coalesce(1)
    decoded = [
        vector
        for _, vector in sorted(
            joined_df.select("vec_id", codebooks.decoded("code")).collect()
        )
    ]
    assert decoded == [None, *(np.array(usable) + 0.5).tolist(), None]


@pytest.mark.parametrize("size", [0, 30])
def test_saved_codebooks_round_trip_and_are_never_overwritten(spark, tmp_path, size):
    df = table(
        spark,
        vec_id=range(40),
        embedding=np.random.default_rng(1).normal(size=(40, 6)).tolist(),
    )
    trained = train_codebooks(
        df.where(f"vec_id < {size}"),
        parts=3,
        entries=5,
        rounds=1,
        scale=100,
        cell_width=8,
    )
    path = str(tmp_path / "codebooks")
    trained.write(spark, path)
    loaded = Codebooks.read(spark, path)
    np.testing.assert_equal(vars(loaded), vars(trained))
    assert sorted(encode_vectors(df, loaded).collect()) == sorted(
        encode_vectors(df, trained).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        trained.write(spark, path)


def test_empty_table(spark):
    empty_df = table(spark, vec_id=[1], embedding=[[1.0] * 4]).limit(0)
    assert encode_vectors(empty_df, train_codebooks(empty_df)).collect() == []
