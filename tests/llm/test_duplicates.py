"""Test near-duplicate detection for texts and embeddings against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    preserves_extra_columns,
    make_word_sampler,
    find_connected_components,
    split_lowercase_words,
    table,
)
from timegrid.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytopeLSH,
    hadamard_transform,
    max_hamming_distance,
)
from timegrid.llm.dart_minhash import Shingles, compute_signatures
from timegrid.llm.embedding_duplicates import link_similar_vectors
from timegrid.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def shingles(text):
    words = split_lowercase_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def sample_vectors_at_cosine(rng, vectors, cosines):
    """Sample unit vectors with the given cosine similarities to the rows of ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def sketch_distances(left, right):
    return np.bitwise_count(
        CrossPolytopeLSH().sketches(left) ^ CrossPolytopeLSH().sketches(right)
    ).sum(axis=1)


@pytest.mark.parametrize(("elements", "heaviest"), [(1, 9), (8, 500), (3000, 3)])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(
    elements, heaviest
):
    rng = np.random.default_rng(elements)
    hashes = rng.integers(2**63, size=elements, dtype=np.uint64)
    weights = rng.integers(1, heaviest, (2, elements))
    signatures = compute_signatures(
        Shingles(np.tile(hashes, 2), weights.ravel(), np.full(2, elements)), 4000
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.025
    )
    assert (
        compute_signatures(Shingles(hashes, weights[1], np.array([elements])), 4000)
        == signatures[1]
    ).all()


def test_clusters_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(2)
    sample_words = make_word_sampler("abcdefg")

    def perturb(words, num_changes):
        positions = set(rng.sample(range(len(words)), num_changes))
        return [
            sample_words(1)[0] + "z" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_doc = sample_words(150)
    shared_prefix = sample_words(70)
    chain = [sample_words(120)]
    threshold_doc = sample_words(14)
    for _ in range(12):
        chain.append(perturb(chain[-1], 2))
    tokenized_docs = [
        *(perturb(base_doc, rng.randrange(6)) for _ in range(80)),
        *(shared_prefix + sample_words(25) for _ in range(40)),
        *chain,
    ]
    texts = [
        *map(
            " ".join,
            [*tokenized_docs, threshold_doc, threshold_doc[:12], ["again"] * 2000],
        ),
        "\n".join(base_doc).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if 5 * (a & b).total() >= 4 * (a | b).total()
    ]
    expected = find_connected_components(len(texts), edges)

    rows_by_id = index_by_id(
        cluster_near_duplicates(documents(spark, texts), block_shingles=4000)
    )
    assert [rows_by_id[doc_id].class_id for doc_id in range(len(texts))] == expected
    assert all(
        row.kept == (doc_id == row.class_id) for doc_id, row in rows_by_id.items()
    )
    assert all(
        row.class_size == expected.count(row.class_id) for row in rows_by_id.values()
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    texts = ["a b", "a b", "A  b", "c", "c", "d", "e", "e"]
    ids = [5, 5, 7, None, 9, 5, None, None]
    rows = drop_near_duplicates(documents(spark, texts, ids)).collect()
    assert sorted((row.text, row.doc_id) for row in rows) == [
        ("a b", 5),
        ("c", 9),
        ("d", 5),
        ("e", None),
    ]
    assert preserves_extra_columns(rows)


def test_fast_hadamard_transform_matches_hadamard_matrix():
    values = np.eye(8)
    hadamard_2x2 = np.array([[1, 1], [1, -1]])
    hadamard_transform(values)
    assert (values == np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))).all()


@pytest.mark.parametrize(
    ("length", "least_recall"),
    [(3, 0.99), (64, 0.99), (256, 0.95), (384, 0.95), (1536, 0.95)],
)
def test_lsh_recall_at_threshold(length, least_recall):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(500, length))
    left_codes, right_codes = map(
        CrossPolytopeLSH.for_length(length).codes,
        (vectors, sample_vectors_at_cosine(rng, vectors, 0.9)),
    )
    assert (
        (left_codes == right_codes[..., :1]) | (right_codes == left_codes[..., :1])
    ).any(axis=(1, 2)).mean() >= least_recall


@pytest.mark.parametrize("length", [2, 3, 64, 384])
@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.99])
def test_sketch_filter_keeps_pairs_at_threshold(length, cosine):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(500, length))
    assert sketch_distances(
        vectors, sample_vectors_at_cosine(rng, vectors, cosine)
    ).max() <= max_hamming_distance(cosine)


def test_sketch_filter_rejects_random_pairs():
    left, right = np.random.default_rng(1).normal(size=(2, 5000, 64))
    assert (sketch_distances(left, right) <= max_hamming_distance(0.9)).mean() < 0.001
    assert (max_hamming_distance(1), max_hamming_distance(-1)) == (0, SKETCH_BITS)


def test_link_recall_just_above_threshold(spark):
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            originals,
            sample_vectors_at_cosine(rng, originals, rng.uniform(0.89, 0.91, 1500)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1

    embeddings_df = table(spark, vec_id=range(len(vectors)), embedding=vectors.tolist())
    actual = np.array(
        [row.n_links for row in sorted(link_similar_vectors(embeddings_df).collect())]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 1000


def test_counts_each_vector_link_once(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(60, 64))
    dense_cluster = sample_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (150, 1)), rng.uniform(0.98, 1, 150)
    )
    above_threshold = sample_vectors_at_cosine(rng, base_vectors[1:21], 0.9001)
    below_threshold = sample_vectors_at_cosine(rng, base_vectors[21:41], 0.8999)
    valid_vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            above_threshold,
            below_threshold,
            sample_vectors_at_cosine(rng, above_threshold, 0.93),
            dense_cluster[:5],
            dense_cluster[:2],
            base_vectors[50:52],
        ]
    )
    unit_vectors = valid_vectors / np.linalg.norm(valid_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    valid_vectors[-2:] *= [[1e300], [1e-300]]
    unmatchable_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2 + [[1.0], [1.0, 0.0]]
    vectors = [*valid_vectors.tolist(), *unmatchable_vectors]
    embeddings_df = table(
        spark,
        vec_id=range(len(vectors)),
        embedding=vectors,
        member=["extra"] * len(vectors),
    )

    rows = sorted(link_similar_vectors(embeddings_df, block_vectors=40).collect())
    assert [row.n_links for row in rows] == [
        *adjacency.sum(axis=1),
        *[0] * len(unmatchable_vectors),
    ]
    assert [row.component_id for row in rows] == find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_vectors_with_null_and_duplicate_ids(spark):
    embeddings_df = table(
        spark,
        vec_id=[3, 3, None, None],
        embedding=[[1.0, 2.0], [1.0, 2.0], [2.0, 4.0], [-1.0, 0.0]],
    )
    actual = Counter(map(tuple, link_similar_vectors(embeddings_df).collect()))
    assert actual == {
        (3, 2, 3, True): 2,
        (None, 2, 3, False): 1,
        (None, 0, None, True): 1,
    }


def test_empty_tables(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert (
        link_similar_vectors(
            table(spark, vec_id=[1], embedding=[[1.0]]).limit(0)
        ).collect()
        == []
    )
