"""Test the built-in corpus queries on the sample tables against in-memory reference implementations."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    index_by_id,
    find_connected_components,
    split_lowercase_words,
    table,
)
from tests.llm.test_decontamination import overlaps
from tests.llm.test_duplicates import sample_vectors_at_cosine, shingles
from tests.llm.test_mixing_and_sharding import reference_targets
from tests.llm.test_pii import RULES
from tests.llm.test_prefix_trie import brute_force as plain_trie
from tests.llm.test_token_counts import make_reference_counter
from timegrid.llm import queries
from timegrid.llm.quality import classify_quality


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return pd.read_parquet(f"{sample_dir}/labels.parquet")


@pytest.fixture(scope="module")
def chats(sample_dir):
    turns = pd.read_parquet(f"{sample_dir}/conversations.parquet").sort_values("turn")
    return {
        conv_id: list(zip(group.role, group.text, strict=True))
        for conv_id, group in turns.groupby("conv_id")
    }


def sha256(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, docs
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas().merge(docs)
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores.doc_id
    ]
    assert len(scores) == len(docs) and set(scores.train_tokens) == {
        scores.n_tokens[~scores.held_out].sum()
    }
    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()


def test_shard_checksums_match_source_texts(spark, sample_dir, docs):
    shards = queries.balanced_shards(spark, sample_dir).toPandas().merge(docs)
    assert shards.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in shards.text
    ]
    assert len(shards) == len(docs) and set(shards.shard) == set(range(queries.SHARDS))


def test_conversation_digests_match_source_turns(spark, sample_dir, chats):
    actual = queries.conversation_digests(spark, sample_dir).select(
        "conv_id", "turns_sha256", "loss_sha256"
    )
    assert sorted(actual.collect()) == [
        (
            conv_id,
            sha256(f"{r}\n{text}\n" for r, text in chat),
            sha256(text for r, text in chat if r == "assistant"),
        )
        for conv_id, chat in chats.items()
    ]


def test_conversation_trie_matches_brute_force(spark, sample_dir, chats):
    assert sorted(queries.conversation_trie(spark, sample_dir).collect()) == sorted(
        plain_trie(chats)
    )


def test_token_counts_match_reference_before_and_after_masking(spark, sample_dir, docs):
    def mask_pii(text):
        for kind, (pattern, is_valid) in RULES.items():
            for match in reversed(
                [match for match in re.finditer(pattern, text) if is_valid(match[0])]
            ):
                text = f"{text[: match.start()]}[{kind.upper()}]{text[match.end() :]}"
        return text

    count_tokens = make_reference_counter()
    actual = sorted(queries.tokens_after_masking(spark, sample_dir).collect())
    assert [row[1:3] for row in actual] == [
        (count_tokens(text), count_tokens(mask_pii(text))) for text in docs.text
    ]
    assert any(row.n_tokens != row.n_tokens_masked for row in actual)


def test_quality_thresholds_match_perplexity_quantiles(spark, sample_dir, labels):
    predictions = queries.document_quality(spark, sample_dir)
    rows = predictions.toPandas().merge(labels, how="left")
    for _, group in rows[rows.n_tokens > 1].groupby("lang"):
        trusted = group[(group.quality == 1) & (group.toxic == 0)]
        quantiles = (
            (group.perplexity, group.quality.mean()),
            (trusted.perplexity, 0.999),
        )
        expected = max(
            np.quantile(values, q, method="inverted_cdf") for values, q in quantiles
        )
        assert group.threshold.unique() == pytest.approx([expected], rel=0.003)
        assert group.kept.equals(group.perplexity <= group.threshold)


def test_quality_drops_junk_and_keeps_clean_text_in_unlabelled_language(
    spark, sample_dir, docs, labels
):
    train_labels = spark.createDataFrame(
        labels[~labels.doc_id.isin(docs.doc_id[docs.lang == "de"])]
    )
    predictions = classify_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), train_labels
    ).where("lang = 'de'")
    retention = (
        predictions.toPandas()
        .merge(labels)
        .groupby("quality")
        .kept.agg(["mean", "count"])
    )
    assert retention["mean"][0] < 0.25 and retention["mean"][1] > 0.95


def test_embedding_links_match_pairwise_cosine_similarity(spark, sample_dir, tmp_path):
    originals = np.stack(pd.read_parquet(f"{sample_dir}/embeddings.parquet").embedding)
    vectors = np.vstack(
        [
            originals,
            sample_vectors_at_cosine(
                np.random.default_rng(1), originals[:100], np.linspace(0.85, 1, 100)
            ),
        ]
    )
    table(spark, vec_id=range(len(vectors)), embedding=list(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = [
        row.n_links
        for row in sorted(queries.similar_embeddings(spark, str(tmp_path)).collect())
    ]
    assert (
        (unit_vectors @ unit_vectors.T > 0.901).sum(axis=1) - 1 <= link_counts
    ).all() and sum(link_counts) > 100
    assert (
        link_counts <= (unit_vectors @ unit_vectors.T > 0.9 - 1e-12).sum(axis=1) - 1
    ).all()


def test_source_mix_is_within_one_document_of_each_target(spark, sample_dir, docs):
    rows = queries.source_mix(spark, sample_dir).toPandas().merge(docs)
    sizes = (
        rows.groupby("source")
        .text.agg(lambda texts: sum(len(split_lowercase_words(text)) for text in texts))
        .to_dict()
    )
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    for source, group in rows.groupby("source"):
        assert group.target.unique() == pytest.approx([targets[source]])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max()


def test_near_duplicate_clusters_match_exact_jaccard_similarity(
    spark, sample_dir, docs
):
    counts = [shingles(text) for text in docs.text]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    intersections = Counter()
    for shingle, postings in inverted_index.items():
        intersections.update(
            {
                (a, b): min(counts[a][shingle], counts[b][shingle])
                for a, b in combinations(postings, 2)
            }
        )
    edges = [
        (a, b)
        for (a, b), size in intersections.items()
        if 9 * size >= 4 * (counts[a].total() + counts[b].total())
    ]
    actual = sorted(queries.near_duplicate_documents(spark, sample_dir).collect())
    assert [row.class_id for row in actual] == docs.doc_id[
        find_connected_components(len(docs), edges)
    ].tolist()


def test_contamination_flags_match_benchmark_overlap(spark, sample_dir, docs):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def four_grams(tokens):
        return {tuple(tokens[i : i + 4]) for i in range(len(tokens) - 3)}

    items = [
        (item, four_grams(item))
        for item in map(
            tokenize, pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
        )
    ]
    actual = index_by_id(queries.benchmark_contamination(spark, sample_dir))
    for doc_id, tokens in zip(docs.doc_id, map(tokenize, docs.text), strict=True):
        # Prefiltering on 4-grams is safe: a 13-gram with two substitutions still has four consecutive matching words.
        doc_grams = four_grams(tokens)
        assert actual[doc_id].contaminated == any(
            overlaps(tokens, item) for item, grams in items if doc_grams & grams
        )
    assert any(row.contaminated for row in actual.values())
