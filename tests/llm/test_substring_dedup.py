"""Tests for substring deduplication against a brute-force, word-level reference implementation."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_word_sampler,
    run_corpus_sql,
)
from timegrid.llm import substring_dedup
from timegrid.llm.count_min import CountMinSketch, find_candidate_duplicate_indices
from timegrid.llm.queries import passages_removed
from timegrid.llm.queries_sql import PASSAGES_REMOVED_SQL
from timegrid.llm.substring_dedup import remove_repeated_passages

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(ids, texts, window):
    """Yield each document's ID, retained words, original word count and removed word indices."""
    ranks = [2**63 if n is None else n for n in ids]
    tokenized_docs = [WORD_PATTERN.findall(text or "") for text in texts]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    min_rank = {}
    for rank, ngrams in sorted(zip(ranks, ngrams_per_doc, strict=True), reverse=True):
        min_rank |= dict.fromkeys(ngrams, rank)
    for doc_id, rank, words, ngrams in zip(
        ids, ranks, tokenized_docs, ngrams_per_doc, strict=True
    ):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if min_rank[ngram] < rank
            for offset in range(window)
        }
        yield doc_id, tuple(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), tuple(sorted(removed))


def normalize_results(rows):
    for row in rows:
        removed = tuple(i for span in row.removed for i in range(*span))
        assert row.n_removed == len(removed)
        yield row.doc_id, tuple(
            WORD_PATTERN.findall(row.text or "")
        ), row.n_words, removed


@pytest.mark.parametrize(
    ("window", "sketch"),
    [(50, CountMinSketch()), (3, CountMinSketch(depth=1, width_per_key=0.5))],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(spark, window, sketch):
    rng = random.Random(window)
    sample_words = make_word_sampler("abcé")
    passages = [
        sample_words(size) for size in (window - 1, window, window + 1, 4 * window)
    ]

    def generate_text():
        chunks = (
            rng.choice(
                [
                    sample_words(rng.randrange(9)),
                    rng.choice(passages)[rng.randrange(2) :],
                ]
            )
            for _ in range(4)
        )
        return "".join(
            word + rng.choice([" ", "\n", " \t\x0b"])
            for chunk in chunks
            for word in chunk
        )

    texts = [
        *(generate_text() for _ in range(150)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(sample_words(100_000) + passages[-1]),
    ]
    ids = [
        *rng.sample(range(-99, 99), 130),
        *[7] * 10,
        *[None] * 10,
        *range(100, 101 + 2 * len(EDGE_CASE_TEXTS)),
    ]
    texts = texts + texts[:1] * 60
    ids = ids + ids[:1] * 60
    docs_df = documents(
        spark, texts, ids, n_words=["replaced"] * len(ids), block=["own"] * len(ids)
    )
    rows = remove_repeated_passages(docs_df, window, sketch).collect()
    assert Counter(normalize_results(rows)) == Counter(brute_force(ids, texts, window))
    assert preserves_extra_columns(rows) and {row.block for row in rows} == {"own"}
    assert sum(0 < row.n_removed < row.n_words for row in rows) > 50


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\na  b\tc\ny é ", "z a b c", "A b c q r s q r s", None]
    rows = sorted(remove_repeated_passages(documents(spark, texts), window=3).collect())
    assert [row.text for row in rows] == ["a b c", " x\n\ny é ", "z ", texts[3], None]


@pytest.mark.parametrize(
    "shards", [5, 2000], ids=["long pieces", "pieces of a few keys"]
)
def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark, shards):
    keys = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    shared_keys = keys[:500]
    local_duplicates = keys[500:600]
    sketch = CountMinSketch()
    blocks = [np.sort(keys[:15_000]), np.sort(np.append(keys[15_000:], shared_keys))]
    partial_sketches = [
        sketch.of_partition(
            i, block_keys, np.isin(block_keys, local_duplicates), shards
        )
        for i, block_keys in enumerate(blocks)
    ]
    merged = sketch.merged(
        spark.createDataFrame(pa.concat_tables(partial_sketches))
    ).toArrow()
    candidates = Counter()
    for i, block_keys in enumerate(blocks):
        candidates.update(
            block_keys[
                find_candidate_duplicate_indices(merged.filter(pc.field("block") == i))
            ].tolist()
        )
    assert Counter(
        [*shared_keys.tolist() * 2, *local_duplicates.tolist()]
    ) <= candidates and candidates.total() < 1100 + 0.02 * len(keys)


def test_partial_fingerprint_collisions_do_not_merge_windows(monkeypatch):
    original_fingerprints = substring_dedup._fingerprints
    monkeypatch.setattr(
        substring_dedup,
        "_fingerprints",
        lambda *args: original_fingerprints(*args) >> (63 if args[2] == 1 else 0),
    )
    windows = substring_dedup._Windows.of(
        pa.table({"doc_id": [1, 2], "text": ["a b c d e", "e d c b a"]}), 1
    )
    assert (
        len(windows.high) == 5
        and windows.places[:5].tolist() == windows.places[:4:-1].tolist()
    )


def test_sample_matches_reference_sql_and_shuffles_texts_once(spark, sample_dir):
    result = passages_removed(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, PASSAGES_REMOVED_SQL)
    assert_same_rows(result.toArrow(), expected)
    assert np.count_nonzero(expected["n_removed"]) > 20
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_text_with_no_retained_words_has_empty_string_digest(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(passages_removed(spark, str(tmp_path)).collect()) == [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained, n_words, removed in brute_force(
            range(len(texts)), texts, 50
        )
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
