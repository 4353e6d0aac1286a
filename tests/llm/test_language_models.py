"""Tests for the maximum-entropy and Kneser-Ney language models and the quality classifier."""

import math
import pickle
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    preserves_extra_columns,
    make_word_sampler,
    split_lowercase_words,
    table,
)
from timegrid import staging
from timegrid.llm import kneser_ney, lookup, maxent, parcels
from timegrid.llm.hashing import HASH_INCREMENT, hash_columns
from timegrid.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_log_perplexities,
    train_kneser_ney,
)
from timegrid.llm.maxent import score_documents, train_maxent
from timegrid.llm.quality import LEVELS_PER_DECADE, classify_quality, drop_low_quality
from timegrid.llm.tables import row_key
from timegrid.llm.words import HashedWords, text_slices
from timegrid.session import get_shared_dir
from timegrid.staging import scratch_tables


def reference_kneser_ney(texts, order):
    """Return a function that computes a text's log10 perplexity using the recursive Kneser-Ney definition."""

    def ngrams(text):
        words = [
            (word, i)
            for word, run in groupby((text or "").encode().split())
            for i, _ in enumerate(run)
        ]
        tokens = ["start"] * (order - 1) + words + ["end"]
        return [tuple(tokens[i : i + order]) for i in range(len(words) + 1)]

    counts, continuations, discounts = (
        Counter(gram for text in texts for gram in ngrams(text)),
        defaultdict(dict),
        {},
    )
    for length in range(order, 0, -1):
        for gram, count in counts.items():
            continuations[gram[:-1]][gram[-1]] = count
        n = Counter(counts.values())
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if n[k] and n[k + 1]
        ]
        discounts[length] = [
            0,
            *(
                estimates
                if len(estimates) == 3 and min(estimates) > 0
                else FALLBACK_DISCOUNTS
            ),
        ]
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram):
        if not gram:
            return 1 / (len(continuations[()]) + 1)
        if not (next_counts := continuations.get(gram[:-1])):
            return probability(gram[1:])
        discount = discounts[len(gram)]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(gram[1:])
        ) / sum(next_counts.values())

    return lambda text: -np.mean(
        [math.log10(probability(gram)) for gram in ngrams(text)]
    )


def reference_maxent(batches, fanout, hash_bits):
    """Train a dict-based maxent model token by token and return a function that computes a text's log10 probability."""

    def tokenize(text):
        return (
            maxent._tokenize(pa.array([text], pa.string()))
            .hashes.view(np.int64)
            .tolist()
        )

    counts = Counter(
        token for batch in batches for text in batch for token in tokenize(text)
    )
    frequent = sorted(counts, key=lambda token: (-counts[token], token))[
        : fanout**2 // 2
    ]

    def get_group(token):
        num_hash_buckets = fanout**2 - len(frequent)
        return (
            frequent.index(token)
            if token in frequent
            else len(frequent) + token % 1024 % num_hash_buckets
        )

    masses = [0.0] * len(frequent) + [0.5] * (fanout**2 - len(frequent))
    for token, count in counts.items():
        masses[get_group(token)] += count + 0.5
    groups = sorted(range(fanout**2), key=lambda group: -masses[group])
    by_class = np.array([masses[group] for group in groups]).reshape(fanout, fanout)
    weights = defaultdict(lambda: np.zeros(fanout))
    pseudocounts = defaultdict(lambda: np.full(fanout, 3.0))

    def predict(text):
        tokens = [maxent._START] * 3
        units = [maxent._START] * 3
        for token in tokenize(text):
            contexts = (
                [tokens[-1]],
                [tokens[-1], tokens[-2]],
                [units[-2]],
                [units[-3]],
            )
            features = [
                hash_columns(np.array(context)[:, None], seed).item()
                for seed, context in enumerate(contexts, 1)
            ]
            tokens.append(token)
            units.append(groups.index(get_group(token)))
            class_id, member = divmod(units[-1], fanout)
            for softmax, prior, target in (
                (0, by_class.sum(axis=1), class_id),
                (class_id + 1, by_class[class_id], member),
            ):
                rows = [
                    (feature + softmax * int(HASH_INCREMENT)) % 2**64
                    >> (64 - hash_bits)
                    for feature in features
                ]
                unnormalized = prior * np.exp(sum(weights[row] for row in rows))
                yield rows, unnormalized / unnormalized.sum(), target

    for batch in batches:
        observed = defaultdict(lambda: np.zeros(fanout))
        expected = defaultdict(lambda: np.zeros(fanout))
        for rows, probs, target in (
            prediction for text in batch for prediction in predict(text)
        ):
            for row in rows:
                observed[row][target] += 1
                expected[row] += probs
        for row, observed_counts in observed.items():
            weights[row] += (
                np.log(
                    (observed_counts + pseudocounts[row])
                    / (expected[row] + pseudocounts[row])
                )
                / 2
            )
            pseudocounts[row] += np.minimum(observed_counts, expected[row]) / 4

    def score(text):
        within_unit_score = sum(
            math.log10((counts[token] + 0.5) / masses[get_group(token)])
            for token in tokenize(text)
        )
        return within_unit_score + sum(
            math.log10(probs[target]) for _, probs, target in predict(text)
        )

    return score


@pytest.mark.parametrize(("order", "slot_bits"), [(1, 12), (3, 4)])
def test_kneser_ney_perplexities_match_reference(spark, order, slot_bits):
    sample_words = make_word_sampler("abcd")
    train_texts = [" ".join(sample_words(60)) for _ in range(30)]
    train_texts += [*train_texts[:6], *train_texts[:3], train_texts[0], None]
    texts = [
        *(" ".join(sample_words(40)) for _ in range(5)),
        train_texts[1],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, [1] * len(texts))
    actual = index_by_id(
        compute_log_perplexities(
            docs, train_kneser_ney(documents(spark, train_texts), order), slot_bits
        ),
        "row_key",
    )
    expected = reference_kneser_ney(train_texts, order)
    for key, text in docs.select(row_key(), "text").collect():
        assert actual[key].log10_perplexity == pytest.approx(expected(text), rel=1e-9)


def test_multi_pass_kneser_ney_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_PASS_ROWS", 100)
    monkeypatch.setattr(lookup, "_MOST_PASSES", 3)
    sample_words = make_word_sampler("abcd")
    train_texts = [" ".join(sample_words(60)) for _ in range(30)]
    texts = [
        *(" ".join(sample_words(40)) for _ in range(5)),
        train_texts[1],
        train_texts[1],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, [1] * len(texts))
    with scratch_tables(spark) as materialize:
        model = train_kneser_ney(documents(spark, train_texts), 3, materialize)
        assert model.weights.count() == model.weights.select("key").distinct().count()
        actual = index_by_id(
            compute_log_perplexities(docs, model, 4, materialize), "row_key"
        )
    expected = reference_kneser_ney(train_texts, 3)
    for key, text in docs.select(row_key(), "text").collect():
        assert actual[key].log10_perplexity == pytest.approx(expected(text), rel=1e-9)


def test_multi_pass_kneser_ney_aggregates_each_text_once_without_shuffling_model(
    spark, monkeypatch
):
    sample_words = make_word_sampler("abcd")
    train_texts, texts = (
        [" ".join(sample_words(60)) for _ in range(30)] for _ in range(2)
    )
    monkeypatch.setattr(lookup, "_PASS_ROWS", 100)
    monkeypatch.setattr(lookup, "_MOST_PASSES", 2)
    monkeypatch.setattr(lookup, "SHARD_KEYS", 300)
    tables_before = spark.catalog.listTables()
    row_counts = []
    shuffle_counts = []
    with scratch_tables(spark) as materialize:

        def materialize_spy(df):
            shuffle_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            )
            materialized_df = materialize(df)
            row_counts.append(materialized_df.count())
            return materialized_df

        model = train_kneser_ney(documents(spark, train_texts), 2, materialize)
        actual = compute_log_perplexities(
            materialize(documents(spark, texts)), model, 4, materialize_spy
        ).collect()
    assert sum(row_counts) == len(texts)
    # Each pass shuffles only the lookup requests and their results, not the model.
    assert shuffle_counts == [2, 2]
    expected = sorted(map(reference_kneser_ney(train_texts, 2), texts))
    assert sorted(row.log10_perplexity for row in actual) == pytest.approx(
        expected, rel=1e-9
    )
    assert spark.catalog.listTables() == tables_before


def test_small_kneser_ney_model_scores_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lookup, "SHARD_KEYS", 300)
    sample_words = make_word_sampler("abcd")
    train_texts, texts = (
        [" ".join(sample_words(60)) for _ in range(size)] for size in (3, 200)
    )
    actual = compute_log_perplexities(
        documents(spark, texts), train_kneser_ney(documents(spark, train_texts), 2), 4
    ).collect()
    expected = sorted(map(reference_kneser_ney(train_texts, 2), texts))
    assert sorted(row.log10_perplexity for row in actual) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_keys_differing_only_in_low_bits_are_summed_separately(size):
    high, low, amounts = np.random.default_rng(0).integers(
        16, size=(3, size), dtype=np.uint64
    )
    keys = (high << 60) | low
    distinct_keys, ranks = np.unique(keys, return_inverse=True)
    np.testing.assert_array_equal(parcels.dense_ranks(keys), ranks)
    for values in (amounts, amounts / 4):
        group_keys, totals = parcels.sum_by_key([keys], [values])
        assert (group_keys.tolist(), totals.tolist()) == (
            distinct_keys.tolist(),
            np.bincount(ranks, values).tolist(),
        )


def test_kneser_ney_scoring_broadcast_size_is_bounded(spark, monkeypatch):
    sample_words = make_word_sampler("abcdefgh")
    train_texts = [" ".join(sample_words(200)) for _ in range(100)]
    text = " ".join(sample_words(50))
    model = train_kneser_ney(documents(spark, train_texts), 2)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    (actual,) = compute_log_perplexities(
        documents(spark, [text]), model, slot_bits=4
    ).collect()
    assert actual.log10_perplexity == pytest.approx(
        reference_kneser_ney(train_texts, 2)(text), rel=1e-9
    )
    # Only 16 keys and their weights are broadcast, out of thousands of n-grams.
    assert 0 < sum(broadcast_sizes) < 1000


def test_kneser_ney_training_peak_disk_usage_stays_close_to_model_size(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "_PASS_ROWS", 100)
    monkeypatch.setattr(lookup, "_MOST_PASSES", 3)
    shared_dir = Path(get_shared_dir(spark))
    usage_samples = []
    original_write = staging._written
    existing_files = set(shared_dir.rglob("*.parquet"))

    def get_disk_usage():
        return sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("*.parquet")) - existing_files
        )

    def write_spy(*args):
        df = original_write(*args)
        usage_samples.append(get_disk_usage())
        return df

    monkeypatch.setattr(staging, "_written", write_spy)
    words = np.random.default_rng(0).integers(1000, size=(300, 1000))
    train_kneser_ney(documents(spark, [" ".join(map(str, text)) for text in words]))
    assert max(usage_samples) < 1.55 * get_disk_usage()


def test_kneser_ney_matches_reference_with_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "SHARD_KEYS", 2000)
    monkeypatch.setattr(lookup, "_BLOCK_KEYS", 100)
    monkeypatch.setattr(parcels, "_PARCEL_KEYS", 50)
    sample_words = make_word_sampler("abcd")
    train_texts = [" the ".join(sample_words(8)) for _ in range(600)] + [
        None,
        "",
        "the the the",
    ] * 2
    texts = [
        *(" the ".join(sample_words(8)) for _ in range(600)),
        *train_texts[:5],
        *train_texts[:5],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, [None] * len(texts)).coalesce(2)
    actual = index_by_id(
        compute_log_perplexities(
            docs, train_kneser_ney(documents(spark, train_texts), 4), 4
        ),
        "row_key",
    )
    expected = reference_kneser_ney(train_texts, 4)
    for key, text in docs.select(row_key(), "text").collect():
        assert actual[key].log10_perplexity == pytest.approx(expected(text), rel=1e-9)


def test_quality_training_uses_all_trusted_and_unlabelled_language_documents(spark):
    size, rng = 4400, np.random.default_rng(0)
    langs = ["en"] * size + [None] * size
    texts = [
        " ".join(f"{lang}{word}" for word in rng.geometric(0.2, 6)) for lang in langs
    ]
    docs = documents(spark, texts, lang=langs)
    labels = table(spark, doc_id=range(size), quality=[1] * size, toxic=[0] * size)
    actual = index_by_id(classify_quality(docs, labels, order=2))
    rows = docs.selectExpr(
        "doc_id", "text", "lang", "xxhash64(text) < 0 AS fold"
    ).collect()

    def get_texts(lang, fold):
        return [row.text for row in rows if (row.lang, row.fold) == (lang, fold)]

    for fold in (False, True):
        initial_model, unlabelled = reference_kneser_ney(
            get_texts(None, not fold), 2
        ), get_texts(None, fold)
        levels = np.round(
            [initial_model(text) * LEVELS_PER_DECADE for text in unlabelled]
        )
        percentile_ranks = [
            ((levels < level).sum() + (levels == level).sum() / 2) / len(levels)
            for level in levels
        ]
        interquartile_texts = [
            text
            for text, rank in zip(unlabelled, percentile_ranks, strict=True)
            if 0.25 <= rank <= 0.75
        ]
        expected = reference_kneser_ney(get_texts("en", fold) + interquartile_texts, 2)
        held_out = [row for row in rows if row.fold != fold]
        perplexities = [10 ** expected(row.text) for row in held_out]
        np.testing.assert_allclose(
            [actual[row.doc_id].perplexity for row in held_out], perplexities, rtol=1e-9
        )


def test_quality_limits_arrow_batch_size_and_restores_spark_conf(spark, monkeypatch):
    def size_checked_slices(batches):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes.")
            yield from text_slices([batch])

    for module in (kneser_ney, lookup):
        monkeypatch.setattr(module, "text_slices", size_checked_slices)
    ids = spark.range(400, numPartitions=1)
    docs = ids.selectExpr(
        "id AS doc_id", "concat(id, ' ', repeat('x', 30000)) AS text", "'en' AS lang"
    )
    conf_keys = [
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "spark.sql.parquet.columnarReaderBatchSize",
    ]
    original_values = [spark.conf.get(key) for key in conf_keys]
    assert (
        classify_quality(
            docs, ids.selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic"), order=1
        ).count()
        == 400
    )
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_quality_drops_junk_and_keeps_clean_text_in_each_language(spark):
    sample_simple = make_word_sampler("abc")
    sample_rich = make_word_sampler("mnopq")
    clean = [
        (" ".join(sampler(80)), lang)
        for sampler, lang in [(sample_simple, "en"), (sample_rich, None)]
        for _ in range(200)
    ]
    # Synthetic, deliberately corrupted text.
    junk = [
        (text, "en")
        for _ in range(10)
        for text in (
            "!! ".join(sample_simple(80)).upper(),
            f"{sample_simple(1)[0]} " * 80,
        )
    ]
    texts, langs = zip(
        *clean,
        *junk,
        ("zz yy", "unlabelled"),
        (None, "en"),
        (" ", "unlabelled"),
        clean[0],
        strict=True,
    )
    ids = [*range(len(texts) - 1), 0]
    labelled_ids = [doc_id for doc_id in range(420) if doc_id % 4]
    labels = table(
        spark,
        doc_id=[*labelled_ids, None, 0, 1],
        quality=[*(int(doc_id < 400) for doc_id in labelled_ids), 1, None, 1],
        toxic=[0] * len(labelled_ids) + [None] * 3,
    )
    kept_rows = drop_low_quality(
        documents(spark, texts, ids, lang=langs), labels, max_training_documents=100
    ).collect()
    kept_ids = Counter(row.doc_id for row in kept_rows)
    assert sum(doc_id in kept_ids for doc_id in range(400)) >= 392
    assert [doc_id for doc_id in kept_ids if doc_id >= 400] == [420]
    assert kept_ids[0] == 2 and preserves_extra_columns(kept_rows)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_quality_without_labels_rejects_only_blank_texts(spark, texts):
    labels = table(spark, doc_id=[1], quality=[1], toxic=[0]).limit(0)
    docs = documents(spark, texts, [None] * len(texts), lang=[None] * len(texts))
    predictions = classify_quality(docs, labels, order=2).collect()
    assert Counter(row.kept for row in predictions) == Counter(
        bool(split_lowercase_words(text)) for text in texts
    )


def test_maxent_counts_exactly_and_learns_from_context(spark):
    sample_words = make_word_sampler("abc")
    texts = [
        " ".join(f"{word} {word.upper()}x" for word in sample_words(40))
        for _ in range(120)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts, [*range(120), *[None] * len(EDGE_CASE_TEXTS)])
    model = train_maxent(docs.filter("doc_id < 100"), fanout=16, hash_bits=14, steps=4)
    counts = Counter(
        token for text in texts[:100] for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def expected_stats(text):
        freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        return (
            len(freqs),
            np.count_nonzero(freqs),
            counts.total(),
            sum(math.log10((c + 0.5) / total) for c in freqs),
        )

    rows = score_documents(docs, model, slot_bits=3).collect()
    np.testing.assert_allclose(
        sorted(row[1:5] for row in rows), sorted(map(expected_stats, texts))
    )
    assert all(
        row.base_score + 0.5 * row.n_tokens < row.score < 0
        for row in rows
        if (row.doc_id or 0) >= 100
    )

    # Unit probabilities sum to 1 for any context. Each of the 128 shared units includes an unknown token.
    units = np.stack([np.full(256, 5), np.arange(256)], axis=1).ravel()
    probs = np.ones(512)
    for batch, _, predicted, targets in model.softmax.predictions(
        HashedWords(units.view(np.uint64), np.full(256, 2)), units
    ):
        probs[batch] *= predicted[np.arange(len(targets)), targets]
    assert probs[1::2].sum() == pytest.approx(1, abs=1e-5)
    assert model.softmax.masses.sum() == counts.total() + 0.5 * (len(counts) + 128)


def test_maxent_scores_match_reference(spark):
    sample_words = make_word_sampler("abc")
    train_texts = [*(" ".join(sample_words(30)) for _ in range(40)), None, "one", "one"]
    docs = documents(spark, train_texts, [*range(41), 7, 7], step=["extra"] * 43)
    keyed_rows = docs.select(row_key(), "text").collect()
    expected = reference_maxent(
        [[text for key, text in keyed_rows if key % 3 == step] for step in range(3)],
        4,
        8,
    )

    texts = [
        *train_texts[:3],
        *(" ".join(sample_words(30)) for _ in range(5)),
        *EDGE_CASE_TEXTS,
    ]
    actual = index_by_id(
        score_documents(
            documents(spark, texts), train_maxent(docs, fanout=4, hash_bits=8, steps=3)
        )
    )
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        list(map(expected, texts)), rel=1e-5
    )


def test_maxent_is_independent_of_tree_aggregation_depth(spark, monkeypatch):
    sample_words = make_word_sampler("abc")
    docs = documents(
        spark, [" ".join(sample_words(40)) for _ in range(60)]
    ).repartition(5)
    flat_factors = train_maxent(docs, fanout=4, hash_bits=8, steps=2).softmax.factors
    monkeypatch.setattr(maxent, "_TASK_TOKENS", 250)
    monkeypatch.setattr(maxent, "_FAN_IN", 2)
    deep_factors = train_maxent(docs, fanout=4, hash_bits=8, steps=2).softmax.factors
    assert flat_factors.std() > 0.01
    np.testing.assert_allclose(deep_factors, flat_factors, rtol=1e-4)


def test_maxent_handles_empty_input(spark):
    model = train_maxent(documents(spark, []), hash_bits=6)
    rows = score_documents(documents(spark, EDGE_CASE_TEXTS), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        row.n_known == row.train_tokens == row.base_score == 0
        and math.isfinite(row.score)
        for row in rows
    )
    assert score_documents(documents(spark, []), model).collect() == []
