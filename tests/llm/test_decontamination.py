"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    preserves_extra_columns,
    make_word_sampler,
    table,
)
from timegrid.llm import decontamination
from timegrid.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from timegrid.llm.spaced_seeds import SpacedSeeds


def overlaps(doc_words, item_words):
    window_size = min(len(item_words), 13)
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + 13]) >= window_size - 2 * window_size // 13
            for i in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("max_compared", [32, 0], ids=["compared", "completed"])
def test_detects_all_overlaps_with_substitutions_without_false_positives(
    spark, monkeypatch, max_compared
):
    monkeypatch.setattr(decontamination, "MAX_COMPARED_CONTEXTS", max_compared)
    rng = random.Random(3)
    sample_words = make_word_sampler("abcdef")
    items = [["lone"], *(sample_words(size) for size in (*range(2, 15), 30))]
    tokenized_docs = []
    for _ in range(600):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 2]) :][: rng.randrange(8, 20)]
        perturbed = [word + "z" if rng.random() < 0.12 else word for word in passage]
        tokenized_docs.append(
            sample_words(rng.randrange(3)) + perturbed + sample_words(rng.randrange(3))
        )
    expected = [
        any(overlaps(words, item) for item in items) for words in tokenized_docs
    ]
    assert 150 < sum(expected) < 450

    benchmark_df = table(
        spark, item_id=[None, *range(len(items))], text=[*map(" ".join, items), None]
    )
    rows_by_id = index_by_id(
        flag_contaminated(
            documents(spark, [*map(" ".join, tokenized_docs), *EDGE_CASE_TEXTS]),
            benchmark_df,
        )
    )
    assert [
        rows_by_id[doc_id].contaminated for doc_id in sorted(rows_by_id)
    ] == expected + [False] * len(EDGE_CASE_TEXTS)


def test_detects_short_questions_and_scripts_without_spaces(spark):
    items = ["Which river flows through the capital?", "世界上最长的河流是哪一条？"]
    contaminated_texts = [
        "Quiz: «which river flows through the capital»",
        "请问世界上最大的河流是哪一条?谢谢",
    ]
    docs_df = documents(
        spark,
        [
            *contaminated_texts,
            "Which river flows through the valley?",
            "世界上有很多河流。",
        ],
    )
    flagged_df = flag_contaminated(docs_df, table(spark, item_id=[1, 2], text=items))
    assert [row.contaminated for row in sorted(flagged_df.collect())] == [
        True,
        True,
        False,
        False,
    ]


def test_shared_instruction_prefix_does_not_cause_join_explosion(spark):
    instruction = [f"step{i}" for i in range(16)]

    def make_prefixed_text(prefix_length, tag):
        return " ".join(
            [*instruction[-prefix_length:], *(f"{tag}x{i}" for i in range(9))]
        )

    benchmark_df = table(
        spark,
        item_id=range(300),
        text=[make_prefixed_text(16, f"item{i}") for i in range(300)],
    )
    texts = [
        make_prefixed_text(prefix_length, f"doc{i}")
        for prefix_length in (16, 10)
        for i in range(300)
    ]
    overlaps_df = find_overlaps(
        documents(spark, [*texts, make_prefixed_text(8, "item77")[:-45]]), benchmark_df
    )
    assert Counter(row.item_id for row in overlaps_df.collect()) == {0: 300, 77: 1}


def test_detects_reformatted_passage_at_end_of_long_text(spark):
    sample_words = make_word_sampler("äbcdéf")
    item = sample_words(20)
    contaminated_text = " ".join(sample_words(200_000)) + " " + ",\n".join(item).upper()
    docs_df = documents(
        spark,
        [contaminated_text, "clean", "clean", contaminated_text, None],
        [1, 1, 1, None, None],
    )
    benchmark_df = table(spark, item_id=[7, 7], text=[" ".join(item)] * 2)
    flagged_rows = (
        flag_contaminated(docs_df, benchmark_df).filter("contaminated").collect()
    )
    assert set(map(tuple, flagged_rows)) == {(1, True, 1, 20), (None, True, 1, 20)}
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert sorted(row.text or "" for row in clean_rows) == [
        "",
        "clean",
        "clean",
    ] and preserves_extra_columns(clean_rows)


def test_empty_tables(spark):
    benchmark_df = table(spark, item_id=[1], text=["again " * 20])
    assert flag_contaminated(documents(spark, []), benchmark_df).collect() == []
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark_df.limit(0)
    ).count() == len(EDGE_CASE_TEXTS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("#######",))
