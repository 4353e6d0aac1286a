"""Tests for incremental token counts against fully re-encoding the edited text."""

import base64
import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    preserves_extra_columns,
    table,
)
from timegrid.llm.token_counts import (
    DEFAULT_VOCABULARY,
    PRE_TOKEN_PATTERN,
    apply_edits,
    count_tokens,
)

TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "'ll",
    "12",
    ".",
    "!?",
    "é",
    "😀",
    "漢字",
    "。",
    "<|endoftext|>",
]


def make_reference_counter():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def tokens_in():
    return make_reference_counter()


def edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


def test_counts_stay_exact_across_multiple_rounds_of_edits(spark, tokens_in):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))) for _ in range(400)
    ]
    counts_df = count_tokens(documents(spark, texts), segment_chars=4)
    for _ in range(3):
        all_edits = []
        for i, text in enumerate(texts):
            starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(6)))
            )
            spans = [
                (start, min(start + rng.choice([0, 1, 2, 300]), end))
                for start, end in pairwise([*starts, 9999])
            ]
            edits = [
                edit(
                    *span,
                    "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 12]))),
                )
                for span in spans
            ]
            for change in reversed(edits):
                texts[i] = (
                    texts[i][: change["start"]]
                    + change["replacement"]
                    + texts[i][change["end"] :]
                )
            all_edits.append(rng.sample(edits, len(edits)))
        with_edits_df = counts_df.drop("edits").join(
            table(spark, doc_id=range(400), edits=all_edits), "doc_id"
        )
        counts_df = apply_edits(with_edits_df, segment_chars=4)
    rows = sorted(counts_df.collect())
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, tokens_in(text)) for text in texts
    ]
    assert preserves_extra_columns(rows)


def test_edge_case_texts_and_edits(spark, tokens_in):
    cases = [
        (
            "some words " * 50_000,
            [edit(5, 10, "text")],
            "some text " + "some words " * 49_999,
        ),
        (
            "abcdef",
            [edit(2, 5, "Y"), edit(-3, 3, "X"), None, edit(None, 1, "Z")],
            "XYf",
        ),
        (
            "abcdef",
            [edit(4, 2, "-"), edit(4, 2, "-"), edit(50, 60, "!"), edit(0, 1, None)],
            "bcd--ef!",
        ),
        (None, [edit(0, 0, "new")], "new"),
        *((text, None, text) for text in EDGE_CASE_TEXTS),
    ]
    texts, edits, expected = zip(*cases, strict=True)
    rows_by_id = index_by_id(
        apply_edits(
            count_tokens(
                documents(spark, texts, edits=edits, tree=["replaced"] * len(texts))
            )
        )
    )
    assert [
        (rows_by_id[i].text, rows_by_id[i].n_tokens) for i in sorted(rows_by_id)
    ] == [(t, tokens_in(t)) for t in expected]
    assert (
        0 < rows_by_id[0].reencoded_chars < 600 and rows_by_id[8].reencoded_chars == 0
    )


def test_runs_of_millions_of_characters_are_counted_exactly(spark, tokens_in):
    chars = [" ", "\n", "a", "\u2003"]
    base_length = 4800
    texts = [f"x{char * 500 * base_length}y's end" for char in chars]
    rows_by_id = index_by_id(
        apply_edits(
            count_tokens(documents(spark, texts, edits=[[edit(0, 1, "x")]] * 4))
        ).drop("text")
    )
    for i, char in enumerate(chars):
        count_1x, count_2x = (
            tokens_in(f"x{char * repeats * base_length}y's end") for repeats in (1, 2)
        )
        assert rows_by_id[i].n_tokens == count_1x + 499 * (count_2x - count_1x)


def test_missing_vocabulary_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="Pass a vocabulary"):
        count_tokens(documents(spark, ["a"]))


def test_empty_table(spark):
    assert (
        apply_edits(
            count_tokens(documents(spark, ["a"], edits=[[edit(0, 1, "")]]).limit(0))
        ).collect()
        == []
    )
