"""Tests for PII detection and redaction. All addresses, numbers, keys and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    preserves_extra_columns,
    make_word_sampler,
    table,
)
from timegrid.llm.pii import find_personal_data, fit_span_classifier, redact_text
from timegrid.llm.pii_labelers import (
    GIVEN_NAMES,
    PRIOR_RELIABILITY,
    SHAPE_FEATURES,
    find_candidate_spans,
)
from timegrid.llm.queries import personal_data


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}

MASKING_CASES = {
    "😀 write to a.b@example.org, ip 10.0.0.1": "😀 write to [EMAIL], ip [IP]",
    "call +1 (202) 555-0143 or (202) 555-0199.": "call [PHONE] or [PHONE].",
    "mail jo [at] example [dot] org today": "mail [EMAIL] today",
    "my card is 3782 822463 10005 and not 4111111111111112": "my card is [CARD] and not 4111111111111112",
    "SSN: 219-09-9999, IBAN DE89 3704 0044 0532 0130 00": "SSN: [SSN], IBAN [IBAN]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "ask Maria Mustermann or Dr. Xavi Nobody": "ask [NAME] or Dr. [NAME]",
    "Mary McDonald, Mary O'Brien, John F. Smith, John Fitzgerald Smith": "[NAME], [NAME], [NAME], [NAME]",
    "+4111111111111111@example.org": "[EMAIL]",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of 2024-01-31 at 1706659200",
    "order 202-555-0143 ships to Maria Street by the Golden Gate, see 300.1.1.1",
]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2.3",
        ".4",
        "0255.",
        "256",
        "4111 1111-11111111",
        " ",
        "+1",
        "(20) 5",
        "😀",
        "-",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    long_text_counts = {
        "a" * 300_000 + " x@y.z": 1,
        "7" * 300_000: 0,
        "u@v" + ".w" * 100_000: 1,
        "1.1.1.1 " * 20_000: 20_000,
    }
    texts += [None, "", *long_text_counts]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )

    for text, (_, row) in zip(texts, sorted(index_by_id(result).items()), strict=True):
        if text in long_text_counts:
            assert (
                row.n_email + row.n_ip + row.n_card + row.n_phone
                == long_text_counts[text]
            )
            continue
        spans_by_kind = {
            kind: [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in RULES.items()
        }
        base_spans = [span for spans in spans_by_kind.values() for span in spans]
        assert [row[f"n_{kind}"] for kind in RULES] == [
            len(spans) for spans in spans_by_kind.values()
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_classifier_detects_additional_spans_without_false_positives(spark):
    texts = [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, *MASKING_CASES]
    spans_df = find_personal_data(
        documents(spark, texts, [None] * len(texts)), carry=["*"]
    )
    rows = spans_df.withColumn(
        "masked", redact_text(F.col("text"), F.col("spans"))
    ).collect()
    assert len(rows) == len(texts) and preserves_extra_columns(rows)
    assert {
        row.text: row.masked for row in rows if row.text != row.masked
    } == MASKING_CASES


def test_fitted_classifier_detects_names_missing_from_gazetteer(spark):
    rng = random.Random(2)
    sample_words = make_word_sampler("aeklmo")
    person_templates = [
        "we spoke with {} about it",
        "signed by {}",
        "thanks to {} for",
        "{} said that",
        "and {} and",
    ]
    non_person_templates = [
        "we drove to {} by car",
        "made of {}",
        "sold in {} for",
        "{} costs less",
        "and {} and",
    ]
    texts = []
    kinds = rng.choices(["listed", "unlisted", "thing"], [1, 3, 4], k=4000)
    for kind in kinds:
        first, last = ("".join(rng.choices("bdgilnrsu", k=7)).title() for _ in range(2))
        first = rng.choice(GIVEN_NAMES.split("|")) if kind == "listed" else first
        # Add noise: 5% of spans use a context template from the opposite class.
        template = rng.choice(
            non_person_templates
            if (kind == "thing") != (rng.random() < 0.05)
            else person_templates
        )
        texts.append(
            " ".join(
                [*sample_words(3), template.format(f"{first} {last}"), *sample_words(3)]
            )
        )
    docs = documents(spark, texts, kind=kinds)
    fitted_hits = Counter(
        row.kind
        for row in find_personal_data(docs, ["kind"]).where("size(spans) > 0").collect()
    )

    candidates = docs.select(
        "kind", F.explode(find_candidate_spans(F.col("text"))).alias("span")
    )
    untrained = fit_span_classifier(candidates.select("span.*").limit(0))
    baseline_hits = Counter(
        row.kind
        for row in candidates.where(
            untrained.probability(F.col("span")) > 0.5
        ).collect()
    )
    assert (
        baseline_hits == {"listed": kinds.count("listed")}
        and fitted_hits["listed"] == baseline_hits["listed"]
    )
    assert (
        fitted_hits["unlisted"] > 0.7 * kinds.count("unlisted")
        and fitted_hits["thing"] < 0.07 * fitted_hits.total()
    )


def test_gazetteer_accepts_custom_names(spark):
    docs = documents(
        spark, ["ask Zorblat Quimby", "ask Quimby Zorblat", "ask Quimby Nobody"]
    )
    assert [
        len(row.spans)
        for row in sorted(find_personal_data(docs, names={"Zorblat"}).collect())
    ] == [1, 1, 0]


@pytest.mark.usefixtures("many_partitions")
def test_names_as_dataframe_or_collection_give_same_spans(spark):
    # All names and addresses are synthetic.
    long_text = (
        "😀 word " * 20_000
        + "ask Quimby Old Zorblat, or Quimby Nobody at zorblat@example.com"
    )
    texts = [
        None,
        "",
        long_text,
        "ask Quimby Nobody",
        "ask Old Zorblat Quimby",
        *["ask Zorblat Quimby"] * 40,
    ]
    docs = documents(
        spark, texts, number=range(len(texts)), found=["extra"] * len(texts)
    )
    names_df = table(
        spark,
        name=["Zorblat", "Zorblat", None, "", "zorblat@example.com"],
        word=range(5),
    )
    from_table = find_personal_data(
        docs.union(docs), ["number", "found"], names=names_df
    ).collect()
    from_collection = find_personal_data(
        docs.union(docs), ["number", "found"], names={"Zorblat"}
    ).collect()
    assert sorted(from_table) == sorted(from_collection)
    assert [len(row.spans) for row in sorted(from_table)[::2]] == [
        0,
        0,
        2,
        0,
        *[1] * 41,
    ]


def test_labeler_reliabilities_are_recovered_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.6, 0.8, 0.7, 0.9, 0.55, 0.85])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 7)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 7)) < 0.6)
    shapes = np.pad(true_labels > 0, ((0, 0), (0, len(SHAPE_FEATURES) - 1))).astype(int)
    classifier = fit_span_classifier(
        table(spark, finder=[0] * 20_000, votes=votes.tolist(), shapes=shapes.tolist())
    )
    assert classifier.reliabilities[0] == pytest.approx(reliabilities, abs=0.02)
    assert classifier.reliabilities[1] == pytest.approx(
        list(PRIOR_RELIABILITY.values())
    )
    assert classifier.weights[0, -len(SHAPE_FEATURES)] > 0.1


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
