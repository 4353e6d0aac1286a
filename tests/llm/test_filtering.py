"""Test excluding documents by row key, regardless of the Bloom filter's false positive rate."""

from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from timegrid.llm import filtering, lookup
from timegrid.llm.tables import row_key


@pytest.mark.parametrize("slot_bits", [22, 3, 1], ids=["roomy", "crowded", "full"])
def test_excludes_only_listed_rows_for_any_bloom_filter_size(
    spark, monkeypatch, slot_bits
):
    monkeypatch.setattr(lookup, "MAX_FILTER_SLOT_BITS", slot_bits)
    docs_df = documents(
        spark,
        ["text"] * 400 + EDGE_CASE_TEXTS,
        [*range(200)] * 2 + [None] * len(EDGE_CASE_TEXTS),
    )
    filtered_df = filtering.exclude_rows(
        docs_df, docs_df.filter("doc_id < 60").select(row_key())
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id not in range(60)
    )


def test_bloom_filter_passes_few_false_positives_to_join(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS row_key")
    candidates_df, unmatched_df = filtering.split_by_bloom_filter(
        df, df.filter("id < 1000")
    )
    assert 1000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 1100
