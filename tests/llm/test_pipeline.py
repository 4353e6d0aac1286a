"""Test the pipeline end to end on the sample data, and each stage on edge-case rows."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_word_sampler,
    table,
)
from timegrid.llm.tables import DOCUMENTS
from timegrid.session import get_shared_dir

LEAKED_TEXT = "which of these made up rivers is the longest one in the whole wide world"
LONG_TEXT = " ".join(make_word_sampler("abcd")(60_000))
# (doc_id, text, lang, source) rows covering nulls, blank and long texts, duplicate IDs and texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (1, "", "en", "a"),
    (2, " \n", "en", "a"),
    (3, LONG_TEXT, "en", "a"),
    (4, "tie", "en", "a"),
    (4, "other tie", None, "a"),
    (None, "tie", "en", "a"),
    (5, LEAKED_TEXT, "en", "a"),
    (5, LEAKED_TEXT, "en", "a"),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality": [3, 4, 5, 6, 7, 8],
    "near_dedup": [1, 3, 4, 5, 7],
    "decontamination": [0, 1, 2, 3, 4, 5, 6],
    "mixing": [1, 2, 3, 4, 5, 6, 7, 8],
    "sharding": [0, 1, 2, 3, 4, 5, 6, 7, 8],
}


@pytest.fixture(scope="module")
def other_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, item_id=[None, 1], text=[LEAKED_TEXT, None]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    table(spark, doc_id=[None, 3], quality=[1, None], toxic=[0, None]).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, other_tables, name, stage):
    ids, texts, langs, sources = zip(*EDGE_CASE_ROWS, strict=True)
    docs = documents(spark, texts, ids, lang=langs, source=sources)
    result = stage(spark, docs, other_tables)
    rows = result.collect()
    assert result.columns == docs.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    assert Counter(
        (row.doc_id, row.text, row.lang, row.source) for row in rows
    ) == Counter(EDGE_CASE_ROWS[i] for i in EXPECTED_ROWS_BY_STAGE[name])
    assert (
        preserves_extra_columns(rows)
        and stage(spark, docs.limit(0), other_tables).collect() == []
    )


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_tables(
    spark, sample_dir
):
    existing_paths = set(Path(get_shared_dir(spark)).glob("timegrid-*"))
    result = corpus_pipeline.run(spark, sample_dir).toPandas()
    assert (
        len(set(Path(get_shared_dir(spark)).glob("timegrid-*")) - existing_paths) == 1
    )
    docs, labels, items = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet")
        for n in ("documents", "labels", "benchmark")
    )
    assert list(result.columns) == [*DOCUMENTS.columns, "size", "shard", "slot"]
    assert not result.duplicated(["shard", "slot"]).any()
    assert 1 < result.doc_id.value_counts().max() <= 3 and len(result) > 0.6 * len(docs)

    selected_docs = result.drop_duplicates("doc_id")
    assert selected_docs.merge(labels).quality.mean() > 0.97 > labels.quality.mean()
    assert selected_docs.text.is_unique and not docs.text.is_unique
    assert [
        any(item in text for item in items.text for text in df.text)
        for df in (docs, selected_docs)
    ] == [True, False]
