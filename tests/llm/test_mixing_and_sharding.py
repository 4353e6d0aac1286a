"""Tests for source mixing (systematic sampling) and sharding (histogram sort)."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    split_lowercase_words,
    table,
)
from timegrid.llm.mixing import mix_sources, resample
from timegrid.llm.sharding import assign_shards, write_shards
from timegrid.llm.tables import row_key


def group_rows(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def reference_targets(sizes, weights):
    """Compute per-source targets by water-filling: cap each at 3x its size and redistribute the excess by weight."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - 3 * sum(sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        if not (
            over_cap := {
                source
                for source in sizes
                if scale * weights[source] > 3 * sizes[source]
            }
            - capped
        ):
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


@pytest.mark.usefixtures("many_partitions")
def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    names = ["", "B", "a", "hot", "￿", "😀", None]
    sources = [
        *rng.choices(names, [8, 1, 6, 60, 10, 9, 12], k=1500),
        *["hot"] * len(EDGE_CASE_TEXTS),
        "wordless",
    ]
    texts = [*("w " * rng.randrange(100) for _ in range(1500)), *EDGE_CASE_TEXTS, ""]
    docs = documents(spark, texts, source=sources, size=["replaced"] * len(texts))
    rows = mix_sources(docs, [1, 2, 3]).collect()
    assert preserves_extra_columns(rows) and all(
        row.size == len(split_lowercase_words(row.text)) for row in rows
    )

    groups = group_rows(rows, "source")
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    targets = reference_targets(
        sizes,
        dict(zip([*names[:4], "wordless", *names[4:]], [1, 2, 3] * 3, strict=False)),
    )
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) >= 3
    for source, group in groups.items():
        rate = targets[source] / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in group
        )
        assert {row.copies for row in group} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in group) - rate * len(group)) < 1
        assert abs(
            sum(row.copies * row.size for row in group) - targets[source]
        ) <= max(row.size for row in group)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert set(mix_sources(docs.repartition(5), [1, 2, 3]).collect()) == set(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.usefixtures("many_partitions")
def test_mixing_matches_sequential_systematic_sampling_per_source(spark):
    rng = random.Random(4)
    docs = documents(
        spark,
        ["w " * rng.randrange(1, 60) for _ in range(600)],
        source=rng.choices("abc", k=600),
    )
    hash_col = F.xxhash64(F.lit(0), row_key()).alias("own_draw")
    offset_col = F.expr("pmod(xxhash64(0, '0' || source), 1000000000) AS billionths")
    for group in group_rows(
        mix_sources(docs, [1, 2, 3], carry=["source", hash_col, offset_col]).collect(),
        "source",
    ).values():
        group.sort(
            key=lambda row: (
                math.floor(16 * (math.log(row.size + 1) / math.log(2))),
                row.own_draw,
            )
        )
        stride, offset = (
            round(10**9 * group[0].target / group[0].source_size),
            group[0].billionths,
        )
        cumulative_copies = [
            (offset + stride * i) // 10**9 for i in range(len(group) + 1)
        ]
        assert [row.copies for row in group] == [
            after - before for before, after in pairwise(cumulative_copies)
        ]


def test_mixing_duplicate_rows_is_independent_of_partitioning(spark):
    texts = ["a b c"] * 900
    ids = [None] * 600 + list(range(300))
    docs = documents(spark, texts, ids, source=["hot"] * 700 + ["other"] * 200)
    rows = mix_sources(docs, [1]).collect()
    assert len(rows) == 900 and preserves_extra_columns(rows)
    for group in group_rows(rows, "source").values():
        assert sum(row.copies for row in group) == 450
    assert Counter(mix_sources(docs.repartition(7), [1]).collect()) == Counter(rows)


def test_resample_with_weights_table(spark):
    sources = ["up", "down", "down", "down", "down", "unlisted", None, None]
    docs = documents(spark, ["a b"] * 8, [None] * 8, source=sources, copies=["own"] * 8)
    weights = table(spark, source=["up", "down", None, "absent"], weight=[3, 2, 2, 9])
    resampled_df = resample(docs, weights, total_share=7 / 8)
    rows = resampled_df.collect()
    assert (
        resampled_df.columns == docs.columns
        and preserves_extra_columns(rows)
        and {row.copies for row in rows} == {"own"}
    )
    assert Counter(row.source for row in rows) == {"up": 3, "down": 2, None: 2}


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_balanced_and_split_only_the_hot_key(spark):
    rng = random.Random(2)
    texts = [f"{i}é" * rng.randrange(1, 30) for i in range(2000)] * 2 + [
        "hot " * 20
    ] * 2000
    rows = assign_shards(documents(spark, texts), shards=7, tolerance=0.005).collect()
    assert sorted(row.doc_id for row in rows) == list(
        range(6000)
    ) and preserves_extra_columns(rows)
    target_size = sum(len(text.encode()) + 1 for text in texts) / 7
    for shard in group_rows(rows, "shard").values():
        assert sum(row.size for row in shard) == pytest.approx(target_size, rel=0.01)
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
    assert [
        text
        for text, group in group_rows(rows, "text").items()
        if len(group_rows(group, "shard")) > 1
    ] == [texts[-1]]


@pytest.mark.usefixtures("many_partitions")
def test_shards_match_global_sort_with_boundaries_within_tolerance(spark):
    rng = random.Random(6)
    docs = documents(spark, [f"{i} " * rng.randrange(1, 9) for i in range(3000)])
    actual = assign_shards(
        docs.withColumn("order", F.xxhash64(F.lit(0), "text")),
        shards=5,
        tolerance=0.002,
    ).collect()
    rows = sorted(actual, key=lambda row: row.order)
    assert rows == sorted(actual, key=lambda row: (row.shard, row.slot))
    target_size = sum(row.size for row in rows) / 5
    for boundary in range(1, 5):
        assert (
            abs(
                sum(row.size for row in rows if row.shard < boundary)
                - boundary * target_size
            )
            <= 0.002 * target_size
        )


def test_duplicate_rows_are_split_across_balanced_shards(spark):
    texts = ["same"] * 1000 + [None] * 1000 + [f"text {i}" for i in range(1000)]
    ids = [7] * 1000 + [None] * 1000 + list(range(1000))
    rows = assign_shards(documents(spark, texts, ids), shards=8).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(ids, texts, strict=True)
    )
    assert preserves_extra_columns(rows)
    for shard in group_rows(rows, "shard").values():
        assert sum(row.size for row in shard) == pytest.approx(
            sum(row.size for row in rows) / 8, rel=0.01
        )
        assert sorted(row.slot for row in shard) == list(range(len(shard)))


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None] * len(EDGE_CASE_TEXTS),
        slot=["replaced"] * len(EDGE_CASE_TEXTS),
    )
    write_shards(assign_shards(docs), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS)
    assert all(
        row.size == len((row.text or "").encode()) + 1 and 0 <= row.shard < 16
        for row in rows
    )
    for shard in group_rows(rows, "shard").values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))


def test_empty_tables(spark):
    assert mix_sources(documents(spark, [], source=[]), [1]).collect() == []
    assert assign_shards(documents(spark, [])).collect() == []
