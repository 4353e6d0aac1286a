"""Test word hashing, tiling and array expressions against pure Python references."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, split_lowercase_words, table
from timegrid.llm.arrays import running
from timegrid.llm.tiles import map_tiles, assign_tiles, assign_tiles_by_sampling
from timegrid.llm.words import LOWERCASE_TABLE, SLICE_ROWS, split_words, text_slices
from timegrid.staging import scratch_tables


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n\x0b", max_size=60), max_size=6),
    st.sampled_from([0, 10]),
)
def test_word_hashes_match_only_for_equal_words(texts, suffix_bits):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], LOWERCASE_TABLE, suffix_bits
    )
    expected = [word for text in texts for word in split_lowercase_words(text)]
    assert words.counts.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_shifted_hashes_do_not_cross_text_boundaries():
    words = split_words(pa.array(["a b c", "", "d"]), LOWERCASE_TABLE)
    a, b, c, _ = words.hashes
    assert words.shifted(-1, 0).tolist() == [0, a, b, 0]
    assert words.shifted(2, 0).tolist() == [c, 0, 0, 0]


def test_text_slices_are_bounded_and_preserve_all_rows():
    texts = [*EDGE_CASE_TEXTS, "y" * 2_000_000, *[""] * 1000]
    slices = list(text_slices([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(map(len, slices)) == SLICE_ROWS


def test_running_sums_carry_across_blocks(spark):
    arrays_df = table(spark, values=[[], [5], list(range(64)), list(range(200))])
    for values, sums in arrays_df.select(
        "values", running(F.expr("CAST(values AS array<int>)"))
    ).collect():
        assert sums == [0, *accumulate(values)][:-1]


def test_skewed_bucket_tiles_are_bounded_and_cover_each_pair_once(spark):
    members_df = spark.range(403).selectExpr(
        "id div 400 AS bucket", "id AS member", "id % 2 = 0 AS is_core", "1 AS load"
    )

    def encode_pairs(batch, tiles):
        ids = batch["member"].to_numpy()
        tile_pairs = [
            (ids[left, None] * 1000 + ids[right]).ravel() for left, right in tiles
        ]
        assert max(map(len, tile_pairs)) < 40 * 40
        return pa.record_batch({"pair": np.concatenate(tile_pairs)})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        with scratch_tables(spark) as materialize:
            actual = (
                map_tiles(
                    assign_tiles(members_df, 20, materialize),
                    encode_pairs,
                    "pair bigint",
                )
                .toArrow()["pair"]
                .to_pylist()
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(actual) == [
        a * 1000 + b
        for a in range(0, 403, 2)
        for b in range(403)
        if a // 400 == b // 400
    ]


def test_sampled_tiling_splits_skewed_bucket_without_losing_pairs(spark):
    bucket_expr = "if(id < 3000, 0, id div 3) AS bucket"
    members_df = spark.range(3900).selectExpr(
        bucket_expr, "id AS member", "id % 3 = 0 AS is_core"
    )

    def count_pairs(batch, tiles):
        counts = [(left[:, None] != right).sum() for left, right in tiles]
        return pa.record_batch({"pairs": pa.array(counts, pa.int64())})

    with scratch_tables(spark) as materialize:
        pair_counts_df = map_tiles(
            assign_tiles_by_sampling(members_df, 256, materialize),
            count_pairs,
            "pairs bigint",
        )
        total_pairs, max_tile_pairs = pair_counts_df.agg(
            F.sum("pairs"), F.max("pairs")
        ).first()
    assert total_pairs == 1000 * 2999 + 300 * 2 and max_tile_pairs < 2 * 256 * 256
