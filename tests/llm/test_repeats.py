"""Tests for salting duplicate keys to avoid data skew."""

from collections import Counter

from tests.llm.corpora import table
from timegrid.llm import lookup, repeats
from timegrid.staging import scratch_tables


def test_duplicate_keys_get_unique_salts_within_mask_regardless_of_filter_size(
    spark, monkeypatch
):
    key_counts = {
        i << 40: count for i, count in enumerate([2000, 2, *[9] * 5000, *[1] * 1000])
    }
    keys = list(Counter(key_counts).elements())
    input_df = table(spark, key=keys, serial=list(range(len(keys))))

    def collect_salted_keys(df):
        with scratch_tables(spark) as materialize:
            salted, projected = (
                out.collect()
                for out in repeats.salt_duplicate_keys(
                    df, "key", ["key"], materialize, 2**40 - 1
                )
            )
        assert [
            row.key >> 40 << 40 for row in sorted(salted, key=lambda row: row.serial)
        ] == keys
        assert Counter(row.key for row in projected) == Counter(
            row.key for row in salted
        )
        return {row.key for row in salted}

    salted_keys = collect_salted_keys(input_df)
    assert len(salted_keys) == len(keys) and salted_keys >= set(key_counts)
    monkeypatch.setattr(repeats, "_RUN_BITS", 4)
    monkeypatch.setattr(lookup, "MAX_FILTER_SLOT_BITS", 1)
    assert collect_salted_keys(input_df.repartition(5)) == salted_keys
