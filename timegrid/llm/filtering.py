"""Bloom filter prefiltering for joins that affect only some documents, to avoid shuffling the text of the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.llm.lookup import build_bloom_filter, might_contain
from timegrid.llm.tables import pack_row, row_key, unpack_row
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


def might_contain_key(key: Column | str, keys_df: DataFrame) -> Column:
    """Return a predicate that tests whether the hashed ``key`` may be in the materialized single-column ``keys_df``.

    There are no false negatives. The Bloom filter's size is capped, so its false-positive rate grows with ``keys_df``.
    """
    bloom = keys_df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(keys_df.toDF("key"))
    )

    @F.arrow_udf("boolean")
    def probe_bloom_filter(keys: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom.value, keys.to_numpy().view(np.uint64)))

    return probe_bloom_filter(key)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``row_key`` may be in ``keys_df`` and the rest, which can skip the join."""
    is_candidate = might_contain_key("row_key", keys_df.select("row_key"))
    return df.filter(is_candidate), df.filter(~is_candidate)


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded_keys``."""
    candidates, unmatched = split_by_bloom_filter(
        pack_row(docs, row_key=row_key()), excluded_keys
    )
    return unpack_row(
        unmatched.unionByName(
            candidates.join(excluded_keys.select("row_key"), "row_key", "anti")
        )
    )
