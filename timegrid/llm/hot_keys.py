"""Many-to-one lookup joins that tolerate arbitrarily skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adaptive_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join the materialized ``df`` to a ``lookup_df`` of any size that is unique on ``key``.

    Rows are salted by a hash of ``spread_by``, with as many salts as shuffle partitions. Standard salting replicates
    the whole lookup table for every salt; here each lookup row is replicated only for the salts that use its key.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_lane", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup_df = salted_df.select(key, "_lane").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_lane"], "left").drop("_lane")
