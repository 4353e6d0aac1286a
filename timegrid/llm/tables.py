"""Corpus table schemas, and helpers for building row keys and avoiding column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def row_key() -> Column:
    """Return a join key for documents. Unlike ``doc_id``, it is never null and distinguishes different texts."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which overwrite input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )
