"""Helpers for building and checking small synthetic corpora."""

import random
import re
from itertools import accumulate, product

import pyarrow as pa

from tests.comparison import connect

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "x" * 70_000,
    "naïve 😀 ΣΑΣ \x00 end",
    "again " * 3000,
    None,
    "one",
]
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "member",
    "count",
    "class",
    "start",
    "lane",
    "range",
    "kept",
    "others",
    "a.b",
)


def make_word_sampler(letters):
    """Return a function that samples a given number of words from a Zipf-distributed vocabulary over ``letters``."""
    vocabulary = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product(letters, repeat=length)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(5, len(vocabulary) + 5)))
    rng = random.Random(letters)
    return lambda size: rng.choices(vocabulary, cum_weights=cum_weights, k=size)


def table(spark, **columns):
    """Create a DataFrame with three partitions; all-null columns are typed as string, or bigint if named ``*_id``."""
    arrays = {name: pa.array(values) for name, values in columns.items()}
    for name, values in arrays.items():
        if pa.types.is_null(values.type):
            arrays[name] = values.cast(
                pa.int64() if name.endswith("_id") else pa.string()
            )
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame that includes ``CONFLICTING_COLUMNS``; ``ids`` defaults to a sequence from 0."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(texts))
    return table(
        spark,
        doc_id=ids or list(range(len(texts))),
        text=texts,
        **extra_columns | columns,
    )


def run_corpus_sql(data_dir, statement):
    """Run a DuckDB statement against the documents and conversations tables in ``data_dir``."""
    with connect(data_dir) as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def index_by_id(df, key="doc_id"):
    """Collect the DataFrame into a dict of rows keyed by id."""
    return {row[key]: row for row in df.collect()}


def split_lowercase_words(text):
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def preserves_extra_columns(rows):
    """Return whether ``CONFLICTING_COLUMNS`` are unchanged in the collected rows."""
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(num_nodes, edges):
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
