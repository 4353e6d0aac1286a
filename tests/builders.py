"""Builders for small test tables. All names, messages and prices used in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,3)": pa.decimal128(10, 3),
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp; the date defaults to 2024-01-15 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-15 {text}"
    ).replace(tzinfo=UTC)


def arrow_table(spec, rows) -> pa.Table:
    """Build an Arrow table from dict rows using the spec's schema; omitted values are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: ARROW_TYPES[sql_type] for name, sql_type in spec.columns.items()}
        ),
    )


def create_df(spark, spec, rows):
    """Create a DataFrame from dict rows."""
    return spark.createDataFrame(arrow_table(spec, rows))


def write_table_file(data_dir, spec, rows) -> None:
    """Append the rows to a table in ``data_dir`` as one Parquet file."""
    table_dir = Path(data_dir, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table(spec, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def values(df, *columns) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def price(ts, item_id=1, high=100, low=90, volume=1, **others) -> dict:
    """Build a price history row."""
    ts = at(ts) if isinstance(ts, str) else ts
    price_fields = {
        "avg_high_price": high,
        "avg_low_price": low,
        "high_price_volume": volume,
    }
    return {"ts": ts, "item_id": item_id, **price_fields, "inserted_at": ts, **others}


def record(record_id, ts, item_id=1, high=100, received_at="12:00", **others) -> dict:
    """Build a feed row."""
    metadata = {
        "record_id": record_id,
        "batch_id": 1,
        "collector_name": "a",
        "received_at": at(received_at),
    }
    return {**metadata, **price(ts, item_id, high, **others)}


def response(payload_id, body, fetched_at="10:01", **others) -> dict:
    """Build a successful live response row; a body that is not a string or None is serialized as JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    request = {
        "payload_id": payload_id,
        "collector_name": "a",
        "mode": "live",
        "endpoint": "mapping",
    }
    return {
        **request,
        "fetched_at": at(fetched_at),
        "http_status": 200,
        "body": text,
        **others,
    }


def collector_event(event_id, kind, occurred_at, collector_name="a", **others) -> dict:
    """Build an event row recording a collector's operation on its state."""
    occurred_at = at(occurred_at) if isinstance(occurred_at, str) else occurred_at
    return {
        "event_id": event_id,
        "collector_name": collector_name,
        "occurred_at": occurred_at,
        "kind": kind,
        **others,
    }


def item(item_id, name="Widget", **others) -> dict:
    """Build an item catalogue row."""
    return {
        "item_id": item_id,
        "name": name,
        "created_at": at("00:00"),
        "updated_at": at("00:00"),
        **others,
    }


def collector(name="a", status="running", **others) -> dict:
    """Build a collector state row."""
    return {
        "collector_name": name,
        "status": status,
        "updated_at": at("00:00"),
        **others,
    }
