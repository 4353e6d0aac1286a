"""Validate and flatten catalog responses.

A body is either an object of entries keyed by item id or an array of entries with an ``id`` field. Entry fields are
parsed as variants to distinguish a missing flag, which takes its default, from a JSON null, which stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions import json_values
from timegrid.schemas import ITEM_ATTRIBUTES, to_ddl
from timegrid.sources.responses import (
    successful_response_body,
    with_optimizer_barrier,
    classify_http_status,
)

# Responses are applied in this order.
DOCUMENT_ORDER = ("fetched_at", "payload_id")
# Maps column names to source field names where they differ.
SOURCE_FIELD_NAMES = {"description": "examine", "buy_limit": "limit"}
# Flags that default to true when missing from an entry. All other flags default to false.
DEFAULT_TRUE_COLUMNS = ("tradeable", "tradeable_on_ge")

_FIELD_TYPES = {
    "id": "bigint",
    **{
        SOURCE_FIELD_NAMES.get(name, name): data_type
        for name, data_type in ITEM_ATTRIBUTES.items()
    },
}
_ENTRY_SCHEMA = f"struct<{to_ddl(dict.fromkeys(_FIELD_TYPES, 'variant'))}>"

# SQL predicate templates that validate a JSON value against each column type.
_TYPE_CONDITIONS = {
    "string": "schema_of_variant({value}) = 'STRING'",
    "boolean": "schema_of_variant({value}) = 'BOOLEAN'",
    "bigint": "schema_of_variant({value}) = 'BIGINT'",
    "int": "schema_of_variant({value}) = 'BIGINT' AND {typed} IS NOT NULL",
    "decimal(10,3)": "schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' AND {typed} IS NOT NULL",
    "date": "string({value}) LIKE '____-__-__' AND string({value}) <=> string({typed})",
}


def parse_catalog_documents(documents_df: DataFrame) -> DataFrame:
    """Parse and validate catalog responses without a shuffle. Duplicate documents produce duplicate entries.

    Replaces ``body`` with ``fault`` (null if the document is valid) and ``entries`` (the typed entries of a valid
    document, in order). An array entry whose id is 0 or missing has a null ``item_id``.
    """
    raw_entries_df = (
        documents_df.withColumn(
            "document",
            with_optimizer_barrier(json_values.parse_json(successful_response_body())),
        )
        .withColumn(
            "listed",
            with_optimizer_barrier(
                F.try_variant_get("document", "$", f"array<{_ENTRY_SCHEMA}>")
            ),
        )
        .withColumn(
            "keyed",
            with_optimizer_barrier(
                F.try_variant_get("document", "$", f"map<string, {_ENTRY_SCHEMA}>")
            ),
        )
        .selectExpr(
            "*", "coalesce(listed, map_values(keyed)) AS raw", "map_keys(keyed) AS keys"
        )
    )
    type_checks_sql = " AND ".join(
        _type_check_sql(field, data_type) for field, data_type in _FIELD_TYPES.items()
    )
    has_valid_keys = F.isnull("keys") | F.forall("keys", json_values.is_item_key)
    body_fault = (
        F.when(F.isnull("document"), "invalid_json")
        .when(F.isnull("raw"), "no_data")
        .when(
            has_valid_keys
            & F.expr(f"forall(raw, entry -> entry IS NOT NULL AND {type_checks_sql})"),
            None,
        )
        .otherwise("bad_entry")
    )
    item_id_sql = "if(keys IS NULL, nullif(bigint(entry.id), 0), bigint(keys[position])) AS item_id"
    attributes_sql = ", ".join(
        _attribute_sql(name, data_type) for name, data_type in ITEM_ATTRIBUTES.items()
    )
    entries_sql = f"CASE WHEN fault IS NULL THEN transform(raw, (entry, position) -> struct({item_id_sql}, {attributes_sql})) END"
    return (
        raw_entries_df.withColumn(
            "fault",
            with_optimizer_barrier(F.coalesce(classify_http_status(), body_fault)),
        )
        .withColumn("entries", with_optimizer_barrier(F.expr(entries_sql)))
        .drop("body", "document", "listed", "keyed", "raw", "keys")
    )


def explode_catalog_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry that has an item id, with its payload id and ``position``. ``name`` may be null."""
    return (
        parsed_df.selectExpr(
            "payload_id", "fetched_at", "posexplode(entries) AS (position, entry)"
        )
        .select("payload_id", "fetched_at", "position", "entry.*")
        .filter("item_id IS NOT NULL")
    )


def _type_check_sql(field: str, data_type: str) -> str:
    """Build a SQL predicate that checks that an entry field is missing, null, or a valid ``data_type`` value."""
    value_sql = f"entry.`{field}`"
    matches_type = _TYPE_CONDITIONS[data_type].format(
        value=value_sql, typed=f"try_cast({value_sql} AS {data_type})"
    )
    return f"({value_sql} IS NULL OR {matches_type} OR is_variant_null({value_sql}))"


def _attribute_sql(name: str, data_type: str) -> str:
    """Build the SQL expression that extracts one catalog column from a valid entry."""
    value_sql = f"entry.`{SOURCE_FIELD_NAMES.get(name, name)}`"
    cast_sql = f"cast({value_sql} AS {data_type})"
    if data_type == "boolean":
        cast_sql = (
            f"if({value_sql} IS NULL, {name in DEFAULT_TRUE_COLUMNS}, {cast_sql})"
        )
    return f"{cast_sql} AS `{name}`"
