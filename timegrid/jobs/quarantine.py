"""Quarantine invalid rows and documents, along with the rejection reason, for manual review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.integrity import find_rule_violations
from timegrid.analytics.requests import with_document_outcome
from timegrid.schemas import INTERVAL_PAYLOADS, TableSpec
from timegrid.session import checkpointed
from timegrid.sources.price_documents import parse_interval_documents
from timegrid.store import Store

QUARANTINED_ROWS = TableSpec(
    "quarantined_rows",
    {"table_name": "string", "rule": "string", "row": "string"},
    key=("table_name", "rule", "row"),
)
QUARANTINED_DOCUMENTS = TableSpec(
    "quarantined_documents",
    {**INTERVAL_PAYLOADS.columns, "reason": "string"},
    key=INTERVAL_PAYLOADS.key,
)


def quarantine_invalid_rows(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Quarantine rows that violate their table's integrity rules, skipping those already quarantined."""
    store.table(QUARANTINED_ROWS).insert_missing(find_rule_violations(tables))


def validate_documents(
    store: Store, interval_documents: DataFrame, strict_time_zones: bool = True
) -> DataFrame:
    """Quarantine invalid five-minute responses and return the validation outcome of every response.

    Each body is parsed once, and only the bodies of rejected documents are kept after parsing.
    """
    outcomes = checkpointed(
        with_document_outcome(
            parse_interval_documents(interval_documents, strict_time_zones)
        )
        .withColumn("body", F.expr("nvl2(fault, body, NULL)"))
        .selectExpr(
            *INTERVAL_PAYLOADS.columns,
            "fault AS reason",
            "outcome",
            "entries",
            "records",
        )
        .distinct()
    )
    store.table(QUARANTINED_DOCUMENTS).insert_missing(
        outcomes.filter("reason IS NOT NULL")
    )
    return outcomes.select("payload_id", "mode", "outcome", "entries", "records")
