"""Table maintenance for the price history: retention, compaction and the derived-column migration."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.series import with_derived_columns
from timegrid.functions.times import WEEK, ensure_utc, subtract_months
from timegrid.schemas import PRICES
from timegrid.store import UNDATED, Store, Table, VerificationError

log = logging.getLogger(__name__)

MIGRATED_PRICES = replace(
    PRICES,
    name="prices_migrated",
    columns={
        **PRICES.columns,
        "spread": "bigint",
        "total_volume": "bigint",
        "price_change_24h": "bigint",
    },
)


def apply_retention(table: Table, now: datetime, months: int = 6) -> list[str]:
    """Drop the UTC day partitions that ended at least ``months`` calendar months before ``now``, and return them.

    This is a metadata-only operation. ``Table.retired_folders`` then lists the files that can be purged.
    """
    expired_days = _get_days_ended_by(table, subtract_months(now, months))
    if expired_days:
        table.drop_days(expired_days)
    log.info("Retention dropped %d days from %s.", len(expired_days), table.spec.name)
    return expired_days


def get_compacted_days(table: Table) -> set[str]:
    """Return the day partitions that are compacted and have not been written to since."""
    return set(table.days()) - {
        part.day for part in table.version().parts if not part.compacted
    }


def compact_old_days(table: Table, now: datetime, age: timedelta = WEEK) -> list[str]:
    """Compact the uncompacted day partitions that ended at least ``age`` ago, and return them.

    Small appended files are merged into a few files sorted by ``item_id``, if present, then by time descending. This
    improves compression and lets single-item lookups skip other items' row groups.
    """
    days_to_compact = sorted(
        set(_get_days_ended_by(table, now - age)) - get_compacted_days(table)
    )
    item_sort_cols = [F.asc("item_id")] if "item_id" in table.spec.columns else []
    if days_to_compact:
        table.compact(days_to_compact, [*item_sort_cols, F.desc(table.spec.split_by)])
    log.info("Compacted %d days of %s.", len(days_to_compact), table.spec.name)
    return days_to_compact


def migrate_history(store: Store, prices: DataFrame) -> Table:
    """Write the history with spread, total volume and 24-hour price change to a separate table, and return it.

    The original table is left unchanged for rollback. The new table is published only if the row counts match.
    """

    def verify_row_count(written_df: DataFrame) -> None:
        expected = prices.count()
        actual = written_df.count()
        if actual != expected:
            raise VerificationError(
                f"The migration wrote {actual} rows instead of {expected}."
            )

    migrated_table = store.table(MIGRATED_PRICES)
    migrated_table.replace(with_derived_columns(prices), verify_row_count)
    return migrated_table


def _get_days_ended_by(table: Table, cutoff: datetime) -> list[str]:
    cutoff_day = ensure_utc(cutoff).date().isoformat()
    return [day for day in table.days() if day != UNDATED and day < cutoff_day]
