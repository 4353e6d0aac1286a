"""Parquet output tables with atomic commits."""

from timegrid.store.footprint import Footprint
from timegrid.store.store import Store
from timegrid.store.table import UNDATED, MicroBatch, Part, Table, VerificationError

__all__ = [
    "UNDATED",
    "Footprint",
    "MicroBatch",
    "Part",
    "Store",
    "Table",
    "VerificationError",
]
