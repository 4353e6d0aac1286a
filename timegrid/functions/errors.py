"""Keyword rules that classify error messages into categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords for each category, in order of precedence.
CATEGORY_KEYWORDS = {
    "NETWORK": ("connection", "timeout", "network"),
    "RATE_LIMIT": ("rate limit", "429", "too many requests"),
    "DATABASE": ("database", "sql", "postgres"),
    "API": ("api", "http", "json"),
    "RESOURCE": ("memory", "disk", "resource"),
}
UNKNOWN = "UNKNOWN"
CATEGORIES = (*CATEGORY_KEYWORDS, UNKNOWN)

_WHEN_CLAUSES = [
    f"WHEN lower(error_message) RLIKE '{'|'.join(keywords)}' THEN '{category}'"
    for category, keywords in CATEGORY_KEYWORDS.items()
]
CATEGORY_SQL = f"CASE {' '.join(_WHEN_CLAUSES)} ELSE '{UNKNOWN}' END"


def keyword_category() -> Column:
    """Return the first category with a case-insensitive keyword match in ``error_message``, or UNKNOWN."""
    return F.expr(CATEGORY_SQL)


def effective_category() -> Column:
    """Return ``error_category`` without validating it, falling back to the keyword rules when it is null."""
    return F.expr(f"coalesce(error_category, {CATEGORY_SQL})")
