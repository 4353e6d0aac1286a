"""Strict JSON parsing built on Spark's variant type.

Spark's parsers are too lenient for validation: they ignore trailing content after the first JSON value, and their
casts coerce "12" and 12.5 to 12.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel is random so that input cannot spoof it and close the wrapping array early.
END_OF_TEXT_SENTINEL = f"end of text {secrets.token_hex(16)}"

# JSON write options; Spark's default format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` into a variant, or return null unless the entire text is exactly one JSON value.

    The text is wrapped in an array and followed by a sentinel. The sentinel is the second and last element only if
    there is no trailing content.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT_SENTINEL}"]'))
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = (
            F.try_variant_get(parsed, "$[1]", "string") == END_OF_TEXT_SENTINEL
        )
        is_single_value = (
            has_sentinel & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        )
        return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))

    # Bind the array to a lambda argument so it is parsed once instead of once per reference.
    return F.get(F.transform(F.array(wrapped), unwrap_if_valid), 0)


def field(document: Column | str, name: str) -> Column:
    """Extract a top-level field as a variant: SQL null if it is missing, a variant null if it is JSON null."""
    return F.try_variant_get(document, f"$.{name}", "variant")


def as_text(value: Column | str) -> Column:
    """Convert any JSON value to text; strings are unquoted and unescaped."""
    return F.try_variant_get(value, "$", "string")


def string_value(value: Column | str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def integer_value(value: Column | str, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits in ``data_type``, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", data_type)
    )


def number_value(value: Column | str, data_type: str = "double") -> Column:
    """Return the value if it is a JSON number that fits in ``data_type``, otherwise null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", data_type))


def is_item_key(key: Column) -> Column:
    """True if ``key`` is a 64-bit id in decimal digits, without sign, padding or leading zeros."""
    return F.greatest(key.try_cast("bigint"), F.lit(0)).cast("string") == key
