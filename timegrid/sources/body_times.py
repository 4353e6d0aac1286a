"""Parse response body timestamps in any of the formats that the source API uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions import json_values
from timegrid.functions.times import MAX_TIMESTAMP, EPOCH, iso_text, micros
from timegrid.sources.responses import with_optimizer_barrier

# Supported timestamps range from the year 1970 to the year 9999.
MAX_TIMESTAMP_MICROS = micros(MAX_TIMESTAMP - EPOCH)

_DIGITS_PATTERN = r"\A([0-9]+)\z"
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"

# The UTC offset is applied manually because Spark's cast only supports offsets up to 18 hours.
_PARSE_TIME_EXPR = """
    CASE WHEN _time.is_blank OR _time.number = 0 THEN struct('missing' AS form, bigint(NULL) AS micros)
         WHEN _time.number > 0 THEN struct('epoch' AS form, bigint(_time.exact_number * 1000000) AS micros)
         WHEN _time.digits <> '' THEN struct(
             'epoch_text' AS form, try_multiply(try_cast(_time.digits AS bigint), 1000000L) AS micros)
         WHEN _time.clock <> '' THEN struct(
             if(_time.zone = '', 'naive', 'zoned') AS form,
             unix_micros(try_cast(_time.clock || 'Z' AS timestamp)) - if(
                 _time.zone IN ('', 'Z'),
                 0L,
                 if(startswith(_time.zone, '-'), -60000000L, 60000000L)
                     * (int(substr(_time.zone, 2, 2)) * 60 + int(substr(_time.zone, 5, 2)))) AS micros)
    END"""


def with_parsed_timestamp(df: DataFrame, value: Column) -> DataFrame:
    """Parse the variant ``value`` as a timestamp. Pass a string or numeric column as ``column.cast("variant")``.

    Adds ``time_form`` (missing, epoch, epoch_text, zoned, naive or invalid), ``strict_ts``, and ``lenient_ts``,
    which also accepts naive timestamps and treats them as UTC.
    """
    text = json_values.string_value(value)
    timestamp_parts = F.struct(
        (value.isNull() | F.is_variant_null(value)).alias("is_blank"),
        json_values.number_value(value).alias("number"),
        json_values.number_value(value, "decimal(30,18)").alias("exact_number"),
        F.regexp_extract(text, _DIGITS_PATTERN, 1).alias("digits"),
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).alias("clock"),
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2).alias("zone"),
    )
    in_range = f"_reading.micros BETWEEN 0 AND {MAX_TIMESTAMP_MICROS}"
    return (
        df.withColumn("_time", with_optimizer_barrier(timestamp_parts))
        .withColumn("_reading", with_optimizer_barrier(F.expr(_PARSE_TIME_EXPR)))
        .selectExpr(
            "* EXCEPT (_time, _reading)",
            f"if({in_range} OR _reading.form = 'missing', _reading.form, 'invalid') AS time_form",
            f"if({in_range} AND _reading.form <> 'naive', timestamp_micros(_reading.micros), NULL) AS strict_ts",
            f"if({in_range}, timestamp_micros(_reading.micros), NULL) AS lenient_ts",
        )
    )


def normalize_body_timestamps(documents_df: DataFrame) -> DataFrame:
    """Return the timestamp format and UTC timestamp of each document whose body is a JSON object."""
    json_objects_df = (
        documents_df.filter(F.col("body").rlike(r"\A\s*\{"))
        .select(
            "payload_id",
            with_optimizer_barrier(json_values.parse_json("body")).alias("document"),
        )
        .filter("document IS NOT NULL")
    )
    return (
        with_parsed_timestamp(
            json_objects_df, json_values.field("document", "timestamp")
        )
        .selectExpr("payload_id", "time_form AS form", "strict_ts", "lenient_ts")
        .distinct()
        .withColumn("iso_text", iso_text("strict_ts"))
    )
