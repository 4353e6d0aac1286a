"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document gets an interval in a per-source cumulative sum, with length equal to its expected number of copies. All
intervals of a source are shifted by one random offset, and a document is emitted once per integer in its interval. Each
copy count is therefore its expected value rounded up or down, and the source's total is off by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.repeats import salt_duplicate_keys
from timegrid.llm.tables import row_key, unpack_row
from timegrid.staging import scratch_tables, staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Stratify documents into size classes 4% wide, so a source's word count tracks its target as closely as its copy count.
_SIZE_CLASSES_PER_DOUBLING = 16
_CELL_KEY = ("source_key", "size_class", "lane")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Compute the number of copies of each document so that per-source word counts follow ``weights``.

    The budget, ``total_share`` of the corpus word count, is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source's word count, and the excess is redistributed to the other sources by weight. The
    result depends only on the input rows and ``seed``.

    Null or blank texts count as zero words. Documents are never split, so a source can miss its target by up to the
    length of its longest document. A null source is treated as a regular source. Sources with no words or no positive
    weight get a target of 0. Duplicate rows are sampled individually, and large groups of duplicates are spread across
    tasks. The added columns overwrite pass-through columns with the same names.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: Either a DataFrame of ``source`` and ``weight``, where duplicate sources are summed, or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        total_share: Size of the mix relative to the corpus.
        max_repeats: Maximum number of passes over a source.
        seed: Seed for the offsets and for the ordering of similarly sized documents.
        carry: Columns to pass through. Only these are shuffled, and only once.

    Returns:
        The ``carry`` columns plus ``size`` (word count), ``source_size``, the source's ``target`` and ``copies``.
    """
    rows = docs.select(
        F.struct(*carry).alias("row"),
        _source_key(),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), row_key()).alias("draw"),
    )
    with scratch_tables(docs.sparkSession) as stage:
        rows, sampling_keys = map(
            _assign_cells,
            salt_duplicate_keys(rows, "draw", ["source_key", "size", "draw"], stage),
        )
        cells = stage(
            sampling_keys.groupBy(*_CELL_KEY).agg(
                F.count("*").alias("documents"), F.sum("size").alias("words")
            )
        )
        source_sizes = cells.groupBy("source_key").agg(
            F.sum("words").alias("source_size")
        )
        sources = stage(
            _with_targets(
                _with_weights(source_sizes, weights), total_share, max_repeats
            )
        )
        cells = staged(_with_cell_offsets(cells, sources, seed), "mix")

    start = F.col("cell_start") + _exclusive_running_sum(
        F.col("expected"), _CELL_KEY, ["draw"]
    )
    offsets_df = rows.join(cells, list(_CELL_KEY)).withColumn("start", start)
    copies_df = offsets_df.withColumn(
        "copies", F.expr("int(floor(start + expected) - floor(start))")
    )
    return unpack_row(copies_df, "size", "source_size", "target", "copies")


def resample(
    docs: DataFrame, weights: DataFrame | Sequence[float], **options: float
) -> DataFrame:
    """Repeat each document by the copy count from ``mix_sources``, returning only the input columns."""
    mixed_df = mix_sources(
        docs, weights, carry=[F.struct("*").alias("document")], **options
    )
    return mixed_df.select(F.inline(F.array_repeat("document", "copies")))


def _assign_cells(rows: DataFrame) -> DataFrame:
    """Split each source into cells, so that the running sum across a skewed source only needs per-cell totals.

    Lanes are ranges of ``draw``, which is also the sort key within a lane, so the lane count does not affect row order.
    """
    num_lanes = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.selectExpr(
        "*",
        f"floor(log2(size + 1) * {_SIZE_CLASSES_PER_DOUBLING}) AS size_class",
        f"shiftright(shiftright(draw, 32) * {num_lanes}, 32) AS lane",
    )


def _with_cell_offsets(cells: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the ``expected`` copies per document and each cell's start offset within its source.

    Decimal arithmetic keeps the sums exact, so adjacent intervals agree on their shared boundary.
    """
    expected_copies = F.expr(
        "CAST(nvl(try_divide(target, source_size), 0) AS decimal(15, 9))"
    )
    interval_length = F.col("documents") * F.col("expected")
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(10**9)) / 10**9
    ).cast("decimal(10, 9)")
    size_classes = (
        cells.groupBy("source_key", "size_class")
        .agg(F.sum("documents").alias("documents"))
        .join(sources.withColumn("expected", expected_copies), "source_key")
        .withColumn(
            "class_start",
            random_offset
            + _exclusive_running_sum(interval_length, ["source_key"], ["size_class"]),
        )
    )
    joined_df = cells.join(size_classes.drop("documents"), ["source_key", "size_class"])
    return joined_df.withColumn(
        "cell_start",
        F.col("class_start")
        + _exclusive_running_sum(interval_length, _CELL_KEY[:2], ["lane"]),
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts null sources last."""
    return F.expr("coalesce('0' || source, '1') AS source_key")


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0)).cast(
        "decimal(28, 9)"
    )


def _with_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        weighted_df = source_sizes.join(source_weights, "source_key", "left")
    else:
        weight_index = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(
            weights
        )
        weighted_df = source_sizes.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )
    return weighted_df.withColumn(
        "weight", F.expr("greatest(nanvl(double(weight), 0D), 0D)")
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget to sources by weighted water-filling. The input has only one row per source.

    Sources are ordered by how soon they reach their cap. Treating a prefix of them as capped gives a candidate level
    (words per unit of weight) for the rest. That level rises while the prefix contains only sources that really are
    capped and falls afterwards, so the maximum is the correct level.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide("room", "weight"), "source_key")
    budget = F.sum("source_size").over(global_window) * float(total_share)
    allocated = F.coalesce(
        F.sum("room").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    reverse_window = Window.orderBy(
        F.try_divide("room", "weight").desc(), F.desc("source_key")
    )
    return (
        sources.withColumn(
            "room",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(max_repeats)
            ).otherwise(0),
        )
        .withColumn(
            "level",
            F.try_divide(budget - allocated, F.sum("weight").over(reverse_window)),
        )
        .select(
            "source_key",
            "source_size",
            F.least("room", F.max("level").over(global_window) * F.col("weight")),
        )
        .toDF("source_key", "source_size", "target")
    )
