"""Column expressions that operate on arrays within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64
_CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = lambda acc, x: acc + x
) -> Column:
    """Return the exclusive prefix scan of an integer array, starting from 0. Defaults to a prefix sum.

    Appending to an array in a fold would take quadratic time, so the scan combines per-block totals first.
    """

    def fold(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda acc, x: combine(acc, x))

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)
        )

    def scan_block(block: Column, offset: Column) -> Column:
        return let(
            offset,
            lambda base: F.transform(
                block, lambda _, i: combine(base, fold(F.slice(block, 1, i)))
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, fold),
            lambda totals: F.transform(
                blocks, lambda block, i: scan_block(block, fold(F.slice(totals, 1, i)))
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_all_blocks))


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span (``start``, ``end``).

    ``substring`` would rescan the text from the start for every span, so it is first split into fixed-size chunks.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            (span[bound] / _CHUNK_CHARS).cast("int") for bound in ("start", "end")
        )
        enclosing_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(
            enclosing_text,
            span["start"] % _CHUNK_CHARS + 1,
            span["end"] - span["start"],
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        chunks,
        lambda bound_chunks: F.transform(
            spans, lambda span: extract_span(bound_chunks, span)
        ),
    )
