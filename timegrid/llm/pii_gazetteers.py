"""Join-based lookup for name gazetteers that are too large to inline in an expression.

Only hashes of each candidate's first and last words are shuffled for the lookup. Matches are joined back to their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.llm.arrays import let, extract_spans
from timegrid.llm.hot_keys import adaptive_salted_join
from timegrid.llm.pii_labelers import FINDERS, PRIOR_RELIABILITY, find_candidate_spans
from timegrid.staging import scratch_tables, staged

_GAZETTEER_INDEX = list(PRIOR_RELIABILITY).index("gazetteer")
_NAME_FINDER_INDICES = [
    index for index, finder in enumerate(FINDERS) if finder.kind == "name"
]


def find_candidates_with_gazetteer(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find candidate spans in ``texts`` (``row``, ``text``) and return a staged DataFrame of ``row`` and ``found``.

    The gazetteer labeler also votes for name candidates whose first or last word is in the ``name`` column of
    ``names``. Matching is exact and case-sensitive. Null and duplicate names have no effect, and other columns are
    ignored.
    """
    candidate_spans = let(
        find_candidate_spans(F.col("text")),
        lambda candidates: _with_boundary_words(F.col("text"), candidates),
    )
    gazetteer = names.filter("name IS NOT NULL").select(
        F.xxhash64("name").alias("word"), F.lit(True).alias("is_listed")
    )
    with scratch_tables(texts.sparkSession) as stage:
        # A retried task may generate different row ids, so materialize them before using them as a join key.
        rows = stage(
            texts.select(
                "row",
                candidate_spans.alias("found"),
                F.monotonically_increasing_id().alias("number"),
            )
        )
        words = rows.select(
            "number",
            F.explode(F.array_distinct(F.flatten("found.end_words"))).alias("word"),
        )
        matches = adaptive_salted_join(
            words, gazetteer.distinct(), "word", "number"
        ).filter("is_listed")
        matches_by_row = matches.groupBy("number").agg(
            F.collect_list("word").alias("listed")
        )
        updated_spans = F.transform(
            "found", lambda candidate: _with_gazetteer_vote(candidate, F.col("listed"))
        )
        return staged(
            rows.join(matches_by_row, "number", "left").select(
                "row", updated_spans.alias("found")
            ),
            "spans",
        )


def _with_boundary_words(text: Column, candidates: Column) -> Column:
    def add_word_hashes(candidate: Column, value: Column) -> Column:
        word_hashes = F.array(
            *(F.xxhash64(F.substring_index(value, " ", side)) for side in (1, -1))
        )
        is_name = candidate["finder"].isin(_NAME_FINDER_INDICES)
        return candidate.withField(
            "end_words", F.when(is_name, word_hashes).otherwise(F.array())
        )

    return F.zip_with(
        candidates,
        extract_spans(F.coalesce(text, F.lit("")), candidates),
        add_word_hashes,
    )


def _with_gazetteer_vote(candidate: Column, matched_words: Column) -> Column:
    def update_vote(vote: Column, labeler_index: Column) -> Column:
        return F.when(
            (labeler_index == _GAZETTEER_INDEX)
            & F.arrays_overlap(candidate["end_words"], matched_words),
            1,
        ).otherwise(vote)

    votes = F.transform(candidate["votes"], update_vote).cast("array<tinyint>")
    return candidate.withField("votes", votes).dropFields("end_words")
