"""Quality filter that rejects documents whose perplexity under a model of trusted text is high for their language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.filtering import exclude_rows
from timegrid.llm.kneser_ney import compute_log_perplexities, train_kneser_ney
from timegrid.llm.tables import row_key
from timegrid.staging import StagingArea, scratch_tables, small_batches, staged

# Quantiles are computed from an exact histogram. Each bin (``level``) is a 0.2% step in perplexity.
LEVELS_PER_DECADE = 1000
# Assign folds by text hash, so duplicates get the same score and cannot leak between training and scoring.
_FOLD_EXPR = "xxhash64(text) < 0"


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    max_training_documents: int | None = None,
    trusted_quantile: float = 0.999,
) -> DataFrame:
    """Score each document with a Kneser-Ney model of trusted text and apply a per-language perplexity threshold.

    A document is *good* if all its labels have ``quality`` 1, and *trusted* if, in addition, none is ``toxic``. All
    trusted documents are used for training. Perplexity is biased low on training data, so the corpus is hashed into two
    folds, and each fold is scored by a model trained on the other fold's trusted documents. A language's threshold is
    the higher of two perplexity quantiles: over all its documents, at the fraction of its labelled documents that are
    good; and over its trusted documents, at ``trusted_quantile``. The latter prevents a clean corpus from losing a
    fixed fraction of its documents.

    Languages that lack trusted documents in either fold fall back to self-training. Preliminary models are fitted the
    same way on all documents in those languages, and each language's documents in the interquartile perplexity range
    are added to the training set. The threshold is the language's median perplexity plus the median margin between the
    other languages' thresholds and medians. If no language has trusted documents in both folds, there is nothing to
    calibrate against and no threshold is applied.

    Null texts and texts without words are rejected, and long texts are not truncated. A null ``lang`` is treated as
    its own language. Labels with a null id or quality are ignored. Documents exactly at the threshold are kept,
    duplicate input rows produce duplicate output rows, and other columns are ignored.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``lang``.
        labels: Rows with ``doc_id``, ``quality`` and ``toxic``, for a subset of the documents.
        order: The maximum n-gram length of the model.
        max_training_documents: Maximum training documents per model, for quick experiments. Unlimited by default.
        trusted_quantile: The minimum fraction of trusted documents to keep in each language.

    Returns:
        One row per document: ``doc_id``, ``row_key``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and
        ``kept``.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.expr("min(quality) = 1 AS good"),
        F.expr("coalesce(max(toxic), 0) = 0 AS harmless"),
    )
    with small_batches(docs.sparkSession), scratch_tables(docs.sparkSession) as keep:
        metadata = docs.select(
            "doc_id", row_key(), "lang", F.expr(_FOLD_EXPR).alias("fold")
        )
        metadata = keep(metadata.join(doc_labels, "doc_id", "left"))
        trusted = metadata.filter("good AND harmless")
        fold_coverage = trusted.groupBy(F.col("lang").alias("known_lang")).agg(
            F.expr("min(fold) < max(fold) AS vouched_for")
        )
        known_langs = keep(fold_coverage.filter("vouched_for"))
        pseudo_labeled = _select_pseudo_labeled(
            docs, metadata, known_langs, order, max_training_documents, keep
        )
        training_keys = keep(trusted.select("row_key").union(pseudo_labeled).distinct())
        training = docs.select(row_key(), "text").join(
            training_keys, "row_key", "left_semi"
        )

        scored = keep(
            metadata.join(
                _score_out_of_fold(docs, training, order, max_training_documents, keep),
                "row_key",
            )
        )
        calibration_docs = scored.filter("n_tokens > 1").join(
            known_langs, F.expr("lang <=> known_lang"), "left"
        )
        thresholds = keep(
            _compute_language_thresholds(calibration_docs, trusted_quantile, keep)
        )
        classified = scored.join(
            thresholds, F.expr("lang <=> cut_lang"), "left"
        ).selectExpr(
            "doc_id",
            "row_key",
            "lang",
            "n_tokens",
            "pow(10, log10_perplexity) AS perplexity",
            f"pow(10, (cut + 0.5D) / {LEVELS_PER_DECADE}) AS threshold",
            "n_tokens > 1 AND coalesce(level <= cut, true) AS kept",
        )
        return staged(classified, "quality")


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Return the documents that pass ``classify_quality``, preserving all columns."""
    return exclude_rows(
        docs, classify_quality(docs, labels, **options).filter("NOT kept")
    )


def _score_out_of_fold(
    docs: DataFrame,
    training: DataFrame,
    order: int,
    max_docs: int | None,
    keep: StagingArea,
) -> DataFrame:
    """Return the perplexity and ``level`` per ``row_key``, using a model fitted on the other fold of ``training``."""

    def score_fold(in_fold: Column) -> DataFrame:
        texts = training.filter(~in_fold).select("text")
        if max_docs is not None:
            texts = texts.orderBy(F.xxhash64("text")).limit(max_docs)
        with scratch_tables(docs.sparkSession) as model_staging:
            model = train_kneser_ney(texts, order, model_staging)
            return keep(
                compute_log_perplexities(
                    docs.filter(in_fold), model, keep=model_staging
                )
            )

    scores = score_fold(F.expr(_FOLD_EXPR)).union(score_fold(~F.expr(_FOLD_EXPR)))
    return scores.withColumn(
        "level", F.round(F.col("log10_perplexity") * LEVELS_PER_DECADE).cast("int")
    )


def _select_pseudo_labeled(
    docs: DataFrame,
    metadata: DataFrame,
    known_langs: DataFrame,
    order: int,
    max_docs: int | None,
    keep: StagingArea,
) -> DataFrame:
    """Return the ``row_key`` of documents in the interquartile perplexity range of languages not in ``known_langs``."""
    other_lang_docs = docs.select("doc_id", "lang", "text").join(
        known_langs, F.expr("lang <=> known_lang"), "anti"
    )
    if known_langs.isEmpty() or not other_lang_docs.count():
        return metadata.select("row_key").limit(0)
    scored = keep(
        metadata.join(
            _score_out_of_fold(other_lang_docs, other_lang_docs, order, max_docs, keep),
            "row_key",
        ).filter("n_tokens > 1")
    )
    histogram = scored.groupBy("lang", "fold", "level").count()
    window = Window.partitionBy("lang", "fold")
    percentile = (
        F.sum("count").over(window.orderBy("level")) - F.col("count") / 2
    ) / F.sum("count").over(window)
    # Trim both tails: the preliminary model is trained on junk too, and gives repetitive junk the lowest perplexity.
    iqr_levels = histogram.withColumn("standing", percentile).filter(
        "standing BETWEEN 0.25 AND 0.75"
    )
    bounds = iqr_levels.groupBy("lang", "fold").agg(F.min("level"), F.max("level"))
    bounds = keep(bounds.toDF("own_lang", "own_fold", "lowest", "highest"))
    within_iqr = F.expr(
        "lang <=> own_lang AND fold = own_fold AND level BETWEEN lowest AND highest"
    )
    return scored.join(bounds, within_iqr, "left_semi").select("row_key")


def _compute_language_thresholds(
    calibration_docs: DataFrame, trusted_quantile: float, keep: StagingArea
) -> DataFrame:
    """Return the highest accepted perplexity level (``cut``) for each language (``cut_lang``)."""
    histogram = calibration_docs.groupBy("lang", "level").agg(
        F.expr("count(*) AS documents"),
        F.expr("count(good) AS rated"),
        F.expr("count_if(good) AS good"),
        F.expr("count_if(good AND harmless AND vouched_for) AS trusted"),
    )
    lang_window = Window.partitionBy("lang")

    def ratio(numerator: str, denominator: str, frame: Window) -> Column:
        return F.try_divide(
            F.sum(numerator).over(frame), F.sum(denominator).over(lang_window)
        )

    cumulative = lang_window.orderBy("level")
    meets_quantiles = (
        ratio("documents", "documents", cumulative)
        >= ratio("good", "rated", lang_window)
    ) & (ratio("trusted", "trusted", cumulative) >= trusted_quantile)
    flagged = histogram.withColumns(
        {
            "reached": meets_quantiles,
            "past_middle": ratio("documents", "documents", cumulative) >= 0.5,
        }
    )
    levels = keep(
        flagged.groupBy("lang").agg(
            F.expr("min(if(reached, level, NULL)) AS cut"),
            F.expr("min(if(past_middle, level, NULL)) AS median"),
        )
    )
    margin = (
        levels.filter("cut IS NOT NULL")
        .selectExpr("ceil(median(greatest(cut - median, 0)))")
        .scalar()
    )
    return levels.select(
        F.col("lang").alias("cut_lang"),
        F.coalesce("cut", F.col("median") + margin).alias("cut"),
    )
