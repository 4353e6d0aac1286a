"""Train an error classifier on manual labels, for messages that the keyword rules miss or misclassify.

The model is naive Bayes over a message's unigrams and bigrams. It trains in one aggregation, tolerates some label
noise, and is deterministic because it relies only on counts.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.errors import CATEGORIES, keyword_category
from timegrid.functions.times import to_timestamp_column

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.1


class Accuracy(NamedTuple):
    """Accuracy of the model and the keyword rules on the test split; None if the split is empty."""

    model: float | None
    keyword_rules: float | None


class Categorisation(NamedTuple):
    """Every error with its ``split`` and ``predicted_category``, and the accuracy on the test split."""

    errors: DataFrame
    accuracy: Accuracy


def learn_categories(errors: DataFrame, train_before: datetime) -> Categorisation:
    """Train on labelled errors before ``train_before``, evaluate on the other labelled ones, and classify all rows."""
    is_labelled = F.col("error_category").isin(*CATEGORIES)
    split = (
        F.when(
            is_labelled
            & (F.col("error_timestamp") < to_timestamp_column(train_before)),
            "train",
        )
        .when(is_labelled, "test")
        .otherwise("unlabelled")
    )
    # Repartition for parallelism: messages compress so well that a few input splits can hold many rows.
    predictions = _with_predictions(
        _with_features(errors.repartition("error_id").withColumn("split", split))
    )
    accuracy_exprs = (
        F.avg((prediction == F.col("error_category")).cast("int"))
        for prediction in (F.col("predicted_category"), keyword_category())
    )
    accuracy = Accuracy(
        *predictions.filter("split = 'test'").agg(*accuracy_exprs).first()
    )
    log.info("Learned the error categories: %s", accuracy)
    return Categorisation(
        predictions.select(*errors.columns, "split", "predicted_category"), accuracy
    )


def _with_features(errors: DataFrame) -> DataFrame:
    """Hash the unigrams and bigrams of the full message. Numbers are dropped because most are IDs and sizes."""
    words = F.regexp_extract_all(
        F.expr("lower(coalesce(error_message, ''))"), F.lit(r"\p{L}+"), 0
    )
    bigrams = F.expr(
        "transform(words, (word, at) -> concat_ws(' ', word, get(words, at + 1)))"
    )
    tokenized = errors.withColumn("words", words).withColumn(
        "terms", F.concat("words", bigrams)
    )
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(tokenized)


def _with_predictions(examples: DataFrame) -> DataFrame:
    training = examples.filter("split = 'train'")
    known_categories = sorted(
        category
        for (category,) in training.select("error_category").distinct().collect()
    )
    if not known_categories:
        return examples.withColumn("predicted_category", keyword_category())
    categories = F.lit(known_categories)
    labelled = training.withColumn(
        "label", F.array_position(categories, F.col("error_category")) - 1.0
    )
    model = NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="").fit(
        labelled
    )
    return model.transform(examples).withColumn(
        "predicted_category", categories[F.col("prediction").cast("int")]
    )
