"""Pipeline from raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Every stage takes a SparkSession, the output of the previous stage, and the directory with the other tables. Its result
is materialized to shared storage and read back, so losing an executor never recomputes an earlier stage.

All stages process texts of any length without truncation, and return empty output for empty input. Extra columns pass
through regardless of their names, except that the last stage overwrites ``size``, ``shard`` and ``slot``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from timegrid.llm.decontamination import drop_contaminated
from timegrid.llm.mixing import resample
from timegrid.llm.near_duplicates import drop_near_duplicates
from timegrid.llm.quality import drop_low_quality
from timegrid.llm.queries import SHARDS, SOURCE_WEIGHTS
from timegrid.llm.sharding import assign_shards
from timegrid.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from timegrid.sources.tables import DataFolder
from timegrid.staging import run_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity, under a model trained on trusted documents, is too high for their language.

    Null and blank texts are dropped. A null language forms its own group, and a null id matches no label. Documents
    exactly at the threshold are kept, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, DataFolder(spark, sf_dir).read(LABELS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Null ids sort last, a hash of the text breaks ties between equal ids, and
    only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and blank texts are kept. Matching depends only on the text, so null ids, duplicate ids and duplicate rows need
    no special handling.
    """
    return drop_contaminated(docs, DataFolder(spark, sf_dir).read(BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample the documents of each source to match the target source weights.

    A null source forms its own group. Null and blank texts have zero weight and are sampled at their source's rate, so
    a source with no other texts is dropped. Rows with null or duplicate ids and duplicate rows are sampled
    independently.
    """
    return resample(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``size``, a ``shard`` and a ``slot`` within that shard.

    A null or empty text has size 1. Rows with identical texts, including duplicate rows, get distinct adjacent slots
    regardless of their ids.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded rows, the only table that is retained."""
    docs = DataFolder(spark, sf_dir).read(DOCUMENTS)
    return run_stages(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES], "shards"
    )
