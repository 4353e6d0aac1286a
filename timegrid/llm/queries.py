"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.llm.chat_format import ChatTemplate, format_chats
from timegrid.llm.chat_layouts import collect_messages
from timegrid.llm.decontamination import flag_contaminated
from timegrid.llm.embedding_duplicates import link_similar_vectors
from timegrid.llm.hot_keys import adaptive_salted_join
from timegrid.llm.maxent import score_documents, train_maxent
from timegrid.llm.mixing import mix_sources
from timegrid.llm.near_duplicates import cluster_near_duplicates
from timegrid.llm.pii import find_personal_data, build_masking_edits
from timegrid.llm.pii_labelers import find_rule_based_spans
from timegrid.llm.prefix_trie import build_prefix_trie, with_end_digests
from timegrid.llm.quality import classify_quality
from timegrid.llm.sharding import assign_shards
from timegrid.llm.substring_dedup import remove_repeated_passages
from timegrid.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from timegrid.llm.token_counts import apply_edits, count_tokens
from timegrid.llm.vector_codes import encode_vectors, train_codebooks
from timegrid.sources.tables import DataFolder
from timegrid.staging import staged

# Assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule-based spans, and all spans as ``kind:start:end``."""

    def serialize_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    detected = find_personal_data(DataFolder(spark, data_dir).read(DOCUMENTS))
    counts = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    return detected.withColumn(
        "base", F.expr("filter(spans, span -> span.certain)")
    ).select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a maximum-entropy model trained with 20% of the ids held out."""
    docs = DataFolder(spark, data_dir).read(DOCUMENTS)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    scores = score_documents(docs, train_maxent(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat records (``conv_id``, ``record``), then hash the re-parsed turns and the text in the loss spans."""
    parsed = format_chats(records, template).select(
        "conv_id",
        "layout",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(chars) AS formatted_chars",
        "layout",
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, and return its round-trip digests."""
    conversations = collect_messages(DataFolder(spark, data_dir).read(CONVERSATIONS))
    return chat_digests(
        conversations.selectExpr("conv_id", "struct(messages) AS record")
    )


def tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after rule-based PII masking, and its re-encoded characters."""
    counted = count_tokens(
        DataFolder(spark, data_dir).read(DOCUMENTS).select("doc_id", "text")
    )
    edits = build_masking_edits(find_rule_based_spans(F.col("text")))
    masked = apply_edits(
        counted.withColumns({"before": F.col("n_tokens"), "edits": edits})
    )
    return masked.selectExpr(
        "doc_id", "before AS n_tokens", "n_tokens AS n_tokens_masked", "reencoded_chars"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in shards balanced by byte size, with a checksum of the output text."""
    return assign_shards(
        DataFolder(spark, data_dir).read(DOCUMENTS).select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, its language threshold and its ``kept`` flag."""
    data = DataFolder(spark, data_dir)
    return classify_quality(data.read(DOCUMENTS), data.read(LABELS)).drop("row_key")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity >= 0.9, and its connected component."""
    return link_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with at most three epochs per source."""
    mixed = mix_sources(
        DataFolder(spark, data_dir).read(DOCUMENTS), SOURCE_WEIGHTS, carry=["doc_id"]
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the cluster's representative."""
    return cluster_near_duplicates(DataFolder(spark, data_dir).read(DOCUMENTS)).drop(
        "row_key"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few word substitutions."""
    data = DataFolder(spark, data_dir)
    return flag_contaminated(data.read(DOCUMENTS), data.read(BENCHMARK))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(
        DataFolder(spark, data_dir).read(DOCUMENTS).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per prefix trie node, with a digest of its end list. Each code point counts as one token."""
    nodes = with_end_digests(build_prefix_trie(turns, conversations))
    return nodes.drop("node").withColumnRenamed("saved_chars", "saved_tokens")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix trie nodes for the conversations table."""
    return trie_nodes(DataFolder(spark, data_dir).read(CONVERSATIONS))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 4-byte code and quantization error, its label's total error, and a codebook digest."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    codes = encode_vectors(vectors, codebooks, ["vec_id", "label"]).withColumn(
        "label", F.struct("label")
    )
    codes = staged(codes, "vector-codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return adaptive_salted_join(codes, label_errors, "label", "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
