"""Queries that run each operator on its full input table from a directory of exported tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import byte_bpe, credentials, personal_data
from txnlake.llm.decontamination import find_leaks
from txnlake.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from txnlake.llm.quality_model import QualityModel
from txnlake.llm.quality_rules import apply_quality_rules
from txnlake.llm.queries.digests import summarize_spans
from txnlake.llm.sharding import assign_shards, link_by_equal_value
from txnlake.llm.tables import read_table
from txnlake.llm.warc.captures import assemble_captures
from txnlake.llm.warc.fields import PAGE_ID_HEADER, field
from txnlake.llm.warc.reading import read_records
from txnlake.llm.warc.writing import write_archives
from txnlake.sources.workspace import new_run_path, materialize

NUM_SHARDS = 16


def load_multilingual_vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``folder`` or ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.Vocabulary.from_rank_file(f"{folder}/byte_bpe_multi_50k.tiktoken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the ids held out, then score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = QualityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(documents, load_multilingual_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data (PII) spans detected in each document."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return summarize_spans(detections, "personal_data", personal_data.SEED_DETECTORS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's payload size, digest and record type."""
    folder = new_run_path(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(read_table(spark, data_dir, "pages"), folder, now)
    records = (
        read_records(spark, folder)
        .withColumn("page_id", field(F.col("head"), PAGE_ID_HEADER).cast("long"))
        .drop("uri", "head", "http_head", "payload")
    )
    return assemble_captures(records).select(
        "response.page_id",
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
        F.col("request").isNotNull().alias("has_request"),
        F.size("metadata").alias("n_metadata"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, co-locating exact duplicates if they fit."""
    documents = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias(
                "size"
            ),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.unhex(F.md5("text")).alias("digest"),
        )
    )
    links = link_by_equal_value(documents, F.col("digest"))
    return assign_shards(documents, links, NUM_SHARDS, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each one contains."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    labels = F.transform(
        "leaks", lambda leak: F.concat_ws(":", leak["kind"], leak["item_id"])
    )
    return find_leaks(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.subsequence"), F.lit(0.0)).alias("subsequence"),
        F.array_join(labels, ",").alias("leaks"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    clustered = mark_near_duplicates(documents, SimilarityConfig(shingle_words=2))
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets and related credential fields detected in each document."""
    detections = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return summarize_spans(detections, "secrets", credentials.STRONG_DETECTORS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate word count and quality flags."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )
