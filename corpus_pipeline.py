"""From raw documents to token ids: clean, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the other tables. All but the last preserve the input columns. Empty
input gives empty output, and extra columns pass through regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import byte_bpe
from txnlake.llm.decontamination import find_leaks
from txnlake.llm.near_duplicates import drop_near_duplicates
from txnlake.llm.personal_data import find_personal_data
from txnlake.llm.quality_rules import apply_quality_rules
from txnlake.llm.queries import load_multilingual_vocabulary
from txnlake.llm.spans import redact_spans
from txnlake.llm.tables import read_table
from txnlake.sources.workspace import materialize


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have null text, and strip boilerplate."""
    valid_df = apply_quality_rules(_pack_passthrough_columns(docs, "source")).filter(
        "kept"
    )
    return _unpack_with_text(valid_df, F.col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    flagged_df = find_leaks(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_with_text(flagged_df.filter("NOT contaminated"), F.col("text"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, such as ``[EMAIL]``. No rows are dropped."""
    return _unpack_with_text(
        find_personal_data(_pack_passthrough_columns(docs)),
        redact_spans(F.col("personal_data")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` flag. Null text yields no tokens."""
    return byte_bpe.encode(docs, load_multilingual_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_sound),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and pack the row into a ``given`` struct to avoid name clashes."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", *extra_columns, passthrough.alias("given"))


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the packed rows with a new ``text``, recomputing ``n_chars`` where it changed."""
    row = F.col("given").withField("text", F.col("new_text"))
    passthrough_schema = packed_df.schema["given"].dataType
    if "n_chars" in passthrough_schema.names:
        length = F.length("new_text").cast(passthrough_schema["n_chars"].dataType)
        updated_length = F.when(F.col("new_text") != F.col("text"), length)
        row = row.withField("n_chars", updated_length.otherwise(F.col("given.n_chars")))
    return (
        packed_df.withColumn("new_text", text).select(row.alias("row")).select("row.*")
    )
