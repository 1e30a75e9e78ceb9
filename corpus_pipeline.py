"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory
(see `fundtally.llm.queries`). Its result is materialized as Parquet, so losing an executor only
recomputes the current stage. All stages except the last preserve their input columns, regardless
of column names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from fundtally.llm.decontamination import drop_contaminated
from fundtally.llm.near_duplicates import drop_near_duplicates
from fundtally.llm.packing import pack_pieces
from fundtally.llm.personal_data import redact_personal_data
from fundtally.llm.quality import drop_low_quality
from fundtally.llm.queries import fit_corpus_quality_model, read_table
from fundtally.llm.tokens import tokenize_and_chunk
from fundtally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or rejected by the classifier. Duplicate rows get the same result."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id (nulls last) per group. All blank texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into sequences. Null or empty text yields one end token."""
    # Materialize between the steps so that each task needs one Python worker at a time instead of two.
    chunks = materialize(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("token_ids")),
        "token-pieces",
    )
    return pack_pieces(chunks).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
