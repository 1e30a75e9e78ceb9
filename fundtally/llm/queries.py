"""Queries that run each operator with its default settings on a full corpus table.

The corpus directory holds `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fundtally.llm.decontamination import with_leaks
from fundtally.llm.licenses import with_licenses
from fundtally.llm.near_duplicates import find_near_duplicate_groups
from fundtally.llm.packing import pack_pieces
from fundtally.llm.personal_data import PII_KINDS, with_personal_data
from fundtally.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    with_quality,
)
from fundtally.llm.repeated_spans import remove_repeated_spans
from fundtally.llm.tokens import tokenize_and_chunk
from fundtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    STANDARD_BLOCKLIST,
    SiteRule,
    UrlPolicy,
    apply_url_policy,
)
from fundtally.llm.warc import normalise_archives, read_index, read_records
from fundtally.llm.warc_writer import (
    PAGE_ID_HEADER,
    build_warc_records,
    write_monolithic_archives,
)
from fundtally.operators.joins import lookup_join
from fundtally.sources.scratch import materialize, new_scratch_path, private_scratch

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality model on the corpus's labelled documents, holding out a quarter of the ids for evaluation."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), train_labels)


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(read_table(spark, corpus_dir, "documents"))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def contaminated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items with their positions."""
    docs = with_leaks(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scored = with_quality(
        read_table(spark, corpus_dir, "documents"),
        fit_corpus_quality_model(spark, corpus_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return, per document, counts and a digest of the unobfuscated PII spans, and a list of all PII spans."""

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = with_personal_data(read_table(spark, corpus_dir, "documents"))
    return docs.selectExpr(
        "doc_id", "personal_data", "filter(personal_data, span -> span.plain) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('personal_data')} AS spans",
    )


def documents_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report how much was removed."""
    deduplicated = remove_repeated_spans(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", col("removed_passages") > 0)


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's URL verdict under the site rules, falling back to the standard blocklist if none matches."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return apply_url_policy(pages, UrlPolicy(SITE_RULES, STANDARD_BLOCKLIST)).drop(
        "url"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the evidence for each match."""
    return with_licenses(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_matches",
        "nullif(array_join(array_sort(array_distinct(licenses.license)), ','), '') AS license_ids",
        "licenses AS matches",
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, destination: str | None = None
) -> DataFrame:
    """Archive all pages as indexed WARC files in `destination`, then read them back and return per-record metadata."""
    destination = destination or new_scratch_path(spark, "archives")
    with private_scratch(spark):
        monolithic_path = new_scratch_path(spark, "monolithic-archives")
        write_monolithic_archives(
            build_warc_records(read_table(spark, corpus_dir, "pages")), monolithic_path
        )
        normalise_archives(spark, monolithic_path, destination)
    record_metadata = read_records(read_index(spark, destination)).selectExpr(
        f"bigint(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "headers['warc-type'] AS record_type",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    records = materialize(record_metadata, "warc-records")
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        lookup_join(revisits, originals, ["response_id"], "left"),
        allowMissingColumns=True,
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
