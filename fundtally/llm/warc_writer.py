"""Write web pages as WARC 1.1 records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)

from fundtally.llm.side_tables import join_on_content_hash

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _sanitise_header_value(text: Column) -> Column:
    for character in "\r\n ":
        text = replace(text, lit(character), lit(f"%{ord(character):02X}"))
    return text


def _build_record_id(*key_columns: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_warc_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one WARC `record` per page, without the trailing record separator.

    The payload is the page's HTML in UTF-8, and the page id is stored in the `Page-ID` header. Among pages
    with an identical payload of at least `revisit_from_bytes`, the one with the largest id becomes a response
    record, and the others become revisit records that refer to it. All are dated `captured_at` (default: now).

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. A null id sorts lowest and
    gets no header. Ties on the id are broken by record id, and duplicate rows produce identical records.
    Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.select(
            id_column,
            coalesce(url_column, lit("about:blank")),
            coalesce(html_column, lit("")),
        )
        .toDF("id", "url", "payload")
        .withColumns({"digest": sha1("payload"), "size": octet_length("payload")})
        .withColumn("record_id", _build_record_id("id", "url", "digest"))
    )
    originals = (
        captures.filter(col("size") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("id", "record_id"))["record_id"].alias("original"),
            count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _build_header_block("HTTP/1.1 200 OK", http_fields)
    block = concat(http_header, when(is_revisit, "").otherwise(col("payload")))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _sanitise_header_value(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original")),
        PAGE_ID_HEADER: _sanitise_header_value(col("id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    blocks = join_on_content_hash(
        captures, originals, "digest", "repeated-payloads"
    ).withColumn("block", block)
    return blocks.select(
        concat(_build_header_block("WARC/1.1", warc_fields), "block").alias("record")
    )


def write_monolithic_archives(records: DataFrame, folder: str) -> None:
    """Write `build_warc_records` output to a new folder, one gzip stream per partition, using fast compression.

    These files are not splittable. Use `warc.normalise_archives` to enable random access to their records.
    """
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep="\r\n\r\n"
    )
