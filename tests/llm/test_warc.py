"""Tests for WARC files: lossless round trips, indexing and corrupt input. All pages and records are synthetic."""

import gzip
import hashlib
import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from fundtally.llm import queries
from fundtally.llm.warc import normalise_archives, read_index, read_records
from fundtally.llm.warc_writer import build_warc_records
from fundtally.session import session_settings
from tests.builders import make_df
from tests.llm.corpus import (
    LARGE_INPUT_SETTINGS,
    collect_row_counts,
    with_extra_columns,
)

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    random.Random(1).randbytes(3_000_000),
    b"last",
]


def make_resource_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


RECORDS = [make_resource_record(*indexed_block) for indexed_block in enumerate(BLOCKS)]


def pages_frame(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows)


def expected_records(rows) -> Counter:
    record_counts = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (other_id for other_id, _, other_html in rows if other_html == html),
            key=lambda other_id: -1 if other_id is None else other_id,
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        record_counts[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    return record_counts


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    source = tmp_path / "in 100%"
    destination = tmp_path / "out é+%41"
    warc_bytes = b"".join(RECORDS)
    (source / "nested").mkdir(parents=True)
    (source / "a b.warc.gz").write_bytes(gzip.compress(warc_bytes, 1))
    (source / "nested" / "a b.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:], 1)
    )
    (source / "plain.warc").write_bytes(warc_bytes)
    for _ in range(2):
        assert collect_row_counts(
            normalise_archives(spark, str(source), str(destination)), "records"
        ) == {(4,): 3}

    archives = list(destination.glob("*.warc.gz"))
    assert len(archives) == 3
    for archive in archives:
        content = archive.read_bytes()
        entries = map(
            json.loads, (destination / f"{archive.name}.idx").read_text().splitlines()
        )
        assert gzip.decompress(content) == warc_bytes
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == RECORDS
    index = read_index(spark, str(destination))
    assert collect_row_counts(read_records(index), "sha1(payload)") == {
        (hashlib.sha1(block).hexdigest(),): 3 for block in BLOCKS
    }
    assert collect_row_counts(
        read_records(index.filter("record_id = '<urn:x:3>'")), "string(payload)"
    ) == {("last",): 3}


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(RECORDS[1])[:-12],
        gzip.compress(RECORDS[1][:-9]),
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nA: b",
    ],
    ids=["stream cut", "block cut", "no record", "no length", "header cut"],
)
def test_corrupt_archive_raises_with_file_name_and_leaves_no_output(
    spark, tmp_path, damaged
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "damaged.warc.gz").write_bytes(damaged)
    with pytest.raises(Exception, match="MalformedArchive: .*damaged.warc.gz"):
        normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not list((tmp_path / "out").iterdir())


@pytest.mark.parametrize("plans", [{}, LARGE_INPUT_SETTINGS])
def test_edge_case_pages_round_trip(spark, tmp_path, plans):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00" * 100_000
    payloads = [
        large_html,
        small_html,
        large_html,
        small_html,
        warc_like_html,
        large_html,
    ]
    rows = [
        (page_id, f"x://a/{page_id}", html) for page_id, html in enumerate(payloads)
    ]
    rows += [
        (None, "x://b", large_html),
        (7, None, None),
        (8, "x://c d\r\nContent-Length: 0", ""),
        rows[0],
        rows[5],
    ]
    with_extra_columns(
        pages_frame(spark, rows), "digest", "payload", "id"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with session_settings(spark, plans):
        assert collect_row_counts(
            queries.archived_pages(spark, str(tmp_path)), "*"
        ) == expected_records(rows)


def test_skewed_payload_is_spread_across_partitions(spark):
    html_expr = "repeat(string(if(id % 3 = 0, 0, id)), 5) AS html"
    skewed_df = spark.range(0, 450_000, numPartitions=4).selectExpr(
        "id AS page_id", "'x://a' AS url", html_expr
    )
    with session_settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        revisits_df = build_warc_records(skewed_df, revisit_from_bytes=5).filter(
            "contains(record, 'WARC-Type: revisit')"
        )
        partition_sizes = [
            row["count"]
            for row in revisits_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 149_999 and max(partition_sizes) < 75_000


def test_revisit_record_has_required_warc_headers(spark):
    records_df = build_warc_records(
        pages_frame(spark, [(1, "x://a", "ab"), (2, "x://b", "ab")]),
        datetime(2024, 5, 6, tzinfo=UTC),
        2,
    )
    headers = (row.record.split("\r\n\r\n")[0] for row in sorted(records_df.collect()))
    response, revisit = (
        dict(line.split(": ") for line in header.splitlines()[1:]) for header in headers
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert revisit["WARC-Date"] == "2024-05-06T00:00:00Z"


def test_sample_pages_and_empty_input_round_trip(spark, small_store, tmp_path):
    rows = queries.read_table(spark, small_store, "pages").collect()
    assert collect_row_counts(
        queries.archived_pages(spark, small_store), "*"
    ) == expected_records(rows)
    pages_frame(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
