"""Normalise WARC files for random access and read their records through an index.

A WARC file compressed as a single gzip stream is not splittable, so one task must read it sequentially.
Normalising decompresses it in one streaming pass and writes each record as a separate gzip member. A
sidecar index stores the member offsets, so that any task can then fetch any record.

Tasks open files through `pyarrow.fs`, so folders must be on a file system that both PyArrow and Spark
support: a shared mount, HDFS or an object store.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.llm.workers import decoded, prepare_workers
from fundtally.sources.filesystem import make_folder, qualify_path
from fundtally.sources.scratch import materialize

INDEX_SUFFIX = ".idx"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = (b"\r\n", b"\n")
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


class MalformedArchive(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@%"))


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse a header block into a dict keyed by lowercase field name, unfolding continuation lines."""
    fields, name = {}, None
    for line in decoded(header_block).split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read the next record's header block, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in _BLANK_LINE:
        pass
    if line and not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record starts with {line[:40]!r}")
    lines = [line]
    while line and line not in _BLANK_LINE:
        lines.append(line := stream.readline())
        if not line:
            raise MalformedArchive("the last header is cut short")
    return b"".join(lines)


def rewrite_records(stream: BinaryIO, output: BinaryIO, level: int) -> Iterator[dict]:
    """Copy each record of a decompressed stream into its own gzip member, and yield its index entry.

    Blocks are copied in chunks up to their Content-Length, so they may have any size and content.
    """
    offset = 0
    while header_block := _read_header_block(stream):
        fields = _parse_header_fields(header_block)
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchive(
                f"the record {fields.get('warc-record-id')} has no length"
            )
        length = output.write(compressor.compress(header_block))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise MalformedArchive(
                    f"the record {fields.get('warc-record-id')} is cut short"
                )
            length = length + output.write(compressor.compress(chunk))
            remaining = remaining - len(chunk)
        length += output.write(compressor.compress(_RECORD_END) + compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }
        offset += length


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it on success. Spark ignores temp files left by lost tasks."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _normalise_file(source: str, destination: str, level: int) -> dict:
    (source_fs, source_path), (destination_fs, folder) = _resolve_uri(
        source
    ), _resolve_uri(destination)
    stem = posixpath.basename(source_path).partition(".")[0]
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    summary = {
        "source": source,
        "archive": f"{destination}/{quote(name)}",
        "records": 0,
        "bytes": 0,
    }
    with (
        source_fs.open_input_stream(source_path, compression=None) as raw_stream,
        _open_atomic_output(
            destination_fs, f"{folder}/{name}{INDEX_SUFFIX}"
        ) as index_file,
        _open_atomic_output(destination_fs, f"{folder}/{name}") as archive_file,
    ):
        stream = io.BufferedReader(raw_stream, _CHUNK_BYTES)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=stream, mode="rb"), _CHUNK_BYTES
            )
        try:
            for entry in rewrite_records(stream, archive_file, level):
                index_file.write(f"{json.dumps(entry)}\n".encode())
                summary["records"] += 1
                summary["bytes"] += entry["length"]
        except (MalformedArchive, gzip.BadGzipFile, zlib.error, EOFError) as error:
            raise MalformedArchive(f"{source}: {error}") from error
    return summary


def normalise_archives(
    spark: SparkSession, source: str, destination: str, level: int = 4
) -> DataFrame:
    """Rewrite each WARC file under `source` into `destination`, one gzip member per record, with a sidecar index.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. The sidecar has one JSON line per
    record with its `offset`, `length`, `record_type`, `record_id` and `target_uri`. The result has one row
    per `source` file, with the output `archive` and its size in `records` and `bytes`.

    Records are copied unchanged, including duplicates. A file without records produces an empty archive,
    and a zero-byte file is skipped. A malformed file fails the job with an error naming it, and none of its
    output is committed. Each sidecar is committed after its archive, and reruns are idempotent.
    """
    if f"{qualify_path(spark, destination)}/".startswith(
        f"{qualify_path(spark, source)}/"
    ):
        raise ValueError(f"the destination {destination} lies inside the source")
    prepare_workers(spark)
    make_folder(spark, destination)
    destination_uri = quote(qualify_path(spark, destination), safe=":/@")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_file(uri, destination_uri, level)]
                )

    files = spark.read.load(source, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return materialize(
        files.mapInArrow(
            normalise_partition,
            "source string, archive string, records long, bytes long",
        ),
        "warcs",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder of normalised archives, adding each entry's `archive` URI."""
    schema = "offset long, length long, record_type string, record_id string, target_uri string"
    entries = spark.read.json(
        folder, schema, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive", regexp_replace("_metadata.file_path", rf"\{INDEX_SUFFIX}$", "")
    )


def _parse_record(gzip_member: bytes) -> dict:
    record = io.BytesIO(zlib.decompress(gzip_member, _GZIP_FORMAT))
    fields = _parse_header_fields(_read_header_block(record))
    block = io.BytesIO(record.read(int(fields["content-length"])))
    if fields.get("content-type", "").startswith("application/http"):
        while block.readline() not in (*_BLANK_LINE, b""):
            pass
    return {"headers": list(fields.items()), "payload": block.read()}


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from `read_index`. Filter the index first to read a subset.

    Each row has the record's `archive` and `offset`, its WARC `headers` keyed by lowercase name, and its
    `payload`: the content block without HTTP headers, which is empty for a revisit record.
    """
    prepare_workers(index.sparkSession)
    schema = StructType.fromDDL(
        "archive string, offset long, headers map<string, string>, payload binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, archive_entries in groupby(
            entries, key=lambda entry: entry["archive"]
        ):
            file_system, path = _resolve_uri(archive)
            with file_system.open_input_file(path) as file:
                for entry in archive_entries:
                    records.append(
                        entry
                        | _parse_record(file.read_at(entry["length"], entry["offset"]))
                    )
                    batch_bytes += entry["length"] + len(records[-1]["payload"])
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return index.select("archive", "offset", "length").mapInArrow(fetch_records, schema)
