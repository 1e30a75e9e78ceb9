"""Lightweight metadata operations on any file system supported by the cluster's Hadoop configuration."""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from fundtally.session import get_java_class

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_without_checksums(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    ), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a small folder, excluding dotfiles, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def _list_matching_children(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.listStatus(
        hadoop_path, get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def count_children(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the folder entries that match a glob pattern. If `folder` is a file, its own name is matched."""
    return (
        len(_list_matching_children(spark, folder, pattern))
        if exists(spark, folder)
        else 0
    )


def list_hidden_or_empty_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the names of hidden (`_` or `.` prefix) or empty files to their modification time in milliseconds."""
    if (location := qualify_path(spark, folder)).startswith("file:"):
        return _list_local_hidden_or_empty_files(location.removeprefix("file:"))
    file_system, hadoop_path = _resolve_path(spark, folder)
    empty_entries = (
        status for status in file_system.listStatus(hadoop_path) if not status.getLen()
    )
    statuses = (
        status
        for status in (*_list_matching_children(spark, folder, "[_.]*"), *empty_entries)
        if status.isFile()
    )
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def _list_local_hidden_or_empty_files(folder: str) -> dict[str, int]:
    """Scan a local folder directly to avoid several JVM calls per file. Checksum files are excluded, as in Hadoop."""
    mtimes = {}
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_file() and (
                    entry.name.startswith(("_", ".")) or not entry.stat().st_size
                ):
                    mtimes[entry.name] = entry.stat().st_mtime_ns // 1_000_000
    return {
        name: mtime_ms
        for name, mtime_ms in mtimes.items()
        if not (name.startswith(".") and name.endswith(".crc"))
    }


def load_files(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load literal paths, escaping glob characters. All paths are passed to the JVM in one call, not one per path."""
    escaped_paths = GLOB_CHARACTER.sub(r"\\\g<0>", "\0".join(paths))
    separator = get_java_class(spark, "java.util.regex.Pattern").compile("\0")
    return DataFrame(reader._jreader.load(separator.split(escaped_paths)), spark)


def is_readable(spark: SparkSession, path: str) -> bool:
    """Return whether the start of a file can be read, and decompressed if its extension indicates a codec."""
    file_system, hadoop_path = _resolve_without_checksums(spark, path)
    codec_factory = get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            (codec.createInputStream(stream) if codec else stream).read()
    except Py4JJavaError:
        return False
    return True


def copy_file(spark: SparkSession, source: str, destination: str) -> None:
    copy_args = (
        *_resolve_without_checksums(spark, source),
        *_resolve_path(spark, destination),
    )
    get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    write_new_file(spark, path, text.encode())


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, target_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    if file_system.exists(target_path):
        raise FileExistsError(path)
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it when the block succeeds.

    The folder is kept on failure so that the interrupted work can be resumed from it.
    """
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)


def _get_versions_folder(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/.{name}.versions"


def _rename(spark: SparkSession, source: str, destination: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` when the block succeeds.

    `path` is unchanged until then, so the block may read it. The previous content is archived under
    the replacement timestamp in the hidden sibling folder `.<name>.versions`.
    """
    finish_replacement(spark, path)
    versions_folder = _get_versions_folder(spark, path)
    staging_path = f"{versions_folder}/draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        file_system, hadoop_path = _resolve_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise
    _rename(spark, staging_path, f"{versions_folder}/next")
    finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Commit the fully staged replacement for `path`, if any, such as one left by a crash between renames."""
    versions_folder = _get_versions_folder(spark, path)
    if exists(spark, f"{versions_folder}/next"):
        if exists(spark, path):
            _rename(
                spark, path, f"{versions_folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
            )
        _rename(spark, f"{versions_folder}/next", path)
