"""Byte-level access to shared storage, usable inside tasks.

Tables use Spark's own readers and writers. Archives are streamed and output files need specific
names, so both go through Arrow file systems, using the same Hadoop-style paths.
"""

import logging
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from newsmill.session import get_hadoop_option

log = logging.getLogger(__name__)

BLOCK_BYTES = 1 << 20

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return a fully qualified URI, so that tasks and Spark resolve the same file system.

    On a cluster, a mounted directory needs an explicit ``file:`` scheme. A bare path would
    otherwise silently resolve to a different local disk on each executor.
    """
    uri = as_uri(path, get_hadoop_option(spark, "fs.defaultFS"))
    is_implicitly_local = uri.startswith("file:") and not _URI_PATTERN.match(
        os.fspath(path)
    )
    if is_implicitly_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Name the file system of {path}: {uri} if all executors mount it"
        )
    return uri


def as_uri(path: str | os.PathLike, default_fs: str = "file:///") -> str:
    """Normalize a path to a Hadoop-style URI without a trailing slash."""
    path = os.fspath(path)
    if not _URI_PATTERN.match(path):
        if default_fs.startswith("file:"):
            path = f"file:{os.path.abspath(path)}"
        elif path.startswith("/"):
            path = default_fs.rstrip("/") + path
        else:
            raise ValueError(f"{path!r} must be absolute to be found on {default_fs}")
    scheme, authority, uri_path = _URI_PATTERN.match(path).groups()
    if not authority and default_fs.startswith(f"{scheme}:"):
        authority = _URI_PATTERN.match(default_fs)[2]
    uri_path = posixpath.normpath(uri_path or "/").rstrip("/")
    return f"{scheme}://{authority}{uri_path}" if authority else f"{scheme}:{uri_path}"


def resolve_mounts(spark: SparkSession, uri: str) -> str:
    """Resolve a ``viewfs:`` URI to its physical location, since tasks lack Spark's mount table.

    The path need not exist yet. Any other URI is returned unchanged.
    """
    if not uri.startswith("viewfs:"):
        return uri
    hadoop_fs, path = _resolve_hadoop_path(spark, uri)
    if hadoop_fs.exists(path):
        return as_uri(hadoop_fs.resolvePath(path).toString())
    parent, _, name = uri.rpartition("/")
    return f"{resolve_mounts(spark, parent)}/{name}"


def arrow_can_open(uri: str) -> bool:
    """Return whether Arrow supports the file system and has its native library, e.g. libhdfs."""
    try:
        locate(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def copy_to_driver(spark: SparkSession, uri: str, local_path: str) -> None:
    """Copy a file from any file system that Spark supports to the driver's local disk."""
    hadoop_fs, source = _resolve_hadoop_path(spark, uri)
    _, target = _resolve_hadoop_path(spark, as_uri(local_path))
    remove_source, skip_checksum = False, True
    hadoop_fs.copyToLocalFile(remove_source, source, target, skip_checksum)


def list_table_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a directory on any file system that Spark supports. Driver only."""
    if folder.startswith("file:"):
        # Hadoop hides local files that look like its checksum files.
        return [name for name, _ in entries(folder)]
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    if hadoop_fs.isFile(path):
        raise NotADirectoryError(folder)
    statuses = hadoop_fs.listStatus(path) if hadoop_fs.exists(path) else []
    return [status.getPath().getName() for status in statuses]


def table_exists(spark: SparkSession, folder: str) -> bool:
    """Like :func:`exists`, for any file system that Spark supports. Driver only."""
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    return hadoop_fs.exists(path)


def create_table_folder(spark: SparkSession, folder: str) -> None:
    """Like :func:`create_folder`, for any file system that Spark supports. Driver only."""
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.mkdirs(path):
        raise OSError(f"Could not create {folder}")


def exists(uri: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def get_file_size(uri: str) -> int | None:
    """Return the file size in bytes, or None if there is no such file."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).size


def entries(folder: str, recursive: bool = False) -> Iterator[tuple[str, int | None]]:
    """Yield ``(relative path, size)`` for each directory entry. Subdirectories have size None."""
    for name, entry in _list_entries(folder, recursive):
        yield name, entry.size if entry.is_file else None


def list_files_with_mtime(
    folder: str, recursive: bool = False
) -> Iterator[tuple[str, int, int | None]]:
    """Yield ``(relative path, size, mtime in nanoseconds)`` for each file in a directory."""
    for name, entry in _list_entries(folder, recursive):
        if entry.is_file:
            yield name, entry.size, entry.mtime_ns


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream of the file's raw bytes, without decompression."""
    filesystem, path = locate(uri)
    return filesystem.open_input_stream(path, compression=None)


def open_seekable(uri: str) -> pa.NativeFile:
    """Like :func:`open_file`, but with random access."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open an output stream to a new file in an existing directory."""
    filesystem, path = locate(uri)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=BLOCK_BYTES
    )


def create_folder(uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = locate(uri)
    filesystem.create_dir(path)


def concatenate(sources: list[str], target: str) -> None:
    """Concatenate the source files, in order, into a target file in an existing directory."""
    with create_file(target) as target_file:
        for source in sources:
            with open_file(source) as source_file:
                shutil.copyfileobj(source_file, target_file, BLOCK_BYTES)


def commit_file(temp_path: str, target: str) -> None:
    """Move a completed temporary file to its final path, overwriting any existing file.

    The commit is idempotent, and atomic where the file system supports the rename.
    """
    filesystem, path = locate(target)
    filesystem.create_dir(posixpath.dirname(path))
    try:
        filesystem.move(locate(temp_path)[1], path)
    except OSError:
        if exists(temp_path):
            # HDFS cannot rename onto an existing file, and S3 cannot rename files over 5 GB.
            concatenate([temp_path], target)
        elif not exists(target):
            raise


def write_atomic(target: str, content: bytes) -> None:
    """Write a small file atomically."""
    folder = posixpath.dirname(target)
    temp_path = make_unique_path(folder, "_draft")
    create_folder(folder)
    with create_file(temp_path) as file:
        file.write(content)
    commit_file(temp_path, target)


def write_atomic_via_spark(spark: SparkSession, target: str, content: bytes) -> None:
    """Like :func:`write_atomic`, for any file system that Spark supports. Driver only."""
    hadoop_fs, path = _resolve_hadoop_path(spark, target)
    _, temp_path = _resolve_hadoop_path(
        spark, make_unique_path(posixpath.dirname(target), "_draft")
    )
    with closing(hadoop_fs.create(temp_path)) as file:
        file.write(content)
    if not hadoop_fs.rename(temp_path, path):
        # HDFS cannot rename onto an existing file.
        with closing(hadoop_fs.create(path)) as file:
            file.write(content)
        hadoop_fs.delete(temp_path, False)


def make_unique_path(folder: str, prefix: str) -> str:
    """Return a path in the directory that is unique, even across attempts of the same task."""
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def private_folder(parent: str, prefix: str = "_drafts") -> Iterator[str]:
    """Create a uniquely named staging directory and remove it on exit."""
    folder = make_unique_path(parent, prefix)
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        try:
            filesystem.delete_dir(path)
        except OSError as error:
            # An abandoned task attempt may still be writing there. That must not fail the job.
            log.warning("Could not remove %s: %s", folder, error)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its Arrow file system and the path within it."""
    scheme, authority, path = _URI_PATTERN.match(uri).groups()
    filesystem, root = _get_file_system(scheme, authority or "")
    return filesystem, root + path


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{uri}/")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _list_entries(folder: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    filesystem, path = locate(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path, True, recursive)):
        yield entry.path[len(path) + 1 :], entry


@lru_cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/")
