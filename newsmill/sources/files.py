"""File tables: list the files in a folder and read each one into rows.

A file table has the columns ``path`` (a full URI) and ``size``. Readers pass its other columns
through to every row read from the file.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.session import get_file_stream_options, get_core_count
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint

BYTES_PER_TASK = 32 << 20

_MIN_SPLITTABLE_FILE_BYTES = 1 << 20
_FILES_PER_DECK = 200_000
_SUBFOLDER_SCHEMA = pa.schema({"branch": pa.string(), "recursive": pa.bool_()})
_LISTING_COLUMNS = dict(
    file=pa.string(), path=pa.string(), size=pa.int64(), modified_ns=pa.int64()
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, folder: str, with_times: bool = False) -> DataFrame:
    """Return a checkpointed :func:`walk_files` listing. Raise if the folder does not exist."""
    if not storage.exists(storage.qualify_path(spark, folder)):
        raise FileNotFoundError(f"There is no folder {folder}")
    return checkpoint(walk_files(spark, folder, with_times=with_times))


def walk_files(
    spark: SparkSession,
    folder: str,
    subfolders: Iterable[str] | None = None,
    with_times: bool = False,
) -> DataFrame:
    """Recursively list a folder's files as ``file`` (the relative path), ``path`` and ``size``.

    Each subfolder is listed in its own task. Unlike Spark's file sources, this keeps empty files
    so they can be reported as errors. Like them, it ignores names starting with ``.`` or ``_``.

    Args:
        subfolders: List only these subfolders, given as relative paths. They must not overlap.
        with_times: Add ``modified_ns``, the modification time of each file.
    """
    root = storage.qualify_path(spark, folder)

    def list_subfolder(branch: str, recursive: bool) -> Iterator[tuple]:
        for name, size, mtime in storage.list_files_with_mtime(
            f"{root}/{branch}".rstrip("/"), recursive
        ):
            yield branch + name, f"{root}/{branch}{name}", size, mtime

    prefixes = (
        _find_subfolders_to_list(root)
        if subfolders is None
        else {f"{name}/": True for name in subfolders}
    )
    prefix_table = pa.table(
        [list(prefixes), list(prefixes.values())], schema=_SUBFOLDER_SCHEMA
    )
    files_df = flat_map_rows(
        spark.createDataFrame(prefix_table),
        list_subfolder,
        _SUBFOLDER_SCHEMA.names,
        _LISTING_COLUMNS,
    )
    visible_df = files_df.filter(~F.col("file").rlike("(^|/)[._]"))
    return visible_df if with_times else visible_df.drop("modified_ns")


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty files that arrive under a folder, in the :func:`list_files` schema.

    File contents are not read. Files must appear atomically, for example through a rename.
    """
    root = storage.qualify_path(spark, folder)
    storage.create_folder(root)
    stream_df = spark.readStream.load(
        root, "binaryFile", _BINARY_FILE_SCHEMA, **get_file_stream_options(spark)
    )
    relative_path = F.substr("path", F.lit(len(root) + 2))
    return stream_df.select(
        relative_path.alias("file"), "path", F.col("length").alias("size")
    )


def scan_files(
    files_df: DataFrame,
    read: Callable[[str], Iterable[tuple]],
    outputs: dict[str, pa.DataType],
    *,
    outer: bool = False,
    read_split: Callable[[DataFrame, int], DataFrame] | None = None,
    split_above: int = _MIN_SPLITTABLE_FILE_BYTES,
) -> DataFrame:
    """Stream every file of a file table through ``read``, balancing tasks by size.

    Args:
        files_df: The file table.
        read: Takes a path and yields tuples that match ``outputs``.
        outputs: Output column names and types. The first column is the position in the file.
        outer: Emit one row of nulls for a file with no rows, so it still appears in the output.
        read_split: Reads the same rows from a file table in byte ranges of the given size. Set
            this if downstream work is expensive: it handles files far larger than a core's share.
        split_above: Files of up to this many bytes are never split.
    """

    def read_file(path: str) -> Iterator[tuple]:
        has_rows = False
        for row in read(path):
            has_rows = True
            yield row
        if outer and not has_rows:
            yield (None,) * len(outputs)

    cores = get_core_count(files_df.sparkSession)
    file_count, total_bytes, max_bytes = get_file_stats(files_df)

    def scan_unsplit(df: DataFrame) -> DataFrame:
        balanced_df = _balance_files_across_tasks(
            df,
            file_count,
            estimate_task_count(files_df.sparkSession, file_count, total_bytes),
        ).drop("size")
        return flat_map_rows(balanced_df, read_file, ["path"], outputs)

    split_threshold = max(2 * total_bytes // cores, split_above)
    if not read_split or max_bytes <= split_threshold:
        return scan_unsplit(files_df)
    unsplit_df = scan_unsplit(files_df.filter(F.zeroifnull("size") <= split_threshold))
    range_bytes = min(BYTES_PER_TASK, math.ceil(total_bytes / cores))
    split_df = read_split(files_df.filter(F.col("size") > split_threshold), range_bytes)
    return unsplit_df.union(split_df.select(unsplit_df.columns))


def get_file_stats(files_df: DataFrame) -> tuple[int, int, int]:
    """Return the file count, total size and maximum file size of a file table."""
    size_aggs = (F.zeroifnull(agg_fn("size")) for agg_fn in (F.sum, F.max))
    return tuple(files_df.agg(F.count("*"), *size_aggs).first())


def estimate_task_count(spark: SparkSession, file_count: int, total_bytes: int) -> int:
    """Estimate the number of tasks needed to read the files and keep all cores busy."""
    return max(
        1,
        min(
            file_count,
            max(get_core_count(spark), math.ceil(total_bytes / BYTES_PER_TASK)),
        ),
    )


def _balance_files_across_tasks(
    files_df: DataFrame, file_count: int, num_tasks: int
) -> DataFrame:
    """Assign files to tasks in snake order, largest first, to balance file counts and bytes.

    Large listings are hashed into buckets first, so that no single task sorts all the files.
    """
    num_buckets = file_count // _FILES_PER_DECK + 1
    bucketed_df = files_df.withColumn(
        "_deck", F.pmod(F.xxhash64("path"), F.lit(num_buckets))
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("_deck").orderBy(F.desc("size"), "path"))
        - 1
    )
    slot = (rank + F.col("_deck") * (file_count // num_buckets)) % (2 * num_tasks)
    assigned_df = bucketed_df.withColumn(
        "_task", F.least(slot, 2 * num_tasks - 1 - slot).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "_task").select(files_df.columns)


def _find_subfolders_to_list(root: str) -> dict[str, bool]:
    """Map each subfolder to list to its recursive flag, at the first level where the tree forks."""
    prefix = ""
    while True:
        entries = list(storage.entries(f"{root}/{prefix}".rstrip("/")))
        names = [name for name, size in entries if size is None and name[0] not in "._"]
        folders = [f"{prefix}{name}/" for name in names]
        if len(entries) != 1 or not folders:
            return {prefix: False, **dict.fromkeys(folders, True)}
        prefix = folders[0]
