"""Write rows to files with caller-specified names, which Spark's built-in writers cannot do."""

import gzip
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from newsmill import storage
from newsmill.session import get_core_count
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint, ship_package

_GZIP_LEVEL = 6


def write_files(
    df: DataFrame, folder: str, *, compress: bool = False, in_order: bool = False
) -> DataFrame:
    """Write one file per distinct ``file``, overwriting existing ones, and return a file table.

    The content is not shuffled. Each task writes, and optionally compresses, its rows for a file
    as a part file. A single part is simply renamed; multiple parts are concatenated byte for
    byte, which gzip allows. Each file is committed atomically, and tasks are safe to retry.

    Args:
        df: Rows of ``file`` (a relative path), ``position`` and ``data`` (text or bytes).
            Null data writes nothing but still creates its file. A file is in ``position`` order
            provided that each task holds a contiguous range of it. Any extra columns must be
            constant within a file.
        folder: The output folder.
        compress: Whether to gzip the output.
        in_order: Whether rows are already grouped by file and ordered by position. Skips the sort.

    Returns:
        A file table with ``file``, the extra columns, ``path`` and ``size``.
    """
    folder = storage.qualify_path(df.sparkSession, folder)
    with storage.private_folder(folder) as staging_dir:
        input_df = df.withColumn("note", F.lit(None).cast("int"))
        return _commit_files(
            _write_parts(input_df, staging_dir, compress, in_order), staging_dir, folder
        )


def write_files_with_metadata(
    df: DataFrame,
    folder: str,
    *,
    compress: bool = False,
    in_order: bool = False,
    store_notes: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`write_files`, but also return the fields of each row's ``note`` metadata struct.

    This lets a job audit written and rejected rows without recomputing or persisting them.
    Null notes are dropped. ``store_notes`` receives the metadata before any file is committed, for
    jobs that treat an output file as a completion marker.
    """
    folder = storage.qualify_path(df.sparkSession, folder)
    with storage.private_folder(folder) as staging_dir:
        written_df = checkpoint(_write_parts(df, staging_dir, compress, in_order))
        metadata_df = written_df.where(F.isnotnull("note")).select("note.*")
        if store_notes:
            store_notes(metadata_df)
        return _commit_files(written_df, staging_dir, folder), metadata_df


def _write_parts(
    df: DataFrame, staging_dir: str, compress: bool, in_order: bool
) -> DataFrame:
    """Stage one part per task and file, returning a row for each ``note`` and each ``part``."""
    ship_package(df.sparkSession)
    key_columns = [
        name for name in df.columns if name not in ("position", "data", "note")
    ]
    df = df if in_order else df.sortWithinPartitions("file", "position")
    part = F.struct(*key_columns, "position", F.lit("").alias("draft")).alias("part")
    schema = df.select("note", part).schema.toNullable()
    note_type, part_type = to_arrow_schema(schema).types

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, current_key = [], None
        with ExitStack() as stack:
            for batch in batches:
                for *key, position, data in zip(
                    *batch.drop_columns("note").to_pydict().values()
                ):
                    if key != current_key:
                        stack.close()
                        current_key, part_path = key, storage.make_unique_path(
                            staging_dir, "part"
                        )
                        parts.append((*key, position, part_path))
                        out = stack.enter_context(storage.create_file(part_path))
                        if compress:
                            out = stack.enter_context(_gzip_writer(out))
                    out.write(data or b"")
                notes = batch["note"].drop_null().cast(note_type)
                yield pa.record_batch(
                    [notes, pa.nulls(len(notes), part_type)], schema.names
                )
        columns = [pa.nulls(len(parts), note_type), pa.array(parts, part_type)]
        yield pa.record_batch(columns, schema.names)

    binary_df = df.select(
        *key_columns, "position", F.col("data").cast("binary"), "note"
    )
    return binary_df.mapInArrow(write_partition, schema)


def _gzip_writer(file: pa.NativeFile) -> gzip.GzipFile:
    return gzip.GzipFile("", "wb", _GZIP_LEVEL, file, mtime=0)


def _commit_files(written_df: DataFrame, staging_dir: str, folder: str) -> DataFrame:
    """Concatenate each file's parts in order, move it into place, and return a file table."""

    def commit_file(file: str, parts: list[str]) -> Iterator[tuple]:
        _commit_parts(parts, staging_dir, f"{folder}/{file}")
        yield f"{folder}/{file}", storage.get_file_size(f"{folder}/{file}")

    parts_df = written_df.where(F.isnotnull("part")).select("part.*")
    key_columns = parts_df.drop("position", "draft").columns
    sorted_parts = F.sort_array(F.collect_list(F.struct("position", "draft")))[
        "draft"
    ].alias("parts")
    partitioned_df = parts_df.repartition(get_core_count(parts_df.sparkSession), "file")
    files_df = partitioned_df.groupBy(key_columns).agg(sorted_parts)
    outputs = {"path": pa.string(), "size": pa.int64()}
    return checkpoint(
        flat_map_rows(
            files_df, commit_file, ["file", "parts"], outputs, keep=key_columns
        )
    )


def _commit_parts(parts: list[str], staging_dir: str, target_path: str) -> None:
    staged_path = parts[0]
    if len(parts) > 1:
        staged_path = storage.make_unique_path(staging_dir, "whole")
        storage.concatenate(parts, staged_path)
    storage.commit_file(staged_path, target_path)
