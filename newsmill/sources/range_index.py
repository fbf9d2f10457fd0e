"""Parallel indexing of a gzip file, producing exactly the same rows as a sequential scan.

Each task takes a byte range, assumes that its first valid gzip member starts a record, and
speculatively reads a *run* of records from there. A run ends with a *link*: the first record past
the range that starts a member. The assumption can be wrong, for example when the member is a
crawled file embedded in a record. A run is therefore valid only if it is reachable through links
from the start of the file. This chain also determines record positions and ends at the first error.

If a link does not point to a run, a second pass reads from the link to the start of any other run.
This completes every chain, so no file needs more than two passes. A single-member file is not
splittable and is still read entirely by its first task.
"""

from collections.abc import Callable, Container, Iterator
from contextlib import closing, suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.partitioning import broadcast_if_small, disable_broadcast
from newsmill.sources._gunzip import CorruptFileError, GzipFile
from newsmill.sources.files import get_file_stats, estimate_task_count
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint

# Takes a path and a gzip member offset, and yields the index rows from that offset on. Each row
# starts with its position relative to that member and ends with its member_offset and skip_bytes.
ScanFunction = Callable[[str, int], Iterator[tuple]]

# A file's runs are collected into a single row, so ranges are enlarged to stay within this limit.
_RANGES_PER_FILE = 4096
_RUN_COLUMNS = {"run": pa.int64(), "is_link": pa.bool_()}
_CHAIN_COLUMNS = {"run": pa.int64(), "first_position": pa.int64()}


def index_in_ranges(
    files: DataFrame,
    scan: ScanFunction,
    schema: dict[str, pa.DataType],
    range_bytes: int,
    outer: bool,
) -> DataFrame:
    """Return the rows of a full ``scan`` of each file in a file table, reading ranges in parallel.

    Args:
        schema: Column names and types of the scanned rows, including the file's ``path``.
        range_bytes: Size of the byte range for each speculative read. Does not affect the result.
        outer: Emit one row of nulls for each file that produces no rows.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1")
    position_col = next(iter(schema))
    passthrough_cols = files.drop("path", "size").columns
    ranges = checkpoint(_split_into_ranges(files, range_bytes))
    num_tasks = estimate_task_count(files.sparkSession, *get_file_stats(ranges)[:2])

    def read_runs(df: DataFrame, read_fn: Callable, *input_cols: str) -> DataFrame:
        partitioned = df.repartitionByRange(num_tasks, "path", "start")
        return checkpoint(
            flat_map_rows(
                partitioned,
                partial(read_fn, scan),
                input_cols,
                _RUN_COLUMNS | schema,
                keep=[],
            )
        )

    candidates = read_runs(ranges, _read_speculative_run, "path", "start", "size")
    runs = checkpoint(_group_runs_by_file(candidates, position_col))
    if not (gaps := _find_unread_runs(runs)).isEmpty():
        candidates = candidates.union(
            read_runs(gaps, _bridge_gap, "path", "start", "known")
        )
        runs = _group_runs_by_file(candidates, position_col)

    chain = flat_map_rows(
        runs, _resolve_run_chain, ["path", "runs"], _CHAIN_COLUMNS, ["path"]
    )
    file_runs = checkpoint(
        files.drop("size").join(disable_broadcast(chain), "path", "left")
    )
    records = candidates.filter(~F.col("is_link")).join(
        broadcast_if_small(file_runs), ["path", "run"]
    )
    numbered = records.withColumn(
        position_col, F.col("first_position") + F.col(position_col)
    )
    index = numbered.select(*passthrough_cols, *schema)
    empty_files = file_runs.filter(F.isnull("run")).select(passthrough_cols)
    return index.unionByName(empty_files, allowMissingColumns=True) if outer else index


def _split_into_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each distinct ``path`` into one or more byte ranges with a ``start`` and ``size``."""
    file_sizes = files.groupBy("path").agg(
        F.greatest(F.max("size"), F.lit(1)).alias("end")
    )
    step = F.greatest(F.lit(range_bytes), F.ceil(F.col("end") / _RANGES_PER_FILE))
    ranges = file_sizes.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("end") - 1, step))
    )
    return ranges.select(
        "path", "start", F.least(step, ranges.end - ranges.start).alias("size")
    )


def _group_runs_by_file(candidates: DataFrame, position: str) -> DataFrame:
    """Collect ``runs`` per ``path``: each run's offset, ``link`` and ``length`` up to the link."""
    runs = candidates.groupBy("path", "run").agg(
        F.max(F.when(F.col("is_link"), F.col("member_offset"))).alias("link"),
        F.max(position).alias("length"),
    )
    return runs.groupBy("path").agg(
        F.collect_list(F.struct("run", "link", "length")).alias("runs")
    )


def _find_unread_runs(files: DataFrame) -> DataFrame:
    """Return the ``start`` of each linked but unread run, along with all ``known`` run starts."""
    links = F.array_compact("runs.link")
    unread_start = F.explode(F.array_except(links, "runs.run")).alias("start")
    return files.select(
        "path", unread_start, F.array_union(links, "runs.run").alias("known")
    )


def _read_speculative_run(
    scan: ScanFunction, path: str, start: int, size: int
) -> Iterator[tuple]:
    member_offset = 0 if start == 0 else _find_member(path, start, start + size)
    if member_offset is not None:
        yield from _read_run(scan, path, member_offset, start + size)


def _bridge_gap(
    scan: ScanFunction, path: str, start: int, known: list[int]
) -> Iterator[tuple]:
    return _read_run(scan, path, start, start + 1, set(known))


def _find_member(path: str, start: int, stop: int) -> int | None:
    # Only the first range of a missing file reports the error.
    with suppress(CorruptFileError), closing(GzipFile(path)) as file:
        return file.first_intact_member(start, stop)


def _read_run(
    scan: ScanFunction,
    path: str,
    start: int,
    stop: int,
    known: Container[int] | None = None,
) -> Iterator[tuple]:
    """Yield the rows of one run, numbered from 0.

    The run's link is at or after ``stop`` and must be one of the ``known`` offsets, if given.
    """
    run_offset, first_position = (0, 0) if start == 0 else (None, None)
    with closing(scan(path, start)) as rows:
        for position, *fields, member_offset, skip_bytes in rows:
            past_range = member_offset is not None and member_offset >= stop
            if run_offset is None:
                if past_range:
                    return
                if skip_bytes != 0:
                    continue
                run_offset, first_position = member_offset, position
            is_link = (
                past_range
                and skip_bytes == 0
                and (known is None or member_offset in known)
            )
            yield run_offset, is_link, position - first_position, *fields, member_offset, skip_bytes
            if is_link:
                return


def _resolve_run_chain(path: str, runs: list[dict]) -> Iterator[tuple]:
    """Follow links from the start of a file, yielding each run's offset and first row position."""
    runs_by_start = {run["run"]: run for run in runs}
    start = 0 if 0 in runs_by_start else None
    position = 0
    while start is not None:
        if start not in runs_by_start:
            raise OSError(f"{path} has changed while it was being indexed")
        yield start, position
        start, position = (
            runs_by_start[start]["link"],
            position + runs_by_start[start]["length"],
        )
