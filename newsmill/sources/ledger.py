"""Monthly ledgers that track which outputs are complete.

A month's ledger consists of the text files ``<data_dir>/<year>/<MM>/completed*``, with one output
name per line. Each append writes a new file, so it works on object stores and cannot lose
existing lines.
"""

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.functions.names import month_path, decode_file_name
from newsmill.functions.text import trim_white_space
from newsmill.sources.file_sink import write_files
from newsmill.sources.files import walk_files
from newsmill.sources.manifests import Month, read_monthly_lines
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint

LEDGER_NAME = "completed"

_LEDGER_FILE_PATTERN = LEDGER_NAME + "(-[0-9a-f]{32})?"


def read_ledgers(
    spark: SparkSession, data_dir: str, months: Iterable[Month] | None = None
) -> DataFrame:
    """Read ledgers as ``out_name, crawl_year, crawl_month`` rows. Missing ledgers count as empty.

    A month's directory also contains all of its outputs, so it is listed in a task that returns
    only the ledger files. If ``months`` is given, other months are pruned before listing.
    """
    root = storage.qualify_path(spark, data_dir)
    selected_months = None if months is None else set(map(tuple, months))
    month_dirs = [
        f"{root}/{year}/{month}"
        for year in _list_numeric_folders(root)
        for month in _list_numeric_folders(f"{root}/{year}")
        if selected_months is None or (int(year), int(month)) in selected_months
    ]
    return read_monthly_lines(
        spark, _list_ledger_files(spark, month_dirs) if month_dirs else [], "out_name"
    )


def get_distinct_months(df: DataFrame) -> list[Month]:
    """Collect the distinct ``(crawl_year, crawl_month)`` pairs of a DataFrame."""
    return list(map(tuple, df.select("crawl_year", "crawl_month").distinct().collect()))


def list_month_files(
    spark: SparkSession, data_dir: str, months: Iterable[Month]
) -> DataFrame:
    """Return the file table for the given months, with ``file`` relative to ``data_dir``."""
    return walk_files(
        spark, data_dir, [f"{year:04}/{month:02}" for year, month in months]
    )


def append_to_ledgers(outputs: DataFrame, data_dir: str) -> None:
    """Append each row's ``out_name`` to the ledger for its ``crawl_year`` and ``crawl_month``."""
    lines = outputs.select(
        month_path(F.lit(f"{LEDGER_NAME}-{uuid.uuid4().hex}")).alias("file"),
        F.col("out_name").alias("position"),
        F.concat("out_name", F.lit("\n")).alias("data"),
    )
    write_files(lines, data_dir)


def remove_from_ledgers(outputs: DataFrame, data_dir: str) -> None:
    """Delete all lines matching the given outputs from their monthly ledgers.

    Only ledger files with a matching line are rewritten, and their other lines are preserved.
    """
    lines = read_ledgers(
        outputs.sparkSession, data_dir, get_distinct_months(outputs)
    ).select(
        "crawl_year",
        "crawl_month",
        trim_white_space("out_name").alias("out_name"),
        month_path(F.col("_metadata.file_name")).alias("file"),
        F.concat("out_name", F.lit("\n")).alias("line"),
        F.monotonically_increasing_id().alias("position"),
    )
    join_keys = ["crawl_year", "crawl_month", "out_name"]
    to_delete = outputs.select(*join_keys, F.lit(True).alias("withdrawn")).distinct()
    lines = checkpoint(checkpoint(lines).join(to_delete, join_keys, "left"))
    to_rewrite = lines.join(
        lines.filter("withdrawn").select("file").distinct(), "file", "left_semi"
    )
    data_col = F.when(F.isnull("withdrawn"), F.col("line")).alias("data")
    chunks = to_rewrite.repartitionByRange("file", "position").select(
        "file", "position", data_col
    )
    write_files(chunks, data_dir)


def list_outputs(
    spark: SparkSession, data_dir: str, months: Iterable[Month] | None = None
) -> DataFrame:
    """Return the file table of outputs for the given months (default: all), using ledger names."""
    files = (
        walk_files(spark, data_dir)
        if months is None
        else list_month_files(spark, data_dir, months)
    )
    return parse_output_paths(
        exclude_metadata_files(files).withColumn("file", decode_file_name("file"))
    )


def parse_output_paths(files: DataFrame) -> DataFrame:
    """Split ``file`` paths of the form ``<year>/<MM>/<out_name>`` into columns. Drop other rows."""
    pattern = r"\A(\d{4})/(\d{2})/([^/\p{IsWhite_Space}]+)\z"
    year, month, name = (
        F.regexp_extract("file", pattern, group) for group in (1, 2, 3)
    )
    month_cols = {
        "crawl_year": year.try_cast("int"),
        "crawl_month": month.try_cast("int"),
    }
    outputs = files.filter(F.col("file").rlike(pattern))
    return outputs.withColumns({**month_cols, "out_name": name}).drop("file")


def exclude_metadata_files(files: DataFrame) -> DataFrame:
    """Filter the ledgers and tables written by ingest out of a data directory's file table."""
    ledger_pattern = rf"(\A|\d/){_LEDGER_FILE_PATTERN}\z"
    table_pattern = r"(\A|/)(labelled|pages|rejects|reports)/.*/part-[^/]*\.parquet\z"
    return files.filter(~F.col("file").rlike(f"{ledger_pattern}|{table_pattern}"))


def _list_ledger_files(spark: SparkSession, folders: list[str]) -> list[str]:
    def list_ledger_paths(folder: str) -> Iterator[tuple]:
        names = (name for name, _ in storage.entries(folder))
        return (
            (f"{folder}/{name}",)
            for name in names
            if re.fullmatch(_LEDGER_FILE_PATTERN, name)
        )

    folders_df = spark.createDataFrame(pa.table({"folder": folders}))
    paths_df = flat_map_rows(
        folders_df, list_ledger_paths, ["folder"], {"path": pa.string()}
    )
    return [path for (path,) in paths_df.collect()]


def _list_numeric_folders(parent: str) -> list[str]:
    entries = storage.entries(parent)
    return [
        name
        for name, size in entries
        if size is None and re.fullmatch("-?[0-9]+", name)
    ]
