"""Write job output as a plain table, or as valid and rejected rows in a single pass."""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsmill import storage

# Name prefixes of the files and directories in a table written by this module.
_TABLE_ENTRY_PREFIXES = (
    "part-",
    "status=",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
)


class Result(NamedTuple):
    """A job's stored output: valid rows, and rejected rows with a ``reason``."""

    kept: DataFrame
    rejected: DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    _check_safe_to_overwrite(df, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_result(df: DataFrame, path: str) -> Result:
    """Like :func:`write_table`, but write rejected rows to a separate partition.

    Rows with a ``reason`` go to ``status=rejected``, the others to ``status=kept``. The DataFrame
    is evaluated once, so model calls are not repeated for the second partition.
    """
    _check_safe_to_overwrite(df, path)
    writer = with_status(df).write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="status")
    return read_result(df.sparkSession, path, df.schema)


def read_result(spark: SparkSession, path: str, schema: StructType) -> Result:
    """Read a stored result whose rows have the given schema."""
    table_schema = StructType([*schema, StructField("status", StringType())])
    df = spark.read.schema(table_schema).parquet(path)
    valid_df, rejected_df = (
        df.filter(df.status == s).select(schema.names) for s in Result._fields
    )
    return Result(valid_df.drop("reason"), rejected_df)


def with_status(df: DataFrame) -> DataFrame:
    """Add the ``status`` partition column."""
    return df.withColumn(
        "status", F.when(F.isnull("reason"), "kept").otherwise("rejected")
    )


def _check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``path`` contains anything but a previous result, or is an input of ``df``.

    Spark deletes the contents of a directory when it overwrites it.
    """
    table_dir = storage.qualify_path(df.sparkSession, path)
    entries = storage.list_table_entries(df.sparkSession, table_dir)
    if unexpected := [
        name for name in entries if not name.startswith(_TABLE_ENTRY_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, so it is not a table to replace"
        )
    input_files = (
        [storage.as_uri(unquote(file)) for file in df.inputFiles()] if entries else []
    )
    if any(file.startswith(f"{table_dir}/") for file in input_files):
        raise FileExistsError(f"{path} is an input of the rows that would replace it")
