"""A broadcast alternative for query sets of any size, which every task reads in blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from newsmill import storage
from newsmill.llm._batches import group_by_size
from newsmill.workspace import new_shared_path, ship_file

_ROWS_PER_READ = 256


@dataclass(frozen=True)
class SideTable:
    """Parquet files in the shared workspace, ``shipped`` to executors if Arrow cannot open it."""

    files: tuple[str, ...]
    shipped: bool = False

    @classmethod
    def store(cls, df: DataFrame, purpose: str) -> "SideTable":
        """Eagerly write the DataFrame, rebalanced into a small number of files."""
        spark = df.sparkSession
        directory = new_shared_path(spark, purpose)
        df.hint("rebalance").write.parquet(directory)
        names = sorted(storage.list_table_entries(spark, directory))
        files = tuple(
            f"{directory}/{name}" for name in names if name.startswith("part-")
        )
        if storage.arrow_can_open(directory):
            return cls(files)
        return cls(tuple(ship_file(spark, file) for file in files), shipped=True)

    def blocks(self, block_bytes: int) -> Iterator[pa.Table]:
        """Iterate over all rows in tables of about ``block_bytes`` each."""
        return map(pa.Table.from_batches, group_by_size(self._batches(), block_bytes))

    def _batches(self) -> Iterator[pa.RecordBatch]:
        for name in self.files:
            fs, path = (
                (None, SparkFiles.get(name)) if self.shipped else storage.locate(name)
            )
            with pq.ParquetFile(
                path, filesystem=fs, buffer_size=storage.BLOCK_BYTES
            ) as file:
                yield from file.iter_batches(_ROWS_PER_READ, use_threads=False)
