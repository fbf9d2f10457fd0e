"""Helpers for running Python code on executors with Arrow UDFs and ``mapInArrow``."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from newsmill.workspace import ship_package

_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ROWS = 4096


def apply_arrow_udf(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply an expensive array-to-array function to a column as an Arrow UDF.

    The UDF is marked non-deterministic. Otherwise, pushing down a filter on its result would
    duplicate the call and evaluate every row twice.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()(column)


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_types: dict[str, pa.DataType],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Expand each input row into the rows that a generator yields for it.

    Output is streamed in size-bounded batches while the generator is still running, so one input
    row can refer to a file far larger than memory.

    Args:
        df: The input DataFrame.
        func: Called with the values of ``input_cols``; yields tuples matching ``output_types``.
        input_cols: The columns to pass to ``func``.
        output_types: Names and types of the new columns.
        keep: Columns passed through to every output row. Defaults to all except ``input_cols``.
    """
    ship_package(df.sparkSession)
    keep = (
        [name for name in df.columns if name not in input_cols]
        if keep is None
        else list(keep)
    )
    output_schema = pa.schema(output_types)

    def build_batch(
        source: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [source[name].take(source_indices) for name in keep]
        output_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), output_schema.types)
        ]
        return pa.record_batch(
            passthrough_arrays + output_arrays, names=keep + output_schema.names
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, batch_bytes = [], [], 0
            for source_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for row in func(*values):
                    source_indices.append(source_index)
                    rows.append(row)
                    batch_bytes += _estimate_row_size(row)
                    if batch_bytes >= _MAX_BATCH_BYTES or len(rows) >= _MAX_BATCH_ROWS:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, batch_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    projected_df = df.select(*dict.fromkeys([*keep, *input_cols]))
    schema = StructType(
        [*(df.schema[name] for name in keep), *from_arrow_schema(output_schema)]
    )
    return projected_df.mapInArrow(flat_map_batches, schema)


def iter_bounded_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield consecutive rows in batches bounded by row count and estimated byte size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _estimate_row_size(row)
        if batch_bytes >= _MAX_BATCH_BYTES or len(batch) >= _MAX_BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _estimate_row_size(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, (bytes, str)))
