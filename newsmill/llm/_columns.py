"""Column expressions shared by several operators."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def id_sort_keys(id_column: str = "doc_id") -> list[Column]:
    """Return struct fields that sort by an ID column with nulls last."""
    return [F.isnull(id_column).alias("unnumbered"), F.col(id_column)]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct("*").alias("row")


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns using integer division."""
    return F.call_function("div", dividend, divisor)


def extend_schema(
    schema: StructType, extra_fields: dict[str, pa.DataType]
) -> StructType:
    """Return a Spark schema with fields of the given Arrow types appended."""
    return StructType([*schema, *from_arrow_schema(pa.schema(extra_fields))])
