"""Helpers for comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    records = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, counting duplicates and ignoring order."""
    actual_counts = _to_multiset(df.collect())
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected!s:.900}\nmissing {missing!s:.900}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def _to_multiset(records) -> Counter:
    return Counter(tuple(map(_round_if_float, row)) for row in records)


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value
