"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.session import create_small_df
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.tables import LINES_SCHEMA, SCHEMAS, table_path

RATINGS_SCHEMA = "item_id bigint, user_id bigint, rating int"


@dataclass(frozen=True)
class Tables:
    """A test data directory. Model quality thresholds apply only to the sample tables."""

    path: str
    is_sample: bool

    def frame(self, sql: str) -> pd.DataFrame:
        return run_sql(self.path, sql).to_pandas()


class SimulatedFailure(Exception):
    """Raised to simulate a failure that interrupts a job."""


def stop(*_):
    raise SimulatedFailure


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Fail a job's n-th table commit after its data files are written but before they are committed."""
    commit_counter = count(1)
    original_write_json = Folder.write_json

    def write_or_fail(folder: Folder, name: str, content):
        if folder.path.endswith("commits") and next(commit_counter) == number:
            raise SimulatedFailure
        return original_write_json(folder, name, content)

    with patch.object(Folder, "write_json", write_or_fail):
        yield


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[Sequence]) -> str:
    """Write the tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def number_lines(lines: Iterable[str | None]) -> list[tuple]:
    return [
        (line_id, "delivery.txt", line) for line_id, line in enumerate(lines, start=1)
    ]


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, number_lines(lines), LINES_SCHEMA)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as a sorted list of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sorted_tuples(actual)
    expected = sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(element) for element in value]
    if value is None or value != value:
        return 0, value is None
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
