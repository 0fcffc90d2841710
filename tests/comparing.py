"""Test helpers for comparing tables, collecting results, reading output files and inspecting query plans."""

import csv
import io
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from fluebook.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a floating-point tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame into a dict mapping ``key`` to one column's value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def read_output_text(folder: Path | str) -> str:
    """Concatenate the text of a directory's part files in file name order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(folder).glob("part-*"))
    )


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Parse a directory's part files with the standard library's CSV reader."""
    parts = [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]
    return [
        row
        for text in parts
        for row in csv.DictReader(io.StringIO(text, newline=""), strict=True)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str | None, list[str]]]:
    """Record the plan of every checkpointed or written DataFrame, keyed by its thread's ``job`` local property."""
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))

    def with_plan_recording(method):
        def wrapper(df, *args):
            plans[spark.sparkContext.getLocalProperty("job")].append(
                get_physical_plan(df)
            )
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_recording(dataframe_cls.checkpoint)
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_recording(dataframe_cls.write.fget)),
        )
        yield plans


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(
        rows, key=lambda row: repr([row[index] for index in non_float_indices])
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
