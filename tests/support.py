"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trialframe.jobs import qc_sql
from trialframe.operators.skew import MAX_GROUP_ROWS_SETTING
from trialframe.sources.schemas import SCHEMAS

# Forces small tables through the code paths for large, skewed data, in a time zone with daylight saving gaps.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_input_file(data_dir, table, rows):
    """Append a Parquet file to an input table. Omitted columns are null, except ``loaded_at`` and ``record_id``."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    rows = [
        {"loaded_at": datetime(2022, 1, 1), "record_id": record_id, **row}
        for record_id, row in enumerate(rows, 1)
    ]
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_inputs(data_dir, **tables):
    """Write all input tables, creating empty ones for any not provided."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def write_with_extra_columns(data_dir, table, rows):
    """Overwrite a table that ``write_inputs`` left empty with rows that have extra columns and no ``record_id``."""
    declared_fields = [
        field for field in to_arrow_schema(SCHEMAS[table]) if field.name != "record_id"
    ]
    extra_fields = [
        field
        for field in pa.Table.from_pylist(rows).schema
        if field.name not in SCHEMAS[table].names
    ]
    arrow_table = pa.Table.from_pylist(
        rows, pa.schema([*declared_fields, *extra_fields])
    )
    pq.write_table(arrow_table, Path(data_dir) / f"{table}.parquet" / "part-0.parquet")


def records(columns, *rows, **defaults):
    """Build row dictionaries from space-separated column names and value tuples."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def query(data_dir, sql):
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls and then NaNs last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def sort_key(row):
        return [
            (
                (1,)
                if value is None
                else (2,) if value != value else (0, _round_if_float(value))
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return left == right


def assert_same_table(actual, expected, tolerance=1e-8):
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        rows_match = all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual.column_names}\n   got {actual_row}\nwanted {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_qc(result, job, data_dir):
    assert_same_table(result, query(data_dir, qc_sql(job)))


def get_physical_plan(rows):
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
