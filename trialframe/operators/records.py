"""Table-level cleaning, lineage and comparison utilities."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    input_file_block_start,
    input_file_name,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.functions.text import empty_to_null
from trialframe.operators.groups import add_row_numbers


def get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace and other values are unchanged."""
    return rows.withColumns(
        {name: empty_to_null(name) for name in get_string_columns(rows)}
    )


def rename_conflicting_columns(
    rows: DataFrame, reserved_names: Collection[str], prefix: str
) -> DataFrame:
    """Rename columns that conflict with ``reserved_names``, prepending ``prefix`` until each name is unique."""
    for name in [name for name in rows.columns if name in reserved_names]:
        new_name = prefix + name
        while new_name in reserved_names or new_name in rows.columns:
            new_name = prefix + new_name
        rows = rows.withColumnRenamed(name, new_name)
    return rows


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Spark only deduplicates a stream after the shuffle, where a heavily duplicated row would overload one task. To
    avoid this skew, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).distinct()


def add_lineage_columns(
    rows: DataFrame, source: str, patient_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``raw_id`` (1 to N by ``order_by``), ``raw_source`` and ``patient_number`` to trace values to source rows."""
    return add_row_numbers(rows, "raw_id", order_by).select(
        "*", *alias_columns(raw_source=lit(source), patient_number=patient_col)
    )


def number_rows_in_file_order(rows: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 by file name and position within the file. ``rows`` must be read directly from files."""
    position_cols = {
        "_file": input_file_name(),
        "_block": input_file_block_start(),
        "_row": monotonically_increasing_id(),
    }
    return add_row_numbers(
        rows.withColumns(position_cols), output_col, list(position_cols)
    ).drop(*position_cols)


def concat_matching_names(**conditions: Column) -> Column:
    """Return the comma-separated names of the true conditions in argument order, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Diff two versions of a table. Keys and values use null-safe equality, and null differs from an empty string.

    A key in only one version produces one row with ``change`` set to ``added`` or ``removed``. A key in both produces
    a ``changed`` row per differing column, with the ``variable`` and its ``old_value`` and ``new_value`` as strings.
    """
    value_cols = old_df.drop(*key_cols).columns

    def pack_columns(rows: DataFrame, struct_name: str) -> DataFrame:
        return rows.select(
            struct(*key_cols).alias("key"), struct(*value_cols).alias(struct_name)
        )

    def build_diff(change_type: str, variable: str | None = None) -> Column:
        old_value, new_value = (
            col(side)[variable] if variable else lit(None) for side in ("old", "new")
        )
        fields = {
            "variable": lit(variable),
            "change": lit(change_type),
            "old_value": old_value,
            "new_value": new_value,
        }
        return struct(
            *(value.cast("string").alias(name) for name, value in fields.items())
        )

    old_row, new_row = col("old"), col("new")
    column_diffs = [
        when(~old_row[name].eqNullSafe(new_row[name]), build_diff("changed", name))
        for name in value_cols
    ]
    diffs = (
        when(old_row.isNull(), array(build_diff("added")))
        .when(new_row.isNull(), array(build_diff("removed")))
        .otherwise(array(*column_diffs))
    )
    changed_df = (
        pack_columns(old_df, "old")
        .join(pack_columns(new_df, "new"), "key", "full")
        .filter(~old_row.eqNullSafe(new_row))
    )
    return changed_df.select("key.*", inline(diffs)).filter(isnotnull("change"))
