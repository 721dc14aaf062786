"""The document schema that operators expect, and helpers for joining computed results back to their source rows.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and ids need not be unique. Other
columns are passed through, except that an operator's outputs overwrite columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, xxhash64

from trialframe.functions import alias_columns

# Join key that identifies content even with null or duplicate ids. Rows with equal keys have the same id and text.
KEY_COLUMNS = ("id", "version")
KEY_SCHEMA = "id long, version int"

WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``KEY_COLUMNS``, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return docs.select(
        *alias_columns(**_key()), null_to_empty().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the ``KEY_COLUMNS`` under unique temporary names, and return the DataFrame and those names."""
    key_cols = {unique_column_name(docs, name): value for name, value in _key().items()}
    return docs.withColumns(key_cols), list(key_cols)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_outputs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns returned by ``build_outputs``.

    ``build_outputs`` receives each row's result struct, or null if unmatched. ``results`` must be unique on
    ``KEY_COLUMNS``.
    """
    keyed, join_keys = with_key(docs)
    result_col = unique_column_name(docs, "result")
    packed = results.select(
        *KEY_COLUMNS, F.struct(*results.drop(*KEY_COLUMNS).columns)
    ).toDF(*join_keys, result_col)
    # Never broadcast: results grow with the corpus, and their on-disk size is a poor estimate for array columns.
    return (
        keyed.join(packed.hint("merge"), join_keys, "left")
        .withColumns(dict(build_outputs(col(result_col))))
        .drop(*join_keys, result_col)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even when filtering on a field."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, explode_outer(array(struct)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _key() -> dict[str, Column]:
    return {
        "id": coalesce(col("doc_id").cast("long"), xxhash64(null_to_empty())),
        "version": F.hash(null_to_empty()),
    }
