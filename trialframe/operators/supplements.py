"""Split a table into a parent with fixed columns and length-limited strings, and a supplement with the remaining data.

The supplement has one row per text chunk: the parent key, the upper-cased column name ``qnam``, the zero-based chunk
index ``piece``, and the text ``qval``. Keys must be unique and non-null, and empty strings must already be null.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    date_format,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from trialframe.functions import alias_columns
from trialframe.functions.text import empty_to_null, split_text
from trialframe.operators.joins import union_by_name
from trialframe.operators.records import get_string_columns
from trialframe.runtime import spread

_FULL_TIMESTAMP_TEMPLATE = "YYYY-MM-DDThh:mm:ss.000000"


def serialise_complex_columns(rows: DataFrame) -> DataFrame:
    """Serialise arrays, maps and structs as JSON and binary columns as hex, so they can be written to flat files."""
    complex_types = (ArrayType, MapType, StructType)
    json_cols = {
        field.name: to_json(field.name)
        for field in rows.schema
        if isinstance(field.dataType, complex_types)
    }
    return rows.withColumns(
        json_cols
        | {name: F.hex(name) for name, dtype in rows.dtypes if dtype == "binary"}
    )


def split_supplement(
    rows: DataFrame, key: Sequence[str], declared: Collection[str], width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the parent, with the ``declared`` columns and the first chunk of each string, and its supplement."""
    value_schema = rows.drop(*key).schema
    string_cols = get_string_columns(rows.drop(*key))
    undeclared_fields = [field for field in value_schema if field.name not in declared]
    truncated_fields = [
        field
        for field in value_schema
        if field.name in declared and field.name in string_cols
    ]
    first_chunks = {
        field.name: get(split_text(field.name, width), 0) for field in truncated_fields
    }
    parent = rows.drop(*(field.name for field in undeclared_fields)).withColumns(
        first_chunks
    )

    def build_qualifier(field: StructField, n_parent_chunks: int) -> Column:
        return struct(
            *alias_columns(
                qnam=lit(field.name.upper()),
                text=_serialise_field(field),
                n_in_parent=lit(n_parent_chunks),
            )
        )

    qualifiers = array(
        *(build_qualifier(field, 0) for field in undeclared_fields),
        *(build_qualifier(field, 1) for field in truncated_fields),
    )
    supplement = (
        rows.select(
            *key,
            inline(
                qualifiers.cast(
                    "array<struct<qnam: string, text: string, n_in_parent: int>>"
                )
            ),
        )
        .filter(length("text") > col("n_in_parent") * width)
        .select(
            *key,
            "qnam",
            "n_in_parent",
            posexplode(split_text("text", width)).alias("piece", "qval"),
        )
    )
    return parent, supplement.filter(col("piece") >= col("n_in_parent")).drop(
        "n_in_parent"
    )


def merge_supplement(
    parent: DataFrame,
    supplement: DataFrame,
    key: Sequence[str],
    schema: StructType,
    partition_expr: Column | None = None,
    about_rows: int | None = None,
) -> DataFrame:
    """Reverse ``split_supplement``, returning rows with the original ``schema``.

    ``partition_expr`` is derived from the key and shared by a bounded number of adjacent records. It co-locates
    similar records, which improves shuffle compression. ``about_rows`` is the estimated combined row count of both
    tables and is used to size the shuffle. If it is omitted, both tables are counted eagerly.
    """
    value_cols = parent.drop(*key).columns
    temp_names = {name: f"_{index}" for index, name in enumerate(value_cols)}
    parent_rows = (
        parent.select(*key, *value_cols)
        .toDF(*key, *temp_names.values())
        .withColumn("_is_parent", lit(True))
    )
    rows = union_by_name(
        [parent_rows, supplement.select(*key, "qnam", "piece", "qval")]
    )
    rows = rows.withColumn(
        "_block", xxhash64(*key) if partition_expr is None else partition_expr
    )
    supplement_chunk = when(isnull("_is_parent"), struct("qnam", "piece", "qval"))
    merged_df = (
        spread(rows, ["_block"], rows.count() if about_rows is None else about_rows)
        .withColumn(
            "_pieces",
            sort_array(
                collect_list(supplement_chunk).over(Window.partitionBy("_block", *key))
            ),
        )
        .filter("_is_parent")
    )

    def restore_column(field: StructField) -> Column:
        if field.name in key:
            return col(field.name)
        supplement_text = array_join(
            F.filter("_pieces", lambda chunk: chunk["qnam"] == field.name.upper())[
                "qval"
            ],
            "",
        )
        if field.name not in parent.columns:
            return empty_to_null(supplement_text).cast(field.dataType)
        parent_value = col(temp_names[field.name])
        return (
            concat(parent_value, supplement_text)
            if field.dataType == StringType()
            else parent_value
        )

    return merged_df.select(
        *(restore_column(field).alias(field.name) for field in schema)
    )


def fingerprint(rows: DataFrame) -> tuple[int, int | None]:
    """Return the row count and an order-independent 64-bit checksum. The table must not contain duplicate rows."""
    return tuple(rows.agg(*fingerprint_aggregates(rows.schema)).first())


def fingerprint_aggregates(schema: StructType) -> list[Column]:
    """Build the ``n_rows`` and ``digest`` aggregates of a ``fingerprint``, for use as observed metrics on a write."""
    hash_inputs = (
        expr
        for field in schema
        for expr in (isnull(field.name), _serialise_field(field))
    )
    return alias_columns(n_rows=count("*"), digest=bit_xor(xxhash64(*hash_inputs)))


def _serialise_field(field: StructField) -> Column:
    """Serialise a field as a string that casts back to the original value in any session time zone."""
    text = col(field.name).cast("string")
    if field.dataType == TimestampNTZType():
        return concat(
            replace(text, lit(" "), lit("T")),
            substr(lit(_FULL_TIMESTAMP_TEMPLATE), length(text) + 1),
        )
    if field.dataType == TimestampType():
        return date_format(field.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")
    return text
