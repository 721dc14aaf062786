"""The CSV delivery format: UTF-8, an upper-case header, ``NA`` for null, ISO dates and minimal quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.folders import publishing
from trialframe.sources.schemas import SchemaError, delivery_name, normalize_column_name

_COMMON_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Free text can contain line breaks, so files are not splittable. With ``enforceSchema`` off, Spark validates
# each file's header against the schema instead of relying on column positions.
_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Publish ``df`` as a directory of CSV files, overwriting any existing output.

    If ``order`` is given, rows are globally sorted, nulls last, across the files in filename order.
    """
    if order:
        df = df.orderBy(*map(asc_nulls_last, order))
    with publishing(df.sparkSession, path) as staging_dir:
        df.toDF(*map(delivery_name, df.columns)).write.options(**_WRITE_OPTIONS).csv(
            str(staging_dir)
        )


def export_csv(
    df: DataFrame, output_dir: str | None, name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV to the subdirectory ``name`` and return it, checkpointed to avoid recomputation."""
    df = checkpoint(df)
    write_csv(df, f"{resolve_output_dir(df.sparkSession, output_dir)}/{name}", order)
    return df


def read_csv_as_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read delivered CSV files with one string column per header field."""
    return spark.read.options(**_READ_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    include_undeclared: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` from delivered CSV files. ``NA`` and empty values become null.

    Columns are matched by name, not position. ``include_undeclared`` appends any extra columns as strings.
    """
    header = read_csv_as_text(spark, path).schema
    names = [normalize_column_name(name) for name in header.names]
    if missing := [delivery_name(name) for name in schema.names if name not in names]:
        raise SchemaError(
            f"The header of {path} lacks {', '.join(missing)}; it has {', '.join(header.names)}."
        )
    read_schema = StructType()
    for name, field in zip(names, header):
        read_schema.add(
            field.name,
            schema[name].dataType if name in schema.names else field.dataType,
        )
    output_cols = [
        *schema.names,
        *(name for name in names if include_undeclared and name not in schema.names),
    ]
    return (
        spark.read.schema(read_schema)
        .options(**_READ_OPTIONS)
        .csv(path)
        .toDF(*names)
        .select(output_cols)
    )
