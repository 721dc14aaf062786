"""Schema-validated batch and streaming readers for named input tables, and writers for plain Parquet outputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialframe.operators.records import number_rows_in_file_order
from trialframe.runtime import run_concurrently
from trialframe.sources.csv_files import read_csv
from trialframe.sources.folders import FileSystemPath, publishing
from trialframe.sources.schemas import (
    EVENT_DOMAINS,
    get_declared_schema,
    resolve_schema,
    normalize_column_name,
)

# Maps each table name to the columns a job requires; None selects all declared columns.
InputColumns = Mapping[str, Collection[str] | None]

FILES_PER_BATCH_SETTING = "spark.trialframe.filesPerBatch"


def resolve_table_path(spark: SparkSession, input_dir: str, table: str) -> str:
    """Return the path to ``<table>.parquet``, falling back to ``<table>.csv``. Either may be a file or a directory."""
    for path in (f"{input_dir}/{table}.parquet", f"{input_dir}/{table}.csv"):
        if FileSystemPath(spark, path).exists():
            return path
    raise FileNotFoundError(
        f"{input_dir} holds neither {table}.parquet nor {table}.csv."
    )


def read_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    columns: Collection[str] | None = None,
    *,
    undeclared: bool = False,
    ids_from_row_order: bool = False,
    files: list[str] | None = None,
) -> DataFrame:
    """Read a table's declared columns, or a subset. Fail fast with ``SchemaError`` if any is missing or mistyped.

    With ``undeclared``, the remaining columns are appended as stored. With ``ids_from_row_order``, ``record_id`` is
    generated as a 1-based row number in file name order instead of being read. ``files`` limits the read to those files.
    """
    path = resolve_table_path(spark, input_dir, table)
    declared_schema = get_declared_schema(table, columns)
    if ids_from_row_order and "record_id" in declared_schema.names:
        data_columns = set(declared_schema.names) - {"record_id"}
        df = read_table(
            spark, input_dir, table, data_columns, undeclared=undeclared, files=files
        )
        return number_rows_in_file_order(df, "record_id")
    if path.endswith(".csv"):
        df = read_csv(spark, files or path, declared_schema, undeclared)
    else:
        source_schema = (
            spark.read.option("mergeSchema", undeclared).parquet(path).schema
        )
        schema = resolve_schema(table, declared_schema, source_schema)
        schema = StructType(
            [
                *schema,
                *(
                    field
                    for field in source_schema
                    if undeclared and field.name not in schema.names
                ),
            ]
        )
        reader = spark.read.schema(schema)
        read_subset = files and not FileSystemPath(spark, path).is_file()
        df = _align_to_schema(
            (
                reader.option("basePath", path).parquet(*files)
                if read_subset
                else reader.parquet(path)
            ),
            schema,
        )
    return df.limit(0) if files == [] else df


def read_inputs(
    spark: SparkSession, input_dir: str, inputs: InputColumns, **options: bool
) -> list[DataFrame]:
    """Read the requested columns of several tables, listing and validating their files concurrently."""
    return run_concurrently(
        spark,
        lambda table: read_table(spark, input_dir, table, inputs[table], **options),
        inputs,
    )


def read_tables(
    spark: SparkSession, input_dir: str, *tables: str, **options: bool
) -> list[DataFrame]:
    """Read all declared columns of several tables, passing ``options`` to ``read_table``."""
    return read_inputs(spark, input_dir, dict.fromkeys(tables), **options)


def read_event_domains(
    spark: SparkSession, input_dir: str, **options: bool
) -> list[DataFrame]:
    """Read exposure, vital signs, adverse events and disposition, in the order of ``EVENT_DOMAINS``."""
    return read_tables(
        spark, input_dir, *(domain.table for domain in EVENT_DOMAINS), **options
    )


def stream_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table as a file stream, limiting the number of files per micro-batch."""
    file_name = f"{table}.parquet"
    path = f"{input_dir}/{file_name}"
    schema = resolve_schema(
        table, get_declared_schema(table), spark.read.parquet(path).schema
    )
    reader = spark.readStream.schema(schema)
    reader = reader.option(
        "maxFilesPerTrigger", spark.conf.get(FILES_PER_BATCH_SETTING, "10000")
    )
    # By default Spark skips files more than a week older than the newest one, but all late files must be processed.
    reader = reader.option("maxFileAge", "36500d")
    if FileSystemPath(spark, path).is_file():
        # The file stream source can only monitor directories.
        reader = reader.option("pathGlobFilter", file_name)
        path = input_dir
    return _align_to_schema(reader.parquet(path), schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as Parquet, replacing any previous output, and return the written table."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(str(staging_path))
    return _read_back(df, path)


def write_tables(
    tables: Mapping[str, DataFrame], path: str, partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Atomically publish related tables as subdirectories of ``path`` and return the written tables.

    Partitioned output is rebalanced first: small partitions get one file each, and large ones are split across tasks.
    """
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, path) as staging_path:

        def stage_table(name: str) -> None:
            df = (
                tables[name].hint("rebalance", *partition_by)
                if partition_by
                else tables[name]
            )
            df.write.partitionBy(*partition_by).parquet(f"{staging_path}/{name}")

        run_concurrently(spark, stage_table, tables)
    return {name: _read_back(df, f"{path}/{name}") for name, df in tables.items()}


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Normalize column names and restore the declared column order, which partitioned tables do not preserve."""
    return df.selectExpr(
        *(f"`{name}` AS `{normalize_column_name(name)}`" for name in schema.names)
    )
