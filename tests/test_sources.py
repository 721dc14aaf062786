"""Tests for schema validation on read, the CSV delivery format and atomic writes."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error

from tests.support import assert_same_table, to_sorted_tuples
from trialframe.runtime import (
    discarding_scratch,
    resolve_output_dir,
    create_scratch_dir,
    shared_folder,
)
from trialframe.sources import keyed_table
from trialframe.sources.csv_files import read_csv, write_csv
from trialframe.sources.folders import FileSystemPath
from trialframe.sources.keyed_table import KeyedTable
from trialframe.sources.schemas import SchemaError
from trialframe.sources.tables import read_table, write_table, write_tables


def fail_on_evaluation(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(raise_error(concat(lit("stopped at "), F.hash("*"))).isNull())


def test_read_table_reports_all_schema_mismatches_and_missing_files(spark, tmp_path):
    pq.write_table(
        pa.table(
            {
                "usubjid": ["1"],
                "studyid": ["S"],
                "trt01a": ["A"],
                "age": ["old"],
                "sex": ["F"],
            }
        ),
        tmp_path / "adsl.parquet",
    )
    with pytest.raises(
        SchemaError, match="adsl.*siteid is missing; column age is string, not double"
    ):
        read_table(spark, str(tmp_path), "adsl")
    with pytest.raises(FileNotFoundError, match="adae.parquet"):
        read_table(spark, str(tmp_path), "adae")


def test_read_table_accepts_source_column_names_narrower_types_and_extra_columns(
    spark, tmp_path
):
    column_names = "IT.DSSTDAT STUDY PATNUM INSTANCE IT.DSTERM IT.DSDECOD OTHERSP DSDTCOL DSTMCOL SITENM".split()
    typed_columns = {
        "RECORD_ID": pa.array([7], pa.int32()),
        "LOADED_AT": pa.array([0], pa.timestamp("us", "UTC")),
    }
    pq.write_table(
        pa.table({name: [name] for name in column_names} | typed_columns),
        tmp_path / "ds_raw.parquet",
    )
    row = read_table(spark, str(tmp_path), "ds_raw").first()
    assert (row.record_id, row.it_dsterm, row.it_dsstdat, row.loaded_at.year) == (
        7,
        "IT.DSTERM",
        "IT.DSSTDAT",
        1970,
    )


def test_read_table_supports_csv_input(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "adae").replace({"": None, "NA": None})
    write_csv(events_df, str(tmp_path / "adae.csv"))
    assert_same_table(read_table(spark, str(tmp_path), "adae"), events_df)


def test_csv_quotes_only_where_needed(spark, tmp_path):
    rows = [
        (1, " a\\b "),
        (2, 'say "x", go'),
        (3, "two\nlines"),
        (4, None),
        (5, ""),
        (None, "é"),
    ]
    write_csv(
        spark.createDataFrame(rows, "id int, it_dsterm string"),
        str(tmp_path / "out"),
        order=["id"],
    )
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    text = csv_file.read_bytes().decode()
    assert (
        text
        == 'ID,IT.DSTERM\n1, a\\b \n2,"say ""x"", go"\n3,"two\nlines"\n4,NA\n5,\nNA,é\n'
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    schema = spark.createDataFrame([], "id int, it_dsterm string").schema
    (tmp_path / "a.csv").write_text("IT.DSTERM,NOTE,ID\r\nrash,longest file,1\r\n")
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), schema)) == [(1, "rash")]
    (tmp_path / "b.csv").write_text("TERM,NOTE,ID\nitch,,2\n")
    with pytest.raises(SchemaError, match="lacks IT.DSTERM"):
        read_csv(spark, str(tmp_path / "b.csv"), schema)
    with pytest.raises(Exception, match="header does not conform|lacks IT.DSTERM"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_write_table_overwrites_output_only_on_success(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped at"):
        write_table(fail_on_evaluation(spark.range(9)), path)
    assert to_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,)]
    assert [
        pq.read_table(backup).num_rows for backup in (tmp_path / "_replaced").iterdir()
    ] == [5]


def test_failed_rename_restores_previous_output(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move_to = FileSystemPath.move_to

    def fail_move_from_staging(source, target):
        if "_drafts" in str(source):
            raise OSError("quota exceeded")
        original_move_to(source, target)

    write_table(spark.range(2), path)
    monkeypatch.setattr(FileSystemPath, "move_to", fail_move_from_staging)
    with pytest.raises(OSError, match="quota"):
        write_table(spark.range(9), path)
    assert to_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,)]


def test_multi_table_write_is_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="stopped at"):
        write_tables(
            {"good": spark.range(3), "bad": fail_on_evaluation(spark.range(3))},
            str(tmp_path / "both"),
        )
    assert not (tmp_path / "both").exists()


def test_upserts_keep_the_latest_row_per_key_through_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step, keys in enumerate([[1, 2, None], [2, 3], [3, None], [], [1]]):
        expected |= dict.fromkeys(keys, step)
        table.upsert(
            spark.createDataFrame([(step, key) for key in keys], "step int, key int"),
            step=step,
        )
        assert sorted(
            (step, str(key)) for step, key in table.read().collect()
        ) == sorted(zip(expected.values(), map(str, expected)))
    commit_types = [path.name.partition("-")[2] for path in sorted(tmp_path.glob("0*"))]
    assert commit_types == ["full", "changes", "changes", "full", "changes"]


def test_failed_upsert_leaves_rows_and_progress_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), delivery=1)
    with pytest.raises(Exception, match="stopped at"):
        table.upsert(fail_on_evaluation(spark.range(9)), delivery=2)
    assert (to_sorted_tuples(table.read()), table.progress()) == (
        [(0,), (1,)],
        {"delivery": 1},
    )


def test_fingerprint_detects_same_size_rewrite_in_subdirectory(spark, tmp_path):
    (tmp_path / "study=1").mkdir()
    (tmp_path / "study=1/rows.csv").write_text("before")
    original_fingerprint = FileSystemPath(spark, str(tmp_path)).fingerprint()
    (tmp_path / "study=1/rows.csv").write_text("after!")
    assert FileSystemPath(spark, str(tmp_path)).fingerprint() != original_fingerprint


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and Path(second_dir).parent == Path(
        shared_folder(spark)
    )


def test_cleanup_removes_only_scratch_dirs_created_inside_context(spark):
    outer_dir = create_scratch_dir(spark)
    with discarding_scratch():
        inner_dir = create_scratch_dir(spark)
    assert [
        Path(path).exists()
        for path in (outer_dir, inner_dir, create_scratch_dir(spark))
    ] == [True, False, True]


def test_cluster_without_shared_dir_raises_error():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)
