"""Test batch job output files, the reporting run and the CLI."""

import csv
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    append_input_file,
    assert_same_table,
    get_physical_plan,
    query,
    settings,
    to_sorted_tuples,
    write_inputs,
)
from trialframe import cli
from trialframe.jobs import all_jobs, qc_sql
from trialframe.operators.records import blanks_to_null
from trialframe.plans.curation.loading import (
    interim_data_cut,
    sdtm_domain_load,
    vitals_latest_version,
)
from trialframe.plans.reporting import REPORTS, reporting_run
from trialframe.plans.tabulation.forms import raw_form_validation
from trialframe.sources.tables import read_table


def read_csv_output(output_dir):
    """Return the header and rows of a CSV directory, reading its files in name order without Spark."""
    header, rows = None, []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *file_rows = csv.reader(file)
            rows += file_rows
    return header, rows


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("disposition_domain", "usubjid, dsseq"),
        ("serious_ae_listing", "studyid, line"),
        ("teae_summary_report", "position"),
        ("subject_level_dataset", None),
    ],
)
def test_rerun_overwrites_csv_output_in_expected_order(
    spark, sample_dir, awkward_dir, tmp_path, name, order
):
    job = all_jobs()[name]
    job(spark, awkward_dir, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job(spark, sample_dir, str(tmp_path))
    expected = query(sample_dir, f"FROM ({qc_sql(job)}) ORDER BY {order or 'ALL'}")
    expected_rows = [
        ["NA" if value is None else str(value) for value in row.values()]
        for row in expected.to_pylist()
    ]
    header, rows = read_csv_output(tmp_path / name)
    assert header == [column.upper() for column in expected.column_names]
    assert rows == expected_rows if order else sorted(rows) == sorted(expected_rows)


def test_every_form_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    violations_df = raw_form_validation(spark, awkward_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/raw_form_validation/{subdir}")
        for subdir in ("accepted", "quarantine")
    )
    assert_same_table(
        accepted_df.union(quarantined_df.drop("rules")),
        read_table(spark, awkward_dir, "ds_raw"),
    )
    assert to_sorted_tuples(quarantined_df.select("record_id")) == to_sorted_tuples(
        violations_df.select("record_id").distinct()
    )


def test_every_vital_sign_is_counted_as_a_version_or_quarantined(
    spark, awkward_dir, tmp_path
):
    n_versions = sum(
        row.n_versions
        for row in vitals_latest_version(spark, awkward_dir, str(tmp_path)).collect()
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/vitals_latest_version/quarantine")
    assert (
        n_versions + quarantined_df.count()
        == read_table(spark, awkward_dir, "sdtm_vs").count()
    )


def test_loaded_domain_supports_partition_pruning_by_study(
    spark, awkward_dir, tmp_path
):
    sdtm_domain_load(spark, awkward_dir, str(tmp_path))
    expected_df = blanks_to_null(read_table(spark, awkward_dir, "sdtm_ae"))
    stored_df = (
        spark.read.schema(expected_df.schema)
        .parquet(f"{tmp_path}/sdtm_domain_load/sdtm_ae")
        .select(expected_df.columns)
    )
    assert_same_table(stored_df, expected_df)
    assert "PartitionFilters: [isnotnull(studyid" in get_physical_plan(
        stored_df.filter("studyid = '007'")
    )


def test_interim_data_cut_writes_one_snapshot_per_cutoff(spark, awkward_dir, tmp_path):
    summaries = {
        cutoff: interim_data_cut(spark, awkward_dir, str(tmp_path), cutoff=cutoff)
        for cutoff in ("2022-06-10", "2022-06-30")
    }
    for cutoff, summary_df in summaries.items():
        for table, n_kept in summary_df.groupBy("table_name").sum("n_kept").collect():
            assert (
                pq.read_table(tmp_path / "interim_data_cut" / cutoff / table).num_rows
                == n_kept
            )
    with pytest.raises(ValueError):
        interim_data_cut(spark, awkward_dir, str(tmp_path), cutoff="../June")


def expected_manifest(input_path):
    results = {
        name: query(input_path, qc_sql(report.run)) for name, report in REPORTS.items()
    }
    return sorted(
        (name, result.num_rows, result.num_columns) for name, result in results.items()
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "empty_dir"])
def test_reporting_run_writes_output_and_log_for_every_job(
    spark, request, tmp_path, inputs
):
    input_path = request.getfixturevalue(inputs)
    manifest = to_sorted_tuples(reporting_run(spark, input_path, str(tmp_path)))
    assert [row[:3] for row in manifest] == expected_manifest(input_path)
    for job, n_rows, n_columns, location in manifest:
        header, rows = read_csv_output(tmp_path / job)
        assert (len(rows), len(header), str(tmp_path / job)) == (
            n_rows,
            n_columns,
            location,
        )
        assert (
            json.loads((tmp_path / "logs" / f"{job}.json").read_text())["status"]
            == "finished"
        )


def test_reporting_run_reruns_only_unfinished_or_stale_jobs(
    spark, tmp_path, monkeypatch
):
    input_path = write_inputs(tmp_path / "in", **make_edge_case_tables(seed=3))
    output_dir = tmp_path / "out"

    def fail_build(*_):
        raise OSError("disk unplugged")

    def read_logs():
        return {
            path.stem: json.loads(path.read_text())
            for path in (output_dir / "logs").glob("*.json")
        }

    def rerun_and_list_executed_jobs():
        logs_before = read_logs()
        assert to_sorted_tuples(
            reporting_run(spark, input_path, str(output_dir)).drop("location")
        ) == expected_manifest(input_path)
        return [job for job, log in read_logs().items() if log != logs_before[job]]

    with monkeypatch.context() as patch, settings(
        spark, LARGE_SCALE_CONF
    ), pytest.raises(OSError):
        patch.setitem(
            REPORTS, "teae_summary", REPORTS["teae_summary"]._replace(build=fail_build)
        )
        reporting_run(spark, input_path, str(output_dir))
    assert (
        read_logs()["teae_summary"]["error"] == "disk unplugged"
        and not (output_dir / "teae_summary").exists()
    )
    assert rerun_and_list_executed_jobs() == ["teae_summary"]
    assert rerun_and_list_executed_jobs() == []
    append_input_file(input_path, "ds_raw", [{"record_id": 10**6}])
    assert rerun_and_list_executed_jobs() == ["disposition_domain"]


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_reports_require_only_declared_columns(spark, awkward_dir, tmp_path, report):
    for table, columns in report.inputs.items():
        projected = pq.read_table(
            f"{awkward_dir}/{table}.parquet", columns=columns and list(columns)
        )
        pq.write_table(projected, tmp_path / f"{table}.parquet")
    assert_same_table(
        report.run(spark, str(tmp_path)), query(awkward_dir, qc_sql(report.run))
    )


def test_reporting_run_validates_all_schemas_before_writing(spark, tmp_path):
    input_path = write_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    pq.write_table(
        pa.table({"usubjid": ["1"]}), f"{input_path}/adsl.parquet/part-0.parquet"
    )
    with pytest.raises(ValueError, match="adsl.*trt01a is missing"):
        reporting_run(spark, input_path, str(output_dir))
    with pytest.raises(ValueError, match="Unknown jobs"):
        reporting_run(spark, input_path, str(output_dir), jobs=["nothing"])
    assert not output_dir.exists()


def test_cli_writes_results_and_passes_options(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(
        ["run", "top_terms_per_study", *path_args, "--set", "top=2", "--show", "1"]
    )
    assert set(
        pq.read_table(tmp_path / "top_terms_per_study")["position"].to_pylist()
    ) == {1, 2}
    assert "aedecod" in capsys.readouterr().out
    cli.main(["run", "reporting_run", *path_args, "--set", 'jobs=["teae_summary"]'])
    assert [path.stem for path in (tmp_path / "logs").glob("*.json")] == [
        "teae_summary"
    ]
    for setting, message in (("bottom=2", "it has: top"), ("top=many", "such as 10")):
        with pytest.raises(SystemExit):
            cli.main(["run", "top_terms_per_study", *path_args, "--set", setting])
        assert message in capsys.readouterr().err


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_jobs())
    assert all(line.endswith(".") for line in lines[1::2])
