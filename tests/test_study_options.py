"""Tests using synthetic studies whose schemas and conventions differ from the declared defaults."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest

from tests.support import records, to_sorted_tuples, write_inputs
from trialframe import cli
from trialframe.plans.curation.loading import (
    interim_data_cut,
    sdtm_domain_load,
    vitals_latest_version,
)
from trialframe.plans.safety.charts import top_ae_forest_data
from trialframe.plans.subjects.subject_level import subject_level_dataset
from trialframe.plans.tabulation.disposition import disposition_domain
from trialframe.plans.tabulation.forms import raw_form_validation
from trialframe.sources.csv_files import read_csv_as_text
from trialframe.sources.tables import read_table


def rewrite_table(input_dir, table_name, transform):
    file = Path(input_dir) / f"{table_name}.parquet/part-0.parquet"
    pq.write_table(transform(pq.read_table(file)), file)


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (sdtm_domain_load, "sdtm_vs"),
        (interim_data_cut, "2022-06-30/sdtm_vs"),
        (vitals_latest_version, "cleaned"),
        (raw_form_validation, "quarantine"),
    ],
)
def test_undeclared_column_is_preserved_in_output(spark, tmp_path, job, stored):
    input_dir = write_inputs(
        tmp_path / "in",
        sdtm_vs=[{"studyid": "S", "usubjid": "A", "vsseq": 1}],
        ds_raw=[{}],
    )
    for table_name in ("sdtm_vs", "ds_raw"):
        rewrite_table(
            input_dir,
            table_name,
            lambda table: table.append_column("Site Note", pa.array(["seated"])),
        )
    job(spark, input_dir, str(tmp_path))
    assert pq.read_table(tmp_path / job.__name__ / stored)["site note"].to_pylist() == [
        "seated"
    ]


def test_tabulation_and_validation_support_custom_datetime_formats_and_codelist(
    spark, tmp_path
):
    form = {"study": "S", "patnum": "1", "it_dsdecod": "Tiré au sort"}
    form |= {"dsdtcol": "25/3/2021", "dstmcol": "9h05", "it_dsstdat": "24/03/2021"}
    codes = [("OWN", "RANDOMIZED"), ("C66727", "OTHER")]
    terms = records("codelist_code term_value", *codes, collected_value="tiré au sort")
    input_dir = write_inputs(tmp_path, ds_raw=[form], study_ct=terms)
    format_options = {"date_layout": "d/m/y", "time_layout": "HhM"}
    disposition_df = disposition_domain(
        spark, input_dir, match_synonyms=True, codelist="OWN", **format_options
    )
    assert to_sorted_tuples(
        disposition_df.select("dsdecod", "dsdtc", "dsstdtc", "dsstdy")
    ) == [("RANDOMIZED", "2021-03-25T09:05", "2021-03-24", 1)]
    assert raw_form_validation(spark, input_dir, **format_options).isEmpty()


def test_cli_derives_missing_record_ids_from_row_order(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        ds_raw=records("instance", *zip("ZAM"), patnum="1"),
        sdtm_dm=records("age", (70.0,), (30.0,), usubjid="A"),
    )
    for table_name in ("ds_raw", "sdtm_dm"):
        rewrite_table(
            input_dir, table_name, lambda table: table.drop_columns("record_id")
        )

    def run_job(job, *columns):
        cli.main(
            [
                "run",
                job,
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
                "--set",
                "ids_from_row_order=true",
            ]
        )
        return to_sorted_tuples(
            read_csv_as_text(spark, str(tmp_path / job)).select(*columns)
        )

    assert run_job("disposition_domain", "dsseq", "visit") == [
        ("1", "Z"),
        ("2", "A"),
        ("3", "M"),
    ]
    assert run_job("subject_level_dataset", "agegr9") == [(">50",)]


def test_csv_read_assigns_ids_in_filename_order_and_keeps_undeclared_columns(
    spark, tmp_path
):
    (tmp_path / "sdtm_dm.csv").mkdir()
    for name, subjects in {"a": ["Z"], "b": ["Y", "A"]}.items():
        table = pa.table({"USUBJID": subjects, "RACE": [name] * len(subjects)})
        csv.write_csv(table, tmp_path / f"sdtm_dm.csv/{name}.csv")
    options = {"undeclared": True, "ids_from_row_order": True}
    dm_df = read_table(
        spark, str(tmp_path), "sdtm_dm", ["record_id", "usubjid"], **options
    )
    assert to_sorted_tuples(dm_df.select("record_id", "usubjid", "race")) == [
        (1, "Z", "a"),
        (2, "Y", "b"),
        (3, "A", "b"),
    ]


def test_age_groups_vitals_filter_and_axis_are_configurable(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        sdtm_dm=[{"usubjid": "A", "age": 60.0}],
        sdtm_vs=records(
            "vstestcd vsdtc",
            ("PULSE", "2021-03-01"),
            ("TEMP", "2021-03-02"),
            usubjid="A",
            vsstresn=1.0,
        ),
        adae=[{"usubjid": "A", "trt01a": "Drug", "trtemfl": "Y", "aedecod": "Rash"}],
    )
    subjects_df = subject_level_dataset(
        spark, input_dir, age_limits=[18, 65], vitals_condition="vstestcd = 'PULSE'"
    )
    assert to_sorted_tuples(subjects_df.select("agegr9", "agegr9n", "lstavldt")) == [
        ("18-65", 2, date(2021, 3, 1))
    ]
    assert top_ae_forest_data(spark, input_dir, axis=[0, 1]).first().in_view
