"""Tests for the end-to-end safety report and vital sign outlier review, using hand-computed expected rows."""

from datetime import datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
    write_with_extra_columns,
)
from trialframe.plans.safety.from_domains import sdtm_to_safety_report
from trialframe.plans.vitals.outliers import vitals_outlier_review, with_series_medians
from trialframe.sources.tables import read_table


def test_safety_report_writes_tables_without_requiring_record_ids(spark, tmp_path):
    dose = {
        "studyid": "S",
        "exdose": 1.0,
        "exstdtc": "2021-01-01",
        "exendtc": "2021-01-10",
    }
    onsets = [
        ("a", "2021-01-01"),
        ("a", "2021-02-09"),
        ("b", "2021-02-10"),
        ("c", "2021-01-02"),
    ]
    vitals = [("PULSE", "2021-03-01"), ("TEMP", "2021-12-01")]
    input_dir = write_inputs(
        tmp_path / "in",
        sdtm_ex=records("usubjid", *"abc", **dose),
        sdtm_ae=records("usubjid aestdtc", *onsets, studyid="S", aedecod="RASH"),
        sdtm_vs=records(
            "vstestcd vsdtc", *vitals, studyid="S", usubjid="a", vsstresn=60.0
        ),
    )
    enrolled = [
        ("a", 64.0, "A"),
        ("b", 18.0, "A"),
        ("c", 30.0, "SCREEN FAILURE"),
        ("a", 70.0, "B"),
    ]
    write_with_extra_columns(
        input_dir,
        "sdtm_dm",
        records("usubjid age arm", *enrolled, studyid="S", country="NO", ittfl="?"),
    )

    chart_df = sdtm_to_safety_report(
        spark, input_dir, str(tmp_path), ids_from_row_order=True, axis=(0.1, 0.5)
    )
    assert to_sorted_tuples(chart_df) == [
        ("18-64", "A", "RASH", 1, 2, 60 + 41, 0.5, 0.0, 1.0, True)
    ]
    subjects_df = spark.read.parquet(f"{tmp_path}/sdtm_to_safety_report/subject_level")
    assert "domain" not in subjects_df.columns
    assert to_sorted_tuples(
        subjects_df.filter("usubjid = 'a'").select("country", "dm_ittfl", "ittfl")
    ) == [("NO", "?", "Y")]
    events_df = spark.read.parquet(f"{tmp_path}/sdtm_to_safety_report/adverse_events")
    assert to_sorted_tuples(events_df.select("arm", "trtemfl")) == [
        ("A", "N"),
        ("A", "Y"),
        ("A", "Y"),
        ("SCREEN FAILURE", "Y"),
    ]


@pytest.mark.parametrize(
    "values", [{}, LARGE_SCALE_CONF], ids=["ordinary", "oversized"]
)
def test_flags_only_uncorrected_outliers_in_series_with_enough_readings(
    spark, tmp_path, values
):
    readings = [
        ("a", "PULSE", value) for value in (60.0, 62.0, 64.0, 66.0, 700.0, 680.0)
    ]
    readings += [
        ("b", "PULSE", 60.0),
        ("b", "PULSE", 900.0),
        *[("a", "TEMP", 37.0)] * 2,
        ("a", "TEMP", 37.5),
    ]
    vitals = records(
        "vsseq usubjid vstestcd vsstresn",
        *((n, *row) for n, row in enumerate(readings)),
        studyid="S",
    )
    vitals.append({**vitals[5], "vsstresn": 68.0, "loaded_at": datetime(2023, 1, 1)})
    with settings(spark, values):
        outliers = to_sorted_tuples(
            vitals_outlier_review(spark, write_inputs(tmp_path, sdtm_vs=vitals))
        )
    # The median pulse is 65 and the absolute deviations are 1, 1, 3, 3, 5 and 635, so the MAD is 3.
    scaled_mad = 1.4826 * 3
    assert [row[2:] for row in outliers] == [
        (4, "PULSE", 700.0, 65.0, scaled_mad, 635 / scaled_mad, 6),
        (10, "TEMP", 37.5, 37.0, 0.0, None, 3),
    ]


def test_series_medians_shuffle_readings_once(spark, sample_dir):
    assert (
        get_physical_plan(
            with_series_medians(read_table(spark, sample_dir, "sdtm_vs"))
        ).count("Exchange")
        == 1
    )
