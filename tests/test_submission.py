"""Tests for supplemental qualifiers, de-identification and reconciliation, using hand-computed expected rows."""

import hmac
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_qc,
    get_physical_plan,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
    write_with_extra_columns,
)
from trialframe.functions.text import split_text
from trialframe.operators.supplements import merge_supplement, split_supplement
from trialframe.plans.curation import submission
from trialframe.plans.curation.reconciliation import analysis_data_reconciliation
from trialframe.plans.curation.release import (
    SECRET_ENV_VAR,
    deidentified_release,
    derive_pseudonym_and_shift,
)

SUBJECT = {"studyid": "S", "usubjid": "a"}
# Dummy secret, used only in tests.
SECRET = "made-up-release-secret"


def test_split_text_breaks_after_last_space_and_counts_code_points(spark):
    expected = {
        "ab cd": ["ab cd"],
        "a b cde": ["a b ", "cde"],
        "abcde f": ["abcde", " f"],
        " abcdefg\nh": [" ", "abcde", "fg\nh"],
        "abcde\n": ["abcde", "\n"],
        "😀é😀😀😀😀 abcd": ["😀é😀😀😀", "😀 ", "abcd"],
        None: None,
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(texts_df.select("text", split_text("text", 5)).collect()) == expected


def test_undeclared_columns_and_long_text_move_to_the_supplement(spark, tmp_path):
    # This local time does not exist in New York because it falls in the daylight saving gap.
    loaded_at = datetime(2022, 3, 13, 2, 30, 0, 120000)
    versions = [
        (1, "old", loaded_at.replace(day=1)),
        (1, "x" * 150 + " " + "y" * 60, loaded_at),
        (None, "unnumbered", loaded_at),
    ]
    events = records(
        "aeseq aeterm loaded_at",
        *versions,
        **SUBJECT,
        qnam="q",
        piece=1.5,
        seq=[1, 2],
        text="",
    )
    write_with_extra_columns(write_inputs(tmp_path / "in"), "sdtm_ae", events)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        qualifiers = to_sorted_tuples(
            submission.supplemental_qualifiers(
                spark, str(tmp_path / "in"), str(tmp_path)
            )
        )
    assert [row[3:] for row in qualifiers] == [
        (1, "AETERM", 1, "y" * 60),
        (1, "LOADED_AT", 0, "2022-03-13T02:30:00.120000"),
        (1, "PIECE", 0, "1.5"),
        (1, "QNAM", 0, "q"),
        (1, "SEQ", 0, "[1,2]"),
    ]
    parent_df = spark.read.parquet(f"{tmp_path}/supplemental_qualifiers/parent/sdtm_ae")
    assert parent_df.columns == submission.SUBMITTED_COLUMNS["sdtm_ae"]
    assert to_sorted_tuples(parent_df.select("aeterm")) == [("x" * 150 + " ",)]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/supplemental_qualifiers/quarantine/sdtm_ae"
    )
    assert to_sorted_tuples(quarantine_df.select("aeterm")) == [("unnumbered",)]


def test_supplement_round_trips_in_one_shuffle_including_records_without_qualifiers(
    spark,
):
    original_rows = [(1, "ab cd ef gh", "x"), (2, "ab", None), (3, None, "ab cd ef")]
    df = spark.createDataFrame(original_rows, "id int, qval string, note string")
    merged_df = merge_supplement(
        *split_supplement(df, ["id"], ["qval"], 4), ["id"], df.schema
    )
    assert get_physical_plan(merged_df).count("Exchange") == 1
    assert to_sorted_tuples(merged_df) == original_rows


def test_lossy_submission_is_not_published(spark, tmp_path, monkeypatch):
    original_split = submission.split_supplement

    def lossy_split(*args):
        parent_df, supplement_df = original_split(*args)
        return parent_df, supplement_df.where("piece = 0")

    monkeypatch.setattr(submission, "split_supplement", lossy_split)
    input_dir = write_inputs(
        tmp_path / "in", sdtm_ae=[{**SUBJECT, "aeseq": 1, "aeterm": "x" * 201}]
    )
    with pytest.raises(submission.LossySubmissionError, match="sdtm_ae"):
        submission.supplemental_qualifiers(spark, input_dir, str(tmp_path))
    assert not (tmp_path / "supplemental_qualifiers").exists()


def test_submission_avoids_extra_scans_for_row_counts_and_checksums(
    spark, tmp_path, monkeypatch
):
    df_class, scanned_files = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "count", lambda df: pytest.fail("scanned only to be counted")
    )
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: scanned_files.extend(df.inputFiles()) or original_collect(df),
    )
    input_dir = write_inputs(
        tmp_path / "in", sdtm_ae=[{**SUBJECT, "aeseq": 1, "aeterm": "x" * 201}]
    )
    submission.supplemental_qualifiers(spark, input_dir, str(tmp_path))
    path_fragments = (
        "/trialframe-scratch-",
        "/parent/sdtm_ae/",
        "/supplemental/sdtm_ae/",
    )
    assert [
        sum(fragment in file for file in scanned_files) for fragment in path_fragments
    ] == [0, 1, 1]


def test_submission_handles_duplicates_missing_keys_and_empty_domains(spark, tmp_path):
    missing_key_rows = records(
        "studyid usubjid",
        (None, "a"),
        ("S", ""),
        ("S", None),
        ("S", None),
        aeseq=1,
        dsseq=1,
    )
    events = records(
        "aeseq aeterm", (1, None), (1, "x"), (1, "x"), (2, ""), (None, "x"), **SUBJECT
    )
    input_dir = write_inputs(
        tmp_path / "in", sdtm_ae=events + missing_key_rows, sdtm_ds=missing_key_rows
    )
    qualifiers_df = submission.supplemental_qualifiers(spark, input_dir, str(tmp_path))
    assert_matches_qc(qualifiers_df, submission.supplemental_qualifiers, input_dir)

    def read_output(table):
        return spark.read.parquet(f"{tmp_path}/supplemental_qualifiers/{table}")

    assert to_sorted_tuples(
        read_output("parent/sdtm_ae").select("aeseq", "aeterm")
    ) == [(1, "x"), (2, None)]
    expected_counts = {
        "quarantine/sdtm_ae": 5,
        "quarantine/sdtm_ds": 4,
        "parent/sdtm_ds": 0,
        "parent/sdtm_vs": 0,
    }
    assert {
        table: read_output(table).count() for table in expected_counts
    } == expected_counts


def test_release_preserves_linkage_and_intervals_and_removes_identifiers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv(SECRET_ENV_VAR, SECRET)
    event = {
        **SUBJECT,
        "aeterm": "fell at home",
        "aestdtc": "2021-03-01T08:15",
        "aeendtc": "2021-03",
    }
    input_dir = write_inputs(
        tmp_path / "in",
        sdtm_dm=records(
            "usubjid age", ("a", 93.0), ("b", float("inf")), ("", 40.0), (None, 40.0)
        ),
        sdtm_ae=[event, event],
        sdtm_ex=[{**SUBJECT, "exstdtc": "2021-02-30", "exendtc": "2021-03-11"}],
    )
    subject_a, subject_b = to_sorted_tuples(
        deidentified_release(
            spark, input_dir, str(tmp_path / "out"), link_dir=str(tmp_path / "safe")
        )
    )
    pseudonym = hmac.digest(SECRET.encode(), b"a", "sha256").hex()[:32]
    shifted_onset = date.fromordinal(date(2021, 3, 1).toordinal() + subject_a[2])
    assert subject_a == ("a", pseudonym, subject_a[2], 4, 90.0, shifted_onset, 10)
    assert subject_b[3:] == (1, None, None, None)

    dm_df, ae_df = (
        spark.read.parquet(f"{tmp_path}/out/deidentified_release/{name}")
        for name in ("sdtm_dm", "sdtm_ae")
    )
    assert not {"usubjid", "record_id", "prevsubj", "aeterm", "loaded_at"} & {
        *dm_df.columns,
        *ae_df.columns,
    }
    assert to_sorted_tuples(dm_df.select("age")) == [(90.0,), (float("inf"),)]
    assert (
        to_sorted_tuples(ae_df.select("pseudonym", "aestdtc", "aeendtc"))
        == [(pseudonym, shifted_onset.isoformat(), None)] * 2
    )
    assert (tmp_path / "safe/deidentified_links").exists() and not (
        tmp_path / "out/deidentified_links"
    ).exists()


def test_date_shifts_are_uniform_and_depend_on_secret_not_exposed_in_plan(spark):
    subjects_df = spark.range(36_500, numPartitions=2).select(
        col("id").cast("string").alias("usubjid")
    )
    shifts_df = subjects_df.select(
        *derive_pseudonym_and_shift(SECRET), *derive_pseudonym_and_shift(SECRET + "!")
    ).toDF("name", "shift", "other", "other_shift")
    assert (
        SECRET not in shifts_df._jdf.queryExecution().toString()
        and "Exchange" not in get_physical_plan(shifts_df)
    )
    shifts_df = shifts_df.toPandas()
    counts = shifts_df["shift"].value_counts()
    assert (
        sorted(counts.index) == list(range(-365, 0))
        and ((counts - 100) ** 2 / 100).sum() < 470
    )
    assert len({*shifts_df["name"], *shifts_df["other"]}) == 73_000
    assert (shifts_df["shift"] == shifts_df["other_shift"]).mean() < 0.01


def test_reconciliation_reports_each_discrepancy(spark, tmp_path):
    nan = float("nan")
    pre_dose_date = date(2020, 12, 31)
    input_dir = write_inputs(
        tmp_path,
        adsl=records(
            "usubjid trt01a age sex",
            ("ok", "A", nan, ""),
            ("off", "A", 40.0, "F"),
            ("lone", "A", 1.0, "F"),
        ),
        sdtm_dm=records(
            "usubjid arm age sex",
            ("ok", "A", nan, None),
            ("ok", "B", 1.0, "M"),
            ("off", "", None, "F"),
        ),
        sdtm_ex=records(
            "usubjid exdose",
            ("ok", 1.0),
            ("off", 1.0),
            ("stray", 0.0),
            ("", 1.0),
            exstdtc="2021-01-01",
        ),
        adae=records(
            "usubjid trt01a trtemfl",
            ("ok", "A", "N"),
            *[("off", None, "Y")] * 2,
            astdt=pre_dose_date,
        ),
    )
    assert to_sorted_tuples(analysis_data_reconciliation(spark, input_dir)) == [
        ("lone", "not_in_dm", 1),
        ("lone", "treated", 1),
        ("off", "age", 1),
        ("off", "arm", 1),
        ("off", "emergent_before_dose", 2),
        ("off", "event_arm", 2),
        ("stray", "not_in_adsl", 1),
    ]
