"""Tests of the core derivations on a few synthetic subjects, with hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import records, to_sorted_tuples, write_inputs
from trialframe.plans.safety.charts import ae_severity_distribution, top_ae_forest_data
from trialframe.plans.safety.summary import teae_summary_report
from trialframe.plans.subjects.subject_level import subject_level_dataset
from trialframe.plans.tabulation.disposition import disposition_domain

FORMS = records(
    "patnum instance it_dsterm it_dsdecod othersp dstmcol it_dsstdat",
    ("1", "Screening 1", None, None, "Consent", None, "01-01-2014"),
    ("1", "Baseline", "Randomized", "Randomized", None, "09:05", "01-02-2014"),
    ("1", "Week 26", "Finished", "Completed", None, None, "07-02-2014"),
    ("1", "Week 26", None, None, "Final Lab", "11:45", "07-02-2014"),
    ("1", "Retrieval", "NA", "", "Final Call", None, "08-01-2014"),
    ("1", "week4", "Rash", " adverse  event ", None, None, "01-30-2014"),
    ("2", "Screening 1", "Failed", "Not Eligible", None, None, "03-01-2014"),
    ("3", "Unscheduled 1.1", "Died", "Dead", "", None, None),
    ("3", "Baseline", "Randomized", "Randomized", None, None, "02-28-2012"),
    ("3", None, "Moved", "Moved Away", None, None, "03-01-2012"),
    ("3", "Retrieval", "Done", "finished", None, None, "03-02-2012"),
    study="S1",
    dsdtcol="9-1-2014",
)
TERMS = records(
    "term_code term_value collected_value term_synonyms",
    ("T1", "ADVERSE EVENT", "Adverse Event", "ADVERSE EVENT"),
    ("T2", "COMPLETED", "Complete", "Done; Finished"),
    ("T3", "DEATH", "Dead", None),
    ("T4", "SCREEN FAILURE", "Not Eligible", None),
    codelist_code="C66727",
)
DEMOGRAPHICS = records(
    "usubjid age arm",
    ("A", 17, "Placebo"),
    ("B", 18, "Drug"),
    ("C", 50, "Screen Failure"),
    ("D", 51, "SCREEN FAILURE"),
    ("E", None, ""),
    ("F", 50.5, "Drug"),
    ("F", 20, None),
)
EXPOSURE = records(
    "usubjid exseq extrt exdose exstdtc exendtc",
    ("A", 1, "PLACEBO", 0, "2014-01-02", "2014-01-16"),
    ("A", 2, "PLACEBO", 0, "2014-01-17", "2014-07-02"),
    ("B", 1, "DRUG", 54, "2014-02-01T08", "2014-02-10"),
    ("B", 2, "DRUG", 54, "2014-02-11", ""),
    ("C", 1, "DRUG", 0, "2014-03-01", "2014-03-02"),
    ("D", 1, "DRUG", 54, "2014-04", "2014-04-30"),
    ("F", 1, "DRUG", 81, "2014-05-01T08:30", "2014-05-09T10"),
)
VITALS = records(
    "usubjid vsdtc vsstresc vsstresn",
    ("A", "2014-06-18", "120", 120),
    ("A", "2014-06-30", "HIGH", None),
    ("B", "2014-09-01T10:00", "80", 80),
)
EVENTS = records(
    "usubjid trt01a trtemfl aesoc aedecod aesev",
    ("1", "Drug", "Y", "SKIN", "RASH", "MILD"),
    ("1", "Drug", "Y", "SKIN", "RASH", "SEVERE"),
    ("2", "Drug", "Y", "SKIN", "RASH", "MILD"),
    ("2", "Drug", "Y", "SKIN", "ITCH", "MODERATE"),
    ("3", "Drug", None, "GUT", "NAUSEA", "MILD"),
    ("4", "Placebo", "Y", "GUT", "NAUSEA", None),
    ("5", "Placebo", "Y", "SKIN", "RASH", "UNKNOWN"),
    ("6", None, "Y", "SKIN", "RASH", "MILD"),
)
SUBJECT_LEVEL = [
    (
        None,
        "A",
        "<18",
        1,
        "2014-01-02T00:00:00",
        "H",
        "Y",
        "2014-07-02T23:59:59",
        date(2014, 6, 18),
    ),
    (None, "B", "18-50", 2, "2014-02-01T08:00:00", "M", "Y", None, date(2014, 3, 5)),
    (None, "C", "18-50", 2, None, None, "Y", None, date(2014, 3, 3)),
    (None, "D", ">50", 3, None, None, "N", None, None),
    (None, "E", None, None, None, None, "N", None, None),
    (
        None,
        "F",
        ">50",
        3,
        "2014-05-01T08:30:00",
        None,
        "Y",
        "2014-05-09T10:59:59",
        None,
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("examples"),
        ds_raw=FORMS,
        study_ct=TERMS,
        sdtm_dm=DEMOGRAPHICS,
        sdtm_ex=EXPOSURE,
        sdtm_vs=VITALS,
        sdtm_ae=records("usubjid aestdtc", ("A", "2014-08"), ("B", "2014-03-05")),
        sdtm_ds=records("usubjid dsstdtc", ("B", "2014-03-01"), ("C", "2014-03-03")),
        adae=EVENTS,
        adsl=records(
            "usubjid trt01a",
            *zip("123457", ["Drug", "Drug", "Drug", "Placebo", "Placebo", "Drug"])
        ),
    )


def changed_values(before_df, after_df, *keys):
    """Return the key values and new value of each cell that differs between two DataFrames with the same keys."""
    row_pairs = zip(
        to_sorted_tuples(before_df.select(*keys, "*")),
        to_sorted_tuples(after_df.select(*keys, "*")),
        strict=True,
    )
    return [
        (*new_row[: len(keys)], new)
        for old_row, new_row in row_pairs
        for old, new in zip(old_row, new_row)
        if old != new
    ]


def test_disposition_domain(spark, folder):
    ds_df = disposition_domain(spark, folder)
    assert to_sorted_tuples(ds_df.drop("studyid", "domain", "visit", "dsdtc")) == [
        ("01-1", 1, "CONSENT", "CONSENT", "OTHER EVENT", 0, "2014-01-01", -1),
        (
            "01-1",
            2,
            "RANDOMIZED",
            "RANDOMIZED",
            "PROTOCOL MILESTONE",
            1,
            "2014-01-02",
            1,
        ),
        ("01-1", 3, "RASH", "ADVERSE EVENT", "DISPOSITION EVENT", 2, "2014-01-30", 29),
        ("01-1", 4, "FINISHED", "COMPLETED", "DISPOSITION EVENT", 3, "2014-07-02", 182),
        ("01-1", 5, "FINAL LAB", "FINAL LAB", "OTHER EVENT", 3, "2014-07-02", 182),
        ("01-1", 6, "FINAL CALL", "FINAL CALL", "OTHER EVENT", 8, "2014-08-01", 212),
        (
            "01-2",
            1,
            "FAILED",
            "NOT ELIGIBLE",
            "DISPOSITION EVENT",
            0,
            "2014-03-01",
            None,
        ),
        (
            "01-3",
            1,
            "RANDOMIZED",
            "RANDOMIZED",
            "PROTOCOL MILESTONE",
            1,
            "2012-02-28",
            1,
        ),
        ("01-3", 2, "MOVED", "MOVED AWAY", "DISPOSITION EVENT", None, "2012-03-01", 3),
        ("01-3", 3, "DONE", "FINISHED", "DISPOSITION EVENT", None, "2012-03-02", 4),
        ("01-3", 4, "DIED", "DEAD", "OTHER EVENT", 99, None, None),
    ]
    assert {row.dsdtc for row in ds_df.collect()} == {
        "2014-09-01",
        "2014-09-01T09:05",
        "2014-09-01T11:45",
    }


@pytest.mark.parametrize(
    ("option", "changes"),
    [
        ("count_other_only", [("01-1", 6, 4)]),
        (
            "match_synonyms",
            [
                ("01-2", 1, "SCREEN FAILURE"),
                ("01-3", 3, "COMPLETED"),
                ("01-3", 4, "DEATH"),
            ],
        ),
    ],
)
def test_disposition_options_change_only_target_column(spark, folder, option, changes):
    default_df = disposition_domain(spark, folder)
    variant_df = disposition_domain(spark, folder, **{option: True})
    assert changed_values(default_df, variant_df, "usubjid", "dsseq") == changes


def test_built_in_terms_replace_study_terminology(spark, folder):
    default_df = disposition_domain(spark, folder)
    variant_df = disposition_domain(
        spark, folder, built_in_terms=True, match_synonyms=True
    )
    assert changed_values(default_df, variant_df, "usubjid", "dsseq") == [
        ("01-3", 4, "DEATH")
    ]


def test_subject_level_dataset(spark, folder):
    assert to_sorted_tuples(subject_level_dataset(spark, folder)) == SUBJECT_LEVEL


@pytest.mark.parametrize(
    ("option", "changes"),
    [
        ("ignore_case", [("C", "N")]),
        ("require_end", [("B", "2014-02-10T23:59:59")]),
        (
            "allow_time",
            [("A", date(2014, 7, 2)), ("B", date(2014, 9, 1)), ("F", date(2014, 5, 9))],
        ),
    ],
)
def test_subject_level_options_change_only_target_column(
    spark, folder, option, changes
):
    default_df = subject_level_dataset(spark, folder)
    variant_df = subject_level_dataset(spark, folder, **{option: True})
    assert changed_values(default_df, variant_df, "usubjid") == changes


def test_severity_bars_stack_most_severe_first(spark, folder):
    assert to_sorted_tuples(ae_severity_distribution(spark, folder)) == [
        ("Drug", "MILD", 2, 0.5, 1, 2, 4, "#F8766D"),
        ("Drug", "MODERATE", 1, 0.25, 2, 1, 2, "#00BA38"),
        ("Drug", "SEVERE", 1, 0.25, 3, 0, 1, "#619CFF"),
        ("Placebo", None, 1, 1.0, None, 0, 1, None),
    ]
    zero_filled_df = ae_severity_distribution(spark, folder, fill_zero=True).filter(
        "count = 0"
    )
    assert to_sorted_tuples(
        zero_filled_df.select("trt01a", "level", "ymin", "ymax")
    ) == [("Placebo", level, 1, 1) for level in (1, 2, 3)]


def test_forest_breaks_ties_by_name_and_counts_subjects_without_teaes(spark, folder):
    forest_df = top_ae_forest_data(spark, folder, top=2)
    assert to_sorted_tuples(
        forest_df.selectExpr(
            "trt01a", "aedecod", "n", "total_n", "position", "label", "overall_n"
        )
    ) == [
        ("Drug", "ITCH", 1, 3, 1, "33%", 6),
        ("Drug", "RASH", 2, 3, 2, "67%", 6),
        ("Placebo", "RASH", 1, 2, 2, "50%", 6),
    ]
    ci_exprs = ["round(lower, 6)", "round(upper, 6)"]
    assert to_sorted_tuples(forest_df.selectExpr(*ci_exprs)) == [
        (0, 0.866778),
        (0, 1),
        (0.133222, 1),
    ]
    exact_ci_df = top_ae_forest_data(
        spark, folder, top=2, method="exact", fill_zero=True
    ).selectExpr(*ci_exprs)
    assert to_sorted_tuples(exact_ci_df) == [
        (0, 0.841886),
        (0.008404, 0.905701),
        (0.012579, 0.987421),
        (0.094299, 0.991596),
    ]


def test_report_counts_distinct_subjects_per_row(spark, folder):
    report_df = teae_summary_report(spark, folder, arms=["Drug", "Not Used"])
    assert to_sorted_tuples(
        report_df.select("position", "label", "drug", "not_used", "total")
    ) == [
        (
            1,
            "Any treatment-emergent adverse event",
            "2 (50.0%)",
            "0 (0.0%)",
            "4 (66.7%)",
        ),
        (2, "SKIN", "2 (50.0%)", "0 (0.0%)", "3 (50.0%)"),
        (3, "  RASH", "2 (50.0%)", "0 (0.0%)", "3 (50.0%)"),
        (4, "  ITCH", "1 (25.0%)", "0 (0.0%)", "1 (16.7%)"),
        (5, "GUT", "0 (0.0%)", "0 (0.0%)", "1 (16.7%)"),
        (6, "  NAUSEA", "0 (0.0%)", "0 (0.0%)", "1 (16.7%)"),
    ]
