"""Test jobs on small synthetic inputs against results calculated by hand from each job's intended behaviour."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import records, to_sorted_tuples, write_inputs
from trialframe.plans.curation.checks import records_after_death
from trialframe.plans.exposure.doses import exposure_summary, treatment_period
from trialframe.plans.exposure.events import ae_cumulative_incidence, impute_ae_onsets
from trialframe.plans.safety.comparisons import (
    ae_pooled_risk_ratio,
    ae_random_effects_incidence,
)
from trialframe.plans.safety.occurrences import (
    OCCURRENCE_FLAGS,
    ae_episodes,
    ae_occurrence_flags,
)
from trialframe.plans.safety.summary import teae_summary
from trialframe.plans.subjects.history import last_known_alive_traced
from trialframe.plans.subjects.subject_level import subject_level_rule_impact
from trialframe.plans.tabulation.edits import raw_form_history
from trialframe.plans.tabulation.visits import visit_numbering
from trialframe.plans.vitals.readings import (
    vitals_analysis_visits,
    vitals_change_from_baseline,
    vitals_shift_table,
)


def march_date(day):
    return date(2021, 3, day)


def first_dose_on_march_10(*subjects):
    return records(
        "usubjid",
        *zip(subjects),
        exdose=5.0,
        exstdtc="2021-03-10",
        exendtc="2021-03-30",
    )


def write_trial_inputs(data_dir, *arms):
    """Write input tables from one (study, arm name, size, number of subjects with a rash) tuple per arm."""
    subjects, events = [], []
    for study, arm, n_subjects, n_cases in arms:
        ids = [(f"{study} {arm} {i}",) for i in range(n_subjects)]
        subjects += records("usubjid", *ids, studyid=study, trt01a=arm)
        events += 2 * records(
            "usubjid", *ids[:n_cases], trtemfl="Y", aesoc="Skin", aedecod="Rash"
        )
    return write_inputs(data_dir, adsl=subjects, adae=events)


def test_occurrence_flag_counts_match_teae_summary(spark, input_dir):
    flags_df = ae_occurrence_flags(spark, input_dir)
    summary_df = teae_summary(spark, input_dir).filter(~col("is_total"))
    for level, (flag, group_columns) in enumerate(OCCURRENCE_FLAGS.items()):
        counts_df = (
            flags_df.filter(col(flag) == "Y").groupBy("trt01a", *group_columns).count()
        )
        assert to_sorted_tuples(counts_df) == to_sorted_tuples(
            summary_df.filter(col("level") == level).select(
                "trt01a", *group_columns, "n"
            )
        )


def test_records_after_death_include_subjects_with_later_last_alive_date(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        sdtm_dm=records("usubjid", *zip("ABCD")),
        sdtm_ds=records("usubjid", *zip("ABCD"), dsdecod="DEATH", dsstdtc="2021-03-20"),
        sdtm_ex=first_dose_on_march_10("A"),
        sdtm_vs=records(
            "usubjid vsdtc",
            ("B", "2021-03-21T08"),
            ("C", "2021-03-20T23"),
            vsstresc="1",
            vsstresn=1.0,
        ),
        sdtm_ae=records("usubjid aestdtc aeendtc", ("D", "2021-03-01", "2021-03-22")),
    )
    after_death_df = records_after_death(spark, data_dir).select(
        "usubjid", "variable", "last_date"
    )
    assert to_sorted_tuples(after_death_df) == [
        ("A", "exendtc", march_date(30)),
        ("B", "vsdtc", march_date(21)),
        ("D", "aeendtc", march_date(22)),
    ]
    last_alive_df = last_known_alive_traced(spark, data_dir).filter(
        col("lstavldt") > march_date(20)
    )
    assert to_sorted_tuples(last_alive_df.select("usubjid")) == [("A",), ("B",)]


def test_last_known_alive_selects_source_by_date_then_sequence_number(spark, tmp_path):
    readings = [
        ("A", 2, -5),
        ("A", 1, None),
        ("B", 2, 2**40),
        ("B", 2, 7),
        ("C", 2, 2**40),
        ("C", 2, None),
    ]
    dated_readings = (
        (subject, str(march_date(day)), seq) for subject, day, seq in readings
    )
    vitals = records("usubjid vsdtc vsseq", *dated_readings, vsstresc="1", vsstresn=1.0)
    last_alive_df = last_known_alive_traced(
        spark, write_inputs(tmp_path, sdtm_dm=vitals, sdtm_vs=vitals)
    )
    assert to_sorted_tuples(last_alive_df) == [
        ("A", march_date(2), "VS", -5),
        ("B", march_date(2), "VS", 2**40),
        ("C", march_date(2), "VS", None),
    ]


def test_onset_is_imputed_to_first_dose_only_if_event_may_be_ongoing(spark, tmp_path):
    cases = [
        ("2021-03", None, march_date(10), "D"),
        ("2021-03", "2021-03-09", march_date(1), "D"),
        ("2021-03", "2021-03-10T06", march_date(10), "D"),
        ("2021-03", "2021-03", march_date(10), "D"),
        ("2021", "2021-02", date(2021, 1, 1), "M"),
        ("2021", "2021-02-30", march_date(10), "M"),
        ("2021-04", None, date(2021, 4, 1), "D"),
        ("2021-03-05", None, march_date(5), None),
    ]
    events = records(
        "aeseq aestdtc aeendtc",
        *((seq, *case[:2]) for seq, case in enumerate(cases)),
        usubjid="A",
    )
    imputed_df = impute_ae_onsets(
        spark,
        write_inputs(tmp_path, sdtm_ae=events, sdtm_ex=first_dose_on_march_10("A")),
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(imputed_df.select("aeseq", "astdt", "astdtf"))
    ] == [case[2:] for case in cases]


def test_episodes_count_only_the_latest_version_of_each_record(spark, tmp_path):
    first_load = datetime(2021, 4, 1)
    second_load = datetime(2021, 5, 1)
    events = records(
        "aeseq aestdtc aeendtc aesev loaded_at",
        (1, "2021-03-01", "2021-03-20", "SEVERE", first_load),
        (1, "2021-03-01", "2021-03-04", "MILD", second_load),
        (2, "2021-03-05", "2021-03-06", "MODERATE", first_load),
        (2, "2021-03-05", "2021-03-06", "MODERATE", first_load),
        (None, "2021-03-08", None, "MILD", first_load),
        (None, "2021-03-08", None, "MILD", second_load),
        (None, "2021-03-09", "2021-03-02", "MILD", second_load),
        usubjid="A",
        aedecod="Rash",
    )
    episodes_df = ae_episodes(spark, write_inputs(tmp_path, sdtm_ae=events))
    assert to_sorted_tuples(
        episodes_df.select(
            "episode", "start_date", "end_date", "n_records", "worst_severity"
        )
    ) == [
        (1, march_date(1), march_date(6), 2, "MODERATE"),
        (2, march_date(8), march_date(9), 2, "MILD"),
    ]


def test_cumulative_incidence_censors_at_the_last_dose(spark, tmp_path):
    onsets = [
        ("A", march_date(11)),
        ("A", march_date(15)),
        ("B", march_date(14)),
        ("C", march_date(9)),
    ]
    data_dir = write_inputs(
        tmp_path,
        adsl=records("usubjid", *zip("ABCD"), trt01a="Drug"),
        sdtm_ex=first_dose_on_march_10(*"ABCD"),
        adae=records("usubjid astdt", *onsets, trtemfl="Y"),
    )
    incidence_df = ae_cumulative_incidence(spark, data_dir).select(
        "study_day", "n_at_risk", "n_censored", "incidence", "se"
    )
    expected = [
        (2, 4, 0, 0.25, 0.75 * math.sqrt(1 / 12)),
        (5, 3, 0, 0.5, 0.25),
        (21, 2, 2, 0.5, 0.25),
    ]
    assert to_sorted_tuples(incidence_df) == list(map(pytest.approx, expected))


@pytest.fixture
def pulse_dir(tmp_path):
    readings = [
        ("A", 1, 50),
        ("A", 10, 80),
        ("A", 23, 110),
        ("A", 25, 55),
        ("A", 31, 70),
        ("B", 11, 120),
    ]
    return write_inputs(
        tmp_path,
        adsl=records("usubjid", *zip("AB"), trt01a="Drug"),
        sdtm_ex=first_dose_on_march_10(*"AB"),
        sdtm_vs=records(
            "usubjid vsdtc vsstresn",
            *(
                (subject, str(march_date(day)), float(value))
                for subject, day, value in readings
            ),
            vstestcd="PULSE",
        ),
    )


def test_baseline_is_last_value_on_or_before_first_dose_date(spark, pulse_dir):
    changes_df = vitals_change_from_baseline(spark, pulse_dir).select(
        "usubjid", F.day("adt"), "base", "chg", "pchg"
    )
    assert to_sorted_tuples(changes_df) == [
        ("A", 1, 80, None, None),
        ("A", 10, 80, None, None),
        ("A", 23, 80, 30, 37.5),
        ("A", 25, 80, -25, -31.25),
        ("A", 31, 80, -10, -12.5),
        ("B", 11, None, None, None),
    ]
    assert to_sorted_tuples(vitals_shift_table(spark, pulse_dir)) == [
        ("Drug", "PULSE", "NORMAL", "LOW AND HIGH", 1, 1, 1.0)
    ]


def test_analysis_visit_selects_nearest_reading_and_breaks_ties_by_latest(
    spark, pulse_dir
):
    visits_df = vitals_analysis_visits(spark, pulse_dir, weeks=[2, 4])
    assert to_sorted_tuples(
        visits_df.select(
            "usubjid", "week_number", "aval", "days_from_target", "n_readings"
        )
    ) == [
        ("A", 2, 55, 1, 3),
        ("B", 2, 120, -13, 1),
    ]


def test_rule_impact_lists_values_changed_by_lenient_rules(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        sdtm_dm=records(
            "usubjid arm",
            ("A", "Drug"),
            ("B", "Screen Failure"),
            ("C", "SCREEN FAILURE"),
        ),
        sdtm_ex=[
            *first_dose_on_march_10("A"),
            {"usubjid": "A", "exdose": 5.0, "exstdtc": "2021-03-31"},
        ],
    )
    assert to_sorted_tuples(
        subject_level_rule_impact(spark, data_dir).drop("studyid")
    ) == [
        ("A", "lstavldt", None, "2021-03-30"),
        ("A", "trtedtm", None, "2021-03-30T23:59:59"),
        ("B", "ittfl", "Y", "N"),
    ]


def test_pooled_risk_ratio_uses_only_studies_with_both_arms_and_a_case(spark, tmp_path):
    arms = [
        ("1", "Drug", 4, 2),
        ("1", "Placebo", 4, 1),
        ("2", "Drug", 6, 3),
        ("2", "Placebo", 2, 0),
    ]
    data_dir = write_trial_inputs(
        tmp_path,
        *arms,
        ("3", "Drug", 5, 5),
        ("4", "Drug", 3, 0),
        ("4", "Placebo", 3, 0),
    )
    # The Mantel-Haenszel sums are R = 1 + 3/4 and S = 1/2; the variance numerator is 32/64 + 36/64.
    margin = math.exp(1.96 * math.sqrt(68 / 64 / (1.75 * 0.5)))
    expected = (
        "Drug",
        "Rash",
        2,
        5,
        1,
        *map(pytest.approx, (3.5, 3.5 / margin, 3.5 * margin)),
    )
    assert to_sorted_tuples(ae_pooled_risk_ratio(spark, data_dir)) == [expected]


def test_random_effects_incidence_pools_two_heterogeneous_studies(spark, tmp_path):
    pooled_df = ae_random_effects_incidence(
        spark, write_trial_inputs(tmp_path, ("1", "Drug", 4, 4), ("2", "Drug", 4, 0))
    )
    # The log odds are ln 9 and -ln 9, each with variance 2 + 2/9, so their weights are 1 / (2 ln(9)^2).
    tau2 = 2 * math.log(9) ** 2 - 20 / 9
    upper = 1 / (1 + 9**-1.96)
    assert to_sorted_tuples(pooled_df) == [
        ("Drug", "Skin", 2, *map(pytest.approx, (tau2, 0.5, 1 - upper, upper)))
    ]


def test_exposure_and_treatment_period_with_overlapping_open_ended_and_revised_doses(
    spark, tmp_path
):
    doses = records(
        "exseq exdose exstdtc exendtc",
        (1, 10.0, "2021-03-01T08", "2021-03-04"),
        (2, 99.0, "2021-03-03", "2021-03-04"),
        (3, 1.0, "2021-03-09", None),
        (4, 0.0, "2021-02-01", "2021-03-20"),
        usubjid="A",
    )
    revised_dose = doses[1] | {
        "exdose": 5.0,
        "exendtc": "2021-03-05T10:30",
        "loaded_at": datetime(2022, 2, 1),
    }
    data_dir = write_inputs(tmp_path, sdtm_ex=[*doses, doses[0], revised_dose])
    assert to_sorted_tuples(exposure_summary(spark, data_dir)) == [
        ("A", 3, 1, march_date(1), march_date(9), 6, 56, pytest.approx(56 / 6))
    ]
    assert to_sorted_tuples(treatment_period(spark, data_dir)) == [
        ("A", "2021-03-01T08:00:00", "M", "2021-03-05T10:30:59", "S", True, 5)
    ]


def test_visit_numbering_applies_all_three_schemes(spark, tmp_path):
    visits = {
        "Screening 1": (0, 0, None),
        " baseline": (1, 1, None),
        "Week 12": (3, 3, 4),
        "Follow-up": (6, 4, None),
        "WEEK2": (2, 2, 2),
        "Unscheduled 4.1": (99, 99, None),
        "Exit": (9, 5, None),
        None: (None, None, None),
        "Later": (None, None, None),
    }
    forms = [
        *records("instance", *zip(visits), patnum="A"),
        {"patnum": "B", "instance": "Week 4"},
    ]
    numbered_df = visit_numbering(spark, write_inputs(tmp_path, ds_raw=forms))
    assert [row[1:] for row in to_sorted_tuples(numbered_df)] == [
        *visits.values(),
        (2, 2, 3),
    ]


def test_form_history_orders_edits_by_timestamp(spark, tmp_path):
    loaded_at = datetime(2022, 1, 1)
    first_edit_at = datetime(2022, 2, 1)
    second_edit_at = datetime(2022, 3, 1)
    edits = records(
        "edit_id record_id edit_type edited_at study patnum",
        (7, 1, "delete", second_edit_at, None, None),
        (8, 1, "update", first_edit_at, "S", "B"),
        (8, 1, "update", first_edit_at, "S", "B"),
        (9, 1, "update", first_edit_at, "S", "B"),
        (5, 2, "insert", first_edit_at, "S", "C"),
    )
    data_dir = write_inputs(
        tmp_path, ds_raw=[{"study": "S", "patnum": "A"}], ds_edits=edits
    )
    assert to_sorted_tuples(raw_form_history(spark, data_dir)) == [
        (1, 1, None, "original", loaded_at, first_edit_at, False, None),
        (1, 2, 8, "update", first_edit_at, first_edit_at, False, "patnum"),
        (1, 3, 9, "update", first_edit_at, second_edit_at, False, ""),
        (1, 4, 7, "delete", second_edit_at, None, False, "study,patnum"),
        (2, 1, 5, "insert", first_edit_at, None, True, None),
    ]
