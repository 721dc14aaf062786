"""Tests that task counts scale with row counts, regardless of compression ratio or configured shuffle partitions."""

import re
import shutil
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import (
    append_input_file,
    assert_matches_qc,
    get_physical_plan,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
)
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.skew import MAX_GROUP_ROWS_SETTING
from trialframe.operators.supplements import fingerprint
from trialframe.plans.curation import submission
from trialframe.plans.curation.loading import vitals_latest_version
from trialframe.plans.curation.submission import supplemental_qualifiers
from trialframe.plans.subjects.history import subject_timeline
from trialframe.plans.vitals import by_visit
from trialframe.plans.vitals.readings import (
    vitals_analysis_visits,
    vitals_before_ae,
    vitals_change_from_baseline,
    vitals_shift_table,
)
from trialframe.runtime import MAX_TASK_ROWS_SETTING, checkpoint

TASK_ROWS = 150
N_ORDINARY, N_MONITORED = 900, 750
SMALL_TASK_CONF = {
    MAX_TASK_ROWS_SETTING: str(TASK_ROWS),
    MAX_GROUP_ROWS_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    """Write a skewed synthetic study: many subjects with six readings each and one continuously monitored subject."""
    reading_counts = {
        **{f"s{index}": 6 for index in range(N_ORDINARY // 6)},
        "monitored": N_MONITORED,
    }
    readings = [
        (
            subject,
            seq,
            f"WEEK {seq % 6}" if seq else "BASELINE",
            50.0 + (index + 7 * seq) % 60,
            str(reading_date),
        )
        for index, (subject, n_readings) in enumerate(reading_counts.items())
        for seq in range(n_readings)
        for reading_date in [date(2021, 1, 1) + timedelta(7 * seq % 400)]
    ]
    return write_inputs(
        tmp_path_factory.mktemp("study"),
        sdtm_vs=records(
            "usubjid vsseq visit vsstresn vsdtc",
            *readings,
            studyid="S",
            vstestcd="PULSE",
        ),
        sdtm_ex=records(
            "usubjid",
            *zip(reading_counts),
            studyid="S",
            exseq=1,
            exdose=1.0,
            exstdtc="2021-01-02",
        ),
        adsl=records("usubjid", *zip(reading_counts), trt01a="Drug"),
    )


def assert_small_tasks(result_df, job, input_dir):
    arrow_table = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(arrow_table["task"].to_pylist()).values()) < 2 * TASK_ROWS
    assert_matches_qc(arrow_table.drop_columns("task"), job, input_dir)


def test_timeline_scales_tasks_with_row_count(spark, study_dir):
    assert_small_tasks(subject_timeline(spark, study_dir), subject_timeline, study_dir)


def test_submission_clusters_by_subject_and_cleans_up_scratch_data(
    spark, study_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: pytest.fail("stored without compression"),
    )
    monkeypatch.setattr(
        "trialframe.runtime.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    assert_matches_qc(
        supplemental_qualifiers(spark, study_dir, str(tmp_path)),
        supplemental_qualifiers,
        study_dir,
    )
    assert list((tmp_path / "shared").iterdir()) == []
    subject_ids = pq.read_table(tmp_path / "supplemental_qualifiers/parent/sdtm_vs")[
        "usubjid"
    ].to_pylist()
    assert (
        sum(subject != "monitored" for subject, _ in groupby(subject_ids))
        == N_ORDINARY // 6
    )


def test_visit_summary_looks_up_arms_in_small_tasks(spark, study_dir, monkeypatch):
    checkpointed = []
    monkeypatch.setattr(
        by_visit,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    assert_matches_qc(
        by_visit.vitals_visit_summary(spark, study_dir),
        by_visit.vitals_visit_summary,
        study_dir,
    )
    assert (
        max(Counter(checkpointed[0].select(spark_partition_id()).collect()).values())
        < 2 * TASK_ROWS
    )


def get_fixed_shuffles(df):
    """Return the first partition key and the partition count of each shuffle that AQE cannot coalesce."""
    matches = re.findall(
        r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    return {(key, int(n_partitions)) for key, n_partitions in matches}


def test_supplement_merge_scales_tasks_with_row_count(
    spark, study_dir, tmp_path, monkeypatch
):
    merged_dfs = []
    monkeypatch.setattr(
        submission, "fingerprint", lambda df: merged_dfs.append(df) or fingerprint(df)
    )
    supplemental_qualifiers(spark, study_dir, str(tmp_path))
    (vitals_df,) = (df for df in merged_dfs if "vsseq" in df.columns)
    # Each reading produces one parent row and one supplemental row for its load timestamp.
    assert get_fixed_shuffles(vitals_df) == {
        ("_block", 2 * (N_ORDINARY + N_MONITORED) // TASK_ROWS)
    }


def test_large_lookup_shuffles_each_side_once_and_matches_null_keys(spark):
    df = spark.range(4 * TASK_ROWS, numPartitions=2).selectExpr(
        "id", "nullif(id % 100, 0) AS key"
    )
    lookup_df = spark.range(50, numPartitions=2).selectExpr(
        "nullif(id, 0) AS key", "id AS detail"
    )
    joined_df = lookup(df, lookup_df, ["key"])
    assert (
        get_fixed_shuffles(joined_df) == {("_key", 4)}
        and get_physical_plan(joined_df).count("Exchange") == 2
    )
    assert to_sorted_tuples(joined_df) == [
        (n, n % 100 or None, n % 100 if n % 100 < 50 else None)
        for n in range(4 * TASK_ROWS)
    ]


def test_shift_table_scales_tasks_with_row_count(spark, study_dir):
    shifts_df = vitals_shift_table(spark, study_dir)
    assert get_fixed_shuffles(shifts_df) == {("usubjid", 6), ("_key", 6)}
    assert_matches_qc(shifts_df, vitals_shift_table, study_dir)


def test_change_from_baseline_scales_tasks_with_row_count(spark, study_dir):
    changes_df = vitals_change_from_baseline(spark, study_dir)
    assert get_fixed_shuffles(changes_df) == {("usubjid", 6), ("_key", 6)}
    assert_matches_qc(changes_df, vitals_change_from_baseline, study_dir)


def test_change_from_baseline_splits_skewed_subject_stored_in_one_file(
    spark, study_dir
):
    assert_small_tasks(
        vitals_change_from_baseline(spark, study_dir),
        vitals_change_from_baseline,
        study_dir,
    )


def test_totals_split_skewed_group_regardless_of_column_types_and_names(spark):
    payload_exprs = [
        "map('a', id) AS notes",
        "parse_json('1') AS extra",
        "id AS `odd.``name`",
    ]
    df = spark.range(N_MONITORED, numPartitions=1).selectExpr(
        "id div 1000 AS key", *payload_exprs
    )
    totals_df = GroupedRows.of(df, ["key"]).totals(n=count("*")).rows()
    rows_per_task = Counter(totals_df.select("n", spark_partition_id()).collect())
    assert (
        {task.n for task in rows_per_task} == {rows_per_task.total()} == {N_MONITORED}
    )
    assert max(rows_per_task.values()) < TASK_ROWS


def test_analysis_visits_scale_tasks_with_row_count(spark, study_dir):
    visits_df = vitals_analysis_visits(spark, study_dir)
    assert get_fixed_shuffles(visits_df) == {
        ("usubjid", 6),
        ("_key", (N_ORDINARY + N_MONITORED) // TASK_ROWS),
    }
    assert_matches_qc(visits_df, vitals_analysis_visits, study_dir)


def test_vitals_before_ae_shuffles_readings_once_unless_skewed(
    spark, study_dir, tmp_path
):
    input_dir = str(shutil.copytree(study_dir, tmp_path / "in"))
    append_input_file(
        input_dir,
        "sdtm_ae",
        records("usubjid", *zip(["s0", "monitored", "unknown"]), aestdtc="2021-01-20"),
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: str(N_MONITORED)}):
        plan = get_physical_plan(vitals_before_ae(spark, input_dir))
    assert len(re.findall("FileScan.*vsstresn", plan)) == 1 and not re.search(
        "Exchange.*vstestcd", plan
    )

    result_df = vitals_before_ae(spark, input_dir)
    assert len(re.findall("Exchange.*vstestcd", get_physical_plan(result_df))) == 1
    assert (
        dict(get_fixed_shuffles(result_df))["usubjid"]
        >= (N_ORDINARY + N_MONITORED) / TASK_ROWS
    )
    assert_matches_qc(result_df, vitals_before_ae, input_dir)


def test_vitals_latest_version_deduplicates_in_small_tasks(spark, study_dir, tmp_path):
    assert_matches_qc(
        vitals_latest_version(spark, study_dir, str(tmp_path)),
        vitals_latest_version,
        study_dir,
    )
    files = (tmp_path / "vitals_latest_version/cleaned").glob("*.parquet")
    assert (
        max(
            pq.read_table(file, filters=[("usubjid", "!=", "monitored")]).num_rows
            for file in files
        )
        < 2 * TASK_ROWS
    )
