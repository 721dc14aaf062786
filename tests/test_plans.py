"""Physical plan tests for the core jobs: predicate pushdown, column pruning and shuffle counts."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import get_physical_plan, records, settings, write_inputs
from trialframe.operators.joins import lookup
from trialframe.plans.exposure.doses import exposure_datetimes, exposure_summary
from trialframe.plans.safety.charts import forest_points, severity_bars
from trialframe.plans.safety.wordings import approx_frequent_reported_terms
from trialframe.plans.subjects.history import subject_timeline
from trialframe.plans.subjects.subject_level import Domains, build_subject_level
from trialframe.plans.tabulation.coding import codelist_mapping
from trialframe.plans.tabulation.disposition import build_disposition
from trialframe.plans.tabulation.forms import raw_dates_to_iso
from trialframe.plans.vitals.by_visit import approx_vitals_quantiles
from trialframe.plans.vitals.readings import vitals_change_from_baseline
from trialframe.sources.tables import read_table, read_tables
from trialframe.streaming.safety import DOSE_SALT_BUCKETS, stream_serious_ae_after_dose
from trialframe.streaming.sinks import STATE_SETTINGS

HDFS_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_row_level_transforms_do_not_shuffle(spark, sample_dir):
    assert [
        count_shuffles(job(spark, sample_dir))
        for job in (raw_dates_to_iso, exposure_datetimes)
    ] == [0, 0]
    probe_side_plan = get_physical_plan(codelist_mapping(spark, sample_dir)).partition(
        "BroadcastExchange"
    )[0]
    assert "ds_raw" in probe_side_plan and "Exchange" not in probe_side_plan


def test_per_subject_transforms_share_one_shuffle(spark, sample_dir):
    disposition_df = build_disposition(
        *read_tables(spark, sample_dir, "ds_raw", "study_ct")
    )
    assert (
        get_physical_plan(disposition_df)
        .partition("BroadcastExchange")[0]
        .count("Exchange")
        == 1
    )
    assert [
        count_shuffles(job(spark, sample_dir))
        for job in (subject_timeline, exposure_summary)
    ] == [1, 1]


def test_subject_level_scans_each_domain_once_without_joins(spark, sample_dir):
    plan = get_physical_plan(build_subject_level(Domains.read(spark, sample_dir)))
    assert plan.count("FileScan") == 5
    assert not re.search("Join|Window|aeterm|loaded_at", plan)


def test_severity_bars_pushes_down_filter_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(severity_bars(read_table(spark, sample_dir, "adae")))
    assert "EqualTo(trtemfl,Y)" in plan
    assert (
        "ReadSchema: struct<trt01a:string,trtemfl:string,aedecod:string,aesev:string>"
        in plan
    )


def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(spark, sample_dir):
    for job in (approx_vitals_quantiles, approx_frequent_reported_terms):
        result_df = job(spark, sample_dir)
        assert (
            "Coalesce" not in get_physical_plan(result_df)
            and count_shuffles(result_df) == 2
        )


def test_change_from_baseline_scans_and_shuffles_readings_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        downstream_plan, *scans = get_physical_plan(
            vitals_change_from_baseline(spark, sample_dir)
        ).split("FileScan")
    assert downstream_plan.count("Exchange") == 1 and [
        "vsstresn" in scan for scan in scans
    ] == [True, False]


def test_forest_points_aggregates_events_once(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "trialframe.plans.safety.charts.checkpoint",
        lambda df: checkpointed.append(df) or df.limit(0),
    )
    checkpointed = []
    points_df = forest_points(read_table(spark, sample_dir, "adae"))
    assert [
        get_physical_plan(df).count("FileScan") for df in (*checkpointed, points_df)
    ] == [1, 0]


def test_alert_join_salts_same_day_doses_and_uses_rocksdb_state(spark, tmp_path):
    doses = records(
        "exseq", *zip(range(200)), usubjid="1", exdose=1.0, exstdtc="2021-03-01"
    )
    event = {"usubjid": "1", "aeser": "Y", "aestdtc": "2021-03-02"}
    input_dir = write_inputs(tmp_path / "in", sdtm_ex=doses, sdtm_ae=[event])
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            stream_serious_ae_after_dose(spark, input_dir, str(tmp_path)).count() == 200
        )
    checkpoint_dir = tmp_path / "stream_serious_ae_after_dose/checkpoint"
    alerts_per_task = [
        pq.read_table(file).num_rows
        for file in checkpoint_dir.parent.glob("table/*.parquet")
    ]
    assert max(alerts_per_task) < 200 * (1 - 1 / DOSE_SALT_BUCKETS)
    assert list(checkpoint_dir.rglob("*.changelog")) and not list(
        checkpoint_dir.rglob("*.delta")
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@pytest.mark.parametrize(
    ("chosen", "most_stores"), [({}, 1), (HDFS_STATE_STORE_CONF, 4)]
)
def test_alert_join_uses_one_state_store_per_partition_when_supported(
    spark, tmp_path, chosen, most_stores
):
    dose = {"usubjid": "1", "exdose": 1.0, "exstdtc": "2021-03-01"}
    event = {"usubjid": "1", "aeser": "Y", "aestdtc": "2021-03-02"}
    input_dir = write_inputs(tmp_path / "in", sdtm_ex=[dose], sdtm_ae=[event])
    with settings(spark, {"spark.sql.shuffle.partitions": "1", **chosen}):
        assert (
            stream_serious_ae_after_dose(spark, input_dir, str(tmp_path)).count() == 1
        )
    partition_dirs = tmp_path.glob("stream_serious_ae_after_dose/checkpoint/state/*/0")
    state_stores = [
        {file.parent for file in partition_dir.rglob("1.*")}
        for partition_dir in partition_dirs
    ]
    assert max(map(len, state_stores)) == most_stores


def test_lookup_broadcasts_only_under_the_size_threshold(spark, sample_dir):
    vitals_df, subjects_df = read_tables(spark, sample_dir, "sdtm_vs", "adsl")
    assert "Broadcast" in get_physical_plan(lookup(vitals_df, subjects_df, ["usubjid"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(
            lookup(vitals_df, subjects_df, ["usubjid"])
        )
