"""Incremental and streaming jobs must produce the same table regardless of input batching, order or interruptions."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.awkward import make_edge_case_tables
from tests.support import (
    append_input_file,
    assert_matches_qc,
    assert_same_table,
    query,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
)
from trialframe.jobs import all_jobs, qc_sql
from trialframe.plans.subjects.refresh import subject_level_incremental_refresh
from trialframe.plans.tabulation.edits import (
    disposition_incremental_refresh,
    raw_edits_upsert,
)
from trialframe.sources.deliveries import read_new_delivery
from trialframe.sources.keyed_table import KeyedTable
from trialframe.sources.schemas import DOMAIN_TABLES
from trialframe.sources.tables import FILES_PER_BATCH_SETTING
from trialframe.streaming.safety import DOSE_SALT_BUCKETS, stream_serious_ae_after_dose

TABLES = make_edge_case_tables(seed=4)
STATIC_TABLES = {name: TABLES[name] for name in ("study_ct", "adsl")}
STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
SMALL_BATCH_CONF = {FILES_PER_BATCH_SETTING: "1", "spark.sql.shuffle.partitions": "2"}


def list_commits(output_dir, job):
    return sorted((output_dir / job.__name__).glob("0*"))


@pytest.mark.parametrize("job", [raw_edits_upsert, disposition_incremental_refresh])
def test_incremental_edits_match_full_rebuild(spark, tmp_path, job):
    input_path = write_inputs(tmp_path / "in", ds_raw=TABLES["ds_raw"], **STATIC_TABLES)
    output_dir = str(tmp_path / "out")
    for batch_index in range(3):
        append_input_file(input_path, "ds_edits", TABLES["ds_edits"][batch_index::3])
        result = job(spark, input_path, output_dir).toArrow()
    columns = [name for name in result.column_names if name != "refreshed"]
    assert_same_table(
        result.select(columns), query(input_path, qc_sql(job)).select(columns)
    )
    commits_before = list_commits(tmp_path / "out", job)
    assert_same_table(job(spark, input_path, output_dir), result)
    assert list_commits(tmp_path / "out", job) == commits_before


def test_late_arriving_older_edit_does_not_restore_deleted_form(spark, tmp_path):
    columns = "edit_id record_id edit_type edited_at"
    input_path = write_inputs(
        tmp_path / "in",
        ds_raw=[{}],
        ds_edits=records(columns, (1, 1, "delete", datetime(2022, 5, 2))),
    )
    assert raw_edits_upsert(spark, input_path, str(tmp_path)).isEmpty()
    append_input_file(
        input_path, "ds_edits", records(columns, (2, 1, "update", datetime(2022, 5, 1)))
    )
    (tmp_path / "in/ds_edits.parquet/part-0.parquet").unlink()
    assert raw_edits_upsert(spark, input_path, str(tmp_path)).isEmpty()


def test_disposition_refresh_writes_only_affected_subjects(spark, tmp_path):
    forms = records("patnum", *zip("AABCD"))
    edits = records(
        "edit_id record_id edit_type patnum",
        (1, 1, "update", "B"),
        (2, 4, "delete", None),
        edited_at=datetime(2022, 5, 1),
    )
    result_df = disposition_incremental_refresh(
        spark,
        write_inputs(tmp_path / "in", ds_raw=forms, ds_edits=edits),
        str(tmp_path),
    )
    assert to_sorted_tuples(
        result_df.select("record_id", "usubjid", "dsseq", "refreshed")
    ) == [
        (1, "01-B", 1, True),
        (2, "01-A", 1, True),
        (3, "01-B", 2, True),
        (5, "01-D", 1, False),
    ]
    changes_df = spark.read.parquet(
        f"{tmp_path}/disposition_incremental_refresh/*-changes"
    )
    assert to_sorted_tuples(changes_df.select("record_id")) == [(1,), (2,), (3,), (4,)]


def test_subject_edit_fully_reads_only_its_bucket_and_preserves_refreshed_flags(
    spark, tmp_path
):
    def make_edit(record_id, patient):
        row = (record_id, record_id, "update", patient, "Week 2")
        return records(
            "edit_id record_id edit_type patnum instance",
            row,
            edited_at=datetime(2022, 5, 1),
        )

    input_path = write_inputs(
        tmp_path / "in",
        ds_raw=records("patnum", *zip("ABCDEFGHAB")),
        ds_edits=make_edit(1, "A"),
    )
    disposition_incremental_refresh(spark, input_path, str(tmp_path))
    # In all other buckets, give an incompatible type to a column that only a full read needs, so a full read fails.
    files = list(
        list_commits(tmp_path, disposition_incremental_refresh)[0].glob("*/*.parquet")
    )
    for file in files:
        if "01-B" not in (table := pq.ParquetFile(file).read())["usubjid"].to_pylist():
            pq.write_table(
                table.drop_columns("visit").append_column("visit", table["deleted"]),
                file,
            )
            file.with_name(f".{file.name}.crc").unlink()
    append_input_file(input_path, "ds_edits", make_edit(2, "B"))
    result_df = disposition_incremental_refresh(spark, input_path, str(tmp_path))
    assert len(files) > 2
    assert to_sorted_tuples(result_df.filter("refreshed").select("record_id")) == [
        (1,),
        (2,),
        (9,),
        (10,),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_subject_level_refresh_is_independent_of_delivery_batching(
    spark, tmp_path, order
):
    job = subject_level_incremental_refresh
    input_path = write_inputs(tmp_path / "in")
    append_input_file(
        input_path,
        "sdtm_ex",
        [TABLES["sdtm_ex"][0] | {"loaded_at": datetime(2099, 1, 1)}],
    )
    for batch_index in order:
        for table in DOMAIN_TABLES:
            append_input_file(input_path, table, TABLES[table][batch_index::3])
        job(spark, input_path, str(tmp_path))
    commits_before = list_commits(tmp_path, job)
    assert_matches_qc(job(spark, input_path, str(tmp_path)), job, input_path)
    assert list_commits(tmp_path, job) == commits_before


def test_delivery_contains_only_new_and_modified_files(spark, tmp_path):
    def read_new_subject_ids(ledger):
        delivery = read_new_delivery(spark, input_path, ["sdtm_ae", "sdtm_ds"], ledger)
        return [
            to_sorted_tuples(df.select("usubjid")) for df in delivery.tables
        ], delivery.ledger

    input_path = write_inputs(
        tmp_path, sdtm_ae=[{"usubjid": "first"}], sdtm_ds=[{"usubjid": "only"}]
    )
    _, ledger = read_new_subject_ids(())
    append_input_file(input_path, "sdtm_ae", [{"usubjid": "second"}])
    rows, ledger = read_new_subject_ids(ledger)
    assert rows == [[("second",)], []]
    assert read_new_delivery(spark, input_path, ["sdtm_ae", "sdtm_ds"], ledger) is None
    (tmp_path / "sdtm_ds.parquet/part-0.parquet").touch()
    assert read_new_subject_ids(ledger)[0] == [[], [("only",)]]


@pytest.mark.parametrize(
    "job",
    [
        raw_edits_upsert,
        disposition_incremental_refresh,
        subject_level_incremental_refresh,
    ],
)
def test_refresh_recovers_from_failure_after_initial_build(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df, **progress):
        original_upsert(table, df, **progress)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_qc(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streams_write_exactly_once_across_batches_and_restarts(spark, tmp_path, name):
    job = STREAMING_JOBS[name]
    input_path = write_inputs(tmp_path / "in", **STATIC_TABLES)
    output_dir = tmp_path / "out"

    def append_batch(batch_index):
        for table in TABLES.keys() - STATIC_TABLES.keys():
            append_input_file(input_path, table, TABLES[table][batch_index::3])

    with settings(spark, SMALL_BATCH_CONF):
        append_batch(0)
        append_batch(1)
        job(spark, input_path, str(output_dir))
        # Simulate a crash after the last batch was written but before it was committed to the checkpoint.
        for commit_file in (output_dir / name / "checkpoint/commits").glob("*2*"):
            commit_file.unlink()
        append_batch(2)
        assert_matches_qc(job(spark, input_path, str(output_dir)), job, input_path)
        assert_matches_qc(job(spark, input_path, str(output_dir)), job, input_path)


@pytest.mark.parametrize("within_days", [7, 0, -2])
def test_alert_window_is_independent_of_calendar_date(spark, tmp_path, within_days):
    # Span 1970-01-01, where epoch day numbers change sign.
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(24)]
    rows = [
        (subject, date_str)
        for subject in ("a", "a", "", None)
        for date_str in (*map(str, days), "1970-01", None)
    ]
    doses = records("usubjid exstdtc", *rows, exdose=1.0)
    events = records("usubjid aestdtc", *rows, aeser="Y")
    input_path = write_inputs(tmp_path / "in", sdtm_ex=doses, sdtm_ae=events)
    with settings(spark, SMALL_BATCH_CONF):
        alerts_df = stream_serious_ae_after_dose(
            spark, input_path, str(tmp_path), within_days=within_days
        )
    pairs = [
        ("a", None, onset, None, start, (onset - start).days)
        for onset in days
        for start in days
    ]
    assert to_sorted_tuples(alerts_df) == [
        pair for pair in pairs if min(0, within_days) <= pair[-1] <= max(0, within_days)
    ]


def test_alerts_match_stored_doses_after_window_change(spark, tmp_path):
    input_path = write_inputs(
        tmp_path / "in",
        sdtm_ex=[{"usubjid": "a", "exdose": 1.0, "exstdtc": "2021-03-01"}],
    )
    with settings(spark, SMALL_BATCH_CONF):
        stream_serious_ae_after_dose(spark, input_path, str(tmp_path))
        append_input_file(
            input_path,
            "sdtm_ae",
            [{"usubjid": "a", "aeser": "Y", "aestdtc": "2021-03-21"}],
        )
        alerts_df = stream_serious_ae_after_dose(
            spark, input_path, str(tmp_path), within_days=30
        )
    assert to_sorted_tuples(alerts_df.select("days_after")) == [(20,)]


@pytest.mark.parametrize(("within_days", "n_periods"), [(7, 2), (30, 5)])
def test_join_state_replicates_events_per_period_not_per_day(
    spark, tmp_path, monkeypatch, within_days, n_periods
):
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda stream: progress.append(stream.lastProgress) or original_stop(stream),
    )
    input_path = write_inputs(
        tmp_path / "in",
        sdtm_ae=[{"usubjid": "a", "aeser": "Y", "aestdtc": "2021-03-02"}],
    )
    with settings(spark, SMALL_BATCH_CONF):
        assert (
            stream_serious_ae_after_dose(
                spark, input_path, str(tmp_path), within_days=within_days
            ).count()
            == 0
        )
    (join_state,) = (
        state
        for state in progress[0].stateOperators
        if state.operatorName == "symmetricHashJoin"
    )
    assert 0 < join_state.numRowsTotal <= n_periods * DOSE_SALT_BUCKETS


def test_stream_rejects_existing_table_when_checkpoint_is_missing(
    spark, awkward_dir, tmp_path
):
    name = "stream_vitals_intake"
    STREAMING_JOBS[name](spark, awkward_dir, str(tmp_path))
    (tmp_path / name / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(Exception, match="another checkpoint"):
        STREAMING_JOBS[name](spark, awkward_dir, str(tmp_path))
