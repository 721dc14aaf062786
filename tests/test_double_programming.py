"""Test that every job expressible in SQL matches its quality-control (QC) query and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_qc,
    get_physical_plan,
    settings,
    write_inputs,
)
from trialframe.jobs import all_jobs, qc_sql

JOBS_WITH_QC_SQL = {name: job for name, job in all_jobs().items() if qc_sql(job)}
JOBS_WITHOUT_QC_SQL = {
    name: job
    for name, job in all_jobs().items()
    if name not in (*JOBS_WITH_QC_SQL, "reporting_run")
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "hot keys and no broadcasts": ("other_awkward_dir", LARGE_SCALE_CONF),
    "older defaults": (
        "other_awkward_dir",
        {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"},
    ),
    "empty": ("empty_dir", {}),
}
# Matches joins without a join key, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*(Sort|Shuffle).*\n)*.*SinglePart"


def assert_scalable_plan(df):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan := get_physical_plan(df)), plan
    return df


@pytest.fixture(scope="module")
def other_awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Return the input directory and a future per selected job. Small jobs mostly wait, so they run concurrently."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    dataframe_cls = type(spark.range(0))
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "scenario" in item.fixturenames
    }
    original_checkpoint = dataframe_cls.checkpoint

    def run_job(name):
        return assert_scalable_plan(JOBS_WITH_QC_SQL[name](spark, data_dir)).toArrow()

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, conf
    ), ThreadPoolExecutor(6) as pool:
        # Checkpointing truncates lineage and hides upstream steps from the final plan, so check them at each checkpoint.
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        return data_dir, {
            name: pool.submit(run_job, name) for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", JOBS_WITH_QC_SQL)
def test_job_matches_qc_sql(scenario, name):
    data_dir, futures = scenario
    assert_matches_qc(futures[name].result(), JOBS_WITH_QC_SQL[name], data_dir)


@pytest.mark.parametrize("job", JOBS_WITHOUT_QC_SQL.values(), ids=JOBS_WITHOUT_QC_SQL)
def test_jobs_without_qc_sql_handle_empty_input(spark, empty_dir, job):
    result_df = assert_scalable_plan(job(spark, empty_dir))
    assert (
        result_df.filter("n_subjects > 0") if "term" in result_df.columns else result_df
    ).collect() == []


def test_plan_check_detects_unscalable_operators(spark):
    df = spark.range(10, numPartitions=2)
    for unscalable_df in (
        df.crossJoin(df),
        df.selectExpr("row_number() OVER (ORDER BY id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)
