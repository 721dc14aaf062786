"""Test the estimators against reference computations on subject-level data and against known true effects."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    query,
    records,
    settings,
    to_sorted_tuples,
    write_inputs,
)
from trialframe.models.regression import ConvergenceError
from trialframe.models.survival import kaplan_meier
from trialframe.plans.qc_sql import IS_EXIT, SAFETY_SET, parse_date_sql
from trialframe.plans.safety.comparisons import (
    bootstrap_ae_burden,
    severe_ae_odds_model,
)
from trialframe.plans.subjects.progress import discontinuation_hazard_model
from trialframe.plans.vitals.clusters import PROFILE_TEST_CODES, subject_vitals_clusters


def write_sixty_arm_trial(input_path):
    """Write a synthetic trial of 1,200 subjects in which every arm has severe AEs and early discontinuations."""
    rng = np.random.default_rng(0)
    tables = defaultdict(list)
    for i in range(1200):
        subject = {"usubjid": str(i)}
        arm = f"Arm {i % 60}".replace("Arm 0", "Placebo")
        is_case = i < 120 or rng.random() < 0.1 + i % 60 / 200
        disposition = {
            "dsdecod": "DEATH" if is_case else "COMPLETED",
            "dsstdtc": f"2020-03-{rng.integers(10, 30)}",
        }
        tables["adsl"].append(
            subject
            | {"trt01a": arm, "age": rng.uniform(20, 80), "sex": "FM"[i % 7 % 2]}
        )
        tables["adae"].append(
            subject | {"trtemfl": "Y", "aesev": "SEVERE" if is_case else "MILD"}
        )
        tables["sdtm_ds"].append(
            subject | {"dsdecod": "RANDOMIZED", "dsstdtc": "2020-03-01"}
        )
        tables["sdtm_ds"].append(subject | disposition | {"dscat": "DISPOSITION EVENT"})
    return write_inputs(input_path, **tables)


@pytest.fixture(
    params=[[], [999.0, -1.0, 1e6], None],
    ids=["usual ages", "absurd ages", "sixty arms"],
)
def regression_dir(request, sample_dir, tmp_path):
    """Provide a 60-arm trial or the sample, with optional age outliers for treated subjects with disposition records."""
    if request.param is None:
        return write_sixty_arm_trial(tmp_path)
    order_by = "trt01a IS NULL, usubjid NOT IN (SELECT usubjid FROM sdtm_ds WHERE usubjid <> ''), usubjid"
    subjects = query(sample_dir, f"FROM adsl ORDER BY {order_by}").to_pylist()
    for subject, age in zip(subjects, request.param):
        subject["age"] = age
    event_tables = {
        table: query(sample_dir, f"FROM {table}").to_pylist()
        for table in ("adae", "sdtm_ds")
    }
    return write_inputs(tmp_path, adsl=subjects, **event_tables)


def build_design_matrix(subjects):
    terms = {"age": (subjects.age - 50) / 10, "female": subjects.sex == "F"}
    terms |= {
        f"arm:{arm}": subjects.trt01a == arm
        for arm in set(subjects.trt01a) - {"Placebo"}
    }
    return pd.DataFrame(terms).astype(float)


def assert_maximum_likelihood(result, x, outcome, score_and_information):
    """Assert that the score is zero at the fitted coefficients and that the Wald confidence limits and counts match."""
    result = result.toPandas().set_index("term")
    assert sorted(result.index) == sorted(x.columns)
    result = result.loc[x.columns]
    beta = np.log(result.iloc[:, 0].to_numpy())
    score, information = score_and_information(x.to_numpy(), beta)
    assert np.abs(score).max() < 1e-7
    margin = 1.96 * np.sqrt(np.diag(np.linalg.inv(information)))
    np.testing.assert_allclose(
        result[["lower", "upper"]].T, np.exp([beta - margin, beta + margin]), rtol=1e-7
    )
    assert set(zip(result.n_subjects, result.n_cases)) == {(len(x), outcome.sum())}


def test_odds_model_maximises_likelihood(spark, regression_dir):
    sql = f"""WITH {SAFETY_SET} SELECT *, usubjid IN (SELECT usubjid FROM emergent WHERE aesev = 'SEVERE') AS outcome
        FROM population WHERE isfinite(age)"""
    subjects = query(regression_dir, sql).to_pandas()
    outcome = subjects.outcome.to_numpy()

    def compute_derivatives(x, beta):
        p = 1 / (1 + np.exp(-x @ beta))
        return x.T @ (outcome - p), (x.T * p * (1 - p)) @ x

    assert_maximum_likelihood(
        severe_ae_odds_model(spark, regression_dir),
        build_design_matrix(subjects).assign(intercept=1.0),
        outcome,
        compute_derivatives,
    )


def test_hazard_model_maximises_partial_likelihood(spark, regression_dir):
    sql = f"""
        WITH courses AS (
            SELECT usubjid, min(day) FILTER (dsdecod = 'RANDOMIZED') AS origin, max(day) AS seen,
                min(day) FILTER ({IS_EXIT} AND dsdecod <> 'COMPLETED') AS gone
            FROM (SELECT *, {parse_date_sql("dsstdtc")} AS day FROM sdtm_ds) GROUP BY usubjid)
        SELECT *, greatest(coalesce(gone, seen) - origin + 1, 1) AS days, gone IS NOT NULL AS outcome
        FROM adsl JOIN courses USING (usubjid) WHERE trt01a IS NOT NULL AND isfinite(age) AND origin IS NOT NULL"""
    subjects = query(regression_dir, sql).to_pandas()
    days = subjects.days.to_numpy()
    outcome = subjects.outcome.to_numpy()

    def compute_derivatives(x, beta):
        score, information = 0, 0
        for case in np.flatnonzero(outcome):
            at_risk = x[days >= days[case]]
            weights = np.exp(at_risk @ beta)
            score += x[case] - np.average(at_risk, 0, weights)
            information += np.cov(at_risk.T, aweights=weights, ddof=0)
        return score, information

    assert_maximum_likelihood(
        discontinuation_hazard_model(spark, regression_dir),
        build_design_matrix(subjects),
        outcome,
        compute_derivatives,
    )


@pytest.mark.parametrize(
    "cases", [[], [0, 1, 2, 3, 4, 5]], ids=["no cases", "arm separates the outcome"]
)
def test_odds_model_returns_null_estimates_without_finite_mle(spark, tmp_path, cases):
    subjects = [
        (str(i), "Drug" if i < 6 else "Placebo", 40.0 + i % 5, "FM"[i % 2])
        for i in range(12)
    ]
    events = records(
        "usubjid", *[(str(i),) for i in cases], trtemfl="Y", aesev="SEVERE"
    )
    input_path = write_inputs(
        tmp_path, adsl=records("usubjid trt01a age sex", *subjects), adae=events
    )
    expected = [
        (term, None, None, None, 12, len(cases))
        for term in ("age", "arm:Drug", "female", "intercept")
    ]
    assert to_sorted_tuples(severe_ae_odds_model(spark, input_path)) == expected


@pytest.mark.parametrize("job", [severe_ae_odds_model, discontinuation_hazard_model])
def test_regressions_handle_edge_case_data(spark, awkward_dir, job):
    assert {"age", "female", "arm:Low Dose"} <= {
        row.term for row in job(spark, awkward_dir).collect()
    }


def test_exceeding_iteration_limit_raises_convergence_error(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("trialframe.models.regression.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        severe_ae_odds_model(spark, sample_dir)


def test_kaplan_meier_matches_hand_computed_values(spark):
    rows = [
        ("A", 1, True),
        ("A", 1, False),
        ("A", 2, False),
        ("A", 3, True),
        ("A", 4, True),
    ]
    curve_df = kaplan_meier(
        spark.createDataFrame(rows, "arm string, day int, died boolean"),
        ["arm"],
        "day",
        "died",
    )
    se_day1 = 0.8 * math.sqrt(1 / 20)
    se_day3 = 0.4 * math.sqrt(1 / 20 + 1 / 2)
    expected = [
        (1, 5, 0.8, se_day1),
        (2, 3, 0.8, se_day1),
        (3, 2, 0.4, se_day3),
        (4, 1, 0.0, 0.0),
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(curve_df.select("day", "n_at_risk", "survival", "se")),
        expected,
    )


EFFECTS = np.array([2.0, 4.0, 6.0])
WEEKS = np.array([2, 4, 8])
PROFILES_SCHEMA = "model string, usubjid string, trt01a string, baseline double, weeks array<int>, changes array<double>"


def simulate_trial(spark, n_subjects):
    """Simulate a trial in which subjects drop out after a high value, which biases a complete-case analysis."""
    rng = np.random.default_rng(3)
    covariance = 16 * np.array([[1, 0.7, 0.8], [0.7, 1.2, 1.0], [0.8, 1.0, 1.5]])
    on_drug = np.arange(n_subjects) % 2
    baseline = rng.normal(120, 10, n_subjects)
    changes = np.outer(on_drug, EFFECTS) - 0.3 * (baseline[:, None] - 120)
    changes += rng.multivariate_normal(np.zeros(3), covariance, n_subjects)
    is_observed = np.cumprod(
        np.column_stack([np.ones(n_subjects), changes[:, :2] < 5]), axis=1
    ).astype(bool)
    is_observed[::17] = False
    rows = [
        ("model", str(i), ["Placebo", "Drug"][on_drug[i]], float(baseline[i]))
        + (WEEKS[visit_mask].tolist(), changes[i, visit_mask].tolist())
        for i, visit_mask in enumerate(is_observed)
    ]
    return spark.createDataFrame(rows, PROFILES_SCHEMA), (
        on_drug,
        baseline,
        changes,
        is_observed,
    )


def test_bootstrap_matches_normal_approximation_and_is_deterministic(spark, input_dir):
    sql = f"""WITH {SAFETY_SET} SELECT trt01a, aesoc, total_n, count(DISTINCT [aeseq]) AS events
        FROM emergent JOIN arms USING (trt01a) WHERE aesoc IS NOT NULL GROUP BY trt01a, aesoc, total_n, usubjid"""
    event_counts = defaultdict(list)
    for *group, n_events in to_sorted_tuples(query(input_dir, sql)):
        event_counts[tuple(group)].append(n_events)

    result = bootstrap_ae_burden(spark, input_dir).toArrow()
    assert [row[:3] for row in to_sorted_tuples(result)] == sorted(event_counts)
    for arm, organ_class, n_subjects, mean, se, lower, upper in to_sorted_tuples(
        result
    ):
        counts = event_counts[arm, organ_class, n_subjects]
        assert mean == pytest.approx(sum(counts) / n_subjects) and 0 <= lower <= upper
        if len(counts) >= 30:
            expected_se = np.std(counts + [0] * (n_subjects - len(counts))) / math.sqrt(
                n_subjects
            )
            assert se == pytest.approx(expected_se, rel=0.1)
            assert (lower, upper) == pytest.approx(
                (mean - 1.96 * expected_se, mean + 1.96 * expected_se),
                abs=expected_se / 2,
            )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_table(bootstrap_ae_burden(spark, input_dir), result)


def test_cluster_profiles_are_exact_medians(spark, input_dir):
    median_exprs = ", ".join(
        f"median(vsstresn) FILTER (vstestcd = '{name.upper()}') AS {name}"
        for name in ("sysbp", "diabp", "pulse", "weight")
    )
    sql = f"""FROM (SELECT usubjid, {median_exprs} FROM sdtm_vs WHERE usubjid <> '' AND isfinite(vsstresn) GROUP BY usubjid)
        WHERE COLUMNS(*) IS NOT NULL"""
    assert_same_table(
        subject_vitals_clusters(spark, input_dir).drop("cluster_id"),
        query(input_dir, sql),
    )


@pytest.mark.parametrize("values", [[80.0], [80.0, 80.0, 120.0]])
def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path, values):
    readings = [
        (str(subject), test_code, value)
        for subject, value in enumerate(values)
        for test_code in PROFILE_TEST_CODES
    ]
    input_path = write_inputs(
        tmp_path, sdtm_vs=records("usubjid vstestcd vsstresn", *readings)
    )
    assert [
        row[-1] for row in to_sorted_tuples(subject_vitals_clusters(spark, input_path))
    ] == [1, 1, 2][: len(values)]


def test_clusters_are_compact_stable_and_deterministic(spark, sample_dir):
    result = subject_vitals_clusters(spark, sample_dir).toArrow()
    subjects = result.to_pandas().sort_values(["sysbp", "usubjid"]).set_index("usubjid")
    cluster_ids = subjects.pop("cluster_id").to_numpy()
    points = subjects / subjects.std()

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(cluster_ids).mean()
    nearest_ids = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (nearest_ids == cluster_ids).mean() >= 0.98
    assert compute_inertia(cluster_ids) <= compute_inertia(
        np.arange(len(points)) * 4 // len(points)
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_table(subject_vitals_clusters(spark, sample_dir), result)
