"""Test exact confidence intervals, sketches and sampling against their definitions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    query,
    settings,
    to_sorted_tuples,
)
from trialframe.plans.curation.monitoring import sample_per_site, verification_sample
from trialframe.plans.qc_sql import SAFETY_SET
from trialframe.plans.safety.charts import top_ae_forest_exact
from trialframe.plans.safety.incidence import (
    ae_exact_intervals,
    approx_subject_counts,
    roll_up_sketches,
)
from trialframe.plans.vitals.by_visit import approx_vitals_quantiles

ARM_TERM_COUNTS_SQL = f"""
WITH {SAFETY_SET}
SELECT a.trt01a, aedecod, count(DISTINCT usubjid) FILTER (e.trt01a = a.trt01a) AS n, total_n, n / total_n AS proportion
FROM arms a, emergent e WHERE aedecod IS NOT NULL GROUP BY a.trt01a, aedecod, total_n"""


def binomial_cdf(cases, total, p):
    return sum(
        math.comb(total, count) * p**count * (1 - p) ** (total - count)
        for count in range(cases + 1)
    )


def assert_clopper_pearson_limits(n, total, lower, upper):
    assert (
        lower == 0
        if n == 0
        else binomial_cdf(n - 1, total, lower) == pytest.approx(0.975, abs=1e-10)
    )
    assert (
        upper == 1
        if n == total
        else binomial_cdf(n, total, upper) == pytest.approx(0.025, abs=1e-10)
    )


def test_exact_intervals_match_95_percent_clopper_pearson_limits(spark, input_dir):
    result = ae_exact_intervals(spark, input_dir).toArrow()
    assert_same_table(
        result.drop_columns(["lower", "upper"]), query(input_dir, ARM_TERM_COUNTS_SQL)
    )
    for n, total, lower, upper in set(
        to_sorted_tuples(result.select(["n", "total_n", "lower", "upper"]))
    ):
        assert_clopper_pearson_limits(n, total, lower, upper)


def test_exact_forest_plot_shows_top_terms_for_every_arm(spark, input_dir):
    intervals_df = ae_exact_intervals(spark, input_dir)
    totals = Counter()
    for _, term, n, *_ in to_sorted_tuples(query(input_dir, ARM_TERM_COUNTS_SQL)):
        totals[term] += n
    top_terms = sorted(totals, key=lambda term: (-totals[term], term))[:10]
    forest_df = top_ae_forest_exact(spark, input_dir)
    assert_same_table(
        forest_df.select(intervals_df.columns),
        intervals_df.where(intervals_df.aedecod.isin(top_terms)),
    )
    ascending_terms = sorted(top_terms, key=lambda term: (totals[term], term))
    assert to_sorted_tuples(forest_df.select("position", "aedecod").distinct()) == list(
        enumerate(ascending_terms, 1)
    )


def test_subject_counts_from_stored_sketches_are_within_tolerance(
    spark, input_dir, tmp_path
):
    sql = """
        SELECT trt01a, aesoc, year(astdt) AS onset_year, count(*), count(DISTINCT usubjid) FROM adae
        WHERE trtemfl = 'Y' AND COLUMNS('usubjid|trt01a|aesoc|astdt') IS NOT NULL
        GROUP BY trt01a, ROLLUP (aesoc, onset_year)"""
    exact = to_sorted_tuples(query(input_dir, sql))
    estimated = to_sorted_tuples(approx_subject_counts(spark, input_dir, str(tmp_path)))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03
    )
    assert (
        to_sorted_tuples(
            roll_up_sketches(
                spark.read.parquet(str(tmp_path / "approx_subject_counts"))
            )
        )
        == estimated
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, input_dir):
    sql = """SELECT vstestcd, nullif(visit, ''), list(vsstresn) FROM sdtm_vs
        WHERE vstestcd <> '' AND isfinite(vsstresn) GROUP BY ALL"""
    groups = {
        (test_code, visit): np.array(values)
        for test_code, visit, values in to_sorted_tuples(query(input_dir, sql))
    }
    estimates = defaultdict(dict)
    for test_code, visit, percentile, n, estimate in to_sorted_tuples(
        approx_vitals_quantiles(spark, input_dir)
    ):
        values, quantile = groups[test_code, visit], percentile / 100
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1
        estimates[test_code, visit][percentile] = estimate
    assert estimates.keys() == groups.keys()
    for percentiles in estimates.values():
        assert list(percentiles) == [1, 5, 25, 50, 75, 95, 99] and list(
            percentiles.values()
        ) == sorted(percentiles.values())


def test_sample_meets_site_quotas_and_is_deterministic_per_seed(spark, input_dir):
    sql = """SELECT usubjid, studyid, siteid, count(*) OVER (PARTITION BY studyid, siteid) AS site_n,
        (site_n + 9) // 10 AS quota FROM adsl"""
    sample = verification_sample(spark, input_dir).toArrow()
    assert_same_table(sample.drop_columns("selected"), query(input_dir, sql))
    sites = sample.to_pandas().groupby(["studyid", "siteid"], dropna=False)
    assert (sites.selected.sum() == sites.quota.first()).all()
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_table(verification_sample(spark, input_dir), sample)
    assert to_sorted_tuples(
        verification_sample(spark, input_dir, seed=2)
    ) != to_sorted_tuples(sample)


def test_sample_is_uniform_within_site(spark):
    subjects_df = spark.range(30_000).selectExpr(
        "string(id) AS usubjid", "'S' AS studyid", "string(id div 30) AS siteid"
    )
    selection_counts = Counter(
        int(row.usubjid) % 30
        for row in sample_per_site(subjects_df, 0.1, seed=1).where("selected").collect()
    )
    assert sum(selection_counts.values()) == 3000
    assert all(abs(selection_counts[pos] - 100) < 40 for pos in range(30))
