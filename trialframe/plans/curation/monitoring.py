"""Site monitoring: sampling for source data verification and detection of adverse event under-reporting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, try_divide, zeroifnull

from trialframe.functions import alias_columns
from trialframe.functions.numbers import uniform_draw, integer_divide
from trialframe.operators.groups import GroupedRows
from trialframe.plans.safety.population import count_events_per_subject, treated
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_table, read_tables

SITE_KEY = ["studyid", "siteid"]


def sample_per_site(subjects: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Flag a uniform random sample of exactly ``fraction`` of each site's subjects, rounded up, as ``selected``."""
    # Use exact arithmetic so that floating-point error cannot round the sample size up: 10% of 30 must be 3, not 4.
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    quota = integer_divide(
        col("site_n") * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )
    by_site = GroupedRows.of(subjects.select("usubjid", *SITE_KEY), SITE_KEY)
    ranked = (
        by_site.numbered("place", [uniform_draw(seed, "usubjid"), "usubjid"])
        .totals(site_n=count("*"))
        .rows()
    )
    return ranked.select(
        "usubjid",
        *SITE_KEY,
        "site_n",
        *alias_columns(quota=quota, selected=col("place") <= quota),
    )


def verification_sample(
    spark: SparkSession, input_dir: str, *, share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of subjects, stratified by site, for source data verification."""
    return sample_per_site(read_table(spark, input_dir, "adsl"), share, seed)


def site_ae_reporting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each site's treatment-emergent event count with that expected from its study's mean per subject.

    A ``ratio`` well below 1, or many subjects with no events (``n_silent``), suggests under-reporting.
    """
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    event_counts = count_events_per_subject(events)
    aggs = alias_columns(
        n_subjects=count("*"),
        n_silent=count_if(isnull("count")),
        n_events=F.sum(zeroifnull("count")),
    )
    sites = checkpoint(
        treated(subjects, *SITE_KEY)
        .join(event_counts, "usubjid", "left")
        .groupBy(*SITE_KEY)
        .agg(*aggs)
    )
    by_study = GroupedRows.of(sites, ["studyid"])
    with_totals = by_study.totals(
        study_events=F.sum("n_events"), study_subjects=F.sum("n_subjects")
    ).rows()
    expected = (
        col("n_subjects").cast("double") * col("study_events") / col("study_subjects")
    )
    return with_totals.select(
        *sites.columns,
        *alias_columns(expected=expected, ratio=try_divide("n_events", expected)),
    )
