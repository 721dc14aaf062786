"""Streaming jobs for adverse event counts and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
)

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.functions.intervals import wald_limits
from trialframe.functions.text import non_empty
from trialframe.operators.joins import union_by_name
from trialframe.operators.records import deduplicate_stream
from trialframe.plans.exposure.doses import get_dated_doses
from trialframe.plans.exposure.events import get_event_onsets
from trialframe.plans.safety.charts import get_graded_events
from trialframe.plans.safety.population import (
    SEVERITIES,
    count_subjects_per_arm,
    filter_emergent,
    treated,
    with_proportion,
)
from trialframe.sources.keyed_table import KeyedTable
from trialframe.sources.tables import read_table, stream_table
from trialframe.streaming.sinks import append_stream, upsert_stream

# Number of salt buckets used to spread the doses of one subject and period across join state partitions.
DOSE_SALT_BUCKETS = 8
# Join state is keyed by periods of this many days, so the period length must not depend on job options.
PERIOD_DAYS = 8


def stream_severity_distribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every study's counts and shares of event severity per arm current as adverse events arrive."""
    # One state row holds all severities for an arm, since a single new event changes all of its proportions.
    severity_counts = [
        struct(
            *alias_columns(
                aesev=lit(severity).cast("string"),
                count=count_if(col("aesev").eqNullSafe(severity)),
            )
        )
        for severity in (*SEVERITIES, None)
    ]
    distribution_df = (
        get_graded_events(stream_table(spark, input_dir, "adae"))
        .groupBy("studyid", "trt01a")
        .agg(*alias_columns(grades=array(*severity_counts), total=count("*")))
        .select("*", inline("grades"))
        .filter(col("count") > 0)
        .select(
            "studyid",
            "trt01a",
            "aesev",
            "count",
            (col("count") / col("total")).alias("percent"),
        )
    )
    return upsert_stream(
        distribution_df,
        output_dir,
        "stream_severity_distribution",
        ["studyid", "trt01a", "aesev"],
    )


def stream_ae_incidence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update incidence and 95% confidence limits per arm and term, counting each subject once per term."""
    population_df = treated(read_table(spark, input_dir, "adsl"))
    key_columns = ["trt01a", "aedecod"]
    # Unlike dropDuplicates, aggregation combines duplicates before the shuffle and still picks up a duplicate with an
    # earlier load time. current_timestamp is fixed per micro-batch, so a subject-term pair is new exactly when its
    # min and max batch timestamps are equal.
    subject_terms_df = (
        filter_emergent(stream_table(spark, input_dir, "adae"), "usubjid", "aedecod")
        .withColumn("batch_clock", current_timestamp())
        .groupBy("usubjid", "aedecod")
        .agg(
            *alias_columns(
                first_loaded_at=F.min("loaded_at"),
                is_new=F.min("batch_clock") == F.max("batch_clock"),
            )
        )
    )

    def update_incidence(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        increments_df = batch_df.join(population_df, "usubjid").withColumn(
            "n", col("is_new").cast("long")
        )
        combined_df = (
            union_by_name([increments_df, table.read()])
            if table.exists()
            else increments_df
        )
        counts_df = combined_df.groupBy(*key_columns).agg(
            *alias_columns(n=F.sum("n"), first_loaded_at=F.min("first_loaded_at"))
        )
        incidence_df = with_proportion(counts_df, count_subjects_per_arm(population_df))
        return incidence_df.select(
            *key_columns,
            "n",
            "total_n",
            "proportion",
            *wald_limits("n", "total_n"),
            "first_loaded_at",
        )

    return upsert_stream(
        subject_terms_df,
        output_dir,
        "stream_ae_incidence",
        key_columns,
        update_incidence,
    )


def stream_serious_ae_after_dose(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_days: int = 7,
) -> DataFrame:
    """Emit one alert per serious event and dose where onset is within ``within_days`` of the dose start.

    The records may arrive in either order. Each event is replicated for the periods its window overlaps (at most two
    for a one-week window). The stream-stream join is keyed on subject and period, so an event is compared only with
    doses in those periods. Doses are salted by sequence number and events are replicated for each salt value, so that
    a skewed period with many doses is not processed by a single task.
    """
    doses_df = get_dated_doses(
        stream_table(spark, input_dir, "sdtm_ex").filter(non_empty("usubjid"))
    )
    doses_df = deduplicate_stream(doses_df.select("usubjid", "dose_start", "exseq"))
    onsets_df = get_event_onsets(
        stream_table(spark, input_dir, "sdtm_ae").filter(col("aeser") == "Y")
    )

    def get_period_index(date_col: ColumnOrName) -> Column:
        return floor(unix_date(date_col) / PERIOD_DAYS)

    days_after = datediff("onset", "dose_start")
    # A dose's period and salt are expressions rather than columns, which keeps them out of the shuffled data.
    join_conditions = [
        col("usubjid") == col("dosed_subject"),
        col("period") == get_period_index("dose_start"),
        col("salt") == pmod(F.hash("exseq"), lit(DOSE_SALT_BUCKETS)),
        days_after.between(*sorted([0, within_days])),
    ]
    alerts_df = (
        deduplicate_stream(onsets_df)
        .withColumn(
            "period",
            explode(
                sequence(
                    get_period_index(date_sub("onset", within_days)),
                    get_period_index("onset"),
                )
            ),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(DOSE_SALT_BUCKETS - 1))))
        .join(doses_df.withColumnRenamed("usubjid", "dosed_subject"), join_conditions)
        .select(
            "usubjid",
            "aeseq",
            "onset",
            "exseq",
            "dose_start",
            days_after.alias("days_after"),
        )
    )
    return append_stream(alerts_df, output_dir, "stream_serious_ae_after_dose")
