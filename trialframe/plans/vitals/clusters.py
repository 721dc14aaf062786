"""K-means clustering of subjects by vital-sign profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from trialframe.functions.categories import level_index
from trialframe.functions.text import non_empty
from trialframe.operators.quantiles import compute_medians
from trialframe.plans.vitals.values import filter_valid_measurements
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_table

PROFILE_TEST_CODES = ["SYSBP", "DIABP", "PULSE", "WEIGHT"]
SUBJECTS_PER_TASK = 500_000


def compute_median_profiles(vitals: DataFrame) -> DataFrame:
    """Compute each subject's median for every profile test, dropping subjects with a missing test."""
    readings = filter_valid_measurements(vitals).filter(
        non_empty("usubjid") & col("vstestcd").isin(PROFILE_TEST_CODES)
    )
    medians = compute_medians(readings, ["usubjid", "vstestcd"], "aval", "median")
    pivoted = medians.groupBy("usubjid").agg(
        *(
            F.max(when(col("vstestcd") == test, col("median"))).alias(test.lower())
            for test in PROFILE_TEST_CODES
        )
    )
    return pivoted.dropna()


def subject_vitals_clusters(
    spark: SparkSession, input_dir: str, *, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster subjects into safety review subgroups, using k-means on their standardised median vital signs.

    Clusters are numbered in ascending order of systolic pressure.
    """
    profiles = checkpoint(
        compute_median_profiles(read_table(spark, input_dir, "sdtm_vs"))
    )
    feature_cols = profiles.drop("usubjid").columns
    n_subjects, *stddevs = profiles.agg(
        count("*"), *map(F.stddev, feature_cols)
    ).first()
    if n_subjects == 0 or clusters == 1:
        return profiles.withColumn("cluster_id", lit(1))
    scaled = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(feature_cols, stddevs)
    ]
    # Seeded initialisation depends on partitioning and row order, so derive both from the subjects for reproducibility.
    partitioned = profiles.repartition(
        8 + n_subjects // SUBJECTS_PER_TASK, "usubjid"
    ).sortWithinPartitions("usubjid")
    features = checkpoint(
        partitioned.withColumn("features", array_to_vector(array(*scaled)))
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=clusters, seed=seed, initSteps=3, maxIter=200, tol=0.002, solver="row"
    ).fit(features)
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    return model.transform(features).select(
        *profiles.columns, level_index("prediction", cluster_order).alias("cluster_id")
    )
