"""Clustering of sensor sites by their average traffic profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.execution import run_in_parallel
from lanewise.functions.readings import has
from lanewise.operators.splits import SEED
from lanewise.schema import LOCATION_COLUMNS
from lanewise.workspace import materialize

_PROFILE_COLUMNS = {
    "avg_vehicle_count": "vehicle_count",
    "avg_speed_kmh": "traffic_speed_kmh",
    "avg_occupancy_percent": "road_occupancy_percent",
}
# Equal means can differ by floating-point error, which standardisation must not amplify.
_EPSILON = 1e-12


def build_site_profiles(readings: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute mean vehicle count, speed and occupancy for each location with at least ``min_rows`` readings."""
    means = (F.avg(measure).alias(name) for name, measure in _PROFILE_COLUMNS.items())
    sites = readings.where(has(*LOCATION_COLUMNS)).groupBy(*LOCATION_COLUMNS)
    profiles = sites.agg(F.count("*").alias("n_rows"), *means)
    return profiles.where((F.col("n_rows") >= min_rows) & has(*_PROFILE_COLUMNS))


def cluster_sites(
    profiles: DataFrame, k: int = 4, n_init: int = 3, seed: int = SEED
) -> DataFrame:
    """Run k-means on the standardised profiles and add ``cluster_no``, numbered by ascending mean vehicle count.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is kept.
    """
    profiles = materialize(profiles)
    stats = profiles.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in _PROFILE_COLUMNS
        )
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev and stddev > _EPSILON * abs(mean)
    ]
    if not standardised:
        return profiles.withColumn("cluster_no", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    estimators = [
        KMeans(k=k, seed=seed + run, initSteps=4, maxIter=100) for run in range(n_init)
    ]
    models = run_in_parallel(
        profiles.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    mean_counts = dict(
        assignments.groupBy("prediction").avg("avg_vehicle_count").collect()
    )
    cluster_no = (
        F.array_position(
            F.lit(sorted(mean_counts, key=mean_counts.get)), F.col("prediction")
        )
        - 1
    )
    return assignments.select(
        *profiles.columns, cluster_no.cast("int").alias("cluster_no")
    )
