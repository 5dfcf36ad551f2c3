"""Cluster stations into climate types by their mean weather."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.learning.holdout import feature_vector, null_if_out_of_range
from skyledger.operators.imputation import mean_name
from skyledger.runtime import run_concurrently, materialize_and_count

PROFILE_MEASURES = (
    "air_temperature",
    "dew_point_temperature",
    "wind_speed",
    "visibility",
)
PROFILE_COLUMNS = tuple(map(mean_name, PROFILE_MEASURES))

KMEANS_RUNS = 4
STATIONS_PER_TASK = 200_000
MAX_VALID_MEAN = 1e100

# A feature with a lower standard deviation across stations is constant apart from rounding error.
MIN_STDDEV = 1e-9


def cluster_stations(
    fact: DataFrame, num_clusters: int = 4, min_reports: int = 10
) -> DataFrame:
    """Return each station's profile of four means and its ``cluster`` from k-means on the standardised profiles.

    Uses the lowest-cost model from several seeded runs, with clusters numbered from coldest to warmest.
    """
    means = (
        F.avg(measure).alias(name)
        for measure, name in zip(PROFILE_MEASURES, PROFILE_COLUMNS)
    )
    station_stats = fact.groupBy("station").agg(F.count("*").alias("reports"), *means)
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_COLUMNS)
    eligible_stations = station_stats.filter(F.col("reports") >= min_reports).filter(
        not_null_filter
    )
    profiles, station_count = materialize_and_count(eligible_stations.drop("reports"))

    features = [
        null_if_out_of_range(name, -MAX_VALID_MEAN, MAX_VALID_MEAN)
        for name in PROFILE_COLUMNS
    ]
    feature_stats = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        F.coalesce((feature - mean) / stddev, F.lit(0.0))
        for feature, (mean, stddev) in zip(features, feature_stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", F.lit(0))

    # Seeded initialisation depends on partitioning and row order, so derive both from station IDs for determinism.
    partitioned = profiles.repartition(
        station_count // STATIONS_PER_TASK + 1, "station"
    ).sortWithinPartitions("station")
    training_data = partitioned.select(feature_vector(scaled_features))
    fit_tasks = (
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit, training_data
        )
        for seed in range(KMEANS_RUNS)
    )
    best_model = min(
        run_concurrently(fact.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    return profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
