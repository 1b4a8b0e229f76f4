"""K-means clustering of symbols by trading activity and volatility."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log

from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.models.features import Moments, minute_features
from tapewise.plans.lineage import cached, materialize

# Round features for reproducibility: their least significant digits depend on task completion order.
_FEATURE_DECIMALS = 9
_KMEANS_INIT_STEPS = (2, 8, 32)
_POINTS_PER_TASK = 100_000


def cluster_symbols(
    ticks: DataFrame,
    n_clusters: int = 4,
    min_minutes: int = 10,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Cluster symbols with at least ``min_minutes`` active minutes by activity, volatility and anomaly rate.

    Uses k-means on standardised features. Returns fewer than ``n_clusters`` only if there are fewer distinct points.
    """
    profiles = materialize(
        minute_features(ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("minutes"),
            F.sum("tick_count").alias("tick_count"),
            avg("capped_volatility").alias("mean_volatility"),
            (count_if(col("volatility") > threshold) / count("*")).alias(
                "anomaly_share"
            ),
        )
        .filter(col("minutes") >= min_minutes)
        .drop("minutes")
    )
    features = [log("tick_count"), col("mean_volatility"), col("anomaly_share")]
    moments = Moments.of(profiles, features)
    standardised = [
        F.round((feature - float(mean)) / float(variance) ** 0.5, _FEATURE_DECIMALS)
        for feature, mean, variance in zip(
            features, moments.means, moments.covariance.diagonal(), strict=True
        )
        if variance**0.5 > 10**-_FEATURE_DECIMALS * abs(mean)
    ]
    if not standardised:
        return profiles.withColumn("cluster_id", lit(0))

    points = profiles.withColumn("features", array_to_vector(array(*standardised)))
    return _fit_kmeans(points, n_clusters).transform(points).drop("features")


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if a cluster is empty and the training cost is non-zero."""
    # A seeded run is reproducible only with the same partitioning and row order, so derive both from the data alone.
    n_partitions = 1 + points.count() // _POINTS_PER_TASK
    with cached(
        points.repartition(n_partitions, "symbol")
        .sortWithinPartitions("symbol")
        .select("features")
    ) as training_df:
        for init_steps in _KMEANS_INIT_STEPS:
            model = KMeans(
                k=n_clusters,
                seed=0,
                initSteps=init_steps,
                maxIter=100,
                predictionCol="cluster_id",
            ).fit(training_df)
            if model.summary.trainingCost < 10 ** -_FEATURE_DECIMALS or all(
                model.summary.clusterSizes
            ):
                break
    return model
