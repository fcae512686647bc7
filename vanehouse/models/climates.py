"""Cluster locations by climate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from vanehouse.functions.decimals import denoised_mean
from vanehouse.session import materialize

# Maps each climate feature to the daily measure that is averaged to compute it.
CLIMATE_FEATURES = {
    "mean_temperature": "avg_temperature",
    "mean_range": "temperature_range",
    "mean_humidity": "avg_humidity",
}
_SEEDS = range(20)


def build_profiles(gold_daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute climate features per location, dropping those with too few days or a null feature."""
    means = (
        denoised_mean(col(measure)).alias(feature)
        for feature, measure in CLIMATE_FEATURES.items()
    )
    return (
        gold_daily.groupBy("location")
        .agg(count("*").alias("days"), *means)
        .filter(col("days") >= min_days)
        .drop("days")
        .dropna()
    )


def cluster_locations(profiles_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster`` to :func:`build_profiles` output, using standardised features."""
    profiles_df = materialize(profiles_df)
    n_clusters = (
        profiles_df.select(*CLIMATE_FEATURES).distinct().limit(n_clusters).count()
    )
    if n_clusters < 2:
        return profiles_df.withColumn("cluster", lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(CLIMATE_FEATURES), outputCol="traits"
    ).transform(profiles_df)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    return (
        _fit_kmeans(scaled_df, n_clusters)
        .transform(scaled_df)
        .drop("traits", "features")
    )


def _fit_kmeans(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    # A poor initialisation can leave a cluster empty, so retry with another seed.
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=200, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(f"No start led to {n_clusters} non-empty clusters")
