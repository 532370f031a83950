"""K-means segmentation of coins by market cap, trading volume and volatility."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, lit, log, stddev_pop

from quotemill.functions.measures import array_median
from quotemill.operators.series import MIN_RETURNS, get_daily_values, log_return
from quotemill.schemas import MEASURES
from quotemill.workspace import materialize

_FEATURES = ("log_cap", "log_volume", "typical_move")


def build_coin_profiles(facts: DataFrame) -> DataFrame:
    """Compute each coin's median log market cap, log volume and absolute daily return. Medians are robust to bad ticks."""
    daily = get_daily_values(facts, *MEASURES).select(
        "coin_id",
        log("market_cap_usd").alias("log_cap"),
        log("volume_24h_usd").alias("log_volume"),
        F.abs(log_return()).alias("typical_move"),
    )
    medians = [array_median(collect_list(name)).alias(name) for name in _FEATURES]
    profiles = daily.groupBy("coin_id").agg(
        count("typical_move").alias("returns"), *medians
    )
    return profiles.filter(col("returns") >= MIN_RETURNS).drop("returns").dropna()


def segment_coins(facts: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each coin's profile and k-means `segment`, with segments numbered by ascending market cap."""
    profiles = materialize(build_coin_profiles(facts), "profiles")
    stddevs = (
        profiles.agg(*(stddev_pop(name).alias(name) for name in _FEATURES))
        .first()
        .asDict()
    )
    if not any(stddevs.values()):
        return profiles.withColumn("segment", lit(0))

    scaled = array(*(col(name) / (stddev or 1.0) for name, stddev in stddevs.items()))
    features_df = profiles.withColumn("features", array_to_vector(scaled))
    model = KMeans(
        k=num_segments, initSteps=num_segments, maxIter=100, tol=0.01, seed=seed
    ).fit(features_df)
    cap_ranks = np.argsort(
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
    )
    segment = lit(cap_ranks.tolist())[col("prediction")].alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)
