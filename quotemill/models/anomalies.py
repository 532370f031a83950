"""Per-coin anomaly scoring for quotes.

Each quote has three log-scale metrics: price, supply implied by market cap, and volume. Each metric
is compared with baselines from the preceding and following days. The closer baseline is used, so a
persistent level shift is not flagged. The spread and correlation of the deviations are estimated per
coin from its daily closes. The score is the Mahalanobis distance under that model: a price jump
without a matching change in market cap scores higher than one where both move together. Medians
and clipping keep the fit robust to bad ticks.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    log,
    median,
    sqrt,
    when,
    zeroifnull,
)

from quotemill.functions.measures import (
    array_median,
    clip,
    is_non_negative,
    is_positive,
)
from quotemill.operators.series import (
    coin_day_window,
    get_daily_values,
    quote_day,
    filter_timestamped_quotes,
)
from quotemill.operators.staging import normalize_missing
from quotemill.schemas import MEASURES, OBSERVATION_KEY

# Per metric: the prior spread for a coin with no history, and the lower bound on the estimated spread.
_DEFAULT_SPREAD = {"price": 0.05, "supply": 0.01, "volume": 0.5}
_MIN_SPREAD = {"price": 0.005, "supply": 0.005, "volume": 0.05}
_METRICS = tuple(_DEFAULT_SPREAD)

# Weight of the prior, in equivalent days of a coin's own history.
_PRIOR_DAYS = 5

# Converts the median absolute deviation of a normal distribution to its standard deviation.
_MAD_TO_SIGMA = 1.4826

# Each baseline is the median of the coin's daily values at these row offsets from the current day.
_NEIGHBOUR_DAY_OFFSETS = {"before": (-3, -2, -1), "after": (1, 2, 3)}

_FIT_CLIP = 3.0
_MAX_DEVIATION = 100.0


def score_quotes(facts: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return each distinct timestamped quote with `copies`, `anomaly_score`, `is_anomaly` and `main_cause`.

    Measures that are missing or have no baseline are excluded from the score. Invalid values, such
    as a negative price, are assigned the maximum deviation.
    """
    quotes = (
        normalize_missing(filter_timestamped_quotes(facts))
        .groupBy(*OBSERVATION_KEY, *MEASURES)
        .agg(count("*").alias("copies"))
    )
    # Including the day in the join key reduces skew by spreading the busiest coin over many tasks.
    with_baselines = quotes.select("*", quote_day()).join(
        _compute_daily_baselines(facts), ["coin_id", "quote_day"], "left"
    )
    is_valid = _metric_validity_checks()
    z_scores = {metric: _robust_z_score(metric) for metric in _METRICS}
    clipped = {
        metric: when(~is_valid[metric], _MAX_DEVIATION).otherwise(
            clip(col(metric), _MAX_DEVIATION)
        )
        for metric in _METRICS
    }
    max_abs_z_score = greatest(*map(F.abs, _METRICS))
    cause = coalesce(
        *(when(F.abs(metric) == max_abs_z_score, metric) for metric in _METRICS)
    )
    is_anomaly = col("anomaly_score") > threshold
    scored = _with_mahalanobis_distance(
        with_baselines.withColumns(_log_metric_values())
        .withColumns(z_scores)
        .withColumns(clipped)
    )
    return scored.select(
        *quotes.columns,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, cause).alias("main_cause"),
    )


def _metric_validity_checks() -> dict[str, Column]:
    price, cap, volume = map(col, MEASURES)
    return {
        "price": is_positive(price),
        "supply": is_non_negative(cap),
        "volume": is_non_negative(volume),
    }


def _log_metric_values() -> dict[str, Column]:
    """Return log price, supply and volume. A zero cap or volume means 'unknown' in the API and yields null."""
    log_price, log_cap, log_volume = (
        when(is_positive(col(name)), log(name)) for name in MEASURES
    )
    return {"price": log_price, "supply": log_cap - log_price, "volume": log_volume}


def _robust_z_score(metric: str) -> Column:
    """Return the metric's deviation from the closer of its two baselines, divided by its spread."""
    diff_before, diff_after = (
        col(metric) - col(f"{metric}_{side}") for side in _NEIGHBOUR_DAY_OFFSETS
    )
    deviation = when(F.abs(diff_after) < F.abs(diff_before), diff_after).otherwise(
        coalesce(diff_before, diff_after)
    )
    return deviation / col(f"{metric}_spread")


def _compute_daily_baselines(facts: DataFrame) -> DataFrame:
    """Return the metrics' baselines, spreads and pairwise correlations for each coin and day."""
    coin_window = Window.partitionBy("coin_id")
    baselines, spreads, scaled_residuals = {}, {}, {}
    for metric in _METRICS:
        for side, offsets in _NEIGHBOUR_DAY_OFFSETS.items():
            neighbours = array(
                *(lead(metric, offset).over(coin_day_window()) for offset in offsets)
            )
            baselines[f"{metric}_{side}"] = array_median(neighbours)
        residual = col(metric) - (col(f"{metric}_before") + col(f"{metric}_after")) / 2
        day_count = count(residual).over(coin_window)
        observed_spread = coalesce(
            _MAD_TO_SIGMA * median(F.abs(residual)).over(coin_window), lit(0.0)
        )
        shrunk_spread = (
            observed_spread * day_count + _DEFAULT_SPREAD[metric] * _PRIOR_DAYS
        ) / (day_count + _PRIOR_DAYS)
        spreads[f"{metric}_spread"] = greatest(shrunk_spread, lit(_MIN_SPREAD[metric]))
        scaled_residuals[metric] = coalesce(
            clip(residual / col(f"{metric}_spread"), _FIT_CLIP), lit(0.0)
        )

    def sum_products(left: str, right: str) -> Column:
        return F.sum(col(left) * col(right)).over(coin_window)

    # The prior is added only to the diagonal, which keeps the correlation matrix safely invertible.
    correlations = {
        f"{a}_{b}": sum_products(a, b)
        / sqrt((sum_products(a, a) + _PRIOR_DAYS) * (sum_products(b, b) + _PRIOR_DAYS))
        for a, b in combinations(_METRICS, 2)
    }
    daily = get_daily_values(facts, *MEASURES).withColumns(_log_metric_values())
    fitted = (
        daily.withColumns(baselines)
        .withColumns(spreads)
        .withColumns(scaled_residuals)
        .withColumns(correlations)
    )
    return fitted.select("coin_id", "quote_day", *baselines, *spreads, *correlations)


def _with_mahalanobis_distance(z_scores: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance as `anomaly_score`, treating null metrics as zero and uncorrelated."""
    correlations = {
        f"{a}_{b}": zeroifnull(
            when(col(a).isNotNull() & col(b).isNotNull(), col(f"{a}_{b}"))
        )
        for a, b in combinations(_METRICS, 2)
    }
    filled = z_scores.withColumns(correlations).fillna(0.0, list(_METRICS))
    (x, y, z), (xy, xz, yz) = map(col, _METRICS), map(col, correlations)
    # Quadratic form of the inverse 3 x 3 correlation matrix, where inverse = adjugate / determinant.
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    return filled.withColumn(
        "anomaly_score", sqrt((squared_terms + 2 * cross_terms) / determinant)
    )
