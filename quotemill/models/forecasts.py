"""Next-day forecasts from one model pooled over all coins.

The most recent days are held out as the test set and the model is trained on earlier days. Features
use only data from before the day being predicted, which prevents look-ahead leakage.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    weekday,
)

from quotemill.operators.series import (
    coin_day_window,
    daily_returns,
    get_daily_values,
    previous_day_value,
)
from quotemill.workspace import materialize

TEST_DAYS = 14

# A small L2 penalty keeps the fit well-defined when features are constant or collinear, as on a short history.
_RIDGE_PENALTY = 1e-4

# Cap on absolute returns, so that one bad tick does not dominate a coin's history.
_MAX_MOVE = 0.2


def forecast_volumes(facts: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the actual, previous-day and predicted log volume for each coin and test day.

    The model captures mean reversion towards a coin's recent and long-run average volume, plus
    day-of-week seasonality.
    """
    actual = col("actual_log")
    previous = col("previous_log")
    features = {
        f"pull_{days}": avg(actual).over(_lookback_window(days)) - previous
        for days in (3, 7, 28, None)
    }
    features |= {
        f"weekday_{day}": (weekday("quote_day") == day).cast("double")
        for day in range(6)
    }
    examples = (
        get_daily_values(facts, "volume_24h_usd")
        .select("coin_id", "quote_day", log("volume_24h_usd").alias("actual_log"))
        .withColumn("previous_log", previous_day_value(actual))
        .withColumns(features | {"label": actual - previous})
    )
    train, test = _train_test_split(examples, test_days)
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    predicted_change = (
        lit(0.0)
        if train.isEmpty()
        else _fit_linear_predictor(regression, train, list(features))
    )
    return test.select(
        "coin_id",
        "quote_day",
        actual,
        previous,
        (previous + predicted_change).alias("predicted_log"),
    )


def predict_large_moves(
    facts: DataFrame, threshold: float = 0.05, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict the probability that each test day's absolute return exceeds `threshold`, with the actual label.

    Features are based on the coin's recent and long-run absolute returns. They are shrunk towards a
    prior to handle coins with little or no history.
    """
    abs_return = F.abs("log_return")
    features = {
        f"move_{days}": log(
            _shrunk_mean(
                least(abs_return, lit(_MAX_MOVE)), threshold / 2, _lookback_window(days)
            )
        )
        for days in (1, 3, 10, None)
    }
    features["large_share"] = _shrunk_mean(
        (abs_return > threshold).cast("double"), 0.2, _lookback_window(None)
    )
    examples = daily_returns(facts).withColumns(
        features | {"label": (abs_return > threshold).cast("double")}
    )
    train, test = _train_test_split(examples, test_days)
    train_count, positive_count = train.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < train_count:
        log_odds = _fit_linear_predictor(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), train, list(features)
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((positive_count + 1) / (train_count + 2))
    return test.select(
        "coin_id",
        "quote_day",
        (abs_return > threshold).alias("is_large"),
        probability.alias("probability"),
    )


def _lookback_window(days: int | None) -> WindowSpec:
    """Return a per-coin window over the preceding `days` calendar days, or all preceding days if None."""
    return (
        coin_day_window().rangeBetween(-days, -1)
        if days
        else coin_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _shrunk_mean(value: Column, prior: float, window: WindowSpec) -> Column:
    """Return the mean over `window`, smoothed with one pseudo-observation equal to `prior`."""
    return (coalesce(F.sum(value).over(window), lit(0.0)) + prior) / (
        count(value).over(window) + 1
    )


def _train_test_split(
    examples: DataFrame, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into train and test sets, holding out the last `test_days` days."""
    materialized = materialize(examples, "examples")
    last_day = materialized.agg(F.max("quote_day")).first()[0] or date.max
    is_held_out = col("quote_day") > last_day - timedelta(days=test_days)
    labelled = materialized.dropna(subset="label")
    return labelled.filter(~is_held_out), labelled.filter(is_held_out)


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train: DataFrame,
    features: list[str],
) -> Column:
    """Fit `estimator` on `train` and return its linear predictor as a column expression."""
    model = estimator.fit(
        train.select("label", array_to_vector(array(*features)).alias("features"))
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, lit(model.intercept))
