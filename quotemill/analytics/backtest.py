"""Backtests of moving-average crossover strategies on each coin's historical closes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from quotemill.operators.series import coin_day_window, get_daily_values

# The fast average must exceed the slow one by this factor, so rounding error cannot trigger trades on a flat price.
_CROSSOVER_TOLERANCE_FACTOR = 1.000000001


def backtest_crossover_strategies(
    facts: DataFrame,
    fast: Sequence[int] = (3, 5, 10),
    slow: Sequence[int] = (20, 30, 50),
    fee: float = 0.001,
) -> DataFrame:
    """Return the final strategy and buy-and-hold values per coin and window pair, for an initial capital of 1.

    Starting at close number `slow_n`, the strategy is long until the next close if the mean of the last
    `fast_n` closes exceeds that of the last `slow_n`. Each buy and sell incurs `fee`. A coin needs more than
    `slow_n` closes; date gaps are ignored. The full parameter grid is evaluated in one pass over each coin's closes.
    """
    window = coin_day_window()
    price = col("price_usd")
    row_num = col("number")
    strategies = {
        f"holds_{fast_n}_{slow_n}": (fast_n, slow_n)
        for fast_n, slow_n in product(fast, slow)
    }
    moving_avgs = {
        f"mean_{n}": avg(price).over(window.rowsBetween(1 - n, 0))
        for n in {*fast, *slow}
    }
    closes = get_daily_values(facts, "price_usd").withColumns(
        {
            "number": row_number().over(window),
            "growth": lead(price).over(window) / price,
            **moving_avgs,
        }
    )
    positions = {
        name: (row_num >= slow_n)
        & (col(f"mean_{fast_n}") > _CROSSOVER_TOLERANCE_FACTOR * col(f"mean_{slow_n}"))
        for name, (fast_n, slow_n) in strategies.items()
    }
    trade_flags = {
        f"{name}_changed": col(name) != lag(name, 1, False).over(window)
        for name in strategies
    }

    def build_result_struct(name: str, fast_n: int, slow_n: int) -> Column:
        trade_count = count_if(col(f"{name}_changed") & isnotnull("growth"))
        gross_value = coalesce(F.product(when(col(name), col("growth"))), lit(1.0))
        return struct(
            lit(fast_n).alias("fast_n"),
            lit(slow_n).alias("slow_n"),
            trade_count.alias("trades"),
            (gross_value * F.pow(1 - fee, trade_count)).alias("final_value"),
            (max_by(price, row_num) / F.max(when(row_num == slow_n, price))).alias(
                "hold_value"
            ),
        )

    results = array(
        *(build_result_struct(name, *periods) for name, periods in strategies.items())
    ).alias("outcomes")
    signals = closes.withColumns(positions).withColumns(trade_flags)
    per_coin = signals.groupBy("coin_id").agg(results, count("*").alias("closes"))
    return per_coin.select(
        "coin_id",
        inline(F.filter("outcomes", lambda result: col("closes") > result.slow_n)),
    )
