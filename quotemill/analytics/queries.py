"""Entry points for running the market analytics on a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    backtest,
    comparisons,
    correlations,
    market,
    prices,
    symbols,
    trends,
    twins,
)
from quotemill.sources.dataset import read_facts, read_table
from quotemill.workspace import new_work_folder


def coin_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of validity periods for each coin's symbols."""
    return symbols.write_symbol_history(
        read_facts(spark, data_dir), new_work_folder(spark, "symbol-history")
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols used by more than one coin."""
    return symbols.find_symbol_collisions(read_facts(spark, data_dir))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest priced quote for each coin."""
    return prices.newest_quotes(read_facts(spark, data_dir))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open, high, low and close per coin."""
    return prices.build_daily_candles(read_facts(spark, data_dir))


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes per coin with gaps forward-filled."""
    return prices.forward_fill_closes(read_facts(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted average prices."""
    return prices.compute_time_weighted_averages(read_facts(spark, data_dir))


def price_change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with the same coin's price about 24 hours earlier."""
    return comparisons.compute_price_changes(read_facts(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross rates against the two most quoted coins."""
    return comparisons.compute_most_quoted_cross_rates(read_facts(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility per coin."""
    return trends.compute_rolling_stats(read_facts(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum peak-to-trough drawdown."""
    return trends.compute_max_drawdowns(read_facts(spark, data_dir))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained step changes in each coin's supply."""
    return trends.detect_supply_changes(read_facts(spark, data_dir))


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index (RSI) per coin and day."""
    return trends.compute_trend_indicators(read_facts(spark, data_dir))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap for each day."""
    return market.rank_by_market_cap(read_facts(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.get_top_movers(read_facts(spark, data_dir))


def weekly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trading volume per coin and week, in USD and relative to market cap."""
    return market.compute_weekly_liquidity(read_facts(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chain-linked index of the whole market."""
    return market.compute_chained_index(read_facts(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights capped at 10% per coin."""
    return market.compute_capped_weights(read_facts(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta relative to the market."""
    return market.compute_market_betas(read_facts(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of coins that share a watchlist."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return correlations.compute_watchlist_correlations(
        read_facts(spark, data_dir), watchlists
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of coins connected by strong correlations."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return correlations.find_correlated_groups(read_facts(spark, data_dir), watchlists)


def approx_twin_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin pairs with nearly identical daily returns across the whole market."""
    return twins.find_similar_coin_pairs(read_facts(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies per coin, net of fees, against buy-and-hold."""
    return backtest.backtest_crossover_strategies(read_facts(spark, data_dir))
