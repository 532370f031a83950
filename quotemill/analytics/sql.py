"""The results of `queries` restated in DuckDB SQL, which the tests compare them with."""

from quotemill.operators.sql import (
    CLOSES_WITH_RETURNS,
    DAILY_RETURNS,
    NORMALIZE_MISSING,
    PRICE_POINTS,
    PRICED,
    TIMED_QUOTES,
    daily_value,
)

_COIN_TIME_WINDOW = "PARTITION BY coin_id ORDER BY source_timestamp"
_DAILY_CLOSES_SQL = daily_value("price_usd")
_DAILY_MARKET_CAPS_SQL = daily_value("market_cap_usd")


def build_latest_quotes_sql(rows: str) -> str:
    """A query for each coin's most recent priced row among `rows`."""
    return f"""
    SELECT * FROM ({rows}) WHERE {PRICED}
    QUALIFY row_number() OVER ({_COIN_TIME_WINDOW} DESC, load_date DESC, price_usd DESC, market_cap_usd DESC,
                               volume_24h_usd DESC, coin_symbol DESC) = 1"""


COIN_SYMBOL_HISTORY = f"""
WITH symbols AS (
    SELECT coin_id, source_timestamp, max(coin_symbol) AS coin_symbol
    FROM ({TIMED_QUOTES}) WHERE coin_symbol IS NOT NULL GROUP BY ALL),
changes AS (SELECT * FROM symbols QUALIFY coin_symbol IS DISTINCT FROM lag(coin_symbol) OVER ({_COIN_TIME_WINDOW}))
SELECT coin_id, row_number() OVER coin::INT AS version_no, coin_symbol, source_timestamp AS valid_from,
       lead(source_timestamp) OVER coin AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW coin AS ({_COIN_TIME_WINDOW})"""

SYMBOL_COLLISIONS = """
WITH uses AS (
    SELECT lower(trim(coin_symbol, ' ')) AS symbol_key, coin_id,
           max(market_cap_usd) FILTER (isfinite(market_cap_usd)) AS peak_cap_usd
    FROM fact_market_data WHERE coin_id <> '' AND symbol_key <> '' GROUP BY ALL)
SELECT symbol_key, coin_id, count(*) OVER (PARTITION BY symbol_key) AS coins, peak_cap_usd,
       row_number() OVER (PARTITION BY symbol_key ORDER BY peak_cap_usd DESC, coin_id) = 1 AS is_largest
FROM uses QUALIFY coins > 1"""

LATEST_QUOTES = build_latest_quotes_sql(NORMALIZE_MISSING)

DAILY_CANDLES = f"""
SELECT * FROM (
    SELECT coin_id, source_timestamp::DATE AS quote_day, arg_min(price_usd, source_timestamp) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd,
           arg_max(price_usd, source_timestamp) AS close_usd, count(*) AS points
    FROM ({PRICE_POINTS}) GROUP BY ALL)
LEFT JOIN ({daily_value("volume_24h_usd", ">= 0")}) USING (coin_id, quote_day)"""

DAILY_PRICE_FILL = f"""
WITH closes AS ({_DAILY_CLOSES_SQL}),
calendar AS (
    SELECT coin_id, unnest(generate_series(min(quote_day), max(quote_day), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY coin_id)
SELECT calendar.coin_id, day AS quote_day, price_usd AS close_usd, (day - closes.quote_day)::INT AS age_days
FROM calendar ASOF JOIN closes ON calendar.coin_id = closes.coin_id AND day >= closes.quote_day"""

TIME_WEIGHTED_PRICE = f"""
WITH spans AS (
    SELECT *, least(lead(source_timestamp) OVER ({_COIN_TIME_WINDOW}), source_timestamp + INTERVAL 1 DAY) AS until
    FROM ({PRICE_POINTS})),
pieces AS (
    SELECT *, epoch_us(least(until, (quote_day + 1)::TIMESTAMP))
            - epoch_us(greatest(source_timestamp, quote_day::TIMESTAMP)) AS held
    FROM (SELECT *, source_timestamp::DATE + unnest([0, 1]) AS quote_day FROM spans))
SELECT coin_id, quote_day, sum(price_usd * held) / sum(held) AS average_usd, sum(held) / 1e6 AS covered_seconds
FROM pieces WHERE held > 0 GROUP BY ALL"""

PRICE_CHANGE_24H = f"""
WITH points AS (SELECT *, source_timestamp - INTERVAL 1 DAY AS target FROM ({PRICE_POINTS})),
candidates AS (
    SELECT p.*, unnest([earlier, later]) AS base
    FROM points p
    ASOF LEFT JOIN points earlier ON p.coin_id = earlier.coin_id AND p.target >= earlier.source_timestamp
    ASOF LEFT JOIN points later ON p.coin_id = later.coin_id AND p.target < later.source_timestamp),
distances AS (SELECT *, abs(epoch_us(base.source_timestamp) - epoch_us(target)) AS distance FROM candidates),
nearest AS (
    SELECT coin_id, source_timestamp, price_usd,
           first(base ORDER BY distance, base.source_timestamp) FILTER (distance <= 3600e6) AS base
    FROM distances GROUP BY ALL)
SELECT * EXCLUDE (base), base.source_timestamp AS base_timestamp, base.price_usd AS base_usd,
       price_usd / base_usd AS price_ratio
FROM nearest"""

CROSS_RATES = f"""
WITH points AS ({PRICE_POINTS}),
bases AS (SELECT coin_id FROM points GROUP BY coin_id ORDER BY count(*) DESC, coin_id LIMIT 2),
asked AS (SELECT *, unnest((SELECT list(coin_id) FROM bases)) AS base_id FROM points)
SELECT asked.coin_id, asked.source_timestamp, base_id, base.source_timestamp AS base_timestamp,
       asked.price_usd / base.price_usd AS cross_rate
FROM asked ASOF JOIN points base ON base_id = base.coin_id AND asked.source_timestamp >= base.source_timestamp
WHERE asked.coin_id <> base_id AND asked.source_timestamp <= base_timestamp + INTERVAL 1 DAY"""

ROLLING_PRICE_STATS = f"""
SELECT coin_id, quote_day, price_usd AS close_usd, log_return, avg(price_usd) OVER last_7 AS mean_7d_usd,
       avg(price_usd) OVER last_30 AS mean_30d_usd,
       stddev_samp(log_return) OVER last_30 * sqrt(365) AS volatility_30d
FROM ({CLOSES_WITH_RETURNS})
WINDOW last_7 AS (PARTITION BY coin_id ORDER BY quote_day RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY coin_id ORDER BY quote_day RANGE INTERVAL 29 DAYS PRECEDING)"""

MAX_DRAWDOWN = f"""
WITH points AS (
    SELECT *, max(price_usd) OVER ({_COIN_TIME_WINDOW}) AS peak, 1 - price_usd / peak AS fall FROM ({PRICE_POINTS})),
troughs AS (
    SELECT coin_id, fall AS drawdown, if(fall > 0, peak, NULL) AS top,
           if(fall > 0, source_timestamp, NULL) AS trough_at
    FROM points QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall DESC, source_timestamp) = 1)
SELECT coin_id, drawdown, min(source_timestamp) FILTER (price_usd = top) AS peak_at, trough_at,
       min(source_timestamp) FILTER (price_usd >= top AND source_timestamp > trough_at) AS recovered_at
FROM troughs JOIN points USING (coin_id) GROUP BY ALL"""

SUPPLY_CHANGES = f"""
WITH quotes AS (SELECT *, market_cap_usd / price_usd AS supply FROM fact_market_data WHERE {PRICED}),
daily AS (
    SELECT coin_id, source_timestamp::DATE AS quote_day, last(supply ORDER BY source_timestamp, supply) AS supply
    FROM quotes WHERE isfinite(supply) AND supply > 0 GROUP BY ALL),
around AS (
    SELECT *, list(supply) OVER (PARTITION BY coin_id ORDER BY quote_day ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS s
    FROM daily)
SELECT coin_id, quote_day, s[3] AS previous_supply, supply
FROM around
WHERE len(s) = 6 AND (list_min(s[4:]) / list_max(s[:3]) > 1.02 OR list_min(s[:3]) / list_max(s[4:]) > 1.02)"""

EMA_TREND = f"""
WITH RECURSIVE closes AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY quote_day) AS step FROM ({_DAILY_CLOSES_SQL})),
smoothed AS (
    SELECT *, price_usd AS ema_12, price_usd AS ema_26, 0e0 AS gain, 0e0 AS loss FROM closes WHERE step = 1
    UNION ALL
    SELECT c.*, ema_12 + (c.price_usd - ema_12) * 2 / 13, ema_26 + (c.price_usd - ema_26) * 2 / 27,
           (gain * 13 + greatest(c.price_usd - s.price_usd, 0)) / 14,
           (loss * 13 + greatest(s.price_usd - c.price_usd, 0)) / 14
    FROM smoothed s JOIN closes c ON c.coin_id = s.coin_id AND c.step = s.step + 1)
SELECT coin_id, quote_day, price_usd AS close_usd, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed"""

MARKET_CAP_RANKING = f"""
WITH ranked AS (
    SELECT quote_day, coin_id, market_cap_usd,
           rank() OVER (PARTITION BY quote_day ORDER BY market_cap_usd DESC)::INT AS cap_rank,
           market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY quote_day) AS cap_share
    FROM ({_DAILY_MARKET_CAPS_SQL}))
SELECT today.*, before.cap_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked before ON before.coin_id = today.coin_id AND before.quote_day = today.quote_day - 1"""

TOP_MOVERS = f"""
SELECT quote_day, if(price_ratio > 1, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY quote_day, direction
                          ORDER BY sign(1 - price_ratio) * price_ratio, coin_id)::INT AS place,
       coin_id, price_usd AS close_usd, price_ratio
FROM ({DAILY_RETURNS}) WHERE price_ratio <> 1 QUALIFY place <= 10"""

WEEKLY_LIQUIDITY = f"""
SELECT coin_id, date_trunc('week', quote_day)::DATE AS week_start, count(*)::INT AS volume_days,
       avg(volume_24h_usd) AS mean_volume_usd, median(volume_24h_usd / market_cap_usd) AS median_turnover
FROM ({daily_value("volume_24h_usd", ">= 0")}) LEFT JOIN ({_DAILY_MARKET_CAPS_SQL}) USING (coin_id, quote_day) GROUP BY ALL"""

CAP_WEIGHTED_INDEX = f"""
SELECT r.quote_day, count(*) AS members, sum(price_ratio * market_cap_usd) / sum(market_cap_usd) AS growth,
       100 * product(growth) OVER (ORDER BY r.quote_day) AS index_level
FROM ({DAILY_RETURNS}) r JOIN ({_DAILY_MARKET_CAPS_SQL}) c ON c.coin_id = r.coin_id AND c.quote_day = r.quote_day - 1
GROUP BY r.quote_day"""

CAPPED_INDEX_WEIGHTS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY quote_day) AS coins,
           market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY quote_day) AS raw_weight,
           coins - row_number() OVER smallest_first AS larger,
           (1 - larger / 10) / sum(market_cap_usd) OVER smallest_first AS scale
    FROM ({_DAILY_MARKET_CAPS_SQL})
    WINDOW smallest_first AS (PARTITION BY quote_day ORDER BY market_cap_usd, coin_id))
SELECT quote_day, coin_id, raw_weight,
       if(coins <= 10, 1 / coins, least(0.1, market_cap_usd * arg_min(scale, larger)
           FILTER (scale * market_cap_usd <= 0.1 + 1e-15) OVER (PARTITION BY quote_day))) AS capped_weight
FROM ranked"""

MARKET_BETA = f"""
WITH fits AS (
    SELECT coin_id, count(*) AS return_days, regr_slope(log_return, market) AS beta,
           regr_intercept(log_return, market) AS alpha,
           if(min(log_return) < max(log_return), regr_r2(log_return, market), NULL) AS r_squared
    FROM (SELECT *, avg(log_return) OVER (PARTITION BY quote_day) AS market FROM ({DAILY_RETURNS}))
    GROUP BY coin_id HAVING count(*) >= 30 AND min(market) < max(market))
SELECT coin_id, return_days, if(abs(beta) <= 1e-9, 0, beta) AS beta, if(abs(alpha) <= 1e-9, 0, alpha) AS alpha,
       if(r_squared <= 1e-9, 0, r_squared) AS r_squared
FROM fits"""

RETURN_CORRELATIONS = f"""
WITH members AS (SELECT DISTINCT watchlist_id, unnest(coin_ids) AS coin_id FROM watchlists),
pairs AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS shared_lists
    FROM members a JOIN members b ON a.watchlist_id = b.watchlist_id AND a.coin_id < b.coin_id GROUP BY ALL),
daily AS ({DAILY_RETURNS})
SELECT pairs.*, count(*) AS common_days,
       if(abs(corr(a.log_return, b.log_return)) <= 1e-9, 0, corr(a.log_return, b.log_return)) AS correlation
FROM pairs
JOIN daily a ON a.coin_id = coin_a
JOIN daily b ON b.coin_id = coin_b AND b.quote_day = a.quote_day
GROUP BY ALL
HAVING count(*) >= 30 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS one, unnest([coin_b, coin_a]) AS other
    FROM ({RETURN_CORRELATIONS}) WHERE correlation > 0.6),
reach AS (
    SELECT coin_id, coin_id AS reached FROM ({_DAILY_CLOSES_SQL})
    UNION
    SELECT coin_id, other FROM reach JOIN links ON one = reached)
SELECT coin_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY coin_id"""

CROSSOVER_BACKTEST = f"""
WITH histories AS (
    SELECT coin_id, list(price_usd ORDER BY quote_day) AS p FROM ({daily_value("price_usd")}) GROUP BY coin_id),
steps AS (
    SELECT *, unnest(range(slow_n, len(p))) AS n
    FROM histories, (VALUES (3), (5), (10)) fast(fast_n), (VALUES (20), (30), (50)) slow(slow_n)),
positions AS (
    SELECT *, list_avg(p[n - fast_n + 1:n]) > 1.000000001 * list_avg(p[n - slow_n + 1:n]) AS holds FROM steps),
traded AS (
    SELECT *, holds <> lag(holds, 1, false) OVER (PARTITION BY coin_id, fast_n, slow_n ORDER BY n) AS is_trade
    FROM positions)
SELECT coin_id, fast_n, slow_n, count(*) FILTER (is_trade) AS trades,
       product(if(holds, p[n + 1] / p[n], 1) * if(is_trade, 0.999, 1)) AS final_value,
       first(p[-1] / p[slow_n]) AS hold_value
FROM traded GROUP BY ALL"""
