"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a complete query over the lake tables registered as views
under their own names.  The test suite runs them with DuckDB next to the
Spark jobs and compares the results; they are written independently of the
Spark code, using window functions and ``list_reduce`` for the recursive
indicators.
"""

def staged_candles_from(candles: str) -> str:
    """Newest poll per candle over the candle rows of ``candles`` (a table or subquery)."""
    return f"""
SELECT coin_id, exchange, "interval", open_price, high_price, low_price, close_price, volume,
       candle_ts, fetched_at
FROM {candles}
WHERE coin_id IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL AND candle_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts
                           ORDER BY fetched_at DESC, id DESC) = 1
"""


STAGED_CANDLES = staged_candles_from("raw_ohlcv")

STAGED_PRICES = """
SELECT coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct,
       circulating_supply, fetched_at, CAST(fetched_at AS DATE) AS fetched_date
FROM raw_prices
WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(fetched_at AS DATE)
                           ORDER BY fetched_at DESC, id DESC) = 1
"""

COIN_DIMENSION = f"""
SELECT coin_id, symbol, name, CAST(NULL AS VARCHAR) AS category, CAST(0 AS INTEGER) AS rank,
       fetched_at AS last_updated
FROM ({STAGED_PRICES})
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC) = 1
"""

def daily_bars_from(candles: str) -> str:
    """Daily bars pooling every feed, over the candle rows of ``candles``."""
    return daily_bars_over(staged_candles_from(candles))


def daily_bars_over(staged: str) -> str:
    """Daily bars pooling every feed, over staged candles ``staged``."""
    return f"""
WITH s AS ({staged}),
r AS (
  SELECT *, CAST(candle_ts AS DATE) AS price_date,
         row_number() OVER (PARTITION BY coin_id, CAST(candle_ts AS DATE)
                            ORDER BY candle_ts ASC, exchange ASC, "interval" ASC) AS rf,
         row_number() OVER (PARTITION BY coin_id, CAST(candle_ts AS DATE)
                            ORDER BY candle_ts DESC, exchange ASC, "interval" ASC) AS rl
  FROM s)
SELECT coin_id, price_date,
       max(CASE WHEN rf = 1 THEN open_price END) AS open_price,
       max(CASE WHEN rl = 1 THEN close_price END) AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       avg(close_price) AS avg_price, sum(volume) AS volume,
       CAST(NULL AS DOUBLE) AS market_cap, CAST(NULL AS DOUBLE) AS price_change_pct
FROM r GROUP BY coin_id, price_date
"""


DAILY_BARS = daily_bars_from("raw_ohlcv")

DAILY_BARS_BY_FEED = f"""
WITH s AS ({STAGED_CANDLES}),
r AS (
  SELECT *, CAST(candle_ts AS DATE) AS price_date,
         row_number() OVER (PARTITION BY coin_id, exchange, "interval", CAST(candle_ts AS DATE)
                            ORDER BY candle_ts ASC) AS rf,
         row_number() OVER (PARTITION BY coin_id, exchange, "interval", CAST(candle_ts AS DATE)
                            ORDER BY candle_ts DESC) AS rl
  FROM s)
SELECT coin_id, exchange, "interval", price_date,
       max(CASE WHEN rf = 1 THEN open_price END) AS open_price,
       max(CASE WHEN rl = 1 THEN close_price END) AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       avg(close_price) AS avg_price, sum(volume) AS volume
FROM r GROUP BY coin_id, exchange, "interval", price_date
"""

def daily_indicators_from(candles: str) -> str:
    """``agg_daily`` rows over the candle rows of ``candles``."""
    return daily_indicators_over(daily_bars_from(candles))


def daily_indicators_over(bars_sql: str) -> str:
    """``agg_daily`` rows over daily bars ``bars_sql``."""
    return f"""
WITH bars AS ({bars_sql}),
b AS (
  SELECT coin_id, price_date AS date, high_price AS h, low_price AS l, close_price AS c, volume AS v
  FROM bars
  WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL),
l1 AS (
  SELECT *, lag(c) OVER w AS p1, lag(c, 7) OVER w AS p7, lag(c, 30) OVER w AS p30,
         (h + l + c) / 3.0 AS tp
  FROM b WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
l2 AS (
  SELECT *,
         CASE WHEN p1 IS NOT NULL AND p1 <> 0 AND isfinite(c / p1 - 1) THEN c / p1 - 1 END AS ret,
         CASE WHEN p1 IS NULL THEN 0.0 ELSE greatest(c - p1, 0.0) END AS gain,
         CASE WHEN p1 IS NULL THEN 0.0 ELSE greatest(p1 - c, 0.0) END AS loss
  FROM l1),
l3 AS (
  SELECT *,
    avg(c) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
    avg(c) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bb_mid,
    stddev_pop(c) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bb_sd,
    sum(tp * v) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS pv,
    sum(v) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS vs,
    avg(v) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS vm,
    stddev_samp(ret) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS vol_sd,
    list_reduce(list(c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                lambda e, x: e + (x - e) * 0.25) AS ema_7,
    list_reduce(list(gain) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                lambda s, x: s + (x - s) * (1.0 / 14.0)) AS up,
    list_reduce(list(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                lambda s, x: s + (x - s) * (1.0 / 14.0)) AS down
  FROM l2 WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
l4 AS (
  SELECT *,
    CASE WHEN vs <> 0 THEN pv / vs END AS vwap_raw,
    CASE WHEN vm <> 0 THEN vm END AS avg_volume
  FROM l3),
l5 AS (
  SELECT *,
    coalesce(last_value(vwap_raw IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS vwap
  FROM l4)
SELECT coin_id, date, tp AS avg_price, h AS max_price, l AS min_price, avg_volume,
       coalesce(vol_sd, 0.0) AS volatility,
       CAST(NULL AS DOUBLE) AS market_cap_dominance_pct, CAST(NULL AS INTEGER) AS fear_greed_score,
       sma_7, ema_7,
       CASE WHEN down = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + up / down) END AS rsi_14,
       bb_mid + 2.0 * bb_sd AS bb_upper, bb_mid AS bb_middle, bb_mid - 2.0 * bb_sd AS bb_lower,
       vwap,
       coalesce(v / avg_volume, 1.0) AS volume_spike,
       CASE WHEN p1 IS NULL THEN 0.0 WHEN p1 = 0 THEN (CASE WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)
            ELSE (c / p1 - 1.0) * 100.0 END AS price_change_1d_pct,
       CASE WHEN p7 IS NULL THEN 0.0 WHEN p7 = 0 THEN (CASE WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)
            ELSE (c / p7 - 1.0) * 100.0 END AS price_change_7d_pct,
       CASE WHEN p30 IS NULL THEN 0.0 WHEN p30 = 0 THEN (CASE WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)
            ELSE (c / p30 - 1.0) * 100.0 END AS price_change_30d_pct
FROM l5
"""


DAILY_INDICATORS = daily_indicators_from("raw_ohlcv")

RECENT_INDICATORS = f"""
SELECT * FROM ({DAILY_INDICATORS})
WHERE date >= DATE '2026-10-16' - INTERVAL 30 DAY
"""

TOP_MOVERS = f"""
WITH a AS ({DAILY_INDICATORS}),
latest AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) = 1),
d AS ({COIN_DIMENSION})
SELECT latest.coin_id, d.symbol, price_change_1d_pct AS price_change_24h_pct,
       volume_spike AS volume_spike_ratio, TIMESTAMP '2026-10-16 00:00:00' AS calculated_at
FROM latest JOIN d ON latest.coin_id = d.coin_id
ORDER BY price_change_1d_pct DESC NULLS FIRST, latest.coin_id ASC
LIMIT 10
"""

LATEST_PRICES = """
SELECT coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct,
       circulating_supply
FROM raw_prices WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, id DESC) = 1
"""

LATEST_SENTIMENT = """
SELECT id, run_id, value, value_classification, fetched_at FROM raw_sentiment
ORDER BY fetched_at DESC, id DESC LIMIT 1
"""

MARKET_SUMMARY = f"""
WITH p AS ({LATEST_PRICES}),
t AS (SELECT sum(market_cap_usd) AS total_market_cap, sum(volume_24h_usd) AS total_volume_24h,
             coalesce(max(CASE WHEN coin_id = 'aurelion' THEN market_cap_usd END), 0.0) AS lead_cap
      FROM p),
s AS (SELECT max(value) AS fear_greed_score FROM ({LATEST_SENTIMENT}))
SELECT total_market_cap,
       CASE WHEN total_market_cap IS NULL OR total_market_cap = 0 THEN NULL
            ELSE lead_cap * 100.0 / total_market_cap END AS btc_dominance_pct,
       total_volume_24h, fear_greed_score, TIMESTAMP '2026-10-16 00:00:00' AS calculated_at
FROM t, s
"""

VOLUME_BY_COIN = f"""
SELECT coin_id, volume_24h_usd FROM ({LATEST_PRICES}) WHERE volume_24h_usd IS NOT NULL
"""

COINS_BY_RANK = f"SELECT * FROM ({COIN_DIMENSION}) ORDER BY rank ASC NULLS LAST, coin_id"

LAST_REFRESH = f"""
SELECT max(last_updated) AS last_refresh, strftime(max(last_updated), '%b %d, %H:%M UTC') AS label
FROM ({COIN_DIMENSION})
"""

RECENT_CANDLES = f"""
SELECT coin_id, close_price, volume, candle_ts FROM ({STAGED_CANDLES})
WHERE candle_ts >= TIMESTAMP '2026-10-09 00:00:00'
"""

COIN_LIST = f"SELECT DISTINCT coin_id FROM ({RECENT_CANDLES}) ORDER BY coin_id"

RUN_AUDIT = """
WITH ids AS (
  SELECT DISTINCT run_id, 0 AS log, id FROM raw_prices
  UNION SELECT DISTINCT run_id, 1 AS log, id FROM raw_sentiment
  UNION SELECT DISTINCT run_id, 2 AS log, id FROM raw_ohlcv),
counts AS (SELECT run_id, count(*) AS records FROM ids WHERE id IS NOT NULL GROUP BY run_id),
runs AS (SELECT * FROM dag_runs WHERE run_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, ended_at DESC) = 1)
SELECT runs.run_id, started_at AS run_at,
       CASE state WHEN 'success' THEN 'SUCCESS' WHEN 'failed' THEN 'FAILED' ELSE 'RUNNING' END AS status,
       CAST(coalesce(records, 0) AS INTEGER) AS records_fetched,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs LEFT JOIN counts ON runs.run_id = counts.run_id
"""

RECENT_RUNS = f"""
SELECT * FROM ({RUN_AUDIT}) ORDER BY run_at DESC NULLS FIRST, run_id ASC LIMIT 20
"""

RUN_DURATION_TREND = f"""
SELECT run_id, run_at, duration_seconds, coalesce(status = 'SUCCESS', false) AS is_success
FROM ({RECENT_RUNS}) ORDER BY run_at, run_id
"""

SENTIMENT_LABELS = """
SELECT DISTINCT id, fetched_at, value,
       CASE WHEN value IS NULL THEN NULL WHEN value <= 25 THEN 'Extreme Fear' WHEN value <= 45 THEN 'Fear'
            WHEN value <= 55 THEN 'Neutral' WHEN value <= 75 THEN 'Greed' ELSE 'Extreme Greed' END AS label
FROM raw_sentiment
"""

DEDUP_RAW_CANDLES = "SELECT DISTINCT * FROM raw_ohlcv"

REPLAY_CANDLE_STAGING = """
WITH d AS (SELECT DISTINCT * FROM raw_ohlcv
           WHERE coin_id IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL AND candle_ts IS NOT NULL),
r AS (SELECT *,
        row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts ORDER BY fetched_at ASC, id DESC) AS rf,
        row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts ORDER BY fetched_at DESC, id DESC) AS rl
      FROM d)
SELECT f.coin_id, f.exchange, f."interval", f.open_price, f.high_price, f.low_price,
       l.close_price, l.volume, f.candle_ts, f.fetched_at
FROM r f JOIN r l USING (coin_id, exchange, "interval", candle_ts)
WHERE f.rf = 1 AND l.rl = 1
"""

REPLAY_PRICE_STAGING = """
WITH d AS (SELECT *, CAST(fetched_at AS DATE) AS fetched_date FROM raw_prices WHERE coin_id IS NOT NULL),
r AS (SELECT *,
        row_number() OVER (PARTITION BY coin_id, fetched_date ORDER BY fetched_at ASC, id DESC) AS rf,
        row_number() OVER (PARTITION BY coin_id, fetched_date ORDER BY fetched_at DESC, id DESC) AS rl
      FROM d)
SELECT f.coin_id, f.symbol, f.name, l.price_usd, l.market_cap_usd, l.volume_24h_usd,
       f.price_change_24h_pct, f.circulating_supply, f.fetched_at, f.fetched_date
FROM r f JOIN r l USING (coin_id, fetched_date)
WHERE f.rf = 1 AND l.rl = 1
"""

REPLAY_COIN_DIMENSION = """
WITH d AS (SELECT *, CAST(fetched_at AS DATE) AS fetched_date FROM raw_prices WHERE coin_id IS NOT NULL),
first_row AS (SELECT coin_id, symbol, name FROM d
              QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at ASC, id DESC) = 1),
last_day AS (SELECT coin_id, min(fetched_at) AS last_updated FROM d
             WHERE (coin_id, fetched_date) IN (SELECT coin_id, max(fetched_date) FROM d GROUP BY coin_id)
             GROUP BY coin_id)
SELECT first_row.coin_id, symbol, name, CAST(NULL AS VARCHAR) AS category, CAST(0 AS INTEGER) AS rank,
       last_updated
FROM first_row JOIN last_day USING (coin_id)
"""

CANDLE_QUALITY_REPORT = """
WITH per_id AS (
  SELECT run_id, id, count(*) AS n, any_value(open_price) AS o, any_value(high_price) AS h,
         any_value(low_price) AS l, any_value(close_price) AS c, any_value(volume) AS v
  FROM raw_ohlcv GROUP BY run_id, id)
SELECT run_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE coalesce(o <= 0, false) OR coalesce(h <= 0, false)
                                OR coalesce(l <= 0, false) OR coalesce(c <= 0, false)) AS BIGINT) AS nonpositive_rows,
       CAST(count(*) FILTER (WHERE h < l) AS BIGINT) AS inverted_rows,
       CAST(count(*) FILTER (WHERE h IS NOT NULL AND l IS NOT NULL AND (c < l OR c > h)) AS BIGINT) AS outside_rows,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zero_volume_rows
FROM per_id GROUP BY run_id
"""

LATE_CANDLE_REPORT = """
WITH d AS (
  SELECT DISTINCT run_id, id, candle_ts, fetched_at,
         CASE "interval" WHEN '1h' THEN 1 WHEN '4h' THEN 4 WHEN '1d' THEN 24 END AS hrs
  FROM raw_ohlcv),
late AS (SELECT * FROM d WHERE hrs IS NOT NULL AND fetched_at > candle_ts + to_hours(2 * hrs))
SELECT run_id, CAST(count(*) AS BIGINT) AS late_polls,
       max((epoch_us(fetched_at) - epoch_us(candle_ts + to_hours(hrs))) / 3.6e9) AS max_lateness_hours
FROM late GROUP BY run_id
"""

CANDLE_REVISIONS = """
WITH d AS (SELECT DISTINCT * FROM raw_ohlcv
           WHERE coin_id IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL AND candle_ts IS NOT NULL),
r AS (SELECT *,
        count(*) OVER k AS polls,
        row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts ORDER BY fetched_at ASC, id DESC) AS rf,
        row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts ORDER BY fetched_at DESC, id DESC) AS rl
      FROM d WINDOW k AS (PARTITION BY coin_id, exchange, "interval", candle_ts))
SELECT f.coin_id, f.exchange, f."interval", f.candle_ts, CAST(f.polls AS BIGINT) AS polls,
       f.close_price AS first_close, l.close_price AS last_close,
       f.close_price IS DISTINCT FROM l.close_price AS revised
FROM r f JOIN r l USING (coin_id, exchange, "interval", candle_ts)
WHERE f.rf = 1 AND l.rl = 1 AND f.polls >= 2
"""

CANDLE_GAPS = f"""
WITH s AS (
  SELECT coin_id, exchange, "interval", candle_ts,
         CASE "interval" WHEN '1h' THEN 1 WHEN '4h' THEN 4 WHEN '1d' THEN 24 END AS step
  FROM ({STAGED_CANDLES})),
f AS (SELECT coin_id, exchange, "interval", step, min(candle_ts) AS first_ts, max(candle_ts) AS last_ts
      FROM s WHERE step IS NOT NULL GROUP BY ALL),
slots AS (
  SELECT coin_id, exchange, "interval", first_ts + to_hours(k * step) AS missing_ts
  FROM f, range(1, CAST(ceil((epoch_us(last_ts) - epoch_us(first_ts)) / (3.6e9 * step)) AS BIGINT)) AS t(k))
SELECT * FROM slots
WHERE missing_ts < (SELECT max(candle_ts) FROM s WHERE s.coin_id = slots.coin_id AND s.exchange = slots.exchange
                    AND s."interval" = slots."interval")
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.coin_id = slots.coin_id AND s.exchange = slots.exchange
                  AND s."interval" = slots."interval" AND s.candle_ts = slots.missing_ts)
"""

SIGNALS = f"""
SELECT coin_id, date, rsi_14, volatility, volume_spike, avg_price, bb_upper, bb_lower,
  CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal,
  CASE WHEN volatility > 0.05 THEN 'HIGH' WHEN volatility < 0.02 THEN 'LOW' ELSE 'MODERATE' END AS volatility_level,
  CASE WHEN volume_spike > 2 THEN 'SPIKE!' WHEN volume_spike > 1.5 THEN 'ELEVATED' ELSE 'NORMAL' END AS volume_status,
  CASE WHEN bb_upper IS NULL OR bb_lower IS NULL OR bb_upper = 0 OR bb_lower = 0 OR NOT (bb_upper - bb_lower > 0)
       THEN 50.0 ELSE (avg_price - bb_lower) / (bb_upper - bb_lower) * 100.0 END AS band_position
FROM ({DAILY_INDICATORS})
"""

RSI_SIGNAL = f"SELECT coin_id, date, rsi_14, rsi_signal FROM ({SIGNALS})"
VOLATILITY_LEVEL = f"SELECT coin_id, date, volatility, volatility_level FROM ({SIGNALS})"
VOLUME_STATUS = f"SELECT coin_id, date, volume_spike, volume_status FROM ({SIGNALS})"
BAND_POSITION = f"""
SELECT coin_id, date, band_position,
       CASE WHEN band_position > 80 THEN 'NEAR UPPER' WHEN band_position < 20 THEN 'NEAR LOWER'
            ELSE 'MID RANGE' END AS band_label
FROM ({SIGNALS})
"""

SIGNAL_SUMMARY = f"""
SELECT coin_id, date, rsi_signal, volatility_level, volume_status, band_position,
       CASE WHEN band_position > 80 THEN 'NEAR UPPER' WHEN band_position < 20 THEN 'NEAR LOWER'
            ELSE 'MID RANGE' END AS band_label
FROM ({SIGNALS})
WHERE date >= DATE '2026-09-16'
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) = 1
"""

CHANGE_HEATMAP = f"""
SELECT coin_id, date, price_change_1d_pct AS change_pct FROM ({RECENT_INDICATORS})
WHERE price_change_1d_pct IS NOT NULL
"""

COIN_INDICATOR_SERIES = f"""
SELECT coin_id, date, avg_price, bb_upper, bb_middle, bb_lower, rsi_14, volume_spike,
       coalesce(volume_spike > 2, false) AS is_spike
FROM ({RECENT_INDICATORS}) WHERE coin_id = 'aurelion'
"""

# Reference SQL per job name.
BY_JOB = {
    "stage_candles": STAGED_CANDLES,
    "stage_prices": STAGED_PRICES,
    "load_coin_dimension": COIN_DIMENSION,
    "load_daily_bars": DAILY_BARS,
    "daily_bars_by_feed": DAILY_BARS_BY_FEED,
    "compute_daily_indicators": DAILY_INDICATORS,
    "recent_indicators": RECENT_INDICATORS,
    "refresh_top_movers": TOP_MOVERS,
    "latest_prices": LATEST_PRICES,
    "latest_sentiment": LATEST_SENTIMENT,
    "refresh_market_summary": MARKET_SUMMARY,
    "volume_by_coin": VOLUME_BY_COIN,
    "coins_by_rank": COINS_BY_RANK,
    "last_refresh": LAST_REFRESH,
    "recent_candles": RECENT_CANDLES,
    "coin_list": COIN_LIST,
    "log_run_audit": RUN_AUDIT,
    "recent_runs": RECENT_RUNS,
    "run_duration_trend": RUN_DURATION_TREND,
    "sentiment_labels": SENTIMENT_LABELS,
    "dedup_raw_candles": DEDUP_RAW_CANDLES,
    "replay_candle_staging": REPLAY_CANDLE_STAGING,
    "replay_price_staging": REPLAY_PRICE_STAGING,
    "replay_coin_dimension": REPLAY_COIN_DIMENSION,
    "candle_quality_report": CANDLE_QUALITY_REPORT,
    "late_candle_report": LATE_CANDLE_REPORT,
    "candle_revisions": CANDLE_REVISIONS,
    "candle_gaps": CANDLE_GAPS,
    "rsi_signal": RSI_SIGNAL,
    "volatility_level": VOLATILITY_LEVEL,
    "volume_status": VOLUME_STATUS,
    "band_position": BAND_POSITION,
    "signal_summary": SIGNAL_SUMMARY,
    "change_heatmap": CHANGE_HEATMAP,
    "coin_indicator_series": COIN_INDICATOR_SERIES,
}
# Streaming jobs end in the same rows as their batch counterparts.
BY_JOB.update({
    "stream_stage_candles": STAGED_CANDLES,
    "stream_daily_bars": DAILY_BARS,
    "stream_latest_prices": LATEST_PRICES,
    "stream_latest_sentiment": LATEST_SENTIMENT,
    "stream_run_audit": RUN_AUDIT,
})

DAILY_MARKET_BREADTH = f"""
SELECT date, count(*) AS coins,
       count(*) FILTER (WHERE price_change_1d_pct > 0) AS advancing,
       count(*) FILTER (WHERE price_change_1d_pct < 0) AS declining,
       count(*) FILTER (WHERE price_change_1d_pct = 0) AS unchanged,
       avg(price_change_1d_pct) FILTER (WHERE isfinite(price_change_1d_pct)) AS mean_change_pct
FROM ({DAILY_INDICATORS}) GROUP BY date ORDER BY date
"""

VENUE_PRICE_SPREAD = f"""
WITH c AS (SELECT * FROM ({STAGED_CANDLES}) WHERE "interval" = '1h' AND close_price > 0),
r AS (SELECT *, count(*) OVER k AS venues,
             row_number() OVER (PARTITION BY coin_id, candle_ts ORDER BY close_price ASC, exchange ASC) AS rl,
             row_number() OVER (PARTITION BY coin_id, candle_ts ORDER BY close_price DESC, exchange ASC) AS rh
      FROM c WINDOW k AS (PARTITION BY coin_id, candle_ts))
SELECT l.coin_id, l.candle_ts, l.venues, l.close_price AS min_close, l.exchange AS min_exchange,
       h.close_price AS max_close, h.exchange AS max_exchange,
       (h.close_price - l.close_price) / l.close_price * 100.0 AS spread_pct
FROM r l JOIN r h USING (coin_id, candle_ts)
WHERE l.rl = 1 AND h.rh = 1 AND l.venues >= 2
"""

LANDED_CANDLES = """
WITH p AS (
  SELECT run_id, symbol, "interval", fetched_at, body FROM candle_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
    AND json_array_length(body::JSON)
        = len(list_filter(json_extract(body::JSON, '$[*]'), lambda e: json_type(e) = 'ARRAY'))),
c AS (SELECT run_id, symbol, "interval", fetched_at, unnest(json_extract(body::JSON, '$[*]')) AS arr FROM p),
v AS (SELECT run_id, symbol, "interval", fetched_at, json_array_length(arr) AS n,
        [TRY_CAST(json_extract_string(arr, '$[' || i || ']') AS DOUBLE) FOR i IN range(6)] AS x
      FROM c),
ok AS (SELECT * FROM v WHERE n >= 6 AND len(list_filter(x, lambda e: e IS NOT NULL AND isfinite(e))) = 6),
pairs AS (SELECT symbol, min(coin_id) AS coin_id FROM coin_pairs GROUP BY symbol)
SELECT run_id, coalesce(pairs.coin_id, lower(ok.symbol)) AS coin_id, 'binance' AS exchange, "interval",
       x[2] AS open_price, x[3] AS high_price, x[4] AS low_price, x[5] AS close_price, x[6] AS volume,
       make_timestamp(CAST(x[1] AS BIGINT) * 1000) AS candle_ts, fetched_at
FROM ok LEFT JOIN pairs ON ok.symbol = pairs.symbol
"""

LANDED_PRICES = """
WITH p AS (SELECT run_id, fetched_at, body::JSON AS j FROM price_payloads
           WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
k AS (SELECT run_id, fetched_at, j, unnest(json_keys(j)) AS coin_id FROM p),
e AS (SELECT run_id, fetched_at, coin_id, json_extract(j, '$."' || coin_id || '"') AS v FROM k),
q AS (SELECT run_id, fetched_at, coin_id,
        [TRY_CAST(json_extract_string(v, '$.' || f) AS DOUBLE)
         FOR f IN ['usd', 'usd_market_cap', 'usd_24h_vol', 'usd_24h_change']] AS x
      FROM e WHERE json_type(v) = 'OBJECT'),
m AS (SELECT run_id, coin_id, body::JSON AS mj FROM metadata_payloads
      WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      QUALIFY row_number() OVER (PARTITION BY run_id, coin_id ORDER BY fetched_at DESC) = 1)
SELECT q.run_id, q.coin_id,
       CASE WHEN m.mj IS NULL THEN upper(left(q.coin_id, 3)) ELSE upper(coalesce(json_extract_string(m.mj, '$.symbol'), '')) END AS symbol,
       CASE WHEN m.mj IS NULL THEN upper(left(q.coin_id, 1)) || lower(substr(q.coin_id, 2)) ELSE json_extract_string(m.mj, '$.name') END AS name,
       CASE WHEN isfinite(x[1]) THEN x[1] END AS price_usd,
       CASE WHEN isfinite(x[2]) THEN x[2] END AS market_cap_usd,
       CASE WHEN isfinite(x[3]) THEN x[3] END AS volume_24h_usd,
       CASE WHEN isfinite(x[4]) THEN x[4] END AS price_change_24h_pct,
       CASE WHEN m.mj IS NOT NULL THEN TRY_CAST(json_extract_string(m.mj, '$.market_data.circulating_supply') AS DOUBLE) END AS circulating_supply,
       q.fetched_at
FROM q LEFT JOIN m ON q.run_id = m.run_id AND q.coin_id = m.coin_id
"""

LANDED_SENTIMENT = """
WITH p AS (SELECT run_id, fetched_at, body::JSON AS j FROM sentiment_payloads
           WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
d AS (SELECT run_id, fetched_at, json_extract(j, '$.data[0]') AS item FROM p
      WHERE json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') > 0),
v AS (SELECT run_id, fetched_at,
        CASE WHEN coalesce(json_type(item, '$.value'), 'NULL') = 'NULL' THEN 0
             WHEN regexp_full_match(trim(json_extract_string(item, '$.value')), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(json_extract_string(item, '$.value')) AS INTEGER) END AS value,
        coalesce(json_extract_string(item, '$.value_classification'), 'Unknown') AS value_classification
      FROM d WHERE json_type(item) = 'OBJECT')
SELECT run_id, value, value_classification, fetched_at FROM v WHERE value IS NOT NULL
"""

COIN_METADATA = """
SELECT run_id, coin_id, upper(coalesce(json_extract_string(j, '$.symbol'), '')) AS symbol,
       json_extract_string(j, '$.name') AS name,
       coalesce(json_extract_string(j, '$.categories[0]'), 'Unknown') AS category,
       TRY_CAST(json_extract_string(j, '$.market_cap_rank') AS INTEGER) AS rank,
       TRY_CAST(json_extract_string(j, '$.market_data.circulating_supply') AS DOUBLE) AS circulating_supply,
       fetched_at
FROM (SELECT *, body::JSON AS j FROM metadata_payloads
      WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
"""

# The raw candle log after landing: landed rows get ids above every raw id.
CANDLES_AFTER_LANDING = f"""(
SELECT id, run_id, coin_id, exchange, "interval", open_price, high_price, low_price, close_price,
       volume, candle_ts, fetched_at FROM raw_ohlcv
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM raw_ohlcv) + row_number() OVER () AS id, run_id, coin_id, exchange,
       "interval", open_price, high_price, low_price, close_price, volume, candle_ts, fetched_at
FROM ({LANDED_CANDLES}))"""

WAREHOUSE_INDICATORS = daily_indicators_from(CANDLES_AFTER_LANDING)

# Staged candles after one load of everything landed on top of the raw log:
# known candles keep all but close and volume.
CAUGHT_UP_CANDLES = f"""
WITH known AS ({STAGED_CANDLES}), newest AS ({staged_candles_from(CANDLES_AFTER_LANDING)})
SELECT n.coin_id, n.exchange, n."interval",
       CASE WHEN k.coin_id IS NULL THEN n.open_price ELSE k.open_price END AS open_price,
       CASE WHEN k.coin_id IS NULL THEN n.high_price ELSE k.high_price END AS high_price,
       CASE WHEN k.coin_id IS NULL THEN n.low_price ELSE k.low_price END AS low_price,
       n.close_price, n.volume, n.candle_ts, coalesce(k.fetched_at, n.fetched_at) AS fetched_at
FROM newest n LEFT JOIN known k ON n.coin_id = k.coin_id AND n.exchange = k.exchange
  AND n."interval" = k."interval" AND n.candle_ts = k.candle_ts
"""

CATCH_UP_INDICATORS = daily_indicators_over(daily_bars_over(CAUGHT_UP_CANDLES))

BY_JOB.update({
    "land_candle_payloads": LANDED_CANDLES,
    "land_price_payloads": LANDED_PRICES,
    "land_sentiment_payloads": LANDED_SENTIMENT,
    "ingest_coin_metadata": COIN_METADATA,
    "stream_land_candles": LANDED_CANDLES,
    "refresh_warehouse": WAREHOUSE_INDICATORS,
    "catch_up_warehouse": CATCH_UP_INDICATORS,
    "daily_market_breadth": DAILY_MARKET_BREADTH,
    "venue_price_spread": VENUE_PRICE_SPREAD,
})


def money_text_sql(x: str) -> str:
    """Large dollar amounts with T/B/M/K suffixes; '$' before the sign; NULL is 'N/A'."""
    return f"""CASE WHEN {x} IS NULL THEN 'N/A'
  WHEN abs({x}) >= 1e12 THEN '$' || format('{{:,.2f}}', {x} / 1e12) || 'T'
  WHEN abs({x}) >= 1e9 THEN '$' || format('{{:,.2f}}', {x} / 1e9) || 'B'
  WHEN abs({x}) >= 1e6 THEN '$' || format('{{:,.2f}}', {x} / 1e6) || 'M'
  WHEN abs({x}) >= 1e3 THEN '$' || format('{{:,.1f}}', {x} / 1e3) || 'K'
  ELSE '$' || format('{{:,.2f}}', {x}) END"""


def sentiment_label_sql(x: str) -> str:
    return f"""CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 25 THEN 'Extreme Fear' WHEN {x} <= 45 THEN 'Fear'
  WHEN {x} <= 55 THEN 'Neutral' WHEN {x} <= 75 THEN 'Greed' ELSE 'Extreme Greed' END"""


MARKET_OVERVIEW = f"""
WITH s AS ({MARKET_SUMMARY}), r AS ({LATEST_SENTIMENT})
SELECT {money_text_sql('s.total_market_cap')} AS total_market_cap_text,
       CASE WHEN s.btc_dominance_pct IS NULL THEN 'N/A' ELSE format('{{:.1f}}', s.btc_dominance_pct) || '%' END
         AS dominance_text,
       {money_text_sql('s.total_volume_24h')} AS total_volume_text,
       CAST(CASE WHEN r.id IS NOT NULL THEN r.value ELSE coalesce(s.fear_greed_score, 0) END AS INTEGER)
         AS fear_greed_value,
       CASE WHEN r.id IS NOT NULL THEN r.value_classification
            ELSE coalesce({sentiment_label_sql('s.fear_greed_score')}, 'N/A') END AS fear_greed_label
FROM s LEFT JOIN r ON true
"""

COIN_CARDS = f"""
SELECT coin_id, coalesce(upper(symbol), 'NONE') AS symbol_text, coalesce(name, 'None') AS name_text,
       CASE WHEN price_usd IS NULL THEN 'N/A'
            WHEN price_usd >= 1000 THEN '$' || format('{{:,.2f}}', price_usd)
            WHEN price_usd >= 1 THEN '$' || format('{{:.2f}}', price_usd)
            ELSE '$' || format('{{:.4f}}', price_usd) END AS price_text,
       CASE WHEN coalesce(price_change_24h_pct, 0) >= 0 THEN 'up' ELSE 'down' END AS direction,
       format('{{:.2f}}', abs(coalesce(price_change_24h_pct, 0))) || '%' AS change_text,
       {money_text_sql('market_cap_usd')} AS market_cap_text
FROM ({LATEST_PRICES})
"""

MOVER_ALERTS = f"""
SELECT coin_id, upper(symbol) AS symbol_text,
       CASE WHEN price_change_24h_pct >= 0 THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN isinf(price_change_24h_pct) THEN 'inf%'
            ELSE format('{{:.2f}}', abs(price_change_24h_pct)) || '%' END AS change_text,
       coalesce(volume_spike_ratio > 1.5, false) AS volume_alert
FROM ({TOP_MOVERS})
"""

RUN_HISTORY = f"""
SELECT run_id, strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_at_text, status, records_fetched,
       CASE WHEN duration_seconds IS NULL THEN 'N/A' ELSE format('{{:.1f}}', duration_seconds) || 's' END
         AS duration_text
FROM ({RECENT_RUNS})
"""

RUN_HEALTH = f"""
WITH r AS ({RECENT_RUNS}),
first_row AS (SELECT status, run_at FROM r ORDER BY run_at DESC NULLS FIRST, run_id LIMIT 1),
agg AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
               avg(duration_seconds) AS avg_duration, sum(records_fetched) AS total_records FROM r)
SELECT CAST(n AS INTEGER) AS total_runs, CAST(ok AS INTEGER) AS success_runs, 100.0 * ok / n AS success_rate,
       avg_duration, CAST(total_records AS BIGINT) AS total_records,
       first_row.status AS last_status, first_row.run_at AS last_run_at,
       CASE WHEN 100.0 * ok / n >= 80 THEN 'good' WHEN 100.0 * ok / n >= 50 THEN 'warning' ELSE 'bad' END AS tier
FROM agg, first_row WHERE n > 0
"""

COIN_OVERVIEW = f"""
WITH latest AS (SELECT * FROM ({SIGNALS}) QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) = 1)
SELECT d.coin_id, d.symbol, p.price_usd, p.price_change_24h_pct, latest.date AS latest_date,
       latest.rsi_signal, latest.volatility_level, latest.volume_status,
       CASE WHEN latest.coin_id IS NULL THEN NULL WHEN latest.band_position > 80 THEN 'NEAR UPPER'
            WHEN latest.band_position < 20 THEN 'NEAR LOWER' ELSE 'MID RANGE' END AS band_label
FROM ({COIN_DIMENSION}) d
LEFT JOIN ({LATEST_PRICES}) p ON d.coin_id = p.coin_id
LEFT JOIN latest ON d.coin_id = latest.coin_id
"""

COMPARE_COINS = f"""
WITH r AS ({RECENT_CANDLES}),
c AS (SELECT DISTINCT coin_id FROM r ORDER BY coin_id LIMIT 3)
SELECT coin_id, candle_ts, close_price FROM r WHERE coin_id IN (SELECT coin_id FROM c)
"""

PAYLOAD_REJECTS = """
WITH pr AS (
  SELECT run_id, fetched_at, http_status, body,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM price_payloads),
prices AS (
  SELECT 'price_payloads' AS source, run_id, CAST(NULL AS VARCHAR) AS subject, fetched_at, http_status,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN j IS NULL THEN 'unparseable'
              WHEN len(list_filter(json_keys(j), lambda k: json_type(json_extract(j, '$."' || k || '"')) = 'OBJECT')) = 0
              THEN 'empty' END AS reason
  FROM pr),
meta AS (
  SELECT 'metadata_payloads' AS source, run_id, coin_id AS subject, fetched_at, http_status,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN NOT (json_valid(body) AND json_type(body::JSON) = 'OBJECT') THEN 'unparseable' END AS reason
  FROM metadata_payloads),
se AS (
  SELECT run_id, fetched_at, http_status,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM sentiment_payloads),
se_item AS (
  SELECT *, CASE WHEN json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') > 0
                 THEN json_extract(j, '$.data[0]') END AS item FROM se),
sent AS (
  SELECT 'sentiment_payloads' AS source, run_id, CAST(NULL AS VARCHAR) AS subject, fetched_at, http_status,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN j IS NULL THEN 'unparseable'
              WHEN item IS NULL OR json_type(item) <> 'OBJECT' THEN 'empty'
              WHEN coalesce(json_type(item, '$.value'), 'NULL') = 'NULL' THEN NULL
              WHEN regexp_full_match(trim(json_extract_string(item, '$.value')), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(json_extract_string(item, '$.value')) AS INTEGER) IS NOT NULL THEN NULL
              ELSE 'empty' END AS reason
  FROM se_item),
ca AS (
  SELECT run_id, symbol, fetched_at, http_status,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                   AND json_array_length(body::JSON)
                       = len(list_filter(json_extract(body::JSON, '$[*]'), lambda e: json_type(e) = 'ARRAY'))
              THEN json_extract(body::JSON, '$[*]') END AS arrs
  FROM candle_payloads),
cand AS (
  SELECT 'candle_payloads' AS source, run_id, symbol AS subject, fetched_at, http_status,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN arrs IS NULL THEN 'unparseable'
              WHEN len(list_filter(arrs, lambda a: json_array_length(a) >= 6 AND len(list_filter(
                     [TRY_CAST(json_extract_string(a, '$[' || i || ']') AS DOUBLE) FOR i IN range(6)],
                     lambda e: e IS NOT NULL AND isfinite(e))) = 6)) = 0 THEN 'empty' END AS reason
  FROM ca)
SELECT * FROM prices WHERE reason IS NOT NULL
UNION ALL SELECT * FROM meta WHERE reason IS NOT NULL
UNION ALL SELECT * FROM sent WHERE reason IS NOT NULL
UNION ALL SELECT * FROM cand WHERE reason IS NOT NULL
"""

LANDING_TABLES = ("price_payloads", "metadata_payloads", "sentiment_payloads", "candle_payloads")


def over_distinct_responses(sql: str) -> str:
    """``sql`` with equal rows of a landing table read as one."""
    for table in LANDING_TABLES:
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT DISTINCT * FROM {table})")
    return sql


# What landing appends and rejects for each run, and the candles that gave no row.
LANDING_COUNTS = over_distinct_responses(f"""
WITH every AS (
  SELECT run_id FROM price_payloads UNION ALL SELECT run_id FROM metadata_payloads
  UNION ALL SELECT run_id FROM sentiment_payloads UNION ALL SELECT run_id FROM candle_payloads),
arrays AS (
  SELECT run_id, sum(json_array_length(body::JSON)) AS n FROM candle_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
    AND json_array_length(body::JSON)
        = len(list_filter(json_extract(body::JSON, '$[*]'), lambda e: json_type(e) = 'ARRAY'))
  GROUP BY run_id),
runs AS (SELECT run_id, count(*) AS responses FROM every GROUP BY run_id),
bad AS (SELECT run_id, count(*) AS n FROM ({PAYLOAD_REJECTS}) GROUP BY run_id),
p AS (SELECT run_id, count(*) AS n FROM ({LANDED_PRICES}) GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM ({LANDED_SENTIMENT}) GROUP BY run_id),
c AS (SELECT run_id, count(*) AS n FROM ({LANDED_CANDLES}) GROUP BY run_id)
SELECT run_id, responses, coalesce(bad.n, 0) AS rejected, coalesce(p.n, 0) AS price_rows,
       coalesce(s.n, 0) AS sentiment_rows, coalesce(c.n, 0) AS candle_rows,
       CAST(coalesce(arrays.n, 0) - coalesce(c.n, 0) AS BIGINT) AS dropped_candles
FROM runs LEFT JOIN bad USING (run_id) LEFT JOIN p USING (run_id) LEFT JOIN s USING (run_id)
     LEFT JOIN c USING (run_id) LEFT JOIN arrays USING (run_id)
""")

# Size and newest time of each dashboard dataset, over the raw logs and everything landed.
PUBLISHED_DATASETS = f"""
WITH price AS (
  SELECT coin_id, fetched_at FROM raw_prices WHERE coin_id IS NOT NULL
  UNION ALL SELECT coin_id, fetched_at FROM ({LANDED_PRICES}) WHERE coin_id IS NOT NULL),
reading AS (SELECT fetched_at FROM raw_sentiment UNION ALL SELECT fetched_at FROM ({LANDED_SENTIMENT})),
candle AS (SELECT coin_id, candle_ts FROM ({staged_candles_from(CANDLES_AFTER_LANDING)})
           WHERE candle_ts >= TIMESTAMP '2026-10-09 00:00:00'),
indicator AS (SELECT coin_id, date FROM ({WAREHOUSE_INDICATORS})),
mover AS (SELECT DISTINCT coin_id FROM indicator WHERE coin_id IN (SELECT coin_id FROM price) LIMIT 10),
run AS (SELECT run_id, max(started_at) AS run_at FROM dag_runs GROUP BY run_id
        ORDER BY run_at DESC NULLS FIRST, run_id LIMIT 20)
SELECT 'market_summary' AS dataset, 1 AS row_count, NULL AS coin_count, TIMESTAMP '2026-10-16 00:00:00' AS newest
UNION ALL SELECT 'top_movers', count(*), count(*), CASE WHEN count(*) > 0 THEN TIMESTAMP '2026-10-16 00:00:00' END FROM mover
UNION ALL SELECT 'coin_prices', count(DISTINCT coin_id), count(DISTINCT coin_id), NULL FROM price
UNION ALL SELECT 'price_analysis', count(*), count(DISTINCT coin_id), max(candle_ts) FROM candle
UNION ALL SELECT 'daily_indicators', count(*), count(DISTINCT coin_id), CAST(max(date) AS TIMESTAMP)
          FROM indicator WHERE date >= DATE '2026-09-16'
UNION ALL SELECT 'pipeline_runs', count(*), NULL, max(run_at) FROM run
UNION ALL SELECT 'coins_meta', count(DISTINCT coin_id), count(DISTINCT coin_id), max(fetched_at) FROM price
UNION ALL SELECT 'sentiment', least(count(*), 1), NULL, max(fetched_at) FROM reading
"""

# Stored ids that no pair maps to, with the only coin whose symbol fits.
UNMAPPED_COINS = """
WITH stored AS (
  SELECT coin_id AS stored_id, count(DISTINCT id) AS candle_rows FROM raw_ohlcv
  WHERE coin_id NOT IN (SELECT coin_id FROM coin_pairs WHERE coin_id IS NOT NULL) GROUP BY coin_id),
fit AS (
  SELECT stored_id, count(DISTINCT p.coin_id) AS candidates, min(p.coin_id) AS coin_id
  FROM stored JOIN raw_prices p ON p.symbol <> '' AND lower(p.symbol || 'USDT') = lower(stored_id) GROUP BY stored_id)
SELECT stored_id, CASE WHEN candidates = 1 THEN coin_id END AS coin_id, coalesce(candidates, 0) AS candidates, candle_rows
FROM stored LEFT JOIN fit USING (stored_id)
"""

BY_JOB.update({
    "repair_unmapped_coins": UNMAPPED_COINS,
    "publish_dashboard": PUBLISHED_DATASETS,
    "land_new_responses": LANDING_COUNTS,
    "market_overview": MARKET_OVERVIEW,
    "coin_cards": COIN_CARDS,
    "mover_alerts": MOVER_ALERTS,
    "run_history": RUN_HISTORY,
    "run_health": RUN_HEALTH,
    "coin_overview": COIN_OVERVIEW,
    "compare_coins": COMPARE_COINS,
    "payload_rejects": PAYLOAD_REJECTS,
})


# Staged candles after the raw log (batch zero) and then one batch per landed
# run, in order of the run's first fetch time, each staged with the partial
# update: open, high, low and fetched_at stay as the key's first batch left
# them; close and volume follow the newest poll overall.
STREAM_STAGED_CANDLES = f"""
WITH landed AS ({LANDED_CANDLES}),
run_first AS (
  SELECT run_id, min(fetched_at) AS first_ts FROM (
    SELECT run_id, fetched_at FROM price_payloads UNION ALL SELECT run_id, fetched_at FROM metadata_payloads
    UNION ALL SELECT run_id, fetched_at FROM sentiment_payloads
    UNION ALL SELECT run_id, fetched_at FROM candle_payloads) GROUP BY run_id),
polls AS (
  SELECT id, coin_id, exchange, "interval", open_price, high_price, low_price, close_price, volume,
         candle_ts, fetched_at, 0 AS batch_group, CAST(NULL AS TIMESTAMP) AS batch_ts, '' AS batch_run
  FROM raw_ohlcv
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM raw_ohlcv) + row_number() OVER () AS id, coin_id, exchange,
         "interval", open_price, high_price, low_price, close_price, volume, candle_ts, fetched_at,
         1 AS batch_group, run_first.first_ts AS batch_ts, landed.run_id AS batch_run
  FROM landed JOIN run_first ON landed.run_id = run_first.run_id),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts
                       ORDER BY batch_group, batch_ts, batch_run, fetched_at DESC, id DESC) AS rf,
    row_number() OVER (PARTITION BY coin_id, exchange, "interval", candle_ts
                       ORDER BY fetched_at DESC, id DESC) AS rl
  FROM polls
  WHERE coin_id IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL AND candle_ts IS NOT NULL)
SELECT f.coin_id, f.exchange, f."interval", f.open_price, f.high_price, f.low_price,
       l.close_price, l.volume, f.candle_ts, f.fetched_at
FROM ranked f JOIN ranked l USING (coin_id, exchange, "interval", candle_ts)
WHERE f.rf = 1 AND l.rl = 1
"""

STREAM_WAREHOUSE_INDICATORS = daily_indicators_over(daily_bars_over(STREAM_STAGED_CANDLES))

BY_JOB["refresh_stream"] = STREAM_WAREHOUSE_INDICATORS

COIN_RANK_HISTORY = f"""
WITH d AS (SELECT *, CAST(fetched_at AS DATE) AS date FROM ({COIN_METADATA}) WHERE coin_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(fetched_at AS DATE)
                                      ORDER BY fetched_at DESC, run_id DESC) = 1)
SELECT coin_id, date, symbol, name, category, rank,
       lag(rank) OVER (PARTITION BY coin_id ORDER BY date) AS previous_rank,
       lag(rank) OVER (PARTITION BY coin_id ORDER BY date) - rank AS rank_change
FROM d
"""

BY_JOB["coin_rank_history"] = COIN_RANK_HISTORY

DESK_RUN_HEALTH = """
WITH r AS (
  SELECT DISTINCT ON (run_id) run_id, state, started_at, ended_at,
         split_part(run_id, '__', 1) AS desk, split_part(run_id, '__', 2) AS kind,
         CASE WHEN split_part(run_id, '__', 2) = 'scheduled'
              THEN strptime(left(split_part(run_id, '__', 3), 19), '%Y-%m-%dT%H:%M:%S') END AS scheduled_hour
  FROM dag_runs WHERE run_id IS NOT NULL),
a AS (
  SELECT desk, count(*) AS runs, count(*) FILTER (WHERE kind = 'scheduled') AS scheduled_runs,
         count(*) FILTER (WHERE kind = 'manual') AS manual_runs,
         count(*) FILTER (WHERE state = 'success') AS success_runs,
         count(*) FILTER (WHERE state = 'failed') AS failed_runs,
         count(*) FILTER (WHERE state NOT IN ('success', 'failed')) AS running_runs,
         avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS avg_duration,
         min(scheduled_hour) AS first_hour, max(scheduled_hour) AS last_hour,
         count(DISTINCT scheduled_hour) AS scheduled_hours
  FROM r GROUP BY desk)
SELECT desk, runs, scheduled_runs, manual_runs, success_runs, failed_runs, running_runs,
       success_runs * 100.0 / runs AS success_rate, avg_duration, first_hour, last_hour,
       CAST(coalesce((epoch(last_hour) - epoch(first_hour)) / 3600 + 1 - scheduled_hours, 0) AS BIGINT) AS missed_hours
FROM a
"""

BY_JOB["desk_run_health"] = DESK_RUN_HEALTH

FEED_COVERAGE = f"""
WITH s AS (SELECT coin_id, exchange, "interval", candle_ts,
                  CASE "interval" WHEN '1h' THEN 1 WHEN '4h' THEN 4 WHEN '1d' THEN 24 END AS step
           FROM ({STAGED_CANDLES})),
f AS (SELECT coin_id, exchange, "interval", any_value(step) AS step, min(candle_ts) AS first_ts,
             max(candle_ts) AS last_ts
      FROM s WHERE step IS NOT NULL GROUP BY coin_id, exchange, "interval"),
slots AS (SELECT coin_id, exchange, "interval", CAST(first_ts + to_hours(k * step) AS DATE) AS date
          FROM f, range(0, CAST((epoch(last_ts) - epoch(first_ts)) / (3600 * step) AS BIGINT) + 1) AS t(k)),
expected AS (SELECT coin_id, exchange, "interval", date, count(*) AS expected_slots FROM slots GROUP BY ALL),
days AS (SELECT coin_id, exchange, "interval", CAST(d AS DATE) AS date
         FROM f, generate_series(CAST(first_ts AS DATE), CAST(last_ts AS DATE), INTERVAL 1 DAY) AS g(d)),
captured AS (SELECT s.coin_id, s.exchange, s."interval", CAST(s.candle_ts AS DATE) AS date, count(*) AS captured_slots
             FROM s JOIN f USING (coin_id, exchange, "interval")
             WHERE (epoch(s.candle_ts) - epoch(f.first_ts)) % (3600 * f.step) = 0
             GROUP BY ALL)
SELECT days.coin_id, days.exchange, days."interval", days.date,
       CAST(coalesce(expected_slots, 0) AS BIGINT) AS expected_slots,
       CAST(coalesce(captured_slots, 0) AS BIGINT) AS captured_slots,
       CASE WHEN coalesce(expected_slots, 0) > 0 THEN coalesce(captured_slots, 0) * 100.0 / expected_slots END
         AS coverage_pct
FROM days
LEFT JOIN expected USING (coin_id, exchange, "interval", date)
LEFT JOIN captured USING (coin_id, exchange, "interval", date)
"""

BY_JOB["feed_coverage"] = FEED_COVERAGE

BACKTEST_SIGNALS = f"""
WITH bars AS (
  SELECT coin_id, price_date AS date, close_price,
         lead(close_price, 1) OVER w AS next_1, lead(close_price, 7) OVER w AS next_7
  FROM ({DAILY_BARS})
  WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
  WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)),
labelled AS (
  SELECT s.*, p.band_label FROM ({SIGNALS}) s JOIN ({BAND_POSITION}) p ON s.coin_id = p.coin_id AND s.date = p.date),
seen AS (
  SELECT l.*, h.horizon, 100.0 * (CASE h.horizon WHEN 1 THEN next_1 ELSE next_7 END / close_price - 1) AS change
  FROM labelled l JOIN bars b ON l.coin_id = b.coin_id AND l.date = b.date
  CROSS JOIN (VALUES (1), (7)) h(horizon) WHERE close_price > 0),
named AS (
  SELECT 'rsi_signal' AS signal, rsi_signal AS label, horizon, change FROM seen
  UNION ALL SELECT 'volatility_level', volatility_level, horizon, change FROM seen
  UNION ALL SELECT 'volume_status', volume_status, horizon, change FROM seen
  UNION ALL SELECT 'band_label', band_label, horizon, change FROM seen)
SELECT signal, label, horizon, count(*) AS observations, avg(change) AS avg_return_pct,
       100.0 * count(*) FILTER (change > 0) / count(*) AS positive_pct
FROM named WHERE change IS NOT NULL GROUP BY signal, label, horizon
"""

DAILY_CONTEXT = f"""
WITH caps AS ({STAGED_PRICES}),
totals AS (SELECT fetched_date, sum(market_cap_usd) AS total FROM caps GROUP BY fetched_date),
scores AS (SELECT CAST(fetched_at AS DATE) AS day, value FROM raw_sentiment
           QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, id DESC) = 1)
SELECT b.coin_id, b.price_date AS date, c.market_cap_usd AS market_cap,
       100.0 * c.market_cap_usd / nullif(t.total, 0) AS market_cap_dominance_pct, s.value AS fear_greed_score
FROM ({DAILY_BARS}) b
LEFT JOIN caps c ON c.coin_id = b.coin_id AND c.fetched_date = b.price_date
LEFT JOIN totals t ON t.fetched_date = b.price_date
LEFT JOIN scores s ON s.day = b.price_date
"""

SECTOR_REPORT = f"""
WITH m AS (SELECT coin_id, category FROM ({COIN_METADATA})
           QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, category) = 1)
SELECT coalesce(m.category, 'Unknown') AS category, count(*) AS coins, sum(market_cap_usd) AS total_market_cap,
       sum(volume_24h_usd) AS total_volume_24h,
       sum(price_change_24h_pct * market_cap_usd)
         / nullif(sum(market_cap_usd) FILTER (price_change_24h_pct IS NOT NULL), 0) AS price_change_24h_pct
FROM ({LATEST_PRICES}) p LEFT JOIN m ON p.coin_id = m.coin_id GROUP BY 1
"""

BY_JOB.update({
    "backtest_signals": BACKTEST_SIGNALS,
    "fill_daily_context": DAILY_CONTEXT,
    "refresh_sector_report": SECTOR_REPORT,
})
