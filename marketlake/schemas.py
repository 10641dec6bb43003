"""Spark schemas of every lake table and landed payload.

Tables are always read with these schemas; nothing is inferred.  Times are
``timestamp_ntz`` holding UTC wall-clock values.
"""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_OHLCV = _struct(
    ("id", _L), ("run_id", _S), ("coin_id", _S), ("exchange", _S), ("interval", _S),
    ("open_price", _D), ("high_price", _D), ("low_price", _D), ("close_price", _D),
    ("volume", _D), ("candle_ts", _TS), ("fetched_at", _TS),
)

RAW_PRICES = _struct(
    ("id", _L), ("run_id", _S), ("coin_id", _S), ("symbol", _S), ("name", _S),
    ("price_usd", _D), ("market_cap_usd", _D), ("volume_24h_usd", _D),
    ("price_change_24h_pct", _D), ("circulating_supply", _D), ("fetched_at", _TS),
)

RAW_SENTIMENT = _struct(
    ("id", _L), ("run_id", _S), ("value", _I), ("value_classification", _S), ("fetched_at", _TS),
)

PRICE_PAYLOADS = _struct(("run_id", _S), ("fetched_at", _TS), ("http_status", _I), ("body", _S))
METADATA_PAYLOADS = _struct(
    ("run_id", _S), ("coin_id", _S), ("fetched_at", _TS), ("http_status", _I), ("body", _S),
)
SENTIMENT_PAYLOADS = _struct(("run_id", _S), ("fetched_at", _TS), ("http_status", _I), ("body", _S))
CANDLE_PAYLOADS = _struct(
    ("run_id", _S), ("symbol", _S), ("interval", _S), ("fetched_at", _TS),
    ("http_status", _I), ("body", _S),
)

COIN_PAIRS = _struct(("symbol", _S), ("coin_id", _S))
DAG_RUNS = _struct(("run_id", _S), ("started_at", _TS), ("ended_at", _TS), ("state", _S))

STG_PRICES = _struct(
    ("coin_id", _S), ("symbol", _S), ("name", _S), ("price_usd", _D), ("market_cap_usd", _D),
    ("volume_24h_usd", _D), ("price_change_24h_pct", _D), ("circulating_supply", _D),
    ("fetched_at", _TS), ("fetched_date", _DATE),
)

STG_OHLCV = _struct(
    ("coin_id", _S), ("exchange", _S), ("interval", _S), ("open_price", _D), ("high_price", _D),
    ("low_price", _D), ("close_price", _D), ("volume", _D), ("candle_ts", _TS), ("fetched_at", _TS),
)

# Staged candles with the id of the poll each one holds, for incremental merges.
STG_OHLCV_POLLS = T.StructType(STG_OHLCV.fields + [T.StructField("poll_id", _L, True)])

FACT_PRICES = _struct(
    ("coin_id", _S), ("price_date", _DATE), ("open_price", _D), ("close_price", _D),
    ("high_price", _D), ("low_price", _D), ("avg_price", _D), ("volume", _D),
    ("market_cap", _D), ("price_change_pct", _D),
)

LATEST_PRICES = _struct(
    ("coin_id", _S), ("symbol", _S), ("name", _S), ("price_usd", _D), ("market_cap_usd", _D),
    ("volume_24h_usd", _D), ("price_change_24h_pct", _D), ("circulating_supply", _D),
)

DIM_COINS = _struct(
    ("coin_id", _S), ("symbol", _S), ("name", _S), ("category", _S), ("rank", _I),
    ("last_updated", _TS),
)

AGG_DAILY = _struct(
    ("coin_id", _S), ("date", _DATE), ("avg_price", _D), ("max_price", _D), ("min_price", _D),
    ("avg_volume", _D), ("volatility", _D), ("market_cap_dominance_pct", _D),
    ("fear_greed_score", _I), ("sma_7", _D), ("ema_7", _D), ("rsi_14", _D), ("bb_upper", _D),
    ("bb_middle", _D), ("bb_lower", _D), ("vwap", _D), ("volume_spike", _D),
    ("price_change_1d_pct", _D), ("price_change_7d_pct", _D), ("price_change_30d_pct", _D),
)

RPT_TOP_MOVERS = _struct(
    ("coin_id", _S), ("symbol", _S), ("price_change_24h_pct", _D), ("volume_spike_ratio", _D),
    ("calculated_at", _TS),
)

RPT_MARKET_SUMMARY = _struct(
    ("total_market_cap", _D), ("btc_dominance_pct", _D), ("total_volume_24h", _D),
    ("fear_greed_score", _I), ("calculated_at", _TS),
)

PIPELINE_AUDIT = _struct(
    ("run_id", _S), ("run_at", _TS), ("status", _S), ("records_fetched", _I),
    ("duration_seconds", _D),
)

# Internal bookkeeping of warehouses and streaming sinks.
ID_RANGES = _struct(("log", _S), ("batch", _S), ("first_id", _L), ("last_id", _L))
LANDED_RESPONSES = _struct(
    ("source", _S), ("run_id", _S), ("response", _S), ("reason", _S), ("rows", _L), ("dropped", _L), ("batch", _S))
REJECTED_RESPONSES = _struct(
    ("source", _S), ("run_id", _S), ("subject", _S), ("fetched_at", _TS), ("http_status", _I), ("reason", _S),
    ("body", _S), ("batch", _S))
LANDING_COUNTS = _struct(
    ("run_id", _S), ("responses", _L), ("rejected", _L), ("price_rows", _L), ("sentiment_rows", _L),
    ("candle_rows", _L), ("dropped_candles", _L))
RUN_COUNTS = _struct(("run_id", _S), ("records", _L), ("batch", _L))
COUNTED_IDS = _struct(("run_id", _S), ("log", _I), ("id", _L), ("fetched_date", _DATE), ("batch", _I))
AUDIT_DATED = T.StructType(PIPELINE_AUDIT.fields + [T.StructField("run_date", _DATE, True)])
STG_OHLCV_STATE = T.StructType(STG_OHLCV.fields + [
    T.StructField("last_ts", _TS, True), T.StructField("last_id", _L, True),
    T.StructField("candle_date", _DATE, True)])
STG_PRICES_STATE = T.StructType(STG_PRICES.fields + [
    T.StructField("last_ts", _TS, True), T.StructField("last_id", _L, True)])
STG_OHLCV_POLLS_DATED = T.StructType(STG_OHLCV.fields + [
    T.StructField("poll_id", _L, True), T.StructField("candle_date", _DATE, True)])

UNMAPPED_COINS = _struct(("stored_id", _S), ("coin_id", _S), ("candidates", _L), ("candle_rows", _L))


def with_coin_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("coin_bucket", _I, True)])


def with_landing_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("landing_batch", _S, True)])


# Schemas of the tables a lake directory holds, by table name.
TABLES = {
    "raw_ohlcv": RAW_OHLCV,
    "raw_prices": RAW_PRICES,
    "raw_sentiment": RAW_SENTIMENT,
    "price_payloads": PRICE_PAYLOADS,
    "metadata_payloads": METADATA_PAYLOADS,
    "sentiment_payloads": SENTIMENT_PAYLOADS,
    "candle_payloads": CANDLE_PAYLOADS,
    "coin_pairs": COIN_PAIRS,
    "dag_runs": DAG_RUNS,
    "stg_prices": STG_PRICES,
    "stg_ohlcv": STG_OHLCV,
    "stg_ohlcv_polls": STG_OHLCV_POLLS,
    "fact_prices": FACT_PRICES,
    "dim_coins": DIM_COINS,
    "agg_daily": AGG_DAILY,
    "rpt_top_movers": RPT_TOP_MOVERS,
    "rpt_market_summary": RPT_MARKET_SUMMARY,
    "pipeline_audit": PIPELINE_AUDIT,
    "latest_sentiment": RAW_SENTIMENT,
    "latest_prices": LATEST_PRICES,
    "landing_counts": LANDING_COUNTS,
    "unmapped_coins": UNMAPPED_COINS,
}


def column_names(schema):
    return [f.name for f in schema.fields]
