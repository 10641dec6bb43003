"""Staging and modelling: raw logs to staged rows, the coin dimension and daily bars.

* ``stage_prices`` / ``stage_candles`` -- newest observation per key, which
  is what staging into an empty table stores.
* ``replay_*`` -- what the hourly job leaves behind when it stages run after
  run with partial upserts: columns frozen at a key's first load come from
  its oldest observation, refreshed columns from its newest.  The result is
  computed in one aggregation instead of replaying runs one by one.
* ``coin_dimension`` -- newest symbol and name per coin.
* ``daily_bars`` / ``daily_bars_by_feed`` -- one bar per coin and day,
  pooling all venues and intervals or keeping each feed apart.

All aggregations are hash-partitioned on their keys and combine partially
before the shuffle, so a hot coin does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timecols import seconds_of_day
from marketlake.operators.keyed import latest_by, newest_first
from marketlake.schemas import DIM_COINS, FACT_PRICES, STG_OHLCV, STG_PRICES, column_names

CANDLE_KEY = ["coin_id", "exchange", "interval", "candle_ts"]
PRICE_KEY = ["coin_id", "fetched_date"]
# Columns a staged price row refreshes on a later load of the same day.
PRICE_REFRESHED = ["price_usd", "market_cap_usd", "volume_24h_usd"]
# Columns a staged candle refreshes on a later poll.
CANDLE_REFRESHED = ["close_price", "volume"]


def _not_null(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def with_fetched_date(raw_prices: DataFrame) -> DataFrame:
    return raw_prices.withColumn("fetched_date", F.to_date("fetched_at"))


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Newest raw price row per (coin_id, fetched_date), ties by greater id."""
    df = with_fetched_date(_not_null(raw_prices, ["coin_id"]))
    df = latest_by(df, PRICE_KEY, newest_first("fetched_at", "id"))
    return df.select(*column_names(STG_PRICES))


def valid_polls(raw_ohlcv: DataFrame) -> DataFrame:
    """Raw candle rows that staging can key; every one belongs to a staged candle."""
    return _not_null(raw_ohlcv, CANDLE_KEY)


def stage_candles(raw_ohlcv: DataFrame, keep_id: bool = False) -> DataFrame:
    """Newest poll of each candle per (coin_id, exchange, interval, candle_ts).

    Re-landed copies share an id and are identical, so they cannot change
    the choice.  ``keep_id`` keeps the winning poll's id as ``poll_id`` for
    later tie-breaking.
    """
    df = latest_by(valid_polls(raw_ohlcv), CANDLE_KEY, newest_first("fetched_at", "id"))
    cols = column_names(STG_OHLCV)
    if keep_id:
        return df.select(*cols, F.col("id").alias("poll_id"))
    return df.select(*cols)


def coin_dimension(stg_prices: DataFrame) -> DataFrame:
    """Newest symbol and name per coin from staged prices; rank 0, no category."""
    df = latest_by(stg_prices.filter(F.col("coin_id").isNotNull()), ["coin_id"],
                   newest_first("fetched_at"))
    return df.select(
        "coin_id", "symbol", "name",
        F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("int").alias("rank"),
        F.col("fetched_at").alias("last_updated"),
    ).select(*column_names(DIM_COINS))


def _oldest_order(ts: str = "fetched_at", id_col: str = "id"):
    # min_by on this struct picks the least ts, ties broken by the greater id.
    return F.struct(F.col(ts), (-F.col(id_col)).alias("neg_id"))


def _newest_order(ts: str = "fetched_at", id_col: str = "id"):
    # max_by on this struct picks the greatest ts, ties broken by the greater id.
    return F.struct(F.col(ts), F.col(id_col))


def replay_candle_staging(raw_ohlcv: DataFrame) -> DataFrame:
    """Staged candles after hourly runs that each upsert close and volume only.

    Open, high, low and fetched_at stay as the key's first poll stored them;
    close and volume follow its newest poll.
    """
    df = _not_null(raw_ohlcv, CANDLE_KEY)
    agg = df.groupBy(*CANDLE_KEY).agg(
        F.min_by(F.struct("open_price", "high_price", "low_price", "fetched_at"), _oldest_order()).alias("first"),
        F.max_by(F.struct(*CANDLE_REFRESHED), _newest_order()).alias("last"),
    )
    return agg.select(
        *CANDLE_KEY[:3], "first.open_price", "first.high_price", "first.low_price",
        "last.close_price", "last.volume", "candle_ts", "first.fetched_at",
    ).select(*column_names(STG_OHLCV))


def replay_price_staging(raw_prices: DataFrame) -> DataFrame:
    """Staged daily prices after hourly runs that each upsert price, cap and volume only."""
    df = with_fetched_date(_not_null(raw_prices, ["coin_id"]))
    frozen = ["symbol", "name", "price_change_24h_pct", "circulating_supply", "fetched_at"]
    agg = df.groupBy(*PRICE_KEY).agg(
        F.min_by(F.struct(*frozen), _oldest_order()).alias("first"),
        F.max_by(F.struct(*PRICE_REFRESHED), _newest_order()).alias("last"),
    )
    return agg.select(
        "coin_id", "first.symbol", "first.name", "last.price_usd", "last.market_cap_usd",
        "last.volume_24h_usd", "first.price_change_24h_pct", "first.circulating_supply",
        "first.fetched_at", "fetched_date",
    ).select(*column_names(STG_PRICES))


def replay_coin_dimension(raw_prices: DataFrame) -> DataFrame:
    """Coin dimension after hourly loads that each refresh only last_updated.

    Symbol and name are those of the coin's first raw row; last_updated is
    the first load time of its newest staged day, because staged rows keep
    the fetched_at of their first load.
    """
    df = with_fetched_date(_not_null(raw_prices, ["coin_id"]))
    day_num = F.datediff(F.col("fetched_date"), F.lit("1970-01-01").cast("date"))
    agg = df.groupBy("coin_id").agg(
        F.min_by(F.struct("symbol", "name"), _oldest_order()).alias("first"),
        F.min_by(F.col("fetched_at"), F.struct((-day_num).alias("neg_day"), F.col("fetched_at"))).alias("last_updated"),
    )
    return agg.select(
        "coin_id", "first.symbol", "first.name",
        F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("int").alias("rank"),
        "last_updated",
    ).select(*column_names(DIM_COINS))


def daily_bars(stg_ohlcv: DataFrame) -> DataFrame:
    """One bar per (coin_id, price_date) pooling every exchange and interval.

    Open is the open of the day's earliest candle, close the close of its
    latest; equal candle times go to the smallest (exchange, interval).
    These take the chosen candle's value even when NULL.  High, low, mean
    close and volume ignore NULLs.
    """
    df = stg_ohlcv.withColumn("price_date", F.to_date("candle_ts"))
    first_key = F.struct(F.col("candle_ts"), F.col("exchange"), F.col("interval"))
    # All candles of a group share one date, so reversing the time of day
    # reverses candle_ts without converting through a time zone.
    last_key = F.struct((-seconds_of_day("candle_ts")).alias("neg_tod"), F.col("exchange"), F.col("interval"))
    bars = df.groupBy("coin_id", "price_date").agg(
        F.min_by("open_price", first_key).alias("open_price"),
        F.min_by("close_price", last_key).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.avg("close_price").alias("avg_price"),
        F.sum("volume").alias("volume"),
    )
    return bars.select(
        "coin_id", "price_date", "open_price", "close_price", "high_price", "low_price",
        "avg_price", "volume",
        F.lit(None).cast("double").alias("market_cap"),
        F.lit(None).cast("double").alias("price_change_pct"),
    ).select(*column_names(FACT_PRICES))


def daily_bars_by_feed(stg_ohlcv: DataFrame) -> DataFrame:
    """One bar per (coin_id, exchange, interval, price_date): feeds are never pooled."""
    df = stg_ohlcv.withColumn("price_date", F.to_date("candle_ts"))
    return df.groupBy("coin_id", "exchange", "interval", "price_date").agg(
        F.min_by("open_price", "candle_ts").alias("open_price"),
        F.max_by("close_price", "candle_ts").alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.avg("close_price").alias("avg_price"),
        F.sum("volume").alias("volume"),
    )


def merge_partial(current: DataFrame, incoming: DataFrame, keys: list[str], frozen: list[str],
                  refreshed: list[str], batch_order: list[str]) -> DataFrame:
    """Partial upsert of a batch of observations, one source batch at a time in closed form.

    ``current`` holds ``keys + frozen + refreshed`` plus ``last_ts`` and
    ``last_id``, the (fetched_at, id) of the observation its refreshed
    columns came from.  ``incoming`` holds raw observations with ``fetched_at``,
    ``id`` and ``batch_order`` columns that order their source batches (for
    example the run's first fetch time and run id).

    A key new to ``current`` takes its frozen columns from the newest
    observation of the earliest source batch containing it, exactly as if
    the batches had been applied one after another; every key takes its
    refreshed columns from its newest observation overall, old or new.
    """
    newest = F.struct(F.col("fetched_at"), F.col("id"))
    per_batch = incoming.groupBy(*keys, *batch_order).agg(F.max_by(F.struct(*frozen), newest).alias("f"))
    first = per_batch.groupBy(*keys).agg(F.min_by("f", F.struct(*batch_order)).alias("first"))
    last = incoming.groupBy(*keys).agg(F.max_by(
        F.struct(*refreshed, F.col("fetched_at").alias("last_ts"), F.col("id").alias("last_id")), newest
    ).alias("last"))
    inc = first.join(last, keys).select(*keys, "first", "last", F.lit(True).alias("_in_new"))
    cur = current.select(*keys, *[F.col(c).alias(f"_c_{c}") for c in frozen + refreshed + ["last_ts", "last_id"]],
                         F.lit(True).alias("_in_cur"))
    j = cur.join(inc, keys, "full_outer")
    is_new = F.col("_in_cur").isNull()
    newer = F.col("_in_new").isNotNull() & (
        is_new | (F.struct(F.col("last.last_ts"), F.col("last.last_id"))
                  > F.struct(F.col("_c_last_ts"), F.col("_c_last_id"))))
    out = [F.when(is_new, F.col(f"first.{c}")).otherwise(F.col(f"_c_{c}")).alias(c) for c in frozen]
    out += [F.when(newer, F.col(f"last.{c}")).otherwise(F.col(f"_c_{c}")).alias(c)
            for c in refreshed + ["last_ts", "last_id"]]
    return j.select(*keys, *out)
