"""Reports and dashboard reads: latest prices, recent windows, movers, market summary.

Report inputs are small after deduplication (one row per coin, or one per
coin and day), but nothing here assumes it: joins are plain equi-joins that
adaptive execution may turn into broadcasts once it has measured a side,
global figures are single aggregations that combine partially, and the only
fixed-size broadcasts are of ``limit``-bounded frames.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import formatting as fmt
from marketlake.functions.timecols import ntz_literal
from marketlake.operators.keyed import latest_by, newest_first
from marketlake.operators.signals import with_signals

LATEST_PRICE_COLUMNS = [
    "coin_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd",
    "price_change_24h_pct", "circulating_supply",
]


def latest_prices(raw_prices: DataFrame) -> DataFrame:
    """Newest price row per coin (greatest fetched_at, then id)."""
    df = raw_prices.filter(F.col("coin_id").isNotNull())
    return latest_by(df, ["coin_id"], newest_first("fetched_at", "id")).select(*LATEST_PRICE_COLUMNS)


def latest_sentiment(raw_sentiment: DataFrame) -> DataFrame:
    """The single newest fear-and-greed reading; no row for an empty log."""
    return raw_sentiment.orderBy(F.col("fetched_at").desc_nulls_last(), F.col("id").desc_nulls_last()).limit(1)


def candles_since(stg_ohlcv: DataFrame, as_of: datetime = config.AS_OF,
                  days: int = config.RECENT_CANDLE_DAYS) -> DataFrame:
    """Staged candles with ``candle_ts >= as_of - days``, in no order."""
    start = ntz_literal(as_of - timedelta(days=days))
    return stg_ohlcv.filter(F.col("candle_ts") >= start).select("coin_id", "close_price", "volume", "candle_ts")


def recent_candles(stg_ohlcv: DataFrame, as_of: datetime = config.AS_OF,
                   days: int = config.RECENT_CANDLE_DAYS) -> DataFrame:
    """:func:`candles_since` for display, oldest first."""
    return candles_since(stg_ohlcv, as_of, days).orderBy("candle_ts", "coin_id")


def indicators_since(agg_daily: DataFrame, as_of: datetime = config.AS_OF,
                     days: int = config.RECENT_INDICATOR_DAYS) -> DataFrame:
    """Indicator rows dated from ``as_of``'s date minus ``days`` on, in no order."""
    start = F.date_sub(F.lit(as_of.date().isoformat()).cast("date"), days)
    return agg_daily.filter(F.col("date") >= start)


def recent_indicators(agg_daily: DataFrame, as_of: datetime = config.AS_OF,
                      days: int = config.RECENT_INDICATOR_DAYS) -> DataFrame:
    """:func:`indicators_since` for display, oldest first."""
    return indicators_since(agg_daily, as_of, days).orderBy("date", "coin_id")


def first_coins(candles: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct coin ids (binary order); a frame of at most ``n`` rows."""
    return candles.select("coin_id").distinct().orderBy("coin_id").limit(n)


def compare_coins(recent: DataFrame) -> DataFrame:
    """Close series of the coins in ``recent``, side by side."""
    return recent.select("coin_id", "candle_ts", "close_price").orderBy("coin_id", "candle_ts")


def coin_indicator_series(recent: DataFrame, coin: str = config.DEFAULT_CHART_COIN) -> DataFrame:
    """One coin's bands, typical price, RSI and volume spike by date, spikes above 2 flagged."""
    return (recent.filter(F.col("coin_id") == coin)
            .select("coin_id", "date", "avg_price", "bb_upper", "bb_middle", "bb_lower",
                    "rsi_14", "volume_spike",
                    F.coalesce(F.col("volume_spike") > 2.0, F.lit(False)).alias("is_spike"))
            .orderBy("date"))


def volume_by_coin(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("volume_24h_usd").isNotNull()).select("coin_id", "volume_24h_usd")


def change_heatmap(recent: DataFrame) -> DataFrame:
    """Long-form heat-map cells: one per coin and date with a daily change."""
    return (recent.filter(F.col("price_change_1d_pct").isNotNull())
            .select("coin_id", "date", F.col("price_change_1d_pct").alias("change_pct"))
            .orderBy("coin_id", "date"))


def coin_list(recent: DataFrame) -> DataFrame:
    return recent.select("coin_id").distinct().orderBy("coin_id")


def last_refresh(dim_coins: DataFrame) -> DataFrame:
    """One row: newest ``last_updated`` of the dimension, raw and as a label."""
    agg = dim_coins.agg(F.max("last_updated").alias("last_refresh"))
    return agg.select("last_refresh", fmt.refresh_label("last_refresh").alias("label"))


def top_movers(agg_daily: DataFrame, dim_coins: DataFrame, as_of: datetime = config.AS_OF,
               limit: int = config.TOP_MOVERS_LIMIT) -> DataFrame:
    """Coins with the largest latest daily close-to-close change.

    Each coin's latest indicator row competes, however old; coins missing
    from the dimension drop out.  NULL and +inf rank first, ties by coin id.
    """
    latest = latest_by(agg_daily, ["coin_id"], newest_first("date"))
    joined = latest.join(dim_coins.select("coin_id", "symbol"), "coin_id", "inner")
    return (joined.orderBy(F.col("price_change_1d_pct").desc_nulls_first(), F.col("coin_id").asc())
            .limit(limit)
            .select("coin_id", "symbol",
                    F.col("price_change_1d_pct").alias("price_change_24h_pct"),
                    F.col("volume_spike").alias("volume_spike_ratio"),
                    ntz_literal(as_of).alias("calculated_at")))


def market_figures(latest: DataFrame, raw_sentiment: DataFrame,
                   lead_coin: str = config.LEAD_COIN) -> DataFrame:
    """One row of market-wide figures in a single aggregation.

    Latest price rows and sentiment readings are stacked into one frame so
    the totals, the lead coin's cap and the newest reading come out of one
    global aggregate, which also yields its one row on empty input.
    """
    prices = latest.select(
        F.col("market_cap_usd").alias("_cap"),
        F.col("volume_24h_usd").alias("_vol"),
        F.when(F.col("coin_id") == lead_coin, F.col("market_cap_usd")).alias("_lead_cap"),
        F.lit(None).cast("struct<value:int,label:string>").alias("_reading"),
        F.lit(None).cast("struct<ts:timestamp_ntz,id:bigint>").alias("_order"),
    )
    readings = raw_sentiment.select(
        F.lit(None).cast("double").alias("_cap"),
        F.lit(None).cast("double").alias("_vol"),
        F.lit(None).cast("double").alias("_lead_cap"),
        F.struct(F.col("value").alias("value"), F.col("value_classification").alias("label")).alias("_reading"),
        F.struct(F.col("fetched_at").alias("ts"), F.col("id").alias("id")).alias("_order"),
    )
    return prices.unionByName(readings).agg(
        F.sum("_cap").alias("total_market_cap"),
        F.sum("_vol").alias("total_volume_24h"),
        F.max("_lead_cap").alias("lead_cap"),
        F.max_by("_reading", "_order").alias("reading"),
    )


def market_summary(figures: DataFrame, as_of: datetime = config.AS_OF) -> DataFrame:
    """``rpt_market_summary``: totals, lead-coin dominance and newest sentiment score."""
    return figures.select(
        "total_market_cap",
        _dominance().alias("btc_dominance_pct"),
        "total_volume_24h",
        F.col("reading.value").alias("fear_greed_score"),
        ntz_literal(as_of).alias("calculated_at"),
    )


def _dominance(figures_total: str = "total_market_cap"):
    total = F.col(figures_total)
    return F.when(total.isNull() | (total == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("lead_cap"), F.lit(0.0)) * 100.0 / total)


def market_overview(figures: DataFrame) -> DataFrame:
    """Formatted one-row market overview with the current sentiment and its label.

    The sentiment is the newest raw reading with the provider's own label;
    without any reading the score is 0 and the label ``N/A``.
    """
    dominance = _dominance()
    value = F.col("reading.value")
    label = F.col("reading.label")
    has_reading = F.col("reading").isNotNull()
    return figures.select(
        fmt.money_text("total_market_cap").alias("total_market_cap_text"),
        F.when(dominance.isNull(), F.lit(fmt.NA))
        .otherwise(fmt.percent_text(dominance, 1)).alias("dominance_text"),
        fmt.money_text("total_volume_24h").alias("total_volume_text"),
        F.when(has_reading, value).otherwise(F.lit(0)).cast("int").alias("fear_greed_value"),
        F.when(has_reading, label).otherwise(F.lit(fmt.NA)).alias("fear_greed_label"),
    )


def coin_cards(latest: DataFrame) -> DataFrame:
    """Price cards per coin: formatted price and cap, absolute change and direction."""
    change = F.coalesce(F.col("price_change_24h_pct"), F.lit(0.0))
    return latest.select(
        "coin_id",
        F.coalesce(F.upper("symbol"), F.lit("NONE")).alias("symbol_text"),
        F.coalesce(F.col("name"), F.lit("None")).alias("name_text"),
        fmt.price_text("price_usd").alias("price_text"),
        F.when(change >= 0, "up").otherwise("down").alias("direction"),
        fmt.percent_text(F.abs(change)).alias("change_text"),
        fmt.money_text("market_cap_usd").alias("market_cap_text"),
    )


def mover_alerts(movers: DataFrame) -> DataFrame:
    """Alert cards for the top movers, in the report's order."""
    change = F.col("price_change_24h_pct")
    spike = F.col("volume_spike_ratio")
    return movers.select(
        "coin_id",
        F.upper("symbol").alias("symbol_text"),
        F.when(change >= 0, "up").otherwise("down").alias("direction"),
        fmt.percent_text(F.abs(change)).alias("change_text"),
        F.coalesce(spike.isNotNull() & ~F.isnan(spike) & (spike > 1.5), F.lit(False)).alias("volume_alert"),
    )


def coin_overview(dim_coins: DataFrame, latest: DataFrame, agg_daily: DataFrame) -> DataFrame:
    """Per dimension coin: latest spot price and the signals of its latest indicator row."""
    last_row = with_signals(latest_by(agg_daily, ["coin_id"], newest_first("date")))
    return (
        dim_coins.select("coin_id", "symbol")
        .join(latest.select("coin_id", "price_usd", "price_change_24h_pct"), "coin_id", "left")
        .join(last_row.select("coin_id", F.col("date").alias("latest_date"), "rsi_signal",
                              "volatility_level", "volume_status", "band_label"), "coin_id", "left")
        .select("coin_id", "symbol", "price_usd", "price_change_24h_pct", "latest_date",
                "rsi_signal", "volatility_level", "volume_status", "band_label")
    )



def daily_market_breadth(agg_daily: DataFrame) -> DataFrame:
    """Per date: how many coins rose, fell or stayed flat, and their mean finite daily change.

    A coin's first bar has a change of 0 and counts as unchanged; infinite
    changes (from a zero close) count as advancing but stay out of the mean.
    """
    change = F.col("price_change_1d_pct")
    finite = F.when(~F.isnan(change) & (F.abs(change) != float("inf")), change)
    return agg_daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.count_if(change > 0).alias("advancing"),
        F.count_if(change < 0).alias("declining"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(finite).alias("mean_change_pct"),
    ).orderBy("date")


def venue_price_spread(stg_ohlcv: DataFrame, interval: str = "1h") -> DataFrame:
    """Cross-venue close dispersion per coin and candle of one interval.

    Only candles with a positive close on at least two exchanges appear.
    ``spread_pct`` is ``(max close - min close) / min close * 100``; the
    cheapest and dearest venues are named, ties going to the smaller name.
    """
    c = stg_ohlcv.filter((F.col("interval") == interval) & (F.col("close_price") > 0))
    agg = c.groupBy("coin_id", "candle_ts").agg(
        F.count(F.lit(1)).alias("venues"),
        F.min_by(F.struct("close_price", "exchange"), F.struct("close_price", "exchange")).alias("low"),
        F.min_by(F.struct("close_price", "exchange"),
                 F.struct((-F.col("close_price")).alias("neg_close"), "exchange")).alias("high"),
    ).filter(F.col("venues") >= 2)
    return agg.select(
        "coin_id", "candle_ts", "venues",
        F.col("low.close_price").alias("min_close"), F.col("low.exchange").alias("min_exchange"),
        F.col("high.close_price").alias("max_close"), F.col("high.exchange").alias("max_exchange"),
        ((F.col("high.close_price") - F.col("low.close_price")) / F.col("low.close_price") * 100.0).alias("spread_pct"),
    )


def coin_rank_history(metadata: DataFrame) -> DataFrame:
    """Per coin and fetch date: rank and category of the day's newest metadata, and rank moves.

    ``rank_change`` is the previous dated row's rank minus this rank
    (positive means the coin climbed); NULL on a coin's first day or when
    either rank is missing.  The window holds one row per coin and day.
    """
    daily = latest_by(metadata.filter(F.col("coin_id").isNotNull())
                      .withColumn("date", F.to_date("fetched_at")),
                      ["coin_id", "date"], newest_first("fetched_at", "run_id"))
    w = Window.partitionBy("coin_id").orderBy("date")
    prev = F.lag("rank").over(w)
    return daily.select(
        "coin_id", "date", "symbol", "name", "category", "rank",
        prev.alias("previous_rank"), (prev - F.col("rank")).alias("rank_change"),
    )


def sector_report(latest: DataFrame, metadata: DataFrame) -> DataFrame:
    """Market cap, volume and cap-weighted price change per coin category.

    A coin's category is that of its newest metadata, ``Unknown`` without any.
    """
    newest = latest_by(metadata, ["coin_id"], [F.col("fetched_at").desc_nulls_last(), F.col("category")])
    coins = latest.join(newest.select("coin_id", "category"), "coin_id", "left").select(
        F.coalesce("category", F.lit("Unknown")).alias("category"), "market_cap_usd", "volume_24h_usd",
        "price_change_24h_pct")
    weight = F.when(F.col("price_change_24h_pct").isNotNull(), F.col("market_cap_usd"))
    weights = F.sum(weight)
    return coins.groupBy("category").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum("market_cap_usd").alias("total_market_cap"),
        F.sum("volume_24h_usd").alias("total_volume_24h"),
        F.try_divide(F.sum(weight * F.col("price_change_24h_pct")), weights).alias("price_change_24h_pct"),
    )


def daily_context(bar_days: DataFrame, stg_prices: DataFrame, raw_sentiment: DataFrame) -> DataFrame:
    """Per coin and day of a bar: market cap, share of that day's total cap and the day's newest sentiment score."""
    caps = stg_prices.select("coin_id", F.col("fetched_date").alias("date"), F.col("market_cap_usd").alias("market_cap"))
    totals = caps.groupBy("date").agg(F.sum("market_cap").alias("total"))
    scores = latest_by(raw_sentiment.withColumn("date", F.to_date("fetched_at")), ["date"],
                       newest_first("fetched_at", "id")).select("date", F.col("value").alias("fear_greed_score"))
    return (bar_days.join(caps, ["coin_id", "date"], "left").join(totals, "date", "left").join(scores, "date", "left")
            .select("coin_id", "date", "market_cap",
                    F.try_divide(F.col("market_cap") * 100.0, F.col("total")).alias("market_cap_dominance_pct"),
                    "fear_greed_score"))
