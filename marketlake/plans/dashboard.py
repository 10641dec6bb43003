"""Dashboard reads by name: prices, candles, indicators, signals, cards and run health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import config
from marketlake.operators import audit, reports, signals, staging
from marketlake.plans.common import audit_rows, dimension, indicator_rows, raw, rolling_indicator_rows, staged_candles
from marketlake.plans.jobs import market_figures, refresh_top_movers
from marketlake.sources import payloads


def latest_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Newest staged spot price of every coin."""
    return reports.latest_prices(raw(spark, lake_dir, "raw_prices"))


def latest_sentiment(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The newest fear-and-greed reading."""
    return reports.latest_sentiment(raw(spark, lake_dir, "raw_sentiment"))


def recent_candles(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                   days: int = config.RECENT_CANDLE_DAYS) -> DataFrame:
    """Staged candles of the last ``days`` days before ``as_of``, oldest first."""
    return reports.recent_candles(staged_candles(spark, lake_dir), as_of, days)


def recent_indicators(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                      days: int = config.RECENT_INDICATOR_DAYS) -> DataFrame:
    """Indicator rows of the last ``days + 1`` dates through ``as_of``'s date."""
    return reports.recent_indicators(indicator_rows(spark, lake_dir), as_of, days)


def compare_coins(spark: SparkSession, lake_dir: str, coins: list[str] | None = None,
                  as_of: datetime = config.AS_OF) -> DataFrame:
    """Recent close series of chosen coins (default: the first three coin ids)."""
    polls = raw(spark, lake_dir, "raw_ohlcv")
    if coins is None:
        first = reports.first_coins(reports.candles_since(staging.valid_polls(polls), as_of), 3)
        polls = polls.join(F.broadcast(first), "coin_id", "left_semi")
    else:
        polls = polls.filter(F.col("coin_id").isin(list(coins)))
    return reports.compare_coins(reports.candles_since(staging.stage_candles(polls), as_of))


def coin_indicator_series(spark: SparkSession, lake_dir: str, coin: str = config.DEFAULT_CHART_COIN,
                          as_of: datetime = config.AS_OF) -> DataFrame:
    """One coin's recent bands, typical price, RSI and volume spike."""
    recent = reports.indicators_since(indicator_rows(spark, lake_dir, coins=[coin]), as_of)
    return reports.coin_indicator_series(recent, coin)


def volume_by_coin(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest 24-hour dollar volume of each coin that has one."""
    return reports.volume_by_coin(latest_prices(spark, lake_dir))


def change_heatmap(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """Daily change cells per coin and date over the recent indicator window."""
    return reports.change_heatmap(reports.indicators_since(rolling_indicator_rows(spark, lake_dir), as_of))


def coin_list(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """Sorted coins with candles in the last seven days."""
    return reports.coin_list(reports.candles_since(staging.valid_polls(raw(spark, lake_dir, "raw_ohlcv")), as_of))


def coins_by_rank(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The coin dimension by market-cap rank, unranked last."""
    return dimension(spark, lake_dir).orderBy(F.col("rank").asc_nulls_last(), F.col("coin_id"))


def last_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Newest ``last_updated`` of the coin dimension, raw and formatted."""
    return reports.last_refresh(dimension(spark, lake_dir))


def market_overview(spark: SparkSession, lake_dir: str, lead_coin: str = config.LEAD_COIN) -> DataFrame:
    """Formatted one-row market overview."""
    return reports.market_overview(market_figures(spark, lake_dir, lead_coin))


def coin_cards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Price cards for every coin."""
    return reports.coin_cards(latest_prices(spark, lake_dir))


def mover_alerts(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """Alert cards for the top movers."""
    return reports.mover_alerts(refresh_top_movers(spark, lake_dir, as_of))


def coin_overview(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per tracked coin: latest price with the signals of its latest indicator row."""
    return reports.coin_overview(dimension(spark, lake_dir), latest_prices(spark, lake_dir),
                                 indicator_rows(spark, lake_dir))


def rsi_signal(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every indicator row labelled overbought, oversold or neutral from its RSI."""
    return signals.rsi_signals(indicator_rows(spark, lake_dir))


def volatility_level(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every indicator row's volatility labelled high, low or moderate."""
    return signals.volatility_levels(rolling_indicator_rows(spark, lake_dir))


def volume_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every indicator row's volume labelled spike, elevated or normal."""
    return signals.volume_statuses(rolling_indicator_rows(spark, lake_dir))


def band_position(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every indicator row's typical price placed within its Bollinger Bands."""
    return signals.band_positions(rolling_indicator_rows(spark, lake_dir))


def signal_summary(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF) -> DataFrame:
    """Per coin, the signals of its latest row within the recent indicator window."""
    return signals.signal_summary(reports.indicators_since(indicator_rows(spark, lake_dir), as_of))


def recent_runs(spark: SparkSession, lake_dir: str, limit: int = config.RECENT_RUNS_LIMIT) -> DataFrame:
    """The twenty newest audit rows."""
    return audit.recent_runs(audit_rows(spark, lake_dir, newest=limit), limit)


def run_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Health figures and tier over the recent runs."""
    return audit.run_health(recent_runs(spark, lake_dir))


def run_duration_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Recent run durations, oldest first, with a success flag."""
    return audit.run_duration_trend(recent_runs(spark, lake_dir))


def run_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Recent runs with formatted start time and duration."""
    return audit.run_history(recent_runs(spark, lake_dir))


def daily_market_breadth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per date: advancing, declining and unchanged coins and the mean daily change."""
    return reports.daily_market_breadth(rolling_indicator_rows(spark, lake_dir))


def venue_price_spread(spark: SparkSession, lake_dir: str, interval: str = "1h") -> DataFrame:
    """Per coin and candle: close dispersion across exchanges."""
    return reports.venue_price_spread(staged_candles(spark, lake_dir), interval)


def coin_rank_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per coin and day: market-cap rank and category from landed metadata, with rank moves."""
    return reports.coin_rank_history(payloads.metadata_rows(raw(spark, lake_dir, "metadata_payloads")))


def desk_run_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per desk: runs by kind and state, success rate, mean duration and missed scheduled hours."""
    return audit.desk_run_health(raw(spark, lake_dir, "dag_runs"))
