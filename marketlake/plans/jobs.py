"""Batch jobs of the hourly refresh and the data-quality reports, by name.

Each job returns the rows its step stores; :mod:`marketlake.plans.warehouse`
writes them.  Staging jobs return what a first load into an empty table
stores; the ``replay_*`` jobs return what run-by-run partial upserts leave.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import config
from marketlake.operators import indicators, keyed, quality, reports, signals, staging
from marketlake.plans.common import (
    audit_rows, bars, dimension, indicator_rows, raw, rolling_indicator_rows, staged_candles, staged_prices)
from marketlake.sources import payloads


# --- landing ---------------------------------------------------------------

def land_price_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed spot-price rows from landed price responses and the same run's metadata."""
    return payloads.land_prices(raw(spark, lake_dir, "price_payloads"),
                                raw(spark, lake_dir, "metadata_payloads"))


def land_sentiment_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One typed fear-and-greed reading per usable landed response."""
    return payloads.land_sentiment(raw(spark, lake_dir, "sentiment_payloads"))


def land_candle_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One typed candle row per valid candle of the landed candle responses."""
    return payloads.land_candles(raw(spark, lake_dir, "candle_payloads"), raw(spark, lake_dir, "coin_pairs"))


def ingest_coin_metadata(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed coin metadata, including rank and category."""
    return payloads.metadata_rows(raw(spark, lake_dir, "metadata_payloads"))


def payload_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantine report of landed responses that yield no data."""
    return payloads.payload_rejects(
        raw(spark, lake_dir, "price_payloads"), raw(spark, lake_dir, "metadata_payloads"),
        raw(spark, lake_dir, "sentiment_payloads"), raw(spark, lake_dir, "candle_payloads"))


# --- staging and modelling -------------------------------------------------

def stage_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``stg_prices``: newest raw price per coin and fetch date."""
    return staged_prices(spark, lake_dir)


def stage_candles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``stg_ohlcv``: newest poll of every candle."""
    return staged_candles(spark, lake_dir)


def load_coin_dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``dim_coins``: newest symbol and name per coin."""
    return dimension(spark, lake_dir)


def load_daily_bars(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``fact_prices``: daily bars pooling all exchanges and intervals."""
    return bars(spark, lake_dir)


def daily_bars_by_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily bars kept apart per exchange and interval."""
    return staging.daily_bars_by_feed(staged_candles(spark, lake_dir))


def dedup_raw_candles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw candle log without re-landed copies: one row per id."""
    return keyed.distinct_ids(raw(spark, lake_dir, "raw_ohlcv"))


def compute_daily_indicators(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``agg_daily``: technical indicators over every coin's full bar history."""
    return indicator_rows(spark, lake_dir)


def compute_macd(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Moving-average convergence per coin and day, to read trend changes beside the other indicators."""
    return indicators.macd(bars(spark, lake_dir))


def backtest_signals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Price moves one and seven rows after each trading signal, to judge what the signals are worth."""
    return indicators.signal_backtest(bars(spark, lake_dir))


def fill_daily_context(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Market cap, market share and sentiment of every coin's bar days, which candles alone do not carry."""
    days = staging.valid_polls(raw(spark, lake_dir, "raw_ohlcv")).select(
        "coin_id", F.to_date("candle_ts").alias("date")).distinct()
    return reports.daily_context(days, staged_prices(spark, lake_dir), raw(spark, lake_dir, "raw_sentiment"))


def refresh_sector_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Market cap, volume and price change per coin category."""
    return reports.sector_report(reports.latest_prices(raw(spark, lake_dir, "raw_prices")),
                                 payloads.metadata_rows(raw(spark, lake_dir, "metadata_payloads")))


def replay_candle_staging(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged candles as hourly partial upserts leave them."""
    return staging.replay_candle_staging(raw(spark, lake_dir, "raw_ohlcv"))


def replay_price_staging(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged daily prices as hourly partial upserts leave them."""
    return staging.replay_price_staging(raw(spark, lake_dir, "raw_prices"))


def replay_coin_dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Coin dimension as hourly partial upserts leave it."""
    return staging.replay_coin_dimension(raw(spark, lake_dir, "raw_prices"))


# --- reports and audit -----------------------------------------------------

def refresh_top_movers(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                       limit: int = config.TOP_MOVERS_LIMIT) -> DataFrame:
    """``rpt_top_movers``: coins with the largest latest daily change."""
    return reports.top_movers(rolling_indicator_rows(spark, lake_dir), dimension(spark, lake_dir), as_of, limit)


def market_figures(spark: SparkSession, lake_dir: str, lead_coin: str) -> DataFrame:
    """One row of market totals, lead-coin cap and newest reading, shared by summary and overview."""
    latest = reports.latest_prices(raw(spark, lake_dir, "raw_prices"))
    return reports.market_figures(latest, raw(spark, lake_dir, "raw_sentiment"), lead_coin)


def refresh_market_summary(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                           lead_coin: str = config.LEAD_COIN) -> DataFrame:
    """``rpt_market_summary``: one row of market totals, dominance and sentiment."""
    return reports.market_summary(market_figures(spark, lake_dir, lead_coin), as_of)


def log_run_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``pipeline_audit``: one row per scheduler run."""
    return audit_rows(spark, lake_dir)


def sentiment_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every fear-and-greed reading with its band label."""
    return signals.sentiment_labels(raw(spark, lake_dir, "raw_sentiment"))


# --- data quality ----------------------------------------------------------

def candle_quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-run validation counts of the raw candle polls."""
    return quality.candle_quality_report(raw(spark, lake_dir, "raw_ohlcv"))


def late_candle_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-run count of late candle polls and the worst lateness."""
    return quality.late_candle_report(raw(spark, lake_dir, "raw_ohlcv"))


def candle_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every candle slot missing inside a feed's covered span."""
    return quality.candle_gaps(staged_candles(spark, lake_dir))


def candle_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First versus last polled close of candles polled more than once."""
    return quality.candle_revisions(raw(spark, lake_dir, "raw_ohlcv"))


def feed_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and day: expected and captured candle slots and the coverage percentage."""
    return quality.feed_coverage(staged_candles(spark, lake_dir))
