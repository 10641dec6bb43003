"""Building blocks shared by the named jobs: staged tables, bars and indicators from a lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit, indicators, staging
from marketlake.sources.lake import read_table


def raw(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return read_table(spark, lake_dir, name)


def staged_candles(spark: SparkSession, lake_dir: str, coins: Sequence[str] | None = None) -> DataFrame:
    df = raw(spark, lake_dir, "raw_ohlcv")
    if coins is not None:
        df = df.filter(F.col("coin_id").isin(list(coins)))
    return staging.stage_candles(df)


def staged_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    return staging.stage_prices(raw(spark, lake_dir, "raw_prices"))


def dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    return staging.coin_dimension(staged_prices(spark, lake_dir))


def bars(spark: SparkSession, lake_dir: str, coins: Sequence[str] | None = None) -> DataFrame:
    return staging.daily_bars(staged_candles(spark, lake_dir, coins))


def indicator_rows(spark: SparkSession, lake_dir: str, coins: Sequence[str] | None = None) -> DataFrame:
    """``agg_daily`` over the whole candle history (optionally of some coins only).

    Indicators of a coin depend only on that coin's bars, so restricting
    ``coins`` early lets the filter reach the Parquet scan.
    """
    return indicators.daily_indicators(bars(spark, lake_dir, coins))


def rolling_indicator_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Indicator rows without EMA and RSI, for jobs that use neither: no row passes through Python."""
    return indicators.rolling_indicators(bars(spark, lake_dir))


def audit_rows(spark: SparkSession, lake_dir: str, newest: int | None = None) -> DataFrame:
    """Audit rows of all scheduler runs, or of the ``newest`` ones, counting only their raw rows."""
    runs = raw(spark, lake_dir, "dag_runs")
    logs = [raw(spark, lake_dir, name) for name in ("raw_prices", "raw_sentiment", "raw_ohlcv")]
    if newest is not None:
        runs = audit.newest_runs(runs, newest)
        chosen = F.broadcast(runs.select("run_id"))     # at most ``newest`` rows
        logs = [log.join(chosen, "run_id", "left_semi") for log in logs]
    return audit.run_audit(runs, audit.records_per_run(*logs))
