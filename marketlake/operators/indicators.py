"""Daily technical indicators per coin.

Input is a daily bar table (``fact_prices`` layout); output is one
``agg_daily`` row per bar.  Windows count rows, not days, and are shorter at
the start of a series.

Plan shape: bars are shuffled once by ``coin_id``; every rolling window (SMA,
Bollinger Bands, VWAP, volatility, volume mean, returns) and the running sums
behind EMA and RSI work on that partitioning, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.recursive import with_ema_rsi, with_macd
from marketlake.operators.signals import with_signals
from marketlake.schemas import AGG_DAILY, column_names

SMA_WINDOW = 7
BB_WINDOW = 20
BB_DEVIATIONS = 2.0
VWAP_WINDOW = 14
VOLATILITY_WINDOW = 24
VOLUME_WINDOW = 7
CHANGE_LAGS = (1, 7, 30)

def _rows(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _change_pct(close: Column, prior: Column) -> Column:
    """100 * (close / prior - 1); 0 without a prior row or from 0 to 0, +-inf from 0."""
    return (
        F.when(prior.isNull(), F.lit(0.0))
        .when(prior == 0, F.when(close > 0, F.lit(float("inf")))
              .when(close < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
        .otherwise((F.try_divide(close, prior) - 1.0) * 100.0)
    )


def prepare_bars(fact_prices: DataFrame) -> DataFrame:
    """Bars usable for indicators: renamed to ``date`` and with complete measures."""
    return (
        fact_prices.select(
            "coin_id", F.col("price_date").alias("date"),
            "high_price", "low_price", "close_price", "volume",
        )
        .filter(
            F.col("coin_id").isNotNull() & F.col("date").isNotNull()
            & F.col("high_price").isNotNull() & F.col("low_price").isNotNull()
            & F.col("close_price").isNotNull() & F.col("volume").isNotNull()
        )
    )


def rolling_indicators(fact_prices: DataFrame) -> DataFrame:
    """The indicators with a fixed window: all of ``agg_daily`` but EMA and RSI."""
    bars = prepare_bars(fact_prices)
    w = Window.partitionBy("coin_id").orderBy("date")
    close, volume = F.col("close_price"), F.col("volume")
    typical = (F.col("high_price") + F.col("low_price") + close) / 3.0
    prev_close = F.lag(close, 1).over(w)
    ret = F.try_divide(close, prev_close) - 1.0

    base = bars.select(
        "*",
        typical.alias("avg_price"),
        F.when(ret.isNotNull() & ~F.isnan(ret) & (F.abs(ret) != float("inf")), ret).alias("_ret"),
        (typical * volume).alias("_pv"),
    )
    bb_mid = F.avg(close).over(_rows(w, BB_WINDOW))
    bb_sd = F.stddev_pop(close).over(_rows(w, BB_WINDOW))
    pv_sum = F.sum("_pv").over(_rows(w, VWAP_WINDOW))
    v_sum = F.sum(volume).over(_rows(w, VWAP_WINDOW))
    vol_mean = F.avg(volume).over(_rows(w, VOLUME_WINDOW))

    rolled = base.select(
        "coin_id", "date", "avg_price", "close_price", "volume",
        F.col("high_price").alias("max_price"),
        F.col("low_price").alias("min_price"),
        F.avg(close).over(_rows(w, SMA_WINDOW)).alias("sma_7"),
        (bb_mid + BB_DEVIATIONS * bb_sd).alias("bb_upper"),
        bb_mid.alias("bb_middle"),
        (bb_mid - BB_DEVIATIONS * bb_sd).alias("bb_lower"),
        F.when(v_sum != 0, F.try_divide(pv_sum, v_sum)).alias("_vwap_raw"),
        F.coalesce(F.stddev_samp("_ret").over(_rows(w, VOLATILITY_WINDOW)), F.lit(0.0)).alias("volatility"),
        F.when(vol_mean != 0, vol_mean).alias("avg_volume"),
        *[_change_pct(close, F.lag(close, n).over(w)).alias(f"price_change_{n}d_pct") for n in CHANGE_LAGS],
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rolled.select(
        "*",
        F.coalesce(F.last("_vwap_raw", ignorenulls=True).over(running), F.lit(0.0)).alias("vwap"),
        F.coalesce(F.try_divide(volume, F.col("avg_volume")), F.lit(1.0)).alias("volume_spike"),
    ).drop("_vwap_raw")


def daily_indicators(fact_prices: DataFrame) -> DataFrame:
    """``agg_daily`` rows for every usable bar of ``fact_prices``."""
    return with_ema_rsi(rolling_indicators(fact_prices)).select(
        "*",
        F.lit(None).cast("double").alias("market_cap_dominance_pct"),
        F.lit(None).cast("int").alias("fear_greed_score"),
    ).select(*column_names(AGG_DAILY))


def macd(fact_prices: DataFrame) -> DataFrame:
    """Moving-average convergence of every usable bar: the fast minus the slow average, its signal and their gap."""
    bars = prepare_bars(fact_prices).select("coin_id", "date", "close_price")
    return with_macd(bars).drop("close_price")


def signal_backtest(fact_prices: DataFrame, horizons: tuple[int, ...] = (1, 7)) -> DataFrame:
    """How prices moved after each trading signal, over all coins and days.

    A forward return compares a row's close with the close ``horizon`` rows
    later; rows without a later row or with a close of 0 or less do not count.
    """
    w = Window.partitionBy("coin_id").orderBy("date")
    close = F.col("close_price")
    ahead = [F.when(close > 0, F.try_divide(F.lead(close, n).over(w), close) * 100.0 - 100.0).alias(f"ahead_{n}")
             for n in horizons]
    rows = with_ema_rsi(rolling_indicators(fact_prices).select("*", *ahead))
    seen = F.array(*[F.struct(F.lit(signal).alias("signal"), F.col(signal).alias("label"), F.lit(n).alias("horizon"),
                              F.col(f"ahead_{n}").alias("change"))
                     for signal in ("rsi_signal", "volatility_level", "volume_status", "band_label") for n in horizons])
    return (with_signals(rows).select(F.inline(seen)).filter(F.col("change").isNotNull())
            .groupBy("signal", "label", "horizon").agg(
                F.count(F.lit(1)).alias("observations"),
                F.avg("change").alias("avg_return_pct"),
                (F.count_if(F.col("change") > 0) * 100.0 / F.count(F.lit(1))).alias("positive_pct")))
