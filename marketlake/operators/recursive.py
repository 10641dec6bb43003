"""Exponential averages per coin, whose every value depends on the one before.

``e[0] = x[0]`` and ``e[t] = e[t-1] + (x[t] - e[t-1]) * weight``.  Written out, an
average is a sum of all values so far, each fading by the same factor per row.
A running sum of ``x[k] / fade**k``, scaled back by ``fade**k``, gives it without
a step-by-step loop.  As the powers would overflow in long series, the sum
starts anew every ``BLOCK_ROWS`` rows, and a block adds the faded end value of the
blocks before it.  Everything is window functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per running sum.  The fastest fade in use, 3/4, stays far inside a double's range over 512 rows.
BLOCK_ROWS = 512

EMA_SPAN = 7
RSI_WINDOW = 14

# Spans of the moving-average convergence: fast, slow and signal.
MACD_SPANS = (12, 26, 9)


def span_weight(span: int) -> float:
    """Weight of the newest value in an average of ``span`` rows."""
    return 2.0 / (span + 1)


def with_averages(rows: DataFrame, averages: dict[str, tuple[Column, float]]) -> DataFrame:
    """``rows`` with one exponential average per entry: name, value and weight of the newest value.

    ``rows`` has one row per ``coin_id`` and ``date``.  A NaN value makes the coin's
    later averages NaN.
    """
    by_date = Window.partitionBy("coin_id").orderBy("date")
    row = F.row_number().over(by_date) - 1
    rows = rows.select("*", F.floor(row / BLOCK_ROWS).alias("_block"), (row % BLOCK_ROWS).alias("_step"),
                       *[value.cast("double").alias(f"_value_{name}") for name, (value, _) in averages.items()])

    running = (Window.partitionBy("coin_id", "_block").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = (F.col("_block") == 0) & (F.col("_step") == 0)
    step = F.col("_step")
    rows = rows.select("*", *[
        (F.sum(F.col(f"_value_{name}") * F.when(first, 1.0).otherwise(weight) * F.pow(F.lit(1 - weight), -step))
         .over(running) * F.pow(F.lit(1 - weight), step)).alias(f"_within_{name}")
        for name, (_, weight) in averages.items()])

    # One end value per ``BLOCK_ROWS`` earlier rows of the coin.
    before = (Window.partitionBy("coin_id").orderBy("_block", "date")
              .rowsBetween(Window.unboundedPreceding, -1))
    ends = F.collect_list(F.when(step == BLOCK_ROWS - 1, F.struct(*[f"_within_{name}" for name in averages]))).over(before)
    rows = rows.withColumn("_ends", ends)

    def carried(name: str, weight: float) -> Column:
        fade = (1 - weight) ** BLOCK_ROWS
        return F.aggregate("_ends", F.lit(0.0), lambda total, end: total * fade + end[f"_within_{name}"])

    added = [(F.col(f"_within_{name}") + carried(name, weight) * F.pow(F.lit(1 - weight), step + 1)).alias(name)
             for name, (_, weight) in averages.items()]
    helpers = ["_block", "_step", "_ends", *[f"_{part}_{name}" for part in ("value", "within") for name in averages]]
    return rows.select("*", *added).drop(*helpers)


def with_ema_rsi(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ema_7`` and ``rsi_14`` of ``close_price``.

    RSI is ``100 - 100 / (1 + U / D)`` of the smoothed gains ``U`` and losses ``D``,
    and 100 when ``D`` is 0.  A coin's first change is 0.
    """
    close = F.col("close_price")
    change = F.coalesce(close - F.lag(close).over(Window.partitionBy("coin_id").orderBy("date")), F.lit(0.0))
    averaged = with_averages(rows.withColumn("_change", change), {
        "ema_7": (close, span_weight(EMA_SPAN)),
        "_up": (F.greatest(F.col("_change"), F.lit(0.0)), 1.0 / RSI_WINDOW),
        "_down": (F.greatest(-F.col("_change"), F.lit(0.0)), 1.0 / RSI_WINDOW),
    })
    strength = F.try_divide(F.col("_up"), F.col("_down"))
    rsi = F.when(F.col("_down") == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + strength))
    return averaged.withColumn("rsi_14", rsi).drop("_change", "_up", "_down")


def with_macd(rows: DataFrame) -> DataFrame:
    """``rows`` with the fast minus the slow average of ``close_price``, its signal line and their gap."""
    fast, slow, signal = (span_weight(span) for span in MACD_SPANS)
    close = F.col("close_price")
    rows = with_averages(rows, {"_fast": (close, fast), "_slow": (close, slow)})
    rows = rows.withColumn("macd", F.col("_fast") - F.col("_slow")).drop("_fast", "_slow")
    rows = with_averages(rows, {"macd_signal": (F.col("macd"), signal)})
    return rows.withColumn("macd_diff", F.col("macd") - F.col("macd_signal"))
