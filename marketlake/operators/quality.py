"""Data-quality reports over the raw candle log.

* ``candle_quality_report`` -- per run: copies, missing measures, impossible
  prices and inconsistent ranges.
* ``late_candle_report`` -- per run: polls that arrived after the candle in
  progress and the one just closed, and the worst lateness.
* ``candle_gaps`` -- every candle slot no run captured inside a feed's span.
* ``candle_revisions`` -- first versus last polled close of candles polled
  more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions.timecols import add_hours, seconds_between

MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume"]
CANDLE_KEY = ["coin_id", "exchange", "interval", "candle_ts"]


def interval_hours(col: str = "interval"):
    """Hours of a candle interval from :data:`config.INTERVAL_HOURS`; NULL if unknown."""
    expr = None
    for name, hours in config.INTERVAL_HOURS.items():
        expr = F.when(F.col(col) == name, hours) if expr is None else expr.when(F.col(col) == name, hours)
    return expr



def candle_quality_report(raw_ohlcv: DataFrame) -> DataFrame:
    """Validation counts per run; all but ``rows`` and ``copies`` count distinct ids.

    The checks are evaluated on each poll before copies are merged, so the
    shuffle by id carries five flags instead of the five measures.
    """
    o, h, lo, c, v = (F.col(x) for x in MEASURES)
    nonpositive = (F.coalesce(o <= 0, F.lit(False)) | F.coalesce(h <= 0, F.lit(False))
                   | F.coalesce(lo <= 0, F.lit(False)) | F.coalesce(c <= 0, F.lit(False)))
    checks = {
        "null_rows": o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull(),
        "nonpositive_rows": nonpositive,
        "inverted_rows": h < lo,
        "outside_rows": h.isNotNull() & lo.isNotNull() & ((c < lo) | (c > h)),
        "zero_volume_rows": v == 0,
    }
    flagged = raw_ohlcv.select("run_id", "id", *[F.coalesce(cond, F.lit(False)).alias(name)
                                                 for name, cond in checks.items()])
    # Copies of an id are identical, so any of them gives the id's flags.
    per_id = flagged.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(name).alias(name) for name in checks])
    return per_id.groupBy("run_id").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        *[F.count_if(F.col(name)).alias(name) for name in checks],
    ).select("run_id", *[F.col(x).cast("bigint") for x in
                         ["rows", "copies", "null_rows", "nonpositive_rows", "inverted_rows",
                          "outside_rows", "zero_volume_rows"]])


def late_candle_report(raw_ohlcv: DataFrame) -> DataFrame:
    """Per run with late polls: their count and the greatest lateness in hours.

    A poll is late when fetched after ``candle_ts + 2 x interval``; lateness
    is measured from the candle's close, ``candle_ts + interval``.
    """
    hours = interval_hours()
    df = raw_ohlcv.select("run_id", "id", "candle_ts", "fetched_at", hours.alias("hours"))
    late = df.filter(F.col("hours").isNotNull()
                     & (F.col("fetched_at") > add_hours("candle_ts", F.col("hours") * 2)))
    late = late.select(
        "run_id", "id",
        (seconds_between(add_hours("candle_ts", F.col("hours")), "fetched_at") / 3600.0).alias("lateness"),
    ).dropDuplicates(["run_id", "id"])
    return late.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("late_polls"), F.max("lateness").alias("max_lateness_hours"))


def candle_gaps(stg_ohlcv: DataFrame) -> DataFrame:
    """Missing candle slots ``first + k x step`` strictly inside each feed's span.

    Gaps are found between consecutive staged candles of a feed, so only
    feeds with holes produce rows; a feed's window holds at most one row per
    candle slot of its time span.
    """
    feed = ["coin_id", "exchange", "interval"]
    hours = interval_hours()
    df = stg_ohlcv.select(*feed, "candle_ts", hours.alias("step")).filter(F.col("step").isNotNull())
    w = Window.partitionBy(*feed).orderBy("candle_ts")
    df = df.select("*",
                   F.first("candle_ts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_ts"),
                   F.lag("candle_ts").over(w).alias("prev_ts"))
    step_s = F.col("step") * 3600.0
    k_lo = F.floor(seconds_between("first_ts", "prev_ts") / step_s) + 1
    k_hi = F.ceil(seconds_between("first_ts", "candle_ts") / step_s) - 1
    gaps = df.filter(F.col("prev_ts").isNotNull()).select(*feed, "first_ts", "step",
                                                           k_lo.alias("k_lo"), k_hi.alias("k_hi"))
    gaps = gaps.filter(F.col("k_hi") >= F.col("k_lo"))
    slots = gaps.select(*feed, "first_ts", "step",
                        F.explode(F.sequence(F.col("k_lo"), F.col("k_hi"))).alias("k"))
    return slots.select(*feed, add_hours("first_ts", (F.col("k") * F.col("step")).cast("int")).alias("missing_ts"))


def candle_revisions(raw_ohlcv: DataFrame) -> DataFrame:
    """Candles polled at least twice, with first and last polled close."""
    # Copies share every value, so filtering before merging them is the same.
    polls = raw_ohlcv.filter(
        F.col("coin_id").isNotNull() & F.col("exchange").isNotNull()
        & F.col("interval").isNotNull() & F.col("candle_ts").isNotNull()).dropDuplicates(["id"])
    agg = polls.groupBy(*CANDLE_KEY).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min_by("close_price", F.struct(F.col("fetched_at"), (-F.col("id")).alias("neg_id"))).alias("first_close"),
        F.max_by("close_price", F.struct("fetched_at", "id")).alias("last_close"),
    ).filter(F.col("polls") >= 2)
    return agg.select(*CANDLE_KEY, "polls", "first_close", "last_close",
                      (~F.col("first_close").eqNullSafe(F.col("last_close"))).alias("revised"))


def feed_coverage(stg_ohlcv: DataFrame) -> DataFrame:
    """Per feed and day: candle slots expected on the feed's grid, slots captured, coverage.

    A feed's grid is ``first + k x step`` between its first and last staged
    candle; ``expected_slots`` counts the grid times on the day, and
    ``captured_slots`` the staged candles on them.  One row per feed and day
    of its span; work grows with feeds times days, not with polls.
    """
    feed = ["coin_id", "exchange", "interval"]
    c = stg_ohlcv.select(*feed, "candle_ts", interval_hours().alias("step")).filter(F.col("step").isNotNull())
    spans = c.groupBy(*feed, "step").agg(F.min("candle_ts").alias("first_ts"), F.max("candle_ts").alias("last_ts"))
    step_s = F.col("step") * 3600.0

    days = spans.select(*feed, "step", "first_ts", "last_ts",
                        F.explode(F.sequence(F.to_date("first_ts"), F.to_date("last_ts"))).alias("date"))
    day_start = F.col("date").cast("timestamp_ntz")
    lo = F.greatest(day_start, F.col("first_ts"))
    hi = F.least(F.timestamp_add("MICROSECOND", F.lit(-1), F.timestamp_add("DAY", F.lit(1), day_start)),
                 F.col("last_ts"))
    k_lo = F.ceil(seconds_between("first_ts", lo) / step_s)
    k_hi = F.floor(seconds_between("first_ts", hi) / step_s)
    expected = days.select(*feed, "date", F.greatest(k_hi - k_lo + 1, F.lit(0)).cast("bigint").alias("expected_slots"))

    on_grid = c.join(spans.select(*feed, "first_ts"), feed).filter(
        F.pmod(seconds_between("first_ts", "candle_ts"), step_s) == 0)
    captured = on_grid.groupBy(*feed, F.to_date("candle_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("captured_slots"))
    out = expected.join(captured, [*feed, "date"], "left").select(
        *feed, "date", "expected_slots",
        F.coalesce(F.col("captured_slots"), F.lit(0)).cast("bigint").alias("captured_slots"))
    return out.select("*", F.when(F.col("expected_slots") > 0,
                                  F.col("captured_slots") * 100.0 / F.col("expected_slots")).alias("coverage_pct"))
