"""Keep the warehouse current from the landing tables read as one stream.

Batch zero is the raw history: it is staged and modelled in full.  The four
landing tables are then read as file streams, unioned into one stream of
landing rows, and each micro-batch is applied in ``foreachBatch``:

1. land: decode responses, give new ids and append them to the raw logs as
   the micro-batch's own partition (a retried batch replaces it);
2. stage with partial updates (:func:`staging.merge_partial`), ordering the
   runs inside the micro-batch by their first fetch time, so the result is
   the same as applying runs one by one; only touched date partitions of
   the staged tables are rewritten;
3. re-roll the daily bars of touched dates and recompute the whole
   indicator series of touched coins (a revised bar changes every later EMA
   and RSI value); other coins' rows stay;
4. refresh the dimension, publish both reports together and upsert the audit.

Late rows are never dropped; there is no watermark.  Staged tables keep the
(fetched_at, id) of the newest observation in ``last_ts`` / ``last_id``,
because their own ``fetched_at`` is frozen at the first load.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import config
from marketlake.operators import audit, indicators, keyed, reports, staging
from marketlake.plans.landing import LANDING_TABLES, responses_of, stack_responses
from marketlake.plans.warehouse import Warehouse, publish_reports, write_audit
from marketlake.schemas import RUN_COUNTS as RUN_COUNTS_SCHEMA
from marketlake.schemas import STG_OHLCV, STG_OHLCV_STATE, STG_PRICES, STG_PRICES_STATE, TABLES, column_names
from marketlake.session import finished_folders, new_work_dir
from marketlake.sources import payloads
from marketlake.sources.lake import read_parquet, read_table, stream_table, write_table
from marketlake.streaming.common import run_stream

CANDLE_STATE = "stg_ohlcv_state"
PRICE_STATE = "stg_prices_state"
CANDLE_FROZEN = ["open_price", "high_price", "low_price", "fetched_at"]
PRICE_FROZEN = ["symbol", "name", "price_change_24h_pct", "circulating_supply", "fetched_at"]
RUN_ORDER = ["run_first_ts", "run_id"]


def _landing_stream(spark: SparkSession, lake_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stack_responses({name: stream_table(spark, lake_dir, name, max_files_per_trigger)
                            for name in LANDING_TABLES})


# --- state tables ----------------------------------------------------------

RUN_COUNTS = "_run_counts"
FIRST_LOAD = "_first_load_done"
APPLIED = "_applied_steps"
BOOTSTRAP_BATCH = -1
MOST_STEPS = 1_000_000      # steps that one micro-batch can have


def _candle_state(stg_with_ids: DataFrame) -> DataFrame:
    return stg_with_ids.select(*column_names(STG_OHLCV), F.col("fetched_at").alias("last_ts"),
                               F.col("poll_id").alias("last_id"),
                               F.to_date("candle_ts").alias("candle_date"))


def _write_batch_rows(wh: Warehouse, rows: DataFrame, name: str, batch_id: int) -> None:
    """Replace partition ``batch`` of small bookkeeping table ``name``."""
    write_table(rows.withColumn("batch", F.lit(batch_id)), f"{wh.root}/{name}", ["batch"], replace_partitions=True)


def _read_batch_rows(wh: Warehouse, name: str) -> DataFrame:
    return read_parquet(wh.spark, f"{wh.root}/{name}", RUN_COUNTS_SCHEMA)


def bootstrap(wh: Warehouse, as_of: datetime, lead_coin: str) -> None:
    """Batch zero: stage, model and report the raw history of the warehouse."""
    spark = wh.spark
    raw = {n: wh.read_raw(n) for n in ("raw_prices", "raw_sentiment", "raw_ohlcv")}
    candles = _candle_state(staging.stage_candles(raw["raw_ohlcv"], keep_id=True))
    write_table(candles, wh.path(CANDLE_STATE), ["candle_date"])
    prices = keyed.latest_by(staging.with_fetched_date(raw["raw_prices"].filter(F.col("coin_id").isNotNull())),
                             staging.PRICE_KEY, keyed.newest_first("fetched_at", "id"))
    prices = prices.select(*column_names(STG_PRICES), F.col("fetched_at").alias("last_ts"),
                           F.col("id").alias("last_id"))
    write_table(prices, wh.path(PRICE_STATE), ["fetched_date"])
    wh.write(staging.coin_dimension(_staged_prices(wh)), "dim_coins")
    fact = staging.daily_bars(_staged_candles(wh))
    fact = wh.write_by_coin(fact, "fact_prices")
    wh.write_by_coin(indicators.daily_indicators(fact), "agg_daily")

    # Bookkeeping: per-run row counts and the newest reading.
    counts = audit.records_per_run(raw["raw_prices"], raw["raw_sentiment"], raw["raw_ohlcv"])
    _write_batch_rows(wh, counts, RUN_COUNTS, BOOTSTRAP_BATCH)
    wh.write(reports.latest_sentiment(raw["raw_sentiment"]), "latest_sentiment")
    _reports(wh, as_of, lead_coin)
    _audit(wh, wh.read_landing("dag_runs"), None)
    # Written last: a start that finds no finished marker does the first load again.
    write_table(spark.range(1), f"{wh.root}/{FIRST_LOAD}")


def _staged_candles(wh: Warehouse) -> DataFrame:
    return _candle_state_table(wh).select(*column_names(STG_OHLCV))


def _staged_prices(wh: Warehouse) -> DataFrame:
    return _price_state_table(wh).select(*column_names(STG_PRICES))


def _candle_state_table(wh: Warehouse) -> DataFrame:
    return read_parquet(wh.spark, wh.path(CANDLE_STATE), STG_OHLCV_STATE)


def _price_state_table(wh: Warehouse) -> DataFrame:
    return read_parquet(wh.spark, wh.path(PRICE_STATE), STG_PRICES_STATE)


def _reports(wh: Warehouse, as_of: datetime, lead_coin: str) -> None:
    """Publish both reports from the warehouse state, without rescanning raw logs.

    The newest price row of a coin lies on its newest staged day, whose cap
    and volume the staged state refreshes from the newest observation.
    """
    state = _price_state_table(wh)
    latest = keyed.latest_by(state, ["coin_id"], keyed.newest_first("fetched_date"))
    movers = reports.top_movers(wh.read("agg_daily"), wh.read("dim_coins"), as_of)
    summary = reports.market_summary(reports.market_figures(latest, wh.read("latest_sentiment"), lead_coin), as_of)
    publish_reports(wh, movers, summary)


def _audit(wh: Warehouse, dag_runs: DataFrame, touched_runs: DataFrame | None) -> None:
    """Upsert audit rows of the touched runs (all runs when ``None``) from the per-batch counts."""
    counts = _read_batch_rows(wh, RUN_COUNTS)
    runs = dag_runs
    if touched_runs is not None:
        runs = dag_runs.join(touched_runs, "run_id", "left_semi")
        counts = counts.join(touched_runs, "run_id", "left_semi")
    totals = counts.groupBy("run_id").agg(F.sum("records").alias("records"))
    write_audit(wh, audit.run_audit(runs, totals))


# --- one micro-batch -------------------------------------------------------

def apply_landing_batch(wh: Warehouse, batch: DataFrame, batch_id: int, pairs: DataFrame,
                        dag_runs: DataFrame, as_of: datetime, lead_coin: str) -> None:
    """Apply one micro-batch of landing rows: land, stage, model, report and audit what it touched."""
    batch = batch.persist()
    run_first = batch.groupBy("run_id").agg(F.min("fetched_at").alias("run_first_ts"))

    tag = f"stream-{batch_id}"
    candles = wh.land_rows(payloads.land_candles(responses_of(batch, "candle_payloads"), pairs), "raw_ohlcv", tag)
    prices = wh.land_rows(payloads.land_prices(responses_of(batch, "price_payloads"),
                                               responses_of(batch, "metadata_payloads")), "raw_prices", tag)
    sentiment = wh.land_rows(payloads.land_sentiment(responses_of(batch, "sentiment_payloads")), "raw_sentiment", tag)

    counts = None
    for tag, df in ((0, prices), (1, sentiment), (2, candles)):
        c = df.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
        counts = c if counts is None else counts.unionByName(c)
    _write_batch_rows(wh, counts.groupBy("run_id").agg(F.sum("records").alias("records")), RUN_COUNTS, batch_id)

    # Staged candles, bars and indicators of what the batch touched.
    incoming = staging.valid_polls(candles).join(run_first, "run_id", "left")
    # The dates a batch touches: a short list that prunes the partitions read.
    dates = [r[0] for r in incoming.select(F.to_date("candle_ts")).distinct().collect()]
    if dates:
        current = _candle_state_table(wh).filter(F.col("candle_date").isin(dates))
        merged = staging.merge_partial(current, incoming, staging.CANDLE_KEY, CANDLE_FROZEN,
                                       staging.CANDLE_REFRESHED, RUN_ORDER)
        merged = merged.select(*column_names(STG_OHLCV), "last_ts", "last_id",
                               F.to_date("candle_ts").alias("candle_date"))
        write_table(merged, wh.path(CANDLE_STATE), ["candle_date"], replace_partitions=True)
        staged = _candle_state_table(wh).filter(F.col("candle_date").isin(dates))
        days = incoming.select("coin_id", F.to_date("candle_ts").alias("price_date")).distinct()
        bars = staging.daily_bars(staged.select(*column_names(STG_OHLCV))).join(days, days.columns, "left_semi")
        wh.replace_coin_rows(bars, "fact_prices", days)
        touched = incoming.select("coin_id").distinct()
        fact = wh.read_coins("fact_prices", touched).join(touched, "coin_id", "left_semi")
        wh.replace_coin_rows(indicators.daily_indicators(fact), "agg_daily", touched)

    # Staged prices and the coin dimension.
    incoming_p = staging.with_fetched_date(prices.filter(F.col("coin_id").isNotNull())).join(run_first, "run_id", "left")
    # The dates a batch touches: a short list that prunes the partitions read.
    pdates = [r[0] for r in incoming_p.select("fetched_date").distinct().collect()]
    if pdates:
        current = _price_state_table(wh).filter(F.col("fetched_date").isin(pdates))
        merged = staging.merge_partial(current, incoming_p, staging.PRICE_KEY, PRICE_FROZEN,
                                       staging.PRICE_REFRESHED, RUN_ORDER)
        merged = merged.select(*column_names(STG_PRICES), "last_ts", "last_id")
        write_table(merged, wh.path(PRICE_STATE), ["fetched_date"], replace_partitions=True)
        # A new coin is stored by the first run that has it; later runs change only last_updated.
        first = keyed.latest_by(incoming_p, ["coin_id"], [*RUN_ORDER, *keyed.newest_first("fetched_at", "id")])
        newest = staging.coin_dimension(_staged_prices(wh).join(first, "coin_id", "left_semi"))
        coins = newest.drop("symbol", "name").join(first.select("coin_id", "symbol", "name"), "coin_id")
        wh.write(keyed.upsert(wh.read("dim_coins"), coins, ["coin_id"], ["last_updated"]), "dim_coins")

    # Newest reading, both reports and the audit of the runs in this batch.
    wh.write(reports.latest_sentiment(wh.read("latest_sentiment").unionByName(sentiment)), "latest_sentiment")
    _reports(wh, as_of, lead_coin)
    _audit(wh, dag_runs, run_first.select("run_id"))
    batch.unpersist()


def steps_in_run_order(batch: DataFrame, runs_per_step: int | None) -> Iterator[tuple[int, DataFrame]]:
    """Cut a micro-batch into steps of ``runs_per_step`` runs, in the order of each run's first fetch."""
    if runs_per_step is None:
        yield 0, batch
        return
    order = batch.groupBy("run_id").agg(F.min("fetched_at").alias("first")).orderBy("first", "run_id")
    # The runs that arrived since the last micro-batch: one short text each.
    runs = [r[0] for r in order.select("run_id").collect()]
    for start in range(0, len(runs), runs_per_step):
        chosen = batch.sparkSession.createDataFrame([(run,) for run in runs[start:start + runs_per_step]], "run string")
        yield start // runs_per_step, batch.join(F.broadcast(chosen), F.col("run_id").eqNullSafe(F.col("run")),
                                                 "left_semi")


def refresh_stream_job(spark: SparkSession, lake_dir: str, warehouse_dir: str, checkpoint: str,
                       as_of: datetime = config.AS_OF, lead_coin: str = config.LEAD_COIN,
                       max_files_per_trigger: int | None = None, once: bool = True, runs_per_step: int | None = None):
    """Bootstrap the warehouse from the raw logs (first start only), then follow the landing stream.

    ``runs_per_step=1`` applies one run at a time, each stored completely before
    the next; a restart goes on after the last complete step.  By default all
    runs that have arrived are applied together, which leaves the same tables
    and takes far fewer Spark jobs after an outage.
    """
    wh = Warehouse(spark, warehouse_dir, base_lake=lake_dir)
    if not finished_folders(spark, f"{wh.root}/{FIRST_LOAD}"):
        bootstrap(wh, as_of, lead_coin)
    pairs = read_table(spark, lake_dir, "coin_pairs")
    dag_runs = read_table(spark, lake_dir, "dag_runs")

    def apply(batch: DataFrame, batch_id: int) -> None:
        for number, rows in steps_in_run_order(batch, runs_per_step):
            step = batch_id * MOST_STEPS + number
            marker = f"{wh.root}/{APPLIED}/{step}"
            if not finished_folders(spark, marker):
                apply_landing_batch(wh, rows, step, pairs, dag_runs, as_of, lead_coin)
                write_table(spark.range(1), marker)

    return run_stream(_landing_stream(spark, lake_dir, max_files_per_trigger), apply, checkpoint, once=once)


def refresh_stream(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                   lead_coin: str = config.LEAD_COIN) -> DataFrame:
    """``agg_daily`` after following every landing row of ``lake_dir`` as a stream."""
    work = new_work_dir(spark, "refresh-stream")
    refresh_stream_job(spark, lake_dir, f"{work}/warehouse", f"{work}/checkpoint", as_of, lead_coin)
    return Warehouse(spark, f"{work}/warehouse").read("agg_daily")
