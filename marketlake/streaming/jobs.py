"""Streaming versions of landing, staging, daily bars, latest rows and the run audit.

Every job has a library form taking explicit sink and checkpoint folders and
a named form ``(spark, lake_dir)`` that runs the stream to completion in a
new folder under the shared checkpoint root and returns the sink's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit, keyed, reports, staging
from marketlake.plans.warehouse import Warehouse
from marketlake.schemas import (
    AUDIT_DATED, COUNTED_IDS, RUN_COUNTS, STG_OHLCV, STG_OHLCV_POLLS_DATED, TABLES, column_names)
from marketlake.session import new_work_dir, path_exists
from marketlake.sources import payloads
from marketlake.sources.lake import read_parquet, read_table, stream_table, write_table
from marketlake.streaming.common import read_sink, run_stream

CANDLE_DATE = "candle_date"
LANDED_CANDLE_COLUMNS = [c for c in column_names(TABLES["raw_ohlcv"]) if c != "id"]


# --- landing ---------------------------------------------------------------

def land_candles_stream(spark: SparkSession, lake_dir: str, warehouse_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True):
    """Land candle responses into the warehouse's raw candle log as they arrive.

    Each micro-batch is decoded, given ids above every id of the lake's raw
    candle log and of earlier batches (kept in the warehouse's id ledger),
    and written as its own landing-batch partition, so a retried batch
    replaces its rows and a restart neither loses nor repeats any.
    """
    pairs = read_table(spark, lake_dir, "coin_pairs")
    source = stream_table(spark, lake_dir, "candle_payloads", max_files_per_trigger)
    wh = Warehouse(spark, warehouse_dir, base_lake=lake_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        wh.land_rows(payloads.land_candles(batch, pairs), "raw_ohlcv", f"stream-{batch_id}")

    return run_stream(source, apply, checkpoint, once=once)


def landed_candles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Candle rows landed into a warehouse (without the lake's own raw rows)."""
    return read_sink(spark, f"{warehouse_dir}/raw_ohlcv.parquet", "raw_ohlcv")


def stream_land_candles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Candle rows landed by the streaming landing job over the whole landing table."""
    work = new_work_dir(spark, "stream-land-candles")
    land_candles_stream(spark, lake_dir, f"{work}/warehouse", f"{work}/checkpoint")
    return landed_candles(spark, f"{work}/warehouse").select(*LANDED_CANDLE_COLUMNS)


# --- staged candles and daily bars -----------------------------------------

def merge_candle_polls(spark: SparkSession, stg_sink: str, polls: DataFrame) -> list:
    """Newest-poll-wins merge of raw polls into staged candles partitioned by candle date.

    Only the candle dates the polls touch are read and rewritten.  Returns
    those dates (one small list per batch, used for partition pruning).
    """
    batch_best = staging.stage_candles(polls, keep_id=True).withColumn(CANDLE_DATE, F.to_date("candle_ts"))
    # The dates a batch touches: a short list that prunes the partitions read.
    dates = [r[0] for r in batch_best.select(CANDLE_DATE).distinct().collect()]
    if not dates:
        return []
    stg_cols = column_names(STG_OHLCV) + ["poll_id", CANDLE_DATE]
    if path_exists(spark, stg_sink):
        current = read_parquet(spark, stg_sink, STG_OHLCV_POLLS_DATED).filter(
            F.col(CANDLE_DATE).isin(dates)).select(*stg_cols)
        both = current.unionByName(batch_best.select(*stg_cols))
    else:
        both = batch_best.select(*stg_cols)
    merged = keyed.latest_by(both, staging.CANDLE_KEY, keyed.newest_first("fetched_at", "poll_id"))
    write_table(merged, stg_sink, [CANDLE_DATE], replace_partitions=True)
    return dates


def stage_candles_stream(spark: SparkSession, lake_dir: str, stg_sink: str, checkpoint: str,
                         fact_sink: str | None = None, max_files_per_trigger: int | None = None,
                         once: bool = True):
    """Maintain staged candles (and, with ``fact_sink``, daily bars) from the raw candle log stream.

    A poll replaces its staged candle when it is newer (greater fetched_at,
    then id); an older late poll is ignored; nothing is dropped for
    lateness.  Every candle date a batch touches is re-rolled into daily
    bars from the merged staged candles of that date.
    """
    source = stream_table(spark, lake_dir, "raw_ohlcv", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dates = merge_candle_polls(spark, stg_sink, batch)
        batch.unpersist()
        if fact_sink and dates:
            staged = read_parquet(spark, stg_sink, STG_OHLCV_POLLS_DATED).filter(F.col(CANDLE_DATE).isin(dates))
            bars = staging.daily_bars(staged.select(*column_names(STG_OHLCV)))
            write_table(bars, fact_sink, ["price_date"], replace_partitions=True)

    return run_stream(source, apply, checkpoint, once=once)


def stream_stage_candles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged candles maintained from the raw candle log read as a stream."""
    work = new_work_dir(spark, "stream-stage-candles")
    stage_candles_stream(spark, lake_dir, f"{work}/stg_ohlcv", f"{work}/checkpoint")
    return read_sink(spark, f"{work}/stg_ohlcv", "stg_ohlcv")


def stream_daily_bars(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily bars maintained from the raw candle log read as a stream."""
    work = new_work_dir(spark, "stream-daily-bars")
    stage_candles_stream(spark, lake_dir, f"{work}/stg_ohlcv", f"{work}/checkpoint",
                         fact_sink=f"{work}/fact_prices")
    return read_sink(spark, f"{work}/fact_prices", "fact_prices")


# --- latest rows (state store) ---------------------------------------------

def latest_prices_stream(spark: SparkSession, lake_dir: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, once: bool = True):
    """Each coin's newest price row, kept in the state store and merged into table ``latest_prices`` of ``sink``.

    The streaming aggregation keeps one row per coin in state; each batch
    emits only the coins it changed, which replace their rows in the sink.
    """
    source = stream_table(spark, lake_dir, "raw_prices", max_files_per_trigger)
    cols = reports.LATEST_PRICE_COLUMNS
    newest = (source.filter(F.col("coin_id").isNotNull()).groupBy("coin_id")
              .agg(F.max_by(F.struct(*[c for c in cols if c != "coin_id"]), F.struct("fetched_at", "id")).alias("r"))
              .select("coin_id", "r.*"))

    wh = Warehouse(spark, sink)

    def apply(changed: DataFrame, batch_id: int) -> None:
        # A new folder takes the old one's place once it is complete, so a stop loses no coin.
        wh.write(keyed.replace_keys(wh.read("latest_prices"), changed, ["coin_id"]), "latest_prices")

    return run_stream(newest, apply, checkpoint, output_mode="update", once=once)


def stream_latest_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each coin's newest spot price maintained from the raw price log stream."""
    work = new_work_dir(spark, "stream-latest-prices")
    latest_prices_stream(spark, lake_dir, f"{work}/sink", f"{work}/checkpoint")
    return Warehouse(spark, f"{work}/sink").read("latest_prices")


def latest_sentiment_stream(spark: SparkSession, lake_dir: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, once: bool = True):
    """The newest fear-and-greed reading as a one-row global aggregate in the state store."""
    source = stream_table(spark, lake_dir, "raw_sentiment", max_files_per_trigger)
    cols = column_names(TABLES["raw_sentiment"])
    newest = source.agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "id")).alias("r"))

    def apply(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.filter(F.col("r").isNotNull()).select("r.*").write.mode("overwrite").parquet(sink)

    return run_stream(newest, apply, checkpoint, output_mode="complete", once=once)


def stream_latest_sentiment(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The newest fear-and-greed reading maintained from the raw sentiment log stream."""
    work = new_work_dir(spark, "stream-latest-sentiment")
    latest_sentiment_stream(spark, lake_dir, f"{work}/latest_sentiment", f"{work}/checkpoint")
    return read_sink(spark, f"{work}/latest_sentiment", "raw_sentiment")


# --- run audit -------------------------------------------------------------

def run_audit_stream(spark: SparkSession, lake_dir: str, ids_sink: str, audit_sink: str,
                     checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Per-run row counts from the three raw log streams, upserted into the audit after each batch.

    Ids already counted are kept in ``ids_sink``, a table of (log, id, run_id)
    partitioned by fetch date.  A re-landed copy repeats its row, fetch time
    included, so each batch only reads the dates it touches to drop copies.
    Its new ids are counted per run and stored as the batch's own counts; a
    run's total adds up its counts over all batches, whatever their dates.
    The audit is partitioned by the date a run started, and only the dates of
    touched runs are rewritten.
    """
    logs = None
    for tag, name in enumerate(("raw_prices", "raw_sentiment", "raw_ohlcv")):
        s = stream_table(spark, lake_dir, name, max_files_per_trigger).select(
            "run_id", F.lit(tag).alias("log"), "id", F.to_date("fetched_at").alias("fetched_date"))
        logs = s if logs is None else logs.unionByName(s)
    logs = logs.filter(F.col("run_id").isNotNull() & F.col("id").isNotNull())
    dag_runs = read_table(spark, lake_dir, "dag_runs")
    counts_sink = f"{ids_sink}_per_run"

    def _store(rows: DataFrame) -> None:
        write_table(rows.withColumn("run_date", F.to_date("run_at")), audit_sink, ["run_date"],
                    replace_partitions=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _count_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _count_batch(batch: DataFrame, batch_id: int) -> None:
        ids = batch.dropDuplicates(["log", "id"])
        # The dates a batch touches: a short list that prunes the partitions read.
        dates = [r[0] for r in ids.select("fetched_date").distinct().collect()]
        if not dates:
            return
        if path_exists(spark, ids_sink):
            seen = (read_parquet(spark, ids_sink, COUNTED_IDS).filter(F.col("fetched_date").isin(dates))
                    .filter(F.col("batch") != batch_id).select("log", "id"))
            ids = ids.join(seen, ["log", "id"], "left_anti")
        write_table(ids.withColumn("batch", F.lit(batch_id)), ids_sink, ["fetched_date", "batch"],
                    replace_partitions=True)
        new = read_parquet(spark, ids_sink, COUNTED_IDS).filter(
            F.col("fetched_date").isin(dates) & (F.col("batch") == batch_id))
        write_table(new.groupBy("run_id", "batch").agg(F.count(F.lit(1)).alias("records")), counts_sink, ["batch"],
                    replace_partitions=True)
        touched = batch.select("run_id").distinct()
        totals = (read_parquet(spark, counts_sink, RUN_COUNTS).join(touched, "run_id", "left_semi")
                  .groupBy("run_id").agg(F.sum("records").alias("records")))
        if batch_id == 0 or not path_exists(spark, audit_sink):
            # First batch: every scheduler run gets its row, with 0 when it added nothing.
            _store(audit.run_audit(dag_runs, totals))
            return
        rows = audit.run_audit(dag_runs.join(touched, "run_id", "left_semi"), totals)
        # The start dates of touched runs: a short list that prunes the partitions read.
        started = [r[0] for r in rows.select(F.to_date("run_at")).distinct().collect()]
        existing = read_parquet(spark, audit_sink, AUDIT_DATED).filter(F.col("run_date").isin(started))
        _store(keyed.upsert(existing.drop("run_date"), rows, ["run_id"],
                            ["status", "records_fetched", "duration_seconds"]))

    return run_stream(logs, apply, checkpoint, once=once)


def stream_run_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Audit rows maintained while the raw logs are read as streams."""
    work = new_work_dir(spark, "stream-run-audit")
    run_audit_stream(spark, lake_dir, f"{work}/counted_ids", f"{work}/pipeline_audit", f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/pipeline_audit"):
        return audit.run_audit(read_table(spark, lake_dir, "dag_runs"),
                               spark.createDataFrame([], "run_id string, records bigint"))
    return read_sink(spark, f"{work}/pipeline_audit", "pipeline_audit")
