"""The hourly refresh as Spark jobs that write every warehouse layer.

A warehouse is a folder of Parquet tables (``<root>/<name>.parquet``).  Its
raw logs may start from an external lake (``base_lake``): reads of a raw log
are the union of the base table and the rows landed into the warehouse, so
seeding never copies the raw history.

``refresh`` runs landing, staging, the dimension, daily bars, indicators,
both reports and the audit, writing each layer and reading it back before
the next, which cuts lineage at layer boundaries and lets a lost executor
recompute at most one layer.  Landed rows are written to a partition named
after the landing batch, so a retried batch replaces its own rows instead of
adding copies, and a ledger of landed responses keeps a later refresh from
landing them again.  On a warehouse that already holds staged rows a refresh
updates them in part, as the hourly job does: known candles, prices and coins
change only the columns that move.

A table is replaced by writing a new folder beside the old one, and readers
take the newest folder whose write was completed, so a stop at any point leaves
the last complete table.  Both reports share one folder and appear together.

``apply_candle_batch`` is the incremental path: it restages the keys a new
batch of polls touches and recomputes the bars and indicators of the touched
coins only.  ``fact_prices`` and ``agg_daily`` lie in a fixed number of coin
buckets; other coins of a touched bucket are copied as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import config
from marketlake.operators import audit, indicators, keyed, reports, staging
from marketlake.plans.landing import land_responses, next_batch
from marketlake.schemas import (
    ID_RANGES, TABLES, column_names, with_coin_bucket, with_landing_batch)
from marketlake.session import finished_folders, new_work_dir, path_exists, remove_folder
from marketlake.sources.lake import read_parquet, read_table, table_path, write_table

BATCH_COLUMN = "landing_batch"
ID_LEDGER = "_id_ranges"
BASE_BATCH = "base"
REPORTS = "reports"
BUCKET_COLUMN = "coin_bucket"
COIN_BUCKETS = 256


def _coin_bucket() -> Column:
    return F.pmod(F.hash("coin_id"), F.lit(COIN_BUCKETS))


class Warehouse:
    """Tables of one warehouse folder, with raw logs optionally based on another lake."""

    def __init__(self, spark: SparkSession, root: str, base_lake: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_lake = base_lake
        self._written: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        """Folder of the newest complete version of table ``name``."""
        versions = finished_folders(self.spark, f"{self.root}/{name}-v*.parquet")
        return versions[-1] if versions else table_path(self.root, name)

    def new_version(self, name: str) -> str:
        """Folder for the next version of ``name``; it counts once its write is complete.

        Versions that this object wrote are removed when two newer ones exist,
        so readers of the previous version can finish.
        """
        versions = finished_folders(self.spark, f"{self.root}/{name}-v*.parquet")
        number = int(versions[-1].removesuffix(".parquet").rpartition("-v")[2]) + 1 if versions else 1
        written = self._written.setdefault(name, [])
        while len(written) > 1:
            remove_folder(self.spark, written.pop(0))
        written.append(f"{self.root}/{name}-v{number:09d}.parquet")
        return written[-1]

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = TABLES[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*column_names(schema))

    def read_raw(self, name: str) -> DataFrame:
        """A raw log: base lake rows plus rows landed into this warehouse."""
        own = self.read(name)
        if self.base_lake is None:
            return own
        return read_table(self.spark, self.base_lake, name).unionByName(own)

    def read_landing(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_lake or self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name``, which ``df`` may read, and return a fresh read of it."""
        write_table(df, self.new_version(name), partition_by)
        return self.read(name)

    def write_parts(self, df: DataFrame, name: str, part: str) -> DataFrame:
        """Replace table ``name`` by ``df`` in its own columns, one folder for each value of ``part``."""
        path = self.new_version(name)
        write_table(df, path, [part])
        return read_parquet(self.spark, path, df.schema)

    def write_by_coin(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name``, stored in coin buckets."""
        return self.write(df.withColumn(BUCKET_COLUMN, _coin_bucket()), name, [BUCKET_COLUMN])

    def read_coins(self, name: str, coins: DataFrame) -> DataFrame:
        """All rows of the buckets that hold ``coins``, with their bucket."""
        # At most COIN_BUCKETS numbers, which prune the folders read.
        buckets = [r[0] for r in coins.select(_coin_bucket()).distinct().collect()]
        stored = read_parquet(self.spark, self.path(name), with_coin_bucket(TABLES[name]))
        return stored.filter(F.col(BUCKET_COLUMN).isin(buckets))

    def replace_coin_rows(self, df: DataFrame, name: str, replaced: DataFrame) -> None:
        """Put ``df`` in place of the rows whose keys are in ``replaced``, rewriting only their coins' buckets."""
        kept = self.read_coins(name, replaced).join(replaced, replaced.columns, "left_anti")
        rows = kept.unionByName(df.withColumn(BUCKET_COLUMN, _coin_bucket()))
        self.overwrite_partitions(rows, name, [BUCKET_COLUMN])

    def remove_coin_rows(self, name: str, coins: DataFrame) -> None:
        """Drop the rows of ``coins`` from a table in coin buckets, rewriting only their buckets."""
        stored = self.read_coins(name, coins)
        kept = stored.join(coins, "coin_id", "left_anti")
        # At most COIN_BUCKETS numbers each.
        held, left = ({r[0] for r in rows.select(BUCKET_COLUMN).distinct().collect()} for rows in (stored, kept))
        self.overwrite_partitions(kept, name, [BUCKET_COLUMN])
        # Spark replaces only the partitions that get rows, so emptied ones are written by themselves.
        for bucket in held - left:
            write_table(self.spark.createDataFrame([], TABLES[name]), f"{self.path(name)}/{BUCKET_COLUMN}={bucket}")

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions ``df`` has rows for."""
        write_table(df, self.path(name), partition_by, replace_partitions=True)

    def append_batch(self, df: DataFrame, name: str, batch: str) -> None:
        """Write ``df`` as landing batch ``batch`` of raw log ``name``; a rerun replaces it."""
        self.overwrite_partitions(df.withColumn(BATCH_COLUMN, F.lit(batch)), name, [BATCH_COLUMN])

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """The rows landing batch ``batch`` appended to raw log ``name``."""
        return (read_parquet(self.spark, self.path(name), with_landing_batch(TABLES[name]))
                .filter(F.col(BATCH_COLUMN) == batch).select(*column_names(TABLES[name])))

    # Id ranges handed out so far: one small row per raw log and landing batch,
    # so new ids never require scanning a raw log's id column.
    def _ledger(self) -> str:
        return f"{self.root}/{ID_LEDGER}"

    def _record_range(self, name: str, batch: str, first_id: DataFrame) -> None:
        rows = first_id.select(F.lit(name).alias("log"), F.lit(batch).alias("batch"), "first_id", "last_id")
        write_table(rows, self._ledger(), ["log", "batch"], replace_partitions=True)

    def next_id(self, name: str, batch: str) -> int:
        """First free id of raw log ``name`` for landing batch ``batch``.

        Above every range recorded by other batches.  The first call for a
        log records the base lake's highest id, the only scan of its ids.
        """
        spark = self.spark
        known = (read_parquet(spark, self._ledger(), ID_RANGES).filter(F.col("log") == name)
                 if path_exists(spark, self._ledger()) else None)
        # One row of two scalars comes back to the driver.
        summary = None if known is None else known.agg(
            F.count_if(F.col("batch") == BASE_BATCH).alias("has_base"),
            F.max(F.when(F.col("batch") != batch, F.col("last_id"))).alias("top")).first()
        if summary is None or not summary["has_base"]:
            base = read_table(spark, self.base_lake, name) if self.base_lake else self.read(name)
            self._record_range(name, BASE_BATCH, base.agg(
                F.lit(0).cast("bigint").alias("first_id"),
                F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id")))
            known = read_parquet(spark, self._ledger(), ID_RANGES).filter(F.col("log") == name)
            summary = known.agg(F.max(F.when(F.col("batch") != batch, F.col("last_id"))).alias("top")).first()
        return (summary["top"] or 0) + 1

    def land_rows(self, rows: DataFrame, name: str, batch: str) -> DataFrame:
        """Give ``rows`` new unique ids, append them as batch ``batch`` and return them."""
        start = self.next_id(name, batch)
        with_ids = rows.select((F.lit(start) + F.monotonically_increasing_id()).alias("id"), *rows.columns)
        self.append_batch(with_ids.select(*column_names(TABLES[name])), name, batch)
        landed = self.read_batch(name, batch)
        self._record_range(name, batch, landed.agg(
            F.lit(start).cast("bigint").alias("first_id"),
            F.coalesce(F.max("id"), F.lit(start - 1)).cast("bigint").alias("last_id")))
        return landed


def publish_reports(wh: Warehouse, top_movers: DataFrame, summary: DataFrame) -> None:
    """Write both reports into one new folder, so that they appear together."""
    one_row = F.struct(*[F.col(c) for c in summary.columns]).alias("summary")
    movers = F.struct(*[F.col(c) for c in top_movers.columns]).alias("mover")
    both = top_movers.select(movers).unionByName(summary.select(one_row), allowMissingColumns=True)
    write_table(both.coalesce(1), wh.new_version(REPORTS))


def read_report(wh: Warehouse, name: str) -> DataFrame:
    """Current version of report ``name`` (``rpt_top_movers`` or ``rpt_market_summary``)."""
    part = {"rpt_top_movers": "mover", "rpt_market_summary": "summary"}[name]
    if not wh.exists(REPORTS):
        return wh.spark.createDataFrame([], TABLES[name])
    both = wh.spark.read.parquet(wh.path(REPORTS))
    return both.filter(F.col(part).isNotNull()).select(f"{part}.*").select(*column_names(TABLES[name]))


def _stage(wh: Warehouse, rows: DataFrame, name: str, keys: list[str], refreshed: list[str]) -> DataFrame:
    """Store staged ``rows``; keys that the warehouse already holds change only their ``refreshed`` columns."""
    if wh.exists(name):
        rows = keyed.upsert(wh.read(name), rows, keys, refreshed)
    return wh.write(rows, name)


def refresh(spark: SparkSession, wh: Warehouse, as_of: datetime = config.AS_OF,
            lead_coin: str = config.LEAD_COIN, land: bool = True, batch: str | None = None,
            run_id: str | None = None) -> DataFrame:
    """Run the whole refresh on ``wh``; returns the written ``agg_daily``.

    ``run_id`` is the scheduler run that the refresh belongs to.  When a step
    fails, the run is recorded as ``FAILED``, under the batch's name if it has
    no id, and the error raised.
    """
    batch = batch or next_batch(wh)
    try:
        if land:
            land_responses(wh, batch)
        raw_prices = wh.read_raw("raw_prices")
        raw_sentiment = wh.read_raw("raw_sentiment")
        raw_ohlcv = wh.read_raw("raw_ohlcv")

        stg_prices = _stage(wh, staging.stage_prices(raw_prices), "stg_prices",
                            staging.PRICE_KEY, staging.PRICE_REFRESHED)
        stg_ohlcv = _stage(wh, staging.stage_candles(raw_ohlcv), "stg_ohlcv",
                           staging.CANDLE_KEY, staging.CANDLE_REFRESHED)
        dim = _stage(wh, staging.coin_dimension(stg_prices), "dim_coins", ["coin_id"], ["last_updated"])
        fact = wh.write_by_coin(staging.daily_bars(stg_ohlcv), "fact_prices")
        agg = wh.write_by_coin(indicators.daily_indicators(fact), "agg_daily")

        latest = reports.latest_prices(raw_prices)
        movers = reports.top_movers(agg, dim, as_of)
        summary = reports.market_summary(reports.market_figures(latest, raw_sentiment, lead_coin), as_of)
        publish_reports(wh, movers, summary)
        wh.write(reports.latest_sentiment(raw_sentiment), "latest_sentiment")

        records = audit.records_per_run(raw_prices, raw_sentiment, raw_ohlcv)
        runs = audit.run_audit(wh.read_landing("dag_runs"), records)
        write_audit(wh, runs)
        if run_id is not None:
            record_refresh(wh, run_id, as_of, "SUCCESS")
        return wh.read("agg_daily")
    except Exception:
        record_refresh(wh, run_id or batch, as_of, "FAILED")
        raise


def write_audit(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert audit rows by run_id, updating status, records and duration and keeping run_at."""
    return wh.write(keyed.upsert(wh.read("pipeline_audit"), rows, ["run_id"],
                                 ["status", "records_fetched", "duration_seconds"]), "pipeline_audit")


def record_refresh(wh: Warehouse, run_id: str, started: datetime, status: str) -> None:
    """Set the final status of a refresh run, keeping the figures that its audit row already has."""
    row = wh.spark.createDataFrame(
        [(run_id, started, status, 0, None)],
        "run_id string, run_at timestamp_ntz, status string, records_fetched int, duration_seconds double")
    wh.write(keyed.upsert(wh.read("pipeline_audit"), row, ["run_id"], ["status"]), "pipeline_audit")


def refresh_warehouse(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                      lead_coin: str = config.LEAD_COIN, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh a new warehouse seeded from ``lake_dir``: land its payloads, then rebuild all layers."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    return refresh(spark, Warehouse(spark, root, base_lake=lake_dir), as_of, lead_coin)


def catch_up_warehouse(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                       lead_coin: str = config.LEAD_COIN, warehouse_dir: str | None = None) -> DataFrame:
    """Land everything that piled up during an outage, and update the warehouse in one load.

    A folder without a warehouse first gets the one of the raw logs alone.
    """
    wh = Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"), base_lake=lake_dir)
    if not wh.exists("agg_daily"):
        refresh(spark, wh, as_of, lead_coin, land=False)
    return refresh(spark, wh, as_of, lead_coin)


def land_new_responses(spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land the responses of ``lake_dir`` that the warehouse has not landed yet; returns counts per run."""
    return land_responses(Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"), base_lake=lake_dir))


# --- incremental indicators ------------------------------------------------

def build_candle_layers(wh: Warehouse, raw_ohlcv: DataFrame) -> DataFrame:
    """Stage candles and build bars and indicators from scratch; returns ``agg_daily``."""
    stg = wh.write_by_coin(staging.stage_candles(raw_ohlcv, keep_id=True), "stg_ohlcv_polls")
    fact = wh.write_by_coin(staging.daily_bars(stg.select(*column_names(TABLES["stg_ohlcv"]))), "fact_prices")
    return wh.write_by_coin(indicators.daily_indicators(fact), "agg_daily")


def apply_candle_batch(wh: Warehouse, new_polls: DataFrame) -> DataFrame:
    """Apply a batch of raw candle polls and recompute only the coins it touches.

    A newer poll replaces its whole staged candle.  For every touched coin
    the staged candles, daily bars and the full indicator series are
    rewritten (a revised bar changes every later EMA and RSI value); rows of
    other coins stay as they are.
    """
    stg_schema = column_names(TABLES["stg_ohlcv"])
    polls = staging.valid_polls(new_polls)
    touched = polls.select("coin_id").distinct()
    current = wh.read_coins("stg_ohlcv_polls", touched).join(touched, "coin_id", "left_semi")
    known = current.select(*stg_schema, F.col("poll_id").alias("id"))
    restaged = staging.stage_candles(known.unionByName(polls.select(*stg_schema, "id")), keep_id=True)
    wh.replace_coin_rows(restaged, "stg_ohlcv_polls", touched)
    for source, name, derive in (
            ("stg_ohlcv_polls", "fact_prices", lambda stg: staging.daily_bars(stg.select(*stg_schema))),
            ("fact_prices", "agg_daily", indicators.daily_indicators)):
        rows = wh.read_coins(source, touched).join(touched, "coin_id", "left_semi")
        wh.replace_coin_rows(derive(rows), name, touched)
    return wh.read("agg_daily")
