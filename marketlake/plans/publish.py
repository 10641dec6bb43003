"""Publish the datasets that the dashboard shows, from the stored tables of a warehouse.

No raw log is read: every dataset is a filter or a choice of rows over a layer
that the refresh has written.  All datasets go into one table, partitioned by
dataset and written at once, so that readers never see some of them from an
older refresh than others.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import config
from marketlake.operators import audit, keyed, reports
from marketlake.plans.warehouse import Warehouse, read_report, refresh
from marketlake.session import new_work_dir
from marketlake.sources.lake import read_parquet

PUBLISHED = "dashboard"

# Datasets with the column that tells their newest row, if they have one.
TIME_COLUMNS = {
    "market_summary": "calculated_at",
    "top_movers": "calculated_at",
    "coin_prices": None,
    "price_analysis": "candle_ts",
    "daily_indicators": "date",
    "pipeline_runs": "run_at",
    "coins_meta": "last_updated",
    "sentiment": "fetched_at",
}


def dashboard_datasets(wh: Warehouse, as_of: datetime = config.AS_OF) -> dict[str, DataFrame]:
    """The datasets by name; one whose table is empty or not written yet is empty."""
    newest_day = keyed.latest_by(wh.read("stg_prices"), ["coin_id"], keyed.newest_first("fetched_date"))
    return {
        "market_summary": read_report(wh, "rpt_market_summary"),
        "top_movers": read_report(wh, "rpt_top_movers"),
        "coin_prices": newest_day.select(*reports.LATEST_PRICE_COLUMNS),
        "price_analysis": reports.candles_since(wh.read("stg_ohlcv"), as_of),
        "daily_indicators": reports.indicators_since(wh.read("agg_daily"), as_of),
        "pipeline_runs": audit.recent_runs(wh.read("pipeline_audit")),
        "coins_meta": wh.read("dim_coins"),
        "sentiment": wh.read("latest_sentiment"),
    }


def publish(wh: Warehouse, datasets: dict[str, DataFrame]) -> DataFrame:
    """Write all ``datasets`` together; returns one row for each with its size and newest time."""
    rows = None
    for name, data in datasets.items():
        time = TIME_COLUMNS[name]
        part = data.select(
            F.lit(name).alias("dataset"),
            (F.col("coin_id") if "coin_id" in data.columns else F.lit(None).cast("string")).alias("coin_id"),
            (F.col(time) if time else F.lit(None)).cast("timestamp_ntz").alias("at"),
            F.struct(*data.columns).alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    published = wh.write_parts(rows, PUBLISHED, "dataset")
    found = published.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("coin_id").alias("coins"), F.max("at").alias("newest"))
    listed = wh.spark.createDataFrame([(name, "coin_id" in data.columns) for name, data in datasets.items()],
                                      "dataset string, has_coins boolean")
    return listed.join(found, "dataset", "left").select(
        "dataset", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("has_coins"), F.coalesce("coins", F.lit(0))).cast("bigint").alias("coin_count"), "newest")


def published_dataset(wh: Warehouse, name: str) -> DataFrame:
    """One dataset as last published; only its own partition and columns are read."""
    # An empty dashboard has no files that tell the columns.
    schema = T.StructType().add("dataset", "string").add(name, dashboard_datasets(wh)[name].schema)
    table = read_parquet(wh.spark, wh.path(PUBLISHED), schema)
    return table.filter(F.col("dataset") == name).select(f"{name}.*")


def publish_dashboard(spark: SparkSession, lake_dir: str, as_of: datetime = config.AS_OF,
                      lead_coin: str = config.LEAD_COIN, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the dashboard of the warehouse in ``warehouse_dir``, refreshing one from ``lake_dir`` if it has none."""
    wh = Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"), base_lake=lake_dir)
    if not wh.exists("agg_daily"):
        refresh(spark, wh, as_of, lead_coin)
    return publish(wh, dashboard_datasets(wh, as_of))
