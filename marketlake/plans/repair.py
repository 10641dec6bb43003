"""Move candles that were stored under an unmapped trading pair to the coin behind it.

A pair missing from ``coin_pairs`` lands its candles under the lower-cased pair,
where no report finds them.  The symbols of the price log tell which coin it is;
a pair that fits several coins is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.warehouse import BATCH_COLUMN, Warehouse, apply_candle_batch, build_candle_layers
from marketlake.schemas import TABLES, column_names, with_landing_batch
from marketlake.session import new_work_dir
from marketlake.sources.lake import read_parquet, read_table

QUOTE = "USDT"
FOUND = "unmapped_coins"
LAYERS = ("stg_ohlcv_polls", "fact_prices", "agg_daily")


def unmapped_coins(raw_ohlcv: DataFrame, raw_prices: DataFrame, coin_pairs: DataFrame) -> DataFrame:
    """Stored ids that no pair maps to: ``stored_id, coin_id, candidates, candle_rows``.

    ``coin_id`` is the one coin whose symbol and the quote currency give the
    stored id, whatever their case, and NULL if there is none or more than one.
    """
    mapped = coin_pairs.select("coin_id").distinct()
    stored = (raw_ohlcv.filter(F.col("coin_id").isNotNull()).join(mapped, "coin_id", "left_anti")
              .select(F.col("coin_id").alias("stored_id"), "id").distinct()
              .groupBy("stored_id").agg(F.count(F.lit(1)).alias("candle_rows")))
    coins = (raw_prices.filter((F.col("symbol") != "") & F.col("coin_id").isNotNull())
             .select(F.lower(F.concat("symbol", F.lit(QUOTE))).alias("pair"), "coin_id").distinct()
             .groupBy("pair").agg(F.count(F.lit(1)).alias("candidates"), F.min("coin_id").alias("coin_id")))
    return stored.join(coins, F.lower("stored_id") == F.col("pair"), "left").select(
        "stored_id", F.when(F.col("candidates") == 1, F.col("coin_id")).alias("coin_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "candle_rows")


def _relabel(candles: DataFrame, resolved: DataFrame) -> DataFrame:
    """``candles`` with the ids of ``resolved`` replaced by their coins; other rows stay as they are."""
    known = resolved.select("stored_id", F.col("coin_id").alias("found_coin"))
    coin: Column = F.coalesce("found_coin", "coin_id")
    return candles.join(known, F.col("coin_id") == F.col("stored_id"), "left").select(
        *[coin.alias(c) if c == "coin_id" else F.col(c) for c in candles.columns])


def repair_unmapped(wh: Warehouse) -> DataFrame:
    """Map the pairs that can be told, and move their candles, bars and indicators; returns what was found.

    Only the landing batches that hold such candles and the coins concerned are
    written anew.  The raw log is relabelled last, so a repair that broke off
    finds the same pairs again.
    """
    raw, pairs = wh.read("raw_ohlcv"), wh.read("coin_pairs")
    found = wh.write(unmapped_coins(raw, wh.read("raw_prices"), pairs), FOUND)
    resolved = found.filter(F.col("coin_id").isNotNull())
    if resolved.isEmpty():
        return found
    old_ids = resolved.select(F.col("stored_id").alias("coin_id"))

    apply_candle_batch(wh, _relabel(raw.join(old_ids, "coin_id", "left_semi"), resolved))
    for name in LAYERS:
        wh.remove_coin_rows(name, old_ids)
    added = resolved.select(F.upper("stored_id").alias("symbol"), "coin_id")
    wh.write(pairs.unionByName(added).distinct(), "coin_pairs")

    log = read_parquet(wh.spark, wh.path("raw_ohlcv"), with_landing_batch(TABLES["raw_ohlcv"]))
    # The landing batches that hold such candles: a short list that prunes the partitions read.
    batches = [r[0] for r in log.join(old_ids, "coin_id", "left_semi").select(BATCH_COLUMN).distinct().collect()]
    wh.overwrite_partitions(_relabel(log.filter(F.col(BATCH_COLUMN).isin(batches)), resolved), "raw_ohlcv", [BATCH_COLUMN])
    return found


def take_over_lake(wh: Warehouse, lake_dir: str) -> None:
    """Copy the logs of a lake into a warehouse that will own them, and build its candle layers.

    Candles are kept by fetch date, so that a later repair rewrites only the
    days on which the wrong ones arrived.
    """
    candles = read_table(wh.spark, lake_dir, "raw_ohlcv")
    day = F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("undated"))
    wh.overwrite_partitions(candles.withColumn(BATCH_COLUMN, day), "raw_ohlcv", [BATCH_COLUMN])
    for name in ("raw_prices", "coin_pairs"):
        wh.write(read_table(wh.spark, lake_dir, name).select(*column_names(TABLES[name])), name)
    build_candle_layers(wh, wh.read("raw_ohlcv"))


def repair_unmapped_coins(spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Repair the unmapped pairs of the warehouse in ``warehouse_dir``, built from ``lake_dir`` if it is new."""
    wh = Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    if not wh.exists("agg_daily"):
        take_over_lake(wh, lake_dir)
    return repair_unmapped(wh)
