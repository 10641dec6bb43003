"""Moving candles from unmapped trading pairs to their coins."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from marketlake.operators import indicators, staging
from marketlake.plans.repair import repair_unmapped, take_over_lake, unmapped_coins
from marketlake.plans.warehouse import Warehouse
from marketlake.schemas import COIN_PAIRS, RAW_OHLCV, RAW_PRICES
from tests.compare import assert_same_rows

T0 = datetime(2026, 10, 1)


def test_only_unambiguous_pairs_are_resolved(spark):
    candles = [(1, "zedusdt"), (1, "zedusdt"), (2, "zedusdt"), (3, "twousdt"), (4, "noneusdt"), (5, "aurelion"), (6, None)]
    prices = [("zedcoin", "ZED"), ("zedcoin", "zed"), ("a", "TWO"), ("b", "TWO"), ("c", ""), ("d", "NONE "), (None, "NONE")]
    found = unmapped_coins(
        spark.createDataFrame([(i, "r", c, "x", "1h", 1.0, 1.0, 1.0, 1.0, 1.0, T0, T0) for i, c in candles], RAW_OHLCV),
        spark.createDataFrame([(i, "r", c, s, c, 1.0, 1.0, 1.0, 1.0, 1.0, T0) for i, (c, s) in enumerate(prices)], RAW_PRICES),
        spark.createDataFrame([("AURUSDT", "aurelion")], COIN_PAIRS))
    assert {tuple(r) for r in found.collect()} == {
        ("zedusdt", "zedcoin", 1, 2), ("twousdt", None, 2, 1), ("noneusdt", None, 0, 1)}


def test_repair_moves_history_and_leaves_the_rest(spark, lake):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    take_over_lake(wh, lake)
    pairs = wh.read("coin_pairs")
    # A mapped coin loses its pair, so its candles are found under the lower-cased one.
    lost = pairs.join(wh.read("raw_prices").select("coin_id", "symbol").distinct(), "coin_id").filter(
        F.col("coin_id") != "aurelion").select("coin_id", pairs["symbol"].alias("pair")).first()
    before = wh.read("raw_ohlcv")
    stored = F.when(F.col("coin_id") == lost.coin_id, lost.pair.lower()).otherwise(F.col("coin_id"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    broken = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/lake"
    before.withColumn("coin_id", stored).write.parquet(f"{broken}/raw_ohlcv.parquet")
    pairs.filter(F.col("coin_id") != lost.coin_id).write.parquet(f"{broken}/coin_pairs.parquet")
    spark.read.parquet(f"{lake}/raw_prices.parquet").write.parquet(f"{broken}/raw_prices.parquet")
    take_over_lake(wh, broken)

    found = {r.stored_id: r.coin_id for r in repair_unmapped(wh).collect()}
    resolved = {old: new for old, new in found.items() if new}
    assert resolved[lost.pair.lower()] == lost.coin_id
    for name in ("raw_ohlcv", "stg_ohlcv_polls", "fact_prices", "agg_daily"):
        assert not {r.coin_id for r in wh.read(name).select("coin_id").distinct().collect()} & set(resolved)
    assert wh.read("raw_ohlcv").count() == before.count()
    assert wh.read("coin_pairs").filter(F.col("coin_id") == lost.coin_id).first().symbol == lost.pair
    rebuilt = indicators.daily_indicators(staging.daily_bars(staging.stage_candles(wh.read("raw_ohlcv"))))
    assert_same_rows(wh.read("agg_daily").toPandas(), rebuilt.toPandas())
    assert {r.stored_id for r in repair_unmapped(wh).collect()} == set(found) - set(resolved)
