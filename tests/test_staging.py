"""Staging, keyed merges and daily bars on small tables built here, odd rows included."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.operators import keyed, staging
from marketlake.schemas import RAW_OHLCV, RAW_PRICES, STG_OHLCV

T0 = datetime(2026, 10, 1, 10, 0, 0)


def _poll(i, run, coin, o, h, lo, c, v, candle, fetched, exchange="binance", interval="1h"):
    return (i, run, coin, exchange, interval, o, h, lo, c, v, candle, fetched)


def test_revised_candle_first_load_and_two_runs(spark):
    """A candle seen in progress and later closed: first load keeps the newest poll,
    run-by-run partial upserts keep the first poll's open, high and low."""
    rows = [
        _poll(1, "r1", "btc", 100.0, 101.0, 100.0, 101.0, 1.0, T0, T0 + timedelta(seconds=5)),
        _poll(2, "r2", "btc", 100.0, 110.0, 95.0, 108.0, 50.0, T0, T0 + timedelta(hours=1, seconds=5)),
    ]
    raw = spark.createDataFrame(rows, RAW_OHLCV)
    first_load = staging.stage_candles(raw).first()
    assert (first_load.high_price, first_load.low_price, first_load.close_price, first_load.volume) == (110.0, 95.0, 108.0, 50.0)
    replay = staging.replay_candle_staging(raw).first()
    assert (replay.open_price, replay.high_price, replay.low_price) == (100.0, 101.0, 100.0)
    assert (replay.close_price, replay.volume) == (108.0, 50.0)
    assert replay.fetched_at == T0 + timedelta(seconds=5)


def _random_polls(seed, n=400):
    rnd = random.Random(seed)
    rows, i = [], 0
    for _ in range(n):
        i += 1
        run = rnd.randrange(12)
        fetched = T0 + timedelta(hours=run, seconds=rnd.choice([1, 1, 7]))
        candle = T0 + timedelta(hours=rnd.randrange(-3, 10))
        coin = rnd.choice(["a", "b", "B", "c "])
        vals = [rnd.choice([None, 0.0, 1.0, 2.5, 1e-6, 1e5]) for _ in range(5)]
        rows.append(_poll(i, f"r{run}", coin, *vals, candle, fetched,
                          exchange=rnd.choice(["binance", "lumenex"]), interval=rnd.choice(["1h", "4h"])))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a re-landed copy with the same id
    return rows


def _brute_force_replay(rows):
    """Apply runs one at a time in fetch order with the hourly job's partial upsert."""
    table = {}
    distinct = {r[0]: r for r in rows}.values()
    for fetched in sorted({r[11] for r in distinct}):
        seen = [r for r in distinct if r[11] <= fetched]
        newest = {}
        for r in seen:
            key = (r[2], r[3], r[4], r[10])
            if key not in newest or (r[11], r[0]) > (newest[key][11], newest[key][0]):
                newest[key] = r
        for key, r in newest.items():
            if key not in table:
                table[key] = list(r)
            else:
                table[key][8], table[key][9] = r[8], r[9]
    return {k: (v[5], v[6], v[7], v[8], v[9], v[11]) for k, v in table.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_candle_staging_equals_run_by_run_replay(spark, seed):
    rows = _random_polls(seed)
    got = staging.replay_candle_staging(spark.createDataFrame(rows, RAW_OHLCV)).collect()
    want = _brute_force_replay(rows)
    assert len(got) == len(want)
    for r in got:
        key = (r.coin_id, r.exchange, r.interval, r.candle_ts)
        assert (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.fetched_at) == want[key]


@pytest.mark.parametrize("seed", [4, 5])
def test_merge_partial_run_by_run_equals_replay(spark, seed):
    """Applying runs in several merges, each holding several runs, ends where the replay does."""
    rows = _random_polls(seed)
    raw = spark.createDataFrame(rows, RAW_OHLCV).dropDuplicates(["id"])
    raw = raw.withColumn("run_first_ts", F.col("fetched_at"))
    keys = staging.CANDLE_KEY
    cols = STG_OHLCV.fieldNames()
    current = spark.createDataFrame([], STG_OHLCV).select(*cols, F.lit(None).cast("timestamp_ntz").alias("last_ts"),
                                                          F.lit(None).cast("bigint").alias("last_id"))
    for lo, hi in [(0, 3), (3, 4), (4, 9), (9, 12)]:
        part = raw.filter(F.col("run_id").isin([f"r{k}" for k in range(lo, hi)]))
        current = staging.merge_partial(current, part, keys, ["open_price", "high_price", "low_price", "fetched_at"],
                                        ["close_price", "volume"], ["run_first_ts", "run_id"])
        current = spark.createDataFrame(current.collect(), current.schema)
    want = _brute_force_replay(rows)
    got = current.collect()
    assert len(got) == len(want)
    for r in got:
        key = (r.coin_id, r.exchange, r.interval, r.candle_ts)
        assert (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.fetched_at) == want[key]


def test_stage_candles_ignores_input_order_and_copies(spark):
    rows = _random_polls(7)
    a = staging.stage_candles(spark.createDataFrame(rows, RAW_OHLCV))
    shuffled = list(rows) + rows[:20]
    random.Random(0).shuffle(shuffled)
    b = staging.stage_candles(spark.createDataFrame(shuffled, RAW_OHLCV).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select(*staging.CANDLE_KEY).distinct().count()


def test_daily_bar_ties_and_nulls(spark):
    day = datetime(2026, 10, 2)
    rows = [
        ("x", "lumenex", "1h", None, 5.0, 1.0, 3.0, 1.0, day, day),
        ("x", "binance", "4h", 7.0, 6.0, 2.0, 4.0, None, day, day),
        ("x", "binance", "1h", 9.0, 8.0, 0.5, 6.0, 2.0, day + timedelta(hours=23), day),
        ("x", "binance", "1d", 1.0, 9.0, 0.1, None, 3.0, day + timedelta(hours=23), day),
    ]
    bar = staging.daily_bars(spark.createDataFrame(rows, STG_OHLCV)).first()
    assert bar.open_price == 7.0           # earliest candle, smallest (exchange, interval)
    assert bar.close_price is None         # latest candle's close taken even when NULL
    assert bar.high_price == 9.0 and bar.low_price == 0.1
    assert bar.avg_price == pytest.approx((3.0 + 4.0 + 6.0) / 3)
    assert bar.volume == 6.0


def test_upsert_updates_only_named_columns(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    source = spark.createDataFrame([("a", None, "z"), ("c", 3, "q")], "k string, v int, w string")
    got = {r.k: (r.v, r.w) for r in keyed.upsert(target, source, ["k"], ["v"]).collect()}
    assert got == {"a": (None, "x"), "b": (2, "y"), "c": (3, "q")}
    again = keyed.upsert(keyed.upsert(target, source, ["k"], ["v"]), source, ["k"], ["v"])
    assert {r.k: (r.v, r.w) for r in again.collect()} == got


def test_price_staging_first_load_and_replay(spark):
    t = datetime(2026, 10, 3, 1, 0, 5)
    rows = [
        (1, "r1", "btc", "BTC", "Bitcoin", 100.0, 1.0, 2.0, 1.0, 9.0, t),
        (2, "r2", "btc", "BTC", "Bitcoin", 105.0, 1.5, None, 6.0, 9.5, t + timedelta(hours=1)),
        (3, "r3", "btc", "BTX", None, None, 2.0, 3.0, 7.0, None, t + timedelta(hours=2)),
    ]
    raw = spark.createDataFrame(rows, RAW_PRICES)
    first = staging.stage_prices(raw).first()
    assert first.price_usd is None and first.symbol == "BTX"
    replay = staging.replay_price_staging(raw).first()
    assert (replay.price_usd, replay.market_cap_usd, replay.volume_24h_usd) == (None, 2.0, 3.0)
    assert (replay.symbol, replay.price_change_24h_pct, replay.fetched_at) == ("BTC", 1.0, t)
    dim = staging.replay_coin_dimension(raw).first()
    assert (dim.symbol, dim.name, dim.rank, dim.last_updated) == ("BTC", "Bitcoin", 0, t)


def test_candle_gaps_on_each_feed_grid(spark):
    from marketlake.operators import quality

    day = datetime(2026, 10, 2)
    hours_1h = [0, 1, 4, 5, 7]          # missing 2, 3 and 6
    hours_4h = [0, 4, 16]               # missing 8 and 12
    rows = [("a", "binance", "1h", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in hours_1h]
    rows += [("a", "binance", "4h", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in hours_4h]
    rows += [("a", "binance", "15m", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in (0, 5)]
    rows += [("b", "lumenex", "1d", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(days=k), day) for k in (0, 1, 2)]
    got = sorted((r.coin_id, r.interval, r.missing_ts.hour)
                 for r in quality.candle_gaps(spark.createDataFrame(rows, STG_OHLCV)).collect())
    assert got == [("a", "1h", 2), ("a", "1h", 3), ("a", "1h", 6), ("a", "4h", 8), ("a", "4h", 12)]


def test_feed_coverage_counts_grid_slots(spark):
    from marketlake.operators import quality

    day = datetime(2026, 10, 2)
    rows = [("a", "binance", "1h", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in (0, 1, 4, 5, 7)]
    rows += [("a", "binance", "4h", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in (0, 4, 16)]
    rows += [("b", "lumenex", "1h", 1.0, 1.0, 1.0, 1.0, 1.0, day + timedelta(hours=h), day) for h in (22, 23, 24, 26)]
    got = {(r.coin_id, r.interval, r.date.day): (r.expected_slots, r.captured_slots, r.coverage_pct)
           for r in quality.feed_coverage(spark.createDataFrame(rows, STG_OHLCV)).collect()}
    assert got == {("a", "1h", 2): (8, 5, 62.5), ("a", "4h", 2): (5, 3, 60.0),
                   ("b", "1h", 2): (2, 2, 100.0), ("b", "1h", 3): (3, 2, 200.0 / 3)}
