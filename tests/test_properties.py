"""Randomised properties of the keyed operators (Hypothesis builds the rows)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import keyed, staging
from marketlake.schemas import RAW_OHLCV

T0 = datetime(2026, 10, 1)

poll = st.tuples(
    st.integers(1, 40),                      # id (repeats are copies)
    st.sampled_from(["a", "b", "A"]),         # coin
    st.sampled_from(["binance", "lumenex"]),  # exchange
    st.integers(0, 3),                        # candle hour
    st.integers(0, 5),                        # fetch hour
    st.one_of(st.none(), st.floats(0, 10, allow_nan=False)),  # close
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _rows_by_id(polls):
    """The first poll drawn for an id defines it; later draws of the id are its copies."""
    by_id = {}
    for i, coin, ex, ch, fh, close in polls:
        by_id.setdefault(i, (i, "r", coin, ex, "1h", 1.0, 2.0, 0.5, close, 3.0,
                             T0 + timedelta(hours=ch), T0 + timedelta(hours=fh)))
    return by_id


def _raw(spark, by_id, ids):
    return spark.createDataFrame([by_id[i] for i in ids], RAW_OHLCV)


@SETTINGS
@given(st.lists(poll, min_size=1, max_size=30))
def test_staging_is_unique_and_ignores_order_and_copies(spark, polls):
    by_id = _rows_by_id(polls)
    ids = [p[0] for p in polls]
    a = staging.stage_candles(_raw(spark, by_id, ids)).collect()
    b = staging.stage_candles(_raw(spark, by_id, list(reversed(ids)) + ids[:3]).repartition(3)).collect()
    keys = [(r.coin_id, r.exchange, r.interval, r.candle_ts) for r in a]
    assert len(keys) == len(set(keys))
    assert sorted(a, key=str) == sorted(b, key=str)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.one_of(st.none(), st.integers(0, 9))), max_size=8),
       st.lists(st.tuples(st.sampled_from("abcdef"), st.one_of(st.none(), st.integers(0, 9))), max_size=8))
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, target_rows, source_rows):
    target = spark.createDataFrame(list(dict(target_rows).items()), "k string, v int")
    source = spark.createDataFrame(list(dict(source_rows).items()), "k string, v int")
    once = keyed.upsert(target, source, ["k"], ["v"])
    twice = keyed.upsert(once, source, ["k"], ["v"])
    got = sorted(map(tuple, once.collect()), key=str)
    assert got == sorted(map(tuple, twice.collect()), key=str)
    assert len({k for k, _ in got}) == len(got)
    want = dict(target_rows) | dict(source_rows)
    assert dict(got) == want
