"""Indicator series against hand-checked values and an independent pandas version."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import indicators, recursive
from marketlake.schemas import FACT_PRICES

# One coin on consecutive days with high = close + 2 and low = close - 1, and
# the expected indicators worked out from the formulas.
WARMUP = [
    # close, volume, sma_7, ema_7, rsi_14, bb_upper, bb_lower, vwap, volatility, volume_spike, 1d %, 7d %
    (100, 10, 100, 100, 100, 100, 100, 100.333333, 0, 1, 0, 0),
    (102, 20, 101, 100.5, 100, 103, 99, 101.666667, 0, 1.333333, 2, 0),
    (101, 10, 101, 100.625, 65, 102.632993, 99.367007, 101.583333, 0.021075, 0.75, -0.980392, 0),
    (105, 40, 102, 101.71875, 86.042945, 105.741657, 98.258343, 103.458333, 0.024879, 2, 3.960396, 0),
    (103, 0, 102.2, 102.039062, 65, 105.640930, 98.759070, 103.458333, 0.027025, 0, -1.904762, 0),
    (108, 10, 103.166667, 103.529297, 78.895825, 108.510407, 97.822927, 104, 0.029691, 0.666667, 4.854369, 0),
    (107, 20, 103.714286, 104.396973, 72.680697, 109.342204, 98.086367, 104.606061, 0.028468, 1.272727, -0.925926, 0),
    (110, 90, 105.142857, 105.797729, 78.223099, 111.208204, 97.791796, 107.183333, 0.026713, 3.315789, 2.803738, 10),
]
COLUMNS = ["sma_7", "ema_7", "rsi_14", "bb_upper", "bb_lower", "vwap", "volatility", "volume_spike",
           "price_change_1d_pct", "price_change_7d_pct"]


def _bars(spark, coin, closes, volumes, high_off=2.0, low_off=1.0, start=date(2026, 1, 1)):
    rows = [(coin, start + timedelta(days=i), c, c, c + high_off, c - low_off, c, v, None, None)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, FACT_PRICES)


def test_warmup_series(spark):
    closes = [float(r[0]) for r in WARMUP]
    volumes = [float(r[1]) for r in WARMUP]
    got = indicators.daily_indicators(_bars(spark, "coin", closes, volumes)).orderBy("date").toPandas()
    assert len(got) == len(WARMUP)
    for i, row in enumerate(WARMUP):
        for col, want in zip(COLUMNS, row[2:]):
            assert got[col][i] == pytest.approx(want, abs=1e-6), (i, col)


def test_zero_prices_and_volumes(spark):
    got = indicators.daily_indicators(_bars(spark, "z", [1.0, 0.0, 0.0, 2.0], [0.0] * 4, 0.0, 0.0)) \
        .orderBy("date").toPandas()
    assert list(got["price_change_1d_pct"][:3]) == [0.0, -100.0, 0.0]
    assert math.isinf(got["price_change_1d_pct"][3]) and got["price_change_1d_pct"][3] > 0
    assert list(got["rsi_14"][:3]) == [100.0, 0.0, 0.0]
    assert got["rsi_14"][3] == pytest.approx(69.875223, abs=1e-6)
    assert (got["vwap"] == 0).all() and (got["volatility"] == 0).all()
    assert got["avg_volume"].isna().all() and (got["volume_spike"] == 1).all()


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], FACT_PRICES)
    assert indicators.daily_indicators(empty).count() == 0


def test_bars_with_missing_measures_are_dropped(spark):
    rows = [("c", date(2026, 1, 1), 1.0, 1.0, 2.0, 0.5, 1.0, 5.0, None, None),
            ("c", date(2026, 1, 2), 1.0, None, 2.0, 0.5, 1.0, 5.0, None, None),
            ("c", date(2026, 1, 3), 1.0, 2.0, 2.5, 0.5, 1.5, 5.0, None, None)]
    got = indicators.daily_indicators(spark.createDataFrame(rows, FACT_PRICES)).orderBy("date").toPandas()
    assert [d.day for d in got["date"]] == [1, 3]
    assert got["price_change_1d_pct"][1] == pytest.approx(100.0)


def _pandas_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    """Independent per-coin version of the indicator formulas, in plain pandas."""
    out = []
    for coin, g in pdf.sort_values(["coin_id", "date"]).groupby("coin_id", sort=False):
        c, v = g["close"].to_numpy(), g["volume"].to_numpy()
        h, lo = g["high"].to_numpy(), g["low"].to_numpy()
        s = pd.Series(c)
        ema = s.ewm(span=7, adjust=False).mean().to_numpy()
        d = s.diff().fillna(0.0)
        up = d.clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        down = (-d).clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        rsi = np.where(down == 0, 100.0, 100 - 100 / (1 + up / down.replace(0, np.nan)))
        tp = (h + lo + c) / 3
        out.append(pd.DataFrame({"coin_id": coin, "date": g["date"].to_numpy(), "ema_7": ema, "rsi_14": rsi,
                                 "sma_7": s.rolling(7, min_periods=1).mean().to_numpy(),
                                 "avg_price": tp}))
    return pd.concat(out)


def test_recursive_indicators_match_pandas_ewm(spark, lake):
    from marketlake.plans.common import bars
    fact = bars(spark, lake).toPandas()
    fact = fact.dropna(subset=["high_price", "low_price", "close_price", "volume"])
    ref = _pandas_indicators(fact.rename(columns={"price_date": "date", "close_price": "close",
                                                  "high_price": "high", "low_price": "low"}))
    got = indicators.daily_indicators(bars(spark, lake)).toPandas()
    m = got.merge(ref, on=["coin_id", "date"], suffixes=("", "_ref"))
    assert len(m) == len(got) == len(ref)
    for col in ("ema_7", "rsi_14", "sma_7", "avg_price"):
        np.testing.assert_allclose(m[col], m[f"{col}_ref"], rtol=1e-9, atol=1e-9)


def test_later_bar_never_changes_earlier_rows(spark):
    closes = [10.0, 11.0, 9.0, 12.0, 12.5, 8.0, 9.5]
    vols = [1.0, 2.0, 0.0, 4.0, 1.0, 3.0, 2.0]
    full = indicators.daily_indicators(_bars(spark, "c", closes, vols)).orderBy("date").toPandas()
    part = indicators.daily_indicators(_bars(spark, "c", closes[:4], vols[:4])).orderBy("date").toPandas()
    pd.testing.assert_frame_equal(full.iloc[:4].reset_index(drop=True), part)


def test_rsi_in_range_and_bands_ordered(spark, lake):
    from marketlake.plans.common import indicator_rows
    got = indicator_rows(spark, lake).toPandas()
    assert got["rsi_14"].between(0, 100).all()
    assert (got["bb_upper"] >= got["bb_middle"] - 1e-9).all()
    assert (got["bb_middle"] >= got["bb_lower"] - 1e-9).all()


def test_macd_follows_its_recurrence(spark):
    closes = [10.0, 12.0, 11.0, 0.0, 15.0, 15.0, 9.5]
    bars = spark.createDataFrame(
        [("a", date(2026, 1, 1) + timedelta(days=2 * i), c, c, c, 1.0) for i, c in enumerate(closes)]
        + [("a", date(2026, 3, 1), 1.0, 1.0, 1.0, None), ("b", date(2026, 1, 1), 5.0, 5.0, 5.0, 1.0)],
        "coin_id string, price_date date, high_price double, low_price double, close_price double, volume double")
    got = indicators.macd(bars).orderBy("coin_id", "date").collect()
    fast = slow = closes[0]
    signal = 0.0
    for row, close in zip(got, closes):
        fast += (close - fast) * 2 / 13
        slow += (close - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        want = (fast - slow, signal, fast - slow - signal)
        assert all(abs(x - y) < 1e-9 for x, y in zip((row.macd, row.macd_signal, row.macd_diff), want))
    assert len(got) == 8 and tuple(got[7])[2:] == (0.0, 0.0, 0.0)


def test_averages_of_long_series_follow_their_recurrence(spark):
    """Series over several blocks of the running sum, one of them flat for longer than a block."""
    rng = np.random.default_rng(3)
    walk = np.abs(100 + rng.normal(0, 2, 1300).cumsum())
    flat = np.concatenate([rng.uniform(1, 2, 20), np.full(1200, 1.5)])
    frames = [pd.DataFrame({"coin_id": coin, "date": [date(2020, 1, 1) + timedelta(days=i) for i in range(len(closes))],
                            "close_price": closes}) for coin, closes in (("walk", walk), ("flat", flat))]
    rows = spark.createDataFrame(pd.concat(frames), "coin_id string, date date, close_price double")
    got = recursive.with_ema_rsi(rows).orderBy("date").toPandas()
    for coin, closes in (("walk", walk), ("flat", flat)):
        ema, up, down, previous, want = closes[0], 0.0, 0.0, closes[0], []
        for close in closes:
            ema += (close - ema) * 2 / 8
            up += (max(close - previous, 0) - up) / 14
            down += (max(previous - close, 0) - down) / 14
            previous = close
            want.append((ema, 100 - 100 / (1 + up / down) if down else 100.0))
        part = got[got["coin_id"] == coin]
        np.testing.assert_allclose(part[["ema_7", "rsi_14"]].to_numpy(), want, rtol=1e-9)
