"""Text formats and threshold labels at their boundaries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions import formatting as fmt
from marketlake.functions import labels
from marketlake.operators import audit


def _one(spark, col, values, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_money_text(spark):
    vals = [999999.0, -1.5e9, 12.5, None, 1.2345e12, 5e6, 1000.0, 999.994, 0.0]
    assert _one(spark, fmt.money_text, vals) == [
        "$1,000.0K", "$-1.50B", "$12.50", "N/A", "$1.23T", "$5.00M", "$1.0K", "$999.99", "$0.00"]


def test_price_text(spark):
    vals = [1000.0, 999.999, 0.5, None, 1234567.891, 1.0, 0.00001234]
    assert _one(spark, fmt.price_text, vals) == [
        "$1,000.00", "$1000.00", "$0.5000", "N/A", "$1,234,567.89", "$1.00", "$0.0000"]


def test_sentiment_bands(spark):
    vals = [25, 26, 45, 46, 55, 56, 75, 76, 0, None]
    assert _one(spark, labels.sentiment_label, vals, "int") == [
        "Extreme Fear", "Fear", "Fear", "Neutral", "Neutral", "Greed", "Greed", "Extreme Greed",
        "Extreme Fear", None]


def test_signal_thresholds(spark):
    assert _one(spark, labels.rsi_signal, [30.0, 70.0, 70.1, 29.9, None, float("nan")]) == [
        "NEUTRAL", "NEUTRAL", "OVERBOUGHT", "OVERSOLD", "NEUTRAL", "NEUTRAL"]
    assert _one(spark, labels.volatility_level, [0.02, 0.05, 0.051, 0.019, None]) == [
        "MODERATE", "MODERATE", "HIGH", "LOW", "MODERATE"]
    assert _one(spark, labels.volume_status, [1.5, 2.0, 2.01, 1.51, None]) == [
        "NORMAL", "ELEVATED", "SPIKE!", "ELEVATED", "NORMAL"]
    assert _one(spark, labels.band_label, [20.0, 80.0, 80.5, 19.0]) == [
        "MID RANGE", "MID RANGE", "NEAR UPPER", "NEAR LOWER"]


def test_band_position(spark):
    rows = [(105.0, 110.0, 100.0), (1.0, 5.0, 5.0), (1.0, 5.0, 0.0), (1.0, None, 1.0), (120.0, 110.0, 100.0)]
    df = spark.createDataFrame(rows, "p double, u double, l double")
    got = [r[0] for r in df.select(labels.band_position("p", "u", "l")).collect()]
    assert got == [50.0, 50.0, 50.0, 50.0, 200.0]


@pytest.mark.parametrize("ok, total, tier", [(16, 20, "good"), (10, 20, "warning"), (9, 20, "bad")])
def test_run_health_tiers(spark, ok, total, tier):
    rows = [(f"r{i:02d}", datetime(2026, 10, 1, i), "SUCCESS" if i < ok else "FAILED", 3, 1.5)
            for i in range(total)]
    recent = spark.createDataFrame(rows, "run_id string, run_at timestamp_ntz, status string, "
                                         "records_fetched int, duration_seconds double")
    h = audit.run_health(recent).first()
    assert (h.total_runs, h.success_runs, h.tier) == (total, ok, tier)
    assert h.last_run_at == datetime(2026, 10, 1, total - 1) and h.total_records == 3 * total


def test_run_health_is_empty_without_runs(spark):
    recent = spark.createDataFrame([], "run_id string, run_at timestamp_ntz, status string, "
                                       "records_fetched int, duration_seconds double")
    assert audit.run_health(recent).count() == 0


def test_labels_and_durations(spark):
    df = spark.createDataFrame([(datetime(2026, 10, 5, 23, 0, 59, 999999), 12.34), (None, None)],
                               "t timestamp_ntz, d double")
    got = df.select(fmt.refresh_label("t"), fmt.datetime_text("t"), fmt.seconds_text("d")).collect()
    assert tuple(got[0]) == ("Oct 05, 23:00 UTC", "2026-10-05 23:00:59", "12.3s")
    assert tuple(got[1]) == (None, None, "N/A")
