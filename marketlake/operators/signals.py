"""Trading signals over indicator rows and sentiment readings, for whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions import labels
from marketlake.operators.keyed import latest_by, newest_first


def sentiment_labels(raw_sentiment: DataFrame) -> DataFrame:
    """One row per distinct reading id with its band label computed from the score."""
    df = raw_sentiment.dropDuplicates(["id"])
    return df.select("id", "fetched_at", "value", labels.sentiment_label("value").alias("label"))


def rsi_signals(agg_daily: DataFrame) -> DataFrame:
    return agg_daily.select("coin_id", "date", "rsi_14", labels.rsi_signal("rsi_14").alias("rsi_signal"))


def volatility_levels(agg_daily: DataFrame) -> DataFrame:
    return agg_daily.select("coin_id", "date", "volatility",
                            labels.volatility_level("volatility").alias("volatility_level"))


def volume_statuses(agg_daily: DataFrame) -> DataFrame:
    return agg_daily.select("coin_id", "date", "volume_spike",
                            labels.volume_status("volume_spike").alias("volume_status"))


def band_positions(agg_daily: DataFrame) -> DataFrame:
    pos = labels.band_position("avg_price", "bb_upper", "bb_lower")
    return agg_daily.select("coin_id", "date", pos.alias("band_position"),
                            labels.band_label(pos).alias("band_label"))


def with_signals(df: DataFrame) -> DataFrame:
    """Add the four signal columns to rows carrying indicator columns."""
    pos = labels.band_position("avg_price", "bb_upper", "bb_lower")
    return df.select(
        "*",
        labels.rsi_signal("rsi_14").alias("rsi_signal"),
        labels.volatility_level("volatility").alias("volatility_level"),
        labels.volume_status("volume_spike").alias("volume_status"),
        pos.alias("band_position"),
        labels.band_label(pos).alias("band_label"),
    )


def signal_summary(recent_indicators: DataFrame) -> DataFrame:
    """Per coin, the signals of its latest indicator row in the given window."""
    latest = latest_by(recent_indicators, ["coin_id"], newest_first("date"))
    return with_signals(latest).select(
        "coin_id", "date", "rsi_signal", "volatility_level", "volume_status",
        "band_position", "band_label",
    )
