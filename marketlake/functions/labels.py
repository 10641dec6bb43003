"""Threshold labels for sentiment readings and indicator rows.

Every label is a ``when`` chain on a column, so labelling a whole table stays
inside whole-stage code generation.  NaN is treated like NULL before any
comparison, because Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fear-and-greed bands: (inclusive upper bound, label); above the last is
# "Extreme Greed".
SENTIMENT_BANDS = [
    (25, "Extreme Fear"),
    (45, "Fear"),
    (55, "Neutral"),
    (75, "Greed"),
]
SENTIMENT_TOP = "Extreme Greed"

RSI_OVERBOUGHT, RSI_OVERSOLD = 70.0, 30.0
VOLATILITY_HIGH, VOLATILITY_LOW = 0.05, 0.02
VOLUME_SPIKE, VOLUME_ELEVATED = 2.0, 1.5
BAND_UPPER, BAND_LOWER = 80.0, 20.0


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def no_nan(x: str | Column) -> Column:
    x = _c(x)
    return F.when(~F.isnan(x), x)


def sentiment_label(value: str | Column) -> Column:
    """Fear-and-greed band of a score; NULL stays NULL."""
    v = _c(value)
    expr = None
    for bound, label in SENTIMENT_BANDS:
        expr = F.when(v <= bound, label) if expr is None else expr.when(v <= bound, label)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(SENTIMENT_TOP))


def rsi_signal(rsi: str | Column) -> Column:
    """OVERBOUGHT above 70, OVERSOLD below 30, else NEUTRAL."""
    r = no_nan(rsi)
    return (F.when(r > RSI_OVERBOUGHT, "OVERBOUGHT")
            .when(r < RSI_OVERSOLD, "OVERSOLD").otherwise("NEUTRAL"))


def volatility_level(vol: str | Column) -> Column:
    """HIGH above 0.05, LOW below 0.02, else MODERATE."""
    v = no_nan(vol)
    return (F.when(v > VOLATILITY_HIGH, "HIGH")
            .when(v < VOLATILITY_LOW, "LOW").otherwise("MODERATE"))


def volume_status(spike: str | Column) -> Column:
    """SPIKE! above 2, ELEVATED above 1.5, else NORMAL."""
    s = no_nan(spike)
    return (F.when(s > VOLUME_SPIKE, "SPIKE!")
            .when(s > VOLUME_ELEVATED, "ELEVATED").otherwise("NORMAL"))


def band_position(price: str | Column, upper: str | Column, lower: str | Column) -> Column:
    """Percent position of ``price`` between the bands, unclamped; 50 when undefined."""
    p, u, lo = _c(price), _c(upper), _c(lower)
    width = u - lo
    undefined = u.isNull() | lo.isNull() | (u == 0) | (lo == 0) | ~(width > 0)
    return F.when(undefined, F.lit(50.0)).otherwise((p - lo) / width * 100.0)


def band_label(position: str | Column) -> Column:
    """NEAR UPPER above 80, NEAR LOWER below 20, else MID RANGE."""
    p = no_nan(position)
    return (F.when(p > BAND_UPPER, "NEAR UPPER")
            .when(p < BAND_LOWER, "NEAR LOWER").otherwise("MID RANGE"))
