"""Text formatting of money, prices, percentages and times as Spark columns.

``format_number`` groups thousands with commas and rounds the binary double
the same way Python's ``format(x, ",.Nf")`` does, so it is the base of every
number text here; variants without grouping strip the commas afterwards.
Time texts are cut from the value's own text, since ``date_format`` would pass
it through the session time zone, which skips an hour when summer time starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"

# Money suffixes by magnitude: (threshold, divisor, suffix, decimals).
MONEY_SCALES = [
    (1e12, 1e12, "T", 2),
    (1e9, 1e9, "B", 2),
    (1e6, 1e6, "M", 2),
    (1e3, 1e3, "K", 1),
]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _special(x: Column) -> Column:
    """Text of NaN and infinities as Python prints them, else NULL."""
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
    )


def fixed(x: str | Column, decimals: int, grouped: bool = True) -> Column:
    """``x`` with ``decimals`` decimals, optionally comma-grouped; NaN/inf as Python."""
    x = _c(x)
    text = F.format_number(x, decimals)
    if not grouped:
        text = F.regexp_replace(text, ",", "")
    return F.coalesce(_special(x), text)


def money_text(x: str | Column) -> Column:
    """Large dollar amounts: ``$1.23T``, ``$4.50B``, ``$7.00M``, ``$1,000.0K``, ``$12.50``.

    The scale is chosen by absolute value and ``$`` precedes the sign
    (``$-1.50B``); NULL gives ``N/A``.
    """
    x = _c(x)
    a = F.abs(x)
    expr = None
    for threshold, divisor, suffix, decimals in MONEY_SCALES:
        text = F.concat(F.lit("$"), fixed(x / divisor, decimals), F.lit(suffix))
        expr = F.when(a >= threshold, text) if expr is None else expr.when(a >= threshold, text)
    expr = expr.otherwise(F.concat(F.lit("$"), fixed(x, 2)))
    return F.when(x.isNull(), F.lit(NA)).otherwise(expr)


def price_text(x: str | Column) -> Column:
    """Spot prices: ``$1,234.56`` from 1000, ``$12.34`` from 1, else ``$0.1234``; NULL is ``N/A``."""
    x = _c(x)
    return (
        F.when(x.isNull(), F.lit(NA))
        .when(x >= 1000, F.concat(F.lit("$"), fixed(x, 2)))
        .when(x >= 1, F.concat(F.lit("$"), fixed(x, 2, grouped=False)))
        .otherwise(F.concat(F.lit("$"), fixed(x, 4, grouped=False)))
    )


def percent_text(x: str | Column, decimals: int = 2) -> Column:
    """``12.34%`` (no grouping); NaN and infinities as ``nan%`` / ``inf%``."""
    return F.concat(fixed(x, decimals, grouped=False), F.lit("%"))


def refresh_label(ts: str | Column) -> Column:
    """``Oct 05, 23:00 UTC``: seconds dropped, not rounded."""
    day = F.date_format(F.to_date(_c(ts)), "MMM dd")
    return F.concat(day, F.lit(", "), F.substring(_c(ts).cast("string"), 12, 5), F.lit(" UTC"))


def datetime_text(ts: str | Column) -> Column:
    """``2026-10-05 23:00:07``: fractions dropped, not rounded."""
    return F.substring(_c(ts).cast("string"), 1, 19)


def seconds_text(x: str | Column) -> Column:
    """Durations as ``12.3s``; NULL gives ``N/A``."""
    x = _c(x)
    return F.when(x.isNull(), F.lit(NA)).otherwise(F.concat(fixed(x, 1, grouped=False), F.lit("s")))


def capitalize(x: str | Column) -> Column:
    """First character upper-cased and the rest lower-cased (unlike ``initcap``)."""
    x = _c(x)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))
