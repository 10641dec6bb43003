"""Keyed row selection and merges.

``latest_by`` is the lake's "newest row per key" (SQL ``DISTINCT ON``).  It
is written as ``row_number() == 1`` so that Spark plans a partial
``WindowGroupLimit`` before the shuffle: each map task keeps one row per key,
so a hot key that holds a large share of the input reaches its reducer as at
most one row per map partition.

``upsert`` merges a keyed source into a keyed target: new keys insert the
whole row, matched keys change only the named columns (an incoming NULL does
overwrite), and other target rows stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (give descending columns)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_first(*cols: str) -> list[Column]:
    """Descending order on ``cols`` with NULLs last, for :func:`latest_by`."""
    return [F.col(c).desc_nulls_last() for c in cols]


def distinct_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Drop re-landed copies: one row per ``id_col`` (copies are identical rows)."""
    return df.dropDuplicates([id_col])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` with one full outer join.

    ``update_cols`` are the columns a matched key takes from the source;
    ``None`` means every non-key column.  ``source`` must be unique on
    ``keys`` and rows with NULL keys must be removed beforehand.  The output
    has the target's columns in the target's order.
    """
    cols = [c for c in target.columns if c not in keys]
    update = set(cols if update_cols is None else update_cols)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    j = t.join(s, list(keys), "full_outer")
    out = []
    for c in cols:
        if c in update:
            expr = F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.when(F.col("_in_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}"))
        out.append(expr.alias(c))
    return j.select(*keys, *out).select(*target.columns)


def replace_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that replaces whole rows: target rows of other keys plus all of source."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))
