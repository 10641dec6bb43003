"""Helpers shared by the corpus operators: tables, intermediate results, links to groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

# Bytes of text that one numpy pass handles at a time, which bounds a task's memory.
SLAB_BYTES = 2_000_000


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs no recomputation, and
    gives Spark the true size of the table for its choice of joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Stable bucket of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string")) % buckets


def lowest_hashes(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` rows whose ``key`` hashes lowest, in that order: a bounded, repeatable sample.

    A first filter on the hash leaves about twice as many rows in all, so that
    tasks send next to nothing to the driver, however many there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    share = min(1.0, 2 * max(limit, 500) / max(rows.count(), 1))
    return rows.where(place < int(share * (1 << 40))).orderBy(place, key).limit(limit)


def slabs(texts: list[bytes | str], limit: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` characters each, never cutting a text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def whole_groups(batches: Iterable[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` into frames of about ``rows`` rows that split no key."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        cut = int(np.searchsorted(frame[key].to_numpy(), frame[key].iloc[-1]))
        if cut:
            yield frame.iloc[:cut]
        held, size = [frame.iloc[cut:]], len(frame) - cut
    if size:
        yield pd.concat(held, ignore_index=True)


def local_groups(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items over the links ``a``-``b``."""
    labels = np.arange(n) if labels is None else labels
    while len(a):
        la, lb = labels[a], labels[b]
        open_links = la != lb
        if not open_links.any():
            break
        a, b, la, lb = a[open_links], b[open_links], la[open_links], lb[open_links]
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while True:
            shorter = labels[labels]
            if (shorter == labels).all():
                break
            labels = shorter
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (two long columns a, b).

    Returns ``id, component_id`` for every id that has a link, the component
    being its smallest id.  Alternates large-star and small-star steps, which
    shrink every component to a star in a logarithmic number of passes; each
    pass is a pair of shuffles with partial minima, so a hub of any degree is
    never gathered in one task.
    """
    stars = materialise(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi <> lo").distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).unionByName(
                stars.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        large = materialise(large.where("hi <> lo").distinct(), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where("hi <> lo")
        stars = materialise(small.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")
