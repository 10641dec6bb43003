"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns each vector into a balanced binary code, so that close
vectors differ in few bits (Gong and Lazebnik, 2011).  Several rotations give
several codes, cut into keys of 16 bits; vectors that agree in any key meet in
that table's bucket and are compared there by their original components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import (connected_components, corpus_table, local_groups, lowest_hashes, materialise,
                                   whole_groups)

KEY_BITS = 16
BUCKET_ROWS = 2048    # vectors of one bucket that a task compares at once


def learn_rotations(vectors: np.ndarray, rotations: int, steps: int = 30, seed: int = 11) -> list[np.ndarray]:
    """Rotations that bring the signs of the centred, unit-length ``vectors`` closest to their values."""
    rng = np.random.default_rng(seed)
    dims = vectors.shape[1]
    found = []
    for _ in range(rotations):
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        for _ in range(steps):
            signs = np.where(vectors @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(vectors.T @ signs)
            rotation = left @ right
        found.append(rotation)
    return found


def table_keys(vectors: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
    """Key of each vector in each table: consecutive 16 bits of each rotation's code."""
    keys = []
    for rotation in rotations:
        bits = (vectors - mean) @ rotation >= 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % KEY_BITS)))
        keys.append(np.packbits(bits, axis=1).view(">u2").astype(np.int64))
    return np.concatenate(keys, axis=1)


def unit(components: pd.Series) -> np.ndarray:
    """Vectors of one length as double-precision rows of norm one."""
    rows = np.stack([np.asarray(v, np.float64) for v in components])
    rows /= np.abs(rows).max(1, keepdims=True)    # keeps squares from overflowing or vanishing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str) -> str:
    """Condition for a vector that can be compared: finite components, not all zero."""
    return (f"size({vector}) > 0 and forall({vector}, x -> x is not null and abs(x) < double('infinity')) "
            f"and exists({vector}, x -> x <> 0)")


def compare_bucket(threshold: float):
    """Task that compares the vectors of each bucket and counts the links found there first."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "bucket", rows=2 * BUCKET_ROWS):
            results = [compare_one(rows) for _, rows in frame.groupby("bucket", sort=False) if len(rows) > 1]
            if results:
                yield pd.concat(results, ignore_index=True)

    def compare_one(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, keys = unit(rows["vector"]), np.stack(rows["keys"])
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        table = rows["place"].iloc[0]
        links = vectors @ vectors.T >= threshold
        np.fill_diagonal(links, False)
        if rows["mixed"].iloc[0]:               # pairs within a part are compared elsewhere
            links &= part[:, None] != part[None, :]
        a, b = np.nonzero(links)
        first = (keys[a, :table] != keys[b, :table]).all(1)     # they meet in no earlier table
        a, b = a[first], b[first]
        order = np.argsort(ids)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        groups = local_groups(len(ids), rank[a], rank[b])[rank]
        return pd.DataFrame({"id": ids, "links": np.bincount(a, copies[b], len(ids)).astype(np.int64),
                             "reached": ids[order][groups]}).query("links > 0")

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.98, rotations: int = 3,
                 sample: int = 5000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id, embedding, label``.  Returns one row for each:
    ``vec_id, n_links`` (others linked directly) and ``component_id`` (smallest
    ``vec_id`` reachable over links).  No link is below the threshold; a close
    pair is missed only if no table holds it, about one pair in 100 at a cosine
    of 0.98 and far fewer above.  The rotations are learned from the ``sample``
    vectors whose ids hash lowest, and all vectors are indexed.

    Vectors with a null label, null, zero or with null or non-finite components
    link with nothing, nor do vectors of different lengths.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    valid = rows.where("label is not null and " + usable("vector"))
    distinct = materialise(
        valid.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")

    learned: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
    chosen = lowest_hashes(distinct, "id", sample).select("vector").toPandas()["vector"]
    for dims, own in chosen.groupby(chosen.map(len)):
        points = unit(own)
        learned[dims] = (points.mean(0), learn_rotations(points - points.mean(0), rotations))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, own in batch.groupby(batch["vector"].map(len)):
                if dims not in learned:         # a length that the sample does not hold
                    learned[dims] = (np.zeros(dims), learn_rotations(np.eye(dims), rotations, steps=0))
                yield pd.DataFrame({"id": own["id"], "keys": list(table_keys(unit(own["vector"]), *learned[dims]))})

    keys = distinct.select("id", "vector").mapInPandas(index, "id long, keys array<long>")
    entries = (materialise(keys, "keys").select("id", "keys", F.posexplode("keys").alias("place", "key"))
               .join(distinct, "id").withColumn("bucket", F.xxhash64("label", F.size("vector"), "place", "key")))
    crowded = (entries.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
               .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).alias("parts")))
    dealt = (entries.join(crowded, "bucket", "left").fillna(1, ["parts"])
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumns({"mixed": F.col("part") != F.col("other"),
                           "bucket": F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))}))
    found = materialise(
        dealt.select("bucket", "place", "part", "mixed", "id", "copies", "keys", "vector")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(compare_bucket(threshold), "id long, links long, reached long"), "found")

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counted = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return rows.join(counted, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate vectors of the corpus at a cosine of 0.98, one of each group marked as kept."""
    links = link_vectors(corpus_table(spark, corpus_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
