"""Ranked lexical search: the best documents for each query, by the no-random-access algorithm.

A posting is one term of a query in one document, and its impact is what it adds
to the document's score.  Each slab of documents keeps its postings in lists
sorted by impact.  A query reads its terms' lists from the top, all to the same
depth, and knows of every document seen a lower bound of its score (the impacts
read) and an upper bound (the lists not read to the end may still add their next
impact).  Reading stops once no other document can reach the best ones and their
own bounds meet (Fagin, Lotem and Naor, 2003).  A final ranking over the best of
all slabs is exact, because a document's score does not depend on its slab.

Queries are taken in blocks of bounded size, each with one pass over all
documents, so neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, materialise

# Byte that each byte of a text stands for: letters A-Z in lower case, other ASCII than letters and digits a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
FIRST_DEPTH = 64
SLAB_POSTINGS = 2_000_000
BLOCK_CHARS = 5_000_000


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with only A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Corpus(NamedTuple):
    """What weights and scores take from the whole corpus."""

    documents: int      # with at least one term
    terms: int          # of all documents, repeats included

    def weight(self, document_frequency: np.ndarray) -> np.ndarray:
        """Rarity of terms in thousandths."""
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * document_frequency + 1))).astype(np.int64)

    def length_penalty(self, n_terms: np.ndarray) -> np.ndarray:
        """25 for the shortest documents and 100 for those of mean length."""
        return 25 + 75 * n_terms * self.documents // max(self.terms, 1)


def impact(weight: np.ndarray, count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term add to a document's score."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * penalty))


class Postings(NamedTuple):
    """Postings of one slab sorted by term, then falling impact; those of term t start at ``starts[t]``."""

    starts: np.ndarray
    row: np.ndarray
    impact: np.ndarray
    doc_id: np.ndarray      # of each row of the slab
    penalty: np.ndarray     # of each row of the slab


def best_rows(slab: Postings, terms: np.ndarray, repeats: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` highest scores above 0 for one query, and the scores; equal scores by document id.

    Reads the impact-sorted lists of ``terms`` only as far as needed to settle
    which rows these are, their order and their scores.
    """
    starts, ends = slab.starts[terms], slab.starts[terms + 1]
    here = ends > starts
    terms, repeats, starts, ends = terms[here], repeats[here], starts[here], ends[here]
    weights = weights[terms] * repeats
    lower = np.zeros(len(slab.doc_id), np.int64)
    seen = np.zeros((len(terms), len(slab.doc_id)), bool)
    read, depth = 0, FIRST_DEPTH
    while len(terms):
        ahead = np.zeros(len(terms), np.int64)
        for t, (start, end) in enumerate(zip(starts, ends)):
            part = slice(start + read, min(start + depth, end))
            rows = slab.row[part]
            lower[rows] += slab.impact[part] * repeats[t]
            seen[t, rows] = True
            if start + depth < end:
                ahead[t] = slab.impact[start + depth] * repeats[t]
        found = np.flatnonzero(lower)
        best = found[np.lexsort((slab.doc_id[found], -lower[found]))[:k]]
        if not ahead.any():
            return best, lower[best]
        if len(best) == k:
            # A document that holds a term at all has at least the impact of one occurrence;
            # once a list has fallen below that, the document is not in the rest of it.
            least = impact(weights[:, None], np.int64(1), slab.penalty[None, found])
            open_lists = ~seen[:, found] & (least <= ahead[:, None])
            upper = lower[found] + (open_lists * ahead[:, None]).sum(0)
            final = upper == lower[found]
            last = lower[best[-1]]
            rivals = upper >= last
            if ahead.sum() < last and final[rivals].all():
                return best, lower[best]
        read, depth = depth, depth * 2
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def count_terms(documents: DataFrame, wanted: frozenset[bytes]) -> DataFrame:
    """``doc_id, n_terms`` and, for the ``wanted`` terms a document holds, ``terms`` and ``counts``."""
    numbers = {term: i for i, term in enumerate(sorted(wanted))}

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                terms = terms_of(text)
                held = Counter(filter(numbers.__contains__, terms))
                found.append((len(terms), [numbers[term] for term in held], list(held.values())))
            yield pd.DataFrame(found, columns=["n_terms", "terms", "counts"]).assign(doc_id=batch["doc_id"].to_numpy())

    return documents.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _slabs(batches: Iterable[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """Join batches until they hold about ``SLAB_POSTINGS`` postings, or fewer for a ``longest`` query of many terms."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += max(int(batch["terms"].str.len().sum()), len(batch) * (1 + longest // 50))
        if size >= SLAB_POSTINGS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _search_block(documents: DataFrame, queries: list[tuple[int, Counter]], k: int) -> DataFrame:
    """``query, doc_id, score``: candidates for the ``k`` best documents of each query, the best among them."""
    spark = documents.sparkSession
    vocabulary = sorted({term for _, terms in queries for term in terms})
    counted = materialise(count_terms(documents, frozenset(vocabulary)), "term-counts")
    totals = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    corpus = Corpus(*totals)
    frequency = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block, which the block's size bounds.
    for term, documents_with in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = documents_with
    number = {term: i for i, term in enumerate(vocabulary)}
    shared = spark.sparkContext.broadcast((
        corpus.weight(frequency),
        [(query, np.array([number[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64))
         for query, terms in queries]))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, asked = shared.value
        for slab in _slabs(batches, max((len(terms) for _, terms, _ in asked), default=0)):
            sizes = slab["terms"].str.len().to_numpy()
            if not sizes.sum():
                continue
            term, count = (np.concatenate(slab[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(slab)), sizes)
            penalty = corpus.length_penalty(slab["n_terms"].to_numpy())
            gain = impact(weights[term], count, penalty[row])
            order = np.lexsort((-gain, term))
            lists = Postings(np.searchsorted(term[order], np.arange(len(weights) + 1)), row[order], gain[order],
                             slab["doc_id"].to_numpy(), penalty)
            found = [(query, *best_rows(lists, terms, repeats, weights, k)) for query, terms, repeats in asked]
            yield pd.DataFrame({
                "query": np.repeat([query for query, rows, _ in found], [len(rows) for _, rows, _ in found]).astype(np.int64),
                "doc_id": lists.doc_id[np.concatenate([rows for _, rows, _ in found])],
                "score": np.concatenate([scores for _, _, scores in found])})

    return counted.where(F.size("terms") > 0).mapInPandas(search, "query long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the text of each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id, rank, doc_id, score``, ranks counting from 1 and equal
    scores ordered by ``doc_id``.  Null and empty texts match nothing, and an
    item without a matching document has no row.  Equal rows of ``items`` count
    once, and different texts under one ``item_id`` form one query together.
    Every row of ``documents`` is a document of its own.
    """
    queries = materialise(items.select("item_id", "text").distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
        .select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    found, block, size = None, [], 0

    def finish() -> None:
        nonlocal found, block, size
        part = materialise(_search_block(documents, block, k), "found")
        found = part if found is None else found.unionByName(part)
        block, size = [], 0

    # One partition at a time reaches the driver, and blocks bound what it keeps.
    for query, text in queries.select("query", "text").toLocalIterator():
        block.append((query, Counter(terms_of(text))))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            finish()
    if block or found is None:
        finish()
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "benchmark"))
