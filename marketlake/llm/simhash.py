"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Every text gets a 64-bit fingerprint; texts that share most word shingles
differ in few bits.  Fingerprints within ``max_bits`` are found by walking a
binary trie against itself: pairs of nodes descend together, the bits in which
they differ add up, and a pair is dropped once it exceeds its error budget.

A trie is kept for each of ``max_bits + 1`` rotations of the fingerprint.  When
two fingerprints differ in at most k bits, then in one of k + 1 rotations the first block has no
error, the first two have one at most, the first three two, and so on (were each
start to fail at some block, the errors would add up to more than k around the
circle).  So every trie starts with an exact block, which is the key that deals
its subtrees out to tasks, and the budget grows with depth; no close pair is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import (connected_components, corpus_table, local_groups, materialise,
                                   whole_groups)

BITS = 64
SUBTREE_ROWS = 4096     # fingerprints of one subtree that a task gets at once
FRONTIER = 500_000      # node pairs that are walked at once


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if most shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text as a signed long; no words give 0."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [fingerprint(t or b"", words_per_shingle) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": np.array(codes, np.uint64).view(np.int64)})

    return (documents.select("doc_id", documents["text"].cast("binary").alias("text"))
            .mapInPandas(compute, "doc_id long, bits long"))


def trie_self_join(codes: np.ndarray, roots: np.ndarray, first_bit: int, max_bits: int
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``codes`` that differ in at most ``max_bits`` bits.

    ``codes`` are sorted within each subtree; ``roots`` are the borders of the
    subtrees, whose codes share all bits before ``first_bit``.  A trie node is
    a range of positions, so no tree is built.
    """
    block = BITS // (max_bits + 1)
    zeros_before = {}
    stack = [(first_bit, roots[:-1], roots[1:], roots[:-1], roots[1:], np.zeros(len(roots) - 1, np.int8))]
    while stack:
        depth, a, a_end, b, b_end, errors = stack.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            close = (left < right) & (np.bitwise_count(codes[left] ^ codes[right]) <= max_bits)
            yield left[close], right[close]
            a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if not len(a) or depth == BITS:
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(depth, *(x[half:] for x in (a, a_end, b, b_end, errors))),
                      (depth, *(x[:half] for x in (a, a_end, b, b_end, errors)))]
            continue
        if depth not in zeros_before:
            zero = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0
            zeros_before[depth] = np.concatenate([[0], np.cumsum(zero)])
        zeros = zeros_before[depth]
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        same = a == b
        one_less = ~same    # the two mixed pairs of a node with itself are one
        pairs = [np.concatenate(x) for x in zip(
            (a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors),
            (a, a_mid, b_mid, b_end, errors + 1),
            (a_mid[one_less], a_end[one_less], b[one_less], b_mid[one_less], errors[one_less] + 1))]
        a, a_end, b, b_end, errors = pairs
        budget = min((depth + 1) // block, max_bits)
        keep = (a < a_end) & (b < b_end) & (errors <= budget) & ~((a == b) & (a_end - a == 1))
        stack.append((depth + 1, *(x[keep] for x in (a, a_end, b, b_end, errors))))


def link_subtrees(max_bits: int, first_bit: int):
    """Task that joins whole subtrees and links each fingerprint to the group it reaches."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "subtree"):
            subtree, codes = frame["subtree"].to_numpy(), frame["code"].to_numpy().view(np.uint64)
            order = np.lexsort((codes, subtree))
            subtree, codes, ids = subtree[order], codes[order], frame["id"].to_numpy()[order]
            roots = np.concatenate([[0], np.flatnonzero(np.diff(subtree)) + 1, [len(subtree)]])
            groups = np.arange(len(codes))
            for a, b in trie_self_join(codes, roots, first_bit, max_bits):
                groups = local_groups(len(codes), a, b, groups)
            linked = np.flatnonzero(groups != np.arange(len(codes)))
            yield pd.DataFrame({"a": ids[linked], "b": ids[groups[linked]]})

    return link


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` holds one ``id`` for each fingerprint ``bits``.  Groups of
    close fingerprints come back as a spanning set of links, never as all
    pairs.  A subtree above ``SUBTREE_ROWS`` is dealt into parts, and each pair
    of parts is a task's work, so a crowded subtree never lands in one task.
    """
    block = BITS // (max_bits + 1)
    rotated = distinct.select("id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("trie"), (
            F.shiftleft("bits", k * block).bitwiseOR(F.shiftrightunsigned("bits", BITS - k * block))
            if k else F.col("bits")).alias("code"))
        for k in range(max_bits + 1)])).alias("r")).select("id", "r.*")
    rotated = rotated.withColumn("root", F.shiftrightunsigned("code", BITS - block) * (max_bits + 1) + F.col("trie"))
    crowded = (rotated.groupBy("root").count().where(F.col("count") > SUBTREE_ROWS)
               .select("root", F.ceil(F.col("count") / SUBTREE_ROWS).alias("parts")))
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (rotated.join(crowded, "root", "left").fillna(1, ["parts"])
             .select("id", "code", "root", own.alias("own"), other.alias("other"))
             .select("id", "code", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("subtree")))
    return (dealt.repartition("subtree").sortWithinPartitions("subtree")
            .mapInPandas(link_subtrees(max_bits, block), "a long, b long"))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of at most ``max_bits`` bits.

    Returns ``doc_id, bits, component_id``, one row for each input row, the
    component being the smallest ``doc_id`` that can be reached.  Empty and
    null texts have fingerprint 0 and are linked like any other.
    """
    marked = materialise(fingerprints(documents, words_per_shingle), "fingerprints")
    distinct = materialise(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    return (marked.join(distinct.join(groups, "id", "left"), "bits")
            .select("doc_id", "bits", F.coalesce("component_id", "id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (shingles of 4 words, 4 bits)."""
    groups = near_duplicates(corpus_table(spark, corpus_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
