"""Remove text that occurs more than once, by a depth-limited radix sort of suffixes.

Every byte starts a suffix, and a string of ``depth`` bytes is repeated exactly
when two suffixes agree that far.  Suffixes are ordered digit by digit, most
significant first, a digit being a run of bytes; a suffix that is alone after a
digit is done, and those still together after ``depth`` bytes are the repeated
windows.

The first digit is chosen inside the window instead of at its start, which
saves sorting every suffix of the corpus: each window is filed under the
half-window substring with the smallest hash, its anchor.  Equal windows have
equal anchors, and neighbouring windows share theirs, so one row stands for
about a hundred suffixes until its anchor has been seen twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, materialise, slabs, whole_groups

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
PLACE_MASK = np.uint64((1 << 24) - 1)
DIGITS = 4
GROUP_ROWS = 20_000     # contexts of one anchor that a task sorts at once


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Substrings:
    """Hashes of any substrings of ``raw``, equal for equal substrings wherever they stand."""

    def __init__(self, raw: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(raw) + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.back = powers(INVERSE)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE)[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def anchored_runs(texts: list[bytes], depth: int) -> pd.DataFrame:
    """Runs of windows with the same anchor: ``text, anchor, context, first, last``.

    ``first`` and ``last`` are the starts of the run's windows; ``context`` is a
    hash of all bytes that they cover.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    raw = np.frombuffer(b"".join(texts), np.uint8)
    gram = depth // 2
    if len(raw) < depth:
        return pd.DataFrame({c: np.array([], np.int64) for c in ("text", "anchor", "context", "first", "last")})
    substrings = Substrings(raw)
    grams = substrings.hashes(slice(0, len(raw) - gram + 1), slice(gram, None))
    places = np.arange(len(grams), dtype=np.uint64) & PLACE_MASK
    least = sliding_minimum((grams & ~PLACE_MASK) | places, depth - gram + 1)
    starts = np.arange(len(least))
    anchors = starts + ((least - starts.astype(np.uint64)) & PLACE_MASK).astype(np.int64)

    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)[:len(least)]
    valid = np.flatnonzero(starts + depth <= ends[owner])
    if not len(valid):
        return anchored_runs([], depth)
    new = np.flatnonzero((np.diff(anchors[valid]) != 0) | (np.diff(owner[valid]) != 0)) + 1
    first, last = valid[np.append(0, new)], valid[np.append(new, len(valid)) - 1]
    anchor, text = anchors[first], owner[first]
    shape = mix(((last - first) * depth + anchor - first).astype(np.uint64))
    context = mix(substrings.hashes(first, last + depth) + shape)
    begin = (ends - lengths)[text]
    return pd.DataFrame({"text": text, "anchor": grams[anchor].view(np.int64), "context": context.view(np.int64),
                         "first": first - begin, "last": last - begin})


def find_runs(depth: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            for start, end in slabs(texts):
                runs = anchored_runs(texts[start:end], depth)
                yield runs.assign(doc_id=batch["doc_id"].to_numpy()[start:end][runs["text"]]).drop(columns="text")

    return find


def context_windows(frame: pd.DataFrame, depth: int) -> tuple[Substrings, np.ndarray, np.ndarray, np.ndarray]:
    """Substrings of all contexts of a frame, and owner, start and offset of their windows."""
    sizes = frame["bytes"].map(len).to_numpy()
    counts = sizes - depth + 1
    owner = np.repeat(np.arange(len(frame)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + offset
    return Substrings(np.frombuffer(b"".join(frame["bytes"]), np.uint8)), owner, starts, offset


def sort_suffixes(depth: int):
    """Task that sorts the suffixes of each anchor and returns the runs of repeated windows."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "anchor", rows=2000):
            substrings, owner, starts, offset = context_windows(frame, depth)
            together = frame["anchor"].to_numpy().view(np.uint64)[owner]
            left = np.arange(len(owner))
            borders = np.linspace(0, depth, DIGITS + 1).astype(int)
            for begin, end in zip(borders, borders[1:]):
                digit = substrings.hashes(starts[left] + begin, starts[left] + end)
                _, together, counts = np.unique(mix(together) ^ digit, return_inverse=True, return_counts=True)
                again = counts[together] > 1
                left, together = left[again], together[again].astype(np.uint64)
            if not len(left):
                continue
            new = np.flatnonzero((np.diff(left) != 1) | (np.diff(owner[left]) != 0)) + 1
            first, last = left[np.append(0, new)], left[np.append(new, len(left)) - 1]
            chosen = frame.iloc[owner[first]]
            yield pd.DataFrame({"anchor": chosen["anchor"].to_numpy(), "context": chosen["context"].to_numpy(),
                                "from": offset[first], "to": offset[last]})

    return sort


def list_windows(depth: int):
    """Task that hashes every window of its contexts, for anchors too frequent for one task."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                frame = batch.iloc[start:start + 2000]
                substrings, owner, starts, offset = context_windows(frame, depth)
                yield pd.DataFrame({
                    "anchor": frame["anchor"].to_numpy()[owner], "context": frame["context"].to_numpy()[owner],
                    "from": offset, "window": substrings.hashes(starts, starts + depth).view(np.int64)})

    return hashes


def repeated_spans(documents: DataFrame, depth: int = 400) -> DataFrame:
    """Bytes covered by a string of ``depth`` bytes that also starts elsewhere.

    Returns ``doc_id, first, last``: runs of repeated windows by the byte where
    their first and last window start; a document may have touching runs.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= depth)
    runs = materialise(texts.mapInPandas(
        find_runs(depth), "anchor long, context long, first long, last long, doc_id long"), "runs")
    contexts = runs.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("sample"))
    anchors = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("copies").alias("places"))
    shared = materialise(contexts.join(anchors.where("places > 1"), "anchor"), "contexts")

    # Contexts that occur twice are repeated as a whole; the others are compared window by window.
    spelled = (shared.where("contexts > 1")
               .select("anchor", "context", "contexts", "sample.*").join(texts, "doc_id")
               .select("anchor", "context", "contexts",
                       F.expr(f"substring(text, int(first) + 1, int(last - first) + {depth})").alias("bytes")))
    spelled = materialise(spelled, "spelled")
    few = (spelled.where(F.col("contexts") <= GROUP_ROWS).select("anchor", "context", "bytes")
           .repartition("anchor").sortWithinPartitions("anchor")
           .mapInPandas(sort_suffixes(depth), "anchor long, context long, from long, to long"))
    windows = spelled.where(F.col("contexts") > GROUP_ROWS).mapInPandas(
        list_windows(depth), "anchor long, context long, from long, window long")
    again = windows.groupBy("anchor", "window").count().where(F.col("count") > 1)
    many = windows.join(again, ["anchor", "window"]).select("anchor", "context", "from", F.col("from").alias("to"))
    whole = shared.where("copies > 1").select(
        "anchor", "context", F.lit(0).cast("long").alias("from"), (F.col("sample.last") - F.col("sample.first")).alias("to"))
    repeated = few.unionByName(many).unionByName(whole)
    return runs.join(repeated, ["anchor", "context"]).select(
        "doc_id", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))


def cut(text: bytes, spans: list, depth: int) -> tuple[bytes, int, int]:
    """``text`` without the bytes under the windows of ``spans``, the bytes cut and the number of cuts."""
    kept, end, removed, cuts = [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > end or not cuts:
            kept.append(text[end:first])
            removed, cuts, end = removed + last + depth - first, cuts + 1, last + depth
        elif last + depth > end:
            removed, end = removed + last + depth - end, last + depth
    kept.append(text[end:])
    return b"".join(kept), removed, cuts


def remove_repeated_spans(documents: DataFrame, depth: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``depth`` bytes that starts anywhere else too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, the last being the
    remaining bytes of the UTF-8 text.  All copies are removed, and repetition
    is judged on the input.  Null texts count as empty.  ``doc_id`` must be
    unique.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            rows = [(t, 0, 0) if s is None else cut(t, s, depth) for t, s in zip(texts, batch["spans"])]
            kept, removed, cuts = zip(*rows)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": list(map(len, texts)),
                                "n_removed": removed, "n_spans": cuts, "kept": kept})

    spans = (repeated_spans(documents, depth).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    return (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id", "left")
            .mapInPandas(apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes that occur twice are removed."""
    return (remove_repeated_spans(corpus_table(spark, corpus_dir, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
