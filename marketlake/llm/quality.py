"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage
is encoded, a gated attention network learns how much each one tells about the
document's label, and the document is scored by the attention-weighted mean of
its passages (Ilse, Tomczak and Welling, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, id_bucket, lowest_hashes, slabs

PASSAGE_BYTES = 512
N_CLASSES = 40


def _byte_classes() -> np.ndarray:
    """Class of each byte: the lower-case letters, upper case, digits, blanks, and kinds of signs."""
    classes = np.full(256, 26, np.uint8)                      # bytes of non-ASCII letters
    classes[ord("a"):ord("z") + 1] = np.arange(26)
    classes[ord("A"):ord("Z") + 1] = 27
    classes[ord("0"):ord("9") + 1] = 28
    classes[:33] = 29                                         # blanks and control characters
    signs = [c for c in range(33, 128) if not chr(c).isalnum()]
    classes[signs] = 30 + np.arange(len(signs)) % (N_CLASSES - 30)
    return classes


CLASSES = _byte_classes()
# Coarse kinds for pairs of neighbours: vowel, other letter, non-ASCII, capital, digit, blank, sign, sign.
KINDS = np.array([0 if chr(97 + k) in "aeiou" else 1 for k in range(26)] + [2, 3, 4, 5]
                 + [6 + k % 2 for k in range(N_CLASSES - 30)], np.uint8)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and the number of passages of each text.

    A passage is 512 bytes; an empty text is one empty passage.  Features are
    the shares of character classes and of pairs of neighbouring kinds, the
    number of words, the share of words that repeat the one before, and how
    full the passage is.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(counts) - counts
    within = np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = np.repeat(first, lengths) + within // PASSAGE_BYTES
    total = int(counts.sum())
    size = np.bincount(owner, minlength=total).astype(np.float32)
    classes = CLASSES[raw]
    single = np.bincount(owner * N_CLASSES + classes, minlength=total * N_CLASSES).reshape(total, -1)
    kinds = KINDS[classes].astype(np.int64)
    pairs = np.bincount(owner[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=total * 64).reshape(total, -1)
    words = np.flatnonzero((classes[1:] != 29) & (classes[:-1] == 29)) + 1
    n_words = np.bincount(owner[words], minlength=total)
    repeated = np.zeros(total)
    if len(words):
        place = np.arange(words[0], len(raw)) - np.repeat(words, np.diff(np.append(words, len(raw))))
        spelled = np.add.reduceat((raw[words[0]:].astype(np.int64) + 1) * (place * 2654435761 + 97), words - words[0])
        repeated = np.bincount(owner[words[1:]], spelled[1:] == spelled[:-1], total)
    scale = 1 / np.maximum(size, 1)
    return np.column_stack([single * scale[:, None] * 10, pairs * scale[:, None] * 10, n_words * scale * 10,
                            repeated / np.maximum(n_words, 1), size / PASSAGE_BYTES]).astype(np.float32), counts


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the two attention gates and the output."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum(counts) - counts
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        seen, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (seen * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        share = energy / np.repeat(np.add.reduceat(energy, starts), counts)
        bag = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_bias"], -30, 30)))
        return {"x": x, "h": h, "seen": seen, "gate": gate, "share": share, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the documents."""
        w, f = self.weights, self.forward(features, counts)
        error = (f["score"] - labels) / len(labels)
        d_bag = np.repeat(error[:, None] * w["out"], counts, axis=0)
        d_share = (d_bag * f["h"]).sum(1)
        starts = np.cumsum(counts) - counts
        mean_share = np.repeat(np.add.reduceat(d_share * f["share"], starts), counts)
        d_energy = f["share"] * (d_share - mean_share)
        d_product = d_energy[:, None] * w["attend"]
        d_seen = d_product * f["gate"] * (1 - f["seen"] ** 2)
        d_gate = d_product * f["seen"] * f["gate"] * (1 - f["gate"])
        d_h = (d_bag * f["share"][:, None] + d_seen @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ d_h, "encode_bias": d_h.sum(0), "look": f["h"].T @ d_seen,
                "gate": f["h"].T @ d_gate, "attend": (f["seen"] * f["gate"]).T @ d_energy,
                "out": f["bag"].T @ error, "out_bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, epochs: int = 40,
        batch: int = 128, rate: float = 0.004, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Train on ``bags`` of passage features with one 0/1 label each (Adam on the log loss)."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    weights = {"encode": rng.normal(0, every.shape[1] ** -0.5, (every.shape[1], hidden)),
               "encode_bias": np.zeros(hidden), "look": rng.normal(0, hidden ** -0.5, (hidden, hidden)),
               "gate": rng.normal(0, hidden ** -0.5, (hidden, hidden)), "attend": rng.normal(0, 0.1, hidden),
               "out": rng.normal(0, hidden ** -0.5, hidden), "out_bias": np.zeros(())}
    model = AttentionModel(weights, every.mean(0), every.std(0) + 0.05)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            counts = np.array([len(bags[i]) for i in chosen])
            found = model.gradients(np.concatenate([bags[i] for i in chosen]), counts, labels[chosen])
            step += 1
            for name, gradient in found.items():
                gradient = gradient + decay * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient ** 2
                weights[name] = weights[name] - rate * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn_quality(labelled: DataFrame, label: str = "quality", documents: int = 3000,
                  longest: int = 40_000) -> AttentionModel | None:
    """Learn a 0/1 ``label`` of ``labelled`` (doc_id, text, and the label).

    Learns from a bounded sample: the ``documents`` rows whose ids hash lowest
    among the labelled texts of at most ``longest`` bytes.  None if no row has
    a label.
    """
    known = (labelled.where(F.col(label).isin(0, 1) & (F.coalesce(F.octet_length("text"), F.lit(0)) <= longest))
             .select("doc_id", label, F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    rows = lowest_hashes(known, "doc_id", documents).collect()
    if not rows:
        return None
    features, counts = passage_features([bytes(r["text"]) for r in rows])
    bags = np.split(features, np.cumsum(counts)[:-1])
    return fit(bags, np.array([r[label] for r in rows], float))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id, score``: how likely the label is 1, from every passage of the whole text.

    Null texts score like empty ones.  Without a model every score is 0.5.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            for start, end in slabs(texts):
                scores = 0.5
                if model:
                    scores = model.forward(*passage_features(texts[start:end]))["score"]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end].to_numpy(), "score": scores})

    return (documents.select("doc_id", documents["text"].cast("binary").alias("text"))
            .mapInPandas(score, "doc_id long, score double"))


def document_quality(spark: SparkSession, corpus_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    documents = corpus_table(spark, corpus_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    labels = corpus_table(spark, corpus_dir, "labels").select("doc_id", "quality")
    model = learn_quality(documents.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
