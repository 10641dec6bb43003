"""Personal data in text: fixed patterns, completed by a skip-chain conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern first.  Data that is repeated in another spelling escapes a pattern, so
the tokens of a document also form a random field: neighbours share potentials,
and so do distant tokens with the same characters (Sutton and McCallum, 2004).
Loopy belief propagation carries what is known of one mention to the others.
Words without a digit or an at sign are never personal data of these kinds;
their label is fixed, which leaves only a few tokens of a text to infer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, lowest_hashes, slabs

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]     # start, kind, end

# Starting at the at sign and never inside a run of digits keeps long runs from being tried again and again.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, each kind leftmost first and without overlaps."""
    spans, free = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            spans.append((start, 0, match.end()))
            free = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match.group())) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def token_features(token: str) -> list[int]:
    """Which of the ``N_FEATURES`` traits of its shape a token has."""
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return [0, 1 + min(digits, 20), 22 + min(token.count("."), 4), 27 + min(letters, 4), 32 + ("@" in token),
            34 + (token[0] == "+"), 36 + ("(" in token), 38 + ("-" in token), 40 + ("=" in token or '"' in token)]


N_FEATURES = 42


@dataclass
class Field:
    """Tokens of several texts with their features, and the two kinds of links between them."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chain: np.ndarray       # pairs of neighbouring tokens, in text order
    skip: np.ndarray        # pairs of a token and the next one with the same characters


def build_field(texts: list[str]) -> Field:
    owner, start, end, features, chain, skip = [], [], [], [], [], []
    for k, text in enumerate(texts):
        seen: dict[str, int] = {}
        for match in TOKEN.finditer(text):
            token, i = match.group(), len(owner)
            if i and owner[-1] == k and text[end[-1]:match.start()].isspace():
                chain.append((i - 1, i))
            digits = "".join(filter(str.isdigit, token))
            key = digits if len(digits) >= 3 and "@" not in token else token.lower().strip(".,;:()<>\"'")
            if key in seen:
                skip.append((seen[key], i))
            seen[key] = i
            owner.append(k)
            start.append(match.start())
            end.append(match.end())
            row = np.zeros(N_FEATURES, np.float32)
            row[token_features(token)] = 1
            features.append(row)
    return Field(np.array(owner, int), np.array(start, int), np.array(end, int),
                 np.array(features, np.float32).reshape(-1, N_FEATURES),
                 np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass
class FieldModel:
    """Potentials of labels, label 0 being none: by feature, of neighbours, of equal tokens."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def learn_field(texts: list[str], steps: int = 400, hidden_share: float = 0.3, seed: int = 5) -> FieldModel:
    """Learn potentials from texts whose tokens are labelled by the patterns.

    Maximises the pseudo-likelihood: each label given the features and the
    labels linked to it.  A share of the tokens hides its shape, so that the
    links have to explain the label.
    """
    field, rng = build_field(texts), np.random.default_rng(seed)
    n_labels = len(KINDS) + 1
    labels = np.zeros(len(field.owner), int)
    first = np.searchsorted(field.owner, np.arange(len(texts) + 1))
    for k, text in enumerate(texts):
        own = slice(first[k], first[k + 1])
        for start, kind, end in pattern_spans(text):
            labels[own][(field.start[own] < end) & (field.end[own] > start)] = kind + 1
    truth = np.eye(n_labels)[labels]
    x = field.features.copy()
    x[rng.random(len(x)) < hidden_share, 1:] = 0
    model = FieldModel(np.zeros((N_FEATURES, n_labels)), np.zeros((n_labels, n_labels)), np.zeros((n_labels, n_labels)))
    (a, b), (c, d) = field.chain.T, field.skip.T
    squares = {"node": 1e-6, "chain": 1e-6, "skip": 1e-6}       # Adagrad, for features of all frequencies
    for _ in range(steps if len(labels) else 0):
        energy = x @ model.node
        np.add.at(energy, b, model.chain[labels[a]])
        np.add.at(energy, a, model.chain.T[labels[b]])
        np.add.at(energy, d, model.skip[labels[c]])
        np.add.at(energy, c, model.skip[labels[d]])
        guess = np.exp(energy - energy.max(1, keepdims=True))
        error = truth - guess / guess.sum(1, keepdims=True)
        both = truth[c].T @ error[d] + truth[d].T @ error[c]
        for name, gradient in (("node", x.T @ error), ("chain", truth[a].T @ error[b] + error[a].T @ truth[b]),
                               ("skip", (both + both.T) / 2)):
            weights = getattr(model, name)
            gradient = gradient - 0.1 * weights
            squares[name] = squares[name] + gradient ** 2
            weights += 0.3 * gradient / np.sqrt(squares[name])
    return model


def label_chances(field: Field, model: FieldModel, rounds: int = 10) -> np.ndarray:
    """Chance of each label of each token by loopy belief propagation, all texts side by side."""
    def log_sum(values: np.ndarray) -> np.ndarray:
        top = values.max(1, keepdims=True)
        return (top + np.log(np.exp(values - top).sum(1, keepdims=True)))[:, 0]

    node = field.features @ model.node
    source = np.concatenate([field.chain[:, 0], field.skip[:, 0], field.chain[:, 1], field.skip[:, 1]])
    target = np.concatenate([field.chain[:, 1], field.skip[:, 1], field.chain[:, 0], field.skip[:, 0]])
    n_chain, n_skip = len(field.chain), len(field.skip)
    pair = np.concatenate([np.broadcast_to(m, (n, *m.shape)) for m, n in (
        (model.chain, n_chain), (model.skip, n_skip), (model.chain.T, n_chain), (model.skip, n_skip))])
    reverse = np.roll(np.arange(len(source)), -(n_chain + n_skip))
    messages = np.zeros((len(source), node.shape[1]))
    belief = node.copy()
    for _ in range(rounds if len(source) else 0):
        new = log_sum((belief[source] - messages[reverse])[:, :, None] + pair)
        messages = (messages + new - new.max(1, keepdims=True)) / 2     # damped, so that loops settle
        belief = node.copy()
        np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def field_spans(texts: list[str], known: list[list[Span]], model: FieldModel, sure: float) -> list[list[Span]]:
    """Spans that the field adds to the ``known`` ones: runs of one kind that overlap none of them."""
    field = build_field(texts)
    chances = label_chances(field, model)
    label = np.where(chances.max(1) >= sure, chances.argmax(1), 0) if len(chances) else np.array([], int)
    linked = set(field.chain[:, 1])
    added: list[list[Span]] = [[] for _ in texts]
    # Known spans by start, with the farthest end up to each: one look tells whether any overlaps.
    in_order = list(map(sorted, known))
    starts = [[start for start, _, _ in spans] for spans in in_order]
    reach = [list(accumulate((end for _, _, end in spans), max)) for spans in in_order]
    for i in np.flatnonzero(label):
        k, start, kind, end = field.owner[i], int(field.start[i]), int(label[i]) - 1, int(field.end[i])
        end = start + len(texts[k][start:end].rstrip(".,;:"))
        before = bisect_left(starts[k], end)
        if before and reach[k][before - 1] > start:
            continue
        if added[k] and i in linked and label[i - 1] == label[i] and added[k][-1][2] == field.end[i - 1]:
            start = added[k].pop()[0]
        added[k].append((start, kind, end))
    return added


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def learn_personal_data(documents: DataFrame, sample: int = 3000, longest: int = 20_000) -> FieldModel:
    """Learn the field from the ``sample`` texts with a digit or at sign whose ids hash lowest.

    Texts above ``longest`` characters are not learned from.
    """
    rows = documents.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest))
    return learn_field([r["text"] for r in lowest_hashes(rows, "doc_id", sample).collect()])


def find_personal_data(documents: DataFrame, model: FieldModel, sure: float = 0.8) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of pattern matches of each kind, ``base``
    (those spans) and ``spans`` (with the ones that the field adds at a chance of
    at least ``sure``), both written as ``kind:start:end`` in characters, end
    exclusive.  Null texts count as empty.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for begin, stop in slabs(texts):
                part = texts[begin:stop]
                base = [pattern_spans(t) for t in part]
                added = field_spans(part, base, model, sure)
                counts = np.array([np.bincount([s[1] for s in spans], minlength=len(KINDS)) if spans
                                   else np.zeros(len(KINDS), int) for spans in base])
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[begin:stop]}
                                   | {f"n_{kind}": counts[:, k] for k, kind in enumerate(KINDS)}
                                   | {"base": list(map(written, base)),
                                      "spans": [written(b + a) for b, a in zip(base, added)]})

    return documents.select("doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def document_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data of every document, the pattern matches as a digest and all spans in full."""
    documents = corpus_table(spark, corpus_dir, "documents")
    found = find_personal_data(documents, learn_personal_data(documents))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans")
