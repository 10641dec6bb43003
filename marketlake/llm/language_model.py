"""Score whole texts with a gated recurrent language model.

The model reads a text word by word and predicts each next word in two steps:
the word's class, then the word within its class.  Frequent words are learned
one by one; every other word belongs to the class of its last byte, in which it
has the chance that its count in the corpus gives it.  So the model covers any
word.  The word counts, the choice of frequent words and the recurrent weights
all come from every training text: tasks learn from their own texts side by
side, and their weights are averaged after each round.

Texts are packed into lanes that advance together.  The recurrent state is
carried from window to window within a text and cleared at its start, so a
score is the likelihood of the complete text, however long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, id_bucket, lowest_hashes, materialise

CLASS_WORDS = 32        # frequent words in one class
ENDINGS = 48            # classes of rare words
WINDOW = 64             # words of each lane that are scored or learned from at once
PIECE = 1024            # words of a text learned from in one lane; longer texts take several
SLAB_WORDS = 1_000_000  # words that a task learns from at once, which bounds its memory
ROUNDS = 4              # parts of the training texts, with weights averaged after each
AVERAGES = 16           # groups in which the weights of all tasks are added up
BLOCK = 2048            # words whose chances are worked out at once, few enough for the processor's cache
SMOOTHING = 0.1
LOG_2 = float(np.log(2))
END = b"\n"             # follows every text; no word holds it


class Vocabulary:
    """``ids`` of frequent words: the first ``n_learned`` are learned, all are counted by id.

    ``counts`` are those of the frequent words in training texts, in the order
    of their ids, and ``n_words`` is the number of distinct words there.
    """

    def __init__(self, counts: dict[bytes, int], learned: int, n_words: int):
        self.n_words = n_words
        self.ids = {word: i for i, word in enumerate(counts)}
        self.counts = np.fromiter(counts.values(), np.int64, len(counts))
        self.n_learned = min(learned, len(counts))
        tokens = [i if i < self.n_learned else self.ending(word) for word, i in self.ids.items()]
        # As narrow as they fit, for they are stored; the last is found for id -1.
        self.tokens = np.array([*tokens, 0], np.min_scalar_type(self.n_learned + ENDINGS))

    def ending(self, word: bytes) -> int:
        """Model token of a word that is not learned."""
        return word[-1] % ENDINGS + self.n_learned

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Model tokens and ids (-1: not in the vocabulary) of a text's words and its end, and the words without an id."""
        words = text.lower().split()
        words.append(END)
        known = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int32, len(words))
        tokens = self.tokens[known]
        unknown = known < 0
        others = list(compress(words, unknown.tolist()))
        tokens[unknown] = np.array([word[-1] for word in others], np.int32) % ENDINGS + self.n_learned
        return tokens, known, others


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and their counts, in parts that still have to be added up."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(text.lower().split())
            if len(counts) > 200_000:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def build_vocabulary(texts: DataFrame, learned: int, counted: int) -> Vocabulary:
    """The most frequent words of all ``texts``, fewer than ``counted`` and each found at least twice."""
    parts = texts.select("text").mapInPandas(count_words, "word binary, n long")
    all_counts = materialise(parts.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    counts, ends = all_counts.where("n > 1"), texts.count()
    least, total = None, 1
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += words
        if total > counted:
            break
        least = n
    rows = counts.where(F.col("n") >= least).collect() if least else []
    frequent = sorted((-n, bytes(word)) for word, n in rows)
    return Vocabulary({END: ends} | {word: -n for n, word in frequent}, learned, all_counts.count() + (ends > 0))


def pack(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of each text, longest first onto the shortest lane in turn."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.zeros(lanes, np.int64)
    lane, begin = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for start in range(0, len(order), lanes):
        some = order[start:start + lanes]
        free = np.argsort(ends, kind="stable")[:len(some)]
        lane[some], begin[some] = free, ends[free]
        ends[free] += lengths[some]
    return lane, begin


def by_value(values: np.ndarray, limit: int) -> np.ndarray:
    """Stable order of whole numbers below ``limit``; narrow ones are sorted in linear time."""
    return np.argsort(values.astype(np.min_scalar_type(limit)), kind="stable")


def gate_tables(weights: np.ndarray) -> np.ndarray:
    """Weights of the update gate, the reset gate and the new state as three tables, the gates' halved for ``tanh``."""
    tables = np.ascontiguousarray(weights.reshape(len(weights), 3, -1).swapaxes(0, 1))
    tables[:2] *= 0.5
    return tables


class RecurrentModel:
    """Gated recurrent unit over word tokens with a class-factored output."""

    def __init__(self, n_learned: int, hidden: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.n_learned, self.hidden = n_learned, hidden
        self.word_classes = -(-n_learned // CLASS_WORDS)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        n_classes = self.word_classes + ENDINGS
        self.weights = {
            "input": normal(n_learned + ENDINGS, 3 * hidden), "state": normal(hidden, 3 * hidden),
            "class": normal(hidden, n_classes), "class_bias": np.zeros(n_classes, np.float32),
            "word": normal(self.word_classes, hidden, CLASS_WORDS),
            "word_bias": np.zeros((self.word_classes, CLASS_WORDS), np.float32)}
        unused = self.word_classes * CLASS_WORDS - n_learned
        if unused:
            self.weights["word_bias"][-1, -unused:] = -1e4

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.n_learned, tokens // CLASS_WORDS, tokens - self.n_learned + self.word_classes)

    def read(self, tokens: np.ndarray, starts: np.ndarray, state: np.ndarray, keep: list | None = None
             ) -> tuple[np.ndarray, np.ndarray]:
        """States before each token of a window [step, lane], and the state after it."""
        inputs, own = gate_tables(self.weights["input"]), gate_tables(self.weights["state"])
        before = np.empty((*tokens.shape, self.hidden), np.float32)
        fresh = starts.any(1)
        for step, row in enumerate(tokens):
            if fresh[step]:
                state = np.where(starts[step][:, None], np.float32(0), state)
            before[step] = state
            seen, sums = inputs.take(row, 1), state @ own
            gates = sums[:2]
            gates += seen[:2]
            np.tanh(gates, out=gates)       # the logistic function of x is (1 + tanh(x / 2)) / 2
            gates += 1
            gates *= 0.5
            update, reset = gates
            new = reset * sums[2]
            new += seen[2]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((update, reset, new, sums[2]))
            state = state - new
            state *= update
            state += new
        return before, state

    def predict(self, states: np.ndarray, tokens: np.ndarray, gradients: dict | None = None
                ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log chance of each token (of its class only, for rare words), and the gradient of the states."""
        w, group = self.weights, self.classes(tokens)
        order = by_value(group, self.word_classes + ENDINGS)    # so that the words of a class lie together
        group, tokens = group[order], tokens[order]
        sorted_states = np.ones((len(order), self.hidden + 1), states.dtype)    # the last column takes the bias
        sorted_states[:, :-1] = states.take(order, 0)
        found = np.zeros(len(order))
        slope = None if gradients is None else np.zeros((len(order), self.hidden), states.dtype)

        def choose(name: str, part: int | slice, own: slice, target: np.ndarray) -> None:
            """Add the log chance of the targets by softmax; with ``gradients``, add to them and to ``slope``."""
            seen, every = sorted_states[own], np.arange(len(target))
            both = np.concatenate([w[name][part], w[name + "_bias"][part][None]])
            energy = seen @ (both * both.dtype.type(1 / LOG_2))     # for powers of two, which are faster
            # States lie within -1 and 1.  Where that keeps all powers in range, none has to be scaled.
            reach = np.abs(both[:-1]).sum(0)
            if (both[-1] + reach).max() > 80 or (both[-1] - reach).max() < -80:
                energy -= energy.max(1, keepdims=True)
            wanted = energy[every, target]
            np.exp2(energy, out=energy)
            total = energy @ np.ones(energy.shape[1], energy.dtype)
            if gradients is not None:
                energy *= (1 / (total * len(states)))[:, None]
                energy[every, target] -= 1 / len(states)
                change = seen.T @ energy
                gradients[name][part] += change[:-1]
                gradients[name + "_bias"][part] += change[-1]
                slope[own] += energy @ both[:-1].T
            found[own] += (wanted - np.log2(total)) * LOG_2

        for begin in range(0, len(order), BLOCK):
            own = slice(begin, begin + BLOCK)
            choose("class", slice(None), own, group[own])
        borders = np.searchsorted(group, np.arange(self.word_classes + 1)).tolist()
        for k, own in enumerate(map(slice, borders, borders[1:])):
            if own.start < own.stop:
                choose("word", k, own, tokens[own] - k * CLASS_WORDS)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return found[back], None if slope is None else slope.take(back, 0)

    def learn_window(self, tokens: np.ndarray, starts: np.ndarray, used: np.ndarray, state: np.ndarray
                     ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradient of the log loss of one window, cut off at its first step, and the state after it."""
        w, n, kept = self.weights, self.hidden, []
        before, after = self.read(tokens, starts, state, kept)
        fresh = starts.any(1)
        gradients = {k: np.zeros_like(v) for k, v in w.items()}
        slopes = np.zeros_like(before)
        slopes[used] = self.predict(before[used], tokens[used], gradients)[1]
        carried = np.zeros_like(after)
        seen = np.empty((*tokens.shape, 3 * n), w["input"].dtype)
        inner = np.empty((*tokens.shape, n), seen.dtype)
        gates_back, new_back = w["state"][:, :2 * n].T, w["state"][:, 2 * n:].T
        for step in range(len(tokens) - 1, -1, -1):
            update, reset, new, own_new = kept[step]
            passed = 1 - update
            passed *= carried
            d_update = before[step] - new
            d_update *= update
            np.multiply(d_update, passed, out=seen[step, :, :n])
            d_new = new * new
            np.subtract(1, d_new, out=d_new)
            d_new *= passed
            seen[step, :, 2 * n:] = d_new
            d_new *= reset
            inner[step] = d_new
            d_reset = 1 - reset
            d_reset *= own_new
            np.multiply(d_reset, d_new, out=seen[step, :, n:2 * n])
            carried = carried * update
            carried += seen[step, :, :2 * n] @ gates_back
            carried += d_new @ new_back
            carried += slopes[step]
            if fresh[step]:
                carried[starts[step]] = 0
        states, seen = before.reshape(-1, n), seen.reshape(-1, 3 * n)
        gradients["state"][:, :2 * n] = states.T @ seen[:, :2 * n]
        gradients["state"][:, 2 * n:] = states.T @ inner.reshape(-1, n)
        order = by_value(tokens.ravel(), len(w["input"]))
        words, first = np.unique(tokens.ravel()[order], return_index=True)
        seen, ones = seen.take(order, 0), np.ones(len(order), seen.dtype)
        for word, begin, end in zip(words.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]):
            gradients["input"][word] = ones[begin:end] @ seen[begin:end]
        return gradients, after


def lanes_of(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, text starts and owning text (-1: unused) as arrays [step, lane]."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    lane, begin = pack(lengths, lanes)
    steps = int((begin + lengths).max())
    tokens, owner = np.zeros((steps, lanes), np.int32), np.full((steps, lanes), -1, np.int32)
    starts = np.zeros((steps, lanes), bool)
    for k, text in enumerate(texts):
        rows = slice(begin[k], begin[k] + len(text))
        tokens[rows, lane[k]], owner[rows, lane[k]] = text, k
    starts[begin, lane] = True
    return tokens, starts, owner


class Training:
    """A model being fitted by truncated backpropagation through time, with the state of its optimiser (Adam)."""

    def __init__(self, model: RecurrentModel, rate: float = 0.01):
        self.model, self.rate, self.step = model, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def learn(self, texts: list[np.ndarray], lanes: int) -> None:
        """Learn once from every word of ``texts``, the state carried between windows."""
        pieces = [text[i:i + PIECE] for text in texts for i in range(0, len(text), PIECE)]
        tokens, starts, owner = lanes_of(pieces, min(lanes, len(pieces)))
        state = np.zeros((tokens.shape[1], self.model.hidden), np.float32)
        for begin in range(0, len(tokens), WINDOW):
            rows = slice(begin, begin + WINDOW)
            busy = np.flatnonzero((owner[rows] >= 0).any(0))
            used = owner[rows][:, busy] >= 0
            gradients, state[busy] = self.model.learn_window(tokens[rows][:, busy], starts[rows][:, busy], used, state[busy])
            self.update(gradients, used.sum() / (WINDOW * tokens.shape[1]))

    def update(self, gradients: dict[str, np.ndarray], share: float) -> None:
        """One step; a window that is only partly filled weighs by its ``share``."""
        self.step += 1
        for name, gradient in gradients.items():
            gradient *= share
            self.first[name] += 0.1 * (gradient - self.first[name])
            self.second[name] += 0.01 * (gradient ** 2 - self.second[name])
            self.model.weights[name] -= (self.rate / (1 + self.step / 300) * self.first[name] / (1 - 0.9 ** self.step)
                                         / (np.sqrt(self.second[name] / (1 - 0.99 ** self.step)) + 1e-7))


def begin_training(texts: list[np.ndarray], n_learned: int, epochs: int = 3, lanes: int = 64, seed: int = 3) -> Training:
    """Weights to start from, learned from a few texts."""
    training, rng = Training(RecurrentModel(n_learned, seed=seed)), np.random.default_rng(seed)
    for _ in range(epochs if texts else 0):
        training.learn([texts[i] for i in rng.permutation(len(texts))], lanes)
    return training


def add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Sum of the weights that several tasks learned, each times its number of words, and of their token counts."""
    parts = parts.sort_values("task")
    total = sum(np.frombuffer(w, np.float64) for w in parts["weights"])
    return pd.DataFrame({"task": parts["task"].iloc[:1], "words": parts["words"].sum(), "steps": parts["steps"].max(),
                         "weights": total.tobytes()})


def keep_freed_memory() -> None:
    """Let the C library reuse memory that large arrays free, by freeing one that is larger.

    It returns memory to the system beyond twice the largest array freed so
    far; fetching it anew for every window takes a tenth of the time.
    """
    np.empty(30_000_000, np.uint8)


def train(texts: DataFrame, vocabulary: Vocabulary, training: Training, lanes: int = 256
          ) -> tuple[RecurrentModel, np.ndarray]:
    """Learn from all of ``texts`` (doc_id, tokens), a part in each round, in tasks whose weights are then averaged.

    Returns the model and how often each model token occurs in the texts.
    """
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("turn")
    # Dealt by hash, so that every task sees texts of all kinds, and sorted, so that a rerun learns the same.
    dealt = materialise(texts.select("doc_id", "tokens", turn).repartition("doc_id").sortWithinPartitions("turn", "doc_id"),
                        "training")
    result = "task long, words long, steps long, weights binary"
    n_tokens = vocabulary.n_learned + ENDINGS
    occurrences = np.zeros(n_tokens, np.int64)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, words, held, size = training.step, 0, [], 0
        found = np.zeros(n_tokens)
        keep_freed_memory()
        for batch in batches:
            for text in batch["tokens"]:
                held.append(np.frombuffer(text, vocabulary.tokens.dtype))
                found += np.bincount(held[-1], minlength=n_tokens)
                size += len(held[-1])
                if size >= SLAB_WORDS:
                    training.learn(held, lanes)
                    words, held, size = words + size, [], 0
        if held:
            training.learn(held, min(lanes, -(-size // PIECE)))
            words += size
        if words:
            weights = np.concatenate([w.ravel() for w in training.model.weights.values()]).astype(np.float64) * words
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "words": words,
                                "steps": training.step - before, "weights": np.concatenate([weights, found]).tobytes()})

    for k in range(ROUNDS):
        learned = dealt.where(F.col("turn") == k).select("tokens").mapInPandas(learn, result)
        sums = learned.groupBy(F.col("task") % AVERAGES).applyInPandas(add_up, result).collect()
        if not sums:
            continue
        sums.sort(key=lambda row: row["task"])
        words = sum(row["words"] for row in sums)
        total = sum(np.frombuffer(row["weights"], np.float64) for row in sums)
        occurrences += total[-n_tokens:].astype(np.int64)
        mean, begin = total[:-n_tokens] / words, 0
        for name, old in training.model.weights.items():
            training.model.weights[name] = mean[begin:begin + old.size].reshape(old.shape).astype(np.float32)
            begin += old.size
        training.step += max(row["steps"] for row in sums)
    return training.model, occurrences


def score_tokens(model: RecurrentModel, texts: list[np.ndarray]) -> np.ndarray:
    """Log chance of each text: all its words, rare ones up to their class."""
    tokens, starts, owner = lanes_of(texts, min(256, len(texts)))
    state = np.zeros((tokens.shape[1], model.hidden), np.float32)
    total = np.zeros(len(texts))
    for begin in range(0, len(tokens), WINDOW):
        rows = slice(begin, begin + WINDOW)
        busy = np.flatnonzero((owner[rows] >= 0).any(0))
        before, state[busy] = model.read(tokens[rows][:, busy], starts[rows][:, busy], state[busy])
        own = owner[rows][:, busy]
        used = own >= 0
        chances, _ = model.predict(before[used], tokens[rows][:, busy][used])
        total += np.bincount(own[used], chances, len(texts))
    return total


def log_likelihoods(documents: DataFrame, in_training: str = "true", learned_words: int = 1024,
                    counted_words: int = 65_536, sample: int = 1500, longest: int = 20_000) -> DataFrame:
    """Log-likelihood of every whole text under the recurrent model and under word counts.

    Word counts, the choice of frequent words and the recurrent weights come
    from all documents for which the condition ``in_training`` holds.  Training
    starts from weights fitted to a few of them, the ``sample`` texts of at most
    ``longest`` bytes whose ids hash lowest.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  A
    token is a word or the end of the text; ``n_known`` counts those that occur
    in training texts, ``train_tokens`` all tokens there.  Scores are base-10
    logarithms: ``base_score`` takes words as independent with smoothed counts,
    ``score`` is the model's.  A null text is empty and has one token, its end.
    ``doc_id`` must be unique.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                             F.expr(in_training).alias("training"))
    learned_from = texts.where("training")
    vocabulary = build_vocabulary(learned_from, learned_words, counted_words)
    chosen = lowest_hashes(learned_from.where(F.octet_length("text") <= longest), "doc_id", sample).collect()
    start = begin_training([vocabulary.encode(bytes(r["text"]))[0] for r in chosen], vocabulary.n_learned)
    counts, log_counts = vocabulary.counts, np.log10(vocabulary.counts + SMOOTHING)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Model tokens, sums over the words of the vocabulary, and hashes of all other words."""
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part, rows = batch.iloc[begin:begin + 500], []
                for text in part["text"]:
                    tokens, known, others = vocabulary.encode(text)
                    ids = known[known >= 0]
                    logs = log_counts[ids]
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, others), np.uint64, len(others)).view(np.int64)
                    rows.append((len(tokens), np.count_nonzero(counts[ids]), logs.sum(),
                                 logs[ids >= vocabulary.n_learned].sum(), tokens.tobytes(), hashes))
                sums = pd.DataFrame(rows, part.index, ["n_tokens", "n_known", "base", "unlearned", "tokens", "others"])
                yield pd.concat([part[["doc_id", "training"]], sums], axis=1)

    encoded = materialise(texts.mapInPandas(
        encode, "doc_id long, training boolean, n_tokens long, n_known long, base double, unlearned double, "
                "tokens binary, others array<long>"), "encoded")
    model, occurrences = train(encoded.where("training"), vocabulary, start)
    train_tokens, unseen = int(occurrences.sum()), SMOOTHING * (vocabulary.n_words + 1)
    # The model gives a word that is not learned the chance of its ending, to be divided among the words that share it.
    shared = np.log10(occurrences + unseen)
    shared[:vocabulary.n_learned] = 0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep_freed_memory()
        for batch in batches:
            tokens = [np.frombuffer(text, vocabulary.tokens.dtype) for text in batch["tokens"]]
            chances = score_tokens(model, tokens) / np.log(10) - np.array([shared[text].sum() for text in tokens])
            yield batch.drop(columns=["tokens", "unlearned"]).assign(model=chances + batch["unlearned"])

    scored = encoded.select("doc_id", "n_tokens", "n_known", "base", "unlearned", "tokens").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base double, model double")
    words = encoded.select("doc_id", F.col("training").cast("long").alias("training"), F.explode("others").alias("word"))
    rare = words.withColumn("c", F.sum("training").over(Window.partitionBy("word"))).groupBy("doc_id").agg(
        F.sum(F.log10(F.col("c") + SMOOTHING)).alias("rare_score"), F.sum((F.col("c") > 0).cast("long")).alias("rare_known"))
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_score - F.col("n_tokens") * float(np.log10(train_tokens + unseen))).alias("base_score"),
        (F.col("model") + rare_score).alias("score"))


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths; ``held_out`` marks the rest."""
    documents = corpus_table(spark, corpus_dir, "documents")
    scores = log_likelihoods(documents, in_training="crc32(cast(doc_id as string)) % 10 <> 0")
    return scores.withColumn("held_out", id_bucket(F.col("doc_id"), 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
