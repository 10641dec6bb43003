"""Language identification by cross-parsing entropy.

Each language keeps a suffix automaton of labelled text.  A new text is cut,
left to right, into the longest phrases that occur somewhere in a language's
text; the language that needs the fewest phrases, each costing the logarithm
of that language's text length, describes the text best and wins.  The first
phrase, and letters that a language's text lacks, cost the same in every
language, so that little text to learn from is no advantage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, id_bucket, slabs

UNKNOWN = "und"
BLOCK = 256      # symbols parsed as one unit; a phrase ends where its block ends
GAP, PAD = 0, 1  # symbol of a run of non-letters, and of the unused rest of a block
SLAB = 500_000   # characters parsed at a time, which bounds a task's memory
STRETCH = 4000   # characters learned from one text before the next text has its turn


@dataclass
class Parser:
    """An automaton that starts a new phrase wherever its text has no longer match.

    A step is 2 * (next state) + (1 if a phrase ended here).  Most states
    continue with a single symbol; only the others need a row of steps.
    """

    only: np.ndarray     # the single symbol that continues a state's match, else PAD
    follow: np.ndarray   # step of that symbol
    row: np.ndarray      # where a state's steps for all symbols start; 0 for states with a single one
    steps: np.ndarray    # the first row restarts at every symbol
    lacks: np.ndarray    # symbols that the text does not hold


@dataclass
class LanguageModel:
    """One parser for each language, in the order of ``languages`` (most text first)."""

    languages: list[str]
    symbols: np.ndarray        # symbol of each code point
    parsers: list[Parser]
    phrase_bits: np.ndarray


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Next state by symbol, for each state of the suffix automaton of ``text``."""
    following: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in text:
        new = len(length)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(length)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    return following


def text_parser(text: bytes, width: int) -> Parser:
    """The parser of the phrases of ``text``, whose symbols are below ``width``."""
    moves = suffix_automaton(text)
    only, follow, row = np.full(len(moves), PAD, np.uint8), np.zeros(len(moves), np.int32), np.zeros(len(moves), np.int32)
    restart = np.ones(width, np.int32)
    restart[list(moves[0])] = [2 * state + 1 for state in moves[0].values()]
    restart[PAD] = 0
    rows = [restart]
    for state, following in enumerate(moves):
        if state and len(following) == 1:
            (only[state], target), = following.items()
            follow[state] = 2 * target
        elif following:
            row[state] = len(rows) * width
            rows.append(restart.copy() if state else np.minimum(restart, 1))
            rows[-1][list(following)] = [2 * target for target in following.values()]
    lacks = np.ones(width, bool)
    lacks[[PAD, *moves[0]]] = False
    return Parser(only, follow, row, np.concatenate(rows), lacks)


def learn_languages(labelled: DataFrame, texts_per_language: int = 300,
                    symbols_per_language: int = 40_000, alphabet: int = 64) -> LanguageModel:
    """Learn every ``lang`` of ``labelled`` (doc_id, text, lang).

    Learns from a bounded sample: the ``texts_per_language`` texts with a letter
    whose ids hash lowest, up to ``symbols_per_language`` symbols in all.  They
    take turns, a stretch of each at a time, so a long text is learned from but
    does not crowd out the others.  The ``alphabet`` most frequent letters keep
    a symbol of their own and all other letters share one.  Rows without
    letters or language are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language).select("doc_id"))
    # A few hundred ids for each language, which is small enough to send to every task.
    words = F.ltrim(F.regexp_replace("text", r"\P{L}+", " ")).substr(1, symbols_per_language)
    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", words, "doc_id").collect()
    stretches = [(start, crc32(str(doc_id).encode()), lang, text[start:start + STRETCH])
                 for lang, text, doc_id in rows for start in range(0, len(text), STRETCH)]
    texts: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for _, _, lang, text in sorted(stretches):
        if sizes.get(lang, 0) < symbols_per_language:
            texts.setdefault(lang, []).append(text.lower())
            sizes[lang] = sizes.get(lang, 0) + len(text)

    letters: dict[str, int] = {}
    for text in (t for own in texts.values() for t in own):
        for letter in set(text):
            if letter.isalpha():
                letters[letter] = letters.get(letter, 0) + text.count(letter)
    frequent = sorted(letters, key=lambda x: (-letters[x], x))[:alphabet]
    symbols = np.fromiter((2 * chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for k, letter in enumerate(frequent):
        symbols[ord(letter)] = k + 3
    width = alphabet + 3

    learned = {lang: to_symbols(own, symbols)[0][:symbols_per_language] for lang, own in texts.items()}
    languages = sorted(learned, key=lambda lang: (-len(learned[lang]), lang))
    return LanguageModel(languages, symbols, [text_parser(learned[lang].tobytes(), width) for lang in languages],
                         np.array([np.log2(len(learned[lang]) + 1) for lang in languages]))


def to_symbols(texts: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts one after another, runs of non-letters as one gap, and their counts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = symbols[points]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    ends = np.cumsum(lengths)
    keep[ends[:-1][ends[:-1] < len(codes)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], np.diff(kept[np.concatenate([[0], ends])])


def count_phrases(blocks: np.ndarray, parser: Parser) -> np.ndarray:
    """Phrases that each column of ``blocks`` needs, all columns parsed side by side."""
    state = np.zeros(blocks.shape[1], np.int32)
    phrases = np.zeros(blocks.shape[1], np.int32)
    for row in blocks:
        step = np.where(parser.only[state] == row, parser.follow[state], parser.steps[parser.row[state] + row])
        phrases += step & 1
        state = step >> 1
    return phrases + 1


def score_texts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the best language (-1: no letter), its score, and its bits for each symbol."""
    texts = [t.lower() for t in texts]
    codes, counts = to_symbols(texts, model.symbols)
    n_blocks = -(-counts // BLOCK)
    first_block = np.cumsum(n_blocks) - n_blocks
    within = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    blocks = np.full((int(n_blocks.sum()), BLOCK), PAD, np.uint8)
    blocks[np.repeat(first_block, counts) + within // BLOCK, within % BLOCK] = codes
    owner = np.repeat(np.arange(len(texts)), n_blocks)
    columns = np.ascontiguousarray(blocks.T)
    text_of = np.repeat(np.arange(len(texts)), counts)
    highest = model.phrase_bits.max()
    bits = np.empty((len(model.parsers), len(texts)))
    for k, (parser, cost) in enumerate(zip(model.parsers, model.phrase_bits)):
        phrases = np.bincount(owner, count_phrases(columns, parser), len(texts))
        dear = np.minimum(phrases, 1)
        if cost < highest:      # a phrase that ends in the first state is a symbol the language lacks
            dear += np.bincount(text_of, parser.lacks[codes], len(texts))
        bits[k] = (phrases - dear) * cost + dear * highest
    letters = np.bincount(text_of, codes != GAP, len(texts))
    best = bits.argmin(0)
    lowest = bits[best, np.arange(len(texts))]
    score = 1 / np.exp2(-np.minimum((bits - lowest) / model.phrase_bits.mean(), 60)).sum(0)
    best[letters == 0], score[letters == 0] = -1, 0.0
    return best, score, lowest / np.maximum(counts, 1)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Language of every whole text, as a struct ``lang_pred, score, bits_per_symbol``.

    ``score`` is 1 when no other language comes near and falls to one over the
    number of languages when all fit alike; a tie goes to the language
    with more text learned, then to the first name.  Null texts and texts
    without a letter are ``und`` with score 0.  With no learned language every
    text is ``und``.
    """
    @F.pandas_udf("lang_pred string, score double, bits_per_symbol double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            parts = []
            for start, end in slabs(texts, SLAB):
                if model.languages:
                    best, score, bits = score_texts(texts[start:end], model)
                else:
                    best, score, bits = np.full(end - start, -1), 0.0, 0.0
                parts.append(pd.DataFrame({"lang_pred": [model.languages[k] if k >= 0 else UNKNOWN for k in best],
                                           "score": score, "bits_per_symbol": bits}))
            yield pd.concat(parts, ignore_index=True)

    # Otherwise a filter on the result would make Spark compute it a second time.
    return identify.asNondeterministic()(text)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third whose labels were never seen, on which the
    predictions can be judged.
    """
    documents = corpus_table(spark, corpus_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    model = learn_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found")
                            ).select("doc_id", "held_out", "found.*")
