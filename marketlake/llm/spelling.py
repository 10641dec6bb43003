"""Group the spelling variants of a corpus by a variable-length gram index.

Two words are near if one edit (a letter inserted, deleted or replaced) parts
them.  A dictionary of the frequent short grams of all words decides how each
word is cut into grams: at every letter, the shortest gram that is not frequent,
so that no gram belongs to too many words (Li, Wang and Yang, 2007).

An edit affects only the grams that cover its place.  For every place a word
could be edited, its rarest gram beside it is therefore shared by any word that
such an edit leads to, together with all the letters on the far side of the
edit.  Words are listed under these few grams, Spark joins the lists, and each
pair that meets is verified.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialise

LETTERS = "a-zÀ-ÿ"
START, END = "^", "$"
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
FREQUENT = 100                  # occurrences from which a gram is frequent, at least
DICTIONARY_GRAMS = 300_000      # most grams that the dictionary can hold


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in a text, with only A-Z in lower case; null has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), f"[^{LETTERS}]+"), "")


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of up to ``longest`` letters that many ``words`` hold, with their number of occurrences.

    What counts as frequent rises with the number of words, so there are never
    more than ``DICTIONARY_GRAMS``.
    """
    padded = F.concat(F.lit(START), "word", F.lit(END))

    def of_size(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(padded) - size + 1), lambda at: F.substr(padded, at, F.lit(size)))

    grams = F.flatten(F.array(*map(of_size, range(SHORTEST_GRAM, longest + 1))))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    letters = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    least = max(FREQUENT, letters * (longest - SHORTEST_GRAM + 1) // DICTIONARY_GRAMS)
    return {gram: count for gram, count in counted.where(F.col("count") > least).collect()}


def listings(word: str, frequent: Mapping[str, int], longest: int) -> tuple[set[str], set[str]]:
    """The lists a word belongs to: for edits that change or delete a letter of it, and for those that add one.

    Each names the rarest gram that the edit leaves alone by the letters from
    there to the end of the word that the edit does not touch.
    """
    padded = START + word + END
    size = len(padded)
    none = (float("inf"), "", 0)
    before, after = [none] * (size + 1), [none] * (size + 1)
    for at in range(size - 1):
        end = at + SHORTEST_GRAM
        while padded[at:end] in frequent and end - at < longest and end < size:
            end += 1
        gram = padded[at:end]
        rank = (frequent.get(gram, 0), gram, at)
        before[end] = min(before[end], rank)
        after[at] = rank
    for at in range(1, size + 1):
        before[at] = min(before[at], before[at - 1])
    for at in range(size - 1, -1, -1):
        after[at] = min(after[at], after[at + 1])

    def rarest(first: int, last: int) -> str:
        """The list of an edit that affects the letters ``first`` to ``last`` (exclusive)."""
        left, right = before[first], after[last]
        return padded[:left[2] + len(left[1])] if left[:2] <= right[:2] else padded[right[2]:]

    return {rarest(at, at + 1) for at in range(1, size - 1)}, {rarest(at, at) for at in range(1, size)}


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of ``words`` (word, n) that one edit parts: ``word, near, near_n``, each pair in both directions.

    ``words`` must be distinct and have at least ``least_length`` letters.
    """
    longest = min(LONGEST_GRAM, least_length)
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def list_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                changed, grown = listings(word, frequent.value, longest)
                rows += [(f"{len(word)} {part}", False, word, n) for part in changed]
                rows += [(f"{len(word) + 1} {part}", True, word, n) for part in grown]
            yield pd.DataFrame(rows, columns=["part", "grows", "word", "n"])

    listed = materialise(words.mapInPandas(list_words, "part string, grows boolean, word string, n long")
                         .select(F.xxhash64("part").alias("list"), "grows", "word", "n"), "gram-lists")
    one, other = listed.where("not grows").alias("one"), listed.alias("other")
    pairs = materialise(
        one.join(other, (F.col("one.list") == F.col("other.list"))
                 & (F.col("other.grows") | (F.col("one.word") < F.col("other.word")))
                 & (F.levenshtein("one.word", "other.word", 1) == 1))
        .select(F.col("one.word").alias("a"), F.col("one.n").alias("a_n"),
                F.col("other.word").alias("b"), F.col("other.n").alias("b_n")).distinct(), "near-words")
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has no form of its own: ``word, root``.

    Every pass doubles the steps taken; a form has at least twice the
    occurrences of its word, so chains are short and never closed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(reached.join(ahead, "root", "left"), "forms")
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if not moved.where("next is not null").head(1):
            return reached


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The common spelling that each word of a corpus is a variant of.

    ``occurrences`` has one row with ``word`` for each place a word stands at.
    Words of fewer than ``least_length`` letters or ``least_count`` occurrences
    and null words are left out.  Returns ``word, form, root, n, n_near,
    form_n``: ``form`` is the most frequent word one edit away (of equals the
    first in code-point order) if it is at least twice as frequent as the word;
    ``root`` is the end of the chain of forms, the word itself without one.  An
    empty table gives an empty result.
    """
    words = materialise(
        occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count), "words")
    best = near_words(words, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    twice = F.col("best.rank") * -1 >= 2 * F.col("n")
    found = materialise(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(twice, F.col("best.near")).alias("form"),
        F.when(twice, -F.col("best.rank")).alias("form_n")), "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
