"""Rule-based quality filter as a short-circuit cascade, with DataFrame functions only.

A text is kept if no rule speaks against it.  Rules differ in what they cost and
in how many texts they reject, so each one is first tried alone on a sample; the
cascade then asks the rule with the most rejections per second first, and a text
that one rule rejects is never shown to the next.  The order changes the time
that the filter takes, not its result.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, lowest_hashes, materialise

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5     # share of words in three-word windows that occur twice


def text_measures(documents: DataFrame) -> DataFrame:
    """Figures of each text that quality rules rest on.

    Returns ``doc_id, text`` and, as long: ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_lines``, lines that hold a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in
    three-word windows that the text holds more than once.  All are 0 for null
    and empty texts.  Every row counts by itself, repeated ids included.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "text",
                             F.array_remove(F.split(text, SPACE), "").alias("words"),
                             F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("marks"))
    starts = F.slice("marks", 1, F.greatest(F.size("marks") - 2, F.lit(0)))
    windows = hashed.select("*", F.transform(starts, lambda mark, i: F.xxhash64(
        mark, F.get("marks", i + 1), F.get("marks", i + 2))).alias("windows"))
    # Only texts that repeat a window at all need their windows put in order.
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda mark, i: F.struct(mark.alias("mark"), i.alias("at"))))).alias("ordered"))
    equal = F.zip_with(F.slice("ordered", 1, F.size("ordered") - 1), F.slice("ordered", 2, F.size("ordered") - 1),
                       lambda a, b: F.when(a["mark"] == b["mark"], F.array(a["at"], b["at"])))
    placed = ordered.select("*", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))).alias("places"))
    # A repeated window covers three words, or fewer where the next one starts.
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")),
                       lambda at, after: F.least(F.coalesce(after - at, F.lit(3)), F.lit(3)))
    return placed.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0))
        .cast("long").alias("n_repeat_words"))


def rejections() -> dict[str, Column]:
    """What speaks against a text, over the columns of :func:`text_measures`.

    The bounds are those that published web corpora use.
    """
    n_words, spaced = F.col("n_words"), F.concat(F.lit(" "), "text")
    without_letter = F.regexp_count(spaced, F.lit(r"\s[^\s\p{L}]++(?=\s|$)"))
    in_capitals = F.regexp_count(spaced, F.lit(r"\s\p{Lu}{2}[^\s\p{Ll}]*+(?=\s|$)"))
    return {
        "short": n_words < LEAST_WORDS,
        "repetitive": F.col("n_repeat_words") > MOST_REPEATED * n_words,
        "symbols": F.col("n_symbols") > 0.1 * n_words,
        "repeated lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "word length": ~F.col("word_chars").between(3 * n_words, 10 * n_words),
        "few letters": without_letter > 0.2 * n_words,
        "capitals": in_capitals > 0.5 * n_words,
    }


def by_yield(sample: DataFrame, rules: Mapping[str, Column], runs: int = 2) -> list[str]:
    """Names of ``rules``, the one with the most rejected rows of ``sample`` per second first."""
    def trial(rule: Column) -> tuple[float, int]:
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - started, rejected

    idle = min(trial(F.lit(False))[0] for _ in range(runs + 1))
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = min(trial(rule) for _ in range(runs))
        gain[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda name: -gain[name])


def no_rejection(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Whether no rule rejects a row, asking them in ``order`` and stopping at the first that does.

    A rule whose answer is null rejects nothing.
    """
    # Branches of a CASE are evaluated one after another; operands of OR may not be.
    verdict = F.when(F.lit(False), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return verdict.otherwise(True)


def judge(documents: DataFrame, sample_texts: int = 2000) -> DataFrame:
    """:func:`text_measures` of every document and ``kept``: whether it passes all rules.

    The order of the rules comes from ``sample_texts`` texts.  An empty table
    gives an empty result; null and empty texts are not kept.
    """
    rules = rejections()
    sample = materialise(text_measures(lowest_hashes(documents.select("doc_id", "text"), "doc_id", sample_texts)), "sample")
    return text_measures(documents).withColumn("kept", no_rejection(rules, by_yield(sample, rules)))


def document_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it passes all rules."""
    judged = judge(corpus_table(spark, corpus_dir, "documents"))
    rules = rejections()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (rules["short"] | rules["repetitive"]).alias("base_failed"), "kept")
