"""Find benchmark passages in documents by winnowing, with DataFrame functions only.

Both sides hash every run of a few words and keep the smallest hash in each
sliding window.  A shared passage of a full window keeps the same hash on both
sides, so joining the kept hashes misses no passage; each hit is then extended
word by word to the exact extent of the match (Schleimer, Wilkerson and Aiken,
2003).  Items with fewer words than a gram are hashed whole and looked up apart,
so that they cost no more than their own occurrences.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, materialise

# Everything that parts two words: ASCII other than digits and lower-case letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BREAKS), "")


def slide(df: DataFrame, column: str, length: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace an array by ``combine`` over each run of ``length`` neighbours, doubling the reach."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        left = F.greatest(F.size(column) - step, F.lit(0))
        df = df.withColumn(column, F.zip_with(F.slice(column, 1, left), F.slice(column, step + 1, left), combine))
        reach += step
    return df


def grams(texts: DataFrame, key: str, words_per_gram: int) -> DataFrame:
    """``key`` and ``marks``: the hash of each run of ``words_per_gram`` words, in text order."""
    hashed = texts.select(key, F.transform(split_words(texts["text"]), lambda w: F.xxhash64(w)).alias("marks"))
    return slide(hashed, "marks", words_per_gram, lambda a, b: F.xxhash64(a, b))


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10, words_per_gram: int = 4) -> DataFrame:
    """Passages of ``items`` (item_id, text) in ``documents`` (doc_id, text).

    A passage is a run of at least ``window`` consecutive words of an item, or
    a whole item of fewer words.  Returns ``doc_id, item_id, first, last``, the
    word positions of each maximal match, counted from 0.  Null and empty texts
    have no passages; repeated items each report their own.
    """
    item_words = materialise(items.select("item_id", F.posexplode(split_words(items["text"])).alias("place", "word")),
                             "item-words")
    lengths = materialise(item_words.groupBy("item_id").agg(
        F.least(F.max("place") + 1, F.lit(window)).alias("needed")), "item-lengths")
    gram = F.least("needed", F.lit(words_per_gram))
    # One row per gram length, at most ``words_per_gram``.  Winnowing is sure to find windows
    # no longer than the shortest passage that is looked for.
    kinds = lengths.groupBy(gram.alias("gram")).agg(F.min("needed").alias("shortest")).collect() or [
        (words_per_gram, window)]

    where = F.posexplode_outer("marks").alias("at", "mark")
    touched, item_places = [], []
    for length, shortest in kinds:
        def winnow(df: DataFrame, reach: int = shortest - length + 1) -> DataFrame:
            return slide(df, "marks", reach, lambda a, b: F.least(a, b))

        item_grams = grams(items.join(lengths.where(gram == length), "item_id", "left_semi"), "item_id", length)
        kept = materialise(winnow(item_grams).select(F.explode_outer(F.array_distinct("marks")).alias("mark"))
                           .where("mark is not null").distinct(), "marks")
        # The outer form of explode keeps Spark from testing the arrays in a filter of
        # its own, which would compute every mark again.
        touched.append(winnow(grams(documents, "doc_id", length))
                       .select("doc_id", F.explode_outer(F.array_distinct("marks")).alias("mark"))
                       .join(kept, "mark", "left_semi").select("doc_id"))
        item_places.append(item_grams.select("item_id", where).join(kept, "mark", "left_semi")
                           .select("item_id", "mark", F.col("at").alias("place")))
    found = materialise(reduce(DataFrame.unionByName, touched).distinct(), "touched")
    suspects = materialise(documents.select("doc_id", "text").join(found, "doc_id", "left_semi"), "suspects")

    shifts = reduce(DataFrame.unionByName, [
        grams(suspects, "doc_id", length).select("doc_id", where).join(places, "mark")
        .select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift"))
        for (length, _), places in zip(kinds, item_places)]).distinct()
    doc_words = suspects.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("at", "word"))
    equal = (shifts.join(item_words, "item_id").withColumn("at", F.col("place") + F.col("shift"))
             .join(doc_words, ["doc_id", "at", "word"]))
    alignment = Window.partitionBy("doc_id", "item_id", "shift").orderBy("at")
    runs = (equal.withColumn("run", F.col("at") - F.dense_rank().over(alignment))
            .groupBy("doc_id", "item_id", "shift", "run").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    return (runs.join(lengths, "item_id").where("last - first + 1 >= needed")
            .select("doc_id", "item_id", "first", "last").distinct())


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of ``items``.

    Returns ``doc_id, n_words, n_hit, item_ids``, the items as a sorted array
    of strings, one row for each document.
    """
    passages = materialise(find_passages(documents, items, window), "passages")
    hit = (passages.select("doc_id", F.explode(F.sequence("first", "last")).alias("at")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    found = (passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
             .join(hit, "doc_id"))
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("n_words"))
    return counted.join(materialise(found, "found"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Benchmark contamination of every document: shared passages of ten words or whole shorter items."""
    found = contamination(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
