"""Delete passages of lines that occurred before, by winnowing over line hashes.

Each line starts a gram, the shortest run of lines with ``least_words`` words,
and in every window of ``sure_words`` words the gram with the smallest hash is
kept.  A repeated passage of ``sure_words`` words therefore keeps a gram that
its earlier copy keeps too, while nothing shorter than ``least_words`` words is
ever taken for a repetition.  Kept grams are joined with the place where they
occur first, each match is extended line by line in both directions, and the
later run is deleted.  Where a gram repeats without a gap, as in a long row of
equal lines, only both ends of the row are joined with the first place, and its
inside is compared with itself.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, materialise

CUT = "__lines_to_cut"


def numbered_lines(documents: DataFrame) -> DataFrame:
    """Lines that hold words: ``doc_id, line, n, hash, words, start``.

    ``line`` counts all lines and ``n`` those with words; ``start`` is the
    number of words before the line.
    """
    before = Window.partitionBy("doc_id").orderBy("line")
    lines = (documents.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
             .select("doc_id", "line", F.xxhash64("content").alias("hash"),
                     F.regexp_count("content", F.lit(r"\S+")).cast("long").alias("words")).where("words > 0"))
    return lines.withColumns({"n": F.row_number().over(before),
                              "start": F.sum("words").over(before) - F.col("words")})


def gapless_rows(kept: DataFrame) -> DataFrame:
    """Gather places of a gram that touch or overlap: ``doc_id, mark, first, last, steps``.

    ``kept`` has a gram's ``mark``, line ``n`` and ``size`` in lines.  ``steps`` are the
    distinct distances between neighbours, none above the gram's size.
    """
    places = Window.partitionBy("doc_id", "mark").orderBy("n")
    step = F.col("n") - F.lag("n").over(places)
    steps = kept.withColumn("step", F.when(step <= F.col("size"), step))
    return (steps.withColumn("row", F.count_if(F.col("step").isNull()).over(places))
            .groupBy("doc_id", "mark", "row")
            .agg(F.min("n").alias("first"), F.max("n").alias("last"), F.collect_set("step").alias("steps")).drop("row"))


def repeated_lines(documents: DataFrame, sure_words: int = 50, least_words: int = 25) -> DataFrame:
    """Lines to delete, ``doc_id, line``: those of runs that an earlier place holds as well.

    Places are ordered by document id, then line.  A run counts from
    ``least_words`` words on and is compared with the first place that holds
    its fingerprint.
    """
    lines = materialise(numbered_lines(documents), "lines")
    text_order = Window.partitionBy("doc_id").orderBy("start")
    gram = text_order.rangeBetween(0, least_words - 1)
    window = text_order.rangeBetween(0, sure_words - least_words)
    end = F.col("start") + F.col("words")
    grams = lines.select(
        "doc_id", "n", "start", F.max(end).over(Window.partitionBy("doc_id")).alias("total"),
        F.when(F.max(end).over(gram) - F.col("start") >= least_words,
               F.struct(F.xxhash64(F.collect_list("hash").over(gram)).alias("mark"), "n",
                        F.count("*").over(gram).alias("size"))).alias("gram"))
    kept = materialise(
        grams.select("doc_id", F.min("gram").over(window).alias("gram"), (F.col("total") - F.col("start")).alias("left"))
        .where(F.col("left") >= sure_words).select("doc_id", "gram.*").distinct(), "marks")

    rows = materialise(gapless_rows(kept), "rows")
    first = rows.groupBy("mark").agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.count("*").alias("rows"))
    later = (rows.join(first.where("rows > 1"), "mark")
             .where("doc_id <> origin.doc_id or first <> origin.first")
             .select("doc_id", F.col("origin.doc_id").alias("source"), F.explode(F.array(
                 F.col("first") - F.col("origin.first"), F.col("last") - F.col("origin.last"))).alias("shift")))
    inside = rows.select("doc_id", F.col("doc_id").alias("source"), F.explode("steps").alias("shift"))
    shifts = later.unionByName(inside).distinct()
    origin = lines.select(F.col("doc_id").alias("source"), F.col("n").alias("m"), "hash")
    equal = (lines.join(shifts, "doc_id").withColumn("m", F.col("n") - F.col("shift"))
             .join(origin, ["source", "m", "hash"]))
    alignment = ["doc_id", "source", "shift"]
    numbered = equal.withColumn("run", F.col("n") - F.row_number().over(Window.partitionBy(*alignment).orderBy("n")))
    whole_run = F.sum("words").over(Window.partitionBy(*alignment, "run"))
    return (numbered.select("doc_id", "line", whole_run.alias("run_words"))
            .where(F.col("run_words") >= least_words).select("doc_id", "line").distinct())


def drop_repeated_lines(documents: DataFrame, sure_words: int = 50, least_words: int = 25) -> DataFrame:
    """Documents without the lines that :func:`repeated_lines` names.

    Returns the rows and columns of ``documents`` with ``text`` shortened, and
    ``n_lines`` and ``n_removed`` in addition.  The first copy of every passage
    stays.  Null texts stay null and have no
    lines; a document of repeated lines only is left with an empty text.
    ``doc_id`` must be unique.
    """
    removed = repeated_lines(documents, sure_words, least_words)
    in_order = Window.partitionBy("doc_id").orderBy("line")
    # Removed runs leave few gaps in between, whatever the number of lines.
    gaps = (removed.withColumn("from", F.coalesce(F.lag("line").over(in_order), F.lit(-1)) + 1)
            .groupBy("doc_id").agg(
                F.sort_array(F.collect_list(F.when(F.col("line") > F.col("from"), F.struct(
                    "from", (F.col("line") - F.col("from")).alias("count"))))).alias("gaps"),
                F.max("line").alias("last"), F.count("*").alias("n_removed"))
            .select("doc_id", F.struct("gaps", "last", "n_removed").alias(CUT)))
    lines, last = F.split("text", "\n"), F.col(f"{CUT}.last")
    rest = F.slice(lines, last + 2, F.greatest(F.size(lines) - last - 1, F.lit(0)))
    stay = F.concat(F.flatten(F.transform(f"{CUT}.gaps", lambda g: F.slice(lines, g["from"] + 1, g["count"]))), rest)
    return documents.join(materialise(gaps, "gaps").hint("merge"), "doc_id", "left").withColumns({
        "text": F.when(F.col(CUT).isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_removed": F.coalesce(f"{CUT}.n_removed", F.lit(0).cast("long"))}).drop(CUT)


def document_line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What stays of every document once passages of lines that occurred before are deleted."""
    kept = drop_repeated_lines(corpus_table(spark, corpus_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
