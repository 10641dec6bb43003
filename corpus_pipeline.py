"""From raw documents to training tokens: the stages of the corpus pipeline.

Each stage takes ``(spark, docs, corpus_dir)`` and returns the documents that it
keeps, with the same columns; the last one returns their tokens.  ``run`` writes
every stage's result to the shared folder and reads it again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontamination, language, line_dedup, simhash
from marketlake.llm.common import corpus_table, materialise


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are in no language, and set ``lang`` to the one found."""
    model = language.learn_languages(docs)
    found = docs.withColumn("lang", language.identify_language(F.col("text"), model)["lang_pred"])
    return found.where(F.col("lang") != language.UNKNOWN).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Delete passages of lines that an earlier document holds, and documents of nothing else."""
    cut = line_dedup.drop_repeated_lines(docs)
    return (cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words_per_shingle=4, max_bits=4)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(materialise(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    leaks = decontamination.find_passages(docs, corpus_table(spark, corpus_dir, "benchmark"))
    return docs.join(materialise(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode_texts(docs, bpe.tokenizer_definition())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``corpus_dir``."""
    docs = corpus_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, corpus_dir), name.replace(" ", "-"))
    return docs
