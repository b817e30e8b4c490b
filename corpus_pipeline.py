"""From raw documents to packed training sequences, one written table after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table; all but the
last keep the columns of ``documents``. Null and empty texts pass all stages as
long as the classifier accepts them; of rows that are equal one is kept; texts of
any length are used whole; an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import jaccard, mixing, packing, quality, repeats
from snapdiff.llm.staging import stored
from snapdiff.llm.tokens import VOCABULARY, tokenizer_dir
from snapdiff.llm.words import with_word_count
from snapdiff.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose quality the classifier rejects."""
    return quality.accepted(spark, docs, tables_dir)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest document of each group of near copies, and one of equal rows."""
    groups = jaccard.similar_groups(docs, "doc_id", "text")
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates()


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once, and documents that were nothing else."""
    cut = repeats.without_repeats(docs, "text").where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def balance(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, until domains, languages and sources have their shares."""
    sized = mixing.with_domain(with_word_count(docs, "text", "n_tokens"))
    return mixing.mix(sized, "n_tokens", mixing.LEVELS, mixing.SHARES).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mixture into sequences of 1024 tokens."""
    return packing.pack(docs.select("doc_id", "lang", "source", "text"), "text", "source", os.path.join(tokenizer_dir(), VOCABULARY), packing.TARGETS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("mixture", balance),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each starts from the table that the one before wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
