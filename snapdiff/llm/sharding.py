"""Reproducible shuffling of rows into shards by a keyed permutation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.words import mix
from snapdiff.sources.tables import read_table

ROUNDS = 6
BUCKETS = 4096


def permute(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1 applied to ``rows``.

    A balanced Feistel network permutes the next power of four; values that
    leave the range walk on along their cycle until they come back into it.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % (1 << 64)], np.uint64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        return (left << np.uint64(half)) | right

    out = once(rows.astype(np.uint64))
    while (away := out >= np.uint64(total)).any():
        out[away] = once(out[away])
    return out.astype(np.int64)


def number_rows(rows: DataFrame, keys: list[str], name: str, total: str) -> DataFrame:
    """Number all rows 0, 1, 2, ... in an order that depends on their values only.

    Rows are dealt into a fixed number of hash buckets of ``keys``; bucket sizes
    give each bucket its first number, and a window numbers inside a bucket.
    Rows that agree in all keys are interchangeable. ``total`` names a column
    with the number of rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    dealt = rows.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket")  # over at most BUCKETS counts
    sizes = dealt.groupBy("_bucket").agg(F.count("*").alias("_n"))
    firsts = sizes.select(
        "_bucket",
        (F.sum("_n").over(before) - F.col("_n")).alias("_first"),
        F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total),
    )
    inside = Window.partitionBy("_bucket").orderBy(*keys)
    return (
        dealt.withColumn("_at", F.row_number().over(inside) - 1)
        .join(F.broadcast(firsts), "_bucket")
        .withColumn(name, F.col("_first") + F.col("_at"))
        .drop("_bucket", "_at", "_first")
    )


def permuted(row: Column, total: Column, seed: int) -> Column:
    """:func:`permute` as a column expression."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        if not len(numbers):
            return numbers
        return pd.Series(permute(numbers.to_numpy(), int(totals.iloc[0]), seed))

    return place(row, total)


def shard_rows(rows: DataFrame, keys: list[str], shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0) to every row.

    The order is a seeded shuffle of all rows: the row numbered r goes to place
    p of the permutation, that is to slot ``p // shards`` of shard
    ``p % shards``. Shard sizes differ by one row at most, and anyone who knows
    a row's number, the total and the seed can compute its place. Nulls are
    ordinary key values, repeated rows get places of their own, an empty table
    stays empty, and input columns called ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    placed = number_rows(rows, keys, "_row", "_total").withColumn(
        "_place", permuted(F.col("_row"), F.col("_total"), seed))
    return placed.select(
        *rows.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shuffled shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, ["doc_id", "size", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
