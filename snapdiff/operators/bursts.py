"""Keys that change again and again within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.operators.diff import quote


def change_bursts(changes: DataFrame, key: str, at: str, within: str = "24 hours") -> DataFrame:
    """Runs of at least two changes of a key, each less than ``within`` after the one before.

    Changes at one instant count once; rows without a key or a time are left
    out. Returns the key, ``burst_start``, ``burst_end`` and ``changes``.
    """
    of_key = Window.partitionBy("key")
    seen = changes.select(F.col(quote(key)).alias("key"), F.col(quote(at)).alias("at")).dropna().distinct()
    apart = F.coalesce(F.col("at") >= F.lag("at").over(of_key.orderBy("at")) + F.expr(f"INTERVAL {within}"), F.lit(False))
    numbered = seen.withColumn("apart", apart).withColumn("burst", F.sum(F.col("apart").cast("int")).over(of_key.orderBy("at")))
    bursts = numbered.groupBy("key", "burst").agg(
        F.min("at").alias("burst_start"), F.max("at").alias("burst_end"), F.count("*").alias("changes"))
    return bursts.where("changes > 1").select(F.col("key").alias(key), "burst_start", "burst_end", "changes")
