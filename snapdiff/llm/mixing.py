"""Choosing documents so that a corpus meets target weights at every level of a source tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.staging import row_hash, stored
from snapdiff.llm.words import with_word_count
from snapdiff.sources.tables import read_table

MAX_EPOCHS = 2
BUCKETS = 1024
#: Weight of a node without a share of its own: its tokens to this power.
SMOOTHING = 0.7
LEVELS = ("domain", "lang", "source")
#: Target shares inside a parent node. Other values divide what is left.
SHARES = {"domain": {"general": 0.08}, "lang": {"en": 0.5}}


def fill_budget(weights: np.ndarray, room: np.ndarray, budget: float) -> np.ndarray:
    """Split ``budget`` by weight; what a child has no room for goes to its siblings."""
    given = np.zeros(len(room))
    budget = min(budget, room.sum())
    while budget > 1e-6:
        open_ = (room - given > 1e-9) & (weights > 0)
        if not open_.any():
            open_ = room - given > 1e-9
            weights = np.where(open_, room, 0.0)
        if not open_.any():
            break
        part = np.where(open_, weights, 0.0)
        step = np.minimum(room - given, budget * part / part.sum())
        given += step
        budget -= step.sum()
    return given


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], shares: dict[str, dict[str, float]],
                 budget: float | None, epochs: int) -> DataFrame:
    """Carry the budget down the tree, one level at a time.

    ``leaves`` has the levels and their ``tokens``. A node can take at most
    ``epochs`` times its tokens. What a child cannot take goes to its siblings;
    only what they all together cannot take was never given to their parent,
    and so has gone to the parent's own siblings.
    """
    above = leaves.agg(F.sum("tokens").alias("tokens")).select(
        (F.col("tokens") if budget is None else F.lit(float(budget))).cast("double").alias("given"))
    for depth, level in enumerate(levels):
        parents, named = list(levels[:depth]), shares.get(level, {})
        nodes = leaves.groupBy(*parents, level).agg(F.sum("tokens").alias("tokens"))
        if parents:
            match = [nodes[name].eqNullSafe(above[name]) for name in parents]
            nodes = nodes.join(above, match).select(*(nodes[name] for name in (*parents, level, "tokens")), "given")
        else:
            nodes = nodes.join(F.broadcast(above))  # one row

        def split(part: pd.DataFrame) -> pd.DataFrame:
            tokens = part["tokens"].to_numpy(float)
            weights = part[level].map(named).to_numpy(float)
            free = np.isnan(weights)
            smooth = np.where(free, tokens**SMOOTHING, 0.0)
            if free.any() and smooth.sum():
                weights[free] = max(0.0, 1.0 - np.nansum(weights)) * smooth[free] / smooth.sum()
            part["given"] = fill_budget(np.nan_to_num(weights), tokens * epochs, float(part["given"].iloc[0]))
            return part[[*parents, level, "given"]]

        schema = ", ".join(f"`{name}` string" for name in (*parents, level)) + ", given double"
        above = nodes.groupBy(*parents).applyInPandas(split, schema)
    return above


def mix(rows: DataFrame, tokens: str, levels: tuple[str, ...], shares: dict[str, dict[str, float]],
        budget: float | None = None, epochs: int = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """Select rows so that every level of the tree gets its share of the tokens.

    ``levels`` names string columns from the root down, ``tokens`` the size of
    a row, ``shares`` the wanted share of values inside their parent. The
    budget is the table's own size unless given. Each leaf is read in whole
    epochs while its budget lasts, then up to the place in the next epoch where
    the tokens come closest to the rest; every epoch has its own seeded order. A leaf is never read more than ``epochs`` times.

    Returns the input's columns and ``epoch``, from 0; a row read in two epochs
    comes twice. Null names are a value of their own, null or negative sizes
    count as 0, equal rows share their fate, an input column ``epoch`` is
    replaced, and an empty table stays empty.
    """
    rows = rows.drop("epoch")
    dealt = rows.withColumn("_place", row_hash(rows, seed))
    size = F.greatest(F.coalesce(F.col(tokens).cast("double"), F.lit(0.0)), F.lit(0.0))
    places = stored(
        dealt.groupBy(*(F.col(level).cast("string").alias(level) for level in levels), "_place").agg(F.sum(size).alias("tokens")),
        "mixing-places")
    leaves = places.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, levels, shares, budget, epochs)
    # each leaf: whole epochs, then a part of the next one, which has an order of its own
    of = lambda frame, *others: frame.select(*(F.col(level).alias(f"_{level}") for level in levels), *others)
    match = [F.col(level).eqNullSafe(F.col(f"_{level}")) for level in levels]
    totals = of(leaves, F.col("tokens").alias("all")).join(budgets, match).drop(*levels)
    totals = totals.withColumn("whole", F.when(F.col("all") > 0, F.floor(F.col("given") / F.col("all") + 1e-9)).otherwise(1))
    sized = places.join(totals, match).select(
        *levels, "_place", "tokens", "whole", (F.col("given") - F.col("whole") * F.col("all")).alias("rest"),
        F.xxhash64("_place", "whole").alias("order")).withColumn("bucket", F.shiftright("order", 54))
    sums = sized.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("size"))
    before = Window.partitionBy(*levels).orderBy("bucket")
    sums = of(sums.withColumn("first", F.sum("size").over(before) - F.col("size")), F.col("bucket").alias("_bucket"), "first")
    inside = Window.partitionBy(*levels, "bucket").orderBy("order", "_place")
    sized = sized.withColumn("at", F.sum("tokens").over(inside) - F.col("tokens") / 2)
    chosen = (
        sized.join(sums, [*match, F.col("bucket") == F.col("_bucket")])
        .select("_place", (F.col("whole") + F.when((F.col("rest") > 1e-6) & (F.col("first") + F.col("at") <= F.col("rest")), 1).otherwise(0)).cast("int").alias("_times"))
        .where("_times > 0")
    )
    return (
        dealt.join(chosen, "_place")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .select(*rows.columns, "epoch")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """The source ``src0`` is the general domain, all others are the specialised one."""
    return docs.withColumn("domain", F.when(F.col("source") == "src0", "general").otherwise("specialised"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a mixture by domain, language and source takes, with their epochs."""
    docs = with_word_count(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text"), "text", "n_tokens")
    return mix(with_domain(docs).drop("text"), "n_tokens", LEVELS, SHARES)
