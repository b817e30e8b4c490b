"""Near-duplicate embeddings by repeated sorting along random projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.components import components
from snapdiff.llm.staging import stored
from snapdiff.llm.vectors import matrix, usable
from snapdiff.sources.tables import read_table

LEAST_COSINE = 0.98
#: Share of the pairs at LEAST_COSINE that should meet in some pass.
RECALL = 0.999
#: Sorted vectors are compared in runs of RUN, and with OVERLAP of the next run.
RUN, OVERLAP = 256, 64
TILE = 1024
_HASHES, _LEVELS = 12, 16


def sort_keys(unit: np.ndarray, seed: int) -> np.ndarray:
    """A key for each vector: random projections, cut into levels and written one after another."""
    draw = np.random.default_rng(seed)
    along = unit @ draw.normal(size=(unit.shape[1], _HASHES)) + draw.uniform(-0.5, 0.5, _HASHES) * 0.5
    levels = np.clip(np.floor(along / 0.5) + _LEVELS // 2, 0, _LEVELS - 1).astype(np.int64)
    return levels @ (_LEVELS ** np.arange(_HASHES - 1, -1, -1, dtype=np.int64))


def passes_for(n: int) -> int:
    """How many passes RECALL takes among ``n`` vectors.

    The share of near pairs that meet in one pass falls as ``n`` grows. It was
    measured on 5,000 to 400,000 vectors with a mean cosine of 0.5, which is
    harder than evenly spread ones.
    """
    met = 0.442 * (max(n, 20_000) / 20_000) ** -0.212
    return math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def stars(linked: np.ndarray) -> np.ndarray:
    """The smallest index that links connect each row of a small symmetric matrix to."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label[None, :], len(linked)).min(1)
        new = np.minimum(label, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links_found(vectors: DataFrame, least: float, passes: int) -> DataFrame:
    """Links that connect near vectors, for columns ``id``, ``space`` and ``vector``.

    Every pass sorts the vectors of a space by other projections and compares
    each with its neighbours there. Of the links in one run only as many are
    kept as connect the same vectors. Returns ``a``, ``b``.
    """

    def key(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                x = matrix(part.column("vector"))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for turn in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("space"), pa.array(np.full(len(x), turn, np.int32)), pa.array(sort_keys(x, turn)),
                         part.column("vector")], names=["id", "space", "turn", "key", "vector"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        x = matrix(table["vector"])[order]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        to = stars(x @ x.T >= least)
        own = np.flatnonzero(to != np.arange(len(to)))
        return pa.table({"a": ids[order][own], "b": ids[order][to[own]]})

    # vectors of different lengths have no cosine and stay apart
    keyed = vectors.select("id", "space", "vector").mapInArrow(key, "id long, space string, turn int, key long, vector array<float>")
    keyed = keyed.withColumn("bucket", F.shiftright("key", 4 * _HASHES - 8))
    sizes = keyed.groupBy("space", "turn", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("space", "turn").orderBy("bucket")
    firsts = sizes.select("space", "turn", "bucket", (F.sum("n").over(before) - F.col("n")).alias("first"))
    inside = Window.partitionBy("space", "turn", "bucket").orderBy("key", "id")
    placed = keyed.withColumn("at", F.row_number().over(inside) - 1).join(firsts, ["space", "turn", "bucket"])
    at = F.col("first") + F.col("at")
    run = F.floor(at / RUN)
    runs = F.when((at % RUN < OVERLAP) & (run > 0), F.array(run - 1, run)).otherwise(F.array(run))
    dealt = placed.select("id", "vector", "space", "turn", F.explode(runs).alias("run"))
    return dealt.groupBy("space", "turn", "run").applyInArrow(compare, "a long, b long").distinct()


def count_links(vectors: DataFrame, least: float) -> DataFrame:
    """For ``id``, ``vector``, ``copies`` and ``component``: how many others of the component each vector links to.

    A vector stands for all its copies, which link with each other too. Large components are dealt into tiles, and every two tiles meet in one task.
    """
    sizes = vectors.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = vectors.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    met = tiled.withColumn("other", other).select(
        "component", "id", "vector", "copies", "tile", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))

    def count(table: pa.Table) -> pa.Table:
        v, tile, copies = matrix(table["vector"]), table["tile"].to_numpy(), table["copies"].to_numpy()
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        x, y = table["x"][0].as_py(), table["y"][0].as_py()
        a, b = np.flatnonzero(tile == x), np.flatnonzero(tile == y)
        near = v[a] @ v[b].T >= least
        n = np.zeros(len(v), np.int64)
        if x == y:
            np.fill_diagonal(near, True)
            n[a] = near @ copies[a] - 1  # all but the vector itself
        else:
            n[a], n[b] = near @ copies[b], copies[a] @ near
        return pa.table({"id": table["id"], "n": n})

    # one key for both tiles, or Spark would leave a component's rows in the task where the sizes were joined
    return met.groupBy(F.struct("component", "x", "y").alias("meeting")).applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_groups(rows: DataFrame, key: str, vector: str, label: str, least: float = LEAST_COSINE, passes: int | None = None) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Exact copies are told by a hash of 96 bits and compared as one vector.

    ``key`` is a unique long column. Returns ``key``, ``n_links`` (others linked
    directly), ``component_id`` (the smallest key that links lead to) and
    ``kept`` (whether that is the vector's own). No link below ``least`` is ever
    used; a pair just above it can be missed if every pass sorts it apart. By
    default the largest label decides how many ``passes`` there are.
    Rows whose label or vector is null, or whose vector is empty, zero or not
    finite, link with nothing; an empty table gives no rows.
    """
    plain = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"),
                        F.concat_ws(":", F.size(vector), F.col(label).cast("string")).alias("space"), F.col(label).isNotNull().alias("named"))
    same = ["code", "check"]
    coded = stored(usable(plain.where("named and id is not null"), "vector").select(
        "id", F.xxhash64("space", "vector").alias("code"), F.hash("space", "vector").alias("check"), F.xxhash64("space").alias("space")), "vector-codes")
    copies = stored(coded.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min("space").alias("space")), "distinct-vectors")
    if passes is None:
        passes = passes_for(copies.groupBy("space").count().agg(F.max("count")).first()[0] or 0)
    links = stored(links_found(plain.join(copies.select(F.col("first").alias("id")), "id"), least, passes), "vector-links")
    groups = components(links).withColumnRenamed("node", "first")
    members = copies.join(groups, "first").select(F.col("first").alias("id"), "copies", "component")
    counts = count_links(plain.select("id", "vector").join(members, "id"), least).withColumnRenamed("id", "first")
    known = copies.join(groups, "first", "left").join(counts, "first", "left").select(
        *same, F.coalesce("n", F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component"))
    found = plain.select("id").join(coded.join(known, same).drop(*same, "space"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def grouped_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near-duplicate group."""
    return near_groups(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
