"""Approximate nearest neighbours by inner product, on a pruned graph for each shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.staging import stored
from snapdiff.llm.vectors import matrix, usable
from snapdiff.sources.tables import read_table

#: Vectors of a shard.
SHARD = 4096
DEGREE = 32
RELAXED = 1.2
BUILD_BEAM, SEARCH_BEAM = 48, 64
QUERIES = 512
#: Vectors so many times longer than a shard's median are compared with every query instead of joining its graph.
LONG = 8


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk from ``start`` towards every query, all queries in step.

    All points are equally long, so the nearest has the largest inner product.
    Each step opens the nearest node of a query's beam that is still closed and
    adds its neighbours. Returns the beams, nearest first, and negative inner
    products. Missing entries are -1 and infinite.
    """
    n = len(queries)
    rows = np.arange(n)
    nodes = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    opened = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for no node
    nodes[:, 0], opened[:, 0], seen[:, start], seen[:, -1] = start, False, True, True
    far[:, 0] = -queries @ points[start]
    while len(rows):
        at = np.argmin(np.where(opened[rows], np.inf, far[rows]), axis=1)
        more = ~opened[rows, at]
        rows, at = rows[more], at[more]
        if not len(rows):
            break
        opened[rows, at] = True
        near = graph[nodes[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        d = -np.matmul(points[near], queries[rows][:, :, None])[:, :, 0]
        d = np.where(new, d, np.inf)
        all_far = np.concatenate([far[rows], d], 1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        pick = lambda old, add: np.take_along_axis(np.concatenate([old, add], 1), best, 1)
        found = pick(far[rows], d)
        nodes[rows] = np.where(np.isinf(found), -1, pick(nodes[rows], near))
        opened[rows] = pick(opened[rows], ~new) | np.isinf(found)
        far[rows] = found
    order = np.argsort(far, axis=1)
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Keep diverse neighbours: a candidate goes if one already kept is ``relaxed`` times closer to it than the node is.

    ``candidates`` may repeat nodes and use -1 for none. Returns DEGREE
    neighbours for each node of ``own``, -1 where there are fewer.
    """
    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    ordered[ordered == own[:, None]] = -1
    others = points[ordered]
    d = np.where(ordered < 0, np.inf, ((others - points[own][:, None]) ** 2).sum(2))
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    open_ = d.copy()
    for i in range(DEGREE):
        best = np.argmin(open_, axis=1)
        real = np.isfinite(open_[rows, best])
        if not real.any():
            break
        kept[real, i] = ordered[rows, best][real]
        chosen = others[rows, best]
        between = (others**2).sum(2) + (chosen**2).sum(1)[:, None] - 2 * np.matmul(others, chosen[:, :, None])[:, :, 0]
        open_[(relaxed**2 * between <= d) & real[:, None]] = np.inf
        open_[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """A directed graph over the points in which greedy search finds near ones, and where to start.

    It starts at random. In two rounds, the second one relaxed, searches for
    every point propose its neighbours; chosen neighbours link back and are
    pruned again when they have too many.
    """
    n = len(points)
    draw = np.random.default_rng(seed)
    graph = draw.integers(0, n, (n, DEGREE))
    start = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    for relaxed in (1.0, RELAXED):
        order = draw.permutation(n)
        for first in range(0, n, QUERIES):
            own = order[first : first + QUERIES]
            proposed, _ = beam_search(points, graph, points[own], BUILD_BEAM, start)
            graph[own] = prune(points, own, np.concatenate([proposed, graph[own]], 1), relaxed)
            to, back = graph[own].ravel(), np.repeat(own, DEGREE)
            to, back = to[to >= 0], back[to >= 0]
            by = np.argsort(to, kind="stable")
            to, back = to[by], back[by]
            nodes, firsts, counts = np.unique(to, return_index=True, return_counts=True)
            width = int(counts.max(initial=0))
            added = np.full((len(nodes), width), -1)
            added[np.repeat(np.arange(len(nodes)), counts), np.arange(len(to)) - np.repeat(firsts, counts)] = back
            for part in range(0, len(nodes), QUERIES):
                some = nodes[part : part + QUERIES]
                graph[some] = prune(points, some, np.concatenate([graph[some], added[part : part + QUERIES]], 1), relaxed)
    return graph, start


def distinct_vectors(x: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``x``, how many copies each has, and the copies' ids, ascending, one row's after another's."""
    x = np.ascontiguousarray(x + 0.0)  # no negative zeros
    _, first, copy, counts = np.unique(x.view(f"V{x.itemsize * x.shape[1]}")[:, 0], return_index=True, return_inverse=True, return_counts=True)
    return x[first], counts, ids[np.lexsort((ids, copy))]


def equally_long(x: np.ndarray) -> np.ndarray:
    """Add a component that makes all vectors as long as the longest, and scale them to length 1."""
    squares = (x**2).sum(1)
    longest = squares.max()
    return np.column_stack([x, np.sqrt(longest - squares)]) / np.sqrt(longest)


def nearest(rows: DataFrame, key: str, vector: str, query: Column, k: int, beam: int = SEARCH_BEAM, shard: int = SHARD) -> DataFrame:
    """For every row where ``query`` holds, the ``k`` other rows with the largest inner product.

    Rows are dealt into shards of about ``shard`` vectors; each shard builds a graph
    of its distinct vectors once, because copies would crowd each other out, and blocks of queries search every shard. An extra component
    makes a shard's vectors equally long, so that the nearest by distance is the
    largest by inner product. The few that are far longer than the rest would
    make all others look alike; every query is compared with them directly.
    Scores come from the original vectors in double precision.

    Vectors are only compared with others that have as many components. A search
    costs about as much in a large shard as in a small one, so large tables gain
    from larger shards; the graph of each is built by one task.

    ``key`` is a unique long column. Returns
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller
    key. Null, empty, zero and non-finite vectors take no part; with fewer than
    ``k`` others all come back.
    """
    vectors = stored(usable(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"),
                                        F.coalesce(query, F.lit(False)).alias("query")).where("id is not null"), "vector")
                     .withColumn("width", F.size("vector")), "vectors")
    about = vectors.agg(F.count("*"), F.sum(F.col("query").cast("long"))).first()
    shards, blocks = 1 + (about[0] - 1) // shard if about[0] else 1, 1 + (about[1] or 0) // QUERIES

    def index(table: pa.Table) -> pa.Table:
        x, copies, ids = distinct_vectors(matrix(table["vector"]), table["id"].to_numpy())
        lengths = np.linalg.norm(x, axis=1)
        graph, start = build_graph(equally_long(x[lengths <= LONG * np.median(lengths)]))
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "ids": pa.array([ids.tobytes()], pa.binary()), "copies": pa.array([copies.astype(np.int64).tobytes()], pa.binary()),
                         "points": pa.array([x.tobytes()], pa.binary()), "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
                         "start": pa.array([start], pa.int32())})

    graphs = stored(
        vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).select("width", "shard", "id", "vector")
        .groupBy("width", "shard").applyInArrow(index, "width int, shard int, ids binary, copies binary, points binary, graph binary, start int"), "vector-graphs")
    asked = (vectors.where("query").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(table: pa.Table, held: pa.Table) -> pa.Table:
        if not len(table) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = np.frombuffer(held["ids"][0].as_py(), np.int64)
        copies = np.frombuffer(held["copies"][0].as_py(), np.int64)
        firsts = np.cumsum(copies) - copies
        x = np.frombuffer(held["points"][0].as_py()).reshape(len(copies), -1)
        lengths = np.linalg.norm(x, axis=1)
        long = lengths > LONG * np.median(lengths)
        short, long = np.flatnonzero(~long), np.flatnonzero(long)
        points = equally_long(x[short])
        graph = np.frombuffer(held["graph"][0].as_py(), np.int32).reshape(len(short), -1)
        q, own, out = matrix(table["vector"]), table["id"].to_numpy(), []
        for first in range(0, len(q), QUERIES):
            part = q[first : first + QUERIES]
            padded = np.column_stack([part, np.zeros(len(part))])
            nodes, _ = beam_search(points, graph, padded, max(beam, 2 * k), held["start"][0].as_py())
            row, at = np.nonzero(nodes >= 0)
            node = short[nodes[row, at]]
            if len(long):
                direct = part @ x[long].T
                least = -np.partition(-direct, k, axis=1)[:, k:k + 1] if len(long) > k else -np.inf
                more, at = np.nonzero(direct >= least)
                row, node = np.concatenate([row, more]), np.concatenate([node, long[at]])
            score = np.einsum("ij,ij->i", part[row], x[node])
            some = np.minimum(copies[node], k + 1)  # one may be the query itself
            turn = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
            row, score, near = np.repeat(row, some), np.repeat(score, some), ids[np.repeat(firsts[node], some) + turn]
            real = near != own[first + row]
            row, near, score = row[real], near[real], score[real]
            order = np.lexsort((near, -score, row))
            row, near, score = row[order], near[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            out.append((own[first + row[place < k]], near[place < k], score[place < k]))
        query_id, found, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query_id, "id": found, "score": score})

    # every block of queries gets the shard's graph
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))
    met = asked.select("width", "shard", "block", "id", "vector").groupBy("width", "shard", "block").cogroup(copies.groupBy("width", "shard", "block")).applyInArrow(
        search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)
