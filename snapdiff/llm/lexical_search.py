"""Ranking all texts for each of many queries by the terms they share.

A text's terms have impacts, which grow with their number in it and shrink with
its length. All impacts of a text are folded into a sketch of fixed width: each
term falls into one coordinate, which keeps the largest impact. Looking up a
query's terms there gives a score that the text cannot exceed. Texts are then
scored exactly in the order of these bounds, until no bound reaches the score
that the last of the best texts has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches
from snapdiff.llm.words import mix, read_words
from snapdiff.sources.tables import read_table

BEST = 50
#: Coordinates of a sketch.
WIDTH = 1024
#: Texts whose sketches are held at a time.
SKETCHES = 1024
#: Texts scored exactly before the threshold is looked at again.
STEP = 32
#: Bytes of queries that every task gets at once; more queries go in several blocks.
QUERY_BYTES = 4 << 20
#: One in so many texts is searched first: a result there sets a threshold for all others.
AHEAD = 64
#: Bytes between terms: ASCII other than digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NO_KEY = -(1 << 63)


@dataclass
class Queries:
    """A block of queries as arrays; ``terms`` are distinct, ``of`` names them for each query."""

    numbers: list[int]
    terms: np.ndarray
    of: list[np.ndarray]
    thresholds: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    texts: int = 0
    length: int = 0

    def lookup(self) -> np.ndarray:
        """Coordinates by queries: what a unit of impact in a coordinate adds to a bound."""
        table = np.zeros((WIDTH, len(self.of)))
        for q, own in enumerate(self.of):
            np.add.at(table[:, q], (self.terms[own] % np.uint64(WIDTH)).astype(np.int64), self.weights[own])
        return table


def read_queries(rows: list) -> Queries:
    """Queries given as rows of ``number`` and ``text``."""
    owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part in read_words(pa.array([row["text"] for row in rows], pa.string()), lower=True, space=BETWEEN):
        owner.append(part.owner + part.first)
        hashes.append(part.hashes)
    owner, (terms, which) = np.concatenate(owner), np.unique(np.concatenate(hashes), return_inverse=True)
    cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
    of = [np.unique(which[cuts[i] : cuts[i + 1]]) for i in range(len(rows))]
    return Queries([row["number"] for row in rows], terms, of, np.zeros(len(rows), np.int64))


def count_terms(docs: DataFrame, queries: Queries) -> Queries:
    """Fill in how many texts and terms there are, and weigh each query term by how few texts hold it."""
    sent = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        held, texts, length = np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            for part in read_words(batch.column("text"), lower=True, space=BETWEEN):
                texts, length = texts + int((part.counts > 0).sum()), length + len(part.hashes)
                at = np.minimum(np.searchsorted(wanted, part.hashes), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == part.hashes)
                pairs = np.unique(part.owner[hit] * len(wanted) + at[hit])
                held += np.bincount(pairs % len(wanted), minlength=len(wanted))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, -2, some]), pa.array(np.r_[texts, length, held[some]])], names=["term", "n"])

    found = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    queries.texts, queries.length = found.pop(-1, 0), found.pop(-2, 0)
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.texts + 2) / (2 * found.get(i, 0) + 1)))
                                for i in range(len(queries.terms))], np.int64)
    return queries


def impacts(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` in a text adds, for each unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


class BestTexts:
    """The best texts for every query among those seen so far."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best, self.lookup = queries, best, queries.lookup()
        self.thresholds = queries.thresholds.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.of]

    def add(self, column: pa.Array, keys: np.ndarray) -> None:
        """Search some texts."""
        for part in read_words(column, lower=True, space=BETWEEN):
            filled = np.flatnonzero(part.counts)
            for first in range(0, len(filled), SKETCHES):
                some = filled[first : first + SKETCHES]
                words = slice(part.bounds[some[0]], part.bounds[some[-1] + 1])
                sizes = part.counts[some]
                self._search(np.repeat(np.arange(len(some)), sizes), part.hashes[words], sizes, keys[part.first + some])

    def _search(self, owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> None:
        queries = self.queries
        norm = 50 + (50 * sizes * queries.texts) // queries.length
        salt = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        held, at, times = np.unique(mix(hashes + salt[owner]), return_index=True, return_counts=True)
        owner, hashes = owner[at], hashes[at]
        sketch = np.zeros((len(sizes), WIDTH))
        np.maximum.at(sketch, (owner, (hashes % np.uint64(WIDTH)).astype(np.int64)), impacts(times, norm[owner]).astype(float))
        bounds = sketch @ self.lookup  # whole numbers below 2**53, so nothing is rounded
        for q in np.flatnonzero((bounds.max(axis=0) >= np.maximum(self.thresholds, 1))):
            bound = bounds[:, q]
            near = np.flatnonzero(bound >= max(self.thresholds[q], 1))
            near = near[np.argsort(-bound[near])]
            own = queries.of[q]
            for step in range(0, len(near), STEP):
                if bound[near[step]] < self.thresholds[q]:
                    break
                texts = near[step : step + STEP]
                wanted = mix(queries.terms[own][None, :] + salt[texts][:, None])
                place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                tf = np.where(held[place] == wanted, times[place], 0)
                self._keep(q, keys[texts], (queries.weights[own] * impacts(tf, norm[texts][:, None])).sum(axis=1))

    def _keep(self, q: int, keys: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= max(self.thresholds[q], 1)
        keys, scores = np.r_[self.found[q][0], keys[some]], np.r_[self.found[q][1], scores[some]]
        order = np.lexsort((keys, -scores))[: self.best]
        self.found[q] = keys[order], scores[order]
        if len(order) == self.best:
            self.thresholds[q] = scores[order[-1]]


def best_of_each_task(docs: DataFrame, sent: Broadcast, best: int) -> DataFrame:
    """Query number, key and score of the best texts that each task has seen."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        state = BestTexts(queries, best)
        for batch in batches:
            state.add(batch.column("text"), batch.column("key").to_numpy())
        sizes = [len(keys) for keys, _ in state.found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(queries.numbers, np.int64), sizes)), *(pa.array(np.concatenate(x)) for x in zip(*state.found))],
            names=["number", "key", "score"])

    return docs.mapInArrow(search, "number long, key long, score long")


def rank_texts(docs: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring texts for every query.

    Terms are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. With N texts that have terms, L terms in all, n in this text
    and df texts that hold a term, the term's weight is
    ``floor(1000 ln((2N + 2) / (2df + 1)))``; occurring tf times, it adds its
    weight times ``10**9 tf div (1000 tf + 20 (50 + 50 n N div L))``.

    Returns the query's key under its own name, ``rank`` from 1, the text's
    ``key`` (a long) and ``score``; equal scores go by ascending key, a null key
    first. Only scores above 0 count. Texts without terms are never found,
    queries without terms find nothing; repeated texts and repeated queries
    each count; empty tables give no rows. Every text is read whole.
    """
    session = docs.sparkSession
    plain = in_small_batches(docs).select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(_NO_KEY)).alias("key"),
                                          F.col(f"`{text}`").cast("string").alias("text"))
    asked = queries.select(F.col(f"`{query_key}`").alias("query"), F.col(f"`{query_text}`").cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, first, found, names = 1 + size // QUERY_BYTES, 0, [], []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).collect()  # about QUERY_BYTES
        read = read_queries([{"number": first + i, "text": row["text"]} for i, row in enumerate(rows)])
        names += [(first + i, row["query"]) for i, row in enumerate(rows)]
        first += len(rows)
        if not len(read.terms):
            continue
        read = count_terms(plain, read)
        if not read.length:
            continue
        ahead = best_of_each_task(plain.where(F.pmod(F.xxhash64("text"), F.lit(AHEAD)) == 0), session.sparkContext.broadcast(read), best)
        place = {number: q for q, number in enumerate(read.numbers)}
        order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
        for row in ahead.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == best).collect():
            read.thresholds[place[row["number"]]] = row["score"]
        found.append(best_of_each_task(plain, session.sparkContext.broadcast(read), best))
    kind = asked.schema["query"].dataType.simpleString()
    named = session.createDataFrame(names, f"number long, query {kind}")
    every = session.createDataFrame([], "number long, key long, score long")
    for part in found:
        every = every.unionAll(part)
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "key"))).where(F.col("rank") <= best)
    return ranked.join(named, "number").select(F.col("query").alias(query_key), "rank", F.nullif("key", F.lit(_NO_KEY)).alias(key), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_texts(docs, "doc_id", "text", items, "item_id", "text")
