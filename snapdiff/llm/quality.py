"""Document quality learnt from labelled rows, with a kernel model over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches, stored
from snapdiff.llm.words import read_words
from snapdiff.sources.tables import read_table

COSINES = 256
#: Width of the Gaussian kernel over standardised statistics.
WIDTH = 4.0
RIDGE = 1e-3
BINS = 2000
ACCEPTED = 0.3
STATISTICS = ("words", "word_length", "distinct", "repeated", "capitals", "digits", "stops", "marks", "symbols",
              "other_bytes", "line_length", "distinct_lines", "marked_words", "capital_starts")
_CLASS = np.full(256, 6, np.int64)  # 6: symbols
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b".,", b"!?;:", range(128, 256))):
    _CLASS[list(_bytes)] = _kind
_CLASS[[9, 10, 11, 12, 13, 32]] = 7


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for every whole text; all 0 for an empty one."""
    out = [np.zeros((0, len(STATISTICS)))]
    for part in read_words(column):
        n, owner = len(part.bounds) - 1, part.owner
        count = np.maximum(part.counts, 1)
        kinds = _CLASS[part.data]
        length = part.ends - part.starts
        # bytes are given to the word they stand in; white space is counted by lines below
        inside = kinds != 7
        byte_owner = np.repeat(owner, length)
        by_kind = np.bincount(byte_owner * 7 + kinds[inside], minlength=n * 7).reshape(n, 7)
        letters = np.maximum(by_kind.sum(1), 1)[:, None]
        order = np.lexsort((part.hashes, owner))
        distinct = np.bincount(owner[order][changes(owner[order], part.hashes[order])], minlength=n)
        again = np.r_[False, (owner[1:] == owner[:-1]) & (part.hashes[1:] == part.hashes[:-1])][: len(owner)]
        per_text = lambda mask: np.bincount(owner[mask], minlength=n) / count
        # a line starts at a word with a line break before it
        breaks = np.concatenate([[0], np.cumsum(part.data == 10)])
        line = breaks[part.starts] if len(owner) else owner
        at = np.flatnonzero(changes(owner, line))
        sums = np.add.reduceat(part.hashes * np.uint64(3) + np.uint64(1), at) if len(at) else part.hashes[:0]
        lines = np.maximum(np.bincount(owner[at], minlength=n), 1)
        order = np.lexsort((sums, owner[at]))
        distinct_lines = np.bincount(owner[at][order][changes(owner[at][order], sums[order])], minlength=n)
        last = kinds[part.ends - 1] if len(owner) else owner
        out.append(np.column_stack([
            np.log1p(part.counts), np.log1p(letters[:, 0] / count), distinct / count,
            per_text(again), by_kind[:, 1:2] / letters, by_kind[:, 2:3] / letters, by_kind[:, 3:4] / letters,
            by_kind[:, 4:5] / letters, by_kind[:, 6:7] / letters, by_kind[:, 5:6] / letters,
            np.log1p(count / lines), distinct_lines / lines, per_text((last == 4) | (last == 6)),
            per_text(kinds[part.starts] == 1) if len(owner) else np.zeros(n)]) * (part.counts > 0)[:, None])
    return np.concatenate(out)


def kernel_features(values: np.ndarray, centre: np.ndarray, spread: np.ndarray, seed: int) -> np.ndarray:
    """Random Fourier features: their products approximate a Gaussian kernel. The first is constant."""
    draw = np.random.default_rng(seed)
    directions = draw.normal(0, 1 / WIDTH, (values.shape[1], COSINES))
    shift = draw.uniform(0, 2 * np.pi, COSINES)
    waves = np.cos((values - centre) / spread @ directions + shift) * np.sqrt(2 / COSINES)
    return np.column_stack([np.ones(len(values)), waves])


def isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels: mean score and level of every step."""
    steps: list[list[float]] = []
    for s, y, w in zip(score, label, weight):
        steps.append([s * w, y * w, w])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    s, y, w = np.array(steps).T
    return s / w, (y + 0.5) / (w + 1.0)


def quality_scores(rows: DataFrame, key: str, text: str, labels: DataFrame, seed: int = 5) -> DataFrame:
    """Score whole texts by how likely their label is 1.

    ``labels`` has the columns ``key`` and ``label`` (1 or 0) for the rows to
    learn from. Only statistics of the text enter a score. The model is a ridge
    regression on random Fourier features: each partition adds up its part of
    the normal equations, whose size is fixed. An isotonic curve then turns
    its output into a probability. Texts are never shuffled.

    Returns the input's columns and ``score``, from 0 to 1. Null and empty
    texts have statistics of their own and get a score; repeated rows get the
    same one; null labels teach nothing; without any label every score is 0.5;
    an input column ``score`` is replaced.
    """
    rows = in_small_batches(rows).drop("score")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists], names=["key", "stats"])

    texts = rows.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    known = labels.where("label is not null").select(F.col("key").cast("long").alias("key"), F.col("label").cast("double").alias("label"))
    learnt = stored(texts.mapInArrow(measure, "key long, stats array<double>").join(known, "key"), "text-statistics")
    moments = learnt.agg(F.count("*"), *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    if not moments[0]:
        return rows.withColumn("score", F.lit(0.5))
    centre, spread = np.array(moments[1:], float).reshape(2, -1)
    spread = np.where(spread > 1e-9, spread, 1.0)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))
            x = kernel_features(stats, centre, spread, seed)
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(COSINES + 1), COSINES + 2), pa.int32()), pa.array(np.tile(np.arange(COSINES + 2), COSINES + 1), pa.int32()),
             pa.array(total.ravel())], names=["i", "j", "value"])

    summed = learnt.mapInArrow(equations, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    matrix = np.zeros((COSINES + 1, COSINES + 2))
    for i, j, value in summed.collect():  # COSINES squared numbers, whatever the input
        matrix[i, j] = value
    ridge = RIDGE * moments[0] * np.diag(np.r_[0.0, np.ones(COSINES)])
    weights = np.linalg.solve(matrix[:, :-1] + ridge / COSINES, matrix[:, -1])
    raw = lambda stats: kernel_features(stats, centre, spread, seed) @ weights

    @F.pandas_udf("double")
    def plain(stats: pd.Series) -> pd.Series:
        return pd.Series(raw(np.stack(stats)) if len(stats) else np.zeros(0))

    # the few outputs far beyond the labels count at the ends of the curve
    binned = learnt.select("label", F.greatest(F.lit(-8.0), F.least(F.lit(8.0), plain("stats"))).alias("raw")).groupBy(
        F.round(F.col("raw") * BINS / 4).alias("bin")).agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin")
    found = np.array([list(row)[1:] for row in binned.collect()], float)
    at, level = isotonic(*found.T)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        stats = text_statistics(pa.array(values, pa.string(), from_pandas=True))
        return pd.Series(np.interp(raw(stats), at, level))

    return rows.withColumn("score", score(F.col(text).cast("string")))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality label of every labelled document."""
    return read_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("key")).agg(F.max("quality").alias("label"))


def held_out(key: str) -> Column:
    """A fixed fifth of all keys that the model never learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt without the fifth of them that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, "doc_id", "text", quality_labels(spark, tables_dir).where(~held_out("key")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose quality is not rejected."""
    scored = quality_scores(docs, "doc_id", "text", quality_labels(spark, tables_dir))
    return scored.where(F.col("score") >= ACCEPTED).drop("score")
