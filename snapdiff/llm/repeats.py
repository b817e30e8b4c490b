"""Removing long word sequences that a corpus holds more than once.

Comparing every window of a corpus would multiply it. So each text is cut into
stretches: neighbouring windows whose smallest hash of a few words is the same
one. Copies of a window pick the same place, so they lie in stretches that share
that hash.

Where all stretches with one hash are equal, their windows are all repeated, or
all unique, and one hash for each stretch settles them. Only where stretches
differ are the windows themselves compared, at their places in the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches, row_hash, stored
from snapdiff.llm.words import _CHECK_BASE, Words, mix, range_hashes, read_words
from snapdiff.sources.tables import read_table

WINDOW = 35
EDGE = 8
_PLACE_BITS = 28


def stretches(words: Words, window: int, edge: int) -> tuple[np.ndarray, ...]:
    """First word, number of windows, edge hash and text hash of every stretch.

    The text hash covers all words of the stretch's windows and the place of
    the edge in them.
    """
    n = len(words.hashes)
    starts, _ = words.windows(window)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n - edge + 1)
    edges = range_hashes(words.hashes, at, at + edge)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = (edges & ~place) | at.astype(np.uint64)  # the leftmost of equal edges
    width, need = 1, window - edge + 1
    while width * 2 <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if need > width:
        least = np.minimum(least[: len(least) - (need - width)], least[need - width :])
    kept = (least[starts] & place).astype(np.int64)
    owner = words.owner[starts]
    new = np.flatnonzero(np.r_[True, (kept[1:] != kept[:-1]) | (owner[1:] != owner[:-1])])
    first, windows = starts[new], np.diff(np.r_[new, len(starts)])
    kept = kept[new]
    text = range_hashes(words.hashes, first, first + windows - 1 + window, _CHECK_BASE)
    return first, windows, edges[kept], mix(text + (kept - first).astype(np.uint64))


def repeated_spans(texts: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """Word ranges of windows that also start elsewhere, for columns ``row`` and ``text``.

    Other columns pass by unused, so that a caller who joins the same table by
    ``row`` again lets Spark reuse its shuffle. Returns ``row``, ``first`` and ``last`` (exclusive), in words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text")):
                first, windows, edges, text = stretches(words, window, edge)
                owner = words.owner[first] if len(first) else first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(owner + words.first)), pa.array((first - words.bounds[owner]).astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(edges.view(np.int64)), pa.array(text.view(np.int64))],
                    names=["row", "first", "windows", "edge", "path"])

    found = texts.select("row", "text").mapInArrow(find, "row long, first int, windows int, edge long, path long")
    paths = found.groupBy("edge", "path").agg(F.count("*").alias("copies"), F.min("row").alias("sample"))
    edges = paths.groupBy("edge").agg(F.sum("copies").alias("all"), F.count("*").alias("paths")).where("all > 1")
    seen = stored(
        found.join(paths.join(edges, "edge"), ["edge", "path"])
        .select("row", "first", "windows", (F.col("copies") > 1).alias("repeated"),
                # one copy of a repeated stretch is enough for others to be compared with
                ((F.col("paths") > 1) & ((F.col("copies") == 1) | (F.col("row") == F.col("sample")))).alias("branches")),
        "repeated-edges")
    whole = seen.where("repeated").select("row", "first", (F.col("first") + F.col("windows") - 1 + window).alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts)
            flat = lists.flatten()
            firsts, windows = flat.field("first").to_numpy(), flat.field("windows").to_numpy()
            for words in read_words(batch.column("text")):
                texts_ = np.arange(words.first, words.first + len(words.bounds) - 1)
                take = np.arange(ends[texts_[0]] - counts[texts_[0]], ends[texts_[-1]])
                owner = np.repeat(np.arange(len(texts_)), counts[texts_])
                base = np.repeat(words.bounds[owner] + firsts[take], windows[take])
                run = np.arange(len(base)) - np.repeat(np.cumsum(windows[take]) - windows[take], windows[take])
                start, of = base + run, np.repeat(owner, windows[take])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(of + words.first)), pa.array((start - words.bounds[of]).astype(np.int32)),
                     pa.array(range_hashes(words.hashes, start, start + window).view(np.int64)),
                     pa.array(range_hashes(words.hashes, start, start + window, _CHECK_BASE).view(np.int64))],
                    names=["row", "first", "words", "check"])

    branching = seen.where("branches").groupBy("row").agg(F.collect_set(F.struct("first", "windows")).alias("places"))
    windows = texts.join(branching, "row").mapInArrow(compare, "row long, first int, words long, check long")
    twice = windows.groupBy("words", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    single = windows.join(twice, ["words", "check"]).select("row", "first", (F.col("first") + window).alias("last"))
    return whole.unionAll(single)


def without_repeats(rows: DataFrame, text: str, window: int = WINDOW) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window counts as repeated if its words also start anywhere else, in the
    same text or another; all copies go. Texts are judged as they came in, not
    on what is left. Words stand between white space and are compared as they
    are.

    Returns the input's columns, ``n_words`` and ``n_removed``. ``text`` is
    unchanged but for the removed runs of words; the white space before and
    after a run stays, so line and paragraph breaks do too. An empty or short
    text comes back as it is, a null one as an empty text; repeated rows are
    copies of each other; an empty table stays empty; input columns
    named ``n_words`` or ``n_removed`` are replaced.
    """
    others = [name for name in rows.columns if name not in (text, "n_words", "n_removed")]
    keyed = in_small_batches(rows).select(F.struct(*others).alias("kept"), F.col(text).cast("string").alias("text"),
                        row_hash(rows).alias("row"))
    spans = repeated_spans(keyed, window).groupBy("row").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    kept_type = keyed.schema["kept"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
            flat, ends = lists.flatten(), np.cumsum(counts)
            firsts, lasts = flat.field("first").to_numpy(), flat.field("last").to_numpy()
            out, total, gone = [], [], []
            for words in read_words(batch.column("text")):
                raw = words.data.tobytes()
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    k = words.first + i
                    s = slice(ends[k] - counts[k], ends[k])
                    cover = np.zeros(b - a + 1, np.int64)
                    np.add.at(cover, firsts[s], 1)
                    np.add.at(cover, lasts[s], -1)
                    covered = np.cumsum(cover[:-1]) > 0
                    edges = a + np.flatnonzero(np.diff(np.r_[False, covered, False]))  # where runs begin and end, in turn
                    begins = [words.offsets[i], *words.ends[edges[1::2] - 1]]
                    out.append(b"".join([raw[x:y] for x, y in zip(begins, [*words.starts[edges[::2]], words.offsets[i + 1]])]))
                    total.append(int(b - a))
                    gone.append(int(covered.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=["kept", "text", "n_words", "n_removed"])

    cleaned = keyed.join(spans, "row", "left").select("kept", "text", "spans").mapInArrow(
        cut, f"kept {kept_type}, text string, n_words long, n_removed long")
    place = {name: F.col(f"kept.`{name}`").alias(name) for name in others} | {text: F.col("text").alias(text)}
    return cleaned.select(*(place[name] for name in rows.columns if name in place), "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages, as word counts and a digest of the words left, joined by single spaces."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    joined = F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "))
    return without_repeats(docs, "text").select(
        "doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
