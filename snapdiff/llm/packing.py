"""Packing token streams of several sources into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches, stored
from snapdiff.llm.tokens import VOCABULARY, tokenizer_dir, with_token_ids
from snapdiff.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Tokens that a source's queue sends at a time, unless it has fewer left.
SERVED_TOKENS = 256
#: Sequences that one task fills.
RANGE_SEQUENCES = 1024
BUCKETS = 256
#: Wanted shares of tokens; a source without one takes part in what is left.
TARGETS = {"src0": 0.1}
_PIECES = "sequence_id long, offset long, row long, start long, length long"


def queue_positions(rows: DataFrame) -> DataFrame:
    """Add ``at``: the tokens that stand before a row in its queue.

    Queues are shuffled by hash and summed in buckets, so that one queue with
    most of the rows is still spread over many tasks.
    """
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(BUCKETS)))
    sizes = dealt.groupBy("queue", "bucket").agg(F.sum("n_tokens").alias("size"))
    before = Window.partitionBy("queue").orderBy("bucket")
    firsts = sizes.select(F.col("queue").alias("q"), F.col("bucket").alias("b"),
                          (F.sum("size").over(before) - F.col("size")).alias("first"))
    inside = Window.partitionBy("queue", "bucket").orderBy("row")
    placed = dealt.withColumn("in_bucket", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
    return placed.join(firsts, F.col("queue").eqNullSafe(F.col("q")) & (F.col("bucket") == F.col("b"))).select(
        "queue", "row", "n_tokens", (F.col("first") + F.col("in_bucket")).alias("at"))


def proportional_phases(totals: dict, targets: dict, range_tokens: int) -> list[tuple]:
    """Stretches in which every queue named in ``targets`` supplies its share.

    A stretch ends when a queue runs out; the others then share its part. Rows:
    queue, first and last token of the queue, first range, number of ranges.
    """
    left = {queue: total for queue, total in totals.items() if total}
    used, first, out = dict.fromkeys(left, 0), 0, []
    while left:
        weights = {queue: max(targets.get(queue, 0.0), 0.0) for queue in left}
        if not any(weights.values()):
            weights = {queue: float(n) for queue, n in left.items()}
        scale = min(left[queue] / weight for queue, weight in weights.items() if weight)
        taken = {queue: left[queue] if weight and left[queue] / weight <= scale else min(left[queue], int(weight * scale))
                 for queue, weight in weights.items()}
        ranges = max(1, round(sum(taken.values()) / range_tokens))
        for queue, tokens in taken.items():
            if tokens:
                out.append((queue, used[queue], used[queue] + tokens, first, ranges))
            used[queue] += tokens
            left[queue] -= tokens
        left = {queue: tokens for queue, tokens in left.items() if tokens}
        first += ranges
    return out


def fill_sequences(rows: pd.DataFrame, number: int, length: int, served: int) -> list[tuple]:
    """Deficit round-robin over the queues of one range.

    ``rows``: queue, row, start, length in queue order. A round is worth one
    sequence: every queue earns its share of ``length`` tokens and sends as many
    times ``served`` tokens as it has earned. What it has earned and not sent is
    carried into the next rounds and sequences, so every stretch of sequences
    holds the wanted proportions. Returns sequence, offset, row, start and
    length of every piece.
    """
    parts = [list(zip(part["row"].tolist(), part["start"].tolist(), part["length"].tolist()))[::-1]
             for _, part in rows.groupby("queue", sort=True, dropna=False)]
    left = [sum(piece[2] for piece in part) for part in parts]
    share = [n * length / sum(left) for n in left]
    earned = [0.0] * len(parts)
    sequence, offset, out = number, 0, []
    while any(left):
        for q, part in enumerate(parts):
            earned[q] += share[q]
            while left[q] and earned[q] + 1e-6 >= (owed := min(served, left[q])):
                earned[q] -= owed
                left[q] -= owed
                while owed:
                    row, start, size = part.pop()
                    n = min(owed, size, length - offset)
                    out.append((sequence, offset, row, start, n))
                    owed, offset = owed - n, offset + n
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                    if n < size:
                        part.append((row, start + n, size - n))
    return out


def pack(rows: DataFrame, text: str, source: str, vocabulary_file: str, targets: dict[str, float] | None = None,
         length: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pack whole texts into sequences of ``length`` tokens that mix the sources.

    Every text becomes its token ids and an end id. Each source is a queue of
    tokens; ranges of about a thousand sequences take an equal part of every
    queue, and inside a range a deficit round-robin keeps each sequence near
    the wanted proportions. Ranges are cut at running totals, so a token that
    rounding keeps from one range goes to the next. Without ``targets`` those are the sources' own
    shares, so all queues end together. With ``targets`` (weight by source;
    sources it does not name form one queue of the remaining weight) a queue
    that runs out leaves its part to the others, and no token is left out.
    Only the last sequence of a range can be shorter than ``length``.

    Returns one row per piece: the input's other columns, ``sequence_id``,
    ``offset`` in it, ``start`` in the text's ids, ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit). A null text has the end id
    only; a null source is a source; repeated rows are packed each; an empty
    table gives no rows. Input columns with those names are replaced.
    """
    made = ("sequence_id", "offset", "start", "length", "doc_tokens", "ids")
    others = [name for name in rows.columns if name not in (*made, text)]
    plain = in_small_batches(rows).select(
        F.monotonically_increasing_id().alias("row"), F.col(source).cast("string").alias("queue"),
        F.struct(*others).alias("kept"), F.col(text).alias("text"))
    tokens = stored(with_token_ids(plain, "text", vocabulary_file, end_id), "tokens")
    sizes = tokens.select("row", "queue", "n_tokens")
    range_tokens = RANGE_SEQUENCES * length
    if targets is None:
        every = sizes.agg(F.sum("n_tokens")).first()[0] or 0
        ranges = max(1, round(every / range_tokens))
        spans = sizes.groupBy("queue").agg(F.sum("n_tokens").alias("last")).select(
            F.col("queue").alias("of"), F.lit(0).cast("long").alias("first"), "last",
            F.lit(0).cast("long").alias("first_range"), F.lit(ranges).cast("long").alias("ranges"))
    else:
        sizes = sizes.withColumn("queue", F.when(F.col("queue").isin(*targets), F.col("queue")))
        totals = {row["queue"]: row["n"] for row in sizes.groupBy("queue").agg(F.sum("n_tokens").alias("n")).collect()}
        weights = dict(targets) | {None: max(0.0, 1.0 - sum(targets.values()))}
        spans = F.broadcast(rows.sparkSession.createDataFrame(
            proportional_phases(totals, weights, range_tokens),
            "of string, first long, last long, first_range long, ranges long"))

    wide = (F.col("last") - F.col("first")) / F.col("ranges")
    edge = lambda k: F.when(k >= F.col("ranges"), F.col("last")).otherwise(F.col("first") + F.floor(k * wide))
    near = lambda at: F.floor((at - F.col("first")) / wide)
    k = F.col("k")
    cut = (
        queue_positions(sizes)
        .join(spans, F.col("queue").eqNullSafe(F.col("of")) & (F.col("at") < F.col("last"))
              & (F.col("at") + F.col("n_tokens") > F.col("first")))
        .withColumn("k", F.explode(F.sequence(
            F.greatest(F.lit(0).cast("long"), near(F.col("at")) - 1),
            F.least(F.col("ranges") - 1, near(F.col("at") + F.col("n_tokens")) + 1))))
        .withColumn("from", F.greatest(F.col("at"), edge(k)))
        .withColumn("to", F.least(F.col("at") + F.col("n_tokens"), edge(k + 1)))
        .where(F.col("to") > F.col("from"))
        .select((F.col("first_range") + k).alias("range"), "queue", "row", "from",
                (F.col("from") - F.col("at")).alias("start"), (F.col("to") - F.col("from")).alias("length"))
    )

    def fill(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        pieces = fill_sequences(part.sort_values("from"), int(key[0]) * 4 * RANGE_SEQUENCES, length, SERVED_TOKENS)
        return pd.DataFrame(np.array(pieces, np.int64).reshape(-1, 5), columns=[x.split()[0] for x in _PIECES.split(", ")])

    pieces = cut.groupBy("range").applyInPandas(fill, _PIECES)
    per_row = pieces.groupBy("row").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces"))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                lists = part.column("pieces")
                flat = lists.flatten()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
                start, size = flat.field("start").to_numpy(), flat.field("length").to_numpy()
                whole = [np.frombuffer(value.as_py(), "<u2").astype("<u4") for value in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("kept").take(pa.array(row)), *(flat.field(name) for name in ("sequence_id", "offset", "start", "length")),
                     part.column("n_tokens").take(pa.array(row)),
                     pa.array([whole[r][s : s + n].tobytes() for r, s, n in zip(row, start, size)], pa.binary())],
                    names=["kept", "sequence_id", "offset", "start", "length", "doc_tokens", "ids"])

    joined = tokens.join(per_row, "row").select("kept", "n_tokens", "ids", "pieces")
    kept = plain.schema["kept"].dataType.simpleString()
    cut_ids = joined.mapInArrow(
        ids, f"kept {kept}, sequence_id long, offset long, start long, length long, doc_tokens long, ids binary")
    return cut_ids.select("kept.*", *made)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    packed = pack(docs, "text", "source", os.path.join(tokenizer_dir(), VOCABULARY), TARGETS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
