"""Scoring texts with a backoff language model that grows with its corpus.

The model is a weighted automaton. Every word seen in training is a state. A
state has an arc for each word seen after it, and a failure arc to the root,
whose arcs are single words. Weights come from Dirichlet smoothing, so those of
one state sum to one:

    arc      p(w | v) = (c(v, w) + PRIOR * p(w)) / (c(v) + PRIOR)
    failure  PRIOR / (c(v) + PRIOR), then p(w) at the root
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.shared_counts import block_count, in_key_order, total_counts
from snapdiff.llm.staging import in_small_batches, row_hash, stored
from snapdiff.llm.words import mix, read_words
from snapdiff.sources.tables import read_table

#: How many observations the root's distribution is worth in every state.
PRIOR = 300.0
_START, _END, _PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F), np.uint64(0x2545F4914F6CDD1D)
_ODD, _EVEN = np.uint64(1), np.uint64((1 << 64) - 2)


def token_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The traversal of a block's texts: row, word key, arc key and state key of every token.

    Word keys are odd, all others even. The last array has each row's number of
    tokens, the text's end included.
    """
    rows, words, arcs, states, sizes = [], [], [], [], []
    for part in read_words(table["text"], lower=True):
        tokens = np.insert(part.hashes, part.bounds[1:], _END)
        firsts = part.bounds[:-1] + np.arange(len(part.bounds) - 1)
        before = np.concatenate([tokens[:1], tokens[:-1]])
        state = mix(before) | _ODD
        before[firsts], state[firsts] = _START, mix(np.array([_START])) & _EVEN
        sizes.append(part.counts + 1)
        rows.append(part.first + np.repeat(np.arange(len(firsts)), sizes[-1]))
        words.append(mix(tokens) | _ODD)
        arcs.append(mix(tokens + mix(before + _PAIR)) & _EVEN)
        states.append(state)
    return tuple(map(np.concatenate, (rows, words, arcs, states, sizes)))


def training_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a block and their counts in training rows."""
    rows, words, arcs, states, _ = token_keys(table)
    train = table["train"].to_numpy()[rows].astype(float)
    starts = np.r_[True, rows[1:] != rows[:-1]]
    keys, which = np.unique(np.concatenate([words, arcs, states[starts]]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([train, train, train[starts]]), len(keys)).astype(np.uint64)


def score_texts(rows: DataFrame, text: str, train: Column, prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of whole texts under a model learnt from the rows where ``train`` holds.

    Words are lower-cased (A-Z) runs without white space; the end of a text is
    a token too. Counts cover every training text and are exact. Returns the
    input's other columns, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score`` (the automaton). A null text is an empty one, which has its end
    only; repeated rows count each; a null ``train`` is false; without training
    rows both scores are uniform. Input columns with those names are replaced.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [name for name in rows.columns if name not in (*made, text)]
    parts = block_count(rows, text)
    blocks = in_small_batches(rows).select(
        F.pmod(row_hash(rows), F.lit(parts)).cast("int").alias("block"), F.coalesce(train, F.lit(False)).alias("train"),
        F.struct(*others).alias("kept"), F.col(text).cast("string").alias("text"))
    answers = stored(total_counts(blocks.select("block", "train", "text"), parts, training_counts), "ngram-counts")
    seen = answers.agg(F.sum("odd_keys"), F.sum("odd_total")).first()
    distinct, total = seen[0] or 0, seen[1] or 0

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        row, words, arcs, states, sizes = token_keys(table)
        starts = np.r_[True, row[1:] != row[:-1]]
        keys = np.unique(np.concatenate([words, arcs, states[starts]]))
        totals = in_key_order(counts).astype(float)
        word, arc, state = (totals[np.searchsorted(keys, x)] for x in (words, arcs, states))
        root = (word + 1.0) / (total + distinct + 1.0)
        along = (arc + prior * root) / (state + prior)
        per_row = lambda x: np.bincount(row, x, len(table))
        return pa.table({
            "kept": table["kept"], "n_tokens": sizes.astype(np.int64), "n_known": per_row(word > 0).astype(np.int64),
            "train_tokens": np.full(len(table), total, np.int64),
            "base_score": per_row(np.log10(root)), "score": per_row(np.log10(along))})

    scored = blocks.groupBy("block").cogroup(answers.select("block", "part", "totals").groupBy("block")).applyInArrow(
        score, f"kept {blocks.schema['kept'].dataType.simpleString()}, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")
    return scored.select("kept.*", *made)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model that a seventh of the documents is held out from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("held_out", held_out), "text", ~F.col("held_out"))
