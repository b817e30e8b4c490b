"""Ranked search against exact scores of all texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, queries, best):
    own = {i: Counter(terms(text)) for i, (_, text) in enumerate(docs)}
    n = sum(map(bool, own.values()))
    total = sum(sum(x.values()) for x in own.values())
    df = Counter(t for x in own.values() for t in x)
    out = []
    for item, text in queries:
        scores = []
        for i, (key, _) in enumerate(docs):
            m = 50 + (50 * sum(own[i].values()) * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[i][t] // (1000 * own[i][t] + 20 * m))
                        for t in set(terms(text)) if own[i][t])
            if score > 0:
                scores.append((-score, key is not None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("best", "query_bytes", "width"), [(5, 4 << 20, 1024), (50, 300, 1024), (5, 4 << 20, 4)])
def test_the_best_texts_are_found(spark, monkeypatch, best, query_bytes, width):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    draw = np.random.default_rng(3)
    word = lambda: f"w{int(draw.zipf(1.3)) % 900}é"  # made-up words
    docs = [(i, " ".join(word() for _ in range(int(draw.integers(1, 60))))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(30)] + [(3000, None), (3001, ""), (3002, "-- \n"), (None, docs[7][1]), (8, docs[8][1])]
    docs.append((3003, " ".join(word() for _ in range(30_000))))
    queries = [(i, docs[i * 3][1].upper() + "; " + word()) for i in range(40)] + [(77, None), (78, "?"), (79, "unseen"), (1, docs[3][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(6)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    found = lexical_search.rank_texts(frame, "doc_id", "text", asked, "item_id", "text", best)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, queries, best)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    for left, right in ((docs.where("false"), items), (docs, items.where("false"))):
        assert lexical_search.rank_texts(left, "doc_id", "text", right, "item_id", "text").count() == 0
