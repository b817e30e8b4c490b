"""Collapsing exact copies before the joins gives the same rows as comparing them pairwise."""

from collections import Counter

import pytest

from snapdiff import SnapshotPair
from snapdiff.operators.diff import EXPAND_CHUNK
from snapdiff.plans import customers, order_lines

OUTPUTS = ["changelog", "deletes", "inserts", "updates", "unchanged", "matched_pairs",
           "row_changed", "changed_columns", "column_change_counts"]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("output", OUTPUTS)
def test_same_rows_on_odd_tables(spark, odd_dir, output):
    for snapshots, key in ((customers.snapshots, customers.KEY), (order_lines.snapshots, order_lines.KEY)):
        old, new = snapshots(spark, odd_dir)
        plain = getattr(SnapshotPair(old, new, key, collapse_copies=False), output)()
        collapsed = getattr(SnapshotPair(old, new, key, collapse_copies=True), output)()
        assert collapsed.columns == plain.columns
        assert bag(collapsed) == bag(plain)


def test_large_copy_groups_expand_exactly(spark):
    copies = EXPAND_CHUNK * 2 + 7
    old = spark.range(copies).selectExpr("1 AS k", "'a' AS v").union(spark.createDataFrame([(2, "x")], "k int, v string"))
    new = spark.range(3).selectExpr("1 AS k", "'b' AS v").union(spark.createDataFrame([(3, "y")], "k int, v string"))
    pair = SnapshotPair(old, new, ["k"], collapse_copies=True)
    counts = Counter(r.cdc for r in pair.changelog().collect())
    assert counts == Counter({"U": copies * 3, "D": 1, "I": 1})
    assert bag(pair.column_change_counts()) == Counter([("v", copies * 3)])


def test_every_pair_of_a_hot_key_is_a_row(spark):
    old = spark.range(1500).selectExpr("1 AS k", "'a' AS v", "map('x', id) AS m")
    new = spark.createDataFrame([(1, "b", {"x": 1})], "k int, v string, m map<string,bigint>")
    pair = SnapshotPair(old, new, ["k"])
    assert pair.pairs().count() == 1500
    assert Counter(r.cdc for r in pair.changelog().collect()) == Counter({"U": 1500})
    with pytest.raises(ValueError, match="one row per pair"):
        SnapshotPair(old.drop("m"), new.drop("m"), ["k"], collapse_copies=True).pairs()
