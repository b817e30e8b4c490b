"""Diff semantics on small, hand-built snapshots, including awkward rows."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from snapdiff import SnapshotPair, diff
from snapdiff.functions.schema import SchemaMismatch

KV = "k int, v string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, data, schema=KV):
    return spark.createDataFrame(data, schema)


def test_each_kind_of_change(spark):
    # Made-up stock counts of a warehouse.
    schema = "shelf string, slot int, item string, pieces int"
    old = frame(spark, [("A", 1, "bolt", 40), ("A", 2, "nut", 12), ("A", 3, "washer", 7), ("B", 1, "rivet", 0), ("B", 2, None, None)], schema)
    new = frame(spark, [("B", 2, None, None), ("A", 3, "washer", 9), ("A", 1, "bolt", 40), ("C", 1, "nut", 12), ("B", 1, "screw", 0), ("C", 2, "pin", 3)], schema)
    out = diff(old, new, ["shelf", "slot"])
    assert out.columns == ["shelf", "slot", "item", "pieces", "cdc"]
    assert rows(out) == Counter([("A", 2, "nut", 12, "D"), ("A", 3, "washer", 9, "U"), ("B", 1, "screw", 0, "U"), ("C", 1, "nut", 12, "I"), ("C", 2, "pin", 3, "I")])


@pytest.mark.parametrize("kind, value, other", [
    ("map<string,bigint>", "map('a', 1L)", "map('a', 2L)"),
    ("array<int>", "array(1, 2)", "array(1)"),
    ("struct<x:int,y:array<string>>", "named_struct('x', 1, 'y', array('a'))", "named_struct('x', 1, 'y', array('b'))"),
])
def test_nested_columns_may_differ_in_what_can_be_null(spark, kind, value, other):
    """A literal's elements are never NULL by type, a declared column's may be."""
    old = spark.sql(f"SELECT 1 AS k, {value} AS v UNION ALL SELECT 2, {value}")
    new = spark.createDataFrame(spark.sql(f"SELECT 1 AS k, {value} AS v UNION ALL SELECT 2, {other}").collect(), f"k int, v {kind}")
    assert [(row.k, row.cdc) for row in diff(old, new, ["k"]).collect()] == [(2, "U")]
    assert [(row.k, row.cdc) for row in diff(new, old, ["k"]).collect()] == [(2, "U")]


@pytest.mark.parametrize(
    "old,new,expected",
    [
        ([(1, "a")], [(1, " a\t")], []),  # only outer white space differs
        ([(1, "a")], [(1, "a\r\n\x00")], []),  # control characters are stripped too
        ([(1, "a")], [(1, "a\xa0")], [(1, "a\xa0", "U")]),  # no-break space counts
        ([(1, "a")], [(1, " A ")], [(1, " A ", "U")]),  # case counts; value stays untrimmed
        ([(1, "a b")], [(1, "a  b")], [(1, "a  b", "U")]),  # inner spaces count
        ([(1, None)], [(1, None)], []),  # NULL equals NULL
        ([(1, "a")], [(1, None)], [(1, None, "U")]),  # set to NULL
        ([(1, None)], [(1, "")], [(1, "", "U")]),  # NULL differs from ''
        ([(None, "a")], [(None, "a")], [(None, "a", "D"), (None, "a", "I")]),  # NULL key never matches
        ([(1, "a"), (1, "b")], [(1, "a"), (1, "b")], [(1, "a", "U"), (1, "b", "U")]),  # m x n pairs
        ([], [(1, "a"), (1, "a")], [(1, "a", "I"), (1, "a", "I")]),  # repeated inserts survive
        ([(1, "a")], [(2, "a")], [(1, "a", "D"), (2, "a", "I")]),  # a key change is D plus I
        ([(1, "a")], [], [(1, "a", "D")]),  # empty new snapshot
        ([(1, "a")], [(1, "a")], []),  # no change
    ],
)
def test_edge_cases(spark, old, new, expected):
    assert rows(diff(frame(spark, old), frame(spark, new), ["k"])) == Counter(expected)


def test_exact_comparison_sees_white_space(spark):
    out = diff(frame(spark, [(1, "a")]), frame(spark, [(1, " a\t")]), ["k"], trim=False)
    assert rows(out) == Counter([(1, " a\t", "U")])


def test_padded_string_key_does_not_match(spark):
    schema = "k string, v string"
    out = diff(frame(spark, [("x", "a")], schema), frame(spark, [("x ", "a")], schema), ["k"])
    assert rows(out) == Counter([("x", "a", "D"), ("x ", "a", "I")])


def test_partly_null_composite_key(spark):
    schema = "a int, b int, v string"
    out = diff(frame(spark, [(1, None, "a")], schema), frame(spark, [(1, None, "a")], schema), ["a", "b"])
    assert rows(out) == Counter([(1, None, "a", "D"), (1, None, "a", "I")])


def test_signed_zero_is_equal(spark):
    schema = "k int, v double"
    assert rows(diff(frame(spark, [(1, 0.0)], schema), frame(spark, [(1, -0.0)], schema), ["k"])) == Counter()


def test_int_against_double_widens(spark):
    old = frame(spark, [(1, 1), (2, 2)], "k int, v int")
    new = frame(spark, [(1, 1.0), (2, 2.5)], "k int, v double")
    out = diff(old, new, ["k"])
    assert out.schema["v"].dataType == T.DoubleType()
    assert rows(out) == Counter([(2, 2.5, "U")])


def test_key_type_clash_names_the_key(spark):
    old = frame(spark, [(1, "a")], "k int, v string")
    new = frame(spark, [("A1", "a")], "k string, v string")
    with pytest.raises(SchemaMismatch, match="'k'"):
        diff(old, new, ["k"])


def test_integer_key_never_widens_to_floating_point(spark):
    old = frame(spark, [(1, "a")], "k bigint, v string")
    new = frame(spark, [(1.0, "a")], "k double, v string")
    with pytest.raises(SchemaMismatch, match="floating point"):
        diff(old, new, ["k"])


def test_columns_pair_by_name(spark):
    new = frame(spark, [("a", 1)], "v string, k int")
    assert rows(diff(frame(spark, [(1, "a")]), new, ["k"])) == Counter()


def test_extra_new_column_is_ignored(spark):
    new = frame(spark, [(1, "a", "x")], "k int, v string, extra string")
    assert rows(diff(frame(spark, [(1, "a")]), new, ["k"])) == Counter()


def test_missing_column_names_it(spark):
    with pytest.raises(SchemaMismatch, match="'v'"):
        diff(frame(spark, [(1, "a")]), frame(spark, [(1,)], "k int"), ["k"])


def test_existing_change_column_is_refused(spark):
    schema = "k int, cdc string"
    old, new = frame(spark, [(1, "a")], schema), frame(spark, [(1, "b")], schema)
    with pytest.raises(SchemaMismatch, match="cdc"):
        diff(old, new, ["k"])
    assert rows(diff(old, new, ["k"], op_col="op")) == Counter([(1, "b", "U")])


def test_awkward_column_names(spark):
    schema = "`my key` int, `a.b` string"
    out = diff(frame(spark, [(1, "a")], schema), frame(spark, [(1, "b")], schema), ["my key"])
    assert out.columns == ["my key", "a.b", "cdc"]
    assert rows(out) == Counter([(1, "b", "U")])


def test_unchanged_is_the_complement_of_updates(spark):
    old = frame(spark, [(1, "a"), (2, None), (3, "x")])
    new = frame(spark, [(1, "a "), (2, None), (3, "y")])
    pair = SnapshotPair(old, new, ["k"])
    assert rows(pair.unchanged()) == Counter([(1, "a "), (2, None)])
    assert rows(pair.updates()) == Counter([(3, "y", "U")])
    assert pair.matched_pairs().count() == 3


def test_key_only_table(spark):
    old, new = frame(spark, [(1,), (2,)], "k int"), frame(spark, [(2,), (3,)], "k int")
    assert rows(diff(old, new, ["k"])) == Counter([(1, "D"), (3, "I")])


def test_tracked_columns_limit_updates(spark):
    schema = "k int, a string, b string"
    old = frame(spark, [(1, "a", "b"), (2, "a", "b")], schema)
    new = frame(spark, [(1, "A", "b"), (2, "a", "B")], schema)
    assert rows(diff(old, new, ["k"], tracked=["b"])) == Counter([(2, "a", "B", "U")])


def test_changed_columns_and_counts(spark):
    schema = "k int, a string, b double"
    old = frame(spark, [(1, "a", 1.0), (2, "a", 1.0), (3, "a", 1.0)], schema)
    new = frame(spark, [(1, "A", 1.0), (2, "A", 2.0), (3, "a ", 1.0)], schema)
    pair = SnapshotPair(old, new, ["k"])
    assert rows(pair.changed_columns()) == Counter([(1, "a"), (2, "a,b")])
    assert rows(pair.column_change_counts()) == Counter([("a", 2), ("b", 1)])
    assert rows(pair.row_changed()) == Counter([(1, True), (2, True), (3, False)])


def test_maps_compare_by_content(spark):
    schema = "k int, m map<string,int>"
    old = frame(spark, [(1, {"a": 1, "b": 2}), (2, {"a": 1})], schema)
    new = frame(spark, [(1, {"b": 2, "a": 1}), (2, {"a": 2})], schema)
    out = diff(old, new, ["k"])
    assert [(r.k, r.cdc) for r in out.collect()] == [(2, "U")]
