"""Laws the diff obeys on generated snapshots with unique, non-NULL keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapdiff import diff
from snapdiff.operators.audit import apply_changelog

SCHEMA = "k int, s string, x double"

values = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", " a", "a\t", "b", "", "A"])),
    st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0])),
)
snapshots = st.dictionaries(st.integers(0, 30), values, max_size=12)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, snap):
    return spark.createDataFrame([(k, s, x) for k, (s, x) in snap.items()], SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(snapshots)
def test_a_snapshot_has_no_changes_against_itself(spark, a):
    assert diff(frame(spark, a), frame(spark, a), ["k"]).count() == 0


@SETTINGS
@given(snapshots, snapshots)
def test_swapping_sides_swaps_inserts_and_deletes(spark, a, b):
    forward = bag(diff(frame(spark, a), frame(spark, b), ["k"]).where("cdc != 'U'"))
    backward = bag(diff(frame(spark, b), frame(spark, a), ["k"]).where("cdc != 'U'"))
    flip = {"I": "D", "D": "I"}
    assert backward == Counter({(*r[:-1], flip[r[-1]]): n for r, n in forward.items()})


@SETTINGS
@given(snapshots, snapshots)
def test_change_types_partition_the_keys(spark, a, b):
    out = diff(frame(spark, a), frame(spark, b), ["k"]).collect()
    keys = [r.k for r in out]
    assert len(keys) == len(set(keys))
    assert {r.k for r in out if r.cdc == "I"} == set(b) - set(a)
    assert {r.k for r in out if r.cdc == "D"} == set(a) - set(b)
    assert {r.k for r in out if r.cdc == "U"} <= set(a) & set(b)


@SETTINGS
@given(snapshots, snapshots)
def test_applying_the_exact_changelog_rebuilds_the_new_snapshot(spark, a, b):
    old, new = frame(spark, a), frame(spark, b)
    changelog = diff(old, new, ["k"], trim=False)
    assert bag(apply_changelog(old, changelog, ["k"])) == bag(new)


@SETTINGS
@given(snapshots, snapshots)
def test_partitioning_and_column_order_do_not_matter(spark, a, b):
    old, new = frame(spark, a), frame(spark, b)
    expected = bag(diff(old, new, ["k"]))
    shuffled = new.select("x", "k", "s").repartition(3)
    assert bag(diff(old.repartition(2), shuffled, ["k"])) == expected


rows_with_repeats = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "a ", "b", None])),
    max_size=14,
)


@SETTINGS
@given(rows_with_repeats, rows_with_repeats)
def test_collapsing_copies_changes_no_row(spark, a, b):
    old = spark.createDataFrame(a, "k int, v string")
    new = spark.createDataFrame(b, "k int, v string")
    assert bag(diff(old, new, ["k"], collapse_copies=True)) == bag(diff(old, new, ["k"]))


def test_a_dataframe_diffed_with_itself(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, "x"), (2, "b")], "k int, v string")
    out = bag(diff(df, df, ["k"]))
    assert out == Counter([(None, "x", "D"), (None, "x", "I"), (2, None, "U"), (2, "b", "U")])
