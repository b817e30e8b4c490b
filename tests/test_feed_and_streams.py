"""Changelog feeds, the versioned table, and both streaming jobs, on built rows."""

import datetime as dt
import os
from collections import Counter

import pytest

from snapdiff.operators.feed import (
    FeedLayout,
    invalid_rows,
    latest_change_summary,
    replay_live_counts,
)
from snapdiff.plans.feed_jobs import run_merge_job
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.feed_upsert import QUARANTINE, quarantined_changes, read_feed_stream, start_feed_upsert, upsert_until_caught_up, watch_bursts
from snapdiff.streaming.keyed_store import KeyedStore
from snapdiff.streaming.snapshot_stream import diff_until_caught_up, read_snapshot_stream

LAYOUT = FeedLayout(key="id", code="cdc", batch="batch_id", extracted_at="extracted_at")
FEED = "id bigint, v string, cdc string, batch_id bigint, extracted_at timestamp"
TABLE = "id bigint, v string"


def t(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


def feed_rows():
    # Made-up deliveries covering every way a feed row can be unusable.
    return [
        (1, "a1", "I", 1, t(1)),
        (1, "a2", " u", 2, t(2)),        # lower case with a leading space: still valid
        (2, "b0", "D", 2, t(2)),
        (2, "b-late", "U", 3, t(1, 5)),  # late: extracted before the delete, must not override it
        (3, "c1", "X", 1, t(1)),          # unknown code
        (3, "c2", None, 1, t(1, 1)),      # missing code
        (None, "n", "I", 1, t(1)),        # missing key
        (4, "d1", "U", 2, t(2)),
        (4, "d1-other", "U", 2, t(2)),    # conflicts with the row above
        (5, "e1", "U", 3, t(3)),
        (5, "e1", "U", 3, t(3)),          # exact repeat (a batch delivered twice)
    ]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_invalid_rows_give_the_first_reason(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    reasons = Counter((r.id, r.cdc, r.reason) for r in invalid_rows(feed, LAYOUT).collect())
    assert reasons == Counter({
        (3, "X", "bad_code"): 1, (3, None, "bad_code"): 1, (None, "I", "null_key"): 1,
        (4, "U", "conflict"): 2,
    })


def test_latest_change_orders_by_extraction_then_batch(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    latest = {r.id: (r.cdc, r.batch_id, r.changes) for r in latest_change_summary(feed, LAYOUT).collect()}
    assert latest == {1: ("U", 2, 2), 2: ("D", 2, 2), 5: ("U", 3, 1)}


def initial(spark):
    return spark.createDataFrame([(1, "a0"), (2, "b"), (2, "b"), (6, "f"), (None, "null-key row")], TABLE)


EXPECTED = Counter([(1, "a2"), (5, "e1"), (6, "f"), (None, "null-key row")])


def test_merge_job_applies_each_batch_once(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    root = os.path.join(scratch, "table")
    first = run_merge_job(spark, root, initial(spark), feed.where("batch_id <= 2"), LAYOUT)
    assert bag(first) == Counter([(1, "a2"), (6, "f"), (None, "null-key row")])
    assert bag(run_merge_job(spark, root, initial(spark), feed, LAYOUT)) == EXPECTED
    # A rerun over the same feed finds every batch applied and changes nothing.
    assert bag(run_merge_job(spark, root, initial(spark), feed, LAYOUT)) == EXPECTED
    table = VersionedTable(spark, root)
    assert sorted(r.version for r in table.log().collect()) == [0, 1, 2]
    assert sorted(r.applied_batch for r in table.applied_batches().collect()) == ["1", "2", "3"]


def test_merge_in_one_run_equals_batch_by_batch(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    once = run_merge_job(spark, os.path.join(scratch, "once"), initial(spark), feed, LAYOUT)
    assert bag(once) == EXPECTED


def test_replay_counts_follow_the_batches(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    counts = {r.batch_id: (r.live_keys, r.changed_keys) for r in replay_live_counts(initial(spark), feed, LAYOUT).collect()}
    # start: 1, 2, 6 live. b1: 1 inserted (already live). b2: 2 deleted, 4 conflicting only.
    # b3: the late update of 2 is valid but loses to its delete; 5 becomes live.
    assert counts == {1: (3, 1), 2: (2, 2), 3: (3, 2)}


def test_stream_upsert_matches_the_batch_merge_and_resumes(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    source = os.path.join(scratch, "deliveries")
    os.makedirs(source)
    root, checkpoint = os.path.join(scratch, "current"), os.path.join(scratch, "checkpoint")
    # First run sees the first two deliveries only.
    early = feed.where("batch_id <= 2")
    for b in (1, 2):
        early.where(f"batch_id = {b}").coalesce(1).write.parquet(os.path.join(source, f"d{b}"))
    stream = read_feed_stream(spark, source + "/*", feed.schema)
    assert bag(upsert_until_caught_up(stream, root, checkpoint, initial(spark), LAYOUT)) == Counter(
        [(1, "a2"), (6, "f"), (None, "null-key row")]
    )
    # A restart on the same checkpoint picks up only the new delivery.
    feed.where("batch_id = 3").coalesce(1).write.parquet(os.path.join(source, "d3"))
    stream = read_feed_stream(spark, source + "/*", feed.schema)
    assert bag(upsert_until_caught_up(stream, root, checkpoint, None, LAYOUT)) == EXPECTED
    # A new checkpoint on the same table numbers its epochs from 0 again and loses nothing.
    late = spark.createDataFrame([(8, "h", "I", 4, t(9))], FEED)
    late.coalesce(1).write.parquet(os.path.join(scratch, "more", "d4"))
    more = read_feed_stream(spark, os.path.join(scratch, "more") + "/*", feed.schema)
    assert bag(upsert_until_caught_up(more, root, checkpoint + "-new", None, LAYOUT)) == EXPECTED + Counter([(8, "h")])


def test_stream_judges_a_delivery_as_a_whole_however_it_is_split(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    source, root = os.path.join(scratch, "rows"), os.path.join(scratch, "split")
    for row in feed_rows():  # every row in a file and a micro-batch of its own
        spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(source)
    stream = read_feed_stream(spark, source, feed.schema, files_per_trigger=1)
    assert bag(upsert_until_caught_up(stream, root, root + "-checkpoint", initial(spark), LAYOUT)) == EXPECTED
    assert bag(quarantined_changes(spark, root, LAYOUT)) == bag(invalid_rows(feed, LAYOUT))


def test_every_delivery_leaves_a_current_table(spark, scratch):
    store = KeyedStore(spark, os.path.join(scratch, "store"), "id")
    source, seen = os.path.join(scratch, "rows"), []
    for batch in (1, 2, 3, 2):  # the second one is delivered twice
        seen += [row for row in feed_rows() if row[3] == batch]
        spark.createDataFrame([row for row in feed_rows() if row[3] == batch], FEED).coalesce(1).write.mode("append").parquet(source)
        stream = read_feed_stream(spark, source, spark.createDataFrame([], FEED).schema)
        start_feed_upsert(stream, store.root, store.root + "-checkpoint", initial(spark), LAYOUT, True, parts=3).awaitTermination()
        merged = run_merge_job(spark, os.path.join(scratch, f"merged-{len(seen)}"), initial(spark), spark.createDataFrame(seen, FEED), LAYOUT)
        current = KeyedStore(spark, store.root, "id")
        # read from the stored files alone
        live = {(version, part) for part, version in current._live().items()}
        files = spark.read.parquet(store.root + "/rows")
        stored = [(row.id, row.v) for row in files.collect() if (row._version, row._part) in live]
        assert Counter(stored) == bag(merged)
    assert {row.reason for row in current.read(QUARANTINE).collect()} == {"bad_code", "null_key", "conflict"}


def test_a_delivery_is_not_matched_with_the_rows_of_the_last_version(spark, scratch, monkeypatch):
    read, seen = KeyedStore._read, []
    monkeypatch.setattr(KeyedStore, "_read", lambda store, table, live: seen.append((table, set(live.values()))) or read(store, table, live))
    source, root = os.path.join(scratch, "rows"), os.path.join(scratch, "store")
    for batch in (1, 2, 3):
        spark.createDataFrame([row for row in feed_rows() if row[3] == batch], FEED).coalesce(1).write.mode("append").parquet(source)
        stream = read_feed_stream(spark, source, spark.createDataFrame([], FEED).schema)
        start_feed_upsert(stream, root, root + "-checkpoint", initial(spark), LAYOUT, True, parts=2).awaitTermination()
    store = KeyedStore(spark, root, "id")
    # each table is read once for a delivery, as it was first
    assert Counter(table for table, _ in seen) == dict.fromkeys(store._schemas(), 3)
    assert all(versions == {store.log[0]["version"]} for _, versions in seen)
    assert bag(store.read("rows")) == EXPECTED


def test_bursts_do_not_depend_on_deliveries(spark, scratch):
    # Made-up changes: exactly a day apart, just under it, repeated, and one that later joins two bursts.
    rows = [(1, "", "U", 1, t(1)), (1, "", "U", 1, t(2)), (2, "", "U", 1, t(1, 1)), (2, "", "D", 2, t(2)), (2, "", "D", 2, t(2)),
            (3, "", "U", 1, t(1)), (3, "", "?", 1, t(1, 9)), (3, "", "U", 2, t(3)), (3, "", "U", 2, t(3, 5)), (3, "", "U", 3, t(2, 5)), (None, "", "U", 1, t(1))]
    expected = Counter([(2, t(1, 1), t(2), 2), (3, t(1), t(3, 5), 5)])
    for name, order in (("forth", rows), ("back", rows[::-1])):
        for row in order:
            spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(os.path.join(scratch, name))
        stream = read_feed_stream(spark, os.path.join(scratch, name), spark.createDataFrame([], FEED).schema, files_per_trigger=4)
        for _ in range(2):  # a restart finds nothing new
            assert bag(watch_bursts(stream, os.path.join(scratch, name + "-bursts"), os.path.join(scratch, name + "-checkpoint"), LAYOUT, parts=2)) == expected


def test_merge_takes_any_batch_column(spark, scratch):
    layout = FeedLayout(key="id", batch="delivery")
    feed = spark.createDataFrame(feed_rows(), FEED).selectExpr(
        "id", "v", "cdc", "concat('day-', batch_id) AS delivery", "extracted_at")
    for _ in range(2):
        assert bag(run_merge_job(spark, os.path.join(scratch, "named"), initial(spark), feed, layout)) == EXPECTED


def test_snapshot_stream_emits_inserts_and_updates_once(spark, scratch):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "x")], TABLE)
    new_rows = [(1, "a "), (2, "z"), (4, "new"), (None, "null")]
    source = os.path.join(scratch, "new")
    spark.createDataFrame(new_rows, TABLE).repartition(2).write.parquet(source)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], TABLE).schema
    first = diff_until_caught_up(old, read_snapshot_stream(spark, source, schema), ["id"], out, checkpoint)
    expected = Counter([(2, "z", "U"), (2, "z", "U"), (4, "new", "I"), (None, "null", "I")])
    assert bag(first) == expected
    again = diff_until_caught_up(old, read_snapshot_stream(spark, source, schema), ["id"], out, checkpoint)
    assert bag(again) == expected


@pytest.mark.parametrize("fold", [True, False])
def test_merge_with_and_without_folding_into_a_new_base(spark, scratch, fold):
    feed = spark.createDataFrame(feed_rows(), FEED)
    root = os.path.join(scratch, f"table-{fold}")
    for b in (1, 2, 3):
        out = run_merge_job(spark, root, initial(spark), feed.where(f"batch_id <= {b}"), LAYOUT, fold)
    assert bag(out) == EXPECTED
    table = VersionedTable(spark, root)
    bases = {r.data_path for r in table.log().collect()}
    assert len(bases) == (4 if fold else 1)


def test_late_row_after_folding_does_not_revive_a_delete(spark, scratch):
    root = os.path.join(scratch, "late")
    deleted = spark.createDataFrame([(2, "b0", "D", 2, t(2))], FEED)
    run_merge_job(spark, root, initial(spark), deleted, LAYOUT, fold=True)
    late = spark.createDataFrame([(2, "b-late", "U", 3, t(1, 5))], FEED)
    out = run_merge_job(spark, root, initial(spark), late, LAYOUT, fold=True)
    assert 2 not in {r.id for r in out.collect()}


def test_stream_diff_gives_every_pair_of_a_hot_old_key(spark, scratch):
    old = spark.range(1500).selectExpr("CAST(1 AS BIGINT) AS id", "'a' AS v")
    source = os.path.join(scratch, "new")
    spark.createDataFrame([(1, "b"), (2, "c")], TABLE).write.parquet(source)
    schema = spark.createDataFrame([], TABLE).schema
    out = diff_until_caught_up(old, read_snapshot_stream(spark, source, schema), ["id"],
                               os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert bag(out) == Counter({(1, "b", "U"): 1500, (2, "c", "I"): 1})


def test_conflict_scope_can_exclude_rows_with_bad_codes(spark):
    from dataclasses import replace

    # Made-up rows: a valid change and an unknown-code row sharing key, time and batch.
    feed = spark.createDataFrame([(7, "v", "U", 1, t(1)), (7, "w", "?", 1, t(1))], FEED)
    assert sorted(r.reason for r in invalid_rows(feed, LAYOUT).collect()) == ["bad_code", "conflict"]
    narrow = replace(LAYOUT, conflicts_among="valid_codes")
    assert [r.reason for r in invalid_rows(feed, narrow).collect()] == ["bad_code"]
