"""Physical plan shape: shuffles, reuse, pushdown and the absence of Python."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import customers, order_lines
from snapdiff.sources.bucketed import save_bucketed


@pytest.fixture
def static_plans(spark):
    """Plan without broadcasts or runtime re-planning, as for inputs too big to broadcast."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines()
        if re.search(r"\bExchange hashpartitioning", line) and "ReusedExchange" not in line
    ]


def test_changelog_shuffles_each_snapshot_once(spark, sf0001, static_plans):
    for df in (customers.customer_changelog(spark, sf0001), order_lines.order_line_changelog(spark, sf0001)):
        plan = physical(df)
        full_rows = [e for e in exchanges(plan) if "_k0" not in e]
        key_only = [e for e in exchanges(plan) if "_k0" in e]
        assert len(full_rows) == 2, plan
        assert len(key_only) == 2, plan
        assert plan.count("ReusedExchange") == 2, plan
        assert plan.count("SortMergeJoin") == 1, plan
        assert plan.count("ShuffledHashJoin") == 2, plan


def test_no_python_or_rdd_in_the_diff(spark, sf0001):
    plan = physical(customers.customer_changelog(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "ExistingRDD", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_null_keys_are_read_by_pushed_filters(spark, sf0001):
    plan = physical(customers.customer_deletes(spark, sf0001))
    assert "PushedFilters: [IsNull(customer_id)]" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_key_only_scans_prune_columns(spark, sf0001, static_plans):
    plan = physical(customers.customer_deletes(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_bucketed_snapshots_diff_without_exchange(spark, sf0001, static_plans, tmp_path):
    old, new = order_lines.snapshots(spark, sf0001)
    run = uuid.uuid4().hex[:8]
    old_t = save_bucketed(old, f"t_old_{run}", order_lines.KEY, 4, str(tmp_path / "old"))
    new_t = save_bucketed(new, f"t_new_{run}", order_lines.KEY, 4, str(tmp_path / "new"))
    from snapdiff import diff

    plan = physical(diff(old_t, new_t, list(order_lines.KEY)))
    assert "Exchange" not in plan, plan
    assert "SortMergeJoin" in plan


def test_hot_store_counts_combine_before_the_shuffle(spark, sf0001, static_plans):
    plan = physical(order_lines.store_change_counts(spark, sf0001))
    assert "partial_count" in plan


def test_key_audit_shuffles_keys_and_digests_only(spark, sf0001, static_plans):
    plan = physical(order_lines.order_line_key_audit(spark, sf0001))
    grouped = [line for line in plan.splitlines() if "Aggregate(" in line or "Exchange hashpartitioning" in line]
    assert grouped and not any("line_note" in line for line in grouped), plan
    assert "Join" not in plan and "partial_count" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture
def skew_settings(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_hot_key_only_in_the_old_snapshot_is_split_too(spark, skew_settings):
    from snapdiff import SnapshotPair

    old = spark.range(0, 8000, 1, 4).selectExpr("IF(id < 3000, 0, id) AS k", "CAST(id AS STRING) AS v")
    new = spark.range(3000, 8000, 1, 4).selectExpr("id AS k", "CAST(id AS STRING) AS v")
    deletes = SnapshotPair(old, new, ["k"], collapse_copies=False).deletes()
    total = deletes.agg(F.count(F.lit(1)), F.max(F.length("v")))
    assert total.collect()[0][0] == 3000
    plan = total._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan, plan


def test_a_hot_key_is_split_across_tasks(spark, skew_settings):
    from snapdiff import SnapshotPair

    # One key holds most rows, all distinct, on both sides.
    old = spark.range(0, 8000, 1, 4).selectExpr("IF(id < 3000, 0, id) AS k", "CAST(id AS STRING) AS v")
    new = spark.range(0, 8000, 1, 4).selectExpr("IF(id < 3000, 0, id) AS k", "CAST(id % 7 AS STRING) AS v")
    pair = SnapshotPair(old, new, ["k"], collapse_copies=False)
    total = pair.updates().groupBy().count()
    same = sum(1 for o in range(7) for n in range(o, 3000, 7))
    assert total.collect()[0][0] == 3000 * 3000 - same + 5000
    plan = total._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan, plan
