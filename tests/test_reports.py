"""Reports without an exact SQL statement: estimates, schema drift, SQL views."""

from pyspark.sql import functions as F

from snapdiff.operators.audit import key_audit
from snapdiff.plans import customers, order_lines


def test_approx_changed_keys_within_five_percent(spark, sf001):
    approx = {r.store_id: r.approx_changed_keys for r in order_lines.changed_keys_approx(spark, sf001).collect()}
    changelog = order_lines.order_line_changelog(spark, sf001)
    exact = {
        r.store_id: r.n
        for r in changelog.select("store_id", "order_no", "line_no").distinct()
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for store, n in exact.items():
        assert abs(approx[store] - n) <= 0.05 * n, (store, approx[store], n)


def test_approx_counts_null_as_a_value(spark):
    from snapdiff.operators.audit import approx_distinct_by

    rows = spark.createDataFrame(
        [(1, 1, None), (1, None, 1), (1, None, None), (1, None, None), (2, 5, 5)], "s int, a int, b int"
    )
    got = {r.s: r.approx_distinct for r in approx_distinct_by(rows, "s", ["a", "b"]).collect()}
    assert got == {1: 3.0, 2: 1.0}


def test_schema_compare_reports_drift(spark, sf0001):
    rows = {r.column_name: r for r in customers.customer_schema_compare(spark, sf0001).collect()}
    assert rows["loyalty_tier"].status == "added" and rows["loyalty_tier"].old_type is None
    assert rows["credit_limit"].status == "retyped"
    assert (rows["credit_limit"].old_type, rows["credit_limit"].new_type) == ("bigint", "double")
    assert rows["email"].status == "moved" and rows["email"].new_position == 3
    assert rows["customer_id"].status == "same"
    assert rows["balance"].old_type == "decimal(18,2)"


def test_sql_views_are_registered_under_chosen_names(spark, sf0001):
    summary = customers.customer_sql_views(spark, sf0001, "before_snapshot", "after_snapshot")
    sides = {r.side: r for r in summary.collect()}
    assert sides["old"].rows == spark.table("before_snapshot").count()
    assert sides["new"].rows == spark.table("after_snapshot").count()
    assert sides["old"].shared_keys == sides["new"].shared_keys


def test_changelog_sink_writes_one_part_file_and_refuses_to_overwrite(spark, sf0001, scratch):
    import glob
    import os

    import pytest

    path = os.path.join(scratch, "changelog")
    back = customers.customer_changelog_csv(spark, sf0001, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == ",".join(back.columns)
    assert back.count() == customers.customer_changelog(spark, sf0001).count()
    with pytest.raises(Exception):
        customers.customer_changelog_csv(spark, sf0001, path)
    assert glob.glob(os.path.join(path, "part-*")) == parts


def test_key_audit_tells_rows_apart_by_where_their_nulls_are(spark):
    rows = spark.createDataFrame(
        [(1, "x", None, [None, 1]), (1, None, "x", [None, 1]), (1, "x", None, [1, None]), (1, "x", None, [None, 1]),
         (2, "y", "y", None), (None, "z", None, []), (None, "z", None, None)],
        "id int, a string, b string, `c.d` array<int>",
    )
    found = {r.id: (r["rows"], r.distinct_rows) for r in key_audit(rows, ["id"]).collect()}
    assert found == {1: (4, 3), None: (2, 2)}
