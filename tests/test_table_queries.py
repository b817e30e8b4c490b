"""Order-line, catalog and feed queries against plain-SQL statements of their results."""

import pytest

from snapdiff.plans import catalog_reports as cr
from snapdiff.plans import feed_history as fh
from snapdiff.plans import feed_jobs as fj
from snapdiff.plans import order_lines as ol
from snapdiff.plans import store_totals as st
from snapdiff.sources.versioned import VersionedTable
from tests.bags import assert_same_bag, duckdb_rows, spark_rows

ORDER_TABLES = ("order_line_full", "order_line_new")
CATALOG_TABLES = ("field_catalog", "customer_full", "customer_new")
FEED_TABLES = ("customer_change_feed", "customer_new")

CASES = [
    (ol.order_line_changelog, ol.ORDER_LINE_CHANGELOG_SQL, ORDER_TABLES),
    (ol.store_change_counts, ol.STORE_CHANGE_COUNTS_SQL, ORDER_TABLES),
    (ol.order_status_transitions, ol.ORDER_STATUS_TRANSITIONS_SQL, ORDER_TABLES),
    (ol.late_update_rows, ol.LATE_UPDATE_ROWS_SQL, ORDER_TABLES),
    (ol.order_line_key_audit, ol.ORDER_LINE_KEY_AUDIT_SQL, ORDER_TABLES),
    (ol.catalog_keyed_changelog, ol.ORDER_LINE_CHANGELOG_SQL, ORDER_TABLES + ("field_catalog",)),
    (ol.bucketed_changelog, ol.ORDER_LINE_CHANGELOG_SQL, ORDER_TABLES),
    (ol.catalog_tracked_changelog, ol.CATALOG_TRACKED_CHANGELOG_SQL, ORDER_TABLES + ("field_catalog",)),
    (ol.collapsed_changelog, ol.ORDER_LINE_CHANGELOG_SQL, ORDER_TABLES),
    (st.store_day_totals_refresh, st.STORE_DAY_TOTALS_REFRESH_SQL, ORDER_TABLES),
    (cr.customer_active_fields, cr.CUSTOMER_ACTIVE_FIELDS_SQL, CATALOG_TABLES),
    (cr.catalog_field_order, cr.CATALOG_FIELD_ORDER_SQL, CATALOG_TABLES),
    (cr.catalog_valid_on_run_date, cr.CATALOG_VALID_ON_RUN_DATE_SQL, CATALOG_TABLES),
    (cr.catalog_current_audit, cr.CATALOG_CURRENT_AUDIT_SQL, CATALOG_TABLES),
    (cr.customer_typed_snapshot, cr.CUSTOMER_TYPED_SNAPSHOT_SQL, CATALOG_TABLES),
    (cr.customer_lenient_snapshot, cr.CUSTOMER_LENIENT_SNAPSHOT_SQL, CATALOG_TABLES),
    (cr.customer_mandatory_rejects, cr.CUSTOMER_MANDATORY_REJECTS_SQL, CATALOG_TABLES),
    (fj.feed_validation, fj.FEED_VALIDATION_SQL, FEED_TABLES),
    (fj.feed_latest_change, fj.FEED_LATEST_CHANGE_SQL, FEED_TABLES),
    (fj.feed_replay_counts, fj.FEED_REPLAY_COUNTS_SQL, FEED_TABLES),
    (fj.changelog_merge_job, fj.CHANGELOG_MERGE_JOB_SQL, FEED_TABLES),
    (fh.customer_change_history, fh.CUSTOMER_CHANGE_HISTORY_SQL, FEED_TABLES),
    (fh.changelog_compact, fh.CHANGELOG_COMPACT_SQL, FEED_TABLES),
    (fh.feed_change_events, fh.FEED_CHANGE_EVENTS_SQL, FEED_TABLES),
    (fh.batch_rollback_job, fh.BATCH_ROLLBACK_JOB_SQL, FEED_TABLES),
    (cr.catalog_schema_versions, cr.CATALOG_SCHEMA_VERSIONS_SQL, CATALOG_TABLES),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[q.__name__ for q, _, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, folder, query, sql, tables):
    tables_dir = f"{data_root}/{folder}"
    df = query(spark, tables_dir)
    names, expected = duckdb_rows(sql, tables_dir, tables)
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_totals_equal_those_of_the_new_snapshot(spark, data_root, scratch, folder):
    old, new = ol.snapshots(spark, f"{data_root}/{folder}")
    stored = VersionedTable(spark, f"{scratch}/totals")
    stored.create(st.store_day_totals(old))
    refreshed = st.refreshed_store_days(ol.order_line_pair(spark, f"{data_root}/{folder}"), new)
    for _ in range(2):  # a rerun leaves the same totals
        st.replace_store_days(stored, refreshed)
        assert_same_bag(spark_rows(stored.read_base()), spark_rows(st.store_day_totals(new)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_estimated_changed_keys_are_within_five_percent(spark, data_root, folder):
    changes = ol.order_line_changelog(spark, f"{data_root}/{folder}")
    exact = {r[0]: r[1] for r in changes.select("store_id", "order_no", "line_no").distinct().groupBy("store_id").count().collect()}
    found = {r[0]: r[1] for r in ol.changed_keys_approx(spark, f"{data_root}/{folder}").collect()}
    assert exact.keys() == found.keys()
    assert all(abs(found[store] - n) <= 0.05 * n for store, n in exact.items())
