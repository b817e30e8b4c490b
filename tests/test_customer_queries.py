"""Customer snapshot queries against plain-SQL statements of their results, on real and odd tables."""

import pytest

from snapdiff.plans import customers as c
from tests.bags import assert_same_bag, duckdb_rows, spark_rows

CUSTOMER_TABLES = ("customer_full", "customer_new")

CASES = [
    (c.customer_changelog, c.CUSTOMER_CHANGELOG_SQL),
    (c.customer_changelog_exact, c.CUSTOMER_CHANGELOG_EXACT_SQL),
    (c.customer_tracked_changelog, c.CUSTOMER_TRACKED_CHANGELOG_SQL),
    (c.customer_deletes, c.CUSTOMER_DELETES_SQL),
    (c.customer_inserts, c.CUSTOMER_INSERTS_SQL),
    (c.customer_updates, c.CUSTOMER_UPDATES_SQL),
    (c.customer_unchanged, c.CUSTOMER_UNCHANGED_SQL),
    (c.customer_matched_pairs, c.CUSTOMER_MATCHED_PAIRS_SQL),
    (c.customer_row_changed, c.CUSTOMER_ROW_CHANGED_SQL),
    (c.customer_insert_images, c.CUSTOMER_INSERT_IMAGES_SQL),
    (c.customer_change_summary, c.CUSTOMER_CHANGE_SUMMARY_SQL),
    (c.customer_rebuilt_snapshot, c.CUSTOMER_REBUILT_SNAPSHOT_SQL),
    (c.customer_key_audit, c.CUSTOMER_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    df = query(spark, tables_dir)
    names, expected = duckdb_rows(sql, tables_dir, CUSTOMER_TABLES)
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected)
