"""Jobs over the two customer snapshots.

``customer_full`` is the old (month-end) copy and ``customer_new`` the next
month's complete copy, keyed by ``customer_id``. The new copy lists its
columns in another order, carries ``credit_limit`` as DOUBLE instead of BIGINT
and has an extra ``loyalty_tier``: columns pair by name, ``credit_limit`` is
compared and returned as DOUBLE and ``loyalty_tier`` is ignored.

Each function takes the folder holding the tables and returns a lazy
DataFrame. The SQL constants state the same results in plain SQL over the
tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.audit import (
    apply_changelog,
    change_summary,
    key_audit_both,
    schema_compare,
)
from snapdiff.operators.diff import SnapshotPair, tag_row_image
from snapdiff.sources.csv import read_delimited, write_delimited
from snapdiff.sources.tables import fresh_path, read_table

KEY = ("customer_id",)

# Columns whose change makes a customer an update in the tracked changelog.
TRACKED = (
    "name",
    "address",
    "city",
    "postcode",
    "email",
    "phone",
    "segment",
    "credit_limit",
    "balance",
    "is_active",
)


def snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The old and the new customer snapshot."""
    return read_table(spark, tables_dir, "customer_full"), read_table(spark, tables_dir, "customer_new")


def customer_pair(spark: SparkSession, tables_dir: str, **options) -> SnapshotPair:
    old, new = snapshots(spark, tables_dir)
    return SnapshotPair(old, new, KEY, **options)


def customer_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted customers (strings compared stripped)."""
    return customer_pair(spark, tables_dir).changelog()


def customer_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old customer rows whose key is gone from the new snapshot."""
    return customer_pair(spark, tables_dir).deletes()


def customer_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customer rows whose key was not in the old snapshot."""
    return customer_pair(spark, tables_dir).inserts()


def customer_matched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (new, old) pair of rows sharing a key, both images side by side."""
    return customer_pair(spark, tables_dir).matched_pairs()


def customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New images of customers whose rows changed."""
    return customer_pair(spark, tables_dir).updates()


def customer_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New images of matched pairs that did not change."""
    return customer_pair(spark, tables_dir).unchanged()


def customer_changelog_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog where strings compare exactly: white-space edits are updates."""
    return customer_pair(spark, tables_dir, trim=False).changelog()


def customer_tracked_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog where only the tracked columns can make an update."""
    return customer_pair(spark, tables_dir, tracked=TRACKED).changelog()


def customer_changelog_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the customer changelog as one CSV file with a header; return it as read back.

    The output folder must not exist (by default a fresh folder under the
    session's checkpoint folder is used); nothing is overwritten.
    """
    changelog = customer_changelog(spark, tables_dir)
    path = output_path or fresh_path(spark, "customer-changelog-csv")
    write_delimited(changelog, path, single_file=True)
    return read_delimited(spark, path, changelog.schema)


def customer_insert_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new-snapshot row in the old snapshot's column order, tagged ``I``."""
    old, new = snapshots(spark, tables_dir)
    return tag_row_image(new, old, "I")


def customer_row_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched pair: the key and whether any column changed."""
    return customer_pair(spark, tables_dir).row_changed()


def customer_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per updated pair: the key and the names of the changed columns."""
    return customer_pair(spark, tables_dir).changed_columns()


def customer_column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer column: how many matched pairs changed in it."""
    return customer_pair(spark, tables_dir).column_change_counts()


def customer_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows per change type."""
    return change_summary(customer_changelog(spark, tables_dir))


def customer_rebuilt_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new snapshot rebuilt from the old one and its changelog."""
    old, _ = snapshots(spark, tables_dir)
    return apply_changelog(old, customer_changelog(spark, tables_dir), KEY)


def customer_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated customer keys in both snapshots."""
    old, new = snapshots(spark, tables_dir)
    return key_audit_both(old, new, KEY)


def customer_schema_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, removed, moved or retyped between the snapshots."""
    old, new = snapshots(spark, tables_dir)
    return schema_compare(spark, old, new)


def register_snapshot_views(
    old: DataFrame, new: DataFrame, old_view: str, new_view: str
) -> None:
    """Expose two snapshots to SQL under caller-chosen temporary view names."""
    old.createOrReplaceTempView(old_view)
    new.createOrReplaceTempView(new_view)


def customer_sql_views(
    spark: SparkSession,
    tables_dir: str,
    old_view: str = "customer_old_snapshot",
    new_view: str = "customer_new_snapshot",
) -> DataFrame:
    """Register both snapshots as views and summarise them with SQL.

    Returns, per side, its rows, its distinct non-NULL keys and how many of
    those keys the other side also holds (a semi join in SQL).
    """
    old, new = snapshots(spark, tables_dir)
    register_snapshot_views(old, new, old_view, new_view)
    return spark.sql(
        f"""
        SELECT 'old' AS side, count(*) AS rows, count(DISTINCT customer_id) AS keys,
               count(DISTINCT CASE WHEN customer_id IN (SELECT customer_id FROM {new_view})
                                   THEN customer_id END) AS shared_keys
        FROM {old_view}
        UNION ALL
        SELECT 'new', count(*), count(DISTINCT customer_id),
               count(DISTINCT CASE WHEN customer_id IN (SELECT customer_id FROM {old_view})
                                   THEN customer_id END)
        FROM {new_view}
        """
    )


# ----------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), stated independently:
# three branches (two NOT EXISTS, one inner join) instead of the library's plan.
# ----------------------------------------------------------------------------

# Both snapshots with the old snapshot's columns and credit_limit as DOUBLE.
_SIDES_SQL = """
o AS (
  SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
         CAST(credit_limit AS DOUBLE) AS credit_limit, balance, birth_date, signup_ts,
         is_active, notes
  FROM customer_full),
n AS (
  SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
         CAST(credit_limit AS DOUBLE) AS credit_limit, balance, birth_date, signup_ts,
         is_active, notes
  FROM customer_new)"""

# A pair differs when a non-key column differs; strings are compared with
# U+0000..U+0020 stripped from both ends.
_DIFFERS_SQL = r"""
(   regexp_replace(n.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.country_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.country_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.credit_limit IS DISTINCT FROM o.credit_limit
 OR n.balance IS DISTINCT FROM o.balance
 OR n.birth_date IS DISTINCT FROM o.birth_date
 OR n.signup_ts IS DISTINCT FROM o.signup_ts
 OR n.is_active IS DISTINCT FROM o.is_active
 OR regexp_replace(n.notes, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.notes, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"""

# The same predicate with strings compared exactly.
_DIFFERS_EXACT_SQL = """
(   n.name IS DISTINCT FROM o.name OR n.address IS DISTINCT FROM o.address
 OR n.city IS DISTINCT FROM o.city OR n.postcode IS DISTINCT FROM o.postcode
 OR n.country_code IS DISTINCT FROM o.country_code OR n.email IS DISTINCT FROM o.email
 OR n.phone IS DISTINCT FROM o.phone OR n.segment IS DISTINCT FROM o.segment
 OR n.credit_limit IS DISTINCT FROM o.credit_limit OR n.balance IS DISTINCT FROM o.balance
 OR n.birth_date IS DISTINCT FROM o.birth_date OR n.signup_ts IS DISTINCT FROM o.signup_ts
 OR n.is_active IS DISTINCT FROM o.is_active OR n.notes IS DISTINCT FROM o.notes)"""

# The predicate over the tracked columns only.
_DIFFERS_TRACKED_SQL = r"""
(   regexp_replace(n.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR regexp_replace(n.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.credit_limit IS DISTINCT FROM o.credit_limit
 OR n.balance IS DISTINCT FROM o.balance
 OR n.is_active IS DISTINCT FROM o.is_active)"""

_DELETES_SQL = """
SELECT o.*, 'D' AS cdc FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.customer_id = o.customer_id)"""

_INSERTS_SQL = """
SELECT n.*, 'I' AS cdc FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = n.customer_id)"""

CUSTOMER_CHANGELOG_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON n.customer_id = o.customer_id
WHERE""" + _DIFFERS_SQL + "\nUNION ALL" + _DELETES_SQL + "\nUNION ALL" + _INSERTS_SQL
)

CUSTOMER_CHANGELOG_EXACT_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON n.customer_id = o.customer_id
WHERE""" + _DIFFERS_EXACT_SQL + "\nUNION ALL" + _DELETES_SQL + "\nUNION ALL" + _INSERTS_SQL
)

CUSTOMER_TRACKED_CHANGELOG_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON n.customer_id = o.customer_id
WHERE""" + _DIFFERS_TRACKED_SQL + "\nUNION ALL" + _DELETES_SQL + "\nUNION ALL" + _INSERTS_SQL
)

CUSTOMER_DELETES_SQL = "WITH" + _SIDES_SQL + _DELETES_SQL

CUSTOMER_INSERTS_SQL = "WITH" + _SIDES_SQL + _INSERTS_SQL

CUSTOMER_UPDATES_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON n.customer_id = o.customer_id
WHERE""" + _DIFFERS_SQL
)

CUSTOMER_UNCHANGED_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.* FROM n JOIN o ON n.customer_id = o.customer_id
WHERE NOT""" + _DIFFERS_SQL
)

CUSTOMER_MATCHED_PAIRS_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.customer_id,
       n.name AS new_name, n.address AS new_address, n.city AS new_city,
       n.postcode AS new_postcode, n.country_code AS new_country_code, n.email AS new_email,
       n.phone AS new_phone, n.segment AS new_segment, n.credit_limit AS new_credit_limit,
       n.balance AS new_balance, n.birth_date AS new_birth_date, n.signup_ts AS new_signup_ts,
       n.is_active AS new_is_active, n.notes AS new_notes,
       o.name AS old_name, o.address AS old_address, o.city AS old_city,
       o.postcode AS old_postcode, o.country_code AS old_country_code, o.email AS old_email,
       o.phone AS old_phone, o.segment AS old_segment, o.credit_limit AS old_credit_limit,
       o.balance AS old_balance, o.birth_date AS old_birth_date, o.signup_ts AS old_signup_ts,
       o.is_active AS old_is_active, o.notes AS old_notes
FROM n JOIN o ON n.customer_id = o.customer_id"""
)

CUSTOMER_ROW_CHANGED_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.customer_id, """ + _DIFFERS_SQL + """ AS changed
FROM n JOIN o ON n.customer_id = o.customer_id"""
)

CUSTOMER_CHANGED_COLUMNS_SQL = (
    "WITH" + _SIDES_SQL + r""",
named AS (
  SELECT n.customer_id,
    concat_ws(',',
      CASE WHEN regexp_replace(n.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'name' END,
      CASE WHEN regexp_replace(n.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'address' END,
      CASE WHEN regexp_replace(n.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'city' END,
      CASE WHEN regexp_replace(n.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'postcode' END,
      CASE WHEN regexp_replace(n.country_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.country_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'country_code' END,
      CASE WHEN regexp_replace(n.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'email' END,
      CASE WHEN regexp_replace(n.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.phone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'phone' END,
      CASE WHEN regexp_replace(n.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'segment' END,
      CASE WHEN n.credit_limit IS DISTINCT FROM o.credit_limit THEN 'credit_limit' END,
      CASE WHEN n.balance IS DISTINCT FROM o.balance THEN 'balance' END,
      CASE WHEN n.birth_date IS DISTINCT FROM o.birth_date THEN 'birth_date' END,
      CASE WHEN n.signup_ts IS DISTINCT FROM o.signup_ts THEN 'signup_ts' END,
      CASE WHEN n.is_active IS DISTINCT FROM o.is_active THEN 'is_active' END,
      CASE WHEN regexp_replace(n.notes, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        IS DISTINCT FROM regexp_replace(o.notes, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'notes' END
    ) AS changed_columns
  FROM n JOIN o ON n.customer_id = o.customer_id)
SELECT customer_id, changed_columns FROM named WHERE changed_columns <> ''"""
)

CUSTOMER_COLUMN_CHANGE_COUNTS_SQL = (
    "WITH changed AS (" + CUSTOMER_CHANGED_COLUMNS_SQL + """),
names(column_name) AS (VALUES ('name'), ('address'), ('city'), ('postcode'), ('country_code'),
  ('email'), ('phone'), ('segment'), ('credit_limit'), ('balance'), ('birth_date'),
  ('signup_ts'), ('is_active'), ('notes'))
SELECT column_name,
       (SELECT count(*) FROM changed
         WHERE list_contains(string_split(changed_columns, ','), column_name)) AS changed_pairs
FROM names"""
)

CUSTOMER_INSERT_IMAGES_SQL = "WITH" + _SIDES_SQL + "\nSELECT n.*, 'I' AS cdc FROM n"

CUSTOMER_CHANGE_SUMMARY_SQL = (
    "WITH changelog AS (" + CUSTOMER_CHANGELOG_SQL + ")\n"
    "SELECT cdc, count(*) AS rows FROM changelog GROUP BY cdc"
)

CUSTOMER_REBUILT_SNAPSHOT_SQL = (
    "WITH changelog AS (" + CUSTOMER_CHANGELOG_SQL + "),\n" + _SIDES_SQL.strip() + """
SELECT * FROM o
WHERE o.customer_id IS NOT NULL
  AND o.customer_id NOT IN (SELECT customer_id FROM changelog
                            WHERE cdc IN ('U', 'D') AND customer_id IS NOT NULL)
UNION ALL
SELECT * EXCLUDE (cdc) FROM changelog WHERE cdc IN ('U', 'I')"""
)

CUSTOMER_KEY_AUDIT_SQL = """
SELECT 'old' AS side, customer_id, count(*) AS rows,
       count(DISTINCT customer_full) AS distinct_rows
FROM customer_full GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'new' AS side, customer_id, count(*) AS rows,
       count(DISTINCT customer_new) AS distinct_rows
FROM customer_new GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1"""
