"""Jobs over the customer changelog feed.

``customer_change_feed`` carries changelog batches delivered after the new
customer snapshot: the customer columns (``credit_limit`` as DOUBLE), then
``cdc``, ``batch_id`` (the delivery day) and ``extracted_at``. The current
customer table is the new snapshot with the feed's valid winning changes
applied (see ``snapdiff.operators.feed`` for the rules).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.feed import (
    FeedLayout,
    advance_state,
    classify,
    current_rows,
    invalid_rows,
    latest_change_summary,
    latest_changes,
    newer_than_state,
    project_target,
    replay_live_counts,
    settle_state,
    valid_changes,
)
from snapdiff.sources.tables import fresh_path, read_table
from snapdiff.sources.versioned import VersionedTable

LAYOUT = FeedLayout(key="customer_id", code="cdc", batch="batch_id", extracted_at="extracted_at")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_change_feed")


def initial_customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new snapshot in the old snapshot's column order, typed like the feed."""
    old = read_table(spark, tables_dir, "customer_full")
    new = read_table(spark, tables_dir, "customer_new")
    types = {f.name: f.dataType for f in feed(spark, tables_dir).schema.fields}
    return project_target(new, old.columns, types)


def feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that cannot be applied, with the first reason that applies."""
    return invalid_rows(feed(spark, tables_dir), LAYOUT)


def feed_latest_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning valid change per customer and the number of valid changes."""
    return latest_change_summary(feed(spark, tables_dir), LAYOUT)


def feed_replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers after each feed batch, replayed in batch order."""
    return replay_live_counts(read_table(spark, tables_dir, "customer_new"), feed(spark, tables_dir), LAYOUT)


def read_current(table: VersionedTable, layout: FeedLayout = LAYOUT) -> DataFrame:
    """The current rows of a table kept by ``apply_feed``."""
    return current_rows(table.read_base(), table.read_state(), layout)


def pending_changes(table: VersionedTable, changes: DataFrame, layout: FeedLayout = LAYOUT) -> DataFrame:
    """The feed rows whose batch no version of the table has applied."""
    applied = table.applied_batches()
    return changes.join(applied, changes[layout.batch].cast("string") == applied["applied_batch"], "left_anti")


def apply_feed(table: VersionedTable, changes: DataFrame, layout: FeedLayout = LAYOUT, fold: bool = False) -> int | None:
    """Apply feed rows to the table as one new version.

    The valid winning change per key that beats the key's last applied change
    goes into the version's state, whose size follows the keys changed, not the
    table. With ``fold`` the version also gets a new base with all pending
    changes in it, which makes later reads cheaper. Invalid rows are written
    beside the version as its ``quarantine``; the version records the feed
    batches it applied. Returns the new version number, or ``None`` when
    ``changes`` holds no row.
    """
    batches = [r[0] for r in changes.select(F.col(layout.batch).cast("string")).distinct().collect()]
    if not batches:
        return None
    # Classified once and kept for the merge: it feeds both the quarantine and
    # the winners. The rows are one delivery's, not the table's.
    classified = classify(changes, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = table.read_state()
        winners = latest_changes(valid_changes(changes, layout, classified), layout).drop("changes")
        state = advance_state(state, newer_than_state(winners, state, layout), layout)
        folder = table.new_folder()
        table.write(invalid_rows(changes, layout, classified), folder, "quarantine")
        state_path, data_path = table.write(state, folder, "state"), None
    finally:
        classified.unpersist()
    if fold:
        written = table.spark.read.parquet(state_path)
        data_path = table.write(current_rows(table.read_base(), written, layout), folder, "data")
        state_path = table.write(settle_state(written, layout), folder, "settled")
    return table.commit(data_path, state_path, [b for b in batches if b is not None])


def run_merge_job(
    spark: SparkSession,
    table_root: str,
    initial: DataFrame | None,
    changes: DataFrame,
    layout: FeedLayout = LAYOUT,
    fold: bool = False,
) -> DataFrame:
    """Bring the versioned table at ``table_root`` up to date with ``changes``.

    The first run stores ``initial`` as version 0. Feed batches already
    recorded in the log are skipped, so a rerun, or a restart after a stop,
    applies each batch once and ends with the same table. All pending batches
    go into one new version, replacing the previous one atomically; ``fold``
    also stores a new base (see ``apply_feed``). Returns the current table.
    """
    table = VersionedTable(spark, table_root)
    if table.latest() is None:
        if initial is None:
            raise ValueError(f"no table under {table_root} and no initial rows given")
        table.create(initial)
    apply_feed(table, pending_changes(table, changes, layout), layout, fold)
    return read_current(table, layout)


def changelog_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current customer table: the new snapshot with every feed batch applied."""
    root = fresh_path(spark, "customer-current")
    return run_merge_job(spark, root, initial_customer_table(spark, tables_dir), feed(spark, tables_dir))


# ----------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ----------------------------------------------------------------------------

# Feed rows with the reason they cannot be applied (NULL when valid).
_CLASSIFIED_SQL = r"""
variants AS (
  SELECT customer_id, extracted_at, batch_id
  FROM (SELECT DISTINCT * FROM customer_change_feed WHERE customer_id IS NOT NULL)
  GROUP BY customer_id, extracted_at, batch_id HAVING count(*) > 1),
classified AS (
  SELECT f.*,
         upper(regexp_replace(f.cdc, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS op,
         CASE WHEN f.customer_id IS NULL THEN 'null_key'
              WHEN f.cdc IS NULL
                OR upper(regexp_replace(f.cdc, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                   NOT IN ('I', 'U', 'D') THEN 'bad_code'
              WHEN v.customer_id IS NOT NULL THEN 'conflict' END AS reason
  FROM customer_change_feed f
  LEFT JOIN variants v ON f.customer_id = v.customer_id
                      AND f.extracted_at = v.extracted_at AND f.batch_id = v.batch_id),
valid AS (
  SELECT DISTINCT customer_id, name, address, city, postcode, country_code, email, phone,
         segment, credit_limit, balance, birth_date, signup_ts, is_active, notes,
         op AS cdc, batch_id, extracted_at, cdc AS raw_cdc
  FROM classified WHERE reason IS NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS changes,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY extracted_at DESC, batch_id DESC) AS rn
  FROM valid)"""

FEED_VALIDATION_SQL = (
    "WITH" + _CLASSIFIED_SQL + """
SELECT customer_id, cdc, batch_id, extracted_at, reason FROM classified
WHERE reason IS NOT NULL"""
)

FEED_LATEST_CHANGE_SQL = (
    "WITH" + _CLASSIFIED_SQL + """
SELECT customer_id, cdc, batch_id, extracted_at, changes FROM ranked WHERE rn = 1"""
)

CHANGELOG_MERGE_JOB_SQL = (
    "WITH" + _CLASSIFIED_SQL + """,
target AS (
  SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
         CAST(credit_limit AS DOUBLE) AS credit_limit, balance, birth_date, signup_ts,
         is_active, notes
  FROM customer_new)
SELECT * FROM target
WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM ranked)
UNION ALL
SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
       credit_limit, balance, birth_date, signup_ts, is_active, notes
FROM ranked WHERE rn = 1 AND cdc IN ('I', 'U')"""
)

FEED_REPLAY_COUNTS_SQL = (
    "WITH" + _CLASSIFIED_SQL + """,
batches AS (SELECT DISTINCT batch_id FROM customer_change_feed),
start AS (SELECT DISTINCT customer_id FROM customer_new WHERE customer_id IS NOT NULL),
upto AS (
  SELECT b.batch_id AS after_batch, v.customer_id, v.cdc,
         row_number() OVER (PARTITION BY b.batch_id, v.customer_id
                            ORDER BY v.extracted_at DESC, v.batch_id DESC) AS rn
  FROM batches b JOIN valid v ON v.batch_id <= b.batch_id),
state AS (SELECT after_batch, customer_id, cdc FROM upto WHERE rn = 1)
SELECT b.batch_id,
       (SELECT count(*) FROM start s
         WHERE s.customer_id NOT IN (SELECT customer_id FROM state t
                                     WHERE t.after_batch = b.batch_id))
       + (SELECT count(*) FROM state t
           WHERE t.after_batch = b.batch_id AND t.cdc IN ('I', 'U')) AS live_keys,
       (SELECT count(DISTINCT customer_id) FROM valid v
         WHERE v.batch_id = b.batch_id) AS changed_keys
FROM batches b"""
)

