"""What the customer changelog feed did to each customer: periods of validity and net changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.compare import any_of, differs
from snapdiff.operators.diff import DELETE, INSERT, UPDATE, diff
from snapdiff.operators.feed import advance_state, classify, current_rows, invalid_rows, latest_changes, valid_changes
from snapdiff.plans.feed_jobs import _CLASSIFIED_SQL, LAYOUT, feed, initial_customer_table, read_current, run_merge_job
from snapdiff.sources.tables import fresh_path
from snapdiff.sources.versioned import VersionedTable

KEY = LAYOUT.key
#: The feed batch that was delivered twice.
FAULTY_BATCH = 20260517


def customer_history(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a customer with the period in which it was valid.

    Rows of the first table are version 0, without a start. Each valid insert
    or update starts a version numbered by its place among the key's valid
    changes; a delete only ends one. A period ends where the key's next change
    begins. ``changes`` are valid feed rows.
    """
    order = Window.partitionBy(KEY).orderBy(LAYOUT.extracted_at, LAYOUT.batch)
    columns = initial.columns
    versions = changes.select(
        *columns, F.row_number().over(order).alias("version"), F.col(LAYOUT.extracted_at).alias("valid_from"),
        F.lead(LAYOUT.extracted_at).over(order).alias("valid_to"), F.col(LAYOUT.code).alias("_code"))
    first = changes.groupBy(F.col(KEY).alias("_key")).agg(F.min(LAYOUT.extracted_at).alias("valid_to"))
    start = initial.join(first, initial[KEY] == first["_key"], "left").select(
        *columns, F.lit(0).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return start.unionByName(versions.where(F.col("_code") != DELETE).drop("_code"))


def customer_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customers' history as a table, and beside it the feed rows that cannot be applied."""
    root = fresh_path(spark, "customer-history")
    rows = feed(spark, tables_dir)
    classified = classify(rows, LAYOUT)
    invalid_rows(rows, LAYOUT, classified).write.parquet(f"{root}/quarantine")
    history = customer_history(initial_customer_table(spark, tables_dir), valid_changes(rows, LAYOUT, classified))
    history.write.parquet(f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")


def net_changes(initial: DataFrame, changes: DataFrame, op_col: str = "cdc") -> DataFrame:
    """One changelog for the whole feed: what each key's last valid change did to the first table.

    A key that was not there is inserted; one whose rows differ from the last
    image is updated; a deleted one gives each of its distinct rows. A key that
    ends as it began gives nothing.
    """
    last = latest_changes(changes, LAYOUT)
    kept, gone = last.where(F.col(LAYOUT.code) != DELETE), last.where(F.col(LAYOUT.code) == DELETE)
    images = kept.select(initial.columns)
    keys = initial.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    old, new = initial.alias("o"), images.alias("n")
    other = any_of([differs(F.col(f"n.{f.name}"), F.col(f"o.{f.name}"), f.dataType, True) for f in initial.schema if f.name != KEY])
    changed = new.join(old, (F.col(f"n.{KEY}") == F.col(f"o.{KEY}")) & other, "left_semi")
    deleted = initial.join(gone.select(KEY), KEY, "left_semi").select(initial.columns).distinct()
    tagged = lambda rows, tag: rows.withColumn(op_col, F.lit(tag))
    return tagged(images.join(keys, KEY, "left_anti").select(initial.columns), INSERT).union(tagged(changed, UPDATE)).union(tagged(deleted, DELETE))


def changelog_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net change per customer from the new snapshot to the state after the last batch."""
    return net_changes(initial_customer_table(spark, tables_dir), valid_changes(feed(spark, tables_dir), LAYOUT))


def change_events(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """One event for each change of a customer, with its state before and after.

    A key's valid changes follow each other; the first one starts from each of
    the key's rows in ``initial``. An event is an insert without a state
    before, a delete without one after, else an update that names the columns
    that differ. Changes without any effect give no event.
    """
    values = [field for field in initial.schema if field.name != KEY]
    state = F.struct(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in values))
    order = Window.partitionBy(KEY).orderBy(LAYOUT.extracted_at, LAYOUT.batch)
    live = F.when(F.col(LAYOUT.code) != DELETE, state)
    steps = changes.select(KEY, LAYOUT.batch, LAYOUT.extracted_at, live.alias("new"), F.lag(live).over(order).alias("old"),
                           (F.row_number().over(order) == 1).alias("first"))
    start = initial.select(F.col(KEY).alias("_key"), state.alias("start"))
    firsts = steps.where("first").join(start, F.col(KEY) == F.col("_key"), "left").withColumn("old", F.col("start")).drop("_key", "start")
    both = firsts.unionByName(steps.where("not first"))
    names = F.concat_ws(",", *(F.when(differs(F.col(f"new.{f.name}"), F.col(f"old.{f.name}"), f.dataType), F.lit(f.name)) for f in values))
    kind = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE)
    told = both.where("old is not null or new is not null").withColumn("cdc", kind).withColumn(
        "changed_columns", F.when(F.col("cdc") == UPDATE, names)).where("cdc <> 'U' or changed_columns <> ''")
    return told.select(KEY, "cdc", LAYOUT.batch, LAYOUT.extracted_at, "changed_columns",
                       *(F.col(f"{side}.{f.name}").alias(f"{side}_{f.name}") for side in ("new", "old") for f in values))


def feed_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed as change events, and beside them the feed rows that cannot be applied."""
    root = fresh_path(spark, "customer-events")
    rows = feed(spark, tables_dir)
    classified = classify(rows, LAYOUT)
    invalid_rows(rows, LAYOUT, classified).write.parquet(f"{root}/quarantine")
    events = change_events(initial_customer_table(spark, tables_dir), valid_changes(rows, LAYOUT, classified))
    events.write.parquet(f"{root}/events")
    return spark.read.schema(events.schema).parquet(f"{root}/events")


def withdraw_batch(table: VersionedTable, changes: DataFrame, batch: object) -> DataFrame:
    """Make the table what it would be had one feed batch never come.

    ``changes`` holds every feed row applied so far. The corrected table
    becomes a new version, which also records the batch as withdrawn: it stays
    among the applied ones, so no later merge takes it in again. Withdrawing it
    once more changes nothing. Returns the changes from the table before to the
    one after, for keys with a valid row in the batch.
    """
    log = table.log()
    done = log.where(F.col("withdrawn") == str(batch)).orderBy("version").first()
    if done is None:
        out = [row[0] for row in log.where("withdrawn is not null").select("withdrawn").distinct().collect()] + [str(batch)]
        applied = changes.join(table.applied_batches(), F.col(LAYOUT.batch).cast("string") == F.col("applied_batch"), "left_semi")
        valid = valid_changes(applied, LAYOUT)
        keys = valid.where(F.col(LAYOUT.batch).cast("string") == str(batch)).select(F.col(KEY).alias("_key")).distinct()
        start = log.orderBy("version").first()["data_path"]
        before, first = read_current(table), table.spark.read.parquet(start)
        folder = table.new_folder()
        winners = latest_changes(valid.where(~F.col(LAYOUT.batch).cast("string").isin(out)), LAYOUT).drop("changes")
        state_path = table.write(advance_state(None, winners, LAYOUT), folder, "state")
        after = current_rows(first, table.spark.read.parquet(state_path), LAYOUT)
        touched = lambda rows: rows.join(keys, F.col(KEY) == F.col("_key"), "left_semi")
        table.write(diff(touched(before), touched(after), [KEY]), folder, "changes")
        table.commit(start, state_path, withdrawn=str(batch))
        done = table.latest()
    return table.spark.read.parquet(f"{done['state_path'].rpartition('/')[0]}/changes")


def batch_rollback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole feed to the customer table, then withdraw the batch that was delivered twice."""
    root, rows = fresh_path(spark, "customer-corrected"), feed(spark, tables_dir)
    run_merge_job(spark, root, initial_customer_table(spark, tables_dir), rows)
    return withdraw_batch(VersionedTable(spark, root), rows, FAULTY_BATCH)


# The same results in plain SQL (DuckDB dialect).
_COLUMNS = ("name", "address", "city", "postcode", "country_code", "email", "phone", "segment", "credit_limit", "balance",
            "birth_date", "signup_ts", "is_active", "notes")
_TEXTS = _COLUMNS[:8] + ("notes",)
_LIST = "customer_id, " + ", ".join(_COLUMNS)
_TARGET_SQL = f""",
target AS (SELECT {_LIST.replace("credit_limit", "CAST(credit_limit AS DOUBLE) AS credit_limit")} FROM customer_new)"""
_SAME_SQL = " AND ".join(
    rf"regexp_replace(r.{c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS NOT DISTINCT FROM regexp_replace(t.{c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    if c in _TEXTS else f"r.{c} IS NOT DISTINCT FROM t.{c}" for c in _COLUMNS)

CUSTOMER_CHANGE_HISTORY_SQL = "WITH" + _CLASSIFIED_SQL + _TARGET_SQL + f""",
changes AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(extracted_at) OVER w AS valid_to
  FROM valid WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at, batch_id))
SELECT {_LIST}, CAST(0 AS INTEGER) AS version, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(extracted_at) FROM valid v WHERE v.customer_id = t.customer_id) AS valid_to
FROM target t
UNION ALL
SELECT {_LIST}, version, extracted_at, valid_to FROM changes WHERE cdc <> 'D'"""

CHANGELOG_COMPACT_SQL = "WITH" + _CLASSIFIED_SQL + _TARGET_SQL + f""",
last AS (SELECT * FROM ranked WHERE rn = 1)
SELECT {_LIST}, 'I' AS cdc FROM last
WHERE cdc <> 'D' AND customer_id NOT IN (SELECT customer_id FROM target WHERE customer_id IS NOT NULL)
UNION ALL
SELECT {_LIST}, 'U' FROM last r
WHERE cdc <> 'D' AND EXISTS (SELECT 1 FROM target t WHERE t.customer_id = r.customer_id AND NOT ({_SAME_SQL}))
UNION ALL
SELECT DISTINCT {_LIST}, 'D' FROM target WHERE customer_id IN (SELECT customer_id FROM last WHERE cdc = 'D')"""


_EVENT_STATES_SQL = ", ".join(
    [f"CASE WHEN code <> 'D' THEN r.{c} END AS new_{c}" for c in _COLUMNS] + [f"t.{c} AS old_{c}" for c in _COLUMNS])
_DIFFERENT = [
    rf"regexp_replace(new_{c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS DISTINCT FROM regexp_replace(old_{c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    if c in _TEXTS else f"new_{c} IS DISTINCT FROM old_{c}" for c in _COLUMNS]
_NAMES_SQL = "concat_ws(',', " + ", ".join(f"CASE WHEN {test} THEN '{c}' END" for c, test in zip(_COLUMNS, _DIFFERENT)) + ")"

FEED_CHANGE_EVENTS_SQL = "WITH" + _CLASSIFIED_SQL + _TARGET_SQL + f""",
steps AS (SELECT *, cdc AS code, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at, batch_id) AS n FROM valid),
states AS (SELECT customer_id, n + 1 AS n, true AS live, {", ".join(_COLUMNS)} FROM steps WHERE code <> 'D'
           UNION ALL SELECT customer_id, 1, true, {", ".join(_COLUMNS)} FROM target),
both_ AS (SELECT r.customer_id, r.code, r.batch_id, r.extracted_at, coalesce(t.live, false) AS before, {_EVENT_STATES_SQL}
          FROM steps r LEFT JOIN states t ON t.customer_id = r.customer_id AND t.n = r.n),
told AS (SELECT *, CASE WHEN NOT before THEN 'I' WHEN code = 'D' THEN 'D' ELSE 'U' END AS cdc, {_NAMES_SQL} AS names
         FROM both_ WHERE before OR code <> 'D')
SELECT customer_id, cdc, batch_id, extracted_at, CASE WHEN cdc = 'U' THEN names END AS changed_columns,
       {", ".join(f"new_{c}" for c in _COLUMNS)}, {", ".join(f"old_{c}" for c in _COLUMNS)}
FROM told WHERE cdc <> 'U' OR names <> ''"""

BATCH_ROLLBACK_JOB_SQL = "WITH" + _CLASSIFIED_SQL + _TARGET_SQL + f""",
without AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, batch_id DESC) AS place
            FROM valid WHERE batch_id <> {FAULTY_BATCH}),
touched AS (SELECT DISTINCT customer_id FROM valid WHERE batch_id = {FAULTY_BATCH}),
now_ AS (SELECT {_LIST} FROM target WHERE customer_id IN (FROM touched) AND customer_id NOT IN (SELECT customer_id FROM ranked)
         UNION ALL SELECT {_LIST} FROM ranked WHERE rn = 1 AND cdc <> 'D' AND customer_id IN (FROM touched)),
right_ AS (SELECT {_LIST} FROM target WHERE customer_id IN (FROM touched) AND customer_id NOT IN (SELECT customer_id FROM without)
           UNION ALL SELECT {_LIST} FROM without WHERE place = 1 AND cdc <> 'D' AND customer_id IN (FROM touched))
SELECT *, 'D' AS cdc FROM now_ WHERE customer_id NOT IN (SELECT customer_id FROM right_)
UNION ALL
SELECT *, 'I' FROM right_ WHERE customer_id NOT IN (SELECT customer_id FROM now_)
UNION ALL
SELECT r.*, 'U' FROM right_ r JOIN now_ t ON r.customer_id = t.customer_id WHERE NOT ({_SAME_SQL})"""
