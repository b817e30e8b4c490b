"""Daily order totals per store, refreshed only where order lines changed.

A store-day is a store with the UTC date of its orders. After a new snapshot
has arrived, the changelog names the store-days that it touches; just those are
computed again and put in place of the same ones in the stored totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.compare import comparable
from snapdiff.operators.diff import SnapshotPair, quote
from snapdiff.plans.order_lines import _DIFFERS_SQL, _KEYS_MATCH_SQL, order_line_pair, snapshots
from snapdiff.sources.tables import fresh_path, parsed_once
from snapdiff.sources.versioned import VersionedTable

STORE_DAY = ["store_id", "order_date"]


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def store_day_totals(lines: DataFrame) -> DataFrame:
    """Lines, quantity and amount of every store-day; rows that are equal count once."""
    distinct = lines.select([comparable(F.col(quote(f.name)), f.dataType).alias(f.name) for f in lines.schema]).distinct()
    return distinct.groupBy("store_id", utc_date(F.col("ordered_at")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(33,2)").alias("amount"),
    )


def touched_store_days(pair: SnapshotPair) -> DataFrame:
    """Store-days of inserted and deleted lines and of both images of changed ones."""
    both = F.explode(F.array(pair.n("ordered_at"), pair.o("ordered_at")))
    changed = pair.pairs().where(pair.changed()).select(pair.n("store_id").alias("store_id"), both.alias("ordered_at"))
    unmatched = pair.deletes().union(pair.inserts()).select("store_id", "ordered_at")
    return changed.union(unmatched).select("store_id", utc_date(F.col("ordered_at")).alias("order_date")).distinct()


def refreshed_store_days(pair: SnapshotPair, new: DataFrame) -> DataFrame:
    """The new totals of the touched store-days; 0 where no line is left."""
    touched = touched_store_days(pair)
    there = new.withColumn("order_date", utc_date(F.col("ordered_at"))).join(touched, STORE_DAY, "left_semi")
    totals = store_day_totals(there.select(new.columns))
    zero = lambda name: F.coalesce(name, F.lit(0).cast(totals.schema[name].dataType)).alias(name)
    return touched.join(totals, STORE_DAY, "left").select(*STORE_DAY, zero("lines"), zero("quantity"), zero("amount"))


def replace_store_days(stored: VersionedTable, refreshed: DataFrame) -> None:
    """Put ``refreshed`` in place of the same store-days, as a new version; repeating it changes nothing."""
    kept = stored.read_base().join(refreshed.select(STORE_DAY), STORE_DAY, "left_anti")
    stored.commit(stored.write(kept.unionByName(refreshed.where("lines > 0")), stored.new_folder(), "data"))


def store_day_totals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the old snapshot's totals, bring them up to the new one, and return the refreshed store-days."""
    old, new = snapshots(spark, tables_dir)
    stored = VersionedTable(spark, fresh_path(spark, "store-day-totals"))
    stored.create(store_day_totals(old))
    refreshed = parsed_once(refreshed_store_days(order_line_pair(spark, tables_dir), new), "refreshed-store-days")
    replace_store_days(stored, refreshed)
    return refreshed


STORE_DAY_TOTALS_REFRESH_SQL = (
    r"""
WITH o AS (SELECT * FROM order_line_full),
n AS (SELECT * FROM order_line_new),
changed AS (
  SELECT n.store_id, n.ordered_at AS new_at, o.ordered_at AS old_at
  FROM n JOIN o ON """ + _KEYS_MATCH_SQL + " WHERE" + _DIFFERS_SQL + r"""),
touched AS (
  SELECT store_id, CAST(new_at AS DATE) AS order_date FROM changed
  UNION SELECT store_id, CAST(old_at AS DATE) FROM changed
  UNION SELECT store_id, CAST(ordered_at AS DATE) FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE """ + _KEYS_MATCH_SQL + r""")
  UNION SELECT store_id, CAST(ordered_at AS DATE) FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE """ + _KEYS_MATCH_SQL + r""")),
once AS (
  SELECT DISTINCT store_id, order_no, line_no, quantity, unit_price, discount, ordered_at, shipped_at, updated_at,
         regexp_replace(sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sku,
         regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS status,
         regexp_replace(line_note, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line_note
  FROM n)
SELECT t.store_id, t.order_date, count(once.store_id) AS lines,
       CAST(coalesce(sum(once.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(once.quantity * once.unit_price), 0) AS DECIMAL(33,2)) AS amount
FROM touched t LEFT JOIN once ON once.store_id = t.store_id AND CAST(once.ordered_at AS DATE) = t.order_date
GROUP BY t.store_id, t.order_date"""
)
