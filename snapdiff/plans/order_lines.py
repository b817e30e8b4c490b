"""Jobs over the two order-line snapshots.

``order_line_full`` (old) and ``order_line_new`` (new) share columns, order
and types; the natural key is ``(store_id, order_no, line_no)``. One store
holds a large share of all lines, which is why per-store results are always
computed with map-side partial aggregation, and why the diff's joins use the
whole composite key (which spreads the hot store over all partitions).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.compare import strip_outer
from snapdiff.operators.audit import approx_distinct_by, change_counts_by, key_audit_both
from snapdiff.operators.diff import SnapshotPair
from snapdiff.sources.bucketed import bucket_count, save_bucketed
from snapdiff.sources.catalog import object_spec
from snapdiff.sources.tables import checkpoint_root, read_table

KEY = ("store_id", "order_no", "line_no")

# The day the order-line catalog definition is looked up for.
RUN_DATE = "2026-04-30"


def snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_line_full"), read_table(spark, tables_dir, "order_line_new")


def order_line_pair(spark: SparkSession, tables_dir: str, **options) -> SnapshotPair:
    old, new = snapshots(spark, tables_dir)
    return SnapshotPair(old, new, KEY, **options)


def order_line_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted order lines on the three-column key."""
    return order_line_pair(spark, tables_dir).changelog()


def store_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows per store and change type."""
    return change_counts_by(order_line_changelog(spark, tables_dir), ["store_id"])


def changed_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct changed (order_no, line_no) per store, standard error below 1%."""
    return approx_distinct_by(
        order_line_changelog(spark, tables_dir), "store_id", ["order_no", "line_no"], "approx_changed_keys"
    )


def _status(col):
    return F.upper(strip_outer(col))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs per (old status, new status) where the normalised status moved."""
    p = order_line_pair(spark, tables_dir)
    old_s, new_s = _status(p.o("status")), _status(p.n("status"))
    return (
        p.pairs()
        .where(~old_s.eqNullSafe(new_s))
        .groupBy(old_s.alias("old_status"), new_s.alias("new_status"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def late_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed pairs whose new ``updated_at`` is older than the old one."""
    p = order_line_pair(spark, tables_dir)
    return (
        p.pairs()
        .where(p.changed() & (p.n("updated_at") < p.o("updated_at")))
        .select(
            *[p.n(k).alias(k) for k in KEY],
            p.o("updated_at").alias("old_updated_at"),
            p.n("updated_at").alias("new_updated_at"),
        )
    )


def order_line_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated three-column keys in both snapshots."""
    old, new = snapshots(spark, tables_dir)
    return key_audit_both(old, new, KEY)


def catalog_keyed_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line changelog keyed by the catalog's key fields, in field order.

    The key comes from the SALES/ORDER_LINE definition valid on the run date;
    an object without a key field is an error.
    """
    catalog = read_table(spark, tables_dir, "field_catalog")
    keys = object_spec(catalog, "SALES", "ORDER_LINE", RUN_DATE).require_keys()
    old, new = snapshots(spark, tables_dir)
    return SnapshotPair(old, new, keys).changelog()


def catalog_tracked_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line changelog keyed and tracked as the catalog says.

    Keys are the ``is_pk`` fields and only the ``is_cdc`` fields can make a
    pair an update, both from the SALES/ORDER_LINE definition valid on the
    run date; whole rows are emitted either way.
    """
    catalog = read_table(spark, tables_dir, "field_catalog")
    spec = object_spec(catalog, "SALES", "ORDER_LINE", RUN_DATE)
    old, new = snapshots(spark, tables_dir)
    return SnapshotPair(old, new, spec.require_keys(), tracked=spec.tracked).changelog()


def collapsed_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line changelog computed with exact copies collapsed before the joins.

    Same rows as ``order_line_changelog``; the plan for snapshots where one
    key or one group of identical rows may hold a large share of the table.
    """
    old, new = snapshots(spark, tables_dir)
    return SnapshotPair(old, new, KEY, collapse_copies=True).changelog()


def bucketed_changelog(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store both snapshots bucketed and sorted by key, then diff the stored tables.

    Both tables get the same bucket count, so the joins read matching buckets
    side by side and no row is shuffled. Unless given, the count follows the
    size of the snapshots' files (see ``bucket_count``).
    """
    old, new = snapshots(spark, tables_dir)
    buckets = buckets or bucket_count(spark, *(f"{tables_dir}/{name}.parquet" for name in ("order_line_full", "order_line_new")))
    root = checkpoint_root(spark)
    run = uuid.uuid4().hex[:12]
    old_t = save_bucketed(old, f"order_line_old_{run}", KEY, buckets, f"{root}/bucketed-{run}/old")
    new_t = save_bucketed(new, f"order_line_new_{run}", KEY, buckets, f"{root}/bucketed-{run}/new")
    return SnapshotPair(old_t, new_t, KEY).changelog()


_SIDES_SQL = """
o AS (SELECT * FROM order_line_full),
n AS (SELECT * FROM order_line_new)"""

_KEYS_MATCH_SQL = "n.store_id = o.store_id AND n.order_no = o.order_no AND n.line_no = o.line_no"

# A pair differs when a non-key column differs; strings are compared with
# U+0000..U+0020 stripped from both ends.
_DIFFERS_SQL = r"""
(   regexp_replace(n.sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.quantity IS DISTINCT FROM o.quantity
 OR n.unit_price IS DISTINCT FROM o.unit_price
 OR n.discount IS DISTINCT FROM o.discount
 OR regexp_replace(n.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.ordered_at IS DISTINCT FROM o.ordered_at
 OR n.shipped_at IS DISTINCT FROM o.shipped_at
 OR n.updated_at IS DISTINCT FROM o.updated_at
 OR regexp_replace(n.line_note, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.line_note, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"""

ORDER_LINE_CHANGELOG_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON """ + _KEYS_MATCH_SQL + """
WHERE""" + _DIFFERS_SQL + """
UNION ALL
SELECT o.*, 'D' AS cdc FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE """ + _KEYS_MATCH_SQL + """)
UNION ALL
SELECT n.*, 'I' AS cdc FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE """ + _KEYS_MATCH_SQL + ")"
)

# The predicate over the catalog's tracked fields only.
_DIFFERS_TRACKED_SQL = r"""
(   regexp_replace(n.sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.sku, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.quantity IS DISTINCT FROM o.quantity
 OR n.unit_price IS DISTINCT FROM o.unit_price
 OR n.discount IS DISTINCT FROM o.discount
 OR regexp_replace(n.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      IS DISTINCT FROM regexp_replace(o.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
 OR n.shipped_at IS DISTINCT FROM o.shipped_at)"""

CATALOG_TRACKED_CHANGELOG_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.*, 'U' AS cdc FROM n JOIN o ON """ + _KEYS_MATCH_SQL + """
WHERE""" + _DIFFERS_TRACKED_SQL + """
UNION ALL
SELECT o.*, 'D' AS cdc FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE """ + _KEYS_MATCH_SQL + """)
UNION ALL
SELECT n.*, 'I' AS cdc FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE """ + _KEYS_MATCH_SQL + ")"
)

STORE_CHANGE_COUNTS_SQL = (
    "WITH changelog AS (" + ORDER_LINE_CHANGELOG_SQL + ")\n"
    "SELECT store_id, cdc, count(*) AS rows FROM changelog GROUP BY store_id, cdc"
)

ORDER_STATUS_TRANSITIONS_SQL = (
    "WITH" + _SIDES_SQL + r""",
pairs AS (
  SELECT upper(regexp_replace(o.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS old_status,
         upper(regexp_replace(n.status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS new_status
  FROM n JOIN o ON """ + _KEYS_MATCH_SQL + """)
SELECT old_status, new_status, count(*) AS pairs FROM pairs
WHERE old_status IS DISTINCT FROM new_status
GROUP BY old_status, new_status"""
)

LATE_UPDATE_ROWS_SQL = (
    "WITH" + _SIDES_SQL + """
SELECT n.store_id, n.order_no, n.line_no,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM n JOIN o ON """ + _KEYS_MATCH_SQL + """
WHERE n.updated_at < o.updated_at AND""" + _DIFFERS_SQL
)

ORDER_LINE_KEY_AUDIT_SQL = """
SELECT 'old' AS side, store_id, order_no, line_no, count(*) AS rows,
       count(DISTINCT order_line_full) AS distinct_rows
FROM order_line_full GROUP BY store_id, order_no, line_no
HAVING store_id IS NULL OR order_no IS NULL OR line_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'new' AS side, store_id, order_no, line_no, count(*) AS rows,
       count(DISTINCT order_line_new) AS distinct_rows
FROM order_line_new GROUP BY store_id, order_no, line_no
HAVING store_id IS NULL OR order_no IS NULL OR line_no IS NULL OR count(*) > 1"""
