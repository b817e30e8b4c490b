"""Jobs over the field catalog and the customer snapshots it describes.

The customer snapshots are described by object ``CRM``/``CUSTOMER``; which
definition applies is decided for the run date of the month-end diff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import quote
from snapdiff.operators.quality import write_mandatory_split
from snapdiff.sources.catalog import (
    active_fields,
    catalog_audit,
    conform_leniently,
    conform_to_spec,
    field_order,
    object_spec,
    schema_versions,
    valid_on,
)
from snapdiff.sources.tables import fresh_path, read_table

SYSTEM, OBJECT = "CRM", "CUSTOMER"
RUN_DATE = "2026-04-30"
# A day on which the catalog still declared credit_limit as a whole number.
EARLIER_DATE = "2025-06-30"


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_catalog")


def customer_active_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active field definitions of CRM/CUSTOMER, whatever their dates."""
    return active_fields(catalog(spark, tables_dir), SYSTEM, OBJECT)


def catalog_field_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's active fields in column order."""
    return field_order(catalog(spark, tables_dir))


def catalog_valid_on_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field definitions valid on the run date, active or not."""
    return valid_on(catalog(spark, tables_dir), RUN_DATE)


def catalog_current_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in every object's current definition."""
    return catalog_audit(catalog(spark, tables_dir), RUN_DATE)


def catalog_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each object's definition, to read archived snapshots by."""
    return schema_versions(read_table(spark, tables_dir, "field_catalog"))


def customer_typed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old customer snapshot conformed to its current declared fields and types."""
    spec = object_spec(catalog(spark, tables_dir), SYSTEM, OBJECT, RUN_DATE)
    return conform_to_spec(read_table(spark, tables_dir, "customer_full"), spec)


def customer_lenient_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new customers in an earlier definition's types; values that no longer fit are blanked and named."""
    spec = object_spec(catalog(spark, tables_dir), SYSTEM, OBJECT, EARLIER_DATE)
    return conform_leniently(read_table(spark, tables_dir, "customer_new"), spec)


def customer_mandatory_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customer rows lacking a required field, with the missing field names.

    Rows keep the old snapshot's columns (new values, ``credit_limit`` as
    DOUBLE). Accepted and rejected rows are written to separate new outputs
    under the session's checkpoint folder; the rejected rows are returned.
    """
    spec = object_spec(catalog(spark, tables_dir), SYSTEM, OBJECT, RUN_DATE)
    old = read_table(spark, tables_dir, "customer_full")
    new = read_table(spark, tables_dir, "customer_new")
    types = {f.name: f.dataType for f in new.schema.fields}
    image = new.select([F.col(quote(c)).cast(types[c]).alias(c) for c in old.columns])
    _, rejected = write_mandatory_split(
        image,
        spec.mandatory,
        fresh_path(spark, "customer-new-accepted"),
        fresh_path(spark, "customer-new-rejected"),
    )
    return rejected


# ----------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ----------------------------------------------------------------------------

CUSTOMER_ACTIVE_FIELDS_SQL = """
SELECT * FROM field_catalog
WHERE schema_system_name = 'CRM' AND object_name = 'CUSTOMER' AND active_flag"""

CATALOG_FIELD_ORDER_SQL = """
SELECT schema_system_name, object_name,
       string_agg(object_fields, ',' ORDER BY object_fields_order, object_fields) AS fields
FROM (SELECT DISTINCT * FROM field_catalog WHERE active_flag)
GROUP BY schema_system_name, object_name"""

CATALOG_VALID_ON_RUN_DATE_SQL = """
SELECT * FROM field_catalog
WHERE (start_date IS NULL OR start_date <= DATE '2026-04-30')
  AND (end_date IS NULL OR DATE '2026-04-30' < end_date)"""

CATALOG_CURRENT_AUDIT_SQL = """
WITH cur AS (
  SELECT DISTINCT * FROM field_catalog
  WHERE active_flag
    AND (start_date IS NULL OR start_date <= DATE '2026-04-30')
    AND (end_date IS NULL OR DATE '2026-04-30' < end_date)),
s AS (
  SELECT schema_system_name, object_id, min(object_name) AS object_name, count(*) AS fields,
         count(*) FILTER (WHERE is_pk) AS key_fields
  FROM cur GROUP BY schema_system_name, object_id),
p AS (
  SELECT schema_system_name, object_id, count(*) FILTER (WHERE n > 1) AS position_ties
  FROM (SELECT schema_system_name, object_id, object_fields_order, count(*) AS n
        FROM cur GROUP BY ALL)
  GROUP BY schema_system_name, object_id),
r AS (
  SELECT schema_system_name, object_id, count(*) FILTER (WHERE n > 1) AS repeated_names
  FROM (SELECT schema_system_name, object_id, object_fields, count(*) AS n
        FROM cur GROUP BY ALL)
  GROUP BY schema_system_name, object_id)
SELECT s.schema_system_name, s.object_id, s.object_name, s.fields, s.key_fields,
       p.position_ties, r.repeated_names
FROM s JOIN p USING (schema_system_name, object_id) JOIN r USING (schema_system_name, object_id)"""

CUSTOMER_TYPED_SNAPSHOT_SQL = """
SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
       CAST(credit_limit AS DOUBLE) AS credit_limit, balance, birth_date, signup_ts,
       is_active, notes
FROM customer_full"""

CUSTOMER_LENIENT_SNAPSHOT_SQL = """
WITH n AS (
  SELECT *, credit_limit IS NULL OR (isfinite(credit_limit) AND credit_limit = trunc(credit_limit)
            AND credit_limit >= -9223372036854775808.0 AND credit_limit < 9223372036854775808.0) AS fits
  FROM customer_new)
SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
       CASE WHEN fits THEN TRY_CAST(credit_limit AS BIGINT) END AS credit_limit, balance, birth_date,
       signup_ts, is_active, CASE WHEN NOT fits THEN 'credit_limit' END AS unconverted
FROM n"""

CUSTOMER_MANDATORY_REJECTS_SQL = r"""
WITH checked AS (
  SELECT customer_id, name, address, city, postcode, country_code, email, phone, segment,
         CAST(credit_limit AS DOUBLE) AS credit_limit, balance, birth_date, signup_ts,
         is_active, notes,
         concat_ws(',',
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN name IS NULL
                  OR regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
                THEN 'name' END,
           CASE WHEN segment IS NULL
                  OR regexp_replace(segment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
                THEN 'segment' END) AS missing
  FROM customer_new)
SELECT * FROM checked WHERE missing <> ''"""

CATALOG_SCHEMA_VERSIONS_SQL = """
WITH r AS (
  SELECT *, coalesce(start_date, DATE '0001-01-01') AS s, coalesce(end_date, DATE '9999-12-31') AS e
  FROM (SELECT DISTINCT * FROM field_catalog WHERE active_flag)),
v AS (SELECT * FROM r WHERE s < e),
d AS (SELECT DISTINCT schema_system_name, object_name, unnest([s, e]) AS a FROM v),
steps AS (SELECT *, lead(a) OVER (PARTITION BY schema_system_name, object_name ORDER BY a) AS b FROM d),
defs AS (
  SELECT schema_system_name, object_name, a, b,
         string_agg(object_fields || ' ' || object_data_type, ',' ORDER BY object_fields_order, object_fields, object_data_type) AS fields,
         string_agg(object_fields, ',' ORDER BY object_fields_order, object_fields, object_data_type) FILTER (is_pk) AS key_fields
  FROM steps JOIN v USING (schema_system_name, object_name) WHERE b IS NOT NULL AND s <= a AND b <= e GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(b) OVER w = a AND lag(fields) OVER w = fields AND lag(key_fields) OVER w IS NOT DISTINCT FROM key_fields
                 THEN 0 ELSE 1 END AS begins
  FROM defs WINDOW w AS (PARTITION BY schema_system_name, object_name ORDER BY a)),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY schema_system_name, object_name ORDER BY a) AS version FROM marked)
SELECT schema_system_name, object_name, nullif(min(a), DATE '0001-01-01') AS valid_from,
       nullif(max(b), DATE '9999-12-31') AS valid_to, fields, key_fields
FROM runs GROUP BY schema_system_name, object_name, version, fields, key_fields"""
