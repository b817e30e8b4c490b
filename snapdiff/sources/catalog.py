"""The field catalog: one row per field definition of a source object.

A definition says which columns an object has, in which order and with which
types, which of them form the key (``is_pk``), which are tracked for changes
(``is_cdc``) and which must be filled (``is_mandatory``), plus how the
object's files are laid out (format, delimiter, header flag, path). Rows are
valid over ``[start_date, end_date)``, a NULL bound being open, and only rows
with ``active_flag`` take part in a current definition.

Catalog-wide operators (filters, per-object aggregates) are plain DataFrame
plans. Only the definition of the one object a job runs on is collected to
the driver: one row per column that the job's plans will name anyway.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("source_type", T.StringType()),
        T.StructField("schema_system_name", T.StringType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("object_fields", T.StringType()),
        T.StructField("object_data_type", T.StringType()),
        T.StructField("is_pk", T.BooleanType()),
        T.StructField("is_cdc", T.BooleanType()),
        T.StructField("is_mandatory", T.BooleanType()),
        T.StructField("file_delimiter", T.StringType()),
        T.StructField("is_file_header", T.BooleanType()),
        T.StructField("active_flag", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("comments", T.StringType()),
        T.StructField("object_fields_order", T.IntegerType()),
        T.StructField("file_path", T.StringType()),
    ]
)


class CatalogError(ValueError):
    """A catalog definition cannot drive a job."""


def conform_catalog(rows: DataFrame) -> DataFrame:
    """Select the catalog's 17 columns, by name (any case), cast to their types."""
    by_lower = {c.lower(): c for c in rows.columns}
    missing = [f.name for f in CATALOG_SCHEMA.fields if f.name not in by_lower]
    if missing:
        raise CatalogError(f"catalog rows lack column(s) {missing}")
    return rows.select(
        [F.col(f"`{by_lower[f.name]}`").cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields]
    )


def read_catalog_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read the catalog table over JDBC and conform it to ``CATALOG_SCHEMA``.

    Credentials travel only in ``properties``; they are neither stored nor
    logged. Filters applied afterwards are pushed to the database.
    """
    return conform_catalog(spark.read.jdbc(url, table, properties=properties or {}))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def valid_on(catalog: DataFrame, date: str | dt.date) -> DataFrame:
    """Definitions valid on ``date``: ``start_date <= date < end_date``, NULL open.

    ``active_flag`` is not considered; a row ending before it starts is never
    valid.
    """
    d = F.lit(_as_date(date))
    return catalog.where(
        (F.col("start_date").isNull() | (F.col("start_date") <= d))
        & (F.col("end_date").isNull() | (d < F.col("end_date")))
    )


def active_fields(catalog: DataFrame, system: str, object_name: str) -> DataFrame:
    """Active rows of one object; names compare exactly, dates are ignored."""
    return catalog.where(
        (F.col("schema_system_name") == system)
        & (F.col("object_name") == object_name)
        & F.col("active_flag")
    )


def current_rows(catalog: DataFrame, date: str | dt.date) -> DataFrame:
    """Active definitions valid on ``date``, exact repeated rows once."""
    return valid_on(catalog.where(F.col("active_flag")), date).dropDuplicates()


def current_definition(
    catalog: DataFrame, system: str, object_name: str, date: str | dt.date
) -> DataFrame:
    """One object's active definition valid on ``date``, exact repeats once."""
    return current_rows(active_fields(catalog, system, object_name), date)


def field_order(catalog: DataFrame) -> DataFrame:
    """Each object's active fields joined by ',' in column order.

    Ties in ``object_fields_order`` break by field name in code-point order.
    One aggregate per object; the collected list per object is bounded by the
    object's width, not by the data.
    """
    active = catalog.where(F.col("active_flag")).dropDuplicates()
    ordered = F.array_sort(F.collect_list(F.struct("object_fields_order", "object_fields")))
    return active.groupBy("schema_system_name", "object_name").agg(
        F.array_join(F.transform(ordered, lambda x: x["object_fields"]), ",").alias("fields")
    )


def catalog_audit(catalog: DataFrame, date: str | dt.date) -> DataFrame:
    """Per object's current definition: size, key fields, tied positions, repeated names."""
    cur = current_rows(catalog, date)
    obj = ["schema_system_name", "object_id"]
    summary = cur.groupBy(*obj).agg(
        F.min("object_name").alias("object_name"),
        F.count(F.lit(1)).alias("fields"),
        F.count(F.when(F.col("is_pk"), 1)).alias("key_fields"),
    )

    def held_twice(col: str, name: str) -> DataFrame:
        per_value = cur.groupBy(*obj, col).agg(F.count(F.lit(1)).alias("_n"))
        return per_value.groupBy(*obj).agg(F.count(F.when(F.col("_n") > 1, 1)).alias(name))

    return (
        summary.join(held_twice("object_fields_order", "position_ties"), obj)
        .join(held_twice("object_fields", "repeated_names"), obj)
        .select(*obj, "object_name", "fields", "key_fields", "position_ties", "repeated_names")
    )


def schema_versions(catalog: DataFrame) -> DataFrame:
    """Every version of each object's definition with the period in which it holds.

    Uses active rows, exact repeats once. ``fields`` lists names and types in
    column order, ``key_fields`` the key's names; a period lasts as long as both
    stay the same without a gap. ``valid_from`` and ``valid_to`` (exclusive) are
    NULL where open. The rows of an object are compared with its own dates only,
    so the work follows the catalog's size, not that of the data it describes.
    """
    obj = ["schema_system_name", "object_name"]
    day = lambda name, bound: F.coalesce(F.unix_date(name), F.lit(bound))
    first, last = -(1 << 31), (1 << 31) - 1
    rows = (catalog.where("active_flag").dropDuplicates()
            .withColumn("starts", day("start_date", first)).withColumn("ends", day("end_date", last)).where("starts < ends"))
    dates = rows.select(*obj, F.explode(F.array("starts", "ends")).alias("from")).distinct()
    steps = dates.withColumn("to", F.lead("from").over(Window.partitionBy(*obj).orderBy("from"))).where("`to` is not null")
    text = lambda values, show: F.array_join(F.transform(F.array_sort(values), show), ",")
    column = F.struct("object_fields_order", "object_fields", "object_data_type")
    name = lambda x: x["object_fields"]
    defined = (steps.join(rows, obj).where((F.col("starts") <= F.col("from")) & (F.col("to") <= F.col("ends")))
               .groupBy(*obj, "from", "to").agg(
                   text(F.collect_list(column), lambda x: F.concat(name(x), F.lit(" "), x["object_data_type"])).alias("fields"),
                   F.when(F.max(F.col("is_pk")), text(F.collect_list(F.when(F.col("is_pk"), column)), name)).alias("key_fields")))
    ordered = Window.partitionBy(*obj).orderBy("from")
    before = lambda name: F.lag(name).over(ordered)
    goes_on = F.col("from").eqNullSafe(before("to")) & F.col("fields").eqNullSafe(before("fields")) & F.col("key_fields").eqNullSafe(before("key_fields"))
    numbered = defined.withColumn("begins", (~goes_on).cast("int")).withColumn("version", F.sum("begins").over(ordered))
    date = lambda value, bound: F.when(value != bound, F.date_from_unix_date(value))
    return numbered.groupBy(*obj, "version", "fields", "key_fields").agg(F.min("from").alias("from"), F.max("to").alias("to")).select(
        *obj, date(F.col("from"), first).alias("valid_from"), date(F.col("to"), last).alias("valid_to"), "fields", "key_fields")


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "text": T.StringType(),
    "varchar": T.StringType(),
    "char": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "real": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def parse_type(text: str) -> T.DataType:
    """Spark type for a declared type name, Spark's or a database vendor's.

    ``VARCHAR(40)`` and ``char(n)`` are strings, ``numeric(p,s)`` and
    ``number(p,s)`` decimals; anything else goes through Spark's DDL parser.
    """
    t = text.strip().lower()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    m = re.fullmatch(r"(?:var)?char\s*\(\s*\d+\s*\)|character varying\s*\(\s*\d+\s*\)", t)
    if m:
        return T.StringType()
    m = re.fullmatch(r"(?:decimal|numeric|number)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2) or 0))
    if t in ("decimal", "numeric"):
        return T.DecimalType(10, 0)
    try:
        return T.DataType.fromDDL(t)
    except Exception as exc:
        raise CatalogError(f"unknown declared type {text!r}") from exc


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type_text: str
    dtype: T.DataType
    position: int
    is_pk: bool
    is_cdc: bool
    is_mandatory: bool


@dataclass(frozen=True)
class ObjectSpec:
    """A source object's current definition, as a job needs it."""

    system: str
    name: str
    fields: tuple[FieldSpec, ...]
    source_type: str
    delimiter: str | None
    header: bool
    path: str | None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.fields if f.is_pk]

    @property
    def tracked(self) -> list[str]:
        return [f.name for f in self.fields if f.is_cdc]

    @property
    def mandatory(self) -> list[str]:
        return [f.name for f in self.fields if f.is_mandatory]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype) for f in self.fields])

    @property
    def format(self) -> str:
        return self.source_type.strip().lower()

    def require_keys(self) -> list[str]:
        if not self.keys:
            raise CatalogError(f"object {self.system}/{self.name} has no key field (is_pk)")
        return self.keys


def object_spec(
    catalog: DataFrame, system: str, object_name: str, date: str | dt.date
) -> ObjectSpec:
    """Collect one object's current definition, ordered by position then name."""
    rows = (
        current_definition(catalog, system, object_name, date)
        .orderBy("object_fields_order", "object_fields")
        .collect()
    )
    if not rows:
        raise CatalogError(f"no current definition of {system}/{object_name} on {date}")
    names = [r["object_fields"] for r in rows]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise CatalogError(f"{system}/{object_name} defines field(s) {repeated} more than once")
    fields = tuple(
        FieldSpec(
            name=r["object_fields"],
            type_text=r["object_data_type"],
            dtype=parse_type(r["object_data_type"]),
            position=r["object_fields_order"],
            is_pk=bool(r["is_pk"]),
            is_cdc=bool(r["is_cdc"]),
            is_mandatory=bool(r["is_mandatory"]),
        )
        for r in rows
    )
    first = rows[0]
    return ObjectSpec(
        system=system,
        name=object_name,
        fields=fields,
        source_type=first["source_type"],
        delimiter=first["file_delimiter"],
        header=bool(first["is_file_header"]),
        path=next((r["file_path"] for r in rows if r["file_path"] is not None), None),
    )


def conform_to_spec(snapshot: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Declared fields only, in declared order, cast to declared types.

    Undeclared columns are dropped and values are not trimmed. A value that
    cannot be converted fails the job (ANSI casts), rather than becoming NULL.
    """
    missing = [c for c in spec.columns if c not in snapshot.columns]
    if missing:
        raise CatalogError(f"snapshot lacks declared field(s) {missing}")
    cols = []
    for f in spec.fields:
        col = F.col(f"`{f.name}`")
        if snapshot.schema[f.name].dataType != f.dtype:
            col = strict_cast(col, f.dtype, f.name)
        cols.append(col.alias(f.name))
    return snapshot.select(cols)


def conform_leniently(snapshot: DataFrame, spec: ObjectSpec, unconverted_col: str = "unconverted") -> DataFrame:
    """Like ``conform_to_spec``, but blank what a declared type cannot hold exactly.

    Nothing is rounded or cut: 750.0 becomes the integer 750, and 1500.5 becomes
    NULL. ``unconverted_col`` names the fields blanked in a row, joined by ',' in
    declared order; it is NULL when there are none.
    """
    missing = [c for c in spec.columns if c not in snapshot.columns]
    if missing:
        raise CatalogError(f"snapshot lacks declared field(s) {missing}")
    if unconverted_col in spec.columns:
        raise CatalogError(f"{unconverted_col!r} is a declared field; choose another unconverted_col")
    cols, blanked = [], []
    for f in spec.fields:
        col, source = F.col(f"`{f.name}`"), snapshot.schema[f.name].dataType
        if source != f.dtype:
            converted = exact_cast(col, source, f.dtype)
            blanked.append(F.when(col.isNotNull() & converted.isNull(), F.lit(f.name)))
            col = converted
        cols.append(col.alias(f.name))
    names = F.nullif(F.concat_ws(",", *blanked), F.lit("")) if blanked else F.lit(None).cast("string")
    return snapshot.select(*cols, names.alias(unconverted_col))


def exact_cast(col, source: T.DataType, dtype: T.DataType):
    """``col`` as ``dtype`` where that loses nothing, else NULL.

    A value fits when converting it back gives it again. Text has many
    spellings of one number, so it is compared as the widest decimal instead.
    """
    converted = col.try_cast(dtype)
    if isinstance(source, T.StringType):
        if not isinstance(dtype, T.DecimalType):
            return converted
        wide = T.DecimalType(38, 38 - dtype.precision + dtype.scale)
        return F.when(col.try_cast(wide) == converted.cast(wide), converted)
    fits = converted.try_cast(source) == col
    floating = (T.FloatType, T.DoubleType)
    if isinstance(source, floating) and isinstance(dtype, (T.IntegerType, T.LongType)):
        # 2^31 and 2^63 are cut to the largest integer, which then reads back as the same float
        largest = 2**31 - 1 if isinstance(dtype, T.IntegerType) else 2**63 - 1
        if isinstance(source, T.FloatType) or isinstance(dtype, T.LongType):
            fits = fits & (converted != F.lit(largest))
    elif isinstance(source, (T.IntegerType, T.LongType)) and isinstance(dtype, floating):
        largest = 2**31 - 1 if isinstance(source, T.IntegerType) else 2**63 - 1
        if isinstance(dtype, T.FloatType) or isinstance(source, T.LongType):
            fits = fits & (col != F.lit(largest))
    return F.when(fits, converted)


def strict_cast(col, dtype: T.DataType, name: str):
    """Cast that fails the job on a value it cannot convert, whatever the ANSI setting."""
    converted = col.try_cast(dtype)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {name} value '"), col.cast("string"), F.lit(f"' to {dtype.simpleString()}"))),
    ).otherwise(converted)
