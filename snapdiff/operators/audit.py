"""Checks on snapshots and changelogs: key audit, change counts, schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.compare import any_null, keys_equal, none_null
from snapdiff.operators.diff import DELETE, INSERT, UPDATE, quote


def row_digest(rows: DataFrame) -> list[Column]:
    """Two 64-bit numbers that are the same for equal rows only, NULL counting as a value."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    values = [F.to_json(quote(f.name)) if isinstance(f.dataType, nested) else F.col(quote(f.name)) for f in rows.schema]
    missing = [F.col(quote(name)).isNull() for name in rows.columns]
    return [F.xxhash64(F.lit(seed), *values, *missing) for seed in (1, 2)]


def key_audit(snapshot: DataFrame, keys: Sequence[str], side: str | None = None) -> DataFrame:
    """Key values that are NULL or occur in more than one row.

    ``rows`` counts the key's rows and ``distinct_rows`` its different rows over
    all of the snapshot's columns (NULL equal to NULL; NULL keys form one
    group per NULL pattern).

    Rows are shuffled as their key and a 128-bit digest, exact copies combined
    inside each task first; wide columns never leave the task that reads them.
    """
    kcols = [F.col(quote(k)) for k in keys]
    copies = (
        snapshot.select(*kcols, *[d.alias(f"_d{i}") for i, d in enumerate(row_digest(snapshot))])
        .groupBy(*kcols, "_d0", "_d1")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_key = copies.groupBy(*kcols).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where((F.col("rows") > 1) | any_null(kcols))
    cols = kcols + [F.col("rows"), F.col("distinct_rows")]
    if side is not None:
        cols.insert(0, F.lit(side).alias("side"))
    return per_key.select(cols)


def key_audit_both(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``key_audit`` of both snapshots, labelled ``old`` and ``new``."""
    return key_audit(old, keys, "old").unionByName(key_audit(new, keys, "new"))


def change_summary(changelog: DataFrame, op_col: str = "cdc") -> DataFrame:
    """Number of changelog rows per change type present."""
    return changelog.groupBy(op_col).agg(F.count(F.lit(1)).alias("rows"))


def change_counts_by(changelog: DataFrame, by: Sequence[str], op_col: str = "cdc") -> DataFrame:
    """Number of changelog rows per group and change type.

    A plain grouped count: partial counts are combined inside each task before
    the shuffle, so a hot group (one store holding a large share of the rows)
    sends one row per task, not its rows.
    """
    return changelog.groupBy(*[F.col(quote(c)) for c in by], F.col(op_col)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_by(
    rows: DataFrame,
    by: str,
    of: Sequence[str],
    name: str = "approx_distinct",
    bits: int = 14,
) -> DataFrame:
    """Estimated number of distinct ``of`` tuples per ``by`` value (HyperLogLog sketches).

    With 14 bits the standard error is below 1%. Each tuple is counted as one
    text in which every value carries its length, so that NULLs count as values
    and no two tuples look alike.
    """
    text = lambda c: F.col(quote(c)).cast("string")
    encoded = F.concat(*[F.coalesce(F.concat(F.length(text(c)), F.lit(":"), text(c)), F.lit("-")) for c in of])
    return rows.groupBy(F.col(quote(by))).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(encoded, bits)).cast("double").alias(name)
    )


def apply_changelog(
    old: DataFrame, changelog: DataFrame, keys: Sequence[str], op_col: str = "cdc"
) -> DataFrame:
    """Rebuild the new snapshot from the old one and the changelog.

    Old rows with a NULL key, or whose key has a ``U`` or ``D`` row, are
    dropped; the ``U`` and ``I`` rows are added without the change-type
    column. For snapshots with unique non-NULL keys and an exact comparison the
    result equals the new snapshot.
    """
    keys = list(keys)
    columns = [c for c in changelog.columns if c != op_col]
    types = {f.name: f.dataType for f in changelog.schema.fields}
    base = old.select(
        [
            (F.col(quote(c)) if old.schema[c].dataType == types[c] else F.col(quote(c)).cast(types[c])).alias(c)
            for c in columns
        ]
    )
    base = base.where(none_null([F.col(quote(k)) for k in keys]))
    changed = (
        changelog.where(F.col(op_col).isin(UPDATE, DELETE))
        .select([F.col(quote(k)).alias(f"_k{i}") for i, k in enumerate(keys)])
        .dropDuplicates()
    )
    kept = base.join(
        changed,
        keys_equal([base[quote(k)] for k in keys], [changed[f"_k{i}"] for i in range(len(keys))]),
        "left_anti",
    )
    added = changelog.where(F.col(op_col).isin(UPDATE, INSERT)).select([F.col(quote(c)) for c in columns])
    return kept.union(added)


_SCHEMA_COMPARE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("old_type", T.StringType()),
        T.StructField("new_type", T.StringType()),
        T.StructField("old_position", T.IntegerType()),
        T.StructField("new_position", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_compare(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """Columns added, removed, moved or retyped between two snapshots.

    Works on the schemas only (no data is read): one row per column name, old
    columns first in their order, then new-only columns in theirs.
    """
    old_f = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(old.schema.fields)}
    new_f = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(new.schema.fields)}
    rows = []
    for name in list(old_f) + [c for c in new_f if c not in old_f]:
        op, ot = old_f.get(name, (None, None))
        np_, nt = new_f.get(name, (None, None))
        if op is None:
            status = "added"
        elif np_ is None:
            status = "removed"
        elif ot != nt:
            status = "retyped"
        elif op != np_:
            status = "moved"
        else:
            status = "same"
        rows.append((name, ot, nt, op, np_, status))
    return spark.createDataFrame(rows, _SCHEMA_COMPARE)


def null_key_rows(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any key column."""
    return snapshot.where(any_null([F.col(quote(k)) for k in keys]))
