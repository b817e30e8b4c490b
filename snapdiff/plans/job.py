"""File-to-file change-data-capture jobs.

``run_cdc_job`` reads an old and a new snapshot from delimited files, diffs
them and writes the changelog as delimited files. ``run_catalog_cdc_job`` does
the same with everything (fields, types, keys, tracked and required columns,
delimiter, header flag) taken from the field catalog, and quarantines rows
that lack a required field.

Both refuse to run, before writing anything, when an output path exists, so a
stopped run is retried into a fresh path rather than over partial output; the
diff is deterministic, so the retry writes the same rows. Each input is parsed
once into parquet under the shared checkpoint folder and diffed from there.
Each job returns the
changelog as written, read back from the files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.compare import keys_equal
from snapdiff.operators.diff import SnapshotPair, quote
from snapdiff.operators.quality import mandatory_check
from snapdiff.sources.catalog import ObjectSpec, conform_to_spec, current_rows, object_spec
from snapdiff.sources.csv import LOSSLESS, read_delimited, write_delimited
from snapdiff.sources.tables import parsed_once, path_exists


@dataclass(frozen=True)
class JobSpec:
    """Where a snapshot diff reads and writes, and how.

    ``old_schema`` / ``new_schema`` give the snapshots' types (bound by header
    name when the files have a header, by position otherwise); without them
    types are inferred, at the cost of an extra pass over each file.
    """

    old_path: str
    new_path: str
    output_path: str
    keys: tuple[str, ...] | str
    old_schema: T.StructType | None = None
    new_schema: T.StructType | None = None
    sep: str = ","
    header: bool = True
    output_sep: str = ","
    output_header: bool = True
    single_file: bool = False
    trim: bool = True
    tracked: tuple[str, ...] | None = None
    op_col: str = "cdc"
    options: Mapping[str, str] = field(default_factory=lambda: dict(LOSSLESS))


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    existing = [p for p in paths if p and path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output path(s) already exist: {existing}")


def read_changelog(
    spark: SparkSession, path: str, schema: T.StructType, sep: str, header: bool, options
) -> DataFrame:
    """Read a written changelog back with its schema."""
    return read_delimited(spark, path, schema, sep=sep, header=header, options=options)


def adopt_inferred_types(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give a side's text column the other side's type when it holds no value.

    Type inference reads an empty file, or a column that is NULL throughout,
    as text; such a column then takes the type inferred on the other side
    instead of clashing with it. Only columns whose inferred types differ are
    checked (one small job each).
    """
    def adopt(side: DataFrame, other: DataFrame) -> DataFrame:
        other_types = {f.name: f.dataType for f in other.schema.fields}
        cols = []
        for f in side.schema.fields:
            col = F.col(quote(f.name))
            target = other_types.get(f.name)
            if (
                target is not None
                and isinstance(f.dataType, T.StringType)
                and not isinstance(target, T.StringType)
                and not side.where(col.isNotNull()).limit(1).take(1)
            ):
                col = F.lit(None).cast(target).alias(f.name)
            cols.append(col)
        return side.select(cols)

    return adopt(old, new), adopt(new, old)


def run_cdc_job(spark: SparkSession, spec: JobSpec) -> DataFrame:
    """Read both snapshots, diff them on ``spec.keys``, write and return the changelog."""
    _refuse_existing(spark, spec.output_path)
    old, new = (
        parsed_once(read_delimited(spark, path, schema, sep=spec.sep, header=spec.header, options=spec.options), purpose)
        for path, schema, purpose in (
            (spec.old_path, spec.old_schema, "old-snapshot"), (spec.new_path, spec.new_schema, "new-snapshot"))
    )
    if spec.old_schema is None or spec.new_schema is None:
        old, new = adopt_inferred_types(old, new)
    pair = SnapshotPair(old, new, snapshot_keys(spec.keys), trim=spec.trim, tracked=spec.tracked)
    changelog = pair.changelog(spec.op_col)
    write_delimited(
        changelog,
        spec.output_path,
        sep=spec.output_sep,
        header=spec.output_header,
        single_file=spec.single_file,
        options=spec.options,
    )
    return read_changelog(
        spark, spec.output_path, changelog.schema, spec.output_sep, spec.output_header, spec.options
    )


def read_object_snapshot(
    spark: SparkSession,
    spec: ObjectSpec,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a snapshot the way its catalog definition describes it.

    Delimited files use the catalog's delimiter and header flag: with a
    header, columns bind by name (undeclared columns are read as text and
    then dropped); without one, the declared fields bind in order. Parquet is
    read as it is. The result is conformed to the declared fields and types.
    Without ``path`` the files are those that the catalog names.
    """
    path = path or spec.path
    if not path:
        raise ValueError(f"{spec.system}/{spec.name}: no path given and none in the catalog")
    fmt = spec.format
    if fmt == "parquet":
        return conform_to_spec(spark.read.parquet(path), spec)
    if fmt != "csv":
        raise ValueError(f"{spec.system}/{spec.name}: cannot read source type {spec.source_type!r} from files")
    sep = spec.delimiter if spec.delimiter else ","
    raw = read_delimited(spark, path, spec.schema, sep=sep, header=spec.header, options=options)
    return conform_to_spec(raw, spec)


@dataclass(frozen=True)
class CatalogJobSpec:
    """A catalog-driven diff: which object, on which day, from where to where."""

    system: str
    object_name: str
    run_date: str | dt.date
    old_path: str
    new_path: str
    output_path: str
    quarantine_path: str
    single_file: bool = False
    options: Mapping[str, str] = field(default_factory=lambda: dict(LOSSLESS))


def run_catalog_cdc_job(spark: SparkSession, catalog: DataFrame, job: CatalogJobSpec) -> DataFrame:
    """Diff an object's snapshots entirely as its current catalog definition says.

    Rows lacking a required field are rejected on both sides and written to
    the quarantine with the names of their missing fields; their keys are
    removed from both sides, so a rejected row can never look like a delete.
    The changelog tracks only the ``is_cdc`` fields and is written with the
    catalog's delimiter and a header.
    """
    _refuse_existing(spark, job.output_path, job.quarantine_path)
    spec = object_spec(catalog, job.system, job.object_name, job.run_date)
    keys = spec.require_keys()
    old = parsed_once(read_object_snapshot(spark, spec, job.old_path, job.options), "old-snapshot")
    new = parsed_once(read_object_snapshot(spark, spec, job.new_path, job.options), "new-snapshot")
    old_ok, old_bad = mandatory_check(old, spec.mandatory)
    new_ok, new_bad = mandatory_check(new, spec.mandatory)
    quarantine = old_bad.withColumn("side", F.lit("old")).unionByName(new_bad.withColumn("side", F.lit("new")))
    rejected_keys = quarantine.select(
        [F.col(quote(k)).alias(f"_r{i}") for i, k in enumerate(keys)]
    ).dropDuplicates()

    def without_rejected(side: DataFrame) -> DataFrame:
        cond = keys_equal([side[quote(k)] for k in keys], [rejected_keys[f"_r{i}"] for i in range(len(keys))])
        return side.join(rejected_keys, cond, "left_anti")

    changelog = SnapshotPair(without_rejected(old_ok), without_rejected(new_ok), keys, tracked=spec.tracked).changelog()
    sep = spec.delimiter if spec.delimiter else ","
    write_delimited(quarantine, job.quarantine_path, sep=sep, header=True, options=job.options)
    write_delimited(changelog, job.output_path, sep=sep, header=True, single_file=job.single_file, options=job.options)
    return read_changelog(spark, job.output_path, changelog.schema, sep, True, job.options)


def snapshot_keys(keys: Sequence[str] | str) -> tuple[str, ...]:
    """A key list from a sequence or a comma-separated string."""
    if isinstance(keys, str):
        keys = [k.strip() for k in keys.split(",")]
    return tuple(keys)


def run_catalog_jobs(spark: SparkSession, catalog: DataFrame, run_date: str | dt.date, landing_root: str, output_root: str,
                     old: str = "old", new: str = "new", at_once: int = 4) -> DataFrame:
    """Diff every catalog object whose snapshots have landed and report its changes.

    An object's snapshots lie in the folders ``old`` and ``new`` of its catalog
    path below ``landing_root``; objects without both are passed over. Each one
    goes through :func:`run_catalog_cdc_job`, with its changelog and quarantine
    under ``output_root``. Several run at once, so that small objects do not
    leave the cluster idle.

    Returns ``schema_system_name``, ``object_name``, ``cdc`` and ``rows`` for
    each kind of change that an object has.
    """
    objects = (current_rows(catalog, run_date).where("file_path is not null").groupBy("schema_system_name", "object_name")
               .agg(F.min("file_path").alias("path")).orderBy("schema_system_name", "object_name").collect())  # one row per object

    def run(entry: Row) -> list[tuple]:
        system, name, path = entry
        landed = f"{landing_root.rstrip('/')}/{path.strip('/')}"
        if not all(path_exists(spark, f"{landed}/{side}") for side in (old, new)):
            return []
        target = f"{output_root.rstrip('/')}/{path.strip('/')}"
        changes = run_catalog_cdc_job(spark, catalog, CatalogJobSpec(
            system, name, run_date, f"{landed}/{old}", f"{landed}/{new}", f"{target}/changelog", f"{target}/quarantine"))
        return [(system, name, row["cdc"], row["count"]) for row in changes.groupBy("cdc").count().collect()]

    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(run), objects))
    return spark.createDataFrame([row for rows in found for row in rows],
                                 "schema_system_name string, object_name string, cdc string, rows bigint")
