"""Delimited files, file-to-file jobs and the field catalog, on small built inputs."""

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from snapdiff.operators.quality import mandatory_check
from snapdiff.plans.job import CatalogJobSpec, JobSpec, run_catalog_cdc_job, run_cdc_job
from snapdiff.sources.catalog import (
    CATALOG_SCHEMA,
    CatalogError,
    catalog_audit,
    conform_catalog,
    conform_to_spec,
    field_order,
    object_spec,
    parse_type,
    valid_on,
)
from snapdiff.sources.csv import header_columns, read_delimited, write_delimited


def bag(df):
    return Counter(tuple(r) for r in df.collect())


AWKWARD = "k bigint, s string, t timestamp, d decimal(18,2), b boolean, day date"


def awkward_rows():
    # Made-up values chosen to break naive CSV handling.
    return [
        (1, "", dt.datetime(2020, 1, 1, 1, 2, 3, 456789), decimal.Decimal("-1.50"), True, dt.date(1900, 1, 1)),
        (2, None, None, None, None, None),
        (3, ' padded\t"quoted", comma ', dt.datetime(1999, 12, 31, 23, 59, 59, 1), decimal.Decimal("0.00"), False, dt.date(2026, 4, 30)),
        (4, "line\nbreak\r\n", None, decimal.Decimal("12345678.90"), None, None),
        (None, "\\", None, None, None, None),
        (None, "\\", None, None, None, None),
    ]


def test_lossless_round_trip(spark, scratch):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    assert bag(read_delimited(spark, path, df.schema)) == bag(df)


def test_reordered_header_binds_by_name(spark, scratch):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch, "reordered")
    write_delimited(df.select("day", "s", "k", "b", "d", "t"), path)
    assert header_columns(spark, path) == ["day", "s", "k", "b", "d", "t"]
    back = read_delimited(spark, path, df.schema)
    assert back.columns == df.columns
    assert bag(back) == bag(df)


def test_headerless_pipe_files_bind_by_position(spark, scratch):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch, "psv")
    write_delimited(df, path, sep="|", header=False)
    assert bag(read_delimited(spark, path, df.schema, sep="|", header=False)) == bag(df)


def test_single_file_sink_and_empty_output(spark, scratch):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    one = os.path.join(scratch, "one")
    write_delimited(df.repartition(4), one, single_file=True)
    assert len(glob.glob(os.path.join(one, "part-*"))) == 1
    empty = os.path.join(scratch, "empty")
    write_delimited(df.where("k > 100"), empty, single_file=True)
    parts = glob.glob(os.path.join(empty, "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).read() == "k,s,t,d,b,day\n"


def test_existing_output_is_refused_and_untouched(spark, scratch):
    df = spark.createDataFrame(awkward_rows(), AWKWARD)
    path = os.path.join(scratch, "exists")
    os.makedirs(path)
    marker = os.path.join(path, "keep.txt")
    open(marker, "w").write("x")
    with pytest.raises(Exception):
        write_delimited(df, path)
    assert os.listdir(path) == ["keep.txt"]


READINGS = "sensor int, place string, state string"


def stage(spark, scratch, name, data, schema=READINGS, **kw):
    path = os.path.join(scratch, name)
    write_delimited(spark.createDataFrame(data, schema), path, **kw)
    return path


def test_file_to_file_job(spark, scratch):
    # Made-up sensors.
    old = stage(spark, scratch, "before", [(5, "roof", "on"), (6, "yard, north", "off"), (9, 'cellar "2"', "on"), (12, None, "on")])
    new = stage(spark, scratch, "after", [(12, "gate", "on"), (5, "roof", "on"), (9, 'cellar "2"', None)])
    schema = T.StructType.fromDDL(READINGS)
    spec = JobSpec(old, new, os.path.join(scratch, "cdc"), ("sensor",), schema, schema, single_file=True)
    out = run_cdc_job(spark, spec)
    assert out.columns == ["sensor", "place", "state", "cdc"]
    assert bag(out) == Counter([(6, "yard, north", "off", "D"), (9, 'cellar "2"', None, "U"), (12, "gate", "on", "U")])
    with pytest.raises(FileExistsError):
        run_cdc_job(spark, spec)


def test_job_with_no_changes_writes_a_header_only_file(spark, scratch):
    old = stage(spark, scratch, "a", [(1, "x", "y")])
    new = stage(spark, scratch, "b", [(1, "x ", "y")])
    schema = T.StructType.fromDDL(READINGS)
    out_path = os.path.join(scratch, "none")
    out = run_cdc_job(spark, JobSpec(old, new, out_path, ("sensor",), schema, schema, single_file=True))
    assert out.count() == 0
    parts = glob.glob(os.path.join(out_path, "part-*"))
    assert [open(p).read() for p in parts] == ["sensor,place,state,cdc\n"]


def test_job_infers_types_without_a_schema(spark, scratch):
    old = stage(spark, scratch, "a", [(1, "x", "y"), (2, "p", "q")])
    new = stage(spark, scratch, "b", [(1, "x", "z")])
    out = run_cdc_job(spark, JobSpec(old, new, os.path.join(scratch, "c"), ("sensor",)))
    assert sorted((r.sensor, r.cdc) for r in out.collect()) == [(1, "U"), (2, "D")]


def test_job_with_an_empty_inferred_side(spark, scratch):
    old = stage(spark, scratch, "a", [(1, "x", "y"), (2, "p", "q")])
    new = stage(spark, scratch, "b", [], READINGS)
    out = run_cdc_job(spark, JobSpec(old, new, os.path.join(scratch, "c"), ("sensor",)))
    assert sorted((r.sensor, r.cdc) for r in out.collect()) == [(1, "D"), (2, "D")]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("bigint", T.LongType()),
        ("Int", T.IntegerType()),
        ("VARCHAR(40)", T.StringType()),
        ("varchar(255)", T.StringType()),
        ("numeric(10,4)", T.DecimalType(10, 4)),
        ("decimal(18,2)", T.DecimalType(18, 2)),
        ("TIMESTAMP", T.TimestampType()),
        ("timestamp_ntz", T.TimestampNTZType()),
        ("float", T.FloatType()),
        (" date ", T.DateType()),
    ],
)
def test_declared_types(text, expected):
    assert parse_type(text) == expected


def test_unknown_declared_type_is_an_error():
    with pytest.raises(CatalogError):
        parse_type("geometry(point)")


def catalog_rows(spark, rows):
    defaults = dict(
        source_type="csv", schema_system_name="SALES", file_delimiter=",", is_file_header=True,
        active_flag=True, start_date=dt.date(2020, 1, 1), end_date=None, comments=None, file_path=None,
        is_cdc=False, is_mandatory=False,
    )
    full = [{**defaults, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in CATALOG_SCHEMA.fields) for r in full], CATALOG_SCHEMA)


def customer_catalog(spark):
    # A made-up catalog: one object with a retired field, a planned field and a repeat.
    base = dict(object_id=1, object_name="customer")
    return catalog_rows(spark, [
        dict(base, object_fields="c_name", object_data_type="string", is_pk=False, is_mandatory=True, object_fields_order=2),
        dict(base, object_fields="c_custkey", object_data_type="bigint", is_pk=True, is_mandatory=True, object_fields_order=1),
        dict(base, object_fields="c_acctbal", object_data_type="double", is_pk=False, is_cdc=True, object_fields_order=4),
        dict(base, object_fields="c_nationkey", object_data_type="int", is_pk=False, object_fields_order=3),
        dict(base, object_fields="c_mktsegment", object_data_type="string", is_pk=False, is_mandatory=True,
             object_fields_order=5, start_date=dt.date(2022, 1, 1)),
        dict(base, object_fields="c_fax", object_data_type="string", is_pk=False, object_fields_order=6,
             active_flag=False, end_date=dt.date(2022, 1, 1)),
        dict(base, object_fields="c_name", object_data_type="string", is_pk=False, is_mandatory=True, object_fields_order=2),
        dict(object_id=4, object_name="customer", schema_system_name="ARCHIVE", object_fields="c_name",
             object_data_type="string", is_pk=True, object_fields_order=1),
        dict(object_id=9, object_name="nokey", object_fields="a", object_data_type="int", is_pk=False,
             object_fields_order=1),
        dict(object_id=9, object_name="nokey", object_fields="b", object_data_type="int", is_pk=False,
             object_fields_order=1, start_date=None),
        dict(object_id=9, object_name="backwards", object_fields="z", object_data_type="int", is_pk=False,
             object_fields_order=1, start_date=dt.date(2030, 1, 1), end_date=dt.date(2020, 1, 1)),
    ])


def test_object_spec_orders_fields_and_flags(spark):
    spec = object_spec(customer_catalog(spark), "SALES", "customer", "2023-06-01")
    assert spec.columns == ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
    assert spec.keys == ["c_custkey"]
    assert spec.tracked == ["c_acctbal"]
    assert spec.mandatory == ["c_custkey", "c_name", "c_mktsegment"]
    before = object_spec(customer_catalog(spark), "SALES", "customer", "2021-06-01")
    assert "c_mktsegment" not in before.columns


def test_object_without_key_is_an_error(spark):
    spec = object_spec(customer_catalog(spark), "SALES", "nokey", "2023-06-01")
    with pytest.raises(CatalogError, match="no key"):
        spec.require_keys()


def test_valid_on_treats_null_bounds_as_open(spark):
    names = {r.object_fields for r in valid_on(customer_catalog(spark), "2021-06-01").collect()}
    assert "c_fax" in names and "b" in names and "z" not in names and "c_mktsegment" not in names


def test_field_order_and_audit(spark):
    cat = customer_catalog(spark)
    orders = {(r.schema_system_name, r.object_name): r.fields for r in field_order(cat).collect()}
    assert orders[("SALES", "customer")] == "c_custkey,c_name,c_nationkey,c_acctbal,c_mktsegment"
    assert orders[("SALES", "nokey")] == "a,b"
    audit = {(r.schema_system_name, r.object_id): r for r in catalog_audit(cat, "2023-06-01").collect()}
    assert audit[("SALES", 9)].key_fields == 0
    assert audit[("SALES", 9)].position_ties == 1
    assert audit[("SALES", 1)].fields == 5


def test_conform_to_spec_fails_on_unconvertible_values(spark):
    spec = object_spec(customer_catalog(spark), "SALES", "customer", "2023-06-01")
    rows = spark.createDataFrame(
        [("7", "n", "1", "oops", "S")], "c_custkey string, c_name string, c_nationkey string, c_acctbal string, c_mktsegment string"
    )
    with pytest.raises(Exception, match="cannot convert c_acctbal"):
        conform_to_spec(rows, spec).collect()


def test_conform_catalog_accepts_database_column_case(spark):
    cat = customer_catalog(spark)
    shouted = cat.select([cat[c].alias(c.upper()) for c in cat.columns])
    assert conform_catalog(shouted).schema == CATALOG_SCHEMA


def test_mandatory_check_names_missing_fields_in_order(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (None, " \t", "x"), (2, None, ""), (3, "b", None)], "k bigint, n string, s string"
    )
    accepted, rejected = mandatory_check(df, ["k", "n", "s"])
    assert bag(accepted) == Counter([(1, "a", "x")])
    assert bag(rejected) == Counter([(None, " \t", "x", "k,n"), (2, None, "", "n,s"), (3, "b", None, "s")])


def test_mandatory_split_writes_both_outputs(spark, scratch):
    from snapdiff.operators.quality import write_mandatory_split

    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, " ")], "k bigint, n string")
    accepted, rejected = write_mandatory_split(
        df, ["k", "n"], os.path.join(scratch, "ok"), os.path.join(scratch, "bad")
    )
    assert bag(accepted) == Counter([(1, "a")])
    assert bag(rejected) == Counter([(None, "b", "k"), (2, " ", "n")])
    with pytest.raises(FileExistsError):
        write_mandatory_split(df, ["k"], os.path.join(scratch, "other"), os.path.join(scratch, "bad"))
    assert not os.path.exists(os.path.join(scratch, "other"))


def test_catalog_driven_job_quarantines_and_removes_rejected_keys(spark, scratch):
    schema = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string, extra string"
    old = stage(spark, scratch, "old", [
        (1, "a", 1, 1.0, "S", "x"),
        (2, "b", 1, 1.0, "S", "x"),
        (3, "c", 1, 1.0, "S", "x"),
        (4, "d", 1, 1.0, "S", "x"),
    ], schema)
    new = stage(spark, scratch, "new", [
        (1, "a", 9, 1.0, "S", "y"),  # untracked change only
        (2, "b", 1, 2.0, "S", "y"),  # tracked change
        (3, " ", 1, 1.0, "S", "y"),  # blank required field: key 3 leaves both sides
        (5, "e", 1, 1.0, "S", "y"),
    ], schema)
    job = CatalogJobSpec("SALES", "customer", "2023-06-01", old, new,
                         os.path.join(scratch, "cdc"), os.path.join(scratch, "quarantine"))
    out = run_catalog_cdc_job(spark, customer_catalog(spark), job)
    assert out.columns == ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment", "cdc"]
    assert sorted((r.c_custkey, r.cdc) for r in out.collect()) == [(2, "U"), (4, "D"), (5, "I")]
    quarantined = read_delimited(spark, job.quarantine_path, None)
    assert [(r.c_custkey, r.missing, r.side) for r in quarantined.collect()] == [(3, "c_name", "new")]


@pytest.mark.parametrize("header", [True, False])
def test_line_breaks_and_null_markers_survive_a_round_trip(spark, scratch, header):
    # Made-up values that a careless reader would change.
    data = [(1, "a\rb"), (2, "c\r\nd"), (3, "\\N"), (4, "\\\\N"), (5, None), (6, ""), (7, "x\\N"), (8, "e\nf")]
    path = os.path.join(scratch, "text")
    frame = spark.createDataFrame(data, "k int, v string")
    write_delimited(frame.coalesce(1), path, header=header)
    assert bag(read_delimited(spark, path, frame.schema, header=header)) == Counter(data)


def test_a_value_of_the_wrong_type_stops_the_job(spark, scratch):
    path = os.path.join(scratch, "bad")
    write_delimited(spark.createDataFrame([("1.5",), ("oops",)], "v string"), path)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_delimited(spark, path, T.StructType.fromDDL("v double")).collect()


def test_parsed_text_is_read_from_parquet_afterwards(spark, scratch):
    from snapdiff.sources.tables import parsed_once

    path = os.path.join(scratch, "text")
    write_delimited(spark.createDataFrame([(1, "a\r\nb"), (None, "")], "id int, v string"), path)
    parsed = parsed_once(read_delimited(spark, path), "parsed")
    assert all(name.endswith(".parquet") for name in parsed.inputFiles())
    assert sorted(parsed.collect(), key=str) == sorted(read_delimited(spark, path).collect(), key=str)


def test_exact_conversion_blanks_what_does_not_fit(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from snapdiff.sources.catalog import exact_cast

    def converted(values, source, target):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType(
            [T.StructField("i", T.IntegerType()), T.StructField("v", source)]))
        return [r[0] for r in rows.orderBy("i").select(exact_cast(F.col("v"), source, target)).collect()]

    doubles = [750.0, 1500.5, float("nan"), float("inf"), 2.0**63, -(2.0**63), None, -0.0]
    assert converted(doubles, T.DoubleType(), T.LongType()) == [750, None, None, None, None, -(2**63), None, 0]
    assert converted([2**53, 2**53 + 1, 2**63 - 1], T.LongType(), T.DoubleType()) == [2.0**53, None, None]
    texts = ["1.50", "1.505", "x", None]
    assert [None if v is None else str(v) for v in converted(texts, T.StringType(), T.DecimalType(18, 2))] == ["1.50", None, None, None]


def test_decimals_that_no_type_can_hold_are_an_error(spark):
    from pyspark.sql import types as T

    from snapdiff.functions.schema import SchemaMismatch, common_type

    with pytest.raises(SchemaMismatch):
        common_type("v", T.DecimalType(38, 0), T.DecimalType(38, 10), False)
