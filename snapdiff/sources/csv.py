"""Delimited-file snapshots and changelogs.

Spark's CSV defaults lose data: they trim values on write, read an empty
string back as NULL and cut timestamps to milliseconds. ``LOSSLESS`` is a set
of reader and writer options under which every value survives a round trip:
a NULL marker distinct from ``''``, no trimming, quotes doubled inside quoted
values, line breaks kept inside quoted values, and microsecond timestamps.
Records end with a line feed only, so carriage returns stay values; a value
that does not fit its column's type stops the job; and a text that equals the
NULL marker gets one more backslash in the file. ``multiLine`` makes one file
unsplittable, so large snapshots should be written and read as many part
files; callers whose values hold no line breaks can turn it off in ``options``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer options under which values survive a round trip.
LOSSLESS: Mapping[str, str] = {
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _options(sep: str, header: bool, options: Mapping[str, str] | None) -> dict[str, str]:
    opts = dict(LOSSLESS if options is None else options)
    opts["sep"] = sep
    opts["header"] = "true" if header else "false"
    return opts


def _marked(df: DataFrame, options: Mapping[str, str] | None, writing: bool) -> DataFrame:
    """Tell texts that look like the NULL marker from NULL, by one more backslash in the file."""
    if (LOSSLESS if options is None else options).get("nullValue") != LOSSLESS["nullValue"]:
        return df
    cols = []
    for field in df.schema.fields:
        col = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, T.StringType):
            if writing:
                col = F.when(col.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), col)).otherwise(col).alias(field.name)
            else:
                col = F.when(col.rlike(r"\A\\\\+N\z"), F.substring(col, 2, 1 << 30)).otherwise(col).alias(field.name)
        cols.append(col)
    return df.select(cols)


def header_columns(
    spark: SparkSession, path: str, sep: str = ",", options: Mapping[str, str] | None = None
) -> list[str]:
    """Column names from the header of the files at ``path`` (reads one record)."""
    opts = _options(sep, True, options)
    opts["inferSchema"] = "false"
    return spark.read.options(**opts).csv(path).columns


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    sep: str = ",",
    header: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a delimited snapshot.

    With a header, columns bind to ``schema`` by header name, so a file whose
    columns come in another order still reads correctly; header columns that
    ``schema`` does not name are read as strings, and a ``schema`` column the
    header lacks is an error. The result has the header's columns, in
    ``schema``'s order first. Without a header, ``schema`` binds by position.
    Without a schema, types are inferred (an extra pass over the data).
    """
    opts = _options(sep, header, options)
    if schema is None:
        opts["inferSchema"] = "true"
        return _marked(spark.read.options(**opts).csv(path), options, writing=False)
    if not header:
        return _marked(spark.read.options(**opts).schema(schema).csv(path), options, writing=False)
    names = header_columns(spark, path, sep, options)
    declared = {f.name: f for f in schema.fields}
    missing = [c for c in declared if c not in names]
    if missing:
        raise ValueError(f"the header of {path} lacks column(s) {missing}")
    file_schema = T.StructType(
        [declared.get(n, T.StructField(n, T.StringType())) for n in names]
    )
    opts["enforceSchema"] = "false"
    df = _marked(spark.read.options(**opts).schema(file_schema).csv(path), options, writing=False)
    rest = [n for n in names if n not in declared]
    return df.select([f"`{c}`" for c in list(declared) + rest])


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    header: bool = True,
    single_file: bool = False,
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as delimited part files under the new directory ``path``.

    By default an existing path is an error and nothing is written.
    ``single_file`` funnels the rows through one final task to produce a
    single part file (upstream work stays parallel: a shuffle, not a
    ``coalesce``); leave it off for large outputs. An empty DataFrame still
    produces a part file with the header.
    """
    df = _marked(df, options, writing=True)
    out = df.repartition(1) if single_file else df
    out.write.options(**_options(sep, header, options)).mode(mode).csv(path)
