"""Row-level quality checks that split a snapshot into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.compare import is_blank
from snapdiff.operators.diff import quote
from snapdiff.sources.tables import path_exists


def mandatory_check(
    snapshot: DataFrame, required: Sequence[str], missing_col: str = "missing"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every required field filled and the rest.

    A field is missing when it is NULL or, for strings, empty after stripping
    U+0000..U+0020. Rejected rows get ``missing_col``: the missing fields'
    names joined by ',' in the order of ``required``. Both outputs come from
    one projection, so writing both reads the snapshot once per output, with
    no shuffle.
    """
    absent = [c for c in required if c not in snapshot.columns]
    if absent:
        raise ValueError(f"required field(s) {absent} are not in the snapshot")
    if missing_col in snapshot.columns:
        raise ValueError(f"the snapshot already has a column named {missing_col!r}; choose another missing_col")
    names = F.concat_ws(
        ",",
        *[F.when(is_blank(F.col(quote(c)), snapshot.schema[c].dataType), F.lit(c)) for c in required],
    )
    checked = snapshot.withColumn(missing_col, names)
    accepted = checked.where(F.col(missing_col) == "").drop(missing_col)
    rejected = checked.where(F.col(missing_col) != "")
    return accepted, rejected


def write_mandatory_split(
    snapshot: DataFrame,
    required: Sequence[str],
    accepted_path: str,
    rejected_path: str,
    missing_col: str = "missing",
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows to separate new parquet outputs.

    Both paths must not exist; if either does, nothing is written. Returns
    the two outputs as written.
    """
    spark = snapshot.sparkSession
    existing = [p for p in (accepted_path, rejected_path) if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output path(s) already exist: {existing}")
    accepted, rejected = mandatory_check(snapshot, required, missing_col)
    accepted.write.mode("errorifexists").parquet(accepted_path)
    rejected.write.mode("errorifexists").parquet(rejected_path)
    return spark.read.parquet(accepted_path), spark.read.parquet(rejected_path)
