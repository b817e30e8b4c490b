"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.sources.tables import fresh_path


#: Bytes of a table that pass between Spark and Python at a time.
BATCH_BYTES = 4 << 20


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Let the session hand long texts to Python in batches of a few megabytes.

    Spark's default of 64 MB is held several times over in each worker. The
    setting, ``spark.sql.execution.arrow.maxBytesPerBatch``, is only lowered and
    stays lowered for the session, because plans read it when they run.
    """
    name, conf = "spark.sql.execution.arrow.maxBytesPerBatch", rows.sparkSession.conf
    if int(conf.get(name).rstrip("b")) > BATCH_BYTES:
        conf.set(name, str(BATCH_BYTES))
    return rows


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs the work done before. The files stay until the
    shared folder is cleaned, because the returned table reads them.
    """
    path = fresh_path(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """A key made from a row's values, the same however the table is split or read again.

    Equal rows share it. Columns with maps are left out, because Spark cannot
    compare maps.
    """
    plain = [F.col(f"`{field.name}`") for field in rows.schema if "map<" not in field.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *plain)
