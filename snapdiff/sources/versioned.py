"""A table kept as immutable versions plus an append-only commit log.

Each version names a *base* (a full copy of the rows) and, optionally, a
*state* written with it. Layout under the table's root folder::

    <root>/v000001-<id>/data/     a base written by version 1
    <root>/v000003-<id>/state/    the state written by version 3
    <root>/_log/                  one small parquet file per committed version

A version may reuse an earlier version's base and only write a new state,
which keeps a commit's cost proportional to what changed rather than to the
table. A version becomes visible only when its log record is written, after
everything it names is complete, so readers never see a half-written version
and a writer that stops midway leaves only an unreferenced folder behind. The
log also records which feed batches each version applied or withdrew, so a
restarted job can tell what is already done. One writer per table is
assumed.

Everything is written through Spark's file committers, so the layout works on
any file system Spark writes to, and lost executors only cause task retries.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.sources.tables import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("data_path", T.StringType(), False),
        T.StructField("state_path", T.StringType(), True),
        T.StructField("batches", T.ArrayType(T.StringType()), True),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("withdrawn", T.StringType(), True),
    ]
)


class VersionedTable:
    """Versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._latest = None

    def log(self) -> DataFrame:
        """Committed versions (an empty frame before the first commit)."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def latest(self):
        """The newest committed version's log record, or ``None``.

        Read once and then kept: this object is the table's only writer.
        """
        if self._latest is None:
            self._latest = self.log().orderBy(F.col("version").desc()).first()
        return self._latest

    def applied_batches(self) -> DataFrame:
        """Feed batches applied by any committed version, as text, one row each."""
        return self.log().select(F.explode("batches").alias("applied_batch")).distinct()

    def read_base(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(latest["data_path"])

    def read_state(self) -> DataFrame | None:
        latest = self.latest()
        if latest is None or latest["state_path"] is None:
            return None
        return self.spark.read.parquet(latest["state_path"])

    def new_folder(self) -> str:
        """A fresh folder for the next version's files."""
        latest = self.latest()
        version = 0 if latest is None else latest["version"] + 1
        return f"{self.root}/v{version:06d}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, folder: str, name: str) -> str:
        """Write ``df`` under ``folder``; return its path."""
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, data_path: str | None, state_path: str | None = None, batches: list[str] | None = None,
               withdrawn: str | None = None) -> int:
        """Record a new version; ``data_path=None`` keeps the current base."""
        latest = self.latest()
        version = 0 if latest is None else latest["version"] + 1
        if data_path is None:
            if latest is None:
                raise ValueError("the first version needs a base")
            data_path = latest["data_path"]
        row = (version, data_path, state_path, sorted(batches or []), dt.datetime.now(dt.timezone.utc), withdrawn)
        record = self.spark.createDataFrame([row], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.log_path)
        self._latest = record.first()
        return version

    def create(self, rows: DataFrame) -> int:
        """Store ``rows`` as the first version."""
        return self.commit(self.write(rows, self.new_folder(), "data"))
