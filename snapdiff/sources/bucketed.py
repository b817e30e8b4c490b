"""Snapshots stored bucketed by key, so that repeated diffs move no data.

Writing a snapshot with ``bucketBy(n, *keys).sortBy(*keys)`` hash-partitions
it once, at write time. Two snapshots bucketed the same way on the same key
are co-partitioned: Spark plans the diff's joins bucket against bucket, with
no exchange, and the sort within each bucket is reused. The bucket count is a
storage decision made once for the table's size; every later diff is free of
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Stored bytes of a bucket: one task reads it whole, beside its twin in the other snapshot.
BUCKET_BYTES = 128 << 20


def bucket_count(spark: SparkSession, *paths: str, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for snapshots whose files lie at ``paths``.

    The largest one gets buckets of about ``bucket_bytes``, and every core of
    the session has one at least. Decide once and keep the count for all later
    snapshots of the table.
    """
    conf, path_class = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    sizes = [path_class(path).getFileSystem(conf).getContentSummary(path_class(path)).getLength() for path in paths]
    return max(spark.sparkContext.defaultParallelism, -(-max(sizes) // bucket_bytes))


def save_bucketed(
    snapshot: DataFrame, table: str, keys: Sequence[str], buckets: int, path: str
) -> DataFrame:
    """Save ``snapshot`` as table ``table`` at ``path``, bucketed and sorted by ``keys``.

    Rows are first hash-partitioned on ``keys`` into ``buckets`` partitions -
    the same hash the buckets use - so each write task holds exactly one
    bucket and writes one file, instead of every task writing a file for
    every bucket. Returns the stored table. The write fails if ``path``
    already exists.
    """
    (
        snapshot.repartition(buckets, *[snapshot[f"`{k}`"] for k in keys])
        .write.format("parquet")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table)
    )
    return snapshot.sparkSession.table(table)
