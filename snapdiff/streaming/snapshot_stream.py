"""Diff a new snapshot that arrives as a stream of files against a stored old one.

Each arriving new row is compared with the static old snapshot: a row whose
key has no old row is an insert, and each old row of its key that differs
gives an update (``m * n`` on repeated keys). Deletes need the whole new
snapshot and are left to the batch diff. The stream is stateless - every
micro-batch joins its own rows with the old snapshot - so the file sink's
checkpoint alone makes the output exactly-once across restarts.

Streaming queries plan without adaptive execution, so a plain old snapshot
would be shuffled again in every micro-batch. Store it bucketed by key
(``snapdiff.sources.bucketed``): each micro-batch then shuffles only its own
rows and reads the stored snapshot bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapdiff.operators.diff import SnapshotPair


def inserts_and_updates(
    old: DataFrame,
    new_stream: DataFrame,
    keys: Sequence[str],
    *,
    trim: bool = True,
    tracked: Sequence[str] | None = None,
    op_col: str = "cdc",
) -> DataFrame:
    """A streaming DataFrame of the ``I`` and ``U`` rows of each arriving new row."""
    pair = SnapshotPair(old, new_stream, keys, trim=trim, tracked=tracked)
    return pair.updates(op_col).union(pair.inserts(op_col))


def read_snapshot_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1
) -> DataFrame:
    """A folder of parquet snapshot files as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def start_snapshot_diff(
    old: DataFrame,
    new_stream: DataFrame,
    keys: Sequence[str],
    output_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Write the inserts and updates of the arriving rows as parquet files."""
    changes = inserts_and_updates(old, new_stream, keys)
    writer = (
        changes.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def diff_until_caught_up(
    old: DataFrame,
    new_stream: DataFrame,
    keys: Sequence[str],
    output_path: str,
    checkpoint: str,
) -> DataFrame:
    """Process every file available now; return all rows the sink holds."""
    query = start_snapshot_diff(old, new_stream, keys, output_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return old.sparkSession.read.parquet(output_path)
