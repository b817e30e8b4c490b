"""Keep a table current from a changelog feed read as a stream.

Every micro-batch upserts and deletes the rows of the keys it touches in the
stored table, and writes the feed rows of those keys that cannot be applied to
the quarantine beside it. Validity, conflicts and winners are decided over all
feed rows of a key that have landed, so the table is the one that the batch
merge gives for the same rows, however deliveries are split, ordered or
repeated. Late rows need no watermark: they are weighed like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapdiff.operators.bursts import change_bursts
from snapdiff.operators.feed import FeedLayout, advance_state, classify, conflicting_triples, current_rows, invalid_rows, latest_changes, valid_rows
from snapdiff.plans.feed_jobs import LAYOUT
from snapdiff.streaming.keyed_store import Derive, KeyedStore

ROWS, QUARANTINE, BURSTS = "rows", "quarantine", "bursts"


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A parquet feed folder as a stream; by default each micro-batch takes all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_streamed(spark: SparkSession, table_root: str, layout: FeedLayout = LAYOUT) -> DataFrame:
    """The current rows, as the last micro-batch stored them."""
    return KeyedStore(spark, table_root, layout.key).read(ROWS)


def quarantined_changes(spark: SparkSession, table_root: str, layout: FeedLayout = LAYOUT) -> DataFrame:
    """The landed feed rows that cannot be applied, with the reason."""
    return KeyedStore(spark, table_root, layout.key).read(QUARANTINE)


def no_rows(like: DataFrame) -> DataFrame:
    """A table without rows that has the columns of ``like``."""
    return like.sparkSession.range(0).select([F.lit(None).cast(field.dataType).alias(field.name) for field in like.schema])


def follow(stream: DataFrame, store: KeyedStore, derive: Derive, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose micro-batches go into ``store``."""
    writer = stream.writeStream.foreachBatch(lambda rows, _: store.deliver(rows, derive)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_feed_upsert(
    feed_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    initial: DataFrame | None = None,
    layout: FeedLayout = LAYOUT,
    available_now: bool = False,
    parts: int = 64,
) -> StreamingQuery:
    """Start a stream that keeps the table at ``table_root`` current.

    ``initial`` is stored first when there is no table yet, in ``parts`` parts.
    """
    store = KeyedStore(feed_stream.sparkSession, table_root, layout.key)
    if not store.log:
        if initial is None:
            raise ValueError(f"no table under {table_root} and no initial rows given")
        nothing = no_rows(feed_stream)
        store.create({ROWS: initial, QUARANTINE: invalid_rows(nothing, layout)}, parts)

    @contextmanager
    def derive(changes: DataFrame, first: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
        # Counted first: Spark then knows how few they are and need not shuffle the changes to find them.
        tasks = changes.sparkSession.sparkContext.defaultParallelism
        conflicts = conflicting_triples(changes, layout).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            conflicts.count()
            checked = classify(changes, layout, conflicts)
            # Repeats of a winner are equal to it, so they need not be dropped before.
            winners = latest_changes(valid_rows(checked, layout), layout).drop("changes")
            yield {ROWS: current_rows(first[ROWS], advance_state(None, winners, layout), layout),
                   QUARANTINE: invalid_rows(changes, layout, checked)}
        finally:
            conflicts.unpersist()

    return follow(feed_stream, store, derive, checkpoint, available_now)


def finished(query: StreamingQuery) -> None:
    """Wait until a stream has taken everything there is now."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_until_caught_up(
    feed_stream: DataFrame,
    table_root: str,
    checkpoint: str,
    initial: DataFrame | None = None,
    layout: FeedLayout = LAYOUT,
    parts: int = 64,
) -> DataFrame:
    """Process everything the stream has now, then return the current table."""
    finished(start_feed_upsert(feed_stream, table_root, checkpoint, initial, layout, True, parts))
    return read_streamed(feed_stream.sparkSession, table_root, layout)


def watch_bursts(feed_stream: DataFrame, root: str, checkpoint: str, layout: FeedLayout = LAYOUT,
                 within: str = "24 hours", parts: int = 64) -> DataFrame:
    """Take everything the stream has now and return all bursts of changes found so far.

    See :func:`snapdiff.operators.bursts.change_bursts`. A late row can start,
    extend or join bursts; the bursts of its key are then replaced.
    """
    find = lambda changes: change_bursts(changes, layout.key, layout.extracted_at, within)
    session = feed_stream.sparkSession
    store = KeyedStore(session, root, layout.key)
    if not store.log:
        store.create({BURSTS: find(no_rows(feed_stream))}, parts)
    finished(follow(feed_stream, store, lambda changes, _: nullcontext({BURSTS: find(changes)}), checkpoint, True))
    return store.read(BURSTS)
