"""Changelog feeds: validation, compaction, merge into a table, replay.

A feed is a stream of changelog batches: rows carrying a table's columns plus
a change code (``I``, ``U``, ``D``), the delivery batch and the time the change
was read at the source. Feeds arrive dirty, so a row is *valid* only when

* its key is non-NULL,
* its code, stripped of outer white space and upper-cased, is I, U or D, and
* no different row shares its key, extraction time and batch (a conflict).

Exact repeated rows count once. For each key the valid change with the
greatest ``(extracted_at, batch_id)`` wins, so a late row never overrides a
later change, whichever arrived first.

All operators are aggregations with map-side combine, which keeps a hot key
or a burst of repeated rows from landing on one task: the feed's rows are
never grouped per key without first being reduced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.compare import strip_outer
from snapdiff.operators.diff import DELETE, INSERT, UPDATE, quote

VALID_CODES = (INSERT, UPDATE, DELETE)
NULL_KEY, BAD_CODE, CONFLICT = "null_key", "bad_code", "conflict"


@dataclass(frozen=True)
class FeedLayout:
    """Names of a feed's key and bookkeeping columns; the others form the row image.

    ``conflicts_among`` says which rows can conflict with each other: ``"all"``
    rows with a key (the default), or only rows whose code is valid
    (``"valid_codes"``), so that a row with an unknown code sharing a key,
    time and batch with a valid row does not void it.
    """

    key: str
    code: str = "cdc"
    batch: str = "batch_id"
    extracted_at: str = "extracted_at"
    conflicts_among: str = "all"


def normalised_code(col: Column) -> Column:
    """A change code with outer white space removed and upper-cased."""
    return F.upper(strip_outer(col))


def conflicting_triples(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """The (key, extracted_at, batch) that different rows share, as ``_c_`` columns.

    Conflicts are found on the distinct rows: exact copies collapse map-side,
    then the distinct variants per triple are counted.
    """
    triple = [layout.key, layout.extracted_at, layout.batch]
    candidates = feed.where(F.col(layout.key).isNotNull())
    if layout.conflicts_among == "valid_codes":
        candidates = candidates.where(normalised_code(F.col(layout.code)).isin(*VALID_CODES))
    elif layout.conflicts_among != "all":
        raise ValueError(f"conflicts_among must be 'all' or 'valid_codes', not {layout.conflicts_among!r}")
    return (
        candidates
        .dropDuplicates()
        .groupBy(*triple)
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select(*[F.col(c).alias(f"_c_{c}") for c in triple], F.lit(True).alias("_conflict"))
    )


def classify(feed: DataFrame, layout: FeedLayout, conflicts: DataFrame | None = None) -> DataFrame:
    """The feed with ``_reason`` (NULL when valid) and ``_op`` (the normalised code).

    Only the few conflicting triples are joined to the feed. ``conflicts`` may
    pass in ``conflicting_triples(feed, layout)`` computed already.
    """
    triple = [layout.key, layout.extracted_at, layout.batch]
    op = normalised_code(F.col(layout.code))
    variants = conflicting_triples(feed, layout) if conflicts is None else conflicts
    cond = [F.col(c) == F.col(f"_c_{c}") for c in triple]
    joined = feed.join(variants, cond[0] & cond[1] & cond[2], "left")
    reason = (
        F.when(F.col(layout.key).isNull(), F.lit(NULL_KEY))
        .when(op.isNull() | ~op.isin(*VALID_CODES), F.lit(BAD_CODE))
        .when(F.col("_conflict"), F.lit(CONFLICT))
    )
    return joined.select(*[F.col(quote(c)) for c in feed.columns], reason.alias("_reason"), op.alias("_op"))


def invalid_rows(feed: DataFrame, layout: FeedLayout, classified: DataFrame | None = None) -> DataFrame:
    """Every feed row that cannot be applied (repeats included), with its reason.

    ``classified`` may pass in ``classify(feed, layout)`` computed already.
    """
    checked = classify(feed, layout) if classified is None else classified
    return checked.where(F.col("_reason").isNotNull()).select(
        layout.key, layout.code, layout.batch, layout.extracted_at, F.col("_reason").alias("reason")
    )


def valid_rows(classified: DataFrame, layout: FeedLayout) -> DataFrame:
    """The valid rows of a classified feed, repeats included, with the normalised code."""
    columns = [c for c in classified.columns if c not in ("_reason", "_op")]
    cols = [F.col("_op").alias(layout.code) if c == layout.code else F.col(quote(c)) for c in columns]
    return classified.where(F.col("_reason").isNull()).select(cols)


def valid_changes(feed: DataFrame, layout: FeedLayout, classified: DataFrame | None = None) -> DataFrame:
    """Distinct valid rows, with the code replaced by its normalised form.

    ``classified`` may pass in ``classify(feed, layout)`` computed already.
    """
    checked = classify(feed, layout) if classified is None else classified
    return valid_rows(checked.where(F.col("_reason").isNull()).dropDuplicates(feed.columns), layout)


def _order(layout: FeedLayout) -> Column:
    return F.struct(F.col(layout.extracted_at), F.col(layout.batch))


def latest_changes(valid: DataFrame, layout: FeedLayout) -> DataFrame:
    """Per key, the winning valid change (whole row) and the number of valid changes.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key,
    so a key changed millions of times still moves one row per task.
    """
    image = F.struct(*[F.col(quote(c)) for c in valid.columns])
    return (
        valid.groupBy(layout.key)
        .agg(F.max_by(image, _order(layout)).alias("_win"), F.count(F.lit(1)).alias("changes"))
        # The key comes from the grouping: who needs the keys alone moves no images.
        .select(*[F.col(quote(c)) if c == layout.key else F.col("_win")[c].alias(c) for c in valid.columns], "changes")
    )


def latest_change_summary(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """One row per key with a valid change: winning code, batch and time, and change count."""
    latest = latest_changes(valid_changes(feed, layout), layout)
    return latest.select(layout.key, layout.code, layout.batch, layout.extracted_at, "changes")


def newer_than_state(
    winners: DataFrame, state: DataFrame | None, layout: FeedLayout
) -> DataFrame:
    """Winners that beat the key's last applied change (or have none).

    ``state`` holds one row per key already changed by the feed (deletes
    included), so changes applied in earlier runs keep late rows from
    overriding them.
    """
    if state is None:
        return winners
    s = state.select(
        F.col(layout.key).alias("_s_key"),
        F.struct(F.col(layout.extracted_at), F.col(layout.batch)).alias("_s_order"),
    )
    joined = winners.join(s, F.col(layout.key) == F.col("_s_key"), "left")
    return joined.where(F.col("_s_key").isNull() | (_order(layout) > F.col("_s_order"))).select(
        *[F.col(quote(c)) for c in winners.columns]
    )


PENDING = "_pending"


def advance_state(
    state: DataFrame | None, effective: DataFrame, layout: FeedLayout
) -> DataFrame:
    """The per-key change state after applying ``effective`` winners.

    The state holds one row per key the feed ever changed: its winning
    ``(extracted_at, batch_id)`` and code, which keeps late rows from
    overriding later changes, and - while ``_pending`` - the winner's image,
    not yet folded into the table's base. Deletes stay as tombstones.
    """
    columns = effective.columns
    fresh = effective.select(*[F.col(quote(c)) for c in columns], F.lit(True).alias(PENDING))
    if state is None:
        return fresh
    changed = effective.select(F.col(layout.key).alias("_k")).distinct()
    kept = state.join(changed, F.col(layout.key) == F.col("_k"), "left_anti")
    return kept.select(*[F.col(quote(c)) for c in columns], PENDING).unionByName(fresh)


def current_rows(base: DataFrame, state: DataFrame | None, layout: FeedLayout) -> DataFrame:
    """The table as of a version: its base with the pending winners applied.

    Every base row of a key with a pending winner is replaced by the winner's
    image when it is an ``I`` or ``U``, and dropped for a ``D``; other rows,
    repeated and NULL-key rows included, stay. Applying a winner twice changes
    nothing, so folding the state into a new base is always safe. Spark
    broadcasts the pending keys when their measured size allows it; the base is
    then filtered as it is read, without a shuffle.
    """
    if state is None:
        return base
    pending = state.where(F.col(PENDING))
    keys = pending.select(F.col(layout.key).alias("_k"))
    kept = base.join(keys, F.col(layout.key) == F.col("_k"), "left_anti")
    added = pending.where(F.col(layout.code).isin(INSERT, UPDATE)).select(
        [F.col(quote(c)).cast(base.schema[c].dataType).alias(c) for c in base.columns]
    )
    return kept.unionByName(added)


def settle_state(state: DataFrame, layout: FeedLayout) -> DataFrame:
    """The state once its pending images are folded into a new base.

    Only the ordering (key, time, batch, code) is kept; images are dropped.
    """
    keep = {layout.key, layout.extracted_at, layout.batch, layout.code}
    return state.select(
        *[F.col(quote(c)) if c in keep else F.lit(None).cast(state.schema[c].dataType).alias(c)
          for c in state.columns if c != PENDING],
        F.lit(False).alias(PENDING),
    )


def replay_live_counts(
    start: DataFrame,
    feed: DataFrame,
    layout: FeedLayout,
) -> DataFrame:
    """Live keys after each feed batch, replaying batches in ascending order.

    ``start`` holds the table before the feed; its distinct non-NULL keys are
    live. After batch ``b`` a key's state is its winning valid change among
    rows of batches ``<= b``; I or U is live, D is not.

    The work is per key and batch (at most one row per key per batch, after a
    map-side reduction), then a running sum of per-batch changes in live count
    over the batches, whose number is bounded by the delivery calendar.
    """
    valid = valid_changes(feed, layout)
    k, b = layout.key, layout.batch
    per_batch = valid.groupBy(k, b).agg(F.max(F.struct(_order(layout), F.col(layout.code))).alias("_w"))
    by_key = Window.partitionBy(k).orderBy(b)
    running = per_batch.withColumn(
        "_live", F.max("_w").over(by_key.rowsBetween(Window.unboundedPreceding, 0))[layout.code] != F.lit(DELETE)
    )
    running = running.withColumn("_prev", F.lag("_live").over(by_key))
    start_keys = start.where(F.col(k).isNotNull()).select(F.col(k).alias("_sk")).distinct()
    with_start = running.join(start_keys, F.col(k) == F.col("_sk"), "left")
    before = F.coalesce(F.col("_prev"), F.col("_sk").isNotNull())
    delta = F.col("_live").cast("long") - before.cast("long")
    batch_deltas = with_start.groupBy(b).agg(
        F.sum(delta).alias("_delta"), F.count(F.lit(1)).alias("changed_keys")
    )
    batches = feed.select(b).distinct()
    per_feed_batch = batches.join(batch_deltas, b, "left").select(
        b, F.coalesce("_delta", F.lit(0)).alias("_delta"), F.coalesce("changed_keys", F.lit(0)).alias("changed_keys")
    )
    opening = start_keys.agg(F.count(F.lit(1)).alias("_delta")).select(
        F.lit(None).cast(feed.schema[b].dataType).alias(b), "_delta", F.lit(0).cast("long").alias("changed_keys")
    )
    timeline = Window.orderBy(F.col(b).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        opening.unionByName(per_feed_batch)
        .withColumn("live_keys", F.sum("_delta").over(timeline))
        .where(F.col(b).isNotNull())
        .select(b, "live_keys", "changed_keys")
    )


def project_target(snapshot: DataFrame, like_columns: Sequence[str], types: dict) -> DataFrame:
    """Project a snapshot onto the target's columns and types, by name."""
    return snapshot.select(
        [
            (F.col(quote(c)) if snapshot.schema[c].dataType == types[c] else F.col(quote(c)).cast(types[c])).alias(c)
            for c in like_columns
        ]
    )
