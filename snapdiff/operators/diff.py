"""Change data capture between two snapshots of a table.

Given an old and a new *complete* copy of a table and its key columns, the
changelog holds

* ``D`` - old rows whose key is not in the new snapshot (old values),
* ``I`` - new rows whose key is not in the old snapshot (new values),
* ``U`` - matched (old, new) pairs whose values differ (new values, untrimmed).

Rows match when every key column is equal and non-NULL; a key with ``m`` old
and ``n`` new rows forms ``m * n`` pairs, and each differing pair is one ``U``.
Values compare as typed values, NULL equal to NULL and different from anything
else; strings compare with U+0000..U+0020 stripped from both ends unless
``trim=False``.

Plan shape
----------
The changelog is built as three branches over the same two key-partitioned
inputs, which Spark shuffles once each and reuses (``ReusedExchange``):

* rows with a NULL key can never match, so they bypass every join and never
  enter a shuffle; a NULL-heavy key column cannot skew a partition (parquet
  statistics let the scan for them skip row groups without NULL keys);
* ``D`` and ``I`` are left-anti joins against the other side's distinct keys
  (a key-only shuffle with map-side de-duplication), planned as shuffled hash
  joins so the reused full-row shuffle is not sorted a second time;
* ``U`` is an inner join filtered by the change predicate.

Inner and anti joins, unlike a full outer join, let adaptive execution split a
skewed key's partition across tasks, so a hot key does not serialize the job.
All comparison logic is ``Column`` expressions inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.compare import (
    any_null,
    any_of,
    differs,
    keys_equal,
    none_null,
)
from snapdiff.functions.schema import Alignment, SchemaMismatch, align_schemas

INSERT, UPDATE, DELETE = "I", "U", "D"

# Column holding the number of exact copies a row stands for when copies are
# collapsed before the joins.
COPIES = "__snapdiff_copies"

# Rows re-emitted per generated chunk when copy counts are expanded again, so
# a row standing for millions of copies never builds one huge array.
EXPAND_CHUNK = 4096


def quote(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


class SnapshotPair:
    """An old and a new snapshot, aligned by column name and ready to compare.

    Construction inspects the schemas only; no job runs. With
    ``collapse_copies`` exact copies are reduced to one row with a count before
    the joins, so a key with many equal rows is compared once per distinct
    pair. Every method returns a lazy DataFrame. Column names are always
    quoted, so any name (dots, spaces, backticks) is safe.
    """

    def __init__(
        self,
        old: DataFrame,
        new: DataFrame,
        keys: Sequence[str],
        *,
        trim: bool = True,
        tracked: Sequence[str] | None = None,
        collapse_copies: bool = False,
    ) -> None:
        if isinstance(keys, str):
            keys = [keys]
        self.alignment: Alignment = align_schemas(old, new, keys, reserved=(COPIES,))
        al = self.alignment
        self.trim = trim
        if tracked is None:
            tracked = al.values
        unknown = [c for c in tracked if c not in al.columns]
        if unknown:
            raise SchemaMismatch(f"tracked column(s) {unknown} are not in the old snapshot")
        self.tracked = tuple(c for c in al.values if c in set(tracked))
        self._o = old.select([self._cast(old, c, i) for i, c in enumerate(al.columns)])
        self._n = new.select([self._cast(new, c, i) for i, c in enumerate(al.columns)])
        if collapse_copies and (old.isStreaming or new.isStreaming):
            raise ValueError("copies cannot be collapsed when a snapshot is a stream")
        self.collapse_copies = collapse_copies
        if self.collapse_copies:
            self._o = self._collapse(self._o)
            self._n = self._collapse(self._n)

    def _collapse(self, side: DataFrame) -> DataFrame:
        """Exact copies become one row with a count, combined inside each task first."""
        maps = [f.name for f in side.schema.fields if isinstance(f.dataType, T.MapType)]
        if maps:
            raise SchemaMismatch(f"copies cannot be collapsed over map column(s) {maps}")
        return side.groupBy([F.col(quote(c)) for c in self.alignment.columns]).agg(
            F.count(F.lit(1)).alias(COPIES)
        )

    def _pair_weight(self) -> list[Column]:
        if not self.collapse_copies:
            return []
        return [(F.col(f"n.{COPIES}") * F.col(f"o.{COPIES}")).alias(COPIES)]

    def _pairs_per_row(self) -> Column:
        """How many matched pairs one joined row stands for."""
        if not self.collapse_copies:
            return F.lit(1)
        return F.col(f"n.{COPIES}") * F.col(f"o.{COPIES}")

    def _expand(self, df: DataFrame) -> DataFrame:
        """Turn each row standing for ``k`` copies back into ``k`` rows.

        Expansion happens in chunks of ``EXPAND_CHUNK`` rows: first one row per
        chunk, then, dealt over all tasks, the chunk's rows. Memory per row stays
        bounded however many copies it stands for.
        """
        if not self.collapse_copies:
            return df
        w = F.col(COPIES)
        chunks = F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / EXPAND_CHUNK).cast("long"))
        df = df.select("*", F.explode(chunks).alias("__snapdiff_chunk"))
        df = df.repartition(*[F.col(quote(k)) for k in self.alignment.keys], "__snapdiff_chunk")
        size = F.least(F.lit(EXPAND_CHUNK).cast("long"), w - F.col("__snapdiff_chunk") * EXPAND_CHUNK)
        df = df.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("__snapdiff_copy"))
        return df.drop(COPIES, "__snapdiff_chunk", "__snapdiff_copy")

    def _cast(self, df: DataFrame, name: str, i: int) -> Column:
        target = self.alignment.types[i]
        col = F.col(quote(name))
        return col if df.schema[name].dataType == target else col.cast(target).alias(name)

    # column handles ------------------------------------------------------------
    # Both sides keep their column names; inside a join they are told apart by
    # the DataFrame aliases ``o`` and ``n``. Keeping the names (instead of
    # renaming) leaves each side's plan below its shuffle identical in every
    # branch, so Spark shuffles each snapshot once and reuses the exchange.
    def o(self, name: str) -> Column:
        return F.col(f"o.{quote(name)}")

    def n(self, name: str) -> Column:
        return F.col(f"n.{quote(name)}")

    def _keys_of(self, df: DataFrame) -> list[Column]:
        return [df[quote(k)] for k in self.alignment.keys]

    def _keyed(self, side: str) -> DataFrame:
        df = self._o if side == "o" else self._n
        return df.where(none_null(self._keys_of(df)))

    def _null_keyed(self, side: str) -> DataFrame:
        df = self._o if side == "o" else self._n
        return df.where(any_null(self._keys_of(df)))

    def _distinct_keys(self, side: str) -> DataFrame:
        """One row per non-NULL key of a side, to probe the other side against.

        Hinted as the build side of a shuffled hash join: each task hashes the
        distinct keys of its partition (a small slice), and the full-row side
        streams past it unsorted, so each snapshot is sorted only once - for
        the update join - however many branches read its shuffle.
        """
        keyed = self._keyed(side)
        return (
            keyed.select([keyed[quote(k)].alias(f"_k{i}") for i, k in enumerate(self.alignment.keys)])
            .dropDuplicates()
            .hint("shuffle_hash")
        )

    def _unmatched(self, side: str) -> DataFrame:
        """Rows of one side whose key is absent from the other, NULL keys included."""
        other = self._distinct_keys("n" if side == "o" else "o")
        keyed = self._keyed(side)
        cond = keys_equal(self._keys_of(keyed), [other[f"_k{i}"] for i in range(len(self.alignment.keys))])
        return keyed.join(other, cond, "left_anti").unionByName(self._null_keyed(side))

    def _image(self, side: str, op_col: str | None, tag: str | None) -> list[Column]:
        ref = self.o if side == "o" else self.n
        cols = [ref(c).alias(c) for c in self.alignment.columns]
        if op_col is not None:
            cols.append(F.lit(tag).alias(op_col))
        return cols

    def _tagged(self, df: DataFrame, op_col: str | None, tag: str | None) -> list[Column]:
        cols = [df[quote(c)] for c in self.alignment.columns]
        if op_col is not None:
            cols.append(F.lit(tag).alias(op_col))
        if self.collapse_copies:
            cols.append(df[COPIES])
        return cols

    def _check_op_col(self, op_col: str) -> None:
        if op_col in self.alignment.columns:
            raise SchemaMismatch(
                f"the snapshot already has a column named {op_col!r}; choose another change-type column"
            )

    # comparisons -------------------------------------------------------------
    def column_differs(self, name: str) -> Column:
        """True when ``name`` differs within a matched pair."""
        return differs(self.n(name), self.o(name), self.alignment.type_of(name), self.trim)

    def changed(self) -> Column:
        """True when any tracked column differs within a matched pair."""
        return any_of([self.column_differs(c) for c in self.tracked])

    # branches ----------------------------------------------------------------
    def pairs(self) -> DataFrame:
        """Matched pairs: the new image aliased ``n`` beside the old image aliased ``o``.

        Every pair is a row of its own, so collapsed copies are refused.
        """
        if self.collapse_copies:
            raise ValueError("pairs() gives one row per pair; build the SnapshotPair without collapse_copies")
        return self._joined()

    def _joined(self) -> DataFrame:
        n, o = self._keyed("n").alias("n"), self._keyed("o").alias("o")
        keys = self.alignment.keys
        return n.join(o, keys_equal([self.n(k) for k in keys], [self.o(k) for k in keys]), "inner")

    def deletes(self, op_col: str = "cdc") -> DataFrame:
        """Old rows whose key has no match in the new snapshot, tagged ``D``."""
        self._check_op_col(op_col)
        unmatched = self._unmatched("o")
        return self._expand(unmatched.select(self._tagged(unmatched, op_col, DELETE)))

    def inserts(self, op_col: str = "cdc") -> DataFrame:
        """New rows whose key has no match in the old snapshot, tagged ``I``."""
        self._check_op_col(op_col)
        unmatched = self._unmatched("n")
        return self._expand(unmatched.select(self._tagged(unmatched, op_col, INSERT)))

    def updates(self, op_col: str = "cdc") -> DataFrame:
        """New images of matched pairs that differ, tagged ``U``."""
        self._check_op_col(op_col)
        changed = self._joined().where(self.changed())
        return self._expand(changed.select(*self._image("n", op_col, UPDATE), *self._pair_weight()))

    def unchanged(self) -> DataFrame:
        """New images of matched pairs that do not differ: the complement of ``updates``."""
        same = self._joined().where(~self.changed())
        return self._expand(same.select(*self._image("n", None, None), *self._pair_weight()))

    def changelog(self, op_col: str = "cdc") -> DataFrame:
        """``U``, ``D`` and ``I`` rows under the old schema plus ``op_col``."""
        return self.updates(op_col).union(self.deletes(op_col)).union(self.inserts(op_col))

    def matched_pairs(self, new_prefix: str = "new_", old_prefix: str = "old_") -> DataFrame:
        """Keys, then every non-key column's new image, then its old image."""
        al = self.alignment
        cols = [self.n(k).alias(k) for k in al.keys]
        cols += [self.n(c).alias(new_prefix + c) for c in al.values]
        cols += [self.o(c).alias(old_prefix + c) for c in al.values]
        return self._expand(self._joined().select(*cols, *self._pair_weight()))

    def row_changed(self, flag: str = "changed") -> DataFrame:
        """One row per matched pair: the key and whether the pair differs."""
        cols = [self.n(k).alias(k) for k in self.alignment.keys]
        return self._expand(self._joined().select(*cols, self.changed().alias(flag), *self._pair_weight()))

    def changed_columns(self, name: str = "changed_columns", sep: str = ",") -> DataFrame:
        """One row per differing pair: the key and the names of the differing columns."""
        names = F.concat_ws(
            sep, *[F.when(self.column_differs(c), F.lit(c)) for c in self.tracked]
        )
        cols = [self.n(k).alias(k) for k in self.alignment.keys]
        changed = self._joined().where(self.changed())
        return self._expand(changed.select(*cols, names.alias(name), *self._pair_weight()))

    def column_change_counts(self) -> DataFrame:
        """For each tracked column, the number of matched pairs in which it differs.

        One global aggregate over the pairs (partial sums per task, one row at
        the end) followed by an unpivot, so the result has one row per column,
        zero counts included.
        """
        weight = self._pairs_per_row()
        sums = [
            F.coalesce(F.sum(self.column_differs(c).cast("long") * weight), F.lit(0)).cast("long").alias(f"_c{i}")
            for i, c in enumerate(self.tracked)
        ]
        wide = self._joined().agg(*sums)
        if not self.tracked:
            return wide.sparkSession.createDataFrame([], "column_name string, changed_pairs bigint")
        pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _c{i}" for i, c in enumerate(self.tracked))
        return wide.selectExpr(
            f"stack({len(self.tracked)}, {pairs}) AS (column_name, changed_pairs)"
        )


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    *,
    tracked: Sequence[str] | None = None,
    trim: bool = True,
    op_col: str = "cdc",
    collapse_copies: bool = False,
) -> DataFrame:
    """The changelog of ``U``, ``D`` and ``I`` rows between two snapshots.

    Columns are the old snapshot's, in its order, then ``op_col``. Only
    ``tracked`` columns (all non-key columns by default) can make a pair an
    update; whole rows are emitted either way.

    ``collapse_copies`` first reduces exact repeated rows to one row with a
    count (combined inside each task before any shuffle), joins those, and
    expands the counts again: a key with huge groups of identical rows then
    costs one comparison per distinct pair instead of ``m * n``, at the price
    of one more shuffle of each snapshot.
    """
    pair = SnapshotPair(old, new, keys, trim=trim, tracked=tracked, collapse_copies=collapse_copies)
    return pair.changelog(op_col)


def tag_row_image(
    rows: DataFrame, like: DataFrame, tag: str, op_col: str = "cdc"
) -> DataFrame:
    """Project ``rows`` onto ``like``'s columns (by name, in its order) and tag them.

    Columns are cast to the type both snapshots are compared in, so a row image
    fits the changelog's schema.
    """
    al = align_schemas(like, rows, [], reserved=(op_col,), require_keys=False)
    cols = []
    for c, t in zip(al.columns, al.types):
        col = F.col(quote(c))
        cols.append((col if rows.schema[c].dataType == t else col.cast(t)).alias(c))
    return rows.select(*cols, F.lit(tag).alias(op_col))
