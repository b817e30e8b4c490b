"""Column expressions used to compare two images of a row.

Everything here builds a ``Column``; nothing touches data. The expressions stay
inside whole-stage codegen (no Python UDFs), so comparing a pair of rows costs a
few JVM instructions per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters stripped from both ends of a string before it is compared:
# every code point from U+0000 to U+0020 (control characters and the plain
# space). U+00A0 and other Unicode spaces are deliberately not in the set.
STRIP_CHARS = "".join(chr(code) for code in range(0x00, 0x21))


def strip_outer(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends of a string column.

    ``F.trim`` only removes the plain space, so tabs, carriage returns and line
    feeds would survive it; ``btrim`` with an explicit set removes them all.
    """
    return F.btrim(col, F.lit(STRIP_CHARS))


def is_blank(col: Column, dtype: T.DataType) -> Column:
    """True when a value is NULL or, for strings, empty after ``strip_outer``."""
    if isinstance(dtype, T.StringType):
        return col.isNull() | (F.length(strip_outer(col)) == 0)
    return col.isNull()


def comparable(col: Column, dtype: T.DataType, trim: bool = True) -> Column:
    """The value a column is compared by.

    Strings are stripped when ``trim`` is set; maps, which Spark cannot compare
    directly, become their sorted entry arrays; everything else compares as a
    typed value (so ``0.0`` equals ``-0.0`` and ``1`` equals ``1.0`` once the
    sides share a type).
    """
    if isinstance(dtype, T.StringType) and trim:
        return strip_outer(col)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def differs(new: Column, old: Column, dtype: T.DataType, trim: bool = True) -> Column:
    """True when two values differ; NULL equals NULL and differs from any value."""
    return ~comparable(new, dtype, trim).eqNullSafe(comparable(old, dtype, trim))


def _balanced(cols: Sequence[Column], op, empty: Column) -> Column:
    """Combine predicates as a balanced tree, keeping wide tables' plans shallow."""
    cols = list(cols)
    if not cols:
        return empty
    while len(cols) > 1:
        paired = [op(cols[i], cols[i + 1]) for i in range(0, len(cols) - 1, 2)]
        if len(cols) % 2:
            paired.append(cols[-1])
        cols = paired
    return cols[0]


def any_of(cols: Sequence[Column]) -> Column:
    """OR of the predicates; ``False`` for none."""
    return _balanced(cols, lambda a, b: a | b, F.lit(False))


def all_of(cols: Sequence[Column]) -> Column:
    """AND of the predicates; ``True`` for none."""
    return _balanced(cols, lambda a, b: a & b, F.lit(True))


def keys_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Plain SQL equality on every key column: a NULL key never matches."""
    return reduce(lambda a, b: a & b, [lc == rc for lc, rc in zip(left, right)])


def any_null(cols: Sequence[Column]) -> Column:
    """True when any of the columns is NULL."""
    return any_of([c.isNull() for c in cols])


def none_null(cols: Sequence[Column]) -> Column:
    """True when none of the columns is NULL."""
    return all_of([c.isNotNull() for c in cols])
