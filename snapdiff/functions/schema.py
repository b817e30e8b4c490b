"""Schema alignment between two snapshots of one table.

Snapshots are paired by column name, never by position. Numeric columns whose
type changed between snapshots are widened to a common type; any other type
change, a missing column or a name clash is an error raised before a plan is
built, naming the column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaMismatch(ValueError):
    """The two snapshots cannot be compared column by column."""


def _decimal_digits(dtype: T.DataType) -> tuple[int, int] | None:
    """(integer digits, scale) that a type needs as a decimal, if exact."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    integral = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}
    for cls, digits in integral.items():
        if isinstance(dtype, cls):
            return digits, 0
    return None


def _nullable(dtype: T.DataType) -> T.DataType:
    """The type with every element, map value and field inside it nullable."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_nullable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_nullable(dtype.keyType), _nullable(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dtype.fields])
    return dtype


def common_type(name: str, old: T.DataType, new: T.DataType, is_key: bool) -> T.DataType:
    """Type both sides of a column are compared and returned in.

    Equal types stay; nested ones that differ only in what may be NULL inside
    them become the one that allows it everywhere. Integral types widen to the larger one; an integral or a
    decimal against a decimal widens to a decimal holding both, and is an error
    where that takes more than 38 digits. A floating type against any numeric widens to DOUBLE, except for a
    key column, where it would lose precision and change which rows match.
    """
    if old == new:
        return old
    if _nullable(old) == _nullable(new):
        return _nullable(old)
    numeric = (T.NumericType,)
    if isinstance(old, numeric) and isinstance(new, numeric):
        fractional = (T.FloatType, T.DoubleType)
        if isinstance(old, fractional) or isinstance(new, fractional):
            if is_key and not (isinstance(old, fractional) and isinstance(new, fractional)):
                raise SchemaMismatch(
                    f"key column {name!r} is {old.simpleString()} in the old snapshot and "
                    f"{new.simpleString()} in the new one; a key is never widened to floating point"
                )
            return T.DoubleType()
        if type(old) in _INTEGRAL_RANK and type(new) in _INTEGRAL_RANK:
            return old if _INTEGRAL_RANK[type(old)] >= _INTEGRAL_RANK[type(new)] else new
        a, b = _decimal_digits(old), _decimal_digits(new)
        if a and b:
            scale = max(a[1], b[1])
            precision = max(a[0], b[0]) + scale
            if precision > 38:
                raise SchemaMismatch(
                    f"column {name!r} is {old.simpleString()} in the old snapshot and {new.simpleString()} "
                    "in the new one; no decimal of 38 digits holds both"
                )
            return T.DecimalType(precision, scale)
    if isinstance(old, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        new, (T.TimestampType, T.TimestampNTZType)
    ):
        return old
    raise SchemaMismatch(
        f"column {name!r} is {old.simpleString()} in the old snapshot and "
        f"{new.simpleString()} in the new one"
    )


@dataclass(frozen=True)
class Alignment:
    """How the new snapshot's columns map onto the old snapshot's."""

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    types: tuple[T.DataType, ...]

    @property
    def values(self) -> tuple[str, ...]:
        """Non-key columns, in the old snapshot's order."""
        return tuple(c for c in self.columns if c not in self.keys)

    def type_of(self, name: str) -> T.DataType:
        return self.types[self.columns.index(name)]


def align_schemas(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    reserved: Sequence[str] = (),
    require_keys: bool = True,
) -> Alignment:
    """Check two snapshots and fix the columns and types they are compared in.

    The old snapshot decides the columns and their order; columns only in the
    new snapshot are ignored; a column missing from the new snapshot, an
    unknown or repeated key, or a column named like one of ``reserved`` (names
    the output adds, such as the change-type column) is an error.
    """
    keys = tuple(keys)
    if not keys and require_keys:
        raise SchemaMismatch("at least one key column is required")
    if len(set(keys)) != len(keys):
        raise SchemaMismatch(f"key columns repeat: {list(keys)}")
    old_fields = {f.name: f.dataType for f in old.schema.fields}
    new_fields = {f.name: f.dataType for f in new.schema.fields}
    if len(old_fields) != len(old.schema.fields):
        raise SchemaMismatch("the old snapshot repeats a column name")
    for name in reserved:
        if name in old_fields:
            raise SchemaMismatch(
                f"the snapshot already has a column named {name!r}, which the output needs; "
                "rename it or choose another output column name"
            )
    for k in keys:
        if k not in old_fields:
            raise SchemaMismatch(f"key column {k!r} is not in the old snapshot")
        if k not in new_fields:
            raise SchemaMismatch(f"key column {k!r} is not in the new snapshot")
    missing = [c for c in old_fields if c not in new_fields]
    if missing:
        raise SchemaMismatch(f"the new snapshot lacks column(s) {missing}")
    types = tuple(
        common_type(name, old_fields[name], new_fields[name], name in keys) for name in old_fields
    )
    return Alignment(columns=tuple(old_fields), keys=keys, types=types)
