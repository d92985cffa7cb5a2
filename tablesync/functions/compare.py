"""Column expressions that give row comparison the sync's equality rules.

The sync treats two values as equal when Spark's null-safe equality (``<=>``)
says so. That already gives the rules the library promises:

* NULL equals NULL, and NULL differs from any value;
* NaN equals NaN and -0.0 equals 0.0, also inside arrays and structs;
* arrays compare element by element, by position;
* a NULL struct differs from a struct whose fields are all NULL;
* strings compare by their bytes, so case, spaces and Unicode form count.

Two types need help. Maps cannot be grouped, joined or compared, so they are
compared through their sorted entries. Variants cannot be compared at all and
are refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UncomparableColumn(ValueError):
    """A column whose type has no usable equality."""


def _contains(dtype: T.DataType, kind: type) -> bool:
    if isinstance(dtype, kind):
        return True
    if isinstance(dtype, T.ArrayType):
        return _contains(dtype.elementType, kind)
    if isinstance(dtype, T.StructType):
        return any(_contains(f.dataType, kind) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return _contains(dtype.keyType, kind) or _contains(dtype.valueType, kind)
    return False


def comparable(col: Column, dtype: T.DataType, name: str = "") -> Column:
    """Return ``col`` in a form that supports grouping, joins and ``<=>``.

    Top-level maps become their entries sorted by key. Maps nested in arrays or
    structs, and variants anywhere, raise :class:`UncomparableColumn`.
    """
    variant = getattr(T, "VariantType", None)
    if variant is not None and _contains(dtype, variant):
        raise UncomparableColumn(f"column {name!r} holds a variant, which cannot be compared")
    if isinstance(dtype, T.MapType):
        if _contains(dtype.keyType, T.MapType) or _contains(dtype.valueType, T.MapType):
            raise UncomparableColumn(f"column {name!r} nests maps, which cannot be compared")
        return F.array_sort(F.map_entries(col))
    if _contains(dtype, T.MapType):
        raise UncomparableColumn(f"column {name!r} nests a map inside an array or struct")
    return col


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and back-quotes are literal."""
    return "`" + name.replace("`", "``") + "`"


def all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    """Null-safe equality of every pair; true for an empty list."""
    if not pairs:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


def any_null(cols: list[Column]) -> Column:
    """True when any of ``cols`` is NULL; false for an empty list."""
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def null_marks(col: Column, dtype: T.DataType) -> list[Column]:
    """Columns that say where ``col`` (in :func:`comparable` form) is NULL, inside arrays and structs too.

    Hashing skips NULLs, so ``(NULL, 'a')`` and ``('a', NULL)`` hash alike.
    Hashing these marks as well tells them apart.
    """
    if isinstance(dtype, T.MapType):
        entry = T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])
        dtype = T.ArrayType(entry)
    marks = [col.isNull()]
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            marks += null_marks(col.getField(f.name), f.dataType)
    elif isinstance(dtype, T.ArrayType):
        marks.append(F.transform(col, lambda x: F.struct(*null_marks(x, dtype.elementType))))
    return marks


def fold_case_rtrim(col: Column) -> Column:
    """Lower-case a string and drop trailing spaces (U+0020 only)."""
    return F.lower(F.rtrim(col))
