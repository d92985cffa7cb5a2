"""Apply a change set to a destination, producing the destination's next version.

Spark's file tables have no row-level ``DELETE`` or ``UPDATE``, so each stage
returns a new DataFrame; publishing writes it to a new location. Every stage
joins the destination with the (usually much smaller) change set on the key,
so adaptive execution can broadcast the change set when its measured size is
small, and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import quote
from tablesync.operators.diff import DELETE, INSERT, PFX, UPDATE

_NEWP = PFX + "n_"
_OPC = PFX + "apply_op"


def _c(name: str) -> Column:
    return F.col(quote(name))


def _default(name: str, dtype: T.DataType, defaults: dict | None) -> Column:
    if defaults and name in defaults:
        value = defaults[name]
        col = value if isinstance(value, Column) else F.lit(value)
        return col.cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def apply_keyed(dst: DataFrame, changes: DataFrame, keys: list[str], payload: list[str], *,
                ops: tuple[str, ...] = (DELETE, INSERT, UPDATE), defaults: dict | None = None,
                op_col: str = "op") -> DataFrame:
    """The destination after applying ``ops`` of a keyed change set.

    * delete removes destination rows whose key left the source;
    * update overwrites every payload column of changed keys with the source's
      values, NULLs included, and keeps destination-only columns;
    * insert adds rows for new keys; destination-only columns get ``defaults``
      (a value or Column per column name) or NULL.

    Keys are never changed. Output columns follow the destination.
    """
    types = {f.name: f.dataType for f in dst.schema.fields}
    result = dst
    touch = [o for o in (DELETE, UPDATE) if o in ops]
    if touch:
        chg = changes.where(_c(op_col).isin(*touch)).select(
            *[_c(k) for k in keys], _c(op_col).alias(_OPC),
            *([_c(c).alias(_NEWP + c) for c in payload] if UPDATE in ops else []))
        j = dst.join(chg, on=keys, how="left")
        if DELETE in ops:
            j = j.where(F.col(_OPC).isNull() | (F.col(_OPC) != DELETE))
        cols = []
        for name in dst.columns:
            if UPDATE in ops and name in payload:
                cols.append(F.when(F.col(_OPC) == UPDATE, F.col(quote(_NEWP + name)))
                             .otherwise(_c(name)).alias(name))
            else:
                cols.append(_c(name))
        result = j.select(*cols)
    if INSERT in ops:
        compared = set(keys) | set(payload)
        ins = changes.where(_c(op_col) == INSERT).select(
            *[(_c(n).cast(types[n]).alias(n) if n in compared else _default(n, types[n], defaults))
              for n in dst.columns])
        result = result.unionByName(ins)
    return result


def delete_by_id(dst: DataFrame, deletes: DataFrame, id_col: str) -> DataFrame:
    """Destination rows whose id is not among ``deletes``; survivors keep their ids."""
    return dst.join(deletes.select(_c(id_col)), on=[id_col], how="left_anti")


def append_rows(dst: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """``dst`` plus ``rows``; columns missing from ``rows`` get ``defaults`` or NULL."""
    types = {f.name: f.dataType for f in dst.schema.fields}
    present = set(rows.columns)
    aligned = rows.select(*[(_c(n).cast(types[n]).alias(n) if n in present else _default(n, types[n], defaults))
                            for n in dst.columns])
    return dst.unionByName(aligned)


def apply_deletes(dst: DataFrame, changes: DataFrame, keys: list[str], op_col: str = "op") -> DataFrame:
    """The destination without rows whose key the change set deletes."""
    return apply_keyed(dst, changes, keys, [], ops=(DELETE,), op_col=op_col)


def apply_inserts(dst: DataFrame, changes: DataFrame, keys: list[str], payload: list[str], *,
                  defaults: dict | None = None, op_col: str = "op") -> DataFrame:
    """The destination plus the change set's inserted rows (destination-only columns defaulted)."""
    return apply_keyed(dst, changes, keys, payload, ops=(INSERT,), defaults=defaults, op_col=op_col)


def apply_updates(dst: DataFrame, changes: DataFrame, keys: list[str], payload: list[str],
                  op_col: str = "op") -> DataFrame:
    """The destination with updated keys taking the change set's payload values, NULLs included."""
    return apply_keyed(dst, changes, keys, payload, ops=(UPDATE,), op_col=op_col)
