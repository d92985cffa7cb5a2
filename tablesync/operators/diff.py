"""Comparison of a source snapshot with a destination.

Keyed comparison (:func:`compare_keyed`) plans one aggregation and one join:

1. the source, projected to key and payload, is grouped by key. Each group keeps
   its row count, one payload struct, and the smallest and largest of two 64-bit
   payload hashes. Where these agree every row of the key is the same row, so
   copies collapse; a difference means the key is ambiguous. Partial aggregation
   runs before the shuffle, so a key with many copies costs one row per map task.
2. the groups are full-outer-joined with the destination's key and payload. The
   aggregate is already partitioned by key, so only the destination shuffles.

Content comparison (:func:`content_groups`) unions both tables and groups by
the whole payload once, counting copies per side.

The set differences (:func:`rows_not_in`, :func:`tagged_diff`) compare whole
projected rows NULL-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import any_null, comparable, null_marks, quote
from tablesync.operators.schema import Alignment, project_source

# Internal column names; the prefix keeps them apart from user columns.
PFX = "__ts_"
N_ROWS = PFX + "rows"
NEW = PFX + "new"
HASH = PFX + "hash"
HASH_MAX = PFX + "hash_max"
OLD = PFX + "old"
IN_DST = PFX + "in_dst"
BAD = PFX + "bad"
OP = PFX + "op"

INSERT, UPDATE, DELETE, SKIP = "insert", "update", "delete", "skip"


def _c(name: str) -> Column:
    return F.col(quote(name))


def _restore(col: Column, dtype: T.DataType) -> Column:
    """Undo :func:`comparable` for output: sorted map entries back to a map."""
    if isinstance(dtype, T.MapType):
        return F.map_from_entries(col)
    return col


def _payload_struct(df: DataFrame, payload: list[str], transform=None) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for c in payload:
        col = comparable(_c(c), types[c], c)
        if transform is not None and isinstance(types[c], T.StringType):
            col = transform(col)
        fields.append(col.alias(c))
    return F.struct(*fields)


def rows_not_in(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows of ``left`` over ``cols`` with no equal row in ``right``.

    A NULL-safe ``EXCEPT DISTINCT``, planned as one tagged union grouped by all
    columns rather than an anti join: partial aggregation collapses repeated
    rows on both sides before the shuffle, so a row repeated across a large
    share of either table never lands whole in one task.
    """
    marked_left = left.select(*[_c(c) for c in cols], F.lit(1).alias(PFX + "l"), F.lit(0).alias(PFX + "r"))
    marked_right = right.select(*[_c(c) for c in cols], F.lit(0).alias(PFX + "l"), F.lit(1).alias(PFX + "r"))
    g = marked_left.unionByName(marked_right).groupBy(*[_c(c) for c in cols]).agg(
        F.max(PFX + "l").alias(PFX + "l"), F.max(PFX + "r").alias(PFX + "r"))
    return g.where((F.col(PFX + "l") == 1) & (F.col(PFX + "r") == 0)).select(*[_c(c) for c in cols])


def tagged_diff(src: DataFrame, dst: DataFrame, cols: list[str], side_col: str = "side") -> DataFrame:
    """Symmetric difference of two tables over ``cols`` with a side tag.

    A row equal on both sides never appears; a changed row appears once per side
    (``source`` and ``destination``). Both tables are tagged, unioned and
    grouped by all columns once; a group present on one side only is output.
    """
    s = src.select(*[_c(c) for c in cols], F.lit(1).alias(PFX + "s"), F.lit(0).alias(PFX + "d"))
    d = dst.select(*[_c(c) for c in cols], F.lit(0).alias(PFX + "s"), F.lit(1).alias(PFX + "d"))
    g = s.unionByName(d).groupBy(*[_c(c) for c in cols]).agg(
        F.max(PFX + "s").alias(PFX + "s"), F.max(PFX + "d").alias(PFX + "d"))
    one_side = g.where((F.col(PFX + "s") + F.col(PFX + "d")) == 1)
    side = F.when(F.col(PFX + "s") == 1, F.lit("source")).otherwise(F.lit("destination"))
    return one_side.select(side.alias(side_col), *[_c(c) for c in cols])


def compare_keyed(src: DataFrame, dst: DataFrame, alignment: Alignment, *,
                  scope: Column | None = None, text_transform=None) -> DataFrame:
    """Classify every key of either table.

    Output: the key columns, ``__ts_op`` (``insert``, ``update``, ``delete``,
    ``skip`` for a bad source key, or NULL when unchanged), ``__ts_bad``
    (``null_key``, ``conflict`` or NULL), ``__ts_rows`` (source rows of the key),
    ``__ts_new`` (the source payload struct, NULL when the key is bad or absent
    from the source) and ``__ts_old`` (the destination payload struct).

    ``scope`` filters both sides before comparing (destination column names).
    ``text_transform`` rewrites top-level strings, keys included, before they
    compare, for a case- or space-insensitive comparison.
    """
    keys, payload = alignment.keys, alignment.payload
    s = project_source(src, alignment)
    d = dst
    if scope is not None:
        s = s.where(scope)
        d = d.where(scope)
    s_types = {f.name: f.dataType for f in s.schema.fields}

    def key_expr(df_types, k):
        col = _c(k)
        if text_transform is not None and isinstance(df_types[k], T.StringType):
            col = text_transform(col)
        return col.alias(k)

    aggs = [F.count(F.lit(1)).alias(N_ROWS)]
    s_keyed = s.select(*[key_expr(s_types, k) for k in keys],
                       *([_payload_struct(s, payload, text_transform).alias(NEW)] if payload else []))
    if payload:
        # Hashing skips NULLs, so the places of NULLs are hashed as well.
        marks = null_marks(F.col(NEW), s_keyed.schema[NEW].dataType)
        hashes = F.struct(F.xxhash64(NEW, *marks), F.xxhash64(F.lit(1), *marks, NEW))
        s_keyed = s_keyed.withColumn(HASH, hashes)
        aggs += [F.min(NEW).alias(NEW), F.min(HASH).alias(HASH), F.max(HASH).alias(HASH_MAX)]
    groups = s_keyed.groupBy(*[_c(k) for k in keys]).agg(*aggs)
    null_key = any_null([_c(k) for k in keys])
    conflict = (F.col(HASH) != F.col(HASH_MAX)) if payload else F.lit(False)
    groups = groups.withColumn(
        BAD, F.when(null_key, F.lit("null_key")).when(conflict, F.lit("conflict")))
    if payload:
        groups = groups.withColumn(NEW, F.when(F.col(BAD).isNull(), F.col(NEW))).drop(HASH, HASH_MAX)

    d_types = {f.name: f.dataType for f in d.schema.fields}
    d_side = d.select(*[key_expr(d_types, k) for k in keys],
                      *([_payload_struct(d, payload, text_transform).alias(OLD)] if payload else []),
                      F.lit(True).alias(IN_DST))
    if text_transform is not None:
        # Keys that fold together merge; the destination side keeps one row per folded key.
        d_aggs = [F.max(IN_DST).alias(IN_DST)]
        if payload:
            d_aggs.append(F.min(OLD).alias(OLD))
        d_side = d_side.groupBy(*[_c(k) for k in keys]).agg(*d_aggs)

    j = groups.join(d_side, on=keys, how="full")
    in_src = F.col(N_ROWS).isNotNull()
    in_dst = F.col(IN_DST).isNotNull()
    changed = (~F.col(NEW).eqNullSafe(F.col(OLD))) if payload else F.lit(False)
    # A destination key with a NULL part matches nothing and cannot be deleted by key: skip it too.
    op = (F.when(in_src & F.col(BAD).isNotNull(), F.lit(SKIP))
           .when(in_src & ~in_dst, F.lit(INSERT))
           .when(in_src & in_dst & changed, F.lit(UPDATE))
           .when(~in_src & in_dst & null_key, F.lit(SKIP))
           .when(~in_src & in_dst, F.lit(DELETE)))
    cols = [_c(k) for k in keys] + [op.alias(OP), F.col(BAD), F.col(N_ROWS)]
    if payload:
        cols += [F.col(NEW), F.col(OLD)]
    return j.select(*cols)


def deleted_keys(src: DataFrame, dst: DataFrame, alignment: Alignment) -> DataFrame:
    """Destination keys on no source row, found from the key columns alone; keys with a NULL part never count."""
    keys = alignment.keys
    gone = rows_not_in(dst, project_source(src, alignment), keys)
    return gone.where(~any_null([_c(k) for k in keys]))


def change_set(cmp: DataFrame, alignment: Alignment, op_col: str = "op",
               include_skipped: bool = False) -> DataFrame:
    """The change set of a keyed comparison: one row per changed key.

    Columns: ``op``, the keys and the payload with the source's values (NULL for
    deletes). With ``include_skipped`` bad source keys appear as ``skip``.
    """
    ops = [INSERT, UPDATE, DELETE] + ([SKIP] if include_skipped else [])
    types = alignment.destination_types
    payload_cols = [_restore(F.col(NEW).getField(c), types[c]).alias(c) for c in alignment.payload]
    return (cmp.where(F.col(OP).isin(*ops))
               .select(F.col(OP).alias(op_col), *[_c(k) for k in alignment.keys], *payload_cols))


def classify_changes(src: DataFrame, dst: DataFrame, alignment: Alignment, *,
                     scope: Column | None = None, op_col: str = "op") -> DataFrame:
    """One row per key the sync must insert, update or delete: the keys and ``op``."""
    cmp = compare_keyed(src, dst, alignment, scope=scope)
    return (cmp.where(F.col(OP).isin(INSERT, UPDATE, DELETE))
               .select(*[_c(k) for k in alignment.keys], F.col(OP).alias(op_col)))


# Content comparison ---------------------------------------------------------

SRC_COPIES = "source_copies"
DST_COPIES = "destination_copies"


def content_groups(src: DataFrame, dst: DataFrame, payload: list[str], id_col: str,
                   id_type: T.DataType, *, scope: Column | None = None) -> DataFrame:
    """Group both tables by the whole payload and count copies per side.

    Output: the payload columns (comparable form), ``source_copies``,
    ``destination_copies`` and ``id_col`` (the destination id; meaningful when the
    destination holds one copy). Map columns come back as maps.
    """
    s, d = src, dst
    if scope is not None:
        s = s.where(scope)
        d = d.where(scope)
    s_types = {f.name: f.dataType for f in s.schema.fields}
    d_types = {f.name: f.dataType for f in d.schema.fields}
    sp = s.select(*[comparable(_c(c), s_types[c], c).alias(c) for c in payload],
                  F.lit(1).cast("long").alias(SRC_COPIES), F.lit(0).cast("long").alias(DST_COPIES),
                  F.lit(None).cast(id_type).alias(id_col))
    dp = d.select(*[comparable(_c(c), d_types[c], c).alias(c) for c in payload],
                  F.lit(0).cast("long").alias(SRC_COPIES), F.lit(1).cast("long").alias(DST_COPIES),
                  _c(id_col).cast(id_type).alias(id_col))
    g = sp.unionByName(dp).groupBy(*[_c(c) for c in payload]).agg(
        F.sum(SRC_COPIES).alias(SRC_COPIES), F.sum(DST_COPIES).alias(DST_COPIES), F.max(_c(id_col)).alias(id_col))
    return g.select(*[_restore(_c(c), d_types[c]).alias(c) for c in payload], SRC_COPIES, DST_COPIES, id_col)


def content_op(collapse_source: bool = True) -> Column:
    """The action for a content group.

    With ``collapse_source`` (the sync's rule): insert when the destination has
    no copy, delete when the source has none and the destination exactly one.
    Without it (the plain comparison): only groups of exactly one row act.
    """
    sc, dc = F.col(SRC_COPIES), F.col(DST_COPIES)
    if collapse_source:
        return F.when(dc == 0, F.lit(INSERT)).when((sc == 0) & (dc == 1), F.lit(DELETE))
    return F.when((sc == 1) & (dc == 0), F.lit(INSERT)).when((sc == 0) & (dc == 1), F.lit(DELETE))


def content_diff(src: DataFrame, dst: DataFrame, payload: list[str], id_col: str, id_type: T.DataType, *,
                 collapse_source: bool = False, op_col: str = "op") -> DataFrame:
    """Payloads that act in a content comparison, tagged ``insert`` or ``delete``.

    Output: ``id_col`` (NULL for inserts), ``op`` and the payload.
    """
    g = content_groups(src, dst, payload, id_col, id_type)
    op = content_op(collapse_source)
    acted = g.withColumn(op_col, op).where(F.col(op_col).isNotNull())
    ident = F.when(F.col(op_col) == DELETE, _c(id_col)).cast(id_type).alias(id_col)
    return acted.select(ident, F.col(op_col), *[_c(c) for c in payload])


def changed_columns(cmp: DataFrame, alignment: Alignment) -> Column:
    """For an update row of :func:`compare_keyed`: names of differing payload columns, ascending."""
    names = sorted(alignment.payload)
    flags = [F.when(~F.col(NEW).getField(c).eqNullSafe(F.col(OLD).getField(c)), F.lit(c)) for c in names]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
