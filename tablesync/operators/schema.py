"""Column alignment: which columns a sync compares, copies, ignores or keeps.

Columns are matched by name, whatever their position. Key columns must exist
on both sides; payload columns are the other names present on both; the rest
are source-only (ignored) or destination-only (kept on update, defaulted on
insert). Types must match exactly, nullability aside, because Spark would
otherwise coerce silently (an int compared with a string becomes a bigint).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.functions.compare import UncomparableColumn, comparable
from pyspark.sql import functions as F


class AlignmentError(ValueError):
    """Key or shared columns are missing or typed differently."""


def strip_nullability(dtype: T.DataType) -> T.DataType:
    """The type with every nullability flag set, so only shapes compare."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(strip_nullability(dtype.keyType), strip_nullability(dtype.valueType), True)
    return dtype


def same_type(a: T.DataType, b: T.DataType) -> bool:
    return strip_nullability(a) == strip_nullability(b)


def _case_sensitive(spark: SparkSession | None) -> bool:
    if spark is None:
        return False
    return str(spark.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


@dataclass
class Alignment:
    """How the columns of a source and a destination line up."""

    keys: list[str]
    payload: list[str]
    source_only: list[str] = field(default_factory=list)
    destination_only: list[str] = field(default_factory=list)
    destination_columns: list[str] = field(default_factory=list)
    source_types: dict[str, T.DataType] = field(default_factory=dict)
    destination_types: dict[str, T.DataType] = field(default_factory=dict)
    problems: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not self.problems

    @property
    def compared(self) -> list[str]:
        return self.keys + self.payload

    def raise_for_problems(self) -> None:
        if self.problems:
            raise AlignmentError("; ".join(self.problems))


def align(src: DataFrame, dst: DataFrame, keys: list[str], exclude: list[str] | None = None) -> Alignment:
    """Match columns by name and check keys and types.

    ``keys`` are destination column names. ``exclude`` names destination columns
    that never compare (a surrogate id). Payload follows the destination's
    column order. Problems are collected, not raised, so a caller can report
    them as a failed comparison.
    """
    spark = src.sparkSession
    sensitive = _case_sensitive(spark)
    norm = (lambda s: s) if sensitive else (lambda s: s.lower())
    src_fields = {norm(f.name): f for f in src.schema.fields}
    dst_fields = {norm(f.name): f for f in dst.schema.fields}
    exclude_n = {norm(c) for c in (exclude or [])}
    problems: list[str] = []

    key_names: list[str] = []
    for k in keys:
        kf = dst_fields.get(norm(k))
        if kf is None:
            problems.append(f"key column {k!r} is missing from the destination")
            continue
        key_names.append(kf.name)
        if norm(k) not in src_fields:
            problems.append(f"key column {k!r} is missing from the source")
    key_n = {norm(k) for k in key_names}

    payload = [f.name for f in dst.schema.fields
               if norm(f.name) in src_fields and norm(f.name) not in key_n and norm(f.name) not in exclude_n]
    for name in key_names + payload:
        s, d = src_fields.get(norm(name)), dst_fields[norm(name)]
        if s is None:
            continue
        if not same_type(s.dataType, d.dataType):
            problems.append(
                f"column {name!r} is {s.dataType.simpleString()} in the source "
                f"but {d.dataType.simpleString()} in the destination")
            continue
        try:
            comparable(F.col("x"), d.dataType, name)
        except UncomparableColumn as exc:
            problems.append(str(exc))

    source_only = [f.name for f in src.schema.fields if norm(f.name) not in dst_fields]
    destination_only = [f.name for f in dst.schema.fields
                        if norm(f.name) not in src_fields and norm(f.name) not in key_n]
    return Alignment(
        keys=key_names,
        payload=payload,
        source_only=source_only,
        destination_only=destination_only,
        destination_columns=list(dst.columns),
        source_types={f.name: f.dataType for f in src.schema.fields},
        destination_types={f.name: f.dataType for f in dst.schema.fields},
        problems=problems,
    )


def project_source(src: DataFrame, alignment: Alignment) -> DataFrame:
    """The source reduced to the compared columns, renamed to destination spelling."""
    spark = src.sparkSession
    sensitive = _case_sensitive(spark)
    lookup = {(f.name if sensitive else f.name.lower()): f.name for f in src.schema.fields}
    cols = []
    for name in alignment.compared:
        actual = lookup[name if sensitive else name.lower()]
        cols.append(F.col("`" + actual.replace("`", "``") + "`").alias(name))
    return src.select(*cols)


def alignment_report(spark: SparkSession, src: DataFrame, dst: DataFrame, keys: list[str]) -> DataFrame:
    """One row per column name in either table: its role and both types.

    ``types_match`` is NULL when the column is on one side only.
    """
    a = align(src, dst, keys)
    key_set = set(a.keys)
    names = list(dst.columns) + [c for c in src.columns if c not in dst.columns]
    rows = []
    for name in names:
        s = a.source_types.get(name)
        d = a.destination_types.get(name)
        if name in key_set:
            role = "key"
        elif s is not None and d is not None:
            role = "payload"
        elif s is not None:
            role = "source_only"
        else:
            role = "destination_only"
        match = None if s is None or d is None else same_type(s, d)
        rows.append((name, role,
                     strip_nullability(s).simpleString() if s is not None else None,
                     strip_nullability(d).simpleString() if d is not None else None,
                     match))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("destination_type", T.StringType()),
        T.StructField("types_match", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)
