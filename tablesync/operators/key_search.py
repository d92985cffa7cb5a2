"""Finding the keys of a table that declares none.

Two rows that agree on some columns show that these columns are no key, and
that every key must use one of the columns in which the rows differ. The search
collects such demands, tests only the smallest column sets that meet all demands
known so far, and learns new ones from the sets that fail. It ends when all of
the sets pass; these are then all the keys that hold no smaller key. Most column
sets are never tested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import quote

#: Column sets tested in one job; each adds a copy of the narrow rows to its shuffle.
SETS_PER_JOB = 32
#: Strings longer than this are grouped by their SHA-256 digest.
LONG_TEXT = 64

ColumnSet = frozenset[int]


def smallest_covers(demands: Iterable[ColumnSet]) -> list[ColumnSet]:
    """All sets that share a column with every demand and have no smaller such set within them."""
    covers: list[ColumnSet] = [frozenset()]
    for demand in demands:
        meet = [c for c in covers if c & demand]
        grown = {c | {column} for c in covers if not c & demand for column in demand}
        covers = meet + [g for g in grown if not any(m <= g for m in meet)]
    return covers


def _new_demands(rows: DataFrame, names: list[str], sets: list[ColumnSet]) -> dict[ColumnSet, set[ColumnSet]]:
    """For each of ``sets`` that is no key, which columns vary among rows that agree on it.

    At most one row per set and combination of columns reaches the driver, whatever the table's size.
    """
    varies = F.array_compact(F.array(*(F.when(F.min(f"hash_{n}") != F.max(f"hash_{n}"), i) for i, n in enumerate(names))))
    groups = rows.groupingSets([[names[i] for i in sorted(s)] for s in sets], *names).agg(
        F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("copies"), varies.alias("varies"))
    found: dict[ColumnSet, set[ColumnSet]] = {}
    for r in groups.where("copies > 1").select("left_out", "varies").distinct().collect():
        tested = frozenset(i for i in range(len(names)) if not r["left_out"] >> (len(names) - 1 - i) & 1)
        found.setdefault(tested, set()).add(frozenset(r["varies"]))
    return found


def find_keys(df: DataFrame, columns: list[str]) -> list[list[str]]:
    """Every set of ``columns`` without NULLs on which no two rows agree, and that holds no smaller such set.

    Strings compare exactly. A table with repeated rows has no key; in an empty
    one every column is a key.
    """
    if not columns:
        return []
    nulls = df.agg(*(F.count_if(F.col(quote(c)).isNull()).alias(f"n{i}") for i, c in enumerate(columns))).first()
    columns = [c for c, n in zip(columns, nulls) if not n]
    types, names = {f.name: f.dataType for f in df.schema.fields}, [f"c{i}" for i in range(len(columns))]
    values = []
    for name, column in zip(names, columns):
        value = F.col(quote(column))
        if isinstance(types[column], T.StringType):
            value = F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("sha256 "), F.sha2(value, 256))).otherwise(value)
        values += [value.alias(name), F.xxhash64(F.col(quote(column))).alias(f"hash_{name}")]
    rows, every = df.select(*values), frozenset(range(len(columns)))
    demands, proven = {every}, set()
    # Rows that differ in one column only make the strongest demands, so they are looked for first.
    tests = [every - {i} for i in every] if len(every) > 1 else [every] if every else []
    while tests:
        failed = _new_demands(rows, names, tests[:SETS_PER_JOB])
        proven |= set(tests[:SETS_PER_JOB]) - set(failed)
        demands = demands.union(*failed.values())
        covers = smallest_covers(sorted(demands, key=lambda d: (len(d), sorted(d))))
        tests = sorted((c for c in covers if c not in proven), key=sorted)
    return sorted(sorted(columns[i] for i in c) for c in smallest_covers(demands) if c)
