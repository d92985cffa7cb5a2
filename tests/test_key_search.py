"""The search for undeclared keys against trying every set of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from oracle import duck
from tablesync.jobs.reporting import sync_key_candidates, usable_keys
from tablesync.operators.key_search import find_keys


def keys_by_trial(rows: list[tuple], columns: list[str]) -> list[list[str]]:
    found: list[set[int]] = []
    for size in range(1, len(columns) + 1):
        for tried in combinations(range(len(columns)), size):
            values = [tuple(r[i] for i in tried) for r in rows]
            if (not any(key <= set(tried) for key in found) and len(set(values)) == len(rows)
                    and not any(v is None for value in values for v in value)):
                found.append(set(tried))
    return sorted(sorted(columns[i] for i in key) for key in found)


@pytest.mark.parametrize("seed", range(6))
def test_finds_the_same_keys_as_trying_all_sets(spark, seed):
    rng = random.Random(seed)
    columns = ["a", "b.c", "hash_c0", "D", "e f", "g"]
    rows = list({tuple(rng.randrange(2 + 2 * i) if i < 5 or rng.random() < 0.99 else None for i in range(6))
                 for _ in range(12 + 10 * seed)})
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` int" for c in columns))
    assert find_keys(df, columns) == keys_by_trial(rows, columns)


def test_tables_without_rows_columns_or_keys(spark):
    df = spark.createDataFrame([("x" * 99, 1), ("x" * 98 + "y", 1)], "a string, b int")
    assert find_keys(df, ["a", "b"]) == [["a"]]
    assert find_keys(df, ["b"]) == find_keys(df, []) == find_keys(df.union(df), ["a", "b"]) == []
    assert find_keys(df.limit(0), ["a", "b"]) == [["a"], ["b"]]
    assert find_keys(df.selectExpr("a", "cast(NULL AS int) AS b"), ["b"]) == []


def test_figures_of_a_key(spark):
    copy = spark.createDataFrame([(1, "p"), (2, "p"), (3, "q")], "id int, v string")
    source = spark.createDataFrame([(1, "p"), (1, "p"), (2, "p"), (2, None), (None, "z"), (9, "z")], "id int, v string")
    assert usable_keys(source, copy) == [("id", 2, 3)]
    assert usable_keys(source.limit(0), copy) == [(None, None, None)]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_job_finds_the_keys_of_every_table(spark, request, data):
    folder = request.getfixturevalue(data)
    con, want = duck(folder), set()
    for table in ("roster", "ledger", "memberships"):
        described = {side: dict(r[:2] for r in con.sql(f"DESCRIBE {table}_{side}").fetchall()) for side in ("src", "dst")}
        columns = [c for c, t in described["dst"].items() if c in described["src"]
                   and t in ("BIGINT", "INTEGER", "VARCHAR", "DATE", "TIMESTAMP", "TIMESTAMP WITH TIME ZONE")
                   and con.sql(f"SELECT count({c}) FROM {table}_src").fetchall()[0][0]]
        rows = con.sql(f"SELECT {', '.join(columns)} FROM {table}_dst").fetchall()
        want |= {(f"{table}_dst", ",".join(key)) for key in keys_by_trial(rows, columns) or []} or {(f"{table}_dst", None)}
    found = sync_key_candidates(spark, folder).collect()
    assert {(r["table_name"], r["key_columns"]) for r in found} == want and len(found) == len(want)
