"""Testing a claimed key of the shared line-item table against its data.

Before a table is synced by a key, the key must hold: a sync that trusts a key
that repeats would update or delete the wrong rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.jobs.tables import load
from tablesync.operators.checks import key_violations

LINEITEM_CLAIMED_KEY = ["l_orderkey", "l_linenumber"]

# Reference SQL (DuckDB) for the check, over all eleven line-item columns.
_LINEITEM = ("l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, "
             "l_returnflag, l_linestatus, l_shipdate")

LINEITEM_CLAIMED_KEY_DUPLICATES_SQL = f"""
SELECT l_orderkey, l_linenumber, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key'
            WHEN count(*) > 1 THEN 'conflict' ELSE 'repeat' END AS reason
FROM (SELECT {_LINEITEM}, count(*) AS c FROM lineitem GROUP BY {_LINEITEM}) t
GROUP BY l_orderkey, l_linenumber
HAVING l_orderkey IS NULL OR l_linenumber IS NULL OR sum(c) > 1
"""


def lineitem_claimed_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) groups that have a NULL part or more than one row."""
    lineitem = load(spark, data_dir, "lineitem")
    payload = [c for c in lineitem.columns if c not in LINEITEM_CLAIMED_KEY]
    return key_violations(lineitem, LINEITEM_CLAIMED_KEY, payload)
