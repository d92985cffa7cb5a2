"""The request batch and the grouped publish, checked against the single-table reports."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from oracle import duck
from tablesync.jobs import ledger_sql, requests, roster_sql
from tablesync.jobs.tables import SCHEMAS
from tablesync.sources.readers import SchemaMismatch, read_with_schema


def test_request_batch_outcomes(spark, sf001):
    rows = {r.request_id: r for r in requests.sync_request_batch(spark, sf001).collect()}
    con = duck(sf001)
    roster = con.sql(roster_sql.ROSTER_SYNC_REPORT_SQL).fetchall()[0]
    ledger = con.sql(ledger_sql.LEDGER_SYNC_REPORT_SQL).fetchall()[0]
    # The staff sync plans its changes but its group fails on the link table's delete limit.
    assert (rows[1001].rc, rows[1001].inserts, rows[1001].updates, rows[1001].deletes) == (0, *roster[3:6])
    assert (rows[1002].rc, rows[1002].reason) == (-2, "too_many_deletes")
    assert not rows[1001].published and not rows[1002].published
    assert (rows[1003].rc, rows[1003].inserts, rows[1003].deletes, rows[1003].published) == (
        0, ledger[3], ledger[5], True)
    assert (rows[1004].rc, rows[1004].reason, rows[1004].published) == (-2, "compare_failed", False)
    assert (rows[1005].rc, rows[1005].reason, rows[1005].published) == (-1, "no_key", False)
    for r in (rows[1002], rows[1004], rows[1005]):
        assert (r.inserts, r.updates, r.deletes) == (0, 0, 0)


def test_group_publish_moves_every_table_one_version(spark, sf0001):
    for r in requests.publish_all_or_nothing(spark, sf0001).collect():
        assert r.rc == 0 and r.published
        assert r.version_after == r.version_before + 1
        assert r.rows_after == r.rows_before + r.inserts - r.deletes


def test_declared_schema_refuses_missing_or_retyped_columns(spark, tmp_path):
    path = str(tmp_path / "staff")
    spark.createDataFrame([(1, "A")], "person_no string, org_code string").write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_with_schema(spark, path, SCHEMAS["roster_src"])
    assert "person_no" in str(err.value) and "last_name" in str(err.value)
    ok = T.StructType([T.StructField("org_code", T.StringType())])
    assert read_with_schema(spark, path, ok).count() == 1


def test_a_column_missing_from_one_file_is_refused(spark, tmp_path):
    path = str(tmp_path / "in parts%20")
    both = spark.createDataFrame([(1, "a")], "k int, v string").coalesce(1)
    for name in ("a", "b"):
        both.write.mode("append").option("compression", "none").parquet(path)
    assert read_with_schema(spark, path, both.schema).count() == 2
    for i in range(4):
        both.select("k").write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="'v' is missing"):
            read_with_schema(spark, path, both.schema)
    split = str(tmp_path / "split")
    both.write.partitionBy("k").parquet(split)
    assert read_with_schema(spark, split, both.schema).count() == 1
