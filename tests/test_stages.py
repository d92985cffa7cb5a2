"""Single stages on an empty extract, estimates with NULLs, and keyless sync of named tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync import Workspace, align
from tablesync.jobs import roster
from tablesync.jobs.tables import SCHEMAS, load
from tablesync.operators.approx import approx_change_counts
from tablesync.plans.database import sync_table


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


@pytest.fixture
def emptied(spark, odd, tmp_path):
    """A folder whose staff extract has no rows."""
    spark.createDataFrame([], SCHEMAS["roster_src"]).write.parquet(str(tmp_path / "roster_src.parquet"))
    load(spark, odd, "roster_dst").write.parquet(str(tmp_path / "roster_dst.parquet"))
    return str(tmp_path)


def test_stages_on_an_empty_extract(spark, emptied):
    copy = load(spark, emptied, "roster_dst")
    assert same_rows(roster.roster_apply_inserts(spark, emptied), copy)
    assert same_rows(roster.roster_apply_updates(spark, emptied), copy)
    keyless = copy.where("org_code is null or person_no is null")
    assert same_rows(roster.roster_apply_deletes(spark, emptied), keyless)
    keyed = copy.count() - keyless.count()
    assert [tuple(r) for r in roster.roster_change_set(spark, emptied).groupBy("op").count().collect()] == [
        ("delete", keyed)]
    assert roster.roster_guard_deletes(spark, emptied).first()["measured"] == keyed
    assert roster.roster_bad_key_quarantine(spark, emptied).isEmpty()
    assert roster.roster_change_review_sample(spark, emptied).where("op <> 'delete'").isEmpty()


def test_schema_alignment_names_the_role_of_every_column(spark, odd):
    report = {r[0]: tuple(r)[1:] for r in roster.roster_schema_alignment(spark, odd).collect()}
    source, copy = SCHEMAS["roster_src"].names, SCHEMAS["roster_dst"].names
    assert set(report) == set(source) | set(copy)
    roles = {name: row[0] for name, row in report.items()}
    assert len({roles["org_code"], roles["salary"], roles["extract_ts"], roles["cost_center"]}) == 4
    assert roles["org_code"] == roles["person_no"] and roles["extract_ts"] == roles["source_system"]


def test_estimates_see_where_nulls_are(spark):
    schema = "k int, xs array<string>, s struct<a: string, b: string>, m map<string, string>"
    src = spark.createDataFrame([(1, [None, "x"], ("y", None), {"p": "q"}), (2, ["x"], ("y", None), {}),
                                 (3, ["x"], None, {"p": None})], schema)
    dst = spark.createDataFrame([(1, ["x", None], ("y", None), {"p": "q"}), (2, ["x"], (None, "y"), {}),
                                 (3, ["x"], None, {"p": None})], schema)
    assert tuple(approx_change_counts(src, dst, align(src, dst, ["k"])).first()) == (0, 2, 0)


def test_estimates_of_wide_tables(spark):
    wide = [F.lit(None).cast("int").alias(f"c{i}") for i in range(69)]
    src = spark.range(3).select("id", *wide, F.lit(1).alias("last"))
    dst = spark.range(1, 4).select("id", F.lit(1).alias("c0"), *wide[1:], F.lit(None).cast("int").alias("last"))
    assert tuple(approx_change_counts(src, dst, align(src, dst, ["id"])).first()) == (1, 2, 1)


def test_keyless_sync_of_named_tables(spark, tmp_path):
    try:
        spark.createDataFrame([(None, "a"), (None, "c")], "id int, v string").write.saveAsTable("postings_new")
        spark.createDataFrame([(1, "a"), (7, "b")], "id int, v string").write.saveAsTable("postings")
        spark.sql("ALTER TABLE postings SET TBLPROPERTIES ('sync.id' = 'id')")
        ws = Workspace(spark, str(tmp_path))
        report = sync_table("postings_new", "postings", ws).report
        assert (report.rc, report.inserts, report.deletes) == (0, 1, 1)
        assert sorted(map(tuple, spark.table("postings").collect())) == [(1, "a"), (2, "c")]
        assert not sync_table("postings_new", "postings", ws, id_column="id").published
    finally:
        spark.sql("DROP TABLE IF EXISTS postings_new")
        spark.sql("DROP TABLE IF EXISTS postings")
