"""Plan shape: the comparison shuffles each table once, pushes scope filters into the
scan, and runs no Python, cartesian product or single-partition window over table rows."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tablesync import CatalogTable, Workspace, align, compare_keyed, content_groups, plan_keyed
from tablesync.jobs.roster import roster_sync
from tablesync.jobs.tables import ROSTER_KEY, load


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def header(text: str) -> str:
    return text.split("\n\n")[0]


def test_keyed_comparison_shuffles_each_side_once(spark, sf001):
    src, dst = load(spark, sf001, "roster_src"), load(spark, sf001, "roster_dst")
    text = header(plan_text(compare_keyed(src, dst, align(src, dst, ROSTER_KEY))))
    assert text.count("Exchange") == 2
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_source_shuffles_one_payload_per_key(spark, sf001):
    src, dst = load(spark, sf001, "roster_src"), load(spark, sf001, "roster_dst")
    text = plan_text(compare_keyed(src, dst, align(src, dst, ROSTER_KEY)))
    partial = [line for line in text.splitlines() if "partial_min(__ts_new" in line]
    assert partial and all("partial_max(__ts_new" not in line for line in partial)


def test_bucketed_destination_is_compared_without_a_shuffle(spark, sf001, tmp_path):
    src, held = load(spark, sf001, "roster_src"), load(spark, sf001, "roster_dst")
    ws, name = Workspace(spark, str(tmp_path / "ws")), "roster_buckets"
    spark.sql(f"CREATE TABLE {name} ({held.schema.toDDL()}) USING parquet CLUSTERED BY (org_code, person_no) "
              f"SORTED BY (org_code, person_no) INTO 8 BUCKETS LOCATION '{tmp_path}/first'")
    try:
        target = CatalogTable(spark, name)
        assert target.publish(held, target.current()).rows == held.count()
        assert plan_keyed(src, target, ROSTER_KEY, ws, on_bad_key="skip").publish().published
        text = header(plan_text(compare_keyed(src, target.read(), align(src, target.read(), ROSTER_KEY))))
        assert text.count("Exchange") == 1
        assert not plan_keyed(src, target, ROSTER_KEY, ws, on_bad_key="skip").has_changes
        assert target.read().count() == roster_sync(spark, sf001).count()
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_scope_filter_reaches_the_scan(spark, sf001):
    src, dst = load(spark, sf001, "roster_src"), load(spark, sf001, "roster_dst")
    text = plan_text(compare_keyed(src, dst, align(src, dst, ROSTER_KEY), scope=F.col("org_code") == "ORG-HQ"))
    assert text.count("PushedFilters: [IsNotNull(org_code), EqualTo(org_code,ORG-HQ)]") == 2


def test_comparison_reads_only_compared_columns(spark, sf001):
    src, dst = load(spark, sf001, "roster_src"), load(spark, sf001, "roster_dst")
    text = plan_text(compare_keyed(src, dst, align(src, dst, ROSTER_KEY)))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("source_system" not in s and "cost_center" not in s for s in scans)


def test_content_comparison_is_one_aggregation(spark, sf001):
    src, dst = load(spark, sf001, "ledger_src"), load(spark, sf001, "ledger_dst")
    payload = [c for c in dst.columns if c not in ("entry_id", "import_batch")]
    text = header(plan_text(content_groups(src, dst, payload, "entry_id", dst.schema["entry_id"].dataType)))
    assert text.count("Exchange") == 1 and "HashAggregate" in text
