"""Keeping a record of each run's outcome beside the data it changed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.report import SyncReport


def write_report(spark: SparkSession, report: SyncReport, path: str, *, name: str = "") -> DataFrame:
    """Append the one-row report, stamped with the run time and a sync name."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    df = report.to_df(spark).withColumn("sync_name", F.lit(name)).withColumn("reported_at", F.lit(now))
    df.coalesce(1).write.mode("append").parquet(path)
    return df
