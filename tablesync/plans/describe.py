"""Naming the Spark jobs a sync runs, so an event log or the UI shows which step each is."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

_DESCRIPTION = "spark.job.description"


@contextmanager
def described(spark: SparkSession, text: str):
    """Label the jobs started inside the block with ``text``; restores the previous label."""
    try:
        sc = spark.sparkContext
        previous = sc.getLocalProperty(_DESCRIPTION)
    except Exception:
        yield
        return
    sc.setJobDescription(f"tablesync: {text}")
    try:
        yield
    finally:
        sc.setLocalProperty(_DESCRIPTION, previous)
