"""Where a run keeps what it stages: change sets, numbered rows, new versions.

The workspace lives under the folder the session names in
``spark.checkpoint.dir``, which a cluster sets to storage every executor can
reach. Each run takes a fresh sub-folder, and each staged item a fresh path, so
concurrent or repeated runs never write to the same place and nothing is ever
overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoWorkspace(RuntimeError):
    """The session names no shared folder to stage data in."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise NoWorkspace("set spark.checkpoint.dir to a folder that every executor can reach")
    return str(root).rstrip("/")


class Workspace:
    """A folder of staged data for one run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/tablesync/run-{uuid.uuid4().hex}").rstrip("/")

    def path(self, name: str) -> str:
        """A new path for ``name`` that nothing has written yet."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def child(self, name: str) -> "Workspace":
        """A stable sub-folder, for state that a restart must find again."""
        return Workspace(self.spark, f"{self.root}/{name}")
