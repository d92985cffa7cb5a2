"""The outcome of a sync run: return code, reason, message and row counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.functions import messages as M

REPORT_SCHEMA = T.StructType([
    T.StructField("rc", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("inserts", T.LongType()),
    T.StructField("updates", T.LongType()),
    T.StructField("deletes", T.LongType()),
])


class SyncFailed(RuntimeError):
    """Raised by :meth:`SyncReport.raise_for_status` for a refused or failed run."""


@dataclass
class SyncReport:
    """What a run did. Counts are zero whenever ``rc`` is not 0."""

    rc: int
    reason: str
    msg: str
    inserts: int = 0
    updates: int = 0
    deletes: int = 0

    @classmethod
    def failure(cls, code: tuple[int, str], msg: str) -> "SyncReport":
        return cls(code[0], code[1], msg, 0, 0, 0)

    @classmethod
    def success(cls, inserts: int, updates: int, deletes: int, note: str = "") -> "SyncReport":
        return cls(M.OK[0], M.OK[1], M.success_message(deletes, inserts, updates) + note,
                   inserts, updates, deletes)

    @property
    def ok(self) -> bool:
        return self.rc == 0

    def as_tuple(self) -> tuple:
        return (self.rc, self.reason, self.msg, self.inserts, self.updates, self.deletes)

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The report as a one-row DataFrame."""
        return spark.createDataFrame([self.as_tuple()], REPORT_SCHEMA)

    def raise_for_status(self) -> None:
        if not self.ok:
            raise SyncFailed(f"{self.rc} {self.reason}: {self.msg}")


def reports_df(spark: SparkSession, reports: list[SyncReport]) -> DataFrame:
    """Several reports as one DataFrame, in the given order."""
    return spark.createDataFrame([r.as_tuple() for r in reports], REPORT_SCHEMA)


def sync_report(result, spark: SparkSession | None = None) -> DataFrame:
    """The one-row report of a sync plan or result: rc, reason, msg and the three counts."""
    report = result.report if hasattr(result, "report") else result
    session = spark or SparkSession.getActiveSession()
    return report.to_df(session)
