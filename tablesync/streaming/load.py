"""Adding rows to a table as they arrive, each content once and nothing ever deleted.

Every group of arrivals becomes one partition of the destination, so a load
writes no more than its new rows, and readers see all of them or none. Rows
whose content the table already has are left out. That makes a repeat harmless:
if a run stops after it has added a partition but before the stream notes it,
the next run finds nothing new in the same arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.compare import all_equal, quote
from tablesync.operators.approx import payload_hash
from tablesync.operators.ids import assign_ids, max_id_value
from tablesync.sinks.partitions import PartitionedTable
from tablesync.sinks.workspace import Workspace


def unseen(arrived: DataFrame, table: DataFrame, payload: list[str]) -> DataFrame:
    """Distinct contents of ``arrived`` that no row of ``table`` has.

    The table is searched for the arrivals, not the other way round: they are
    usually few, so Spark can send them to the table's rows.
    """
    new = arrived.select(*[F.col(quote(c)) for c in payload]).distinct()
    new = new.withColumn("__hash", payload_hash(new, payload))
    held = table.withColumn("__hash", payload_hash(table, payload))

    def same(a: DataFrame, b: DataFrame):
        return (a["__hash"] == b["__hash"]) & all_equal([(a[quote(c)], b[quote(c)]) for c in payload])

    found = held.join(new, same(held, new), "left_semi").select("__hash", *[F.col(quote(c)) for c in payload]).distinct()
    return new.join(found, same(new, found), "left_anti").drop("__hash")


def load_arrivals(arrived: DataFrame, target: PartitionedTable, id_column: str, payload: list[str],
                  workspace: Workspace) -> int:
    """Add the new contents among ``arrived`` with ids after the highest one; returns how many there were.

    Columns that the arrivals lack are NULL. If another load takes the next
    partition first, this one fails without a trace and can be repeated.
    """
    number, table = max(target.numbers(), default=-1) + 1, target.read()
    fresh = unseen(arrived, table, payload)
    numbered = assign_ids(fresh, id_column, max_id_value(table, id_column), payload, workspace,
                          id_type=table.schema[id_column].dataType)
    if numbered.isEmpty():
        return 0
    columns = [F.col(quote(f.name)) if f.name in numbered.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in table.schema if f.name != target.column]
    return target.add(numbered.select(*columns), number)


def stream_load(arrivals: DataFrame, target: PartitionedTable, id_column: str, payload: list[str], workspace: Workspace,
                checkpoint: str) -> None:
    """Load everything that has arrived on the stream since the last run with this ``checkpoint``."""
    stored = arrivals.select(*[F.col(quote(c)) for c in payload]).schema

    def load(batch: DataFrame, _: int) -> None:
        path = workspace.path("arrived")  # stored once, since finding what is new reads it more than once
        batch.select(*[F.col(quote(c)) for c in payload]).write.parquet(path)
        load_arrivals(target.spark.read.schema(stored).parquet(path), target, id_column, payload, workspace)

    arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
