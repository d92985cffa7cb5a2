"""What became of deleted ids when a sync by content renumbered altered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.compare import quote
from tablesync.operators.approx import payload_hash


def _left_out(rows: DataFrame, id_col: str, payload: list[str]) -> DataFrame:
    """Each row once per payload column: the column's ``place``, and two hashes of the content without it."""
    others = [[c for c in payload if c != name] for name in payload]
    entries = [F.struct(F.lit(i).alias("place"), payload_hash(rows, rest).alias("h1"),
                        F.xxhash64(F.lit(i), payload_hash(rows, rest[::-1])).alias("h2")) for i, rest in enumerate(others)]
    return rows.select(F.col(quote(id_col)).alias("id"), F.explode(F.array(*entries)).alias("e")).select("id", "e.*")


def id_map(deleted: DataFrame, inserted: DataFrame, id_col: str, payload: list[str]) -> DataFrame:
    """Pair deleted with inserted rows that differ in exactly one column.

    Both tables hold ``id_col`` and ``payload``, each content once, and share no
    content. Output, one row per deleted row: ``old_id``; ``matches``, the
    number of inserted rows that differ from it in one column; if that is one and
    the inserted row has no other match either, its id as ``new_id`` and the
    ``changed_column``; and ``id_reused``, whether an inserted row got the old id.

    Rows that agree in all columns but one share the hashes that leave it out.
    Only numbers of rows per hash are joined back, never rows with rows, so
    many alike rows cost no more than others.
    """
    key = ["place", "h1", "h2"]
    old = _left_out(deleted, id_col, payload)
    new = _left_out(inserted, id_col, payload)
    tagged = old.select(*key, F.col("id").alias("old"), F.lit(None).cast("long").alias("new")).unionByName(
        new.select(*key, F.lit(None).cast("long").alias("old"), F.col("id").alias("new")))
    groups = tagged.groupBy(*key).agg(F.count("old").alias("n_old"), F.count("new").alias("n_new"),
                                      F.max("new").alias("new_id")).where("n_old > 0 and n_new > 0")
    # A row matches all rows of the other side in its groups, and no row in two of them.
    of_old = old.join(groups, key).groupBy(F.col("id").alias("old_id")).agg(
        F.sum("n_new").alias("matches"), F.max("new_id").alias("new_id"), F.max("place").alias("place"))
    of_new = new.join(groups, key).groupBy(F.col("id").alias("new_id")).agg(F.sum("n_old").alias("n_old"))
    single = of_new.where("n_old = 1").select("new_id", F.lit(True).alias("single"))
    paired = of_old.join(single, "new_id", "left").withColumn("sure", (F.col("matches") == 1) & F.col("single").isNotNull())
    names = F.array(*[F.lit(c) for c in payload])
    reused = inserted.select(F.col(quote(id_col)).alias("old_id"), F.lit(True).alias("reused"))
    return deleted.select(F.col(quote(id_col)).alias("old_id")).join(paired, "old_id", "left").join(
        reused, "old_id", "left").select(
        "old_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), F.when(F.col("sure"), F.col("new_id")).alias("new_id"),
        F.when(F.col("sure"), F.get(names, F.col("place"))).alias("changed_column"),
        F.col("reused").isNotNull().alias("id_reused"))
