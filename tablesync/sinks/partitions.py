"""Catalog tables that change one partition at a time and leave all other files alone.

The partitions carry a number. Each has a folder of its own, written whole
before the catalog hears of it, so a partition is old or new and never half of
either. A new number can be added only once: of two writers that pick the same
one, the second fails and changes nothing.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import quote
from tablesync.sinks.catalog import (HOME_PROPERTY, ID_PROPERTY, KEYS_PROPERTY, CatalogTable, Version, quoted, switching,
                                     text_literal)
from tablesync.sinks.tables import stage_frame


class PartitionedTable(CatalogTable):
    """A table partitioned by one integer column, its last."""

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType, column: str, home: str, *,
               keys: list[str] | None = None, id_column: str | None = None) -> "PartitionedTable":
        """An empty table of ``schema`` plus the partition column; its files go to ``home``."""
        fields = T.StructType([*schema.fields, T.StructField(column, T.IntegerType())])
        spark.sql(f"CREATE TABLE {quoted(name)} ({fields.toDDL()}) USING parquet PARTITIONED BY ({quote(column)}) "
                  f"LOCATION {text_literal(home)}")
        table = cls(spark, name)
        table.set_properties({HOME_PROPERTY: home, KEYS_PROPERTY: ",".join(keys or []), ID_PROPERTY: id_column})
        return table

    @cached_property
    def column(self) -> str:
        return self.partition_columns()[0]

    def numbers(self) -> set[int]:
        """The numbers of the partitions that exist."""
        return {int(r[0].rsplit("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {quoted(self.name)}").collect()}

    def _alter(self, action: str, number: int, location: str) -> None:
        at = f"PARTITION ({quote(self.column)} = {int(number)})"
        what = f"ADD {at} LOCATION" if action == "add" else f"{at} SET LOCATION"
        self.spark.sql(f"ALTER TABLE {quoted(self.name)} {what} {text_literal(location)}")

    def _located(self, number: int) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self.name)} "
                                   f"PARTITION ({quote(self.column)} = {int(number)})")
        return described.where("col_name = 'Location'").first()["data_type"]

    def add(self, df: DataFrame, number: int) -> int:
        """Add ``df``, which lacks the partition column, as partition ``number``; returns its rows.

        Fails if the number is taken; then no reader has seen any of the rows.
        """
        path = f"{self.properties()[HOME_PROPERTY]}/{uuid.uuid4().hex}"
        _, counts = stage_frame(df, path, counts={"rows": F.count(F.lit(1))})
        self._alter("add", number, path)
        self.spark.catalog.refreshTable(self.name)
        return counts["rows"]

    def replace(self, df: DataFrame, numbers: set[int], base: Version) -> None:
        """Make the partitions ``numbers`` hold the rows that ``df`` has for them; the others stay as they are.

        All files are written first. If the table has changed since it was
        ``base``, or the catalog fails halfway, every partition keeps its rows.
        """
        path, column = f"{self.properties()[HOME_PROPERTY]}/{uuid.uuid4().hex}", self.column
        stage_frame(df.where(F.col(quote(column)).isin(*numbers)).repartition(F.col(quote(column))), path, partition_by=[column])
        with switching(self.name):
            self.expect(base)
            known, moved = self.numbers(), {}
            try:
                for number in sorted(numbers):
                    if number in known:
                        moved[number] = self._located(number)
                    self._alter("set" if number in known else "add", number, f"{path}/{column}={number}")
            except Exception:
                for number, location in moved.items():
                    self._alter("set", number, location)
                for number in (self.numbers() - known) & numbers:
                    self._alter("set", number, f"{path}/none")
                raise
            finally:
                self.spark.catalog.refreshTable(self.name)
