"""Destination tables in Spark's catalog that change whole or not at all.

A Parquet table has no transactional update, and overwriting its folder while
reading it destroys the data. :class:`CatalogTable` therefore writes the new
rows to a fresh folder and then points the table there with ``ALTER TABLE … SET
LOCATION``: readers see the whole old table or the whole new one, a failed write
changes nothing, and the old folder stays, so a group of tables can switch back.

A sync remembers which :class:`Version` it compared: the folder and the names of
its files. If another writer has switched the table or added files since,
publishing fails instead of undoing that change. The catalog has no
compare-and-set, so writers of one table should share a driver, where a lock
covers the check and the switch, or be scheduled apart.

Properties of the table keep what a sync must know: ``sync.keys`` (key columns,
separated by commas), ``sync.id`` (the id column of a table without a key),
``sync.versions`` (the folder for new versions; by default one beside the
table's first folder), and a note for each version a sync has published.

A table clustered by its key into buckets stays so: new versions are written in
the same buckets, and comparing by key then needs no shuffle of the table.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.sinks.tables import stage_frame

KEYS_PROPERTY, ID_PROPERTY, HOME_PROPERTY, NOTE_PROPERTY = "sync.keys", "sync.id", "sync.versions", "sync.note."
#: Ending of the folder, beside a table's first one, that holds its later versions.
VERSIONS = "__versions"
#: One lock for each table name: check and switch belong together.
_SWITCHING: dict[str, threading.Lock] = defaultdict(threading.Lock)


def switching(name: str) -> threading.Lock:
    """Held while a table is checked and switched."""
    return _SWITCHING[name]


class TableMoved(RuntimeError):
    """Another writer has changed the table since a sync compared it."""


@dataclass(frozen=True)
class Version:
    """What a table held at one moment: its folder, a checksum of its file names, and the note of the sync that wrote it."""

    path: str
    files: str
    note: dict = field(default_factory=dict, compare=False)

    @property
    def rows(self) -> int | None:
        return self.note.get("rows")


def quoted(name: str) -> str:
    """A table name of one or more parts, back-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _checksum(df: DataFrame) -> str:
    """Of the names of the files that ``df`` reads; every write gives new names."""
    return hashlib.sha256("\n".join(sorted(f.rsplit("/", 1)[-1] for f in df.inputFiles())).encode()).hexdigest()


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A catalog table over files that publishes by switching its location."""

    def __init__(self, spark: SparkSession, name: str, fmt: str = "parquet"):
        self.spark, self.name, self.fmt = spark, name, fmt

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType, path: str, *, versions: str | None = None,
               keys: list[str] | None = None, id_column: str | None = None) -> "CatalogTable":
        """Register the files at ``path`` (none yet for an empty table) as a table; they are only ever read."""
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        table = cls(spark, name)
        table.set_properties({HOME_PROPERTY: versions, KEYS_PROPERTY: ",".join(keys or []), ID_PROPERTY: id_column})
        return table

    # What the catalog says ---------------------------------------------------

    def properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {quoted(self.name)}").collect()}

    def set_properties(self, values: dict[str, str | None]) -> None:
        given = ", ".join(f"{text_literal(k)} = {text_literal(v)}" for k, v in values.items() if v)
        if given:
            self.spark.sql(f"ALTER TABLE {quoted(self.name)} SET TBLPROPERTIES ({given})")

    def keys(self) -> list[str] | None:
        """The declared key columns, if any."""
        return [k.strip() for k in self.properties().get(KEYS_PROPERTY, "").split(",") if k.strip()] or None

    def id_column(self) -> str | None:
        """The declared id column, if any."""
        return self.properties().get(ID_PROPERTY, "").strip() or None

    def location(self) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self.name)}")
        return described.where(F.col("col_name") == "Location").first()["data_type"].rstrip("/")

    def buckets(self) -> tuple[int, list[str]] | None:
        """Number and columns of the buckets that the table's files are sorted into, if any."""
        told = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self.name)}").collect()}
        columns = [c.name for c in self.spark.catalog.listColumns(self.name) if c.isBucket]
        return (int(told["Num Buckets"]), columns) if columns else None

    def partition_columns(self) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.name) if c.isPartition]

    # Reading -------------------------------------------------------------------

    def current(self) -> Version:
        """The version that readers see now."""
        self.spark.catalog.refreshTable(self.name)
        path, files = self.location(), _checksum(self.spark.table(self.name))
        note = json.loads(self.properties().get(NOTE_PROPERTY + path.rsplit("/", 1)[-1], "{}"))
        # What the note says of the rows holds only as long as no one has added any.
        return Version(path, files, note if note.get("files") == files else {})

    def notes(self) -> list[dict]:
        """The notes of the published versions that led to the current one, oldest first."""
        stored, at, found = self.properties(), self.location().rsplit("/", 1)[-1], []
        while note := stored.get(NOTE_PROPERTY + at):
            found.append(json.loads(note))
            at = found[-1]["after"]
        return found[::-1]

    def read(self) -> DataFrame:
        """The rows that the table holds now; later changes don't reach the returned DataFrame."""
        return self.spark.table(self.name)

    # Writing -------------------------------------------------------------------

    def stage(self, df: DataFrame) -> tuple[str, dict]:
        """Write ``df`` to a new folder that no reader sees yet; returns the folder and a note of its rows and files."""
        if self.partition_columns():
            raise ValueError(f"table {self.name} is partitioned; switching its location would not change its rows")
        home = self.properties().get(HOME_PROPERTY)
        if not home:
            home = f"{self.location()}{VERSIONS}"
            self.set_properties({HOME_PROPERTY: home})
        path = f"{home}/{uuid.uuid4().hex}"
        buckets = self.buckets()
        if buckets is None:
            stored, counts = stage_frame(df, path, counts={"rows": F.count(F.lit(1))})
            return path, {**counts, "files": _checksum(stored)}
        # Spark writes buckets only for a table, so the folder has one while it is written.
        (number, columns), watch, draft = buckets, Observation(), f"{self.name}__{uuid.uuid4().hex}"
        dealt = df.repartition(number, *columns).observe(watch, F.count(F.lit(1)).alias("rows"))
        dealt.write.format(self.fmt).option("path", path).bucketBy(number, *columns).sortBy(*columns).saveAsTable(draft)
        files = _checksum(self.spark.table(draft))
        self.spark.sql(f"DROP TABLE {quoted(draft)}")
        return path, {"rows": int(watch.get["rows"]), "files": files}

    def commit(self, staged: tuple[str, dict], base: Version, note: dict | None = None) -> Version:
        """Make a staged folder the table, unless it has changed since it was ``base``."""
        path, written = staged
        with switching(self.name):
            self.expect(base)
            # Notes belong to folders, so one that is written before a failed switch is never read.
            stored = {**(note or {}), **written, "after": base.path.rsplit("/", 1)[-1]}
            self.set_properties({NOTE_PROPERTY + path.rsplit("/", 1)[-1]: json.dumps(stored)})
            self._point_to(path)
            return self.current()

    def revert(self, to: Version, done: Version) -> None:
        """Point the table back to ``to``, unless it has changed since ``done`` was published."""
        with switching(self.name):
            self.expect(done)
            self._point_to(to.path)

    def publish(self, df: DataFrame, base: Version, note: dict | None = None) -> Version:
        """Stage and commit in one call."""
        return self.commit(self.stage(df), base, note)

    def expect(self, version: Version) -> None:
        """Fail if another writer has changed the table since it was ``version``."""
        if self.current() != version:
            raise TableMoved(f"another writer has changed table {self.name} since it was compared")

    def _point_to(self, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {quoted(self.name)} SET LOCATION {text_literal(path)}")
        self.spark.catalog.refreshTable(self.name)


def publish_group(items: list[tuple[CatalogTable, DataFrame | None, Version, dict]]) -> bool:
    """Publish several tables so that all switch or none stays switched.

    Each item is a table, its new rows (None to leave it as it is), the version
    that was compared and a note. All rows are written first, several tables at
    a time; a failure there switches nothing. A failure while switching, or a
    table that another writer has changed, points the tables already switched
    back. Readers may briefly see a mix during the switch.
    """
    def written(item: tuple) -> tuple[str, dict] | None:
        return None if item[1] is None else item[0].stage(item[1])

    switched = []
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(4, len(items)))) as pool:
            staged = list(pool.map(written, items))
        for (table, _, base, note), folder in zip(items, staged):
            if folder is None:
                table.expect(base)
            else:
                switched.append((table, base, table.commit(folder, base, note)))
    except Exception:
        for table, base, done in reversed(switched):
            table.revert(base, done)
        return False
    return True
