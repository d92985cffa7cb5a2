"""Reading the tables a sync compares.

A table is named by a catalog name or by a path. Reading with a declared
schema checks the stored columns first, so a file whose columns are missing
or typed differently is refused instead of being read as NULLs or coerced.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.operators.schema import same_type


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def read_table(spark: SparkSession, ref: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table if ``ref`` names one, else the files at path ``ref``."""
    if "/" not in ref and spark.catalog.tableExists(ref):
        return spark.table(ref)
    return spark.read.format(fmt).load(ref)


def check_schema(stored: T.StructType, declared: T.StructType, where: str = "table") -> None:
    """Raise :class:`SchemaMismatch` naming every missing or retyped column."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"column {f.name!r} is missing")
        elif not same_type(have[f.name], f.dataType):
            problems.append(f"column {f.name!r} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_with_schema(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``declared``, after checking the schema of every file against it.

    Spark takes the schema of one file for all, and a column that another file
    lacks would read as NULL there. So each file's own schema is looked up, a few
    at a time. Rows come back exactly as stored: nothing is trimmed, cast or
    collapsed.
    """
    whole = spark.read.format(fmt).load(path)
    check_schema(whole.schema, declared, path)
    files = [unquote(f) for f in whole.inputFiles()]

    def check(file: str) -> None:
        in_path = set(re.findall(r"/([^/=]+)=[^/]*(?=/)", file))  # partition columns are in the folders' names
        own = T.StructType([f for f in declared.fields if f.name not in in_path])
        check_schema(spark.read.format(fmt).load(file).schema, own, file)

    if len(files) > 1:
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(check, files))
    return spark.read.format(fmt).schema(declared).load(path)
