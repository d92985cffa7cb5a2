"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, what the step
before it kept, and the folder of the other tables; all but the last return
the columns of ``documents``. ``run`` writes every step's result to the shared
workspace and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import contamination, packing, repeated_lines, simhash, toxicity
from tablesync.llm.common import staged
from tablesync.llm.queries import vocabulary_path
from tablesync.sinks.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier trained on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), Workspace(spark))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier out of the texts, and count their characters anew."""
    cut = repeated_lines.drop_repeated_lines(docs, Workspace(spark))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, Workspace(spark))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), Workspace(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, vocabulary_path(), Workspace(spark))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs, workspace = spark.read.parquet(f"{sf_dir}/documents.parquet"), Workspace(spark)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), workspace, name)
    return docs
