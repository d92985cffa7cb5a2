"""The corpus operators applied to the tables of a data folder, with production settings.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``conversations``, ``benchmark`` and ``embeddings`` as
Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import contamination, credentials, hash_forest, packing, quality, repeated_lines, sharding, simhash
from tablesync.llm import token_alignment, toxicity, transcripts, url_rules
from tablesync.llm.common import staged
from tablesync.llm.url_rules import host_rule, word_rule
from tablesync.sinks.workspace import Workspace

SHARDS = 24
#: One in so many vectors, by id, is a query of the neighbour search.
QUERY_STEP = 50
#: The longest of these that fits decides; other addresses are judged by the patterns below.
HOST_RULES = [host_rule("org/", "allow"), host_rule("example.org/es/", "block"), host_rule("example.org/en/1", "block"),
              host_rule("com/fr/", "allow"), host_rule("com/de/", "block")]
#: Words of hosts, and of paths, whose pages hold no text worth training on.
HOST_WORDS = {
    "gambling": ("casino", "poker", "roulette", "jackpot", "slots"),
    "betting": ("bets", "betting", "sportsbook"),
    "pharmacy spam": ("cheap-pills", "viagra", "cialis"),
    "trackers": ("ads-track", "adserver", "doubleclick"),
    "link farms": ("spam-farm", "link-farm", "backlinks"),
    "adult": ("adult", "porn", "xxx"),
}
PATH_WORDS = {
    "accounts": ("login", "signin", "sign-in", "signup", "register", "reset-password"),
    "shopping carts": ("cart", "checkout", "basket", "wishlist"),
    "site machinery": ("wp-admin", "wp-login", "cgi-bin", "xmlrpc", "captcha"),
}
PATTERN_RULES = [word_rule(name, "block", w) for name, words in HOST_WORDS.items() for w in words] + [
    word_rule(name, "block", w, in_path=True) for name, words in PATH_WORDS.items() for w in words]


def vocabulary_path() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each toxicity category, and whether it is rejected as toxic."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"), Workspace(spark))
    return toxicity.score_documents(documents, model).withColumn("toxic", F.array_contains("flags", "toxic"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the risk-controlled rules keep it."""
    measures = staged(quality.measured(_table(spark, folder, "documents")), Workspace(spark), "measures")
    judged = quality.judge_quality(measures, quality.safe_cutoffs(measures, _table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rejected_by")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 1024 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path(), Workspace(spark))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, their texts without passages of 50 words or more that occurred earlier."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"), Workspace(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle."""
    return sharding.shard_documents(_table(spark, folder, "documents"), SHARDS, Workspace(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), Workspace(spark))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation's turns with recovered roles, rendered for training."""
    return transcripts.canonical_turns(_table(spark, folder, "conversations"), Workspace(spark))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding host rule and verdict."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages"), HOST_RULES + PATTERN_RULES)
    by_host = F.col("rule").isin(*(r.name for r in HOST_RULES))
    return judged.select("page_id", "host", "path", F.when(by_host, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_host, F.col("rule")).alias("pattern_rule"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credentials: counts of the known forms, and all spans."""
    return credentials.find_secrets(_table(spark, folder, "documents"), Workspace(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                    Workspace(spark))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens of a byte-level BPE lined up with those of a piece model."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), vocabulary_path(), pieces, Workspace(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return hash_forest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), Workspace(spark))
