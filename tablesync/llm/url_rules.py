"""URL filtering with pattern rules that are looked up by their rarest literal token.

Every rule names whole tokens that each URL it matches must hold. The index
keeps a rule under the one of them that fewest URLs have, so common tokens such
as "com" fetch nothing. A URL's own tokens fetch its candidate rules, and only
those run their regular expression. A rule without tokens runs on every URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path together. ``tokens`` are whole tokens of every URL it matches.

    Of the rules that match a URL, the one of highest ``rank`` decides, then
    the one of longest name, then the first name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def host_rule(name: str, verdict: str, rank: int = 1) -> UrlRule:
    """A rule ``host/path`` for the host, its subdomains and every path that starts so."""
    host, slash, path = name.partition("/")
    inner = re.findall(TOKEN, path.rpartition("/")[0].lower())  # the path may go on in its last token
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                   (*re.findall(TOKEN, host), *inner), rank)


def word_rule(name: str, verdict: str, words: str, in_path: bool = False) -> UrlRule:
    """A rule for hosts, or paths, that hold ``words`` (in small letters) between other characters than letters and digits."""
    start = r"^[^/]*/(?:.*[^A-Za-z0-9])?" if in_path else r"^(?:[^/]*[^A-Za-z0-9/])?"
    return UrlRule(name, verdict, rf"{start}{re.escape(words)}(?![A-Za-z0-9])", tuple(re.findall(TOKEN, words)))


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """The rules as ``rule``, ``verdict``, ``pattern``, ``tokens`` and ``rank``, as a stored list of rules has them."""
    return spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules],
                                 "rule string, verdict string, pattern string, tokens array<string>, rank int")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule] | DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` may be a table of any size with the columns of ``rule_table``. A
    URL that no rule matches, a NULL one and one without ``://`` get
    ``default`` and a NULL rule. Each distinct address is judged once, so a URL
    repeated on many pages costs one lookup.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.na.fill("", ["host", "path"])
    table, sized = rules, lambda df: df
    if not isinstance(rules, DataFrame):
        # The list came from the caller's memory, so it is small enough to broadcast.
        table, sized = rule_table(pages.sparkSession, rules), F.broadcast
    no_token = F.array(F.lit(""))
    tokens_or_none = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(no_token)
    listed = table.withColumn("token", F.explode(tokens_or_none)).drop("tokens")
    # The path keeps its case; tokens don't, so that one index serves patterns of either kind.
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    held = parts.where("host != ''").select("host", "path").distinct().select(
        "host", "path", F.explode(F.concat(tokens, no_token)).alias("token"))
    seen = held.join(sized(listed.select("token").distinct()), "token").groupBy("token").agg(
        F.count(F.lit(1)).alias("urls"))
    index = listed.join(seen, "token", "left").groupBy("rule", "verdict", "pattern", "rank").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token"))
    matched = held.join(sized(index), "token").where(F.expr("concat(host, path) rlike pattern"))
    best = matched.groupBy("host", "path").agg(
        F.min(F.struct(-F.col("rank"), -F.length("rule"), "rule", "verdict")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
