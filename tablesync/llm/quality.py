"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

A rule rejects a document when one of its measures exceeds a cutoff. For each
stratum and rule the cutoffs of a fixed grid are tested from the most lenient
down: the exact binomial test asks whether the true share of good documents
lost could still exceed the rule's allowance, given how many labelled good ones
are lost. Testing stops at the first cutoff that can't be proven safe, so one
error level serves the whole grid; it is divided by the number of strata and
rules (Bonferroni). A stratum with too few labels keeps everything.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = r"[#*$%&|<>]+"

#: Each rule's measure, a share of the words or lines, with the cutoffs that may be chosen, in ascending order.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / n_words", [0.05, 0.1, 0.2, 0.4, 0.8, 1.6]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.5, 0.7]),
    "repeated_words": ("n_repeat_words / n_words", [0.05, 0.1, 0.2, 0.3, 0.4]),
    "shouting": ("n_shouts / n_words", [0.05, 0.1, 0.2, 0.4, 0.8]),
}
#: Share of good documents that all rules together may lose in a stratum, and the chance of breaking that promise.
MAX_LOSS, ERROR_LEVEL = 0.04, 0.05


def measured(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document its stratum (NULL: ``none``) and counts over the whole text; a NULL text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = documents.select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("none")).alias("stratum"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"))
    windows = split.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"))
    # Only a text with a repeated window needs to know where its repeats lie.
    placed = windows.select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("at"))))).alias("by_hash"))
    beside = lambda i, h: F.get("by_hash", i)["h"].eqNullSafe(h)
    repeats = F.filter("by_hash", lambda x, i: beside(i + 1, x["h"]) | ((i > 0) & beside(i - 1, x["h"])))
    starts = placed.select("*", F.sort_array(F.transform(repeats, lambda x: x["at"])).alias("starts"))
    covered = F.aggregate(F.transform("starts", lambda x, i: F.least(F.lit(3), F.coalesce(
        F.get("starts", i + 1) - x, F.lit(3)))), F.lit(0), lambda total, x: total + x)
    return starts.select(
        "doc_id", "stratum", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_shouts")


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, taken back eight factors: exact to double precision from n = 0 on."""
    x = n + F.lit(8.0)
    series = x * F.log(x) - x + F.log(x * F.lit(6.283185307179586)) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (
        1260 * x**5) - 1 / (1680 * x**7)
    factors = n + 1
    for k in range(2, 9):
        factors = factors * (n + k)
    return series - F.log(factors)


def binomial_tail(lost: Column, n: Column, share: float) -> Column:
    """P(X <= lost) for X ~ Binomial(n, share), summed down from ``lost`` until terms are below double precision."""
    logs = F.log(F.lit(share)), F.log(F.lit(1 - share))
    reach = F.ceil(40 * F.sqrt(n * share + 1) + 100)

    def term(i: Column) -> Column:
        i = i.cast("double")
        return F.exp(log_factorial(n) - log_factorial(i) - log_factorial(n - i) + i * logs[0] + (n - i) * logs[1])

    total = F.aggregate(F.sequence(F.greatest(F.lit(0).cast("long"), lost - reach), lost), F.lit(0.0),
                        lambda done, i: done + term(i))
    return F.when(lost >= n * share, F.lit(1.0)).otherwise(total)  # beyond the mean nothing can be proven


def safe_cutoffs(measures: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS,
                 error_level: float = ERROR_LEVEL) -> DataFrame:
    """``stratum``, ``rule`` and the lowest ``cutoff`` proven to lose at most the rule's share of good documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good); all labelled good
    documents that pass the base rules are the holdout. Rows appear only for
    cutoffs that are proven; NULL and repeated labels don't count twice.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    held = measures.where(~base_failed()).join(good, "doc_id")
    # How many cutoffs of its grid a measure exceeds; counts of these say what each cutoff loses.
    levels = [F.struct(F.lit(rule).alias("rule"), sum(
        (F.expr(value) > c).cast("int") for c in grid).alias("level")) for rule, (value, grid) in RULES.items()]
    counted = held.select("stratum", F.inline(F.array(*levels))).groupBy("stratum", "rule", "level").count()
    grid = measures.sparkSession.createDataFrame(
        [(rule, i + 1, c) for rule, (_, cutoffs) in RULES.items() for i, c in enumerate(cutoffs)],
        "rule string, step int, cutoff double")
    n = counted.groupBy("stratum", "rule").agg(F.sum("count").alias("n"), F.collect_list(
        F.struct("level", "count")).alias("losses"))
    strata = n.select("stratum").distinct().agg(F.count(F.lit(1)).alias("strata"))
    tested = n.join(F.broadcast(grid), "rule").crossJoin(F.broadcast(strata)).select(
        "stratum", "rule", "step", "cutoff", "strata", F.col("n").cast("double").alias("n"),
        F.aggregate("losses", F.lit(0).cast("long"), lambda s, x: s + F.when(
            x["level"] >= F.col("step"), x["count"]).otherwise(0)).alias("lost"))
    proven = binomial_tail(F.col("lost"), F.col("n"), max_loss / len(RULES)) <= error_level / len(RULES) / F.col(
        "strata")
    lenient_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    return (tested.withColumn("safe", F.min(proven).over(lenient_first)).where("safe")
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge_quality(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed``, ``kept`` and ``rejected_by`` (the rules whose cutoff was exceeded)."""
    chosen = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cut"))
    broken = F.array_compact(F.array(*(F.when(F.expr(value) > F.try_element_at("cut", F.lit(rule)), F.lit(rule))
                                       for rule, (value, _) in RULES.items())))
    judged = measures.join(chosen, "stratum", "left").withColumn("base_failed", base_failed())
    judged = judged.withColumn("rejected_by", F.when(F.col("n_words") > 0, broken).otherwise(
        F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("cut")
