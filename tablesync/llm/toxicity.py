"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted one after another; each model sees word features and
the probabilities of the categories before it. While training, those earlier
probabilities come from models that didn't see the row (out-of-fold), so a
later model learns to trust them no more than new texts warrant.

Features are word beginnings, whole words and runs of punctuation, since abuse
is often spelled with the same beginning and changing ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import staged
from tablesync.sinks.workspace import Workspace

#: The chain over a table of labels: each category and the rows that have it.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1", "toxic_junk": "toxic = 1 and quality = 0"}
#: Labelled documents used for training at most, and the features kept for each category.
TRAINING_ROWS = 8_000
FEATURES = 300
#: A feature must depart this much from chance, in squared standard errors: among many features some look telling.
LEAST_SURPRISE = 30
#: Tasks that share the work on the labelled sample.
TASKS = 16
FOLDS = 3
#: A document has a category that is at least this likely. Few labelled documents are toxic, so half would miss some.
THRESHOLD = 0.3
STEMS = range(4, 9)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words whose features a task remembers, of those that may have any.
REMEMBERED = 20_000


def word_features(word: str) -> list[str]:
    core = word.strip(PUNCTUATION)
    found = [core, *(core[:n] + "-" for n in STEMS if n < len(core))] if core else []
    marks = word[len(word.rstrip(PUNCTUATION)):]
    return [*found, "=" + marks] if len(marks) > 1 or not core else found


def _words(text: str | None) -> Counter:
    return Counter((text or "").lower().split())


@dataclass
class ChainModel:
    """``weights[c]`` holds category c's weights of the features, of the earlier probabilities, and its bias."""

    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray]

    @cached_property
    def beginnings(self) -> set[str]:
        """The first letters of all features. A word that begins otherwise has none but its punctuation."""
        return {x[:STEMS[0]] for x in self.features}

    def counts(self, text: str | None, known: dict[str, list[int]]) -> dict[int, float]:
        """The text's features, each with the root of its count. ``known`` remembers words between texts."""
        total: dict[int, int] = {}
        for word, n in _words(text).items():
            if word.strip(PUNCTUATION)[:STEMS[0]] not in self.beginnings and word[-2:].strip(PUNCTUATION):
                continue
            hits = known.get(word)
            if hits is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                hits = known[word] = [self.features[x] for x in word_features(word) if x in self.features]
            for i in hits:
                total[i] = total.get(i, 0) + n
        return {i: n**0.5 for i, n in total.items()}

    def probabilities(self, counts: dict[int, float]) -> list[float]:
        at, values, chain = list(counts), np.array(list(counts.values())), []
        for w in self.weights:
            score = w[at] @ values if at else 0.0
            score += w[len(self.features):-1] @ np.array(chain) + w[-1] if chain else w[-1]
            chain.append(float(sigmoid(score)))
        return chain


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the bias. One class only: that class."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = ahead = np.zeros(x.shape[1], x.dtype)
    if not len(y) or y.min() == y.max():
        w[-1] = 8 if len(y) and y[0] else -8
        return w
    rate = float(4 * len(x) / np.linalg.norm(x.T @ x, 2))
    held = np.full(x.shape[1], penalty, x.dtype)  # no penalty on the bias
    held[-1] = 0
    for step in range(steps):
        new = ahead - rate * (x.T @ (sigmoid(x @ ahead) - y) / len(x) + held * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """The chain's weights. Each category's out-of-fold probabilities become a column for the later ones."""
    weights, fold = [], np.arange(len(x)) % folds
    for y in labels.T:
        weights.append(fit_linear(x, y))
        if len(weights) == labels.shape[1]:
            break
        held_out = np.zeros(len(x), x.dtype)
        for k in range(folds):
            w = fit_linear(x[fold != k], y[fold != k])
            held_out[fold == k] = sigmoid(x[fold == k] @ w[:-1] + w[-1])
        x = np.hstack([x, held_out[:, None]])
    return weights


def train(documents: DataFrame, labels: DataFrame, workspace: Workspace, categories: dict[str, str] = CATEGORIES,
          rows: int = TRAINING_ROWS, features: int = FEATURES) -> ChainModel:
    """Fit the chain on at most ``rows`` labelled documents, chosen by a hash of their id.

    Executors count and select features; only the chosen features of the
    sampled documents reach the driver. Without labels every category is
    predicted absent.
    """
    names = list(categories)
    chosen = labels.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", F.array(*(F.coalesce(F.expr(c).cast("int"), F.lit(0)) for c in categories.values())).alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(TASKS, "doc_id")
    sample = staged(sample, workspace, "labelled")

    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, Counter] = {}
        for frame in frames:
            for text, y in zip(frame["text"], frame["y"]):
                seen.setdefault(tuple(y), Counter()).update({x for w in _words(text) for x in word_features(w)})
        for y, features in seen.items():
            yield pd.DataFrame({"feature": list(features), "n": list(features.values()), "y": [list(y)] * len(features)})

    count = sample.agg(F.count(F.lit(1)).alias("rows"), *(F.sum(F.col("y")[i]).alias(n) for i, n in enumerate(names)))
    totals = count.first()
    seen = sample.mapInPandas(occurrences, "feature string, n long, y array<int>").groupBy("feature").agg(
        F.sum("n").alias("docs"), *(F.sum(F.col("n") * F.col("y")[i]).alias(n) for i, n in enumerate(names)))
    seen = staged(seen.where("docs >= 3"), workspace, "features")

    def surprise(name: str) -> Column:
        """How far a feature's documents depart from the category's usual share, in squared standard errors."""
        share = (totals[name] or 0) / max(1, totals["rows"])
        return (F.col(name) - F.col("docs") * share) ** 2 / (F.col("docs") * max(share * (1 - share), 1e-9))

    vocabulary = sorted({r["feature"] for n in names if totals[n] for r in seen.where(
        surprise(n) >= LEAST_SURPRISE).orderBy(F.desc(surprise(n)), "feature").limit(features).collect()})
    model = ChainModel(names, {x: i for i, x in enumerate(vocabulary)}, [])

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for frame in (f for f in frames if len(f)):
            hits = [model.counts(t, known) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "y": frame["y"], "at": [list(h) for h in hits],
                                "value": [list(h.values()) for h in hits]})

    found = sample.mapInPandas(vectors, "doc_id long, y array<int>, at array<int>, value array<double>").collect()
    found.sort(key=lambda r: r["doc_id"])
    x = np.zeros((len(found), len(vocabulary)), np.float32)
    for i, r in enumerate(found):
        x[i, r["at"]] = r["value"]
    model.weights = fit_chain(x, np.array([r["y"] for r in found], np.float32).reshape(-1, len(names)))
    return model


def scored(text: Column, model: ChainModel) -> Column:
    """An array with each category's probability; zeros for a NULL text and one without words."""
    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}
        for texts in frames:
            yield pd.Series([model.probabilities(model.counts(t, known)) if t and not t.isspace()
                             else [0.0] * len(model.categories) for t in texts], dtype=object)

    return F.pandas_udf(score, "array<double>")(text)


def score_documents(documents: DataFrame, model: ChainModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, a probability for each category (``p_<name>``) and the categories it has, as ``flags``."""
    rows = documents.select("doc_id", scored(F.col("text"), model).alias("p"))
    flags = F.array_compact(F.array(*(F.when(F.col("p")[i] >= threshold, F.lit(n))
                                      for i, n in enumerate(model.categories))))
    return rows.select("doc_id", *(F.col("p")[i].alias(f"p_{n}") for i, n in enumerate(model.categories)),
                       flags.alias("flags"))


def drop_toxic(documents: DataFrame, model: ChainModel, category: str = "toxic", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those whose ``category`` is at least ``threshold`` likely."""
    return documents.where(scored(F.col("text"), model)[model.categories.index(category)] < threshold)
