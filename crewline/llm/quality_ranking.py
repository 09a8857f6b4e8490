"""A quality score learned from preferences between documents (Bradley and Terry's model).

Of two labelled documents with different labels, the better one is preferred. The chance of that is
the logistic function of the difference of their scores, and a score is a weighted sum of measures of
the text. So the weights come from a logistic regression on differences of measures, without a
constant. A text counts as good if its score reaches the quantile of all labelled scores that leaves
as large a share below as there are bad labels; scores are shifted so that this threshold is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewline.llm.text_measures import TextMeasures
from crewline.llm.texts import keep_texts, measure_texts, sample_by_label
from crewline.session import written


def text_features(text: str | None) -> list[float]:
    """Measures of a text's form that don't depend on its language. An empty text has zeros throughout."""
    t = TextMeasures(text)
    n, size = t.n_words, len(t.text)
    if not n:
        return [0.0] * 14
    shares = [t.n_symbols / n, t.n_shouts / n, t.n_upper / n, t.n_same_neighbours / n, t.n_repeat_words / n,
              t.n_dup_lines / len(t.lines)]
    sentences = sum(map(t.text.count, ".?"))
    return [*map(math.sqrt, shares), *(min(1.0, 20 * s) for s in shares[:4]), math.log1p(n) / 10, len(set(t.words)) / n,
            t.word_chars / n / 10, sentences / size]


class RankingModel(NamedTuple):
    """Weights of the standardised measures, and the raw score that counts as 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        raw = (np.array([text_features(t) for t in texts]) - self.mean) / self.scale @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_ranking(features: np.ndarray, labels: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3,
                seed: int = 11) -> RankingModel:
    """Fit the weights on ``pairs`` random preferences by Newton's method. The threshold is left at 0.

    With labels of one kind only there is nothing to prefer, and every text scores 0.5.
    """
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    n = features.shape[1]
    if not len(good) or not len(bad):
        return RankingModel(np.zeros(n), np.ones(n), np.zeros(n), 0.0)
    mean, scale = features.mean(0), np.maximum(features.std(0), 1e-6)
    known = (features - mean) / scale
    random = np.random.default_rng(seed)
    differences = known[random.choice(good, pairs)] - known[random.choice(bad, pairs)]
    weights = np.zeros(n)
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))  # chance given to the wrong order
        gradient = differences.T @ lost / pairs - penalty * weights
        curvature = (differences * (lost * (1 - lost))[:, None]).T @ differences / pairs + penalty * np.eye(n)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return RankingModel(mean, scale, weights, 0.0)


def score_threshold(known: DataFrame, model: RankingModel) -> float:
    """The raw score with as many of the ``known`` rows below it as are labelled bad.

    It lies midway between two neighbouring scores. Over 100,000 rows, their ranks may be off by a
    hundred-thousandth of the rows.
    """
    n, bad = known.agg(F.count("*"), F.sum(1 - F.col("label"))).first()
    cut = min(max(bad, 1), n - 1)
    raw = F.lit(-float(model.mean / model.scale @ model.weights))
    for i, weight in enumerate(model.weights / model.scale):
        raw = raw + F.get("features", F.lit(i)) * float(weight)
    below, above = known.agg(F.percentile_approx(raw, [(cut - 0.5) / n, (cut + 0.5) / n], 100_000)).first()[0]
    return (below + above) / 2 - 1e-9  # equal texts at the threshold reach it, however their sums are rounded


def train_ranking(documents: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  text: str = "text", most_rows: int = 20_000, few_labels: int = 200_000) -> RankingModel:
    """Weights from a random sample of at most ``most_rows`` labelled documents, and the threshold from all of them.

    Rows of ``labels`` without an id or with another label than 0 or 1 are ignored. Documents that share an
    id count as one. With more than ``few_labels`` labels every document is measured before the labels are
    joined, so that no text is moved between machines.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
    usable = usable.select(F.col(id_column).alias("labelled"), F.col(label).cast("int").alias("label")).distinct()
    rows = documents.select(F.col(id_column).alias("labelled"), F.col(text).alias("text"))
    if usable.count() <= few_labels:
        rows = rows.join(F.broadcast(usable.select("labelled")), "labelled", "left_semi")
    found = measure_texts(rows, "text", ["labelled"], pa.schema([("features", pa.list_(pa.float64()))]),
                          lambda texts: [[text_features(t) for t in texts]])
    each = found.groupBy("labelled").agg(F.min("features").alias("features"))
    known = written(each.join(usable, "labelled"), "labelled-measures")
    table = sample_by_label(known, "label", most_rows).orderBy("labelled", "label").toArrow()
    width = len(text_features(None))
    features = np.array(table["features"].to_pylist(), float).reshape(-1, width)
    model = fit_ranking(features, table["label"].to_numpy())
    return model._replace(threshold=score_threshold(known, model)) if model.weights.any() else model


def score_texts(documents: DataFrame, model: RankingModel, carry: Sequence[str | Column] = ("doc_id",),
                text: str = "text") -> DataFrame:
    """The ``carry`` columns with ``score``, from 0 to 1, and ``predicted``, 1 for a score of 0.5 or more.

    Null and empty texts are scored like any other. Every row gives one row.
    """
    def measure(texts: list[str | None]) -> Sequence[Sequence]:
        scores = model.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return measure_texts(documents, text, carry, pa.schema([("score", pa.float64()), ("predicted", pa.int32())]), measure)


def keep_preferred(documents: DataFrame, model: RankingModel, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores 0.5 or more, with all their columns."""
    return keep_texts(documents, text, lambda texts: model.scores(texts) >= 0.5)
