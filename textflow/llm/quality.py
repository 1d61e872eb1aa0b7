"""Text quality by a regularised quadratic discriminant.

A text is described by statistics such as the shares of capitals, symbols, repeated words
and repeated lines, transformed towards a normal shape. Each class gets a mean and a
covariance that is shrunk towards the pooled covariance and towards the identity. The
score compares the two log densities; their Mahalanobis distances use the inverse
Cholesky factors, which are computed once when the model is fitted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import held_out, labelled_sample, pick

#: Most labelled documents the classifier is fitted on.
SAMPLE_ROWS = 20_000
#: Score from which a document counts as good.
THRESHOLD = 0.7

_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
_SYMBOL = re.compile(r"[^\w\s.,;:'’\"()¿¡-]")
_ODD_END = re.compile(r"[^\w\s.,;:'\")\]]+(?!\S)")
_DIGIT = re.compile(r"\d")


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text: logarithms of sizes, arcsines of share roots."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    share = lambda part, whole: float(np.arcsin(np.sqrt(min(1.0, part / whole))))
    again = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(len(words)),
        np.log1p(sum(map(len, words)) / n),
        np.log1p(len(words) / max(1, len(lines))),
        share(len(_UPPER.findall(text)), chars),
        share(len(_SYMBOL.findall(text)), chars),
        share(len(_ODD_END.findall(text)), n),
        share(len(_DIGIT.findall(text)), chars),
        share(max(counts.values(), default=0), n),
        share(again, n),
        share(sum(c for w, c in counts.items() if len(w) == 1), n),
        share(len(lines) - len(set(lines)), max(1, len(lines))),
        np.log1p(len(counts)) - np.log1p(len(words)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes with cached inverse Cholesky factors, and a calibrated slope."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density of the good class minus that of the other, for each row."""
        z = (x - self.centre) / self.scale
        density = [offset - 0.5 * (((z - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        squeezed = np.arcsinh(self.margin(x))
        return 1 / (1 + np.exp(-np.clip(self.slope * squeezed + self.intercept, -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, pooled: float = 0.1, ridge: float = 0.02) -> Discriminant:
    """Shrinkage covariances per class, then a logistic calibration of the margin."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z, d = (x - centre) / scale, x.shape[1]
    parts = [z[y == 0], z[y == 1]]
    means = [p.mean(axis=0) if len(p) else np.zeros(d) for p in parts]
    spread = [(p - m).T @ (p - m) for p, m in zip(parts, means)]
    shared = sum(spread) / max(1, len(z))
    factors, offsets = [], []
    for part, s in zip(parts, spread):
        own = s / len(part) if len(part) else shared
        lean = min(1.0, pooled + d / (d + len(part)))
        covariance = (1 - ridge) * ((1 - lean) * own + lean * shared) + ridge * np.eye(d)
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        offsets.append(-float(np.log(np.diag(lower)).sum()))
    model = Discriminant(centre, scale, means, factors, offsets)
    return _calibrated(model, np.arcsinh(model.margin(x)), y)


def _calibrated(model: Discriminant, margin: np.ndarray, y: np.ndarray, steps: int = 50) -> Discriminant:
    """Newton steps for the logistic slope and intercept, lightly penalised."""
    inputs, weights = np.column_stack([margin, np.ones_like(margin)]), np.array([0.1, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + 0.1 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    return Discriminant(**{**model.__dict__, "slope": float(max(weights[0], 1e-3)), "intercept": float(weights[1])})


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Discriminant:
    """Fits the discriminant on at most ``sample_rows`` labelled documents not held out."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]], "label": batch["label"]})

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = sample.mapInPandas(measure, "x array<double>, label double").toPandas()  # sample_rows short rows
    if not len(rows):
        rows = pd.DataFrame({"x": [statistics("")], "label": [1.0]})
    return fit_discriminant(np.array(rows["x"].tolist()), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: Discriminant, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row.

    Scores lie between 0 and 1; higher means that the good label is likelier. Null texts
    are scored as empty ones; repeated rows score alike; an empty table gives an empty
    one; further columns are left out. Without labelled documents all scores are alike.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [statistics(t or "") for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.array(x)) if x else []})

    scored = pick(docs, "doc_id", "text").mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
