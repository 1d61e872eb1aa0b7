"""Scoring texts with a labelled classifier version, in batches on the executors.

A version label (``production``, ``staging``) resolves to a version number through the
model registry before any job starts; an unknown label fails at once. The caller
supplies the model objects: anything with ``predict(texts: list[str | None]) -> list``.
Models are broadcast once per executor and called on slices of ``batch_size`` texts of
each Arrow batch, so one prediction lands on each input row.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

DEFAULT_LABEL = "production"


class UnknownVersionLabel(ValueError):
    pass


def resolve_version(labels: Mapping[str, int], label: str | None) -> int:
    """Version number of ``label`` (exact, case-sensitive; None means the default label)."""
    label = DEFAULT_LABEL if label is None else label
    if label not in labels:
        raise UnknownVersionLabel(f"no model version has label {label!r}; known: {sorted(labels)}")
    return labels[label]


class TokenWeightModel:
    """A linear bag-of-words scorer: the sum of the weights of a text's words.

    Words are maximal runs of letters, combining marks and digits of the lower-cased
    text; words without a weight count 0. A null text scores null.
    """

    _word = regex.compile(r"[\p{L}\p{M}\p{N}]+")

    def __init__(self, weights: Mapping[str, int]):
        self.weights = dict(weights)

    def predict(self, texts: list) -> list:
        w = self.weights
        return [None if t is None else sum(w.get(tok, 0) for tok in self._word.findall(t.lower()))
                for t in texts]


# Stand-in weights of the two served text_classifier versions: word and integer weight.
STAND_IN_WEIGHTS = {
    1: {"the": 1, "le": -1},
    2: {"the": 1, "and": 1, "le": -1, "la": -1},
}


def stand_in_models() -> dict[int, TokenWeightModel]:
    """The stand-in scorers of versions 1 and 2, keyed by version number."""
    return {v: TokenWeightModel(w) for v, w in STAND_IN_WEIGHTS.items()}


def classify_texts(df: DataFrame, models: Mapping[int, object], labels: Mapping[str, int],
                   version: str | None = DEFAULT_LABEL, batch_size: int = 64,
                   on_error: str = "raise", text_col: str = "text",
                   prediction_type: DataType = LongType(), output: str = "prediction") -> DataFrame:
    """Add ``model_version`` and the model's prediction (column ``output``) to each row.

    ``on_error="record"`` also adds ``error`` and ``latency_ms``: a failing batch gets
    null predictions and its error text instead of failing the job.
    """
    if on_error not in ("raise", "record"):
        raise ValueError("on_error must be 'raise' or 'record'")
    number = resolve_version(labels, version)
    if number not in models:
        raise UnknownVersionLabel(f"label {version!r} resolves to version {number}, which is not loaded")
    # cloudpickle ships the model's classes by value; the broadcast carries the bytes once
    # to each executor.
    model = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models[number]))
    record = on_error == "record"
    extra = [StructField("model_version", IntegerType()), StructField(output, prediction_type)]
    if record:
        extra += [StructField("error", StringType()), StructField("latency_ms", DoubleType())]
    schema = StructType(df.schema.fields + extra)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = cloudpickle.loads(model.value)
        for pdf in batches:
            texts = pdf[text_col].tolist()
            preds, errors, lat = [], [], []
            for i in range(0, len(texts), batch_size):
                chunk = [None if isinstance(t, float) else t for t in texts[i:i + batch_size]]
                start = time.perf_counter()
                try:
                    out = list(m.predict(chunk))
                    if len(out) != len(chunk):
                        raise ValueError(f"model returned {len(out)} predictions for {len(chunk)} texts")
                    err = None
                except Exception as e:
                    if not record:
                        raise
                    out, err = [None] * len(chunk), f"{type(e).__name__}: {e}"
                ms = (time.perf_counter() - start) * 1000.0
                preds += out
                errors += [err] * len(chunk)
                lat += [ms] * len(chunk)
            pdf = pdf.assign(model_version=number)
            pdf[output] = pd.Series(preds, index=pdf.index, dtype="object")
            if record:
                pdf["error"] = errors
                pdf["latency_ms"] = lat
            yield pdf

    return df.mapInPandas(score, schema)
