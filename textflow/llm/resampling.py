"""Drawing documents that resemble a target set, by importance resampling on word hashes.

Every run of up to ``LONGEST`` consecutive words is a feature, hashed into a fixed number
of buckets. A bucket's gain says how much more often the target texts use it than the
documents do, and a document's weight is the mean gain of its features. Gumbel noise from
a hash of the id turns "the highest scores" into a weighted draw without replacement, the
same on every run.

Texts are handled as UTF-8 bytes: one 256-byte table lower-cases A-Z and blanks every
separator, ``split`` gives the words, and the CRC-32 of a feature seeds that of the next
longer one. Tasks add up counters per bucket, so only bucket totals are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import land, pick

BUCKETS = 10_000
#: Longest run of words that makes a feature.
LONGEST = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Hundredths of the eligible documents that are drawn.
PERCENT = 10
SEED = 2024

#: Digits, small letters and all bytes of non-ASCII characters stay, capitals become small.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text in order."""
    return text.translate(_TABLE).split()


def feature_hashes(words: list[bytes], longest: int = LONGEST) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by blanks."""
    hashes = ends = list(map(crc32, words))
    for more in range(1, longest):
        ends = [crc32(b" " + word, seed) for seed, word in zip(ends, words[more:])]
        hashes = hashes + ends
    return hashes


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> dict[int, int]:
    """How many features of all texts fall into each bucket; at most ``buckets`` entries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                for feature, n in Counter(feature_hashes(words_of(text), longest)).items():
                    totals[feature % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())],
                                         names=["bucket", "n"])

    counted = pick(docs, "text").mapInArrow(count, "bucket long, n long")
    return {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(counts: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target against documents."""
    all_docs, all_target = float(sum(counts.values()) + buckets), float(sum(target.values()) + buckets)
    ratio = lambda b: (target.get(b, 0) + 1) * all_docs / ((counts.get(b, 0) + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(b))) for b in range(buckets)], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = words_of(text)
                hashes = np.array(feature_hashes(words, longest), dtype=np.int64)
                total = int(gains[hashes % len(gains)].sum())
                rows.append((len(words), len(hashes), total // len(hashes) if len(hashes) else 0))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    texts = pick(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(doc_id: str, seed: int) -> Column:
    """Thousandths of Gumbel noise from the first 32 bits of a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draws the documents that most resemble the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row; ``rank`` counts the
    drawn ones from the highest score, ties to the smaller id, and is null for the others.
    Null and empty texts have no features, weight 0 and are never drawn; repeated rows are
    drawn one by one; an empty table gives an empty one, and an empty target prefers rare
    words. Further columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)
    scored = land(weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + _noise("doc_id", seed)),
                  "scored")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    # Scores are whole thousandths within a few ten thousands, so this is a short table
    # whatever the number of documents; the noise keeps any one score below 1 in 2,000.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where(eligible).groupBy("score").count().select(
        "score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above")).where(F.col("above") < drawn)
    placed = scored.withColumn("level", F.when(eligible, F.col("score"))).join(
        F.broadcast(levels.withColumnRenamed("score", "level")), "level", "left")
    inside = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features"))
    ranked = placed.where("above is not null").withColumn("rank", F.col("above") + inside)
    columns = ("doc_id", "n_features", "weight", "score")
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        placed.where("above is null").select(*columns, F.lit(None).cast("long").alias("rank")))
