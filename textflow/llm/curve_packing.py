"""Packing tokenised documents into sequences along a space-filling curve.

Documents about the same things should share a sequence. Each document's distinct tokens
are hashed into a signed vector, a fixed random projection takes it to ``AXES`` numbers,
and the place of that point on a Hilbert curve is one sortable key: points near on the
curve are near in space. Documents are range-sorted by the key, and each range is laid end
to end and cut into full sequences. What is left at the end of a range is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import land, pick
from textflow.llm.packing import Encoder

CAPACITY = 1024
END_OF_TEXT = 0
#: Length of the hashed vectors, numbers kept of each, and bits of each on the curve.
WIDTH = 1024
AXES = 4
BITS = 12
#: Tokens in one range of the curve, on average, where there are many.
RANGE_TOKENS = 32_000_000
#: Sequences a range can number on its own.
_PER_RANGE = 1 << 40


def _directions(width: int = WIDTH, axes: int = AXES) -> np.ndarray:
    return np.random.default_rng(13).standard_normal((width, axes))


def project(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The hashed vector of the distinct tokens, at unit length, seen along the directions."""
    distinct, counts = np.unique(ids, return_counts=True)
    mixed = distinct.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = (1 + np.log(counts)) * np.where(mixed >> np.uint64(63), 1.0, -1.0)
    slots = (mixed >> np.uint64(32)) % np.uint64(len(directions))
    return weights @ directions[slots.astype(np.int64)] / np.sqrt((weights ** 2).sum())


def _narrow(ids: np.ndarray) -> bytes:
    """Ids as bytes, two each where they fit."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _wide(ids: bytes, tokens: int) -> bytes:
    """Ids from ``_narrow`` as four bytes each."""
    return np.frombuffer(ids, f"<u{len(ids) // tokens}").astype("<u4").tobytes()


def encode_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, ids, tokens, x0, x1, ...``: token ids as bytes, their number, and the projection.

    Ids are unsigned little-endian numbers, of two bytes each if all of a text's fit, and
    end with the end-of-text id.
    """
    end = array("I", [END_OF_TEXT]).tobytes()
    names = [f"x{i}" for i in range(AXES)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, directions = Encoder(tokenizer_dir), _directions()
        for batch in batches:
            ids = [np.frombuffer(encoder(text or "") + end, "<u4") for text in batch["text"]]
            points = np.array([project(i, directions) for i in ids]).reshape(-1, AXES)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": list(map(_narrow, ids)), "tokens": list(map(len, ids)),
                                **dict(zip(names, points.T))})

    schema = "doc_id long, ids binary, tokens long, " + ", ".join(f"{n} double" for n in names)
    return pick(docs, "doc_id", "text").mapInPandas(encode, schema)


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each grid cell (row of whole numbers below 2^bits) on the Hilbert curve.

    From the highest bit down, each level's reflections and axis swaps are undone on the
    lower bits; the Gray code of the result, read axis by axis, is the place.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            set_here = (axis >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(set_here, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def along_curve(encoded: DataFrame) -> DataFrame:
    """Adds ``key``: each document's place on the curve through the spread of all documents.

    The grid spans three standard deviations to each side of the mean on every axis.
    """
    names = [f"x{i}" for i in range(AXES)]
    spread = encoded.select(*(f(n) for n in names for f in (F.avg, F.stddev_pop))).first()  # one row
    centre = np.array([v or 0.0 for v in spread[0::2]])
    width = np.array([v or 1.0 for v in spread[1::2]])

    @F.pandas_udf("long")
    def place(*axes: pd.Series) -> pd.Series:
        scaled = (np.stack(axes, axis=1) - centre) / (6 * width) + 0.5
        return pd.Series(hilbert_key(np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)))

    return encoded.withColumn("key", place(*names)).drop(*names)


class _Sequences:
    """Lays documents end to end and cuts them into sequences."""

    def __init__(self, first: int, capacity: int):
        self.sequence, self.capacity = first, capacity
        self.open: list[tuple[int, int, bytes, int]] = []
        self.room = capacity
        self.rows: list[tuple] = []

    def close(self) -> None:
        offset = 0
        for doc_id, start, ids, tokens in self.open:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence, self.open = self.sequence + 1, []

    def add(self, doc_id: int, ids: bytes, tokens: int) -> None:
        at = 0
        while at < len(ids):
            part = ids[at:at + 4 * self.room]
            self.open.append((doc_id, at // 4, part, tokens))
            self.room -= len(part) // 4
            at += len(part)
            if not self.room:
                self.close()
                self.room = self.capacity

    def finish(self) -> None:
        """Cuts the open sequence into ones whose lengths are powers of two."""
        held, left = self.open, self.capacity - self.room
        self.open = []
        for doc_id, start, ids, tokens in held:
            while ids:
                if not self.open:
                    self.room = 1 << left.bit_length() - 1
                    left -= self.room
                part, ids = ids[:4 * self.room], ids[4 * self.room:]
                self.open.append((doc_id, start, part, tokens))
                start += len(part) // 4
                self.room -= len(part) // 4
                if not self.room:
                    self.close()


def pack_along_curve(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Every token piece with its place, neighbours on the curve side by side.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. All
    sequences are full or as long as a power of two, without gaps. Null and empty texts
    are one end-of-text id; repeated rows are packed each; an empty table gives an empty
    one; further columns are left out.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        out = _Sequences(TaskContext.get().partitionId() * _PER_RANGE, capacity)
        for batch in batches:
            for doc_id, ids, tokens in zip(batch["doc_id"], batch["ids"], batch["tokens"]):
                out.add(doc_id, _wide(ids, tokens), tokens)
            yield pd.DataFrame(out.rows, columns=names)
            out.rows = []
        out.finish()
        yield pd.DataFrame(out.rows, columns=names)

    # Equal texts share a key, so the row number lets a range end between them.
    encoded = land(encode_documents(docs, tokenizer_dir).withColumn("row", F.monotonically_increasing_id()), "encoded")
    tokens = encoded.agg(F.sum("tokens")).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // RANGE_TOKENS)
    ordered = along_curve(encoded).repartitionByRange(ranges, "key", "row").sortWithinPartitions("key", "row")
    return ordered.select("doc_id", "ids", "tokens").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
