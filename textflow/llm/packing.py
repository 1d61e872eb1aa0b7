"""Packing tokenised documents into training sequences of fixed length.

Documents become token ids and are cut into pieces that fit one sequence. A linear
grouping scheme packs the pieces: large lengths are split into groups of equal
cardinality and rounded up to the largest of their group; the few sizes left are combined
into full sequences, each combination used as often as the groups allow; the actual
pieces then take the places, and small pieces go to the sequences they fit best.

All of this needs only how many pieces have which length, one number per length. The
result is a short list of runs ("pieces a to b of length n go to sequences x to y at
offset z"), and every piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textflow.llm.common import land, pick

CAPACITY = 1024
END_OF_TEXT = 2
#: Groups of equal cardinality that large lengths are rounded up in.
GROUPS = 256
#: Pieces up to this length are placed last, by best fit.
SMALL = 64
#: Rows ranked together among the pieces of one length.
RANKED = 100_000
#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: How the vocabulary splits text before it merges bytes.
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No token crosses these chunks, so each is encoded once and remembered.
_CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters that only one of the two splitters takes for blanks.
_UNCLEAR = re.compile("[\x1c-\x1f]")
_SPECIAL = "<|endoftext|>"


class Encoder:
    """Token ids of texts as little-endian bytes, from a byte-level vocabulary file."""

    def __init__(self, tokenizer_dir: str, name: str = "byte_bpe_50k.tiktoken"):
        import tiktoken

        with open(os.path.join(tokenizer_dir, name), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens={_SPECIAL: len(ranks)})
        self._known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()

    def __call__(self, text: str) -> bytes:
        if _SPECIAL in text or _UNCLEAR.search(text):
            return self._plain(text)
        known, encode, parts = self._known, self._encoding.encode_ordinary, []
        for chunk in _CHUNKS.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = array("I", encode(chunk)).tobytes()
                if len(chunk) < 40:
                    known[chunk] = ids
            parts.append(ids)
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join(parts)


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids end with the end-of-text id. Documents over ``capacity`` ids are cut
    so that all pieces but the first are full.
    """
    end = array("I", [END_OF_TEXT]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = pick(docs, "doc_id", "text")
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Copies of each size in the fullest sequence that holds the largest size left.

    Bit i of ``sums`` says whether some choice of the sizes so far adds up to i.
    """
    first = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[first]
    mask, sums, steps = (1 << room + 1) - 1, 1, []
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            new = sums | (sums << sizes[g] & mask)
            if new == sums:
                break
            steps.append((g, sums))
            sums = new
        if sums >> room & 1:
            break
    use, total = [0] * len(sizes), sums.bit_length() - 1
    use[first] = 1
    for g, before in reversed(steps):
        if not before >> total & 1:
            use[g] += 1
            total -= sizes[g]
    return use


class _Plan:
    """Runs of pieces placed in runs of sequences, from the number of pieces per length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = dict(counts), capacity
        self.rank = dict.fromkeys(counts, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.free: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.rank[length], count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.free.setdefault(room, []).append((sequence, count))

    def combine(self, groups: list[list[list[int]]]) -> None:
        """Fills sequences by combinations of rounded sizes; groups hold [length, count]."""
        sizes = [g[0][0] for g in groups]
        left = [sum(n for _, n in g) for g in groups]
        while any(left):
            use = _fullest(sizes, left, self.capacity)
            times = min(n // u for n, u in zip(left, use) if u)
            slots = [g for g, u in enumerate(use) for _ in range(u)]
            # Each slot takes the next `times` pieces of its group, longest first.
            takes = []
            for g in slots:
                take, need = [], times
                while need:
                    length, n = groups[g][0]
                    k = min(n, need)
                    take.append([length, k])
                    need -= k
                    groups[g][0][1] -= k
                    if not groups[g][0][1]:
                        groups[g].pop(0)
                takes.append(take)
                left[g] -= times
            done = 0
            while done < times:
                k, offset = min(t[0][1] for t in takes), 0
                for t in takes:
                    self.put(t[0][0], k, self.sequences, offset)
                    offset += t[0][0]
                    t[0][1] -= k
                    if not t[0][1]:
                        t.pop(0)
                self.leave(self.capacity - offset, self.sequences, k)
                self.sequences += k
                done += k

    def best_fit(self, length: int) -> None:
        """Puts all pieces of a length where they leave the least room."""
        while self.left[length]:
            rooms = [r for r in self.free if r >= length and self.free[r]]
            if not rooms:
                new = -(-self.left[length] // (self.capacity // length))
                self.leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = min(rooms)
            sequence, count = self.free[room].pop()
            k = min(count, self.left[length])
            self.put(length, k, sequence, self.capacity - room)
            self.leave(room - length, sequence, k)
            self.leave(room, sequence + k, count - k)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
                   small: int = SMALL) -> list[tuple[int, int, int, int, int]]:
    """Places all pieces: runs of (length, first rank, count, first sequence, offset)."""
    plan = _Plan(counts, capacity)
    large = sorted((n for n in counts if n > small), reverse=True)
    per_group = -(-sum(counts[n] for n in large) // groups) if large else 1
    grouped, held = [], per_group
    for length in large:
        if held >= per_group:
            grouped.append([])
            held = 0
        grouped[-1].append([length, counts[length]])
        held += counts[length]
    plan.combine(grouped)
    for length in sorted((n for n in counts if n <= small), reverse=True):
        plan.best_fit(length)
    return plan.runs


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Adds ``rank``, from 0, among the pieces of the same length.

    Pieces of one length are ranked in hash buckets of about ``RANKED`` rows; bucket
    sizes give each bucket its first rank.
    """
    buckets = max(1, total // RANKED)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    by_length = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return dealt.withColumn("inside", F.row_number().over(inside) - 1).join(first, ["length", "bucket"]).select(
        *pieces.columns, (F.col("first") + F.col("inside")).alias("rank"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str,
                   capacity: int = CAPACITY) -> DataFrame:
    """Every token piece with its place: ``sequence_id`` and ``offset``.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Sequences
    have no gaps. Null and empty texts are one end-of-text id; repeated rows are packed
    each; an empty table gives an empty one; further columns are left out.
    """
    pieces = land(cut_pieces(docs, tokenizer_dir, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= capacity rows
    runs = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "length long, low long, count long, sequence long, offset long")
    ranked = _ranked(pieces, sum(counts.values())).alias("p")
    at = F.col("rank") - F.col("low")
    placed = ranked.join(F.broadcast(runs.alias("r")), (F.col("p.length") == F.col("r.length")) & (at >= 0)
                         & (at < F.col("count")))  # the runs depend on the lengths alone, not on the rows
    return placed.select("doc_id", "piece", "start", "p.length", "ids_crc32",
                         (F.col("sequence") + at).alias("sequence_id"), "offset")
