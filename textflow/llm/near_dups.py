"""Near-duplicate documents by min-max hashing.

A document is its set of distinct five-word shingles. Each permutation of the hash values
gives two entries of its signature, the smallest and the largest value, so half as many
permutations are evaluated. Bands of minima and bands of maxima put similar documents into
common buckets; every link is then confirmed on the full sets.

Documents with equal sets are one class and enter as its smallest id. Within a bucket,
documents first meet only a leader, which joins most of a large group with one comparison
each. Groups that still share buckets form a region. There, every document outside the
largest group is compared with all others in blocks that return nothing but links, so
links between documents that no leader is close to are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import land, pick

SHINGLE = 5
#: Least intersection as a share of the union, in percent.
SIMILARITY = 75
#: Groups of permutations; each gives a band of minima and one of maxima.
GROUPS = 24
#: Permutations per group. A pair of similarity 0.75 misses all bands once in 12,000 times.
ROWS = 6
#: Rounds in which documents are compared with leaders only.
LEADER_ROUNDS = 2
#: Shingles of the documents that are compared with each other in one block.
BLOCK_SHINGLES = 1_000_000
#: Most ids that are sent to all executors; longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20_240)
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(1, 2**31, GROUPS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, GROUPS * ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(1, 2**63, (2 * GROUPS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text.

    Letters A to Z count as lower case and words end at ASCII blanks, as ``bytes`` has it.
    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - SHINGLE + 1
    mixed = sum(hashes[i:i + n] * factor for i, factor in enumerate(_WORD_FACTORS))
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def bands(found: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Bucket numbers of a shingle set: one per band of minima, then one per band of maxima."""
    low = np.full(GROUPS * ROWS, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(GROUPS * ROWS, dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), columns):
        values = short[None, at:at + columns] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    signature = np.concatenate([low, high]).reshape(2 * GROUPS, ROWS).astype(np.uint64)
    mixed = (signature * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(2 * GROUPS, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)).astype(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "bands": [bands(s) if len(s) else None for s in sets]})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            yield pd.DataFrame({"node": part["doc_id"], "shingles": [shingles(t).view(np.int64) for t in part["text"]]})


def connected(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``): ``node, component``.

    Large and small stars in turn: neighbours are tied to the smallest one around, until
    every component is one star. Each round at least joins a node to its neighbours'
    smallest, so the rounds grow with the logarithm of the longest path.
    """
    edges = land(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lower.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        edges = land(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    joined = pairs.select("a", "b").join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return joined.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b") - common).alias("all")).where(
        F.col("common") * 100 >= F.col("all") * similarity).select("a", "b")


def _open_buckets(joined: DataFrame, *more) -> DataFrame:
    """Buckets that hold documents of several components."""
    return joined.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more).where(
        "low != high").drop("high")


def similar_sets(asked: list[np.ndarray], held: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Positions of all pairs of an asked and a held set that are similar enough."""
    values, sizes = np.concatenate(held), np.array([len(h) for h in held])
    starts, found = np.concatenate([[0], np.cumsum(sizes)[:-1]]), []
    for i, one in enumerate(asked):
        at = np.minimum(np.searchsorted(one, values), len(one) - 1)
        common = np.add.reduceat((one[at] == values).astype(np.int64), starts)
        found += [(i, j) for j in np.flatnonzero(common * 100 >= (len(one) + sizes - common) * similarity)]
    return found


def _remaining_links(joined: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between components that still share buckets: ``a, b``."""
    crossing = land(joined.join(_open_buckets(joined), "bucket").select("node", "component", "low").distinct(), "crossing")
    regions = connected(crossing.select(F.col("component").alias("a"), F.col("low").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("region"))
    placed = crossing.select("node", "component").distinct().join(regions, "component", "left").withColumn(
        "region", F.coalesce("region", "component")).join(sets, "node").withColumn("n", F.size("shingles"))
    placed = land(placed, "regions")
    groups = placed.groupBy("region", "component").agg(F.count("*").alias("docs"), F.sum("n").alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    plan = groups.groupBy("region").agg(F.max(F.struct("docs", "component", "n")).alias("main"), F.sum("n").alias("all")).select(
        "region", F.col("main.component").alias("main"), blocks(F.col("all")).alias("held"),
        F.greatest(F.lit(1), blocks(F.col("all") - F.col("main.n"))).alias("asked"), "all")
    plan = land(plan, "region-plan")
    # Small regions share cells; a large one has a cell for each pair of its blocks.
    cells = max(1, int((plan.agg(F.sum("all")).first()[0] or 0) // BLOCK_SHINGLES))
    many = F.col("held") * F.col("asked") > 1
    cell = F.when(many, F.xxhash64("region", "i", "j")).otherwise(F.pmod(F.xxhash64("region"), F.lit(cells)))
    own = placed.join(plan, "region")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    held = own.withColumn("i", deal("held")).withColumn("j", numbers("asked")).select(
        cell.alias("cell"), "region", "i", "j", "node", "component", "shingles")
    asked = own.where("component != main").withColumn("j", deal("asked")).withColumn("i", numbers("held")).select(
        cell.alias("cell"), "region", "i", "j", "node", "component", "shingles")

    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        place, rows = ["region", "i", "j"], []
        there = dict(list(members.groupby(place)))
        for key, part in queries.groupby(place):
            if key in there:
                a, b = part["node"].to_numpy(), there[key]["node"].to_numpy()
                rows += [(a[i], b[j]) for i, j in similar_sets(
                    [s.view(np.uint64) for s in part["shingles"]],
                    [s.view(np.uint64) for s in there[key]["shingles"]], similarity) if a[i] != b[j]]
        return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")

    return land(asked.groupBy("cell").cogroup(held.toDF(*held.columns).groupBy("cell")).applyInPandas(
        compare, "a long, b long"), "links")


def link_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row.

    Documents are linked if their shingle sets share ``similarity`` percent of their union
    or more. ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that has it. Null and blank texts have no shingles and link with nothing.
    Repeated rows get equal results; an empty table gives an empty one; further columns
    are left out.
    """
    texts = pick(docs, "doc_id", "text")
    sketches = land(texts.mapInPandas(
        _sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = land(sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "classes")

    nodes = members.where("doc_id = node and n_shingles > 0").select("doc_id").distinct()
    placed = sketches.join(nodes, "doc_id", "left_semi").select(
        F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).distinct()
    full = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = land(placed.join(full, "bucket"), "buckets")
    near = shared.select(F.col("node").alias("doc_id")).distinct()
    few = near.count() <= BROADCAST_IDS
    sets = land(texts.join(F.broadcast(near) if few else near, "doc_id", "left_semi").mapInPandas(
        _full_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")

    links, joined = None, shared.withColumn("component", F.col("node"))
    for attempt in range(LEADER_ROUNDS):
        first = F.struct(F.xxhash64("node", F.lit(attempt)) if attempt else F.col("node"),
                         F.col("node").alias("leader"), F.col("component").alias("of"))
        led = joined.join(_open_buckets(joined, F.min(first).alias("first")), "bucket").where(
            F.col("component") != F.col("first.of")).groupBy(F.col("node").alias("a"), F.col("first.leader").alias("b")).count()
        pairs = led.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")
        found = land(_confirmed(pairs, sets, similarity), "links")
        links = found if links is None else links.union(found)
        joined = land(shared.join(connected(links), "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")), "joined")
    stars = connected(links.union(_remaining_links(joined, sets, similarity)))
    return members.join(stars, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
