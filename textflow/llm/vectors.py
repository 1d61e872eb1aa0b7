"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the unit vectors on random Gaussian directions and cuts every
projection into slots; the slots together name a bucket. A query visits its own bucket
and those next to it in the order of their estimated success: the score of a set of moved
slots is the sum of the squared distances to the borders crossed, and smaller is likelier.
The candidates of all tables are merged and ranked by their exact cosine.

Copies of a vector are one entry: only the smallest ids of a vector can be among the
nearest, so the rest is left out without changing a result. The entries are cut into blocks and
the queries into parts, and each pair of a block and a part is one task's work. A block's
buckets are worked out where it is searched, so no vector is stored once for each table, and a
task holds only the best of each query. Queries that meet too few vectors this way, as in
small tables or far from all others, visit every bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import land, pick

TABLES = 12
DIRECTIONS = 8
#: Width of a slot, for vectors of length 1.
SLOT = 2.2
#: Buckets a query visits in each table.
PROBES = 50
#: Vectors that are searched together: at least, to keep all cores busy, and at most.
BLOCK = (4_000, 100_000)
#: Queries that are compared with a block by one task.
GUESTS = 50_000
#: Pairs of a query and a vector whose cosines are held at a time.
PAIRS = 10_000_000


def _projections(dim: int, tables: int, directions: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, dim])
    return random.standard_normal((dim, tables * directions)), random.random(tables * directions)


def _slots(vectors: np.ndarray, tables: int, directions: int, slot: float) -> np.ndarray:
    """Positions in slot widths: rows x tables x directions."""
    lines, shifts = _projections(vectors.shape[1], tables, directions)
    vectors = vectors.astype(np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit @ lines / slot + shifts).reshape(len(vectors), tables, directions)


def _crossings(places: np.ndarray) -> np.ndarray:
    """Squared distances to the border below, to none and to the border above: queries x directions x 3."""
    inside = places - np.floor(places)
    return np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)


def reach(places: np.ndarray, probes: int) -> np.ndarray:
    """The score of the last bucket that each query visits, if it visits the ``probes`` likeliest.

    ``places`` are positions in slot widths, queries x directions. Scores grow with every
    direction, so the smallest sums over some directions lead to the smallest over all.
    """
    sums = np.zeros((len(places), 1))
    for steps in _crossings(places).transpose(1, 0, 2):
        sums = (sums[:, :, None] + steps[:, None, :]).reshape(len(places), -1)
        if sums.shape[1] > probes:
            sums = np.partition(sums, probes - 1, axis=1)[:, :probes]
    return sums.max(axis=1)


def visited(places: np.ndarray, buckets: np.ndarray, probes: int) -> np.ndarray:
    """Which buckets (rows of slots) each query visits: buckets x queries."""
    own, steps = np.floor(places).astype(int), _crossings(places)
    scores = np.zeros((len(buckets), len(places)))
    for i in range(places.shape[1]):
        values, at = np.unique(buckets[:, i], return_inverse=True)
        moves = values[None, :] - own[:, i, None]
        cost = np.take_along_axis(steps[:, i], np.clip(moves + 1, 0, 2), axis=1)
        scores += np.where(np.abs(moves) <= 1, cost, np.inf).T[at]
    return scores <= reach(places, probes)


def cosines(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Cosines in double precision; every pair is summed in the same order, so ties stay ties."""
    q, m = queries.astype(np.float64), members.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", q, q))[:, None] * np.sqrt(np.einsum("ij,ij->i", m, m))
    return np.einsum("ij,kj->ik", q, m) / norms


def _usable(vectors: DataFrame, embedding: str) -> DataFrame:
    """Vectors that have a direction: not null, finite in every component, and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return pick(vectors, "vec_id", embedding).select("vec_id", F.col(embedding).alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, every: int = 50, neighbours: int = 5, embedding: str = "embedding",
                    tables: int = TABLES, directions: int = DIRECTIONS, slot: float = SLOT,
                    probes: int = PROBES, block: tuple[int, int] = BLOCK, guests: int = GUESTS) -> DataFrame:
    """The vectors nearest to each query by cosine: ``query_id, rank, vec_id, score``.

    Queries are the rows whose id ``every`` divides; candidates are all other rows. Ties go
    to the smaller id; a query has fewer than ``neighbours`` only if there are no more
    candidates. Vectors that are null, zero, or hold null or non-finite components
    take no part, and vectors only meet those of their own dimension. A repeated id counts
    once for each different vector it has. An empty table gives an empty one; further
    columns are left out.
    """
    usable = _usable(vectors, embedding)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    entries = land(entries.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    n, cores = entries.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(n // block[0], max(2 * cores, n // block[1])))
    queries = land(usable.where(F.col("vec_id") % every == 0).distinct(), "query-vectors")

    def best(asking: pd.DataFrame, held: pd.DataFrame, everywhere: bool):
        """Per query, its number, the entries nearest to it among those it visits, and their cosines."""
        members, questions = np.stack(held["vector"]), np.stack(asking["query"])
        unit = lambda x: (x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)
        short_members, short_questions = unit(members), unit(questions)
        slots = np.floor(_slots(members, tables, directions, slot)).astype(int)
        buckets = [np.unique(slots[:, t], axis=0, return_inverse=True) for t in range(tables)]
        places = _slots(questions, tables, directions, slot)
        kept, together = min(neighbours + 1, len(members)), max(1, PAIRS // len(members))
        # Single precision finds the best but for this error; they are then ranked in double precision.
        error = 4e-7 * (members.shape[1] + 4)
        for start in range(0, len(questions), together):
            rows = slice(start, start + together)
            scores = short_questions[rows] @ short_members.T
            if not everywhere:
                # Eight queries share a byte, which makes looking up each vector's bucket quick.
                met = np.bitwise_or.reduce([np.packbits(visited(places[rows, t], names, probes), axis=1)[at.ravel()]
                                            for t, (names, at) in enumerate(buckets)])
                scores[np.unpackbits(met, axis=1, count=len(scores)).T == 0] = -np.inf
            least = np.partition(scores, -kept, axis=1)[:, -kept] - error
            for i, (row, bound) in enumerate(zip(scores, least), start):
                near = np.flatnonzero((row >= bound) & (row > -np.inf))
                if len(near):
                    exact = cosines(questions[i:i + 1], members[near])[0]
                    top = exact >= np.partition(exact, -min(kept, len(near)))[-min(kept, len(near))]
                    yield i, near[top], exact[top]

    def search(asking: DataFrame, everywhere: bool) -> DataFrame:
        """The nearest of each block to every query: ``query_id, vec_id, score``."""
        parts = max(1, -(-asking.count() // guests))
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = asking.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), each(blocks).alias("block"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
        right = entries.select("vector", "ids", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias("block"),
                               each(parts).alias("part"))

        def meet(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            rows = []
            own_kind = dict(list(held.groupby(held["vector"].map(len)))) if len(held) else {}
            for dim, some in asking.groupby(asking["query"].map(len)) if len(asking) else ():
                if dim in own_kind:
                    names, ids = some["query_id"].to_numpy(), own_kind[dim]["ids"].to_numpy()
                    for i, near, scores in best(some, own_kind[dim], everywhere):
                        rows += [(names[i], v, s) for j, s in zip(near, scores) for v in ids[j] if v != names[i]]
            return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
            meet, "query_id long, vec_id long, score double")

    found = land(search(queries, False), "vectors-found")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= neighbours)
    short = land(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "vectors-short")
    if not short.isEmpty():
        found = found.unionByName(search(short, True))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
