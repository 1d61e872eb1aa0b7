"""Exact nearest-rank percentiles that stay bounded on skewed groups.

The nearest-rank p-th percentile of n values is the value at 1-based rank ceil(p * n)
in sorted order. Sorting a whole group in one task fails when one group holds a large
share of all rows, so the rank is found in two steps:

1. a histogram of values per (group, bucket), combined map-side, locates the bucket
   holding the target rank and the number of values before it;
2. only the distinct values of that one bucket, with their counts, are ranked to pick
   the exact value.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, group: Sequence[str], value: str,
                             ps: Sequence[float], names: Sequence[str],
                             bucket_width: float = 1.0) -> DataFrame:
    """One row per group with ``n`` and one column per percentile in ``names``.

    Null values are ignored; groups without values are absent.
    """
    group = list(group)
    from textflow.session import cut
    v = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # The values feed the histogram, the bucket ranking and the counts: derive them once.
    v = cut(v.withColumn("_bucket", F.floor(F.col("_v") / bucket_width)))
    hist = v.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    cw = Window.partitionBy(*group).orderBy("_bucket")
    hist = (hist.withColumn("_cum", F.sum("_c").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group))))
    targets = None
    for p, name in zip(ps, names):
        q = Fraction(p).limit_denominator(1_000_000)
        # ceil(p * n) in integer arithmetic, so no rounding moves the rank.
        rank = F.expr(f"greatest((_n * {q.numerator} + {q.denominator - 1}) div {q.denominator}, 1)")
        t = (hist.where((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_c") < rank))
             .select(*group, "_bucket", "_n", F.lit(name).alias("_p"),
                     (rank - (F.col("_cum") - F.col("_c"))).alias("_k")))
        targets = t if targets is None else targets.unionByName(t)
    rows = join_null_safe(v, targets.select(*group, "_bucket").distinct(), group + ["_bucket"],
                          "left_semi")
    # Inside a target bucket, rank distinct values with their counts: equal values
    # collapse map-side, so even a bucket holding most of a hot group sorts few rows.
    values = rows.groupBy(*group, "_bucket", "_v").agg(F.count(F.lit(1)).alias("_m"))
    vw = Window.partitionBy(*group, "_bucket").orderBy("_v")
    values = values.withColumn("_upto", F.sum("_m").over(vw.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (join_null_safe(values, targets, group + ["_bucket"])
              .where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_m") < F.col("_k")))
              .groupBy(*group).pivot("_p", list(names)).agg(F.first("_v")))
    counts = hist.groupBy(*group).agg(F.sum("_c").alias("n"))
    return join_null_safe(counts, picked, group, "left")


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_r_{c}" for c in on])
