"""Mixing sources to target weights by entropy balancing.

Each source has a token target, and the mix as a whole keeps the length profile of all
documents: sources with long texts must not make it longer. Among all document rates that
do so, the mix takes the ones closest to "one copy of everything" in relative entropy over
tokens. They are exponentials: of a multiplier for the document's source, plus one shared
by all sources times the document's size class. Newton iterations over the totals of all
sources find the shared multiplier; each source's own follows from it.

Rates become whole copies: every document gets the whole part, and the rest goes to
documents in a fixed random order until their sizes add up to what the target still
needs. The order is cut into size classes and hash buckets, whose totals give every
bucket its starting sum, so that a source with a third of all rows is summed in thousands
of small groups. What the classes leave open by rounding, as when one document is longer
than the share of its class, is shared again among the documents not yet taken, until none
of them fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import land, pick, whole_text, word_count

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all documents, and the most copies of one document.
MIX_SHARE = 1.5
MOST_COPIES = 2.0
#: Hash buckets each size class of a source is summed in.
BUCKETS = 1024
#: Documents per size class that may close the gap left by one round of taking.
SPARE = 3
#: Where a document stands: its number ``at`` counts within these.
PLACE = ("source", "class", "bucket")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    Sources share the mix by weight, but none gets over ``most`` times its size; what it
    can't take is shared among the others, again by weight. With the sources ordered by
    how early they fill up, running sums give the level at which the filling stops.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    ranked = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(
        F.row_number().over(order) - 1, F.lit(len(weights))))).withColumn("limit", F.col("source_size") * most)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole, before = Window.partitionBy(), fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("level", level)
    settled = F.min(F.when(F.col("limit") > F.col("weight") * F.col("level"),
                           F.struct(F.col("limit") / F.col("weight"), "level"))).over(whole)["level"]
    target = F.least("limit", F.coalesce(settled * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _rate(own: Column, shared: float, size_class: Column, most: float) -> Column:
    return F.least(F.lit(most), F.exp(own + size_class * shared))


def _balanced(sources: DataFrame, shared: float, most: float) -> DataFrame:
    """Adds ``own``, the multiplier at which a source meets its target, found by halving its range."""
    def taken(own: Column) -> Column:
        return F.aggregate("classes", F.lit(0.0), lambda sum_, c: sum_ + c["size"] * _rate(own, shared, c["class"], most))

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        more = taken(middle) < F.col("target")
        return F.struct(F.when(more, middle).otherwise(range_["low"]).alias("low"),
                        F.when(more, range_["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-90.0).alias("low"), F.lit(90.0).alias("high"))
    return sources.withColumn("own", F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, halve, lambda r: r["high"]))


def balanced_rates(sources: DataFrame, most: float = MOST_COPIES, steps: int = 20) -> DataFrame:
    """``source, class, size, rate`` from ``source, target, classes``, one row per source.

    ``classes`` is ``array<struct<class,size>>``: the words of a source per size class. The
    shared multiplier minimises the dual, whose slope is the words the mix has in excess of
    the length profile. Where the targets leave no room for the profile, the nearest counts.
    """
    of = lambda value: F.aggregate("classes", F.lit(0.0), lambda sum_, c: sum_ + value(c))
    sizes, moments = of(lambda c: c["size"]), of(lambda c: c["size"] * c["class"])
    goal = sources.agg((F.sum(moments) / F.sum(sizes)).alias("mean"), F.sum("target").alias("words")).first()
    shared = 0.0
    for _ in range(steps if goal["mean"] else 0):
        rate = lambda c: _rate(F.col("own"), shared, c["class"], most)
        free = lambda c: F.when(rate(c) < most, c["size"] * rate(c)).otherwise(0.0)
        slope = of(lambda c: c["size"] * rate(c) * (c["class"] - goal["mean"]))
        total, first, second = of(free), of(lambda c: free(c) * c["class"]), of(lambda c: free(c) * c["class"] * c["class"])
        curve = second - F.coalesce(F.try_divide(first * first, total), F.lit(0.0))
        at = _balanced(sources, shared, most).agg(F.sum(slope).alias("slope"), F.sum(curve).alias("curve")).first()
        if abs(at["slope"]) <= 1e-6 * goal["words"] or at["curve"] <= 1e-9 * goal["words"]:
            break
        shared = max(-1.0, min(1.0, shared - at["slope"] / at["curve"]))
    return _balanced(sources, shared, most).select("source", "own", F.inline("classes")).select(
        "source", "class", "size", _rate(F.col("own"), shared, F.col("class"), most).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """Copies of each document: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` counts words, ``taken`` the words of all copies. The copies of a document are
    its rate, rounded down or up; no document rounded down would fit into what its source
    still lacks. One row per input row; null sources form one source, after all
    others. Null and blank texts have size 0 and take nothing. Repeated rows are documents of
    their own. Reruns agree. An empty table gives an empty one; further columns are left out.
    """
    order = F.xxhash64("doc_id", F.lit("mix"))
    sized = pick(docs, "doc_id", "source", "text").select(
        "doc_id", "source", word_count(whole_text("text")).alias("size"), order.alias("order")).withColumns({
            "class": F.coalesce(F.floor(F.log2("size")), F.lit(-1)).cast("int"),
            "bucket": F.pmod(F.shiftrightunsigned("order", 40), F.lit(BUCKETS)).cast("int")})
    at = F.row_number().over(Window.partitionBy(*PLACE).orderBy("order", "doc_id"))
    mixed = land(sized.withColumn("at", at).drop("order"), "mix-sizes")
    classes = land(mixed.groupBy("source", "class").agg(F.sum("size").alias("size")), "mix-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    # A source has at most one size class for each power of two.
    sources = land(classes.groupBy("source").agg(F.collect_list(F.struct("class", "size")).alias("classes")).alias("c").join(
        targets.alias("t"), _same("c", "t", "source")).select("t.*", "classes"), "mix-sources")
    rates = balanced_rates(sources, most).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    rates = land(rates.withColumn("wish", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))), "mix-rates")
    placed = mixed.alias("d").join(F.broadcast(rates).alias("r"), _same("d", "r", "source", "class")).select(
        "d.*", "whole", "wish")  # a few rows per source

    # Rounded, so that a document that fits exactly isn't left out by an error in the last digits.
    whole = rates.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("whole_size"))
    lacks = land(sources.alias("s").join(whole.alias("w"), _same("s", "w", "source")).select(
        "s.source", F.round(F.col("target") - F.col("whole_size"), 6).alias("lack")), "mix-lacks")
    left = placed.where((F.col("size") > 0) & (F.col("whole") + 1 <= most)).select(*PLACE, "at", "size", "wish")
    extra = []
    while True:
        fitting = left.alias("d").join(F.broadcast(lacks).alias("l"), (  # one row per source
            F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("size") <= F.col("lack")))).select("d.*")
        totals = land(fitting.groupBy("source").agg(F.sum(F.col("size") * F.col("wish")).alias("wished")).alias("t").join(
            F.broadcast(lacks).alias("l"), F.col("t.source").eqNullSafe(F.col("l.source"))).select("t.*", "lack"), "mix-totals")
        if totals.isEmpty():
            break
        tried, lacks = _take(fitting, totals)
        extra.append(tried.where("taken").select(*PLACE, "at"))
        left = tried.where("not taken").drop("taken").withColumn("wish", F.lit(1.0))

    docs_with_rates = placed.alias("d").join(F.broadcast(sources).alias("s"), _same("d", "s", "source")).select(
        "d.*", "source_size", "target")
    copies = F.col("whole")
    if extra:
        more = reduce(DataFrame.unionByName, extra).withColumn("more", F.lit(1))
        docs_with_rates = docs_with_rates.alias("d").join(more.alias("m"), _same("d", "m", *PLACE, "at"), "left").select(
            "d.*", "more")
        copies += F.coalesce("more", F.lit(0))
    return docs_with_rates.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"),
                                  copies.cast("int").alias("copies"))


def _same(a: str, b: str, *names: str) -> list[Column]:
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names]


def _take(fitting: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round: the documents with a mark ``taken``, and what each source lacks after it.

    ``totals`` has the words that all fitting documents of a source wish for and what it
    lacks. Each class takes its share of that in order. Then single documents, large to small, are taken
    while they fit; the first that is left over always does if no class could take any.
    """
    buckets = fitting.groupBy(*PLACE).agg(F.sum("size").alias("bucket_size"), F.max("wish").alias("wish"))
    by_class = Window.partitionBy("source", "class")
    starts = buckets.withColumns({
        "sum_before": F.coalesce(F.sum("bucket_size").over(
            by_class.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "class_size": F.sum("bucket_size").over(by_class)})
    granted = F.coalesce(F.try_divide(F.col("lack"), F.col("wished")), F.lit(0.0)) * F.col("wish")
    budget = F.least(F.lit(1.0), granted) * F.col("class_size")
    starts = starts.alias("b").join(F.broadcast(totals).alias("t"), _same("b", "t", "source")).select(
        "b.*", "lack", budget.alias("budget"))
    in_order = Window.partitionBy(*PLACE).orderBy("at")
    running = fitting.withColumn("sum", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("sum_back", F.coalesce(F.lag("sum", SPARE).over(in_order), F.lit(0)))
    chosen = land(running.alias("d").join(starts.alias("s"), _same("d", "s", *PLACE)).select(
        *(f"d.{c}" for c in (*PLACE, "at", "size")), "lack",
        (F.col("sum_before") + F.col("sum") <= F.col("budget")).alias("extra"),
        (F.col("sum_before") + F.col("sum_back") <= F.col("budget")).alias("near")), "mix-chosen")

    spare = F.when(~F.col("extra") & F.col("near"), F.struct("size", "class", "bucket", "at"))  # about SPARE per class
    lack = F.first("lack") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))
    gaps = chosen.groupBy("source").agg(F.sort_array(F.collect_list(spare), asc=False).alias("spare"),
                                        lack.alias("lack"))
    kind = "array<struct<size:bigint,class:int,bucket:int,at:int>>"

    def fit(state: Column, s: Column) -> Column:
        fits = s["size"] <= state["lack"]
        return F.struct(F.when(fits, state["lack"] - s["size"]).otherwise(state["lack"]).alias("lack"),
                        F.when(fits, F.concat(state["late"], F.array(s))).otherwise(state["late"]).alias("late"))

    start = F.struct(F.col("lack").alias("lack"), F.array().cast(kind).alias("late"))
    closed = land(gaps.select("source", F.aggregate("spare", start, fit).alias("end")).select("source", "end.*"), "mix-gaps")
    late = closed.select("source", F.explode("late").alias("t")).select("source", "t.class", "t.bucket", "t.at", F.lit(True).alias("late"))
    tried = chosen.alias("c").join(F.broadcast(late).alias("l"), _same("c", "l", *PLACE, "at"), "left").select(
        *(f"c.{c}" for c in (*PLACE, "at", "size")), (F.col("extra") | F.coalesce("late", F.lit(False))).alias("taken"))
    return tried, closed.select("source", "lack")
