"""Document fingerprints by consistent weighted sampling.

A text is the set of its words, each weighted by how often it occurs. For every sample and
word, gamma and uniform variates that depend only on the two give the word a value that
changes consistently with its weight; the smallest value over all words is the sample.
Two texts agree in a sample with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.

The variates come from three 64-bit hashes per word and sample. A gamma variate is minus the
logarithm of a product of two uniform numbers, so its tails, which decide the smallest value
of a long text, are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import land, pick, whole_text, words_of

SAMPLES = 32
#: Samples worked out in one row; more would make code too long to compile well.
TOGETHER = 4
#: Documents put in order together when each is paired with the next.
ORDERED = 500
MOST_RANGES = 10_000


def _uniform(bits: Column) -> Column:
    """A number between 0 and 1, neither included, from the lower 32 bits."""
    return (bits.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") + 0.5) / float(1 << 32)


def _gamma(bits: Column) -> Column:
    """A gamma variate with shape 2 and scale 1 from 64 bits."""
    return -F.log(_uniform(bits) * _uniform(F.shiftrightunsigned(bits, 32)))


def _samples(term: Column, weight: Column) -> list[Column]:
    """The value of one weighted word in each of ``TOGETHER`` samples, as a logarithm."""
    values = []
    for i in range(TOGETHER):
        r, c, beta = (F.xxhash64(term, F.lit(3 * i + k)) for k in range(3))
        r, log_c, beta = _gamma(r), F.log(_gamma(c)), _uniform(beta)
        values.append(log_c - r * (F.floor(F.log(weight) / r + beta) - beta + 1.0))
    return values


def fingerprints(texts: DataFrame, keys: list[str], text: str, samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the ``samples`` of each text, an array of short hexadecimal codes.

    Rows with the same keys must have the same text. ``samples`` is a multiple of
    ``TOGETHER``. A text without words has the code "-" in every sample.
    """
    terms = texts.select(*keys, F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w)).alias("terms"))
    terms = terms.select(*keys, F.sort_array("terms").alias("terms"))
    # Where runs of equal terms start; the next start tells how long a run is. The end starts
    # a run without weight, so that texts without words have a row too.
    starts = F.filter(F.sequence(F.lit(0), F.size("terms")), lambda i: (i == 0) | (i == F.size("terms")) | (
        F.get("terms", i) != F.get("terms", i - 1)))
    runs = terms.select(*keys, "terms", starts.alias("starts"))
    weighted = F.transform("starts", lambda start, n: F.struct(
        F.get("terms", start).alias("term"), (F.get("starts", n + 1) - start).cast("double").alias("weight")))
    rows = runs.select(*keys, F.explode(weighted).alias("t")).select(*keys, "t.term", "t.weight")
    parts = rows.withColumn("part", F.explode(F.lit(np.arange(samples // TOGETHER)))).select(
        *keys, "part", "weight", F.xxhash64("term", "part").alias("term"))
    least = parts.groupBy(*keys, "part").agg(*(
        F.min(v).alias(f"s{i}")  # null without a weight
        for i, v in enumerate(_samples(F.col("term"), F.col("weight")))))
    code = lambda v: F.lpad(F.lower(F.hex(F.xxhash64(v).bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    codes = F.array(*(F.when(F.col(f"s{i}").isNull(), "-").otherwise(code(F.col(f"s{i}"))) for i in range(TOGETHER)))
    gathered = F.sort_array(F.collect_list(F.struct("part", codes.alias("codes"))))
    return least.groupBy(*keys).agg(F.flatten(F.transform(gathered, lambda p: p["codes"])).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a).cast("double")


def with_next(docs: DataFrame, ordered: int = ORDERED) -> DataFrame:
    """Each document with the next one by descending id: ``doc_id, text, next_id, next_text``.

    The last is followed by the first. Ids are cut into ranges of about ``ordered``
    documents that are put in order separately; the first document of each range follows
    the last of the range before.
    """
    texts = pick(docs, "doc_id", "text").select("doc_id", whole_text("text").alias("text"))
    n = docs.count()
    ranges = min(MOST_RANGES, max(1, n // ordered))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)
                     ).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    bounds = F.lit(np.array(cuts, dtype=np.int64))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        above = F.get(bounds, middle) < F.col("doc_id")
        low = F.when((state["low"] < state["high"]) & above, middle + 1).otherwise(state["low"])
        high = F.when((state["low"] < state["high"]) & ~above, middle).otherwise(state["high"])
        return F.struct(low.alias("low"), high.alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(len(cuts).bit_length() + 1)), F.struct(
        F.lit(0).alias("low"), F.lit(len(cuts)).alias("high")), halve, lambda s: s["low"]) if cuts else F.lit(0)
    ranged = texts.withColumn("range", found)
    firsts = ranged.groupBy("range").agg(F.max("doc_id").alias("first_id"))  # at most MOST_RANGES rows
    # The range above ends where this one starts; below the lowest range comes the highest.
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    follows = firsts.select(above.alias("range"), F.col("first_id").alias("next_id"))
    # A copy of the document that follows a range closes it, so no join is needed to pair its last.
    closing = texts.join(F.broadcast(follows), F.col("doc_id") == F.col("next_id")).groupBy("doc_id", "range").agg(
        F.min("text").alias("text")).select("doc_id", "text", "range", F.lit(1).alias("closes"))
    inside = Window.partitionBy("range").orderBy("closes", F.desc("doc_id"), "text")
    paired = ranged.withColumn("closes", F.lit(0)).unionByName(closing).select(
        "doc_id", "text", "closes", F.lead("doc_id").over(inside).alias("next_id"), F.lead("text").over(inside).alias("next_text"))
    return paired.where("closes = 0").drop("closes")


def fingerprint_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each text and of an edited form, with their likeness.

    In the edited form the last third of the characters is replaced by as many from the
    start of the next document, by descending id. Columns: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. Null texts are
    empty; texts without words are alike. Repeated rows stay repeated; an empty table gives
    an empty one; further columns are left out.
    """
    pairs = with_next(docs)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    # Rows are grouped by one number, as wide keys would be copied for every word.
    forms = pairs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "next_id", "text", edited.alias("edited"))
    printed = fingerprints(forms.select("row", F.posexplode(F.array("text", "edited")).alias("form", "body")).select(
        (F.col("row").bitwiseAND(F.lit(-2)) + F.col("form")).alias("row"), "body"), ["row"], "body", samples)
    own = lambda form: F.max(F.when(F.col("row").bitwiseAND(F.lit(1)) == form, F.col("samples")))
    prints = printed.groupBy(F.col("row").bitwiseAND(F.lit(-2)).alias("row")).agg(own(0).alias("own"), own(1).alias("changed"))
    about = forms.select(F.col("row").bitwiseAND(F.lit(-2)).alias("row"), "doc_id", "next_id",
                         F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    table = land(about.join(prints, "row"), "fingerprints")
    following = table.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next"))
    return table.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("own", "").alias("fingerprint"),
        F.array_join("changed", "").alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
