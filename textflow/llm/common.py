"""Helpers shared by the training-data operators: words, spans and landed tables."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.session import scratch_dir

#: A word is a run of anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = r"[\x20\x09-\x0D]+"


def land(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, into a Parquet table in the shared checkpoint folder.

    Later stages read the table, so a lost executor costs only its own tasks, and none of
    the steps before it run again.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: Column | str) -> Column:
    """The text itself, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text that is not null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, _BLANKS, -1))).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text in order; empty for a blank text."""
    return F.filter(F.split(text, _BLANKS, -1), lambda w: w != "")


def matches_of(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost non-overlapping matches as strings.

    ``needs`` is a substring every match holds; texts without it skip the pattern.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs is None:
        return found
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results over whole numbers of 0 or more, for short arrays."""
    kind = "struct<last:int,all:array<int>>"

    def step(state: Column, value: Column) -> Column:
        last = combine(state["last"], value)
        return F.struct(last.alias("last"), F.concat(state["all"], F.array(last)).alias("all")).cast(kind)

    return F.aggregate(values, F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all")), step,
                       lambda s: s["all"])


def running(values: Column, combine: Callable[[Column, Column], Column] = operator.add, chunk: int = 256) -> Column:
    """Running sums (or another associative result) of a non-empty array of whole numbers of 0 or more.

    Appending to an array copies it, so sums run within chunks, then over the chunks'
    totals, and are put together. That keeps arrays of a million numbers quick.
    """
    def chunked(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / chunk).cast("int"))
        return F.transform(starts, lambda i: _running(F.slice(v, i * chunk + 1, F.lit(chunk)), combine))

    def joined(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), _running(F.transform(parts, lambda p: F.element_at(p, -1)), combine))
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)),
                                    lambda part, b: F.transform(part, lambda x: combine(b, x))))

    return let(values, lambda v: let(chunked(v), joined))


def locate(text: Column, found: Column, pattern: str, context: int = 0) -> Column:
    """Where the matches of ``matches_of`` lie: ``array<struct<start,end,value,before>>``.

    Splitting at the pattern gives the text between matches, so running lengths of gaps
    and matches give code point positions. ``before`` holds up to ``context`` characters
    in front of the match.
    """
    def place(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])))
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"),
            (F.right(p["gap"], F.lit(context)) if context else F.lit("")).alias("before")))

    # One more gap than matches: the last gap has no match and is cut off.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(F.size(found) > 0, let(F.arrays_zip(gaps.alias("gap"), found.alias("value")), place)).otherwise(empty)


def replace_spans(text: Column, spans: Column, filler: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with ``filler(start, end, fresh)`` in place of what each span covers.

    ``spans`` come by start. Of overlapping spans, a later one covers only what the
    earlier ones left, from ``start`` on, and ``fresh`` says whether that is all of it.
    """
    # Four bytes a character give direct access to any position; the mark in front of each
    # part keeps a mark that the text itself holds there.
    mark = F.lit(bytearray(b"\x00\x00\xfe\xff"))

    def part(wide: Column, start: Column, length: Column) -> Column:
        return F.decode(F.concat(mark, F.substring(wide, start * 4 + 1, F.greatest(length, F.lit(0)) * 4)), "UTF-32")

    def joined(wide: Column) -> Column:
        def pieces(reached: Column) -> Column:
            covered = F.concat(F.array(F.lit(0)), reached)
            parts = F.zip_with(spans, F.slice(covered, F.lit(1), F.size(spans)), lambda s, at: F.concat(
                part(wide, at, s["start"] - at),
                F.when(s["end"] > at, filler(F.greatest(at, s["start"]), s["end"], s["start"] >= at)).otherwise("")))
            rest = part(wide, F.element_at(covered, -1), F.length(text) - F.element_at(covered, -1))
            return F.array_join(F.concat(parts, F.array(rest)), "")
        return let(running(F.transform(spans, lambda s: s["end"]), F.greatest), pieces)

    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), joined)).otherwise(text)


def blank_spans(text: Column, spans: Column) -> Column:
    """The text with a control character for each character that a span covers; positions stay."""
    return replace_spans(text, spans, lambda start, end, _: F.repeat(F.lit("\x01"), end - start))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas, in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, told apart by exact spelling.

    Other columns may differ from them in case alone or repeat their names; the first
    column of a name counts.
    """
    at = {name: i for i, name in reversed(list(enumerate(df.columns)))}
    plain = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"_{at[name]}").alias(name) for name in names))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts to learn from: ``doc_id, text, label``, at most ``most`` rows.

    Documents whose CRC-32 of the id, modulo 4, is 2 are held out for evaluation. Of the
    others with a label, those with the smallest hash are taken, so reruns agree.
    """
    known = pick(labels, "doc_id", label).where(F.col(label).isNotNull() & ~held_out("doc_id"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return pick(docs, "doc_id", "text").join(F.broadcast(sample), "doc_id").select(  # `most` small rows
        "doc_id", whole_text("text").alias("text"), F.col(label).cast("double").alias("label"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
