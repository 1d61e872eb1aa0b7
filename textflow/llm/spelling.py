"""Spelling variants: words one letter apart, grouped under the most frequent form.

Two words that differ by one inserted, deleted or replaced letter agree in the first or in
the last half of the shorter one. Words are therefore compared only within groups that
share such a half. Inside a group, a position index holds one bitset per (position,
letter) with a bit for each word. A query walks through its letters once and updates two
sets for all words at a time: those that agree so far, and those that agree but for one
error. After an insertion or deletion the walk goes on with positions shifted by one.

Bits are ordered by falling frequency, so the lowest bit of the result is the best form
and the number of bits that of near words; no pairs are ever written out. Groups with more
than ``BLOCK`` words are split over several tasks, and each of their words visits all.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import land, pick, whole_text

RUN = "[A-Za-zÀ-ÿ]++"
#: One in so many occurrences loses a letter.
SLIPS = 97
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as its variants.
DOMINANCE = 2
#: Most words in one position index.
BLOCK = 16_384


def count_words(docs: DataFrame, slips: int = SLIPS, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the frequent longer words of all texts, with slips of the pen.

    Where ``slips`` divides the CRC-32 of ``<doc_id>:<word>``, the word loses one letter,
    as a typist might leave it out. A null id counts as an empty one.
    """
    lowered = F.translate(whole_text("text"), ascii_uppercase, ascii_lowercase)
    runs = pick(docs, "doc_id", "text").select(
        F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("prefix"),
        F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= least_length)
    slip = F.crc32(F.concat("prefix", "run"))
    at = (slip % F.length("run")).cast("int")
    word = F.when(slip % slips == 0, F.overlay("run", F.lit(""), at + 1, F.lit(1))).otherwise(F.col("run"))
    return runs.select(word.alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def _groups(words: DataFrame, block: int) -> DataFrame:
    """Each word once per group and index block it visits: ``short, back, half, part, own, word, n``.

    ``short`` is the length of the shorter word of the pairs sought, ``back`` says that
    words are read backwards, ``half`` is the shared beginning, and ``own`` whether the
    word is in the index of this block.
    """
    length = F.length("word")
    roles = F.array(*(F.struct((length - less).alias("short"), F.lit(back).alias("back"))
                      for less in (0, 1) for back in (False, True)))
    read = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
    halved = words.select("word", "n", F.inline(roles)).select(
        "short", "back", F.expr("short div 2").cast("int").alias("size"), read.alias("read"), "word", "n").select(
        "short", "back", F.substring("read", F.lit(1), F.col("size")).alias("half"), "word", "n")
    key = ["short", "back", "half"]
    large = halved.groupBy(*key).count().where(F.col("count") > 1).select(
        *key, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return halved.join(large, key).select(*key, "word", "n", "parts", part.alias("part")).select(
        *key, "part", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("own"), "word", "n")


class _PositionIndex:
    """Bitsets per (position, letter) over words of two neighbouring lengths.

    All words share their first ``short // 2`` letters, so walks start behind these. Words
    read backwards may also agree in their true beginning; such pairs are found where that
    is the shared half, and ``heads`` takes them out here.
    """

    def __init__(self, short: int, back: bool, words: list[tuple[str, int]]):
        self.short, self.back, self.first = short, back, short // 2
        self.words = sorted(words, key=lambda w: (-w[1], w[0]))
        self.letters: tuple[dict, dict] = {}, {}  # of the shorter and the longer words
        self.all = [0, 0]
        self.heads: dict[str, int] = {}
        for i, (word, _) in enumerate(self.words):
            bit, longer = 1 << i, len(word) > short
            self.all[longer] |= bit
            sets = self.letters[longer]
            for at, letter in enumerate(self._read(word)[self.first:], self.first):
                sets[at, letter] = sets.get((at, letter), 0) | bit
            if back:
                self.heads[word[:self.first]] = self.heads.get(word[:self.first], 0) | bit

    def _read(self, word: str) -> str:
        return word[::-1] if self.back else word

    def near(self, word: str) -> int:
        """The set of words exactly one error away from ``word``."""
        shorter, longer = (sets.get for sets in self.letters)
        letters = self._read(word)
        same, more = self.all
        one = 0
        if len(word) == self.short:
            for at in range(self.first, len(letters)):
                letter = letters[at]
                here = shorter((at, letter), 0)
                one = one & here | same & ~here | (one | more) & longer((at + 1, letter), 0)
                same &= here
                more &= longer((at, letter), 0)
            one |= more
        else:
            for at in range(self.first, len(letters)):
                one = one & shorter((at - 1, letters[at]), 0) | same
                same &= shorter((at, letters[at]), 0)
        return one & ~self.heads.get(word[:self.first], 0) if self.back else one


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words per word and block; rows come by group and block, the block's own words first."""
    group, own, index = None, [], None
    names = ["word", "n_near", "near_n", "near"]

    def answer(word: str) -> None:
        near = index.near(word)
        if near:
            best, n = index.words[(near & -near).bit_length() - 1]
            rows.append((word, near.bit_count(), n, best))

    def build() -> None:
        nonlocal index
        index = _PositionIndex(group[0], group[1], own)
        for word, _ in own:
            answer(word)

    for batch in batches:
        rows: list[tuple] = []
        for *key, is_own, word, n in zip(*(batch[c] for c in batch.columns)):
            if key != group:
                if own and index is None:
                    build()
                group, own, index = key, [], None
            if is_own:
                own.append((word, n))
                continue
            if index is None:
                build()
            answer(word)
        yield pd.DataFrame(rows, columns=names)
    rows = []
    if own and index is None:
        build()
    yield pd.DataFrame(rows, columns=names)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, best``: how many words are near, and the most frequent as ``struct<n,word>``.

    Words without a near word are left out.
    """
    key = ["short", "back", "half", "part"]
    dealt = _groups(words, block).repartition(*key).sortWithinPartitions(*key, F.desc("own"))
    found = dealt.mapInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word on the way from form to form.

    Each turn doubles the length of the way covered. Frequencies at least double with
    every step, so ways are short and a few turns suffice.
    """
    roots = land(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = land(roots.join(onward, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, dominance: int = DOMINANCE, block: int = BLOCK) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it
    occurs at least ``dominance`` times as often, else null; ``root`` follows forms to the
    last one. Null and empty texts have no words; repeated rows count each; an empty table
    gives an empty one; further columns are left out.
    """
    words = land(count_words(docs), "words")
    near = near_words(words, block)
    is_form = F.col("best.n") >= dominance * F.col("n")
    formed = land(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
