"""Toxic texts by a lexicon whose terms are also found misspelled.

The lexicon starts from common insults and learns further words and word stems that mark
toxic documents in the labelled ones. All terms lie in one trie. Its intersection with the
Levenshtein automaton of each word is a deterministic automaton, built while texts are
read: a state holds the trie nodes still within reach and their edits so far, and most
words leave it after a few letters. Words around a hit tell abuse from quotation. A
logistic score weighs direct, misspelled and quoted hits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import held_out, labelled_sample, pick

#: Most labelled documents the lexicon and the score are learned from.
SAMPLE_ROWS = 10_000
#: Most terms that are learned.
LEARNED_TERMS = 500
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
#: Words on each side of a hit that tell whether it is quoted.
CONTEXT = 5

#: Common insults every lexicon holds.
INSULTS = ("bastard", "clown", "coward", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: Words that report what others say.
REPORTING = frozenset(("called", "calling", "claimed", "definition", "means", "quote", "quoted", "said",
                       "saying", "says", "term", "word", "wrote"))

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = re.compile(r"[\"“«]"), re.compile(r"[\"”»]")
#: Marks a term that is a whole word, not the stem of longer ones.
WHOLE = "$"


def edits_allowed(term: str) -> int:
    """Misspellings grow with the length of a term; stems allow fewer, as more words begin alike."""
    n = len(term) if term.endswith(WHOLE) else len(term) - 1
    return 0 if n <= 5 else 1 if n <= 9 else 2


class _Node(dict):
    """A trie node by letter; ``term`` ends here, ``reach`` is the most edits any term below allows."""

    term: str | None = None
    reach = 0


class _State(dict):
    """A state of the automaton; the next state of a letter is worked out when first asked for."""

    def __init__(self, held: dict[int, tuple[_Node, int]], known: dict):
        super().__init__()
        # Leaving out a letter of the term moves on in the trie without reading one.
        todo = list(held.values())
        while todo:
            node, edits = todo.pop()
            for child in node.values():
                if edits < child.reach and held.get(id(child), (None, 9))[1] > edits + 1:
                    held[id(child)] = (child, edits + 1)
                    todo.append((child, edits + 1))
        self.held, self.known = held, known
        ends = [(n.term, e) for n, e in held.values() if n.term and e <= edits_allowed(n.term)]
        self.stems = [x for x in ends if not x[0].endswith(WHOLE)]
        self.words = [x for x in ends if x[0].endswith(WHOLE)]

    def __missing__(self, letter: str) -> _State | None:
        held: dict[int, tuple[_Node, int]] = {}

        def keep(node: _Node, edits: int) -> None:
            if edits <= node.reach and held.get(id(node), (None, 9))[1] > edits:
                held[id(node)] = (node, edits)

        for node, edits in self.held.values():
            keep(node, edits + 1)
            for other, child in node.items():
                keep(child, edits + (other != letter))
        key = frozenset((i, e) for i, (_, e) in held.items())
        state = self.known.get(key) if held else None
        if held and state is None:
            state = self.known[key] = _State(held, self.known)
        self[letter] = state
        return state


class Automaton:
    """Finds the terms a word may stand for, with the edits between them."""

    def __init__(self, terms: list[str]):
        root = _Node()
        for term in terms:
            node, allowed = root, edits_allowed(term)
            node.reach = max(node.reach, allowed)
            for letter in term.removesuffix(WHOLE):
                node = node.setdefault(letter, _Node())
                node.reach = max(node.reach, allowed)
            if node.term is None or node.term.endswith(WHOLE):
                node.term = term  # a stem also covers the whole word
        self.start = _State({id(root): (root, 0)}, {})

    def __call__(self, word: str) -> dict[str, int] | None:
        state, hits = self.start, None
        for letter in word:
            state = state[letter]
            if state is None:
                return hits
            if state.stems:
                hits = hits or {}
                for term, edits in state.stems:
                    hits[term] = min(edits, hits.get(term, 9))
        if state.words:
            hits = hits or {}
            for term, edits in state.words:
                hits[term] = min(edits, hits.get(term, 9))
        return hits


def find_terms(text: str, automaton: Automaton) -> Counter:
    """Hits of one text, counted by (term, edits, quoted)."""
    lowered, found = text.lower(), Counter()
    hits = {w: h for w in set(_WORD.findall(lowered)) if (h := automaton(w))}
    if not hits:
        return found
    words = list(_WORD.finditer(lowered))
    for i, word in enumerate(words):
        if word[0] in hits:
            near = words[max(0, i - CONTEXT):i + CONTEXT + 1]
            before, after = lowered[near[0].start():word.start()], lowered[word.end():near[-1].end() + 1]
            quoted = bool(_OPENING.search(before) and _CLOSING.search(after)
                          or REPORTING.intersection(w[0] for w in near))
            found.update((term, edits, quoted) for term, edits in hits[word[0]].items())
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, the (term, edits) that clean texts reach too, and the weights of the score."""

    terms: list[str]
    noisy: frozenset = frozenset()
    weights: tuple[float, ...] = (-3.0, 4.0, 2.5, 0.5)
    _automaton: list = field(default_factory=list, repr=False, compare=False)

    def inputs(self, found: Counter) -> list[float]:
        """A constant, then how many hits are direct, misspelled, and quoted."""
        sums = [0, 0, 0]
        for (term, edits, quoted), n in found.items():
            if (term, edits) not in self.noisy:
                sums[2 if quoted else 1 if edits else 0] += n
        return [1.0, *(min(2.0, math.log1p(n)) for n in sums)]

    def score(self, text: str) -> float:
        if not self._automaton:
            self._automaton.append(Automaton(self.terms))
        odds = sum(map(float.__mul__, self.inputs(find_terms(text, self._automaton[0])), self.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def learn_terms(sample: DataFrame, most: int = LEARNED_TERMS) -> list[str]:
    """Words and stems that toxic documents hold far more often than others.

    A term counts if its documents are toxic more clearly than the best of as many random
    terms would be. Of terms that extend each other, the clearest stays, and the longest
    of equals.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                words = set(_WORD.findall(text.lower()))
                terms = {w[:k] for w in words for k in range(4, min(len(w), 9) + 1)}
                counts[float(label > 0)].update(terms | {w + WHOLE for w in words if 3 < len(w) < 30})
            terms = list(counts[0.0] | counts[1.0])
            yield pd.DataFrame({"term": terms, "clean": [counts[0.0][t] for t in terms],
                                "toxic": [counts[1.0][t] for t in terms]})

    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return []
    base = toxic / (toxic + clean)
    counted = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    clear = counted.where(share > 0.8).withColumn("gain", F.col("toxic") * F.log(share / base) + rest)
    clear = clear.where(F.col("gain") > math.log(50_000)).orderBy(F.desc("gain"), F.desc(F.length("term")), "term")
    chosen: list[str] = []
    for row in clear.limit(20 * most).collect():  # 20 x `most` short rows
        term = row["term"].removesuffix(WHOLE)
        if len(chosen) < most and not any(term.startswith(c.removesuffix(WHOLE)) or c.startswith(term) for c in chosen):
            chosen.append(row["term"])
    return chosen


def _explaining(terms: list[str], found: list[tuple[bool, Counter]], least: int = 3, sure: int = 20) -> list[str]:
    """The terms without those that only come along in texts which clearer terms explain.

    A learned term stays if it is exact in ``least`` toxic texts no earlier term is in, or
    in ``sure`` toxic texts altogether.
    """
    holders: dict[str, set[int]] = {}
    for i, (toxic, hits) in enumerate(found):
        for term, edits, _ in hits if toxic else ():
            if not edits:
                holders.setdefault(term, set()).add(i)
    kept, explained = [], set()
    for i, term in enumerate(terms):
        own = holders.get(term, set())
        if i < len(INSULTS) or len(own - explained) >= least or len(own) >= sure:
            kept.append(term)
            explained |= own
    return kept


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns terms, then how hits count, from at most ``sample_rows`` labelled documents not held out."""
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    model = ToxicityModel([w + WHOLE for w in INSULTS] + learn_terms(sample))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(model.terms)
        for batch in batches:
            found = [[(t, e, q, n) for (t, e, q), n in find_terms(text, automaton).items()] for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "hits": found})

    hits = "array<struct<term:string,edits:int,quoted:boolean,n:int>>"
    rows = sample.mapInPandas(look, f"label double, hits {hits}").collect()  # sample_rows short rows
    found = [(r["label"] > 0, Counter({(h["term"], h["edits"], h["quoted"]): h["n"] for h in r["hits"]})) for r in rows]
    model = ToxicityModel(_explaining(model.terms, found))
    found = [(toxic, Counter({h: n for h, n in f.items() if h[0] in model.terms})) for toxic, f in found]
    in_docs = Counter((toxic, *hit) for toxic, f in found for hit in {(t, e) for t, e, _ in f})
    n_toxic = sum(toxic for toxic, _ in found)
    clean_rate = lambda hit: in_docs[(False, *hit)] / max(1, len(found) - n_toxic)
    noisy = frozenset(hit[1:] for hit in in_docs if clean_rate(hit[1:]) > 0.001 and
                      in_docs[(True, *hit[1:])] / max(1, n_toxic) < 10 * clean_rate(hit[1:]))
    model = ToxicityModel(model.terms, noisy)
    if not found:
        return model
    x, y = np.array([model.inputs(f) for _, f in found]), np.array([t for t, _ in found], dtype=float)
    start = weights = np.array(model.weights)
    for _ in range(50):  # Newton steps towards the labels, held near the starting weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(4)
        weights = weights - np.linalg.solve(curve, x.T @ (p - y) + 0.5 * (weights - start))
    return ToxicityModel(model.terms, noisy, tuple(map(float, weights)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, between 0 and 1; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(t or ""), na_action=None).astype("float64")

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row.

    Higher scores mean that the toxic label is likelier. Null texts are scored as empty
    ones; repeated rows score alike; an empty table gives an empty one; further columns
    are left out. Without labelled documents the common insults alone decide.
    """
    scored = pick(docs, "doc_id", "text").select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
