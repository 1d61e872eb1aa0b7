"""Personal data in texts by weak supervision.

Base patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Looser
candidates (masked e-mail addresses, national phone numbers, person names) are judged by
labelers: a format rule, word lists, the words in front, and a rule against filler digits.
Each labeler votes for, against, or abstains. Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is and how likely each pattern is to be
personal data; a logistic classifier that also sees the span itself is trained on these
soft labels and decides which looser candidates are added. Base spans always stay.

Texts are scanned once. Only pattern counts reach the driver: at most a few thousand rows,
whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import blank_spans, land, locate, matches_of, pick, span_text, whole_text

# Possessive quantifiers and look-behinds keep the scans linear on long runs; they match
# what the plain greedy patterns match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_IP_VALID = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

#: Common given names in English, French, Spanish, German and Arabic.
GIVEN_NAMES = frozenset("""
Aaron Adam Adrien Ahmed Aicha Alberto Alejandro Alexander Ali Alice Amina Amy Ana Andrea Andrew Angela Anna Antoine
Antonio Barbara Benjamin Bernard Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloe Christine
Christopher Claire Claude Daniel David Deborah Diego Dieter Donald Dorothy Edward Elena Elizabeth Emily Emma Eric
Fatima Fernando Francisco Frank Gabriel George Gerard Greta Hannah Hans Hassan Heinz Helen Helga Henri Henry Ibrahim
Ingrid Isabelle Jack Jacques James Jane Javier Jean Jennifer Jessica Joan Johann John Jonathan Jorge Joseph Juan
Julia Julie Julien Karen Karim Karl Katherine Kevin Khalid Klaus Laura Layla Leila Linda Lisa Louis Lucas Lucia Luis
Manuel Marco Margaret Maria Marie Mark Martin Mary Matthew Michael Michel Miguel Mohamed Monique Mustafa Nadia Nancy
Nicolas Nicole Nora Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rafael Richard
Robert Rosa Ruth Samira Samuel Sandra Sara Sarah Sofia Stephen Steven Susan Sylvie Thomas Ursula Victor William
Wolfgang Youssef Yusuf Zainab
""".split())
#: Titles that a person's name may follow.
TITLES = ("Dr", "Frau", "Herr", "Madame", "Miss", "Mme", "Monsieur", "Mr", "Mrs", "Ms", "Prof", "Señor", "Señora")
#: Words in front of a value that speak for, and against, personal data.
CUES_FOR = r"(?i)(?:call|phone|tel|fax|mobile|cell|mail|contact|reach|mr|mrs|ms|dr|dear|by|from|name|signed)[\s.:,]*$"
CUES_AGAINST = r"(?i)(?:version|isbn|issn|order|invoice|item|part|figure|table|page|ticket|ref|no|id|street|saint)[\s.:#]*$"
#: Top-level domains that masked e-mail addresses end in.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "fr", "de", "es", "uk", "eu", "dz", "ma", "tn")

_MASKED = (r"[A-Za-z0-9_.+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}"
           r" ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,10}(?![A-Za-z])")
_NATIONAL = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
# Two capitalised words in a row are looked for first, which few places of a text pass.
_NAME = (r"(?<![A-Za-z])(?=[A-Z][a-zñ]++\.? [A-Z])"
         rf"(?:{'|'.join(sorted(GIVEN_NAMES))}|(?:{'|'.join(TITLES)})\.?(?: [A-Z][a-z]{{1,20}})?)"
         r" [A-Z][A-Za-z'-]{1,30}")

VOTES = ("format", "gazetteer", "context", "filler")
#: What the span classifier sees of a span itself: brackets, hyphens, its length in steps of
#: six characters up to five, and words beyond two.
FEATURES = ("brackets", "hyphens", "steps", "words")
KINDS = ("email", "ip", "card", "phone", "name")
LOOSE = ("email", "phone", "name")


def _span(kind: Column | str, span: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP_VALID)
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    """The votes of each labeler on one candidate: 1 for, -1 against, 0 abstains."""
    value, before = span["value"], span["before"]
    sign = lambda yes, no: F.when(no, -1).when(yes, 1).otherwise(0)
    context = sign(before.rlike(CUES_FOR), before.rlike(CUES_AGAINST))
    never = F.lit(False)
    if kind == "email":
        ending = F.lower(F.regexp_extract(value, r"([A-Za-z]+)$", 1))
        return [sign(value.rlike(r"[(\[]"), never), sign(ending.isin(*DOMAINS), ~ending.isin(*DOMAINS)),
                context, F.lit(0)]
    if kind == "phone":
        return [sign(value.rlike(r"^\([0-9]{3}\)|^[0-9]{3}-[0-9]{3}-"), never),
                sign(_digits(value).rlike("^[2-9]..[2-9]"), _digits(value).rlike("^[01]")), context,
                sign(never, _digits(value).rlike(r"(\d)\1{5}|0123456|1234567"))]
    first = F.substring_index(value, " ", 1)
    return [sign(value.rlike(r" [A-Z][a-z]+$"), value.rlike(r" [A-Z]{2,}$")), sign(first.isin(*GIVEN_NAMES), never),
            context, sign(never, value.rlike(r" (?:Street|Avenue|Road|University|Company|Inc|Ltd)$"))]


def _features(value: Column) -> list[Column]:
    """Small whole numbers that describe a span, one for each of ``FEATURES``."""
    return [value.rlike(r"[(\[]"), F.contains(value, F.lit("-")), F.least(F.length(value) / 6, F.lit(5)),
            F.size(F.split(value, " ")) > 2]


def _judged(kind: str, placed: Column) -> Column:
    return F.transform(placed, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        *(v.cast("int").alias(n) for n, v in zip(VOTES + FEATURES, _votes(kind, s) + _features(s["value"])))))


def _candidates(text: Column) -> Column:
    """Looser candidates with their votes, over all kinds."""
    patterns = {"email": (_MASKED, "dot"), "phone": (_NATIONAL, None), "name": (_NAME, None)}
    return F.concat(*(_judged(kind, locate(text, matches_of(text, pattern, needs), pattern, context=24))
                      for kind, (pattern, needs) in patterns.items()))


def _base_spans(kind: str, placed: Column) -> Column:
    return F.transform(F.filter(placed, lambda s: _valid(kind, s["value"])), lambda s: _span(kind, s))


def scan_texts(docs: DataFrame) -> DataFrame:
    """Base spans, and looser candidates in what these leave, of each text: ``doc_id, base, loose``."""
    kinds = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+")}
    body = F.col("body")
    found = pick(docs, "doc_id", "text").select("doc_id", whole_text("text").alias("body")).select(
        "doc_id", "body", *(matches_of(body, p, needs).alias(k) for k, (p, needs) in kinds.items()))
    base = [_base_spans(k, locate(body, F.col(k), p)) for k, (p, _) in kinds.items()]
    rest = found.select("doc_id", "body", F.concat(*base).alias("base")).select(
        "doc_id", "base", blank_spans(body, F.array_sort(F.transform("base", lambda s: F.struct(s["start"], s["end"]))))
        .alias("rest"))
    return rest.select("doc_id", "base", _candidates(F.col("rest")).alias("loose"))


def fit_labelers(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> dict:
    """Expectation-maximisation over counted vote patterns.

    Returns the probability of being personal data for each (kind, votes). A two-class
    model with independent labelers, smoothed, and started from the majority vote.
    """
    belief = {(k, v): 1 / (1 + math.exp(-1.5 * sum(v))) for k, v, _ in patterns}
    for _ in range(rounds):
        prior: dict = {}
        rates: dict = {}
        for k, votes, n in patterns:
            p = belief[k, votes]
            for y, mass in ((1, n * p), (0, n * (1 - p))):
                prior[k, y] = prior.get((k, y), 1.0) + mass
                for i, v in enumerate(votes):
                    rates[i, v, y] = rates.get((i, v, y), 1.0 + (v == (1 if y else -1))) + mass
        totals = {(i, y): sum(rates.get((i, v, y), 1.0 + (v == (1 if y else -1))) for v in (-1, 0, 1))
                  for i in range(len(VOTES)) for y in (0, 1)}
        changed = 0.0
        for k, votes, _ in patterns:
            odds = math.log(prior[k, 1] / prior[k, 0]) + sum(
                math.log(rates[i, v, 1] / totals[i, 1]) - math.log(rates[i, v, 0] / totals[i, 0])
                for i, v in enumerate(votes))
            new = 1 / (1 + math.exp(-max(-30, min(30, odds))))
            changed, belief[k, votes] = max(changed, abs(new - belief[k, votes])), new
        if changed < 1e-6:
            break
    return belief


def _inputs(kind: str, votes: tuple[int, ...], features: tuple[int, ...]) -> list[float]:
    """What the classifier sees: the kind, the votes, and the features of the span for its kind."""
    by_kind = [float(f) * (kind == k) for k in LOOSE for f in features]
    return [1.0, *(float(kind == k) for k in LOOSE), *map(float, votes), *by_kind]


def fit_span_classifier(patterns, belief, steps: int = 50, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic classifier over spans, trained on the labelers' soft labels.

    ``patterns`` are rows of (kind, votes, features, count), ``belief`` the probability of
    each (kind, votes).
    """
    x = np.array([_inputs(k, v, f) for k, v, f, _ in patterns])
    y = np.array([belief[k, v] for k, v, _, _ in patterns])
    share = np.array([n for *_, n in patterns], dtype=float)
    share /= share.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (share * (p - y)) + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def accepted_patterns(patterns) -> list[str]:
    """The patterns, as joined by commas, that the trained classifier takes for personal data."""
    if not patterns:
        return []
    votes = Counter()
    for kind, v, _, n in patterns:
        votes[kind, v] += n
    weights = fit_span_classifier(patterns, fit_labelers([(k, v, n) for (k, v), n in votes.items()]))
    return [",".join(map(str, (k, *v, *f))) for k, v, f, _ in patterns if _inputs(k, v, f) @ weights >= 0]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` of each row; spans are ``array<struct<kind,start,end>>``.

    ``base`` holds the pattern matches, ``spans`` these and the accepted looser
    candidates that overlap none of them, both by kind and start. Positions are code
    points, the end exclusive. Null and empty texts have no spans; repeated rows each get
    their own result; an empty table gives an empty one; further columns are left out.
    """
    scanned = land(scan_texts(docs), "personal-data")
    names = VOTES + FEATURES
    counts = (scanned.select(F.explode("loose").alias("c")).groupBy("c.kind", *(f"c.{n}" for n in names))
              .count().collect())  # votes and features take a few values each: some thousand rows at most
    accepted = accepted_patterns([(r["kind"], tuple(r[v] for v in VOTES), tuple(r[f] for f in FEATURES), r["count"])
                                  for r in counts])
    key = lambda c: F.concat_ws(",", c["kind"], *(c[n].cast("string") for n in names))
    added = F.filter("loose", lambda c: key(c).isin(*accepted) if accepted else F.lit(False))
    spans = F.concat("base", F.transform(added, lambda c: _span(c["kind"], c)))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return scanned.select("doc_id", "base", F.transform(ranked, lambda s: _span(s["kind"], s)).alias("spans"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text, per document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *(count(k) for k in KINDS[:4]),
                        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
