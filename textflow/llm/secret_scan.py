"""Secrets in texts: credential patterns, and high-entropy strings found by a sliding window.

Base patterns find assigned credentials, access key ids and long hexadecimal strings. The
entropy scan then looks at every long run of one character class (hexadecimal, letters of
one case with digits, base64)
or part of one, that no base span covers. It slides a window over the run and keeps the counts of the
characters inside: one step adds the entering character and removes the leaving one, and
changes the entropy by the terms of these two counts only. A run whose best window passes
the threshold of its class is a secret, unless the allow-list knows it as harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import blank_spans, let, locate, matches_of, pick, replace_spans, span_text, whole_text

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"
KINDS = ("assign", "access", "hex", "entropy")

#: Alphabet, least run length and least bits per character of each class scanned. At most
#: one in a hundred windows of random characters of a class has fewer bits.
CLASSES = {"hex": ("0123456789ABCDEF", 20, 2.9),
           "letters": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 20, 3.1),
           "one case": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 20, 3.4),
           "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 20, 3.6)}
WINDOW = 20
#: Numbers, words and names like ``some/path2`` or ``someHTMLName``: between separators come
#: digits, a lower-case word, capitalised words or capitals, and digits.
WORDS = (r"^(?:(?:[-_/=+]++|^)[0-9]*+[a-z]*+"
         r"(?:[A-Z][a-z]++|[A-Z]{2,}(?=[A-Z][a-z])|[A-Z]{2,}+|[A-Z](?![A-Za-z0-9]))*+[0-9]*+)*+$")
#: Letter pairs common in English, French, Spanish and German. They make up most pairs of
#: long words, and about a quarter of those of random letters.
PAIRS = ("th", "he", "in", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "te", "of", "ed", "is", "it",
         "al", "ar", "st", "to", "nt", "ng", "se", "ha", "as", "ou", "io", "le", "ve", "co", "me", "de", "hi", "ri",
         "ro", "ic", "ne", "ea", "ra", "ce", "li", "ch", "ll", "be", "ma", "si", "om", "ur", "ca", "el", "ta", "la",
         "ns", "di", "fo", "ho", "pe", "ec", "pr", "no", "ct", "us", "ac", "ot", "il", "tr", "ly", "nc", "et", "ut",
         "ss", "so", "rs", "un", "lo", "wa", "ge", "ie", "wh", "ee", "wi", "em", "ad", "ol", "rt", "po", "we", "na",
         "ul", "ni", "ts", "mo", "ow", "pa", "im", "mi", "ai", "sh", "ir", "su", "id", "os", "iv", "ia", "am", "fi",
         "ci", "vi", "pl", "ig", "tu", "ev", "ld", "ry", "mp", "fe", "bl", "ab", "gh", "ty", "op", "wo", "sa", "ay",
         "ex", "ke", "ui", "ue", "qu", "au", "eu", "sc", "ei", "bi", "ck", "do", "da", "ag", "if", "ap", "ep", "ef")
#: Least share of common pairs in words of 16 and more letters.
LEAST_PAIRS = 0.45
#: Runs that look random but are harmless: UUIDs, counting or keyboard sequences, and
#: values that say they are examples.
ALLOWED = (r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
           r"(?i)example|sample|dummy|placeholder|changeme", r"(?i)0123456789|abcdefgh|qwertyui",
           r"(.{1,4})\1{4,}")

_RUN = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}+"


def peak_entropy(run: Column, alphabet: str, enough: float = math.inf, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII run.

    The entropy of counts c in a window of n is ``log2 n - sum(c log2 c) / n``. The scan
    carries that sum and the counts, one letter each, from window to window. It stops at
    the first window that reaches ``enough``.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    limit = (math.log2(window) - enough) * window

    def scan(code: Column) -> Column:
        def step(state: Column, move: Column) -> Column:
            # Odd moves bring the next character in, even ones take the oldest out.
            enters = move % 2 == 1
            at = F.when(enters, (move + 1) / 2).otherwise(move / 2 - window).cast("int")
            place = F.when(at > 0, F.instr(F.lit(alphabet), F.substring(code, at, F.lit(1)).cast("string"))).otherwise(0)

            def moved(place: Column) -> Column:
                count = F.ascii(F.substring(state["counts"], place, F.lit(1))) - ord("A")
                new = count + F.when(enters, 1).otherwise(-1)
                total = state["terms"] + F.when(place > 0, F.get(terms, new) - F.get(terms, count)).otherwise(0.0)
                return F.struct(
                    F.when(place > 0, F.overlay(state["counts"], F.char(new + ord("A")), place, F.lit(1)))
                    .otherwise(state["counts"]).alias("counts"), total.alias("terms"),
                    F.when(enters | (move < 2 * window), state["least"]).otherwise(F.least(state["least"], total))
                    .alias("least"))
            return F.when(state["least"] <= limit, state).otherwise(let(place, moved))

        start = F.struct(F.lit("A" * len(alphabet)).alias("counts"), F.lit(0.0).alias("terms"), F.lit(1e9).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.octet_length(code) * 2), start, step,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return let(run.cast("binary"), scan)


def _wordlike(run: Column) -> Column:
    """Whether the run is made of numbers and words, and long words read like language."""
    word = F.lower(F.regexp_extract(run, "[a-z]{16,}+|[A-Z]{16,}+", 0))
    pairs = F.regexp_count(word, F.lit(f"(?={'|'.join(PAIRS)})"))
    return run.rlike(WORDS) & ((word == "") | (pairs >= LEAST_PAIRS * (F.length(word) - 1)))


def _random_looking(run: Column) -> Column:
    """Whether the run passes the threshold of its character class and is not allowed."""
    harmless = _wordlike(run)
    for pattern in ALLOWED:
        harmless |= run.rlike(pattern)

    def passes(kind: str, text: Column) -> Column:
        alphabet, least, bits = CLASSES[kind]
        return (F.length(run) >= least) & (peak_entropy(text, alphabet, bits) >= bits)

    return F.when(harmless, False).when(run.rlike("^[0-9A-Fa-f]+$"), passes("hex", F.upper(run))).when(
        run.rlike("^(?:[A-Z]+|[a-z]+)$"), passes("letters", F.upper(run))).when(
        run.rlike("^(?:[0-9A-Z]+|[0-9a-z]+)$"), passes("one case", F.upper(run))).otherwise(passes("base64", run))


def _spans(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def with_secrets(docs: DataFrame) -> DataFrame:
    """All columns and ``base, spans``: ``array<struct<kind,start,end>>``.

    ``base`` holds the pattern matches of the column ``text``, ``spans`` these and the
    high-entropy runs outside them, both by start and kind. Positions are code points, the
    end exclusive. Other columns pass through unless they are named like a result.
    """
    body = whole_text("text")
    inner = ("base", "spans", "_found", "_rest")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in inner]
    found = docs.select(*kept, F.struct(
        matches_of(body, ASSIGN).alias("assign"), matches_of(body, ACCESS, "AKIA").alias("access"),
        matches_of(body, HEX).alias("hex")).alias("_found"))
    assign = F.filter(locate(body, F.col("_found.assign"), ASSIGN),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    access = F.filter(locate(body, F.col("_found.access"), ACCESS), lambda s: F.length(s["value"]) >= 18)
    base = F.array_sort(F.concat(_spans("assign", assign), _spans("access", access),
                                 _spans("hex", locate(body, F.col("_found.hex"), HEX))))
    rest = found.select(*kept, base.alias("base")).select(*kept, "base", blank_spans(body, F.col("base")).alias("_rest"))
    runs = matches_of(F.col("_rest"), _RUN)
    placed = rest.select(*kept, "base", "_rest", F.when(
        F.exists(runs, lambda r: ~_wordlike(r)), runs).otherwise(F.array().cast("array<string>")).alias("_found"))
    random = F.filter(locate(F.col("_rest"), F.col("_found"), _RUN), lambda r: _random_looking(r["value"]))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return placed.select(*kept, plain(F.col("base")).alias("base"),
                         plain(F.array_sort(F.concat("base", _spans("entropy", random)))).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` of each row, as in ``with_secrets``.

    A null text is empty and has no spans; repeated rows each get their own result; an
    empty table gives an empty one; further columns are left out.
    """
    return with_secrets(pick(docs, "doc_id", "text")).drop("text")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    return replace_spans(text, spans, lambda start, end, fresh: F.when(fresh, mask).otherwise(""))


def secrets_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text, per document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *(count(k) for k in KINDS[:3]),
                        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
