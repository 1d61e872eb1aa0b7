"""Text helpers: words, blanks, Unicode normal form and content hashes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of letters, combining marks and digits, in any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A text is blank when it is empty or holds Unicode white space only.
_BLANK_PATTERN = r"^\p{IsWhite_Space}*$"
_SPACE_RUN = r"\p{IsWhite_Space}+"
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def words(text: Column) -> Column:
    """Array of the words of ``text`` (null for a null text)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (null for a null text)."""
    return F.size(words(text))


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only text; null for a null text."""
    return text.rlike(_BLANK_PATTERN)


def squeeze_space(text: Column) -> Column:
    """Trim white space at both ends and replace each inner run by one space."""
    return F.regexp_replace(F.regexp_replace(text, _EDGE_SPACE, ""), _SPACE_RUN, " ")


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


_nfc_udf = F.pandas_udf(_nfc_series, StringType())


def nfc(text: Column) -> Column:
    """Unicode NFC of a text column.

    ASCII text is already in NFC, so only texts with other characters are sent to the
    Arrow-batched Python step; the rest stay on the JVM and cross as nulls.
    """
    return F.coalesce(_nfc_udf(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string (or of binary)."""
    return F.sha2(text, 256)


def utf8_bytes(text: Column) -> Column:
    """Length of ``text`` in UTF-8 bytes."""
    return F.octet_length(text)
