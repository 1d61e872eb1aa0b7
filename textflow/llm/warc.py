"""Derived archive records: metadata and plain text of captured web pages.

Every response gives a metadata record with its title, language, links and source headers,
and a conversion record with its plain text. Both refer to the response they come from,
keep its address, date and payload digest, and carry a digest and length of their own
block. Identifiers follow from the response's identifier, so a repeated run names the same
records.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textflow.llm.common import pick

_BLOCKS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|html|li|main|"
           "nav|ol|p|pre|section|table|tbody|td|th|thead|tr|ul")
#: What is not text: comments, elements without visible text, block tags, and other tags.
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|head|template|noscript)\b.*?(?:</\1\s*>|\Z)"
                     rf"|(</?(?:{_BLOCKS})\b[^<>]*>)|</?[A-Za-z!?][^<>]*>", re.I | re.S)
_TITLE = r"(?is)<title[^>]*+>(.*?)</title"
_LANGUAGE = r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z-]+)"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']([^\"'>]*)"


def page_text(page: str | None) -> str:
    """The visible text of a page, one line per block; empty for a null page."""
    text = _MARKUP.sub(lambda m: "\n" if m[2] else "", page or "")
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


@F.pandas_udf(StringType())
def _page_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([page_text(p) for p in pages], dtype=object)


@F.pandas_udf(StringType())
def _unescaped(texts: pd.Series) -> pd.Series:
    return pd.Series([" ".join(html.unescape(t or "").split()) for t in texts], dtype=object)


def sha1_digest(value: Column) -> Column:
    """``sha1:`` and the digest in base 32, five hexadecimal digits to four letters."""
    digits = F.sha1(value)
    part = lambda i: F.lpad(F.upper(F.conv(F.substring(digits, i * 5 + 1, F.lit(5)), 16, 32)), 4, "0")
    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), part), "")
    return F.concat(F.lit("sha1:"), F.translate(joined, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def record_id(*parts: Column) -> Column:
    """A name-based ``urn:uuid`` from the given values."""
    digits = F.md5(F.concat_ws("\n", *parts))
    return F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-5$3-a$4-$5>")


def page_responses(pages: DataFrame) -> DataFrame:
    """Captured pages (``page_id, url, html``) as response records, without headers or date."""
    return pick(pages, "page_id", "url", "html").select(
        "page_id", record_id(F.lit("response"), F.col("page_id").cast("string"), F.col("url")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("string").alias("headers"), F.col("html").alias("payload"))


def derive_records(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """A metadata and a conversion record for each response.

    ``responses`` has ``key, record_id, target_uri, date, headers, payload``. Columns of the
    result: the key, ``type, record_id, refers_to, target_uri, date, payload_digest,
    block_digest, content_type, content_length, block``. Null payloads count as empty and
    null headers are left out; repeated rows give repeated records; an empty table gives an
    empty one; further columns are left out.
    """
    source = pick(responses, key, "record_id", "target_uri", "date", "headers", "payload").withColumn(
        "payload", F.coalesce("payload", F.lit("")))
    field = lambda name, value: F.when(value != "", F.concat(F.lit(f"{name}: "), value))
    links = F.transform(F.regexp_extract_all("payload", F.lit(_LINK), F.lit(1)), lambda u: F.concat(F.lit("outlink: "), u))
    headers = F.transform(F.filter(F.split("headers", r"\r?\n"), lambda h: h != ""), lambda h: F.concat(F.lit("source-header: "), h))
    none = F.array().cast("array<string>")
    about = F.array_join(F.concat(F.filter(F.array(
        field("title", _unescaped(F.regexp_extract("payload", _TITLE, 1))),
        field("language", F.regexp_extract("payload", _LANGUAGE, 1))), lambda f: f.isNotNull()),
        F.coalesce(headers, none), links), "\r\n")
    blocks = source.select(key, "record_id", "target_uri", "date", sha1_digest(F.col("payload")).alias("payload_digest"),
                           F.explode(F.array(
                               F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content_type"),
                                        about.alias("block")),
                               F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                                        _page_texts("payload").alias("block")))).alias("made"))
    return blocks.select(
        key, "made.type", record_id(F.col("made.type"), F.col("record_id")).alias("record_id"),
        F.col("record_id").alias("refers_to"), "target_uri", "date", "payload_digest",
        sha1_digest(F.col("made.block")).alias("block_digest"), "made.content_type",
        F.octet_length("made.block").cast("long").alias("content_length"), "made.block")


def archive_text(records: DataFrame) -> DataFrame:
    """The records as they stand in an archive file, in the column ``record``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")),
                       line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")),
                       line("WARC-Date", F.col("date")), line("WARC-Source-Payload-Digest", F.col("payload_digest")),
                       line("WARC-Block-Digest", F.col("block_digest")), line("Content-Type", F.col("content_type")),
                       line("Content-Length", F.col("content_length").cast("string")))
    return records.withColumn("record", F.concat(head, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n")))
