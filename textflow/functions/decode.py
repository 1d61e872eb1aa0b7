"""Decoding wire payloads into typed envelopes.

All of this stays inside Catalyst: the payload is cast to a string (invalid UTF-8 bytes
become U+FFFD instead of failing the task), parsed once with ``from_json`` against the
fixed envelope schema, and the parser's corrupt-record column marks what could not be
read. A variant parse is used only where the exact JSON type of a field matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textflow.schemas import ENVELOPE, ENVELOPE_FIELDS

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(ENVELOPE.fields + [StructField(_CORRUPT, StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false"}
_FIELD_SCHEMA = StructType([StructField("v", ENVELOPE), StructField(_CORRUPT, StringType())])
_TIME_ONLY = r"^\s*T?[0-9]{1,2}:"
_LONG_NUMBER = r'"timestamp"\s*:\s*-?[0-9]{13,}'
# Latest epoch second that fits a timestamp of microseconds.
_LAST_SECOND = (1 << 63) // 1_000_000


def _as_field(text: Column) -> Column:
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value, not one that closes the wrapper around it.

    A text that leaves an object's field, by a brace or by a comma and a further field, is
    no single element of an array.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes read as UTF-8; invalid sequences become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def parse_envelope(text: Column) -> Column:
    """``from_json`` of an envelope string, with the parser's corrupt-record field."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def _json_kind(variant: Column, path: str) -> Column:
    """Upper-case JSON kind of a field (STRING, BIGINT, OBJECT<...>, VOID, ...); null if absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def decode_messages(wire: DataFrame, keep: list[str] | None = None,
                    keep_corrupt: bool = False) -> DataFrame:
    """Turn wire records into envelope rows, one row out per row in.

    Output: the columns in ``keep`` (by default topic, partition and offset), then
    text, language, metadata, timestamp and ``corrupt``. ``corrupt`` is true when the
    payload is not a JSON object (malformed, an array, a literal null) or a field has
    the wrong type or an unreadable time. Null and empty payloads and ``{}`` give
    all-null fields and are not corrupt. Field names are case-sensitive; unknown fields
    are ignored; numbers and booleans in text or language keep their JSON text;
    metadata values that are not strings keep their compact JSON text. With
    ``keep_corrupt`` a ``payload`` column keeps the text of corrupt payloads so they can
    be repaired and replayed.
    """
    keep = ["topic", "partition", "offset"] if keep is None else keep
    text = payload_text("value")
    # The parser stops at the end of the first value. As the value of a field, an envelope
    # with anything after it is malformed, unless that closes the field.
    outer = F.from_json(_as_field(text), _FIELD_SCHEMA, _PARSE_OPTIONS)
    parsed = wire.select(*keep, text.alias("_payload"), outer.alias("_o"))
    e = F.col("_o.v")
    blank = F.coalesce(F.trim("_payload") == "", F.lit(True))
    alone = blank | _is_one_value(F.col("_payload"))
    unread = ~blank & (F.col(f"_o.{_CORRUPT}").isNotNull() | e.isNull() | ~alone)
    # The parser renders an object or array given as text or language as its JSON text.
    # Such values are wrong-typed; the rare rows that look like one get a variant check.
    def looks_nested(c: Column) -> Column:
        return c.startswith("{") | c.startswith("[")

    def wrong_type(field: str) -> Column:
        kind = _json_kind(F.try_parse_json(F.col("_payload")), f"$.{field}")
        nested = F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))
        return F.when(looks_nested(e[field]), nested).otherwise(False)

    text_bad = wrong_type("text")
    lang_bad = wrong_type("language")
    # A time without a date would be read as a time of the current day, and seconds beyond
    # the range would wrap around. Both are judged by the field's own text, which is only
    # looked up where it may matter.
    own_time = F.get_json_object("_payload", "$.timestamp")
    no_date = F.when(F.to_date(e["timestamp"]) >= F.current_date(), F.coalesce(own_time.rlike(_TIME_ONLY), F.lit(False)))
    beyond = F.when(F.col("_payload").rlike(_LONG_NUMBER),
                    F.coalesce(F.abs(own_time.try_cast("decimal(38,0)")) > _LAST_SECOND, F.lit(False)))
    bad_time = F.coalesce(no_date, F.lit(False)) | F.coalesce(beyond, F.lit(False))
    corrupt = unread | text_bad | lang_bad | bad_time
    return parsed.select(
        *keep,
        F.when(alone & ~text_bad, e["text"]).alias("text"),
        F.when(alone & ~lang_bad, e["language"]).alias("language"),
        F.when(alone, e["metadata"]).alias("metadata"),
        F.when(alone & ~bad_time, e["timestamp"]).alias("timestamp"),
        corrupt.alias("corrupt"),
        *([F.when(corrupt, F.col("_payload")).alias("payload")] if keep_corrupt else []),
    )


def payload_facts(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Structural facts about each payload, for validation and audits.

    Adds ``state`` (null_payload, empty_payload, bad_utf8, malformed, not_object or
    object) and, for objects, the JSON kind of each envelope field (null when the
    field is absent): ``text_kind``, ``language_kind``, ``metadata_kind``,
    ``timestamp_kind``, plus ``timestamp_raw``, the time field's string value.
    """
    keep = ["topic", "partition", "offset"] if keep is None else keep
    text = payload_text("value")
    v = F.variant_get(F.try_parse_json(_as_field(text)), "$.v", "variant")
    state = (F.when(F.col("value").isNull(), "null_payload")
             .when(F.octet_length("value") == 0, "empty_payload")
             .when(~F.is_valid_utf8(F.col("value").cast("string")), "bad_utf8")
             .when(v.isNull() | ~_is_one_value(text), "malformed")
             .when(~F.schema_of_variant(v).startswith("OBJECT"), "not_object")
             .otherwise("object"))
    facts = wire.select(*keep, state.alias("state"), v.alias("_v"))
    obj = F.col("state") == "object"
    kinds = [F.when(obj, _json_kind(F.col("_v"), f"$.{name}")).alias(f"{name}_kind")
             for name in ENVELOPE_FIELDS]
    raw_ts = F.when(obj, F.try_variant_get(F.col("_v"), "$.timestamp", "string"))
    return facts.select(*keep, "state", *kinds, raw_ts.alias("timestamp_raw"))
