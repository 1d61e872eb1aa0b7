"""Plain-Python statements of the envelope rules, row by row, for checking the Spark jobs.

Slow and single-machine on purpose: each function follows the envelope rules literally
so the distributed versions can be compared against it on small tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re
import unicodedata

import pyarrow.parquet as pq
import regex

UTC = dt.timezone.utc
POS = ("topic", "partition", "offset")

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def once(rows_, key=POS):
    seen, out = set(), []
    for r in rows_:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def parse_time(s):
    m = _TS.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se),
                        int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def inspect(value):
    """(state, obj) where state is null_payload, empty_payload, bad_utf8, malformed,
    not_object or object."""
    if value is None:
        return "null_payload", None
    if len(value) == 0:
        return "empty_payload", None
    try:
        value.decode("utf-8")
        bad = False
    except UnicodeDecodeError:
        bad = True
    try:
        o = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return ("bad_utf8" if bad else "malformed"), None
    if bad:
        return "bad_utf8", o if isinstance(o, dict) else None
    if not isinstance(o, dict):
        return "not_object", None
    return "object", o


def decode(value):
    """(text, language, metadata, timestamp, corrupt) of one payload."""
    if value is None or len(value) == 0:
        return None, None, None, None, False
    try:
        o = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None, None, None, None, True
    if not isinstance(o, dict):
        return None, None, None, None, True
    corrupt = False

    def scalar(v):
        nonlocal corrupt
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return _compact(v)
        corrupt = True
        return None

    text, lang = scalar(o.get("text")), scalar(o.get("language"))
    meta = o.get("metadata")
    if meta is not None:
        if isinstance(meta, dict):
            meta = {k: (v if isinstance(v, str) or v is None else _compact(v)) for k, v in meta.items()}
        else:
            corrupt, meta = True, None
    ts = o.get("timestamp")
    if ts is not None:
        if isinstance(ts, bool) or not isinstance(ts, (int, str)):
            corrupt, ts = True, None
        elif isinstance(ts, int):
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
        else:
            parsed = parse_time(ts)
            if parsed is None:
                corrupt = True
            ts = parsed
    return text, lang, meta, ts, corrupt


def is_blank(t):
    return t is not None and (t == "" or t.isspace())


def rules(r, languages, topic_language):
    state, o = inspect(r["value"])
    if state != "object":
        return ["unreadable_payload"]
    text, lang, meta, ts, _ = decode(r["value"])
    out = []
    if text is None:
        out.append("missing_text")
    if is_blank(text):
        out.append("blank_text")
    ok = lang in languages
    if not ok:
        out.append("invalid_language")
    if ok and lang != topic_language.get(r["topic"]):
        out.append("topic_mismatch")
    if o.get("metadata") is not None and not isinstance(o.get("metadata"), dict):
        out.append("bad_metadata")
    if o.get("timestamp") is None:
        out.append("missing_timestamp")
    elif ts is None:
        out.append("bad_timestamp")
    return sorted(out)


def quarantine_reason(r):
    state, _ = inspect(r["value"])
    if state in ("null_payload", "empty_payload", "bad_utf8", "not_object", "malformed"):
        return state
    return "bad_field"


def time_form(value):
    state, o = inspect(value)
    if state != "object":
        return "unreadable_payload"
    ts = o.get("timestamp")
    if ts is None:
        return "missing"
    if isinstance(ts, bool):
        return "unparseable"
    if isinstance(ts, (int, float)):
        return "epoch_number"
    if not isinstance(ts, str) or parse_time(ts) is None:
        return "unparseable"
    if re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$", ts):
        return "iso_z"
    if re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$", ts):
        return "iso_offset"
    if re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$", ts):
        return "zoneless"
    return "unparseable"


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text) if text else []


def routes(root):
    rs = rows(root, "topic_routes")
    languages = sorted({r["language"] for r in rs if r["subscribed"] and r["language"]})
    return languages, {r["topic"]: r["language"] for r in rs}, {r["topic"] for r in rs if r["subscribed"]}


def normalise(text):
    t = unicodedata.normalize("NFC", text).lower().strip()
    return re.sub(r"\s+", " ", t)


def sessions(points, gap_s=1800):
    """points: list of (source, ts, topic); sessions per source with a gap over gap_s."""
    by = collections.defaultdict(list)
    for s, t, topic in points:
        by[s].append((t, topic))
    out = []
    for s, xs in by.items():
        xs.sort()
        cur = None
        for t, topic in xs:
            if cur is None or (t - cur[2]).total_seconds() > gap_s:
                if cur:
                    out.append(cur)
                cur = [s, t, t, 0, set()]
            cur[2] = t
            cur[3] += 1
            cur[4].add(topic)
        out.append(cur)
    return [(s, a, b, n, len(tp)) for s, a, b, n, tp in out]


def isclose(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
