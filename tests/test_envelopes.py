"""Envelope decoding and the reports built on it, against the plain-Python statements."""

import collections

import pytest

import brute
from helpers import norm
from textflow.plans import wire_jobs

TABLES = ["sf01", "odd"]


def _meta(m):
    return None if m is None else tuple(sorted(m.items()))


@pytest.fixture(scope="module", params=TABLES)
def tables(request):
    root = request.getfixturevalue(request.param)
    return root, brute.rows(root, "wire_messages")


def test_decode_one_row_per_row(spark, tables):
    root, wire = tables
    got = collections.Counter(
        (r.topic, r.partition, r.offset, r.text, r.language, _meta(r.metadata), r.timestamp, r.corrupt)
        for r in wire_jobs.decode_wire_job(spark, root).collect())
    want = collections.Counter(
        (r["topic"], r["partition"], r["offset"], *(lambda t, l, m, ts, c: (t, l, _meta(m), ts, c))(
            *brute.decode(r["value"])))
        for r in wire)
    assert got == want


def test_validate_envelopes(spark, tables):
    root, wire = tables
    languages, topic_language, _ = brute.routes(root)
    got = {(r.topic, r.partition, r.offset): (r.valid, list(r.reasons))
           for r in wire_jobs.validate_envelopes_job(spark, root).collect()}
    want = {}
    for r in brute.once(wire):
        reasons = brute.rules(r, languages, topic_language)
        want[(r["topic"], r["partition"], r["offset"])] = (not reasons, reasons)
    assert got == want


def test_quarantine(spark, tables):
    root, wire = tables
    got = collections.Counter((r.topic, r.offset, r.value, r.reason)
                              for r in wire_jobs.quarantine_job(spark, root).collect())
    want = collections.Counter()
    for r in wire:
        corrupt = brute.decode(r["value"])[4]
        if corrupt or not r["value"]:
            want[(r["topic"], r["offset"], r["value"], brute.quarantine_reason(r))] += 1
    assert got == want


def test_timestamp_format_audit(spark, tables):
    root, wire = tables
    got = {(r.topic, r.form): r.n_rows for r in wire_jobs.timestamp_format_audit_job(spark, root).collect()}
    want = collections.Counter((r["topic"], brute.time_form(r["value"])) for r in brute.once(wire))
    assert got == dict(want)


def test_rejected_language_counts(spark, tables):
    root, wire = tables
    languages, _, _ = brute.routes(root)
    got = {(r.topic, r.declared_language): (r.n_rows, r.valid)
           for r in wire_jobs.rejected_language_counts_job(spark, root).collect()}
    want = collections.Counter((r["topic"], brute.decode(r["value"])[1]) for r in wire)
    assert got == {k: (n, k[1] in languages) for k, n in want.items()}


def test_language_topic_mismatch(spark, tables):
    root, wire = tables
    languages, topic_language, _ = brute.routes(root)
    got = collections.Counter(tuple(r) for r in wire_jobs.language_topic_mismatch_job(spark, root).collect())
    want = collections.Counter()
    for r in wire:
        lang = brute.decode(r["value"])[1]
        if r["topic"] in topic_language and lang in languages and lang != topic_language[r["topic"]]:
            want[(r["topic"], r["partition"], r["offset"], topic_language[r["topic"]], lang)] += 1
    assert got == want


def test_late_arrivals(spark, tables):
    root, wire = tables
    got = {(r.topic, r.partition, r.offset): (r.event_time, r.broker_time, r.lag_s)
           for r in wire_jobs.late_arrivals_job(spark, root).collect()}
    want = {}
    for r in brute.once(wire):
        ts = brute.decode(r["value"])[3]
        if ts is None:
            continue
        b = brute.naive(r["timestamp"])
        lag = b - ts
        if lag.total_seconds() > 3600:
            want[(r["topic"], r["partition"], r["offset"])] = (ts, b, lag // brute.dt.timedelta(seconds=1))
    assert got == want


def test_text_length_stats(spark, tables):
    root, wire = tables
    _, _, subscribed = brute.routes(root)
    groups = collections.defaultdict(list)
    for r in brute.once(wire):
        if r["topic"] in subscribed:
            d = brute.decode(r["value"])
            groups[d[1]].append(d[0])
    got = {r.language: r for r in wire_jobs.text_length_stats_job(spark, root).collect()}
    assert set(got) == set(groups)
    for lang, texts in groups.items():
        g = got[lang]
        real = [t for t in texts if t is not None]
        assert g.n == len(texts)
        assert g.n_null_text == len(texts) - len(real)
        assert g.n_blank == sum(brute.is_blank(t) for t in real)
        if real:
            assert brute.isclose(g.avg_chars, sum(map(len, real)) / len(real))
            assert g.max_chars == max(map(len, real))
            assert brute.isclose(g.avg_bytes, sum(len(t.encode()) for t in real) / len(real))
            assert brute.isclose(g.avg_words, sum(len(brute.words(t)) for t in real) / len(real))
        else:
            assert g.avg_chars is None


def test_exact_duplicate_texts(spark, tables):
    import hashlib
    root, wire = tables
    groups = collections.defaultdict(list)
    for r in brute.once(wire):
        t = brute.decode(r["value"])[0]
        if t is None:
            continue
        n = brute.normalise(t)
        if n:
            groups[hashlib.sha256(n.encode()).hexdigest()].append(r)
    want = {h: (len(rs), len({r["key"] for r in rs if r["key"] is not None}), len({r["topic"] for r in rs}))
            for h, rs in groups.items() if len(rs) >= 2}
    got = {r.text_sha256: (r.n_messages, r.n_keys, r.n_topics)
           for r in wire_jobs.exact_duplicate_texts_job(spark, root).collect()}
    assert got == want


def test_metadata_key_inventory(spark, tables):
    root, wire = tables
    stats = collections.defaultdict(lambda: [0, 0, set()])
    for r in brute.once(wire):
        meta = brute.decode(r["value"])[2]
        for k, v in (meta or {}).items():
            s = stats[k]
            s[0] += 1
            s[1] += v is None
            if v is not None:
                s[2].add(v)
    want = {k: (a, b, len(c)) for k, (a, b, c) in stats.items()}
    got = {r.meta_key: (r.n_rows, r.n_null_values, r.n_distinct_values)
           for r in wire_jobs.metadata_key_inventory_job(spark, root).collect()}
    assert got == want


def test_source_sessions(spark, tables):
    root, wire = tables
    points = []
    for r in brute.once(wire):
        _, _, meta, ts, _ = brute.decode(r["value"])
        if ts is not None and meta and meta.get("source") is not None:
            points.append((meta["source"], ts, r["topic"]))
    want = sorted(brute.sessions(points))
    got = sorted(tuple(r) for r in wire_jobs.source_sessions_job(spark, root).collect())
    assert got == want


def test_daily_quality_report(spark, tables):
    root, wire = tables
    languages, topic_language, _ = brute.routes(root)
    first_copy = {}
    for r in sorted(brute.once(wire), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"])):
        if r["key"] is not None:
            first_copy.setdefault((r["topic"], r["key"], r["value"]), (r["topic"], r["partition"], r["offset"]))
    want = collections.defaultdict(lambda: [0, set(), 0, 0, 0, 0])
    for r in brute.once(wire):
        b = brute.naive(r["timestamp"])
        w = want[(r["topic"], b.date())]
        reasons = brute.rules(r, languages, topic_language)
        w[0] += 1
        if r["key"] is not None:
            w[1].add(r["key"])
        w[2] += bool(reasons)
        w[3] += reasons == ["unreadable_payload"]
        pos = (r["topic"], r["partition"], r["offset"])
        w[4] += r["key"] is not None and first_copy[(r["topic"], r["key"], r["value"])] != pos
        ts = brute.decode(r["value"])[3]
        w[5] += ts is not None and (b - ts).total_seconds() > 3600
    want = {k: (v[0], len(v[1]), v[2], v[3], v[4], v[5]) for k, v in want.items()}
    got = {(r.topic, r.day): (r.n_rows, r.n_keys, r.n_invalid, r.n_unreadable, r.n_retry_copies, r.n_late)
           for r in wire_jobs.daily_ingest_quality_job(spark, root).collect()}
    assert got == want


def test_norm_helper_is_stable():
    assert norm({"b": 1.0, "a": None}) == (("a", None), ("b", 1.0))
