"""Streaming jobs, each checked against a plain-Python statement over the same rows."""

import collections
import datetime as dt
import json

import pytest

import brute
from textflow.plans import stream_jobs

TABLES = ["sf01", "odd"]


def _meta(m):
    return None if m is None else tuple(sorted(m.items()))


@pytest.fixture(scope="module", params=TABLES)
def tables(request):
    root = request.getfixturevalue(request.param)
    languages, topic_language, subscribed = brute.routes(root)
    wire = brute.rows(root, "wire_messages")
    return root, wire, [r for r in wire if r["topic"] in subscribed], topic_language


def _expected_envelopes(rows):
    out = collections.Counter()
    for r in rows:
        text, lang, meta, ts, _ = brute.decode(r["value"])
        out[(lang or None, text, _meta(meta), ts)] += 1
    return out


def test_stream_ingest_to_lake(spark, tables):
    root, _, sub, _ = tables
    lake = stream_jobs.stream_ingest_to_lake_job(spark, root).collect()
    got = collections.Counter((r.language, r.text, _meta(r.metadata), r.timestamp) for r in lake)
    assert got == _expected_envelopes(sub)
    for r in lake:
        data = json.loads(r.data)
        assert data.get("text") == r.text
        assert all(v is not None for k, v in data.items() if k != "metadata")
        if r.timestamp is not None:
            assert data["timestamp"].endswith("Z") and len(data["timestamp"]) == 27
    assert len({r.batch for r in lake}) >= 1


def test_archive_raw_payloads(spark, tables):
    root, _, sub, topic_language = tables
    got = collections.Counter((r.language, r.topic, r.partition, r.offset, r.key, r.value, r.timestamp)
                              for r in stream_jobs.archive_raw_job(spark, root).collect())
    want = collections.Counter((topic_language[r["topic"]], r["topic"], r["partition"], r["offset"], r["key"],
                                r["value"], brute.naive(r["timestamp"])) for r in sub)
    assert got == want


def test_reprocess_matches_live_ingest(spark, tables):
    root, _, sub, _ = tables
    got = collections.Counter((r.language, r.text, _meta(r.metadata), r.timestamp)
                              for r in stream_jobs.reprocess_from_raw_job(spark, root).collect())
    assert got == _expected_envelopes(sub)


def test_publish_processed_topic(spark, tables):
    root, _, sub, _ = tables
    got = collections.Counter((r.topic, r.key, r.text, r.language, _meta(r.metadata), r.timestamp)
                              for r in stream_jobs.publish_processed_job(spark, root).collect())
    want = collections.Counter()
    for r in sub:
        text, lang, meta, ts, _ = brute.decode(r["value"])
        want[("processed-text", r["key"], text, lang, _meta(meta), ts)] += 1
    assert got == want


def _minute(ts, minutes=1):
    return ts.replace(second=0, microsecond=0, minute=ts.minute - ts.minute % minutes)


def test_windowed_language_counts(spark, tables):
    root, _, sub, _ = tables
    want = collections.defaultdict(lambda: [0, 0])
    for r in sub:
        text, lang, _, ts, _ = brute.decode(r["value"])
        if ts is not None:
            w = want[(_minute(ts), lang)]
            w[0] += 1
            w[1] += len(text) if text is not None else 0
    got = {(r.window_start, r.language): [r.n_rows, r.n_chars]
           for r in stream_jobs.windowed_language_counts_job(spark, root).collect()}
    assert got == dict(want)


def test_hot_key_detection(spark, tables):
    root, wire, _, _ = tables
    counts = collections.Counter()
    totals = collections.Counter()
    for r in brute.once(wire):
        w = (_minute(brute.naive(r["timestamp"]), 10), r["topic"])
        totals[w] += 1
        if r["key"] is not None:
            counts[(*w, r["key"].decode("utf-8", "replace"))] += 1
    want = {k: (n, n / totals[k[:2]]) for k, n in counts.items() if totals[k[:2]] >= 20 and n / totals[k[:2]] > 0.05}
    got = {(r.window_start, r.topic, r.key): (r.n_rows, r.share)
           for r in stream_jobs.hot_key_detection_job(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and brute.isclose(got[k][1], want[k][1])


def test_ingest_metrics_per_minute(spark, tables):
    root, _, sub, _ = tables
    want = collections.defaultdict(list)
    for r in brute.once(sub):
        want[(_minute(brute.naive(r["timestamp"])), r["topic"], r["partition"])].append(r["offset"])
    rows = stream_jobs.ingest_metrics_job(spark, root).collect()
    got = {(r.window_start, r.topic, r.partition): (r.n_messages, r.min_offset, r.max_offset) for r in rows}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}
    assert all(r.avg_latency_ms is not None and r.max_latency_ms >= r.avg_latency_ms for r in rows)


def _requests(root):
    seen = {}
    for r in brute.rows(root, "prediction_log"):
        seen.setdefault(r["request_id"], r)
    return list(seen.values())


def _request_windows(root, minutes):
    out = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in _requests(root):
        t = brute.naive(r["requested_at"])
        start = t.replace(second=0, microsecond=0, minute=0 if minutes == 60 else t.minute - t.minute % minutes)
        w = out[(start, r["model_version"])]
        s = r["status_code"]
        w[0] += 1
        w[1] += s == 200
        w[2] += 400 <= s < 500
        w[3] += s >= 500
    return out


def test_prediction_success_rate_hourly(spark, tables):
    root = tables[0]
    want = {k: (a, b, c, d, b / a) for k, (a, b, c, d) in _request_windows(root, 60).items()}
    got = {(r.window_start, r.model_version): (r.n_requests, r.n_ok, r.n_client_error, r.n_server_error,
                                                r.success_rate)
           for r in stream_jobs.prediction_success_hourly_job(spark, root).collect()}
    assert got == want


def test_prediction_error_alerts(spark, tables):
    root = tables[0]
    want = {k: (a, d, d / a) for k, (a, b, c, d) in _request_windows(root, 5).items() if a >= 5 and d / a > 0.2}
    got = {(r.window_start, r.model_version): (r.n_requests, r.n_server_error, r.error_share)
           for r in stream_jobs.prediction_error_alerts_job(spark, root).collect()}
    assert got == want


def test_running_ingest_totals(spark, tables):
    root, wire, _, _ = tables
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in wire:
        w = want[r["topic"]]
        w[0] += 1
        w[1] += len(r["value"]) if r["value"] is not None else 0
        w[2] += r["value"] is None or brute.decode(r["value"])[4]
    got = {r.topic: [r.n_rows, r.total_bytes, r.n_corrupt]
           for r in stream_jobs.running_totals_job(spark, root).collect()}
    assert got == dict(want)


def test_stream_dedup_retries(spark, tables):
    root, wire, _, _ = tables
    kept, first = [], {}
    order = sorted(brute.once(wire), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
    for r in order:
        if r["key"] is None:
            kept.append(r)
        elif (r["topic"], r["key"], r["value"]) not in first:
            first[(r["topic"], r["key"], r["value"])] = r
            kept.append(r)
    want = {(r["topic"], r["partition"], r["offset"]): (r["key"], brute.naive(r["timestamp"])) for r in kept}
    got = {(r.topic, r.partition, r.offset): (r.key, r.timestamp)
           for r in stream_jobs.stream_dedup_retries_job(spark, root).collect()}
    assert got == want


def test_late_row_detection(spark, tables):
    root, _, sub, _ = tables
    rows = []
    for r in brute.once(sub):
        ts = brute.decode(r["value"])[3]
        if ts is not None:
            rows.append((brute.naive(r["timestamp"]), r["topic"], r["partition"], r["offset"], ts))
    rows.sort()
    want, newest = {}, None
    for b, topic, part, off, ts in rows:
        if newest is not None and newest - ts > dt.timedelta(minutes=10):
            want[(topic, part, off)] = (ts, (newest - ts) // dt.timedelta(seconds=1))
        newest = ts if newest is None else max(newest, ts)
    got = {(r.topic, r.partition, r.offset): (r.event_time, r.behind_s)
           for r in stream_jobs.late_row_detection_job(spark, root).collect()}
    assert got == want


def test_delivery_wire_interval_join(spark, tables):
    root, wire, _, _ = tables
    slack = dt.timedelta(minutes=1)
    by_pos = collections.defaultdict(set)
    for r in brute.once(wire):
        by_pos[(r["topic"], r["partition"], r["offset"])].add(brute.naive(r["timestamp"]))
    want = collections.Counter()
    for r in brute.once(brute.rows(root, "delivery_reports"), key=("attempt_id",)):
        if r["status"] != "ok" or r["acked_at"] is None:
            continue
        sent, acked = brute.naive(r["sent_at"]), brute.naive(r["acked_at"])
        for ts in by_pos.get((r["topic"], r["partition"], r["offset"]), ()):
            if sent - slack <= ts <= acked + slack:
                ms = (acked - sent) / dt.timedelta(microseconds=1) / 1000.0
                want[(r["attempt_id"], r["topic"], r["partition"], r["offset"], r["client_id"], round(ms, 6))] += 1
    got = collections.Counter((r.attempt_id, r.topic, r.partition, r.offset, r.client_id, round(r.ack_ms, 6))
                              for r in stream_jobs.delivery_wire_join_job(spark, root).collect())
    assert got == want


def test_ingest_stops_between_batches_and_resumes(spark, sf01, tmp_path):
    # Feeds the wire table in one-file arrivals and stops the running query between
    # micro-batches; a restart from the checkpoint finishes without loss or copies.
    import time
    from pyspark.sql import functions as F
    from textflow.schemas import WIRE
    from textflow.session import read_table
    from textflow.streaming.ingest import run_ingest, stop_after_batch
    wire = read_table(spark, sf01, "wire_messages").where(F.col("topic") == "raw-text-fr")
    for i, part in enumerate(wire.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))

    def stream():
        return (spark.readStream.schema(WIRE).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))

    lake, cp = str(tmp_path / "lake"), str(tmp_path / "cp")
    q = run_ingest(stream(), lake, cp, trigger="2 seconds")
    while q.isActive and not q.recentProgress:
        time.sleep(0.2)
    stop_after_batch(q)
    assert not q.isActive
    run_ingest(stream(), lake, cp, trigger="available_now").awaitTermination()
    got = spark.read.schema("data string, language string, batch string").json(lake).count()
    assert got == wire.count()
