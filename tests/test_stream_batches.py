"""Streams fed in several micro-batches give the same results as in one.

The wire table is landed as three arrivals in broker-time order, one file each, and read
one file per micro-batch, so copies of a message and rows of one window straddle batches.
"""

import collections
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from textflow.schemas import WIRE
from textflow.session import read_table
from textflow.streaming import monitors, stateful


@pytest.fixture(scope="module")
def arrivals(spark, sf01, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arrivals"))
    wire = read_table(spark, sf01, "wire_messages")
    third = F.ntile(3).over(Window.orderBy("timestamp", "topic", "partition", "offset"))
    tagged = wire.withColumn("_a", third)
    for i in (1, 2, 3):
        tagged.where(F.col("_a") == i).drop("_a").coalesce(1).write.parquet(f"{folder}/{i}")
    return folder


@pytest.fixture(scope="module")
def shuffled(spark, sf01, tmp_path_factory):
    """Three arrivals that each spread over the whole week."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    wire = read_table(spark, sf01, "wire_messages")
    for i in range(3):
        part = wire.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(f"{folder}/{i}")
    return folder


def _batches(query):
    query.awaitTermination()
    return len({p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0})


def _kept(spark, rows, tmp_path):
    store, dated = monitors.row_store(str(tmp_path / "rows"), rows, "timestamp")
    n = _batches(monitors.run_rows(dated, store, str(tmp_path / "cp"), "available_now"))
    return store.read(spark), n


def _stream(spark, folder):
    return (spark.readStream.schema(WIRE).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _run(spark, updates, keys, tmp_path):
    store = monitors.update_store(str(tmp_path / "updates"), updates)
    n = _batches(monitors.run_updates(updates, store, str(tmp_path / "cp"), "available_now"))
    return monitors.latest_rows(store.read(spark), keys), n


def test_first_copies_across_batches(spark, sf01, shuffled, tmp_path):
    rows, n = _kept(spark, _stream(spark, shuffled), tmp_path)
    latest = stateful.first_copies(rows)
    assert n == 3
    kept, first = [], {}
    order = sorted(brute.once(brute.rows(sf01, "wire_messages")),
                   key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
    for r in order:
        if r["key"] is None or (r["topic"], r["key"], r["value"]) not in first:
            first.setdefault((r["topic"], r["key"], r["value"]), r)
            kept.append((r["topic"], r["partition"], r["offset"]))
    got = sorted((r.topic, r.partition, r.offset) for r in stateful.kept_rows(latest).collect())
    assert got == sorted(kept)
    day = {(r["topic"], r["partition"], r["offset"]): brute.naive(r["timestamp"]).date() for r in order}
    recent = stateful.kept_since(rows, "2026-03-05").collect()
    assert sorted((r.topic, r.partition, r.offset) for r in recent) == sorted(
        p for p in kept if day[p] >= dt.date(2026, 3, 5))


def test_key_counts_across_batches(spark, sf01, shuffled, tmp_path):
    rows, n = _kept(spark, _stream(spark, shuffled), tmp_path)
    latest = monitors.key_counts(rows)
    assert n == 3
    want = collections.Counter()
    for r in brute.once(brute.rows(sf01, "wire_messages")):
        t = brute.naive(r["timestamp"])
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        want[(start, r["topic"], key)] += 1
    got = {(r.window_start, r.topic, r.key): r.n_rows for r in latest.collect()}
    assert got == dict(want)


def test_running_totals_across_batches(spark, sf01, arrivals, tmp_path):
    latest, n = _run(spark, monitors.running_totals(_stream(spark, arrivals)), ["topic"], tmp_path)
    assert n == 3
    want = collections.Counter()
    for r in brute.rows(sf01, "wire_messages"):
        want[r["topic"]] += 1
    assert {r.topic: r.n_rows for r in latest.collect()} == dict(want)


def _late(spark, folder, tmp_path):
    stores = stateful.arrivals_store(str(tmp_path / "arrivals")), stateful.newest_store(str(tmp_path / "newest"))
    q = stateful.run_arrivals(_stream(spark, folder), *stores, str(tmp_path / "late-cp"), "available_now")
    q.awaitTermination()
    return stores, len({p["batchId"] for p in q.recentProgress if p["numInputRows"] > 0})


def _expected_late(root):
    rows = []
    for r in brute.once(brute.rows(root, "wire_messages")):
        ts = brute.decode(r["value"])[3]
        if ts is not None:
            rows.append((brute.naive(r["timestamp"]), r["topic"], r["partition"], r["offset"], ts))
    late, on_time, newest = {}, set(), None
    for broker, *position, ts in sorted(rows):
        if newest is not None and newest - ts > dt.timedelta(minutes=10):
            late[tuple(position)] = broker.date(), (newest - ts) // dt.timedelta(seconds=1)
        else:
            on_time.add(tuple(position))
        newest = ts if newest is None else max(newest, ts)
    return late, on_time


@pytest.mark.parametrize("order", ["arrivals", "shuffled", "repeated"])
def test_late_rows_in_any_order(spark, sf01, request, tmp_path, order):
    folder = request.getfixturevalue("shuffled" if order == "repeated" else order)
    if order == "repeated":  # every record lands again in a later micro-batch
        landed = str(tmp_path / "in")
        for i, part in enumerate([f"{folder}/1", f"{folder}/0", f"{folder}/2", folder]):
            spark.read.schema(WIRE).option("recursiveFileLookup", "true").parquet(part).coalesce(1).write.parquet(
                f"{landed}/{i}")
        folder = landed
    stores, n = _late(spark, folder, tmp_path)
    assert n >= 3
    want, want_on_time = _expected_late(sf01)
    late, on_time = stateful.judge_arrivals(spark, *stores)
    assert {(r.topic, r.partition, r.offset): r.behind_s for r in late.collect()} == {k: v[1] for k, v in want.items()}
    assert sorted(tuple(r)[:3] for r in on_time.collect()) == sorted(want_on_time)
    recent, _ = stateful.judge_arrivals(spark, *stores, since="2026-03-05")
    assert {(r.topic, r.partition, r.offset): r.behind_s for r in recent.collect()} == {
        k: v for k, (day, v) in want.items() if day >= dt.date(2026, 3, 5)}


def test_language_windows_across_batches(spark, sf01, shuffled, tmp_path):
    latest, n = _run(spark, monitors.windowed_language_counts(_stream(spark, shuffled)),
                     ["window_start", "language"], tmp_path)
    assert n == 3
    want = collections.Counter()
    for r in brute.rows(sf01, "wire_messages"):
        _, lang, _, ts, _ = brute.decode(r["value"])
        if ts is not None:
            want[(ts.replace(second=0, microsecond=0), lang)] += 1
    assert {(r.window_start, r.language): r.n_rows for r in latest.collect()} == dict(want)


def test_streams_over_empty_input(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    stream = spark.readStream.schema(WIRE).parquet(str(empty))
    latest, n = _run(spark, monitors.running_totals(stream), ["topic"], tmp_path)
    assert n == 0 and latest.count() == 0
    stores, n = _late(spark, str(empty), tmp_path)
    assert n == 0 and [df.count() for df in stateful.judge_arrivals(spark, *stores)] == [0, 0]


@pytest.mark.parametrize("readings", [1, 2])
def test_ingest_metrics_are_corrected_by_late_records(spark, sf01, shuffled, tmp_path, readings):
    landed = str(tmp_path / "in")
    records = spark.read.schema(WIRE).option("recursiveFileLookup", "true").parquet(*[shuffled] * readings)
    records.repartition(4).write.parquet(landed)
    table = monitors.metrics_store(str(tmp_path / "metrics"))
    monitors.run_ingest_metrics(_stream(spark, landed), table, str(tmp_path / "cp"), "available_now").awaitTermination()
    want = collections.defaultdict(list)
    for r in brute.once(brute.rows(sf01, "wire_messages")):
        want[brute.naive(r["timestamp"]).replace(second=0, microsecond=0), r["topic"], r["partition"]].append(r["offset"])
    for _ in ("as written", "tidied"):
        rows = monitors.ingest_metrics(table.read(spark)).collect()
        assert {(r.window_start, r.topic, r.partition): (r.n_messages, r.min_offset, r.max_offset) for r in rows} == {
            k: (len(v), min(v), max(v)) for k, v in want.items()}
        assert sum(r.n_late for r in rows) > 0 and all(r.avg_latency_ms <= r.max_latency_ms for r in rows)
        table.rewrite(spark, change=monitors.merge_shares)


def test_incomplete_micro_batches_are_not_read(spark, tmp_path):
    store, dated = monitors.row_store(str(tmp_path), spark.sql("SELECT 1 AS id, timestamp'2026-03-02' AS at"), "at")
    store.append(dated, 0)
    # What a run that died while it wrote the next one leaves behind.
    dated.write.partitionBy("day").parquet(f"{tmp_path}/data/part=batch-1-0")
    assert store.read(spark).count() == 1
    store.append(dated, 1)
    assert store.read(spark).count() == 2


def test_a_horizon_limits_the_search_for_copies(spark):
    copies = spark.sql("""SELECT 't' topic, 0 partition, id offset, binary('k') key, 'd' digest,
        date_add(date'2026-03-01', int(id)) day, timestamp(date_add(date'2026-03-01', int(id))) timestamp
        FROM VALUES (0L), (5L), (6L) AS t(id)""")
    kept = lambda **horizon: [r.offset for r in stateful.kept_since(copies, "2026-03-06", **horizon).collect()]
    assert (kept(), kept(horizon="7 days"), kept(horizon="2 days")) == ([], [], [5])


def test_late_acknowledgements_still_pair(spark):
    reports = spark.sql("""SELECT 1L attempt_id, 't' topic, 0 partition, 5L offset, 'ok' status, 'c' client_id,
        timestamp'2026-03-02 10:00:00' sent_at, timestamp'2026-03-02 10:30:00' acked_at""")
    wire = spark.sql("SELECT 't' topic, 0 partition, 5L offset, timestamp'2026-03-02 10:20:00' timestamp")
    assert [r.attempt_id for r in stateful.delivery_wire_join(reports, wire).collect()] == [1]
