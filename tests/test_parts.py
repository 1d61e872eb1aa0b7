"""Stores rewritten under a running stream, with crashes in between, on made-up records."""

import collections
import os

import pytest
from pyspark.sql import functions as F

import brute
from textflow import session
from textflow.plans import stream_jobs
from textflow.schemas import WIRE
from textflow.sources.parts import Store
from textflow.streaming import ingest


def _land(spark, folder, texts, source="blog"):
    rows = [(None, ('{"text":"%s","language":"en","metadata":{"source":"%s"}}' % (t, source)).encode(), "raw-text-en", 0,
             i, None, 0, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, WIRE).write.mode("append").parquet(f"{folder}/landing")


def _ingest(spark, folder, lake):
    stream = spark.readStream.schema(WIRE).parquet(f"{folder}/landing")
    ingest.run_store_ingest(stream, lake, f"{folder}/checkpoint", "available_now").awaitTermination()


def _texts(spark, lake):
    rows = lake.read(spark).select(F.get_json_object("data", "$.text").alias("t"), "part").collect()
    return sorted((r.t, r.part.startswith("whole")) for r in rows)


def test_readers_move_while_the_ingest_goes_on(spark, tmp_path):
    folder, lake = str(tmp_path), ingest.lake_store(f"{tmp_path}/lake")
    assert lake.read(spark).count() == 0
    _land(spark, folder, ["a", "a"])
    _ingest(spark, folder, lake)
    ingest.compact_store(spark, lake)
    before = lake.read(spark)
    _land(spark, folder, ["b"])
    _ingest(spark, folder, lake)
    assert _texts(spark, lake) == [("a", True), ("a", True), ("b", False)]
    assert before.count() == 2
    ingest.compact_store(spark, lake)
    assert _texts(spark, lake) == [("a", True), ("a", True), ("b", True)]
    assert lake.remove_replaced(spark) == []
    assert len(os.listdir(f"{folder}/lake/data")) == 1 and _texts(spark, lake)[2] == ("b", True)


def test_a_crash_leaves_the_old_lake_or_the_new_one(spark, tmp_path, monkeypatch):
    folder, lake = str(tmp_path), ingest.lake_store(f"{tmp_path}/lake")
    _land(spark, folder, ["a"])
    _ingest(spark, folder, lake)

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr("textflow.sources.parts.put_file", die)  # the new lake is written, readers have not moved
        with pytest.raises(KeyboardInterrupt):
            ingest.compact_store(spark, lake)
    assert _texts(spark, lake) == [("a", False)]

    # A micro-batch that was complete when the process died runs again, before and after a move.
    batch = lake.read(spark).drop("part")
    lake.append(batch, 0)
    ingest.compact_store(spark, lake)
    lake.append(batch, 0)
    assert _texts(spark, lake) == [("a", True)]
    _land(spark, folder, ["b"])
    _ingest(spark, folder, lake)
    assert _texts(spark, lake) == [("a", True), ("b", False)]


def test_files_of_other_processes_are_reported_not_deleted(spark, tmp_path, monkeypatch):
    store = Store(f"{tmp_path}/s", "parquet", spark.range(0).withColumn("f", F.lit("x")).schema, ("f",))
    store.append(spark.range(3).withColumn("f", F.lit("x")), 0)
    monkeypatch.setattr(session, "_MADE", set())
    n, left = store.erase(spark, lambda rows: rows.withColumn("erased", F.col("id") == 1))
    assert (n, len(left), os.path.isdir(left[0])) == (1, 1, True)
    assert sorted(r.id for r in store.read(spark).collect()) == [0, 2]


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_erased_sources_leave_both_stores(spark, request, table):
    root = request.getfixturevalue(table)
    _, topic_language, subscribed = brute.routes(root)
    want = collections.Counter()
    for r in brute.rows(root, "wire_messages"):
        if r["topic"] in subscribed:
            text, language, metadata, time, _ = brute.decode(r["value"])
            if (metadata or {}).get("source") != "support-mail":
                record = text, None if metadata is None else tuple(sorted(metadata.items())), time
                want["raw", topic_language[r["topic"]], *record] += 1
                want["processed", language or None, *record] += 1
    got = collections.Counter(
        (r.store, r.language, r.text, None if r.metadata is None else tuple(sorted(r.metadata.items())), r.timestamp)
        for r in stream_jobs.erase_source_texts_job(spark, root).collect())
    assert got == want


def test_nothing_on_disk_holds_an_erased_record(spark, tmp_path):
    folder, raw, lake = str(tmp_path), ingest.raw_store(f"{tmp_path}/raw"), ingest.lake_store(f"{tmp_path}/lake")
    for source in ("blog", "gone", "Gone"):
        _land(spark, folder, [f"text of {source}"], source)
        _ingest(spark, folder, lake)
        stream = spark.readStream.schema(WIRE).parquet(f"{folder}/landing")
        ingest.run_store_archive(stream, {"raw-text-en": "en"}, raw, f"{folder}/raw-checkpoint",
                                 "available_now").awaitTermination()
        ingest.compact_store(spark, lake)
    report = ingest.erase_sources(spark, raw, lake, ["gone"]).collect()
    assert [tuple(r) for r in report] == [("raw", 1, []), ("processed", 1, [])]
    rest = sorted((r.store, r.text) for r in stream_jobs.stored_texts(spark, raw, lake).collect())
    assert rest == [(s, f"text of {t}") for s in ("processed", "raw") for t in ("Gone", "blog")]
    on_disk = spark.read.option("recursiveFileLookup", "true").text(f"{folder}/lake/data").collect()
    on_disk += spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/raw/data").collect()
    assert len(on_disk) == 4 and not any("of gone" in str(r) for r in on_disk)
    version = lake.version(spark)
    assert [r.n_erased for r in ingest.erase_sources(spark, raw, lake, ["gone"]).collect()] == [0, 0]
    assert lake.version(spark) == version


def test_erasure_parses_each_lake_record_twice(spark, tmp_path, monkeypatch):
    """Once to find the records that go, once to write those that stay."""
    raw, lake = ingest.raw_store(f"{tmp_path}/raw"), ingest.lake_store(f"{tmp_path}/lake")
    rows = [('{"text":"a","metadata":{"source":"gone"}}', None, "b1"), ('{"text":"b","metadata":{"source":"blog"}}', "en", "b1"),
            ('{"text":"b","metadata":{"source":"blog"}}', "en", "b1"), ("{}", None, "b1"), ('{"metadata":{"source":null}}', "fr", "b1")]
    lake.append(spark.createDataFrame(rows, lake.schema.fieldNames()), 0)
    parsed, parse = spark.sparkContext.accumulator(0), ingest.parse_lake_data
    counted = F.udf(lambda data: parsed.add(1) or data)
    monkeypatch.setattr(ingest, "parse_lake_data", lambda data: parse(counted(data)))
    report = ingest.erase_sources(spark, raw, lake, ["gone"]).collect()
    assert [tuple(r) for r in report] == [("raw", 0, []), ("processed", 1, [])]
    assert parsed.value == 2 * len(rows)
    assert collections.Counter(tuple(r) for r in lake.read(spark).drop("part").collect()) == collections.Counter(rows[1:])
