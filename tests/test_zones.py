"""Zone listings, lookups and lake rewrites on small made-up objects and records."""

import os

import pytest
from pyspark.sql import functions as F

from textflow.operators import lake as lake_reports
from textflow.operators.lake import read_repaired, repair_misfiled
from textflow.sources import objects as zones
from textflow.sources.lake import read_lake, write_fresh_lake
from textflow.sources.topics import Transport, read_topics


@pytest.mark.parametrize("name", ["{0}.txt", "en/{0}.txt", "a/b/c/d/{0}.txt"])
def test_listing_is_spread_over_tasks(spark, tmp_path, name):
    zone = str(tmp_path / "zone")
    keys = {name.format(i) for i in range(60)}
    zones.write_objects(spark.createDataFrame([(k, b"x") for k in keys], "key string, content binary"), zone)
    listing = zones.list_objects(spark, zone)
    assert {r.key for r in listing.collect()} == keys
    assert listing.rdd.getNumPartitions() > 1
    read = zones.list_objects(spark, zone, content=True)
    assert {(r.key, bytes(r.content)) for r in read.collect()} == {(k, b"x") for k in keys}
    assert read.where("key is not null").groupBy(F.spark_partition_id()).count().count() > 1


def test_large_objects_are_handed_on_one_by_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zones, "_FETCH_BYTES", 3)
    zone = str(tmp_path / "zone")
    rows = [(f"{i}.txt", b"y" * i) for i in range(9)]
    zones.write_objects(spark.createDataFrame(rows, "key string, content binary"), zone)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pylist([{"key": k, "source": k, "size": len(c), "modified": None} for k, c in rows])
    parts = list(zones._fetch(zone)([batch]))
    assert len(parts) > 1
    assert [(r["key"], r["content"]) for p in parts for r in p.to_pylist()] == rows


def test_requested_keys_only(spark, tmp_path):
    zone = str(tmp_path / "zone")
    zones.write_objects(spark.createDataFrame([("en/1", b"one"), ("en/2", b"")], "key string, content binary"), zone)
    keys = spark.createDataFrame([("en/1",), ("en/1",), ("en/2",), ("en",), ("../zone/en/1",), (None,)], "key string")
    got = {r.key: (r.found, r.content and bytes(r.content)) for r in zones.read_objects(spark, zone, keys).collect()}
    assert got == {"en/1": (True, b"one"), "en/2": (True, b""), "en": (False, None),
                   "../zone/en/1": (False, None), None: (False, None)}


def test_key_shared_with_a_missing_text_is_rejected(spark, tmp_path):
    zone = str(tmp_path / "zone")
    texts = spark.createDataFrame([("a", None), ("a", "text"), ("b", "text")], "key string, text string")
    rejected = sorted((r.key, r.reason) for r in zones.write_text_objects(texts, {"raw": zone}).collect())
    assert rejected == [("a", "duplicate_key"), ("a", "missing_text")]
    assert [r.key for r in zones.list_objects(spark, zone).collect()] == ["b"]


def test_large_folders_are_split_and_null_batches_kept(spark, tmp_path):
    rows = [(f'{{"text":"{i}"}}', "en", "b1") for i in range(200)] + [("{}", None, None), ("{}", None, None)]
    root = str(tmp_path / "lake")
    write_fresh_lake(spark.createDataFrame(rows, "data string, language string, batch string"), root, target_bytes=500)
    back = read_lake(spark, root)
    assert sorted(map(str, (tuple(r)[:3] for r in back.collect()))) == sorted(map(str, rows))
    assert back.where("language = 'en'").select("file_name").distinct().count() > 1


def _tasks_of(spark, action):
    """The result of ``action`` and the most tasks that one of its stages ran."""
    context = spark.sparkContext
    context.setJobGroup("counted", "")
    result = action()
    jobs = context.statusTracker().getJobIdsForGroup("counted")
    context.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for j in jobs for s in context.statusTracker().getJobInfo(j).stageIds]
    return result, max((context.statusTracker().getStageInfo(s).numTasks for s in stages), default=0)


def test_many_small_folders(spark, tmp_path):
    odd = ["a b", "50%", "x=y", "q?", "[z]", "é", 'say "so"', "{}", "#1", "a/b", "back\\slash", "it's", "^", "1:2", "*"]
    rows = [("{}", "en", value) for value in odd + [f"b{i}" for i in range(150)]] + [("{}", "", "b1"), ("{}", None, "b1")]
    root = str(tmp_path / "lake")
    write_fresh_lake(spark.createDataFrame(rows, "data string, language string, batch string"), root)
    # One file in each folder, and nothing else; no language is one folder.
    held = [names for _, folders, names in os.walk(root) if not folders]
    assert len(held) == len(rows) - 1 and all(len(names) == 1 for names in held)
    back, tasks = _tasks_of(spark, lambda: read_lake(spark, root))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(map(str, (tuple(r)[:3] for r in back.collect()))) == sorted(str((d, k or None, b)) for d, k, b in rows)
    with pytest.raises(FileExistsError):
        write_fresh_lake(back, root)


def test_folders_of_some_size_are_written_by_tasks_of_their_own(spark, tmp_path):
    rows = [(f'{{"text":"{"x" * 100}{i}"}}', "en", f"b{i % 30}") for i in range(120)]
    root = str(tmp_path / "lake")
    write_fresh_lake(spark.createDataFrame(rows, "data string, language string, batch string"), root, target_bytes=500)
    # Files are numbered by task.
    files = read_lake(spark, root).select("batch", "file_name").distinct().collect()
    assert len({f.batch for f in files}) == len({f.file_name for f in files}) == len(files) == 30


def test_deduplicated_lake_holds_one_file_for_each_folder(spark, tmp_path):
    rows = [(f'{{"text":"{i % 40}","language":"en"}}', "en", f"b{i}") for i in range(80)]
    report = lake_reports.lake_dedup_report(spark.createDataFrame(rows, "data string, language string, batch string"))
    lake_reports.write_deduplicated_lake(report, str(tmp_path / "lake"))
    held = [names for _, folders, names in os.walk(tmp_path / "lake") if not folders]
    assert len(held) == 40 and all(len(names) == 1 for names in held)


def test_a_repair_with_many_folders_is_listed_by_few_tasks(spark, tmp_path):
    rows = [('{"language":"fr"}', "en", f"b{i}") for i in range(100)]
    repair = str(tmp_path / "repair")
    lake = spark.createDataFrame(rows, "data string, language string, batch string")
    repair_misfiled(lake, repair)
    repaired, tasks = _tasks_of(spark, lambda: read_repaired(lake, repair))
    assert tasks <= 4 * spark.sparkContext.defaultParallelism
    assert repaired.where("moved and language = 'fr'").count() == 100


def test_repair_rewrites_only_folders_with_misfiled_records(spark, tmp_path):
    right, wrong = '{"text":"a","language":"en"}', '{"text":"b","language":"fr"}'
    rows = [(right, "en", "1"), (wrong, "en", "1"), (wrong, "fr", "1"), ("{}", "en", "1"), (right, None, "1"),
            ("{}", None, "2"), (right, "en", "2")]
    lake = spark.createDataFrame(rows, "data string, language string, batch string")
    repaired = sorted(map(str, map(tuple, repair_misfiled(lake, str(tmp_path / "new")).collect())))
    assert repaired == sorted(map(str, [
        ("en", "1", right, False), ("fr", "1", wrong, True), ("fr", "1", wrong, False), (None, "1", "{}", True),
        ("en", "1", right, True), (None, "2", "{}", False), ("en", "2", right, False)]))
    assert read_lake(spark, f"{tmp_path}/new/lake").count() == 4  # the folders en/1 and null/1
    clean = lake.where("batch = '2'")
    assert repair_misfiled(clean, str(tmp_path / "clean")).where("not moved").count() == 2


def test_readers_keep_the_old_lake_until_a_repair_is_complete(spark, tmp_path, monkeypatch):
    wrong = '{"text":"b","language":"fr"}'
    lake = spark.createDataFrame([(wrong, "en", "1")], "data string, language string, batch string")

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(lake_reports, "put_file", fail)
        repair_misfiled(lake, str(tmp_path / "first"))
    assert [tuple(r) for r in read_repaired(lake, str(tmp_path / "first")).collect()] == [("en", "1", wrong, False)]
    assert [tuple(r) for r in repair_misfiled(lake, str(tmp_path / "second")).collect()] == [("fr", "1", wrong, True)]


def test_cap_below_one_landed_file_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="cap of 100"):
        read_topics(spark, Transport.files(str(tmp_path), records_per_file=1000), ["t"], max_per_trigger=100)


def test_objects_are_stored_while_another_session_is_active(spark, tmp_path):
    rows = spark.createDataFrame([("a.txt", "one")], "key string, text string")
    other = spark.newSession()
    sessions = spark.sparkContext._jvm.org.apache.spark.sql.classic.SparkSession
    sessions.setActiveSession(other._jsparkSession)
    try:
        zones.write_text_objects(rows, {"raw": str(tmp_path / "zone")})
    finally:
        sessions.setActiveSession(spark._jsparkSession)
    assert [r.key for r in zones.list_objects(spark, str(tmp_path / "zone")).collect()] == ["a.txt"]


def test_objects_are_written_from_arrow_batches(tmp_path):
    import pyarrow as pa
    schema = pa.schema([("key", pa.string()), ("content", pa.binary())])
    rows = [("a/1", b"x"), ("b/1", None), ("a/2", b""), ("a/1", b"later"), ("top", b"\x00\xff")]
    batches = [pa.RecordBatch.from_pylist([{"key": k, "content": c} for k, c in part], schema) for part in (rows[:3], [], rows[3:])]
    written = zones.ObjectZone({"path": str(tmp_path)}).writer(None, False).write(iter(batches))
    assert written.n == len(rows)
    found = {str(f.relative_to(tmp_path)): f.read_bytes() for f in tmp_path.rglob("*") if f.is_file()}
    assert found == {"a/1": b"later", "a/2": b"", "b/1": b"", "top": b"\x00\xff"}


def test_unfinished_objects_lie_in_a_hidden_folder_of_their_task(spark, tmp_path):
    import pyarrow as pa
    zone, seen = str(tmp_path), []

    def batches():
        yield pa.RecordBatch.from_pydict({"key": ["en/1"], "content": [b"x"]})
        (hidden,) = tmp_path.glob(".*")
        (hidden / ".textflow-tmp-half").write_bytes(b"half")  # made up: an object being written
        seen.extend(r.key for r in zones.list_objects(spark, zone).collect())
        raise OSError("the task fails")

    with pytest.raises(OSError, match="the task fails"):
        zones.ObjectZone({"path": zone}).writer(None, False).write(batches())
    assert seen == ["en/1"] and os.listdir(zone) == ["en"]
