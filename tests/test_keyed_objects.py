"""The keyed table of current objects: what a merge keeps, writes and leaves alone."""

import datetime as dt
import random

import pytest

from textflow.session import list_names
from textflow.sources import keyed

VERSIONS = ("version_id string, bucket string, key string, last_modified timestamp, is_delete_marker boolean, "
            "size bigint, content binary")
START = dt.datetime(2026, 1, 1)


def version(number, key, minute, deleted=False):
    content = None if deleted else f"text {number}".encode()
    return (f"v{number:04}", "b", key, START + dt.timedelta(minutes=minute), deleted,
            None if deleted else len(content), content)


def current(rows):
    newest = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        newest[r[2]] = r
    return {k: (r[0], r[6]) for k, r in newest.items() if not r[4]}


def stored(spark, table):
    rows = keyed.read_objects_table(spark, table).collect()
    assert len({r.key for r in rows}) == len(rows)
    return {r.key: (r.version_id, bytes(r.content)) for r in rows}


def test_batches_merge_in_any_order_and_again(spark, tmp_path):
    # Invented versions: few keys and minutes, so that ties, deletions and returns occur.
    draw = random.Random(4)
    rows = [version(i, f"k{draw.randrange(12)}", draw.randrange(20), draw.random() < 0.3) for i in range(90)]
    batches = [spark.createDataFrame(rows[i::3], VERSIONS) for i in range(3)]
    for n, order in enumerate([batches, batches[::-1]]):
        table = str(tmp_path / str(n))
        for batch in order:
            keyed.merge_object_versions(table, batch)
        assert stored(spark, table) == current(rows)
        assert [keyed.merge_object_versions(table, batch) for batch in order] == [[], [], []]
        assert stored(spark, table) == current(rows)


def test_only_touched_buckets_are_written(spark, tmp_path):
    table = str(tmp_path)
    rows = [version(i, f"k{i}", 0) for i in range(60)]
    first = keyed.merge_object_versions(table, spark.createDataFrame(rows, VERSIONS))
    assert len(first) > 8
    more = [version(100, "k7", 5), version(101, "k8", 5, deleted=True)]
    changed = keyed.merge_object_versions(table, spark.createDataFrame(more, VERSIONS))
    assert 1 <= len(changed) <= 2
    assert stored(spark, table) == current(rows + more)
    assert keyed.remove_replaced_objects(spark, table) == []
    folders = [s for m in list_names(spark, f"{table}/data") for s in list_names(spark, f"{table}/data/{m}")
               if s.startswith("slot=")]
    assert len(folders) == len(first)
    assert stored(spark, table) == current(rows + more)


def test_a_merge_that_dies_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path)
    old, new = [version(1, "a", 0)], [version(2, "a", 1), version(3, "b", 1)]
    keyed.merge_object_versions(table, spark.createDataFrame(old, VERSIONS))

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(keyed, "put_file", fail)
        keyed.merge_object_versions(table, spark.createDataFrame(new, VERSIONS))
    assert stored(spark, table) == current(old)
    keyed.merge_object_versions(table, spark.createDataFrame(new, VERSIONS))
    assert stored(spark, table) == current(old + new)


def test_empty_batches_and_tables(spark, tmp_path):
    table = str(tmp_path)
    assert stored(spark, table) == {}
    assert keyed.merge_object_versions(table, spark.createDataFrame([], VERSIONS)) == []
    assert stored(spark, table) == {}


def test_a_growing_table_gets_more_buckets(spark, tmp_path):
    table = str(tmp_path)
    rows = [version(i, f"k{i}", 0) for i in range(40)]
    keyed.merge_object_versions(table, spark.createDataFrame(rows[:5], VERSIONS), bucket_bytes=10)
    changed = keyed.merge_object_versions(table, spark.createDataFrame(rows[5:], VERSIONS), bucket_bytes=10)
    assert max(changed) >= keyed.LEAST_BUCKETS
    assert stored(spark, table) == current(rows)
    assert len(keyed.merge_object_versions(table, spark.createDataFrame([version(50, "k1", 1)], VERSIONS))) == 1
    assert stored(spark, table) == current([*rows, version(50, "k1", 1)])
