"""Reports on small rows built here, with the expected results written out."""

from textflow.operators.delivery import delivery_reconciliation
from textflow.operators.labels import annotator_agreement
from textflow.operators.objects import read_objects_by_key


def test_reports_without_a_position_are_listed(spark):
    wire = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 0, 2)], "topic string, partition int, offset long")
    reports = spark.createDataFrame(
        [(1, "t", 0, 1, "ok"), (1, "t", 0, 1, "ok"), (2, "t", None, None, "ok"), (3, "t", None, None, "ok"),
         (4, "t", 0, 9, "ok"), (5, "t", None, None, "error")],
        "attempt_id long, topic string, partition int, offset long, status string")
    rows = {(r.topic, r.partition, r.offset, r.in_wire, r.n_reports)
            for r in delivery_reconciliation(wire, reports).collect()}
    assert rows == {("t", 0, 1, True, 1), ("t", 0, 2, True, 0), ("t", None, None, False, 2), ("t", 0, 9, False, 1)}


def test_annotators_without_labels_are_listed(spark):
    labels = spark.createDataFrame(
        [("x", "ann", "news"), ("x", "bob", "news"), ("x", "cat", None), ("y", "ann", "tech")],
        "text string, annotator string, category string")
    rows = {r.annotator: (r.n_labels, r.n_shared, r.n_agree, r.agree_rate) for r in annotator_agreement(labels).collect()}
    assert rows == {"ann": (2, 1, 1, 1.0), "bob": (1, 1, 1, 1.0), "cat": (0, 0, 0, None)}


def test_objects_without_content_are_found(spark):
    versions = spark.sql("""SELECT * FROM VALUES
        ('1', 'b', 'k', timestamp'2026-03-01', false, 0L, CAST(NULL AS BINARY)),
        ('2', 'b', 'gone', timestamp'2026-03-01', true, NULL, NULL)
        AS t(version_id, bucket, key, last_modified, is_delete_marker, size, content)""")
    asked = spark.createDataFrame([("b", "k"), ("b", "gone"), ("b", "never")], "bucket string, key string")
    assert {r.key: r.found for r in read_objects_by_key(versions, asked).collect()} == {
        "k": True, "gone": False, "never": False}
