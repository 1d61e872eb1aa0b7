"""Trained classifier versions: served by label, and tested on texts they have not seen."""

import collections

import pytest

import brute
from textflow.operators import training as tr
from textflow.operators.inference import UnknownVersionLabel
from textflow.plans import model_jobs

LABELS = {"staging": 1, "production": 2}


def _category(row):
    return None if row["text"] is None or row["category"] is None else row["category"].strip().lower()


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_every_record_gets_an_answer_of_each_version(spark, root):
    rows = model_jobs.served_model_job(spark, root).collect()
    assert rows[0].asDict().keys() == {"topic", "partition", "offset", "version_label", "model_version", "prediction"}
    known = {_category(r) for r in brute.rows(root, "text_labels") if r["sample_id"] % 5} - {None}
    texts = collections.defaultdict(list)
    for r in brute.rows(root, "wire_messages"):
        texts[r["topic"], r["partition"], r["offset"]].append(brute.decode(r["value"])[0])
    count = collections.Counter((r.topic, r.partition, r.offset) for r in rows)
    assert count == {k: 2 * len(v) for k, v in texts.items()}
    answers = collections.defaultdict(set)
    for r in rows:
        assert LABELS[r.version_label] == r.model_version
        text = texts[r.topic, r.partition, r.offset][0]
        assert (r.prediction is None) == (text is None)
        assert text is None or r.prediction in known
        answers[text, r.model_version].add(r.prediction)
    assert all(len(a) == 1 for a in answers.values())


def test_versions_beat_the_most_common_category(spark, root):
    rows = model_jobs.evaluate_versions_job(spark, root).collect()
    labels = [r for r in brute.rows(root, "text_labels") if _category(r) is not None]
    seen = {r["text"] for r in labels if r["sample_id"] % 5}
    want = collections.Counter(_category(r) for r in labels if r["sample_id"] % 5 == 0 and r["text"] not in seen)
    for version in (1, 2):
        mine = [r for r in rows if r.model_version == version]
        got = collections.Counter()
        for r in mine:
            got[r.actual] += r.n
        assert got == want
        if want.total() >= 30:
            assert sum(r.n for r in mine if r.actual == r.predicted) > max(want.values())


def test_labels_choose_the_saved_version(spark, tmp_path):
    # Made-up samples; the two versions learn opposite answers.
    samples = [(i, f"{w} {w}", c) for i, (w, c) in enumerate([("ball", "sport"), ("bank", "finance")] * 4)]
    for version, flip in ((1, False), (2, True)):
        rows = [(i, t, {"sport": "finance", "finance": "sport"}[c] if flip else c) for i, t, c in samples]
        model = tr.fit(tr.word_bayes_stages(), spark.createDataFrame(rows, "sample_id long, text string, label string"))
        tr.save_version(model, str(tmp_path), "topics", version, {})
    texts = spark.createDataFrame([(1, "ball"), (2, None), (3, "")], "id int, text string")
    answer = lambda label: [r.prediction for r in tr.serve(texts, str(tmp_path), "topics", LABELS, label).orderBy("id").collect()]
    assert answer("staging")[:2] == ["sport", None] and answer("production")[:2] == ["finance", None]
    assert answer(None) == answer("production") and answer("staging")[2] is not None
    with pytest.raises(UnknownVersionLabel):
        tr.serve(texts, str(tmp_path), "topics", LABELS, "Production")
