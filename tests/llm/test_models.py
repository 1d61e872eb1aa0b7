"""Classifiers on held-out documents, vector search against all pairs, and archive records."""

import os

import numpy as np
import pytest

from textflow.llm import quality, toxicity, vectors, warc
from textflow.session import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return read_table(spark, root, "documents"), read_table(spark, root, "labels")


def _accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(f"{label} is not null"), "doc_id").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_quality_held_out(tables):
    docs, labels = tables
    assert _accuracy(quality.score_quality(docs, quality.train_quality(docs, labels)), labels, "quality") > 0.97


def test_toxicity_held_out(tables):
    docs, labels = tables
    assert _accuracy(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), labels, "toxic") > 0.97


def test_scores_of_odd_texts(make_docs, tables):
    docs = make_docs(None, "", "word " * 50_000, "you idlot, you w0rthless fool", 'he said "idiot" is a word')
    none = tables[1].where("false")
    for scored in (quality.score_quality(docs, quality.train_quality(docs, none)),
                   toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none))):
        rows = scored.orderBy("doc_id").collect()
        assert len(rows) == 5 and rows[0].score == rows[1].score
    assert [r.predicted for r in rows] == [0, 0, 0, 1, 0]  # misspelled abuse counts, quotation doesn't


@pytest.mark.parametrize("word, hits", [("worthless", {"worthless$": 0}), ("wortless", {"worthless$": 1}),
                                        ("worthlesss", {"worthless$": 1}), ("worth", None), ("vermins", None),
                                        ("abusively", {"abusive": 0})])
def test_automaton(word, hits):
    assert toxicity.Automaton(["worthless$", "abusive", "scum$"])(word) == hits


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(600)]
    rows[7] = (7, rows[100][1])
    rows[9] = (9, rows[100][1])
    odd = [(601, None), (650, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(df).collect()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = x @ x[q]
        scores[q] = -2
        best = sorted(range(600), key=lambda i: (-round(scores[i], 9), i))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best))
        if q == 100:
            assert [v for _, v, _ in own][:2] == [7, 9]
    assert hits >= 0.9 * 60 and not {r.query_id for r in found} & {650}


def test_nearest_vectors_of_a_small_table(spark):
    rng = np.random.default_rng(5)
    near = rng.standard_normal(64)
    rows = [(0, near.tolist()), (1, (-near).tolist()), (2, rng.standard_normal(64).tolist()), (50, (near - 9).tolist())]
    found = vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.query_id, r.rank) for r in found) == [(q, n) for q in (0, 50) for n in (1, 2, 3)]
    assert {r.vec_id for r in found if r.query_id == 0} == {1, 2, 50}


def test_nearest_vectors_in_many_blocks_and_parts(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((400, 16)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, vectors.nearest_vectors(df, every=20).collect()))
    # However small the tasks are cut, they find the same.
    assert sorted(map(tuple, vectors.nearest_vectors(df, every=20, block=(50, 100), guests=6).collect())) == whole
    assert len(whole) == 100


def test_archive_records(spark):
    page = ('<html lang="en"><head><title>A &amp; B</title><script>var x="</p>"</script></head><body><!-- no -->'
            '<p>One <b>two</b></p><a href="/x">three</a></body></html>')
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    responses = warc.page_responses(pages)
    rows = {(r.page_id, r.type): r for r in warc.archive_text(warc.derive_records(responses)).collect()}
    source = {r.page_id: r.record_id for r in responses.collect()}
    text, about = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "One two\nthree" and text.refers_to == about.refers_to == source[1]
    assert about.block == "title: A & B\r\nlanguage: en\r\noutlink: /x"
    import base64
    import hashlib
    digest = lambda s: "sha1:" + base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    assert text.payload_digest == digest(page) and text.block_digest == digest(text.block)
    head, block = text.record.split("\r\n\r\n", 1)
    assert f"Content-Length: {text.content_length}" in head and block == text.block + "\r\n\r\n"
    assert rows[2, "conversion"].block == "" and rows[2, "conversion"].content_length == 0
