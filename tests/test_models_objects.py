"""Classifiers, approximate reports, object zones, lake rewrites and publishing."""

import collections
import hashlib
import json
import math

import pytest

import brute
from textflow.operators import inference as inf
from textflow.operators import training as tr
from textflow.plans import lake_jobs, model_jobs, object_jobs, report_jobs, wire_jobs
from textflow.sources import objects as zones

TABLES = ["sf01", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def root(request):
    return request.getfixturevalue(request.param)


def test_classify_texts_versioned(spark, root):
    _, _, subscribed = brute.routes(root)
    model = inf.TokenWeightModel(inf.STAND_IN_WEIGHTS[2])
    want = collections.Counter()
    for r in brute.rows(root, "wire_messages"):
        if r["topic"] in subscribed:
            text = brute.decode(r["value"])[0]
            want[(r["topic"], r["partition"], r["offset"], 2, model.predict([text])[0])] += 1
    got = collections.Counter(tuple(r) for r in model_jobs.classify_wire_job(spark, root).collect())
    assert got == want


def test_stand_in_model_rules():
    m = inf.TokenWeightModel(inf.STAND_IN_WEIGHTS[2])
    assert m.predict([None, "", "   ", "The cat AND the dog", "Le chat, la souris", "théâtre"]) == \
        [None, 0, 0, 3, -2, 0]


def test_unknown_label_fails_before_any_job(spark, root):
    texts = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(inf.UnknownVersionLabel):
        inf.classify_texts(texts, inf.stand_in_models(), {"production": 2}, "Production")
    with pytest.raises(inf.UnknownVersionLabel):
        model_jobs.classify_wire_job(spark, root, label="canary")


def test_record_mode_keeps_rows_when_the_model_fails(spark):
    class Broken:
        def predict(self, texts):
            raise RuntimeError("model down")

    texts = spark.createDataFrame([("a",), ("b",), (None,)], "text string")
    out = inf.classify_texts(texts, {2: Broken()}, {"production": 2}, on_error="record").collect()
    assert len(out) == 3
    assert all(r.prediction is None and "model down" in r.error and r.latency_ms >= 0 for r in out)
    with pytest.raises(Exception):
        inf.classify_texts(texts, {2: Broken()}, {"production": 2}).collect()


def test_wrong_number_of_predictions_fails_or_is_recorded(spark):
    class Short:
        def predict(self, texts):
            return texts[:-1]

    texts = spark.createDataFrame([("a",), ("b",)], "text string")
    with pytest.raises(Exception, match="predictions for"):
        inf.classify_texts(texts, {2: Short()}, {"production": 2}).collect()
    out = inf.classify_texts(texts, {2: Short()}, {"production": 2}, on_error="record").collect()
    assert all("predictions for" in r.error for r in out)


def test_classify_text_objects(spark, root):
    model = inf.TokenWeightModel(inf.STAND_IN_WEIGHTS[1])
    cur = {(r.bucket, r.key): r.content for r in report_jobs.current_versions_job(spark, root).collect()
           if r.bucket in ("raw-bucket", "processed-bucket")}
    want = {k: (1, model.predict([None if c is None else bytes(c).decode("utf-8", "replace")])[0])
            for k, c in cur.items()}
    got = {(r.bucket, r.key): (r.model_version, r.score) for r in model_jobs.classify_objects_job(spark, root).collect()}
    assert got == want


def test_classify_lake_stream_equals_batch(spark, root):
    model = inf.TokenWeightModel(inf.STAND_IN_WEIGHTS[2])
    want = collections.Counter()
    for r in brute.rows(root, "lake_records"):
        d = json.loads(r["data"])
        want[(r["batch"], d.get("language"), d.get("text"), 2, model.predict([d.get("text")])[0])] += 1
    got = collections.Counter(tuple(r) for r in model_jobs.classify_lake_stream_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("target", ["category", "language"])
def test_held_out_quality(spark, sf01, target):
    from pyspark.sql import functions as F
    from textflow.operators.labels import clean_label
    labels = spark.read.parquet(f"{sf01}/text_labels.parquet").where(F.col("text").isNotNull())
    label = clean_label() if target == "category" else F.col("language")
    rows = labels.select("sample_id", "text", label.alias("label")).where(F.col("label").isNotNull())
    train, test = rows.where(~tr.held_out()), rows.where(tr.held_out())
    stages = tr.word_bayes_stages() if target == "category" else tr.language_stages()
    q = tr.evaluate(tr.predict(tr.fit(stages, train), test))
    assert q["accuracy"] > q["majority_share"]
    assert q["macro_recall"] > 1 / q["classes"]


def test_train_topic_classifier_output(spark, root):
    _, _, subscribed = brute.routes(root)
    want = {(r["topic"], r["partition"], r["offset"]) for r in brute.once(brute.rows(root, "wire_messages"))
            if r["topic"] in subscribed and brute.decode(r["value"])[0] is not None}
    rows = model_jobs.train_topic_classifier_job(spark, root).collect()
    assert {(r.topic, r.partition, r.offset) for r in rows} == want
    cats = {(r["category"] or "").strip().lower() for r in brute.rows(root, "text_labels")} - {""}
    assert {r.predicted for r in rows} <= cats


def test_language_identification_output(spark, root):
    _, _, subscribed = brute.routes(root)
    rows = model_jobs.language_identification_job(spark, root).collect()
    langs = {r["language"] for r in brute.rows(root, "text_labels")}
    assert {r.detected for r in rows} <= langs
    for r in rows:
        if r.declared is None:
            assert r.mismatch is None
        else:
            assert r.mismatch == (r.detected != r.declared.strip().lower())
    texts = {}
    for r in rows:
        assert texts.setdefault(r.topic + str(r.partition) + str(r.offset), r.detected) == r.detected


def _within_rank(value, values, p, n):
    """Whether ``value`` is a member of ``values`` within 1% of n (at least 1) of rank ceil(p*n)."""
    target = math.ceil(p * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_producer_lag_approx(spark, root):
    lags = collections.defaultdict(list)
    for r in brute.once(brute.rows(root, "wire_messages")):
        ts = brute.decode(r["value"])[3]
        if ts is not None:
            lag = (brute.naive(r["timestamp"]) - ts) / brute.dt.timedelta(microseconds=1) / 1000.0
            lags[r["topic"]].append(lag)
    rows = wire_jobs.producer_lag_approx_job(spark, root).collect()
    assert {r.topic for r in rows} == set(lags)
    for r in rows:
        vals = sorted(lags[r.topic])
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _within_rank(v, vals, p, len(vals))


def test_prediction_latency_approx(spark, root):
    # A request's shared fields are those its rows agree on; a row may miss one.
    reqs = collections.defaultdict(dict)
    for r in brute.rows(root, "prediction_log"):
        q = reqs[r["request_id"]]
        for f in ("latency_ms", "version_label"):
            if q.get(f) is None:
                q[f] = r[f]
        q["at"] = min(q.get("at", r["requested_at"]), r["requested_at"])
    groups = collections.defaultdict(list)
    for q in reqs.values():
        if q["latency_ms"] is not None:
            groups[(q["version_label"] or "production", brute.naive(q["at"]).date())].append(q["latency_ms"])
    rows = report_jobs.prediction_latency_approx_job(spark, root).collect()
    assert {(r.version_label, r.day) for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[(r.version_label, r.day)])
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _within_rank(v, vals, p, len(vals))


def test_distinct_keys_approx(spark, root):
    keys, rows_ = collections.defaultdict(set), collections.Counter()
    for r in brute.rows(root, "wire_messages"):
        if r["key"] is not None:
            d = (r["topic"], brute.naive(r["timestamp"]).date())
            keys[d].add(r["key"])
            rows_[d] += 1
    got = {(r.topic, r.day): (r.approx_keys, r.n_rows) for r in wire_jobs.distinct_keys_approx_job(spark, root).collect()}
    assert got.keys() == keys.keys()
    for d, (approx, n) in got.items():
        assert n == rows_[d]
        assert abs(approx - len(keys[d])) <= 0.05 * len(keys[d])


def test_heavy_hitter_tokens(spark, root):
    counts = collections.defaultdict(collections.Counter)
    for r in brute.rows(root, "wire_messages"):
        text = brute.decode(r["value"])[0]
        if text is not None:
            counts[r["topic"]].update(brute.words(brute.unicodedata.normalize("NFC", text).lower()))
    got = collections.defaultdict(dict)
    for r in wire_jobs.heavy_hitter_tokens_job(spark, root).collect():
        got[r.topic][r.token] = r.approx_n
    for topic, c in counts.items():
        n = sum(c.values())
        c20 = sorted(c.values(), reverse=True)[min(19, len(c) - 1)]
        assert len(got[topic]) == min(20, len(c))
        for tok, est in got[topic].items():
            assert abs(est - c[tok]) <= 0.001 * n
            assert c[tok] >= c20 - 0.002 * n
        for tok, exact in c.items():
            if exact > c20 + 0.002 * n:
                assert tok in got[topic]


def test_write_text_objects(spark, root):
    docs = brute.rows(root, "documents")
    keys = collections.Counter(f"{d['lang']}/{d['doc_id']}.txt" for d in docs if d["lang"] is not None)
    want = {f"{d['lang']}/{d['doc_id']}.txt": d["text"] for d in docs
            if d["lang"] is not None and d["text"] is not None and keys[f"{d['lang']}/{d['doc_id']}.txt"] == 1}
    got = {r.key: (r.content, r.size) for r in object_jobs.write_text_objects_job(spark, root).collect()}
    assert got == {k: (t, len(t.encode())) for k, t in want.items()}


def test_object_zone_edge_cases(spark, tmp_path):
    # Made-up objects: hidden names, empty text, new lines, accents, a duplicate key, a key
    # escaping the zone, and a second write replacing an object.
    zone = str(tmp_path / "zone")
    rows = [("fr/_hidden.txt", "caché"), ("fr/.dot.txt", ""), ("en/multi.txt", "a\nb\r\nc"),
            ("ar/x.txt", "مثال"), ("en/dup.txt", "one"), ("en/dup.txt", "two"), ("../out.txt", "no"),
            ("fr/1.txt", "first")]
    df = spark.createDataFrame(rows, "key string, text string")
    rejected = {(r.key, r.reason) for r in zones.write_text_objects(df, {"raw": zone, "processed": zone}).collect()}
    assert rejected == {("en/dup.txt", "duplicate_key"), ("../out.txt", "escapes_zone")}
    zones.write_text_objects(spark.createDataFrame([("fr/1.txt", "second")], "key string, text string"),
                             {"raw": zone})
    listed = {r.key: bytes(r.content).decode() for r in zones.list_objects(spark, zone, content=True).collect()}
    assert listed == {"fr/_hidden.txt": "caché", "fr/.dot.txt": "", "en/multi.txt": "a\nb\r\nc",
                      "ar/x.txt": "مثال", "fr/1.txt": "second"}
    assert {r.key for r in zones.list_objects(spark, zone, prefix="fr/1").collect()} == {"fr/1.txt"}
    assert zones.list_objects(spark, zone, prefix="de/").count() == 0
    keys = spark.createDataFrame([("fr/1.txt",), ("nope.txt",)], "key string")
    found = {r.key: r.found for r in zones.read_objects(spark, zone, keys, as_text=True).collect()}
    assert found == {"fr/1.txt": True, "nope.txt": False}


def test_export_lake_to_objects(spark, root):
    want = collections.defaultdict(lambda: [None, 0])
    for r in brute.rows(root, "lake_records"):
        d = json.loads(r["data"])
        if d.get("language") in ("fr", "en", "ar") and d.get("text") is not None:
            k = f"processed/{d['language']}/{hashlib.sha256(d['text'].encode()).hexdigest()}.txt"
            want[k][0] = d["text"]
            want[k][1] += 1
    got = {r.key: (r.content, r.size, r.n_records) for r in object_jobs.export_lake_to_objects_job(spark, root).collect()}
    assert got == {k: (t, len(t.encode()), n) for k, (t, n) in want.items()}


def test_export_rerun_writes_nothing_new(spark, sf01, tmp_path):
    from textflow.operators.lake import read_lake_envelopes
    from textflow.session import read_table
    zone = str(tmp_path / "bucket")
    env = read_lake_envelopes(read_table(spark, sf01, "lake_records"))
    object_jobs.export_lake_to_objects(env, zone)
    before = {r.key: r.modified for r in zones.list_objects(spark, zone).collect()}
    object_jobs.export_lake_to_objects(env, zone)
    after = {r.key: r.modified for r in zones.list_objects(spark, zone).collect()}
    assert before == after


def test_export_reads_the_lake_once(spark, tmp_path):
    # Made-up texts: repeated, empty, missing, and in a language that is not exported.
    rows = [("en", "a"), ("en", "a"), ("fr", "a"), ("fr", ""), ("ar", None), (None, "b"), ("de", "c")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    envelopes = spark.createDataFrame(rows, "language string, text string")
    counts = object_jobs.export_lake_to_objects(envelopes.mapInArrow(counted, envelopes.schema), str(tmp_path / "bucket"))
    want = {f"processed/{lang}/{hashlib.sha256(text.encode()).hexdigest()}.txt": (text, n)
            for lang, text, n in [("en", "a", 2), ("fr", "a", 1), ("fr", "", 1)]}
    assert {r.key: r.n_records for r in counts.collect()} == {k: n for k, (_, n) in want.items()}
    stored = zones.list_objects(spark, str(tmp_path / "bucket"), content=True).collect()
    assert {r.key: bytes(r.content).decode() for r in stored} == {k: text for k, (text, _) in want.items()}
    assert read.value == len(rows)


def test_lake_compaction(spark, root):
    lake = brute.rows(root, "lake_records")
    want = collections.Counter((r["language"], r["batch"], r["data"]) for r in lake)
    rows = object_jobs.lake_compaction_job(spark, root).collect()
    assert collections.Counter((r.language, r.batch, r.data) for r in rows) == want
    before = collections.defaultdict(set)
    for r in lake:
        before[(r["language"], r["batch"])].add(r["file_name"])
    for r in rows:
        assert r.n_files_after == 1 <= len(before[(r.language, r.batch)])


def test_repair_misfiled(spark, root):
    want = collections.Counter()
    for r in brute.rows(root, "lake_records"):
        inner = json.loads(r["data"]).get("language") or None
        want[(inner, r["batch"], r["data"], r["language"] != inner)] += 1
    got = collections.Counter(tuple(r) for r in object_jobs.repair_misfiled_job(spark, root).collect())
    assert got == want


def test_publish_texts_to_topics(spark, root):
    languages, _, _ = brute.routes(root)
    routes = {lang: f"raw-text-{lang}" for lang in languages}
    docs = {d["doc_id"]: d for d in brute.rows(root, "documents") if d["lang"] in languages}
    rows = object_jobs.publish_texts_to_topics_job(spark, root).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        d = docs[r.doc_id]
        meta = {"doc_id": str(d["doc_id"])}
        if d["source"] is not None:
            meta["source"] = d["source"]
        assert (r.topic, r.text, r.language, r.metadata) == (routes[d["lang"]], d["text"], d["lang"], meta)
        assert r.key and r.timestamp is not None
    again = {r.doc_id: r.key for r in object_jobs.publish_texts_to_topics_job(spark, root).collect()}
    assert again == {r.doc_id: r.key for r in rows}
    assert len(set(again.values())) == len(again)


def test_read_lake_envelopes(spark, root):
    rows = lake_jobs.lake_envelopes_job(spark, root).collect()
    src = brute.rows(root, "lake_records")
    assert len(rows) == len(src)
    got = collections.Counter((r.folder_language, r.batch, r.file_name, r.text, r.language) for r in rows)
    want = collections.Counter()
    for r in src:
        d = json.loads(r["data"])
        want[(r["language"], r["batch"], r["file_name"], d.get("text"), d.get("language"))] += 1
    assert got == want


def test_fast_listing_matches_on_ordinary_corpora(spark, tmp_path):
    # Made-up objects without hidden names or empty files, where both listings agree.
    zone = str(tmp_path / "zone")
    rows = [("fr/1.txt", "un"), ("en/2.txt", "two"), ("en/deep/3.txt", "three"), ("4.txt", "four")]
    zones.write_text_objects(spark.createDataFrame(rows, "key string, text string"), {"raw": zone})
    exact = {(r.key, bytes(r.content), r.size) for r in zones.list_objects(spark, zone, content=True).collect()}
    fast = {(r.key, bytes(r.content), r.size)
            for r in zones.list_objects(spark, zone, content=True, every_name=False).collect()}
    assert exact == fast == {(k, t.encode(), len(t.encode())) for k, t in rows}
    assert {r.key for r in zones.list_objects(spark, zone, prefix="en/", every_name=False).collect()} == \
        {"en/2.txt", "en/deep/3.txt"}


def test_saved_model_version_loads_and_predicts_alike(spark, sf01, tmp_path):
    from pyspark.sql import functions as F
    from textflow.operators.labels import clean_label
    labels = spark.read.parquet(f"{sf01}/text_labels.parquet").where(F.col("text").isNotNull())
    rows = labels.select("sample_id", "text", clean_label().alias("label")).where(F.col("label").isNotNull())
    model = tr.fit(tr.word_bayes_stages(), rows)
    quality = tr.evaluate(tr.predict(model, rows))
    root = str(tmp_path / "models")
    tr.save_version(model, root, "text_classifier", 4, {"held_out": quality})
    card = tr.read_card(spark, root, "text_classifier", 4)
    assert card["version"] == 4 and card["classes"] == tr.labels_of(model)
    again = tr.load_version(root, "text_classifier", 4)
    first = {r.sample_id: r.predicted for r in tr.predict(model, rows).collect()}
    assert {r.sample_id: r.predicted for r in tr.predict(again, rows).collect()} == first


def test_zone_usage_and_custom_ingest_keys(spark, tmp_path):
    # Made-up files in two folders, one base name used twice.
    from pyspark.sql import functions as F
    from textflow.operators.objects import zone_storage_usage
    src, zone = str(tmp_path / "src"), str(tmp_path / "zone")
    rows = [("raw/en/a.txt", "aa"), ("raw/fr/a.txt", "b"), ("raw/fr/c.txt", "ccc"), ("top.txt", "t")]
    zones.write_text_objects(spark.createDataFrame(rows, "key string, text string"), {"raw": src})
    clashes = zones.ingest_files(spark, src, str(tmp_path / "by-name"))
    assert {r.name for r in clashes.collect()} == {"a.txt"}
    zones.ingest_files(spark, src, zone, key=F.regexp_replace("source", "/", "_"))
    assert {r.key for r in zones.list_objects(spark, zone).collect()} == \
        {"raw_en_a.txt", "raw_fr_a.txt", "raw_fr_c.txt", "top.txt"}
    usage = {(r.level, r.language): (r.n_objects, r.total_bytes)
             for r in zone_storage_usage(zones.list_objects(spark, src), "raw").collect()}
    assert usage == {(0, "en"): (1, 2), (0, "fr"): (2, 4), (0, None): (1, 1), (1, None): (4, 7)}
