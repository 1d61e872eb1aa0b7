"""Envelope functions on small rows built here, including odd and hostile ones."""

import datetime as dt
import time

import pytest
from hypothesis import strategies as st

from textflow.functions.decode import decode_messages
from textflow.sources import topics

WIRE_DDL = "key binary, value binary, topic string, partition int, offset bigint"

# Made-up sample texts in the three routed languages, with test metadata.
SAMPLE = [("fr", "Le marché ouvre à huit heures"), ("en", "The ferry leaves at noon"),
          ("ar", "وصل القطار في موعده")]


def _wire(spark, payloads):
    rows = [(None, None if p is None else (p if isinstance(p, bytes) else p.encode()), "raw-text-en", 0, i)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, WIRE_DDL)


@pytest.mark.parametrize("payload,expected,corrupt", [
    ('{"timestamp":"2025-01-18T20:00:00Z"}', dt.datetime(2025, 1, 18, 20), False),
    ('{"timestamp":"2025-01-18 20:00:00.123456"}', dt.datetime(2025, 1, 18, 20, 0, 0, 123456), False),
    ('{"timestamp":"2025-01-18 20:00:00"}', dt.datetime(2025, 1, 18, 20), False),
    ('{"timestamp":"2025-01-18T21:00:00+01:00"}', dt.datetime(2025, 1, 18, 20), False),
    ('{"timestamp":1737230400}', dt.datetime(2025, 1, 18, 20), False),
    ('{"timestamp":"soon"}', None, True),
])
def test_envelope_times(spark, payload, expected, corrupt):
    row = decode_messages(_wire(spark, [payload])).first()
    assert (row.timestamp, row.corrupt) == (expected, corrupt)


def test_decoding_edge_cases(spark):
    payloads = [
        '{"metadata":{"n":1,"b":true,"o":{"x":[1,2]},"z":null}}',
        '{"metadata":[1],"text":"kept"}',
        '{"text":"a","language":"en"}',
        '{"text":42,"language":"en","extra":1}',
        '{"Text":"a","Language":"en"}',
        '{}', '', None,
        'not json', 'null', '[{"text":"a"}]', '{"text":"a","language":',
        '{"text":{"nested":1}}',
        b'{"text":"caf\xe9"}',
    ]
    rows = decode_messages(_wire(spark, payloads)).orderBy("offset").collect()
    got = [(r.text, r.language, r.metadata, r.corrupt) for r in rows]
    assert got == [
        (None, None, {"n": "1", "b": "true", "o": '{"x":[1,2]}', "z": None}, False),
        ("kept", None, None, True),
        ("a", "en", None, False),
        ("42", "en", None, False),
        (None, None, None, False),
        (None, None, None, False), (None, None, None, False), (None, None, None, False),
        (None, None, None, True), (None, None, None, True), (None, None, None, True), (None, None, None, True),
        (None, None, None, True),
        ("caf�", None, None, False),
    ]
    kept = decode_messages(_wire(spark, ["not json", '{"text":"a"}']), keep_corrupt=True).orderBy("offset").collect()
    assert [r.payload for r in kept] == ["not json", None]


# Unicode text with controls, quotes, right-to-left scripts and astral characters.
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


def test_files_transport_publish_and_subscribe(spark, tmp_path):
    transport = topics.Transport.files(str(tmp_path / "topics"), records_per_file=2)
    df = spark.createDataFrame([("raw-text-en", "k1", "v1"), ("raw-text-fr", "k2", "v2"),
                                ("raw-text-es", "k3", "v3")], "topic string, key string, value string")
    topics.publish_messages(df, transport)
    topics.publish_messages(df.where("topic = 'raw-text-en'"), transport)
    back = topics.read_topics_batch(spark, transport, ["raw-text-en", "raw-text-fr"]).collect()
    assert sorted((r.topic, bytes(r.key)) for r in back) == [
        ("raw-text-en", b"k1"), ("raw-text-en", b"k1"), ("raw-text-fr", b"k2")]
    raw = spark.createDataFrame([("raw-text-en", None, b"\xff\x00 raw")], "topic string, key binary, value binary")
    topics.publish_messages(raw, transport)
    got = [bytes(r.value) for r in topics.read_topics_batch(spark, transport, ["raw-text-en"]).collect()
           if r.key is None]
    assert got == [b"\xff\x00 raw"]
    with pytest.raises(Exception):
        topics.publish_messages(spark.createDataFrame([(None, "k", "v")], "topic string, key string, value string"),
                                transport)
    assert topics.read_topics_batch(spark, topics.Transport.files(str(tmp_path / "never"))).count() == 0


def test_replayed_rows_compare_every_column_exactly(spark):
    # Made-up copies of one position that differ only in a microsecond or a null header.
    from textflow.operators.wire import exact_replayed_rows
    t = dt.datetime(2026, 3, 2, 10, 0, 0, 1)
    rows = [(b"k", b"v", "raw-text-en", 0, 1, t, 0, None), (b"k", b"v", "raw-text-en", 0, 1, t, 0, None),
            (b"k", b"v", "raw-text-en", 0, 2, t, 0, None),
            (b"k", b"v", "raw-text-en", 0, 2, t + dt.timedelta(microseconds=1), 0, None),
            (b"k", b"v", "raw-text-en", 0, 3, t, 0, None), (b"k", b"v", "raw-text-en", 0, 3, t, 0, [])]
    df = spark.createDataFrame(rows, WIRE_DDL + ", timestamp timestamp, timestampType int, "
                                                "headers array<struct<key:string,value:binary>>")
    got = {r.offset: (r.n_rows, r.all_equal) for r in exact_replayed_rows(df).collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (2, False)}


def test_large_lake_folders_are_split(spark, tmp_path):
    # Made-up lake rows: one hot folder of about 60 kB and one small folder.
    from textflow.sources.lake import read_lake, write_fresh_lake
    hot = [(f'{{"text":"{"x" * 600} {i}"}}', "en", "20260302-100000") for i in range(100)]
    small = [('{"text":"a"}', "fr", "20260302-100000"), ('{}', None, "20260302-100000")]
    df = spark.createDataFrame(hot + small, "data string, language string, batch string")
    write_fresh_lake(df, str(tmp_path / "lake"), target_bytes=10_000)
    back = read_lake(spark, str(tmp_path / "lake")).collect()
    assert sorted((r.data, r.language) for r in back) == sorted((d, lang) for d, lang, _ in hot + small)
    files = {}
    for r in back:
        files.setdefault(r.language, set()).add(r.file_name)
    assert 2 <= len(files["en"]) <= 7 and len(files["fr"]) == 1 and len(files[None]) == 1


def test_batch_lake_appends(spark, tmp_path):
    # Made-up packed records appended twice to one batch-written lake.
    from textflow.sources.lake import read_lake, write_processed
    rows = [('{"text":"a","language":"fr"}', "fr", "20260302-100000"), ('{}', None, "20260302-100000")]
    df = spark.createDataFrame(rows, "data string, language string, batch string")
    write_processed(df, str(tmp_path / "lake"))
    write_processed(df, str(tmp_path / "lake"))
    back = sorted((r.data, r.language, r.batch) for r in read_lake(spark, str(tmp_path / "lake")).collect())
    assert back == sorted(rows * 2)


def test_command_line_runner(spark, sf01, tmp_path):
    from textflow.__main__ import main
    out = str(tmp_path / "sizes")
    main(["wire_jobs.message_size_report_job", sf01, out])
    assert {r.topic for r in spark.read.parquet(out).collect()} >= {"raw-text-en", "raw-text-fr"}


def test_write_once_keeps_the_first_complete_attempt(spark, tmp_path):
    from textflow.session import write_once
    folder = str(tmp_path / "batch_id=0")
    write_once(spark.createDataFrame([(1,)], "n int"), folder)
    write_once(spark.createDataFrame([(2,)], "n int"), folder)
    assert [r.n for r in spark.read.schema("n int").parquet(folder).collect()] == [1]


@pytest.mark.parametrize("payload, corrupt", [
    # Made-up payloads, broken on purpose.
    ('{"text":"a"} trailing', True), ('{"text":"a"}{"text":"b"}', True), ("{'text':'a'}", True),
    ('{"text":"a","timestamp":"12:30"}', True), ('{"text":"a"} \n', False),
    ('{"text":"[x] hi","language":"en","language":"fr"}', False)])
def test_decoding_is_strict_and_never_null(spark, payload, corrupt):
    row = decode_messages(_wire(spark, [payload])).first()
    assert row.corrupt is corrupt
    assert (row.text is not None) or corrupt


def test_payloads_that_close_their_wrapper_are_malformed(spark):
    from textflow.functions.decode import payload_facts
    payloads = ['{"text":"a"}}', '{"text":"a"},"z":{"b":1}', '{"text":"a"},"v":{"text":"b"}', '{"text":"a"},{"text":"b"}',
                '{"text":"a"}]', '{"text":"a"} x', '{"text":"}],{"}']  # made up for the test
    wire = _wire(spark, payloads)
    decoded = [(r.text, r.corrupt) for r in decode_messages(wire).orderBy("offset").collect()]
    assert decoded == [(None, True)] * 6 + [("}],{", False)]
    states = [r.state for r in payload_facts(wire).orderBy("offset").collect()]
    assert states == ["malformed"] * 6 + ["object"]


def test_times_are_judged_by_their_own_field(spark):
    today = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    nested = '"metadata":{"timestamp":"12:30","n":"%s"}' % ("9" * 14)
    payloads = ['{"timestamp":"%sZ",%s}' % (today, nested), '{"timestamp":"2020-01-02T03:04:05Z",%s}' % nested,
                '{"timestamp":"12:30"}', '{"timestamp":99999999999999}', '{"timestamp":-99999999999999}',
                '{"timestamp":1600000000}']
    rows = decode_messages(_wire(spark, payloads)).orderBy("offset").collect()
    assert [r.corrupt for r in rows] == [False, False, True, True, True, False]
    assert [r.timestamp is None for r in rows] == [False, False, True, True, True, False]
