"""The corpus pipeline over a small made-up corpus with odd rows."""

import corpus_pipeline


def test_stages(spark, make_docs, tokenizer_dir, tmp_path):
    plain = " ".join(f"word{i}" for i in range(60))
    docs = make_docs(plain, plain + " more", "you stupid worthless idiot " * 3, "my token=0123456789abcdef0123 here",
                     ("other text entirely", "b"), None, "", (" ".join(f"long{i}" for i in range(3000)), None))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.land(stage(spark, docs, str(tmp_path)), name)
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    ids = lambda name: sorted({r.doc_id for r in kept[name]})
    assert ids("toxicity") == [1, 2, 4, 5, 6, 7, 8]
    assert ids("near-duplicates") == ids("secrets") == [1, 4, 5, 6, 7, 8]
    assert [r.text for r in kept["secrets"] if r.doc_id == 4] == ["my [secret] here"]
    assert set(ids("mixing")) == {r.doc_id for r in kept["packing"]}


def test_repeated_rows_stay_once(spark, make_docs, tmp_path):
    docs = make_docs("one two three four five six", "quite another text of some words", None, "")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs).union(docs.where("doc_id = 1")), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 3, 4, 4]
