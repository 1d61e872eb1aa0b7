"""Physical plan properties the jobs rely on to scale: pruning, pushdown, single parse,
limits before shuffles, and no payload bytes in shuffles that do not need them."""

import re

from textflow.functions.decode import decode_messages
from textflow.plans import lake_jobs, report_jobs, wire_jobs
from textflow.operators import lake
from textflow.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_envelope_json_is_parsed_once_per_row(spark, sf01):
    plan = _plan(decode_messages(read_table(spark, sf01, "wire_messages")))
    assert plan.count("from_json(") == 1


def test_topic_filter_reaches_the_scan(spark, sf01):
    plan = _plan(wire_jobs.text_length_stats_job(spark, sf01))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [In(topic," in scan


def test_listing_reports_never_read_object_bytes(spark, sf01):
    for job in (report_jobs.storage_usage_job, report_jobs.list_objects_by_prefix_job,
                report_jobs.key_violations_job):
        plan = _plan(job(spark, sf01))
        for line in plan.splitlines():
            if "FileScan parquet" in line and "text_objects" in line:
                assert "content" not in re.search(r"ReadSchema: (.*)", line).group(1)


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    for df in (lake_jobs.token_frequencies_job(spark, sf01), report_jobs.slow_requests_job(spark, sf01)):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_keywords_deal_out_texts_and_not_their_words(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(lake, "cut", lambda df: plans.append(_plan(df)) or df)
    rows = [("en", "One two one"), ("en", "One two one"), ("en", "two"), ("en", ""), ("en", None), (None, "two"),
            ("fr", "e\u0301te\u0301"), ("fr", "\u00e9t\u00e9 !"), ("fr", "...")]
    found = lake.text_keywords(spark.createDataFrame(rows, "language string, text string"))
    dealt_by = re.findall(r"hashpartitioning\((.*?)\)", plans[0])
    assert dealt_by and not any("token" in keys for keys in dealt_by)
    assert sorted((r["language"], r["rank"], r["token"], r["n"], r["score"]) for r in found.collect()) == [
        ("en", 1, "one", 2, 2.197225), ("en", 1, "two", 1, 0.405465), ("en", 2, "two", 1, 0.405465),
        ("fr", 1, "\u00e9t\u00e9", 1, 0.405465), ("fr", 1, "\u00e9t\u00e9", 1, 0.405465)]
