"""Jobs whose result SQL can state, checked against DuckDB on the same tables."""

import pytest

from helpers import assert_same, duck
from textflow.operators import delivery, labels, lake, objects, predictions, wire
from textflow.plans import lake_jobs, report_jobs, wire_jobs

CASES = {
    "exact_replayed_rows": (wire_jobs.exact_replayed_rows_job, wire.EXACT_REPLAYED_ROWS_SQL),
    "offset_gaps": (wire_jobs.offset_gaps_job, wire.OFFSET_GAPS_SQL),
    "partition_skew": (wire_jobs.partition_skew_job, wire.PARTITION_SKEW_SQL),
    "top_message_keys": (wire_jobs.top_message_keys_job, wire.TOP_MESSAGE_KEYS_SQL),
    "message_size_report": (wire_jobs.message_size_report_job, wire.MESSAGE_SIZE_REPORT_SQL),
    "client_volume_by_topic": (wire_jobs.client_volume_job, wire.CLIENT_VOLUME_BY_TOPIC_SQL),
    "producer_retry_duplicates": (wire_jobs.producer_retry_duplicates_job,
                                  wire.PRODUCER_RETRY_DUPLICATES_SQL),
    "delivery_reconciliation": (report_jobs.delivery_reconciliation_job,
                                delivery.DELIVERY_RECONCILIATION_SQL),
    "failed_sends_summary": (report_jobs.failed_sends_job, delivery.FAILED_SENDS_SUMMARY_SQL),
    "delivery_ack_latency_percentiles": (report_jobs.ack_latency_percentiles_job,
                                         delivery.ACK_LATENCY_PERCENTILES_SQL),
    "timeout_but_stored": (report_jobs.timeout_but_stored_job, delivery.TIMEOUT_BUT_STORED_SQL),
    "prediction_metrics_by_version": (report_jobs.prediction_metrics_job,
                                      predictions.PREDICTION_METRICS_BY_VERSION_SQL),
    "unknown_label_requests": (report_jobs.unknown_label_requests_job,
                               predictions.UNKNOWN_LABEL_REQUESTS_SQL),
    "prediction_label_distribution": (report_jobs.prediction_label_distribution_job,
                                      predictions.PREDICTION_LABEL_DISTRIBUTION_SQL),
    "staging_production_agreement": (report_jobs.staging_production_agreement_job,
                                     predictions.STAGING_PRODUCTION_AGREEMENT_SQL),
    "texts_without_prediction": (report_jobs.texts_without_prediction_job,
                                 predictions.TEXTS_WITHOUT_PREDICTION_SQL),
    "slow_requests_top_k": (report_jobs.slow_requests_job, predictions.SLOW_REQUESTS_TOP_K_SQL),
    "label_consensus": (report_jobs.label_consensus_job, labels.LABEL_CONSENSUS_RESULT_SQL),
    "annotator_agreement": (report_jobs.annotator_agreement_job, labels.ANNOTATOR_AGREEMENT_SQL),
    "object_current_versions": (report_jobs.current_versions_job,
                                objects.OBJECT_CURRENT_VERSIONS_SQL),
    "list_objects_by_prefix": (report_jobs.list_objects_by_prefix_job,
                               objects.LIST_OBJECTS_BY_PREFIX_SQL),
    "object_key_violations": (report_jobs.key_violations_job, objects.OBJECT_KEY_VIOLATIONS_SQL),
    "storage_usage_by_zone_language": (report_jobs.storage_usage_job, objects.STORAGE_USAGE_SQL),
    "storage_growth_by_day": (report_jobs.storage_growth_job, objects.STORAGE_GROWTH_SQL),
    "lake_language_summary": (lake_jobs.lake_language_summary_job, lake.LAKE_LANGUAGE_SUMMARY_SQL),
    "lake_dedup_replays": (lake_jobs.lake_dedup_report_job, lake.LAKE_DEDUP_REPORT_SQL),
    "lake_partition_inventory": (lake_jobs.lake_partition_inventory_job,
                                 lake.LAKE_PARTITION_INVENTORY_SQL),
    "token_frequencies_by_language": (lake_jobs.token_frequencies_job, lake.TOKEN_FREQUENCIES_SQL),
    "prediction_coverage_by_topic": (report_jobs.prediction_coverage_job, predictions.PREDICTION_COVERAGE_SQL),
    "text_keywords": (lake_jobs.text_keywords_job, lake.TEXT_KEYWORDS_SQL),
    "batch_collisions": (lake_jobs.batch_collisions_job, lake.BATCH_COLLISIONS_SQL),
    "trace_keys": (report_jobs.trace_keys_job, delivery.TRACE_KEYS_SQL),
    "lake_ingest_throughput": (lake_jobs.lake_ingest_throughput_job, lake.LAKE_INGEST_THROUGHPUT_SQL),
    "prediction_latency_by_batch_size": (report_jobs.prediction_latency_by_batch_size_job,
                                         predictions.PREDICTION_LATENCY_BY_BATCH_SIZE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
