"""Every job with a plain SQL statement of its result gives the same rows
as DuckDB running that statement, on the regular and on the odd tables."""

import json

import pytest

from cardpulse.plans import jobs
from cardpulse.plans import sql_equivalents as sql
from tests.frames import assert_same, duck, duck_rows, spark_rows

CASES = {
    "validate_transactions": sql.VALIDATE_TRANSACTIONS_SQL,
    "classify_methods": sql.CLASSIFY_METHODS_SQL,
    "customer_totals": sql.CUSTOMER_TOTALS_SQL,
    "activity_profile": sql.ACTIVITY_PROFILE_SQL,
    "last_debit": sql.LAST_DEBIT_SQL,
    "last_credit": sql.LAST_CREDIT_SQL,
    "since_last_credit": sql.SINCE_LAST_CREDIT_SQL,
    "customer_profiles": sql.CUSTOMER_PROFILES_SQL,
    "customer_profiles_v1": sql.CUSTOMER_PROFILES_V1_SQL,
    "join_horizons": sql.JOIN_HORIZONS_SQL,
    "pivot_horizons": sql.PIVOT_HORIZONS_SQL,
    "profile_history": sql.PROFILE_HISTORY_SQL,
    "latest_profiles": sql.LATEST_PROFILES_SQL,
    "running_total": sql.RUNNING_TOTAL_SQL,
    "running_activity": sql.RUNNING_ACTIVITY_SQL,
    "running_velocity": sql.RUNNING_VELOCITY_SQL,
    "score_transactions": sql.SCORE_TRANSACTIONS_SQL,
    "coalesced_profile_updates": sql.COALESCED_PROFILE_UPDATES_SQL,
    "tumbling_counts": sql.TUMBLING_COUNTS_SQL,
    "merge_horizons": sql.MERGE_HORIZONS_SQL,
    "latest_window_count": sql.LATEST_WINDOW_COUNT_SQL,
    "drop_late": sql.DROP_LATE_SQL,
    "stream_profiles": sql.STREAM_PROFILES_SQL,
    "stream_velocity": sql.STREAM_VELOCITY_SQL,
    "stream_activity": sql.STREAM_ACTIVITY_SQL,
    "stream_tumbling_counts": sql.STREAM_TUMBLING_COUNTS_SQL,
    "quarantine_summary": sql.QUARANTINE_SUMMARY_SQL,
    "evaluate_scoring_rule": sql.EVALUATE_SCORING_RULE_SQL,
    "disputed_payment_profiles": sql.DISPUTED_PAYMENT_PROFILES_SQL,
    "upsert_transactions": sql.UPSERT_TRANSACTIONS_SQL,
    "feed_throughput": sql.FEED_THROUGHPUT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    cols = result.columns
    assert_same(spark_rows(result, cols), duck_rows(duck(folder), CASES[name], cols))


DECODER_CASES = {
    "decode_feed": sql.DECODE_FEED_SQL,
    "normalize_dialects": sql.NORMALIZE_DIALECTS_SQL,
    "read_profile_feed": sql.READ_PROFILE_FEED_SQL,
    "model_features": sql.MODEL_FEATURES_SQL,
    "complete_profiles": sql.COMPLETE_PROFILES_SQL,
    "score_profile_feed": sql.SCORE_PROFILE_FEED_SQL,
    "score_features": sql.SCORE_FEATURES_SQL,
    "first_profiles": sql.FIRST_PROFILES_SQL,
    "read_json_requests": sql.READ_JSON_REQUESTS_SQL,
    "fan_out_requests": sql.FAN_OUT_REQUESTS_SQL,
    "read_csv_uploads": sql.READ_CSV_UPLOADS_SQL,
}


@pytest.mark.parametrize("name", sorted(DECODER_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decoder_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    cols = result.columns
    assert_same(spark_rows(result, cols), duck_rows(duck(folder), DECODER_CASES[name], cols))


FEED_CASES = {
    "land_decoded_feed": sql.LAND_DECODED_FEED_SQL,
    "profile_feed_service": sql.PROFILE_FEED_SERVICE_SQL,
    "store_transactions": sql.STORE_TRANSACTIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(FEED_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    cols = result.columns
    assert_same(spark_rows(result, cols), duck_rows(duck(folder), FEED_CASES[name], cols))


MORE_CASES = {
    "enrich_velocity": sql.ENRICH_VELOCITY_SQL,
    "profiles_as_of": sql.PROFILES_AS_OF_SQL,
    "audit_tap": sql.AUDIT_TAP_SQL,
    "read_payment_feed": sql.READ_PAYMENT_FEED_SQL,
    "backfill_profiles_from_uploads": sql.BACKFILL_PROFILES_FROM_UPLOADS_SQL,
    "hot_customer_report": sql.HOT_CUSTOMER_REPORT_SQL,
    "late_payment_report": sql.LATE_PAYMENT_REPORT_SQL,
    "stream_profile_updates_log": sql.STREAM_PROFILE_UPDATES_LOG_SQL,
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_jobs_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    cols = result.columns
    assert_same(spark_rows(result, cols), duck_rows(duck(folder), MORE_CASES[name], cols))


JSON_CASES = {
    "publish_transactions": sql.PUBLISH_TRANSACTIONS_SQL,
    "csv_upload_ingest": sql.CSV_UPLOAD_INGEST_SQL,
    "http_request_ingest": sql.HTTP_REQUEST_INGEST_SQL,
    "publish_profiles": sql.PUBLISH_PROFILES_SQL,
}


def _parsed(rows, cols):
    """Rows with the value column replaced by its parsed, key-sorted JSON."""
    i = cols.index("value")
    return sorted(
        (tuple(json.dumps(json.loads(v), sort_keys=True) if j == i else v for j, v in enumerate(r)) for r in rows),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


@pytest.mark.parametrize("name", sorted(JSON_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_messages_match_sql_as_parsed_json(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, folder)
    cols = result.columns
    left = _parsed(spark_rows(result, cols), cols)
    right = _parsed(duck_rows(duck(folder), JSON_CASES[name], cols), cols)
    assert_same(left, right)


def test_join_route_equals_fused_v1(spark, odd):
    fused = jobs.customer_profiles_v1(spark, odd)
    joined = jobs.customer_profiles_v1_joined(spark, odd)
    assert_same(spark_rows(joined, fused.columns), spark_rows(fused, fused.columns))
