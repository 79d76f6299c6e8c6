"""Every job with an exact statement of its result is compared with DuckDB over the same tables."""

import os

import pytest

from tests import compare
from wordtide import jobs
from wordtide.operators import archive_sql as A
from wordtide.operators import delivery_sql as D
from wordtide.operators import vocabulary_sql as V
from wordtide.operators import words_sql as W
from wordtide.plans import replay_sql as R

PAIRS = {
    "source_topics": W.SOURCE_TOPICS, "decode_payload": W.DECODE_PAYLOAD, "split_words": W.SPLIT_WORDS,
    "explode_words": W.EXPLODE_WORDS, "count_words": W.COUNT_WORDS, "word_totals": W.WORD_TOTALS,
    "producer_erasure": W.PRODUCER_ERASURE, "backfill_counts": W.BACKFILL_TIME_RANGE, "backfill_time_range": W.BACKFILL_TIME_RANGE,
    "reject_invalid_rows": W.REJECT_INVALID_ROWS,
    "watermark_words": R.WATERMARK_WORDS, "update_changelog": R.UPDATE_CHANGELOG,
    "update_changelog_lagged_watermark": R.UPDATE_CHANGELOG_LAGGED_WATERMARK, "live_state": R.LIVE_STATE,
    "late_word_audit": R.LATE_WORD_AUDIT, "batch_progress": R.BATCH_PROGRESS,
    "watermark_delay_sweep": R.WATERMARK_DELAY_SWEEP, "state_size_forecast": R.STATE_SIZE_FORECAST, "rejected_emissions": R.REJECTED_EMISSIONS,
    "sink_overcount_reconciliation": R.SINK_OVERCOUNT_RECONCILIATION,
    "archive_duplicate_report": A.ARCHIVE_DUPLICATE_REPORT, "topic_partition_summary": A.TOPIC_PARTITION_SUMMARY,
    "malformed_payload_report": A.MALFORMED_PAYLOAD_REPORT, "latest_commits": A.LATEST_COMMITS,
    "latest_commits_table": A.LATEST_COMMITS, "consumer_lag": A.CONSUMER_LAG,
    "resume_after_stop": A.RESUME_AFTER_STOP, "sink_log_summary": A.SINK_LOG_SUMMARY,
    "source_text_lines": A.SOURCE_TEXT_LINES, "text_file_to_topic": A.TEXT_FILE_TO_TOPIC,
    "file_messages_word_counts": A.FILE_MESSAGES_WORD_COUNTS, "arrival_delay_profile": A.ARRIVAL_DELAY_PROFILE, "record_archive_table": A.RECORD_ARCHIVE_UPSERT,
    "missed_record_ranges": D.MISSED_RECORD_RANGES, "resent_files": D.RESENT_FILES, "trending_words": D.TRENDING_WORDS,
    "reread_record_ranges": D.REREAD_RECORD_RANGES, "producer_sessions": V.PRODUCER_SESSIONS,
    "spelling_variants": V.SPELLING_VARIANTS, "word_collocations": V.WORD_COLLOCATIONS,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf001, duck, name):
    compare.assert_same(getattr(jobs, name)(spark, sf001), duck, PAIRS[name])


@pytest.fixture(scope="module")
def odd_tables():
    """The small table set with nulls, repeated rows and repeated keys, when present."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path, compare.duck(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql_on_odd_rows(spark, odd_tables, name):
    path, con = odd_tables
    compare.assert_same(getattr(jobs, name)(spark, path), con, PAIRS[name])


def test_distinct_estimate_within_five_percent(spark, sf001, duck):
    est = {r.minute.replace(tzinfo=None): r.est_distinct
           for r in jobs.approx_distinct_words_per_minute(spark, sf001).collect()}
    exact = dict(duck.execute(W.SUBSCRIBED_WORDS + """
        SELECT date_trunc('minute', "timestamp")::TIMESTAMP, count(DISTINCT word) FROM words GROUP BY 1""").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in exact.items())


def test_random_ids_are_fresh_version4(spark, sf001):
    rows = jobs.to_records(spark, sf001).select("id").collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i[14] == "4" and i == i.lower() for i in ids)


def test_quarantine_holds_the_reported_records_in_full(spark, sf001, tmp_path):
    folder = str(tmp_path / "quarantine")
    report = jobs.malformed_payload_report(spark, sf001, quarantine=folder)
    held = spark.read.parquet(folder)
    assert sorted(report.select("topic", "partition", "offset", "reason").collect()) == \
        sorted(held.select("topic", "partition", "offset", "reason").collect())
    assert held.where("reason = 'null_payload'").where("value IS NOT NULL").count() == 0


def test_source_options_pass_through(spark, sf001):
    got = jobs.source_topics(spark, sf001, mergeSchema="false").count()
    assert got == jobs.source_topics(spark, sf001).count()
