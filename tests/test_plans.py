"""Plan shapes: filters reach the scan, payload-free scans stay narrow, no Python in the row path."""

import contextlib
import io
import re

from tests import inputs
from wordtide import jobs
from wordtide.plans import replay


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_count_plan_pushes_topics_and_prunes_columns(spark, sf0001):
    plan = _plan(jobs.count_words(spark, sf0001))
    assert "PushedFilters: [In(topic, [chat-in-0,chat-in-1])]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("key:" not in line and "timestampType" not in line for line in read)
    assert plan.count("Exchange (") == 2  # record identity, then (word, timestamp)
    assert "Python" not in plan


def test_reports_shuffle_no_payloads(spark, sf0001):
    for job in (jobs.archive_duplicate_report, jobs.consumer_lag):
        reads = [line for line in _plan(job(spark, sf0001)).splitlines() if line.startswith("ReadSchema")]
        assert reads and all("value:" not in line for line in reads), job.__name__


def test_progress_deals_more_records_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(replay, "RECORDS_PER_TASK", 2)
    rows = [("chat-in-0", 0, i, None, b"a a b", inputs.at(i), 0, inputs.landing(0)) for i in range(60)]
    progress = replay.batch_progress(inputs.archive_df(spark, rows))
    plan = progress._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(landed_at#\d+, word#\d+, timestamp#\d+, 30\)", plan)
    assert [(r.words, r.emissions) for r in progress.collect()] == [(180, 120)]
