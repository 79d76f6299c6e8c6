"""Erasing producers from an archive and its counts; all records are made up for the test."""

import pytest

from tests import inputs
from wordtide.operators.words import count_records, count_words, words_of
from wordtide.sinks import counts, erasure
from wordtide.sources.records import first_landings, subscribe


def _record(topic, offset, key, text, second, landing=0):
    return (topic, 0, offset, key, text.encode(), inputs.at(second), 0, inputs.landing(landing))


RECORDS = [
    _record("chat-in-0", 0, b"gone", "a b a", 1), _record("chat-in-0", 1, b"stays", "a c", 1), _record("chat-in-0", 2, None, "a", 9000),
    _record("chat-in-0", 3, None, "d", 1), _record("chat-in-0", 3, b"gone", "d", 1, 9),  # only a later copy names the producer
    _record("ops-notes", 0, b"gone", "x", 1), _record("chat-in-1", 0, b"gone ", "b", 2), _record("chat-in-1", 1, b"gone", "e", 7200),
]


@pytest.fixture
def stored(spark, tmp_path):
    records = inputs.archive_df(spark, RECORDS)
    archive, table = f"{tmp_path}/archive", f"{tmp_path}/counts"
    erasure.write_archive(records, archive)
    counts.write_counts(count_words(words_of(first_landings(subscribe(records)))), table)
    return archive, table


def _state(spark, stored):
    left = {(r.topic, r.offset, bytes(r.key or b"")) for r in erasure.read_archive_table(spark, stored[0]).collect()}
    return left, sorted((r.word, inputs.utc(r.timestamp), r.word_count) for r in counts.read_counts(spark, stored[1]).collect())


LEFT = {("chat-in-0", 1, b"stays"), ("chat-in-0", 2, b""), ("chat-in-1", 0, b"gone ")}
COUNTS = [("a", inputs.at(1), 1), ("a", inputs.at(9000), 1), ("b", inputs.at(2), 1), ("c", inputs.at(1), 1)]


def test_every_copy_goes_and_counts_follow(spark, stored):
    changes = erasure.erase_producers(spark, [b"gone"], *stored)
    assert {(r.word, r.old_count, r.new_count) for r in changes.collect()} == {("a", 3, 1), ("b", 1, 0), ("d", 1, 0), ("e", 1, 0)}
    assert _state(spark, stored) == (LEFT, COUNTS)
    assert erasure.superseded_parts(spark, stored[0]).count() == 4
    assert erasure.erase_producers(spark, [b"gone"], *stored).count() == 0
    assert _state(spark, stored) == (LEFT, COUNTS)


@pytest.mark.parametrize("step", ["write_counts", "write_archive"])
def test_a_stopped_run_is_completed_by_another(spark, stored, monkeypatch, step):
    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(erasure, step, stop)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_producers(spark, [b"gone"], *stored)
    erasure.erase_producers(spark, [b"gone"], *stored)
    assert _state(spark, stored) == (LEFT, COUNTS)


@pytest.mark.parametrize("busy", [1, 100])
def test_counts_in_order_of_time_move_messages_not_words(spark, busy):
    copies = subscribe(inputs.archive_df(spark, RECORDS))
    counted = count_records(copies, busy)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, count_words(words_of(first_landings(copies))).collect()))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning(word" in plan) == (busy == 1)


@pytest.mark.parametrize("limit", [0, 50])
def test_archived_records_are_only_moved_if_tasks_would_write_many_files(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(erasure, "FILES_PER_TASK", limit)
    records = inputs.archive_df(spark, RECORDS)
    erasure.write_archive(records, f"{tmp_path}/archive")
    stored = erasure.read_archive_table(spark, f"{tmp_path}/archive").drop("landed_hour")
    assert sorted(map(str, stored.collect())) == sorted(map(str, records.select(stored.columns).collect()))
