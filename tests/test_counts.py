"""Counting per exact timestamp, topics, copies and the replayed stream."""

import datetime as dt

from pyspark.sql import functions as F

from tests import inputs
from wordtide.operators.words import count_words, words_of, word_totals
from wordtide.plans import replay
from wordtide.sources.records import first_landings, subscribe


def _counts(df):
    return sorted((r.word, r.word_count) for r in df.collect())


def test_documented_example(spark):
    """Four lines sent twice, each send sharing one timestamp: 13 counts per send."""
    # Sample messages made up for the test.
    lines = ["This is a message", "This is a text document", "Follow me", "This will be the last line"]
    rows = []
    for send, sec in enumerate((28, 48)):
        for i, text in enumerate(lines):
            rows.append(("messages0", 0, send * 4 + i, None, text.encode(), inputs.at(sec), 0, inputs.landing(send)))
    recs = subscribe(inputs.archive_df(spark, rows), "messages0")
    counts = count_words(words_of(recs))
    assert counts.count() == 26
    per_send = _counts(counts.where(F.col("timestamp") == inputs.at(28)))
    assert dict(per_send)["This"] == 3 and dict(per_send)["is"] == 2 and dict(per_send)["a"] == 2
    assert sum(n for _, n in per_send) == 17


def test_topics_and_precision(spark):
    ms = dt.timedelta(milliseconds=1)
    rows = [
        ("messages0", 0, 0, None, b"a", inputs.at(10), 0, inputs.landing(0)),
        ("messages1", 0, 0, None, b"a", inputs.at(10), 0, inputs.landing(0)),
        ("messages1", 0, 1, None, b"a", inputs.at(10) + ms, 0, inputs.landing(0)),
        ("messages2", 0, 0, None, b"a", inputs.at(10), 0, inputs.landing(0)),
    ]
    recs = subscribe(inputs.archive_df(spark, rows), " messages0 ,messages1,,")
    got = sorted((r.timestamp, r.word_count) for r in count_words(words_of(recs)).collect())
    assert [n for _, n in got] == [2, 1]


def test_copies_count_once_and_null_payloads_give_nothing(spark):
    rows = [
        ("chat-in-0", 0, 0, None, b"x y", inputs.at(1), 0, inputs.landing(0)),
        ("chat-in-0", 0, 0, None, b"x y", inputs.at(1), 0, inputs.landing(0)),  # same file, identical
        ("chat-in-0", 0, 0, None, b"x y", inputs.at(1), 0, inputs.landing(3)),  # landed again later
        ("chat-in-0", 0, 1, None, None, inputs.at(1), 0, inputs.landing(0)),    # tombstone
        ("chat-in-0", 0, 2, None, b"   ", inputs.at(1), 0, inputs.landing(0)),  # only spaces
        ("chat-in-0", 0, 3, None, b"", inputs.at(1), 0, inputs.landing(0)),     # one empty word
    ]
    recs = first_landings(inputs.archive_df(spark, rows))
    assert recs.count() == 4
    assert _counts(count_words(words_of(recs))) == [("", 1), ("x", 1), ("y", 1)]
    totals = word_totals(count_words(words_of(recs))).collect()
    assert {r.word: r.occurrences for r in totals} == {"": 1, "x": 1, "y": 1}


def _log(df):
    first = inputs.landing(0)
    return sorted(
        (int((inputs.utc(r.landed_at) - first).total_seconds() // 600), r.word,
         int((inputs.utc(r.timestamp) - inputs.BASE).total_seconds()), r.word_count)
        for r in df.collect()
    )


def test_changelog_drops_by_earlier_batches(spark):
    recs = inputs.archive_df(spark, inputs.slice_rows())
    assert _log(replay.changelog(recs)) == inputs.CHANGELOG


def test_changelog_with_lagged_watermark(spark):
    recs = inputs.archive_df(spark, inputs.slice_rows())
    assert _log(replay.changelog(recs, lag=2)) == inputs.LAGGED_CHANGELOG


def test_live_state_and_late_records(spark):
    recs = inputs.archive_df(spark, inputs.slice_rows())
    state = sorted((r.word, int((inputs.utc(r.timestamp) - inputs.BASE).total_seconds()), r.word_count)
                   for r in replay.live_state(recs).collect())
    # Final watermark: latest word time 20 s minus 2 s; keys after 18 s stay.
    assert state == [("d", 20, 2), ("f", 19, 1)]
    late = sorted((r.offset, r.words_dropped, r.lateness_ms) for r in replay.late_records(recs).collect())
    assert late == [(4, 1, 8000), (5, 1, 8000), (6, 1, 0)]


def test_delay_sweep_is_consistent_with_changelog(spark):
    recs = inputs.archive_df(spark, inputs.slice_rows())
    sweep = {r.delay_s: r for r in replay.delay_sweep(recs, [0, 2, 10, 3600]).collect()}
    total = sum(len(t.split(" ")) for s in inputs.SLICES for t, _ in s)
    assert all(r.kept_words + r.dropped_words == total for r in sweep.values())
    assert sweep[2].emissions == len(inputs.CHANGELOG)
    assert sweep[3600].dropped_words == 0
    kept = [sweep[d].kept_words for d in sorted(sweep)]
    assert kept == sorted(kept)


def test_overcount(spark):
    recs = inputs.archive_df(spark, inputs.slice_rows())
    rows = {r.word: (r.true_count, r.logged_sum, r.emissions, r.overcount)
            for r in replay.overcount_reconciliation(recs).collect()}
    assert rows["a"] == (3, 5, 2, 2)
    assert rows["d"] == (2, 3, 2, 1)


def test_deduplicated_input_gives_the_same_changelog(spark):
    from wordtide.sources.records import first_landings as firsts
    recs = inputs.archive_df(spark, inputs.slice_rows())
    with_copies = recs.unionByName(recs.where(F.col("offset") == 0).withColumn("landed_at", F.lit(inputs.landing(4))))
    assert _log(replay.changelog(with_copies)) == inputs.CHANGELOG
    assert _log(replay.changelog(firsts(with_copies), deduplicated=True)) == inputs.CHANGELOG
