"""Closed minutes and the state forecast on small archives; all text is made up for the tests."""

from tests import inputs
from wordtide.plans.forecast import state_sizes
from wordtide.sources.records import archive_stream
from wordtide.streaming import minutes

# Per landing, the messages (text, seconds after the base time).
LANDINGS = [[("a a b", 10), ("a", 59)], [("b", 30), ("c", 61)], [("a", 5), ("c", 62)], [("a", 7), ("d", 190)]]


def test_each_minute_is_stored_once_across_restarts(spark, tmp_path):
    inbox, table, ckpt = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    offset = 0
    for i, messages in enumerate(LANDINGS):
        rows = [("chat-in-0", 0, offset + k, None, text.encode(), inputs.at(s), 0, inputs.landing(i))
                for k, (text, s) in enumerate(messages)]
        offset += len(rows)
        inputs.archive_df(spark, rows).write.mode("append").parquet(inbox)
        minutes.start_minute_counts(archive_stream(spark, inbox), table, ckpt, trigger={"availableNow": True}).awaitTermination()
    stored = sorted((inputs.utc(r.minute), r.word, r.word_count) for r in minutes.read_minute_counts(spark, table).collect())
    # The last landing's "a" comes after its minute closed, and "d" is in a minute that is still open.
    assert stored == [(inputs.at(0), "a", 4), (inputs.at(0), "b", 2), (inputs.at(60), "c", 2)]


def test_state_holds_keys_until_the_watermark_reaches_them(spark):
    words = spark.createDataFrame(
        [(0, inputs.at(10), "a"), (0, inputs.at(10), "a"), (0, inputs.at(12), "b"), (10, inputs.at(14), "a"),
         (20, inputs.at(3), "late"), (30, inputs.at(14), "a"), (40, inputs.at(500), "c")],
        "batch long, timestamp timestamp, word string")
    found = {(r.delay_s, r.batch_start.second): (r.peak_keys, r.live_keys) for r in state_sizes(words, [2, 5]).collect()}
    assert found == {
        (2, 0): (2, 1), (2, 10): (2, 1), (2, 20): (1, 1), (2, 30): (1, 1), (2, 40): (2, 1),
        (5, 0): (2, 2), (5, 10): (3, 3), (5, 20): (3, 3), (5, 30): (3, 3), (5, 40): (4, 1),
    }


def test_state_of_an_empty_table(spark):
    assert state_sizes(spark.createDataFrame([], "batch long, timestamp timestamp, word string")).count() == 0
