"""Producer files split into line messages."""

import datetime as dt

from wordtide.schemas import PRODUCER_FILE
from wordtide.sources.files import file_lines

T = dt.datetime(2026, 3, 2, 1, 0, tzinfo=dt.timezone.utc)


def test_line_rules(spark):
    # File bodies made up for the test.
    files = [
        (1, "p1", "t", "a\nb\n", T),            # final line feed adds no line
        (2, "p2", "t", "a\r\nb", T),            # CRLF, no final line end
        (3, "p3", "t", "﻿head\n\n  \n", T),  # BOM kept, blank and space lines kept
        (4, "p4", "t", "", T),                  # empty: no lines
        (5, "p5", "t", None, T),                # unreadable: no lines
        (6, "p6", "t", "x\r\r\n", T),           # only the CR before LF goes
        (7, "p7", "t", "\n", T),                # one blank line
        (8, "p8", "t", "a\nlast\r", T),         # a CR without LF stays
    ]
    df = spark.createDataFrame(files, PRODUCER_FILE)
    got = sorted((r.file_id, r.line_no, r.value) for r in file_lines(df).collect())
    assert got == [
        (1, 1, "a"), (1, 2, "b"),
        (2, 1, "a"), (2, 2, "b"),
        (3, 1, "﻿head"), (3, 2, ""), (3, 3, "  "),
        (6, 1, "x\r"),
        (7, 1, ""),
        (8, 1, "a"), (8, 2, "last\r"),
    ]


def test_text_files_match_producer_file_lines(spark, tmp_path):
    from wordtide.sources.files import text_file_messages

    # File body made up for the test.
    body = "one two\r\n\n   \nlast\r\rline\n"
    path = tmp_path / "outbox.txt"
    path.write_bytes(body.encode())
    got = [r.value for r in text_file_messages(spark, str(path), "t", T).collect()]
    rows = file_lines(spark.createDataFrame([(1, "p", "t", body, T)], PRODUCER_FILE)).orderBy("line_no")
    assert got == [r.value for r in rows.collect()]


def test_command_line_lists_jobs():
    from wordtide.__main__ import job_names
    names = job_names()
    assert "count_words" in names and "update_changelog" in names and "table" not in names


def test_kafka_subscription_options():
    from wordtide.sources.records import kafka_options
    opts = kafka_options("b1:9092,b2:9092", " chat-in-0 , chat-in-1,,", maxOffsetsPerTrigger="1000")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "chat-in-0,chat-in-1",
                    "maxOffsetsPerTrigger": "1000"}
    assert kafka_options("b", ["t"], "earliest")["startingOffsets"] == "earliest"
