"""Decoding, tokenizing and sink rules against small hand-built rows."""

import uuid

from hypothesis import given, settings, strategies as st
from wordtide.functions.text import decode_text, split_words


def java_split(s: str) -> list[str]:
    """Python model of Java's String.split(" "): drop trailing empty strings; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    ("a \n", ["a", "\n"]),
    ("The the the.", ["The", "the", "the."]),
    ("a b　c", ["a b　c"]),
    ("x \r\n", ["x", "\r\n"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "v string")
    got = [r.w for r in df.select(split_words("v").alias("w")).collect()]
    assert got == [w for _, w in CASES]


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(split_words("v").alias("w")).first().w is None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" a\t\n é", max_size=8), min_size=1, max_size=20))
def test_tokenizer_matches_java_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.w for r in df.select(split_words("v").alias("w")).collect()]
    assert got == [java_split(t) for t in texts]


def test_decode_replaces_maximal_subparts(spark):
    # Deliberately malformed byte strings, made up for the test.
    payloads = [b"a\xffb", b"\xed\xa0\x80", b"\xe2\x82A", b"\xf0\x9f\x98", b"plain", "café".encode(), b""]
    df = spark.createDataFrame([(p,) for p in payloads] + [(None,)], "v binary")
    got = [r.t for r in df.select(decode_text("v").alias("t")).collect()]
    assert got == [p.decode("utf-8", errors="replace") for p in payloads] + [None]


# Random payload bytes, made up for the test: ASCII letters, spaces, tabs, line ends,
# NUL, and bytes that start, continue or break UTF-8 sequences.
payload_bytes = st.lists(
    st.sampled_from([b"a", b"B", b" ", b"\t", b"\n", b"\r", b"\x00", b"\xc3\xa9", b"\xe2\x82", b"\xff",
                     b"\xed\xa0\x80", b"\xf0\x9f\x98\x80", b"\x80"]),
    max_size=10,
).map(b"".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(payload_bytes, min_size=1, max_size=20))
def test_decode_then_split_matches_python(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "v binary")
    got = [r.w for r in df.select(split_words(decode_text("v")).alias("w")).collect()]
    assert got == [java_split(p.decode("utf-8", errors="replace")) for p in payloads]
