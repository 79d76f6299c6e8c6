from pyspark.sql import functions as F

from tests.llm.rows import DOCS, odd_documents, prose
from wordtide.llm.fingerprint import K, S, anchors, fingerprint, likeness
from wordtide.llm.text import mix, run_hashes

import numpy as np


def chosen(text):
    """Closed syncmers by their definition, one run at a time."""
    data, out = text.encode(), []
    for i in range(len(data) - K + 1):
        run = np.frombuffer(data[i:i + K], np.uint8)
        inner = mix(run_hashes(run, S)).tolist()
        if min(inner) in (inner[0], inner[-1]):
            out.append((int(mix(run_hashes(run, K))[0]) >> 40).to_bytes(3, "little"))
    return list(dict.fromkeys(out))


def test_anchors_equal_the_definition():
    texts = [prose(1, 60), "", "short", prose(2, 90), "x" * 100, prose(3, 40)]
    for text, rows in zip(texts, anchors(texts), strict=True):
        assert len(rows) == 1 if text == "short" else [r.tobytes() for r in rows] == chosen(text)


def test_likeness_follows_shared_text(spark):
    a, b = prose(1, 400), prose(2, 400)
    rows = [(a, a), (a, a[:len(a) // 2] + b[:len(b) // 2]), (a, b), (a, f"{b[:300]} {a}"), ("", None), (a, "")]
    found = spark.createDataFrame(rows, "x string, y string").select(likeness(fingerprint(F.col("x")), fingerprint(F.col("y"))).alias("l"))
    same, half, none, moved, empty, one = (r.l for r in found.collect())
    assert same == empty == 1 and one == 0 and none < 0.05 and 0.4 < half < 0.6 and moved > 0.85


def test_odd_rows(spark):
    rows = spark.createDataFrame(odd_documents(), DOCS).select("text", fingerprint(F.col("text")).alias("f")).collect()
    assert all((r.f == "") == (not r.text) for r in rows)
    assert len({r.f for r in rows}) == len({r.text or "" for r in rows})
