"""Frequent-word and distinct-word estimates against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from wordtide import jobs
from wordtide.operators import sketches
from wordtide.operators.sketches import top_words


def _check_top(words, est, k, eps):
    true = Counter(words)
    n = len(words)
    assert len(est) == min(k, len(true))
    for w, c in est.items():
        assert true[w] - eps * n <= c <= true[w], w
    kth = sorted(true.values(), reverse=True)[min(k, len(true)) - 1]
    for w, c in true.items():
        if c > kth + 2 * eps * n:
            assert w in est, w


def test_top_words_bound_with_few_counters(spark):
    rnd = random.Random(7)
    # Heavy-tailed made-up vocabulary, with empty and odd words among them.
    vocab = ["the", "", "a\u0000b", "\U0001F600", "The"] + [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    words = rnd.choices(vocab, weights, k=60000)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    est = {r.word: r.est_count for r in top_words(df, k=20, counters=50).collect()}
    _check_top(words, est, 20, 1 / 51)


def test_top_words_exact_when_counters_suffice(spark):
    words = ["x"] * 5 + ["y"] * 3 + [""] * 2 + ["z"]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = sorted((r.word, r.est_count) for r in top_words(df, k=3).collect())
    assert got == [("", 2), ("x", 5), ("y", 3)]


def test_many_rare_words_still_fill_the_list(spark):
    df = spark.range(40_000).selectExpr("concat('w', id) AS word").repartition(4)
    assert top_words(df, k=100).count() == 100
    assert top_words(df, k=3000).count() == 3000


def test_top_words_on_archive(spark, sf001):
    from wordtide import jobs
    from wordtide.operators.words import words_of
    words = [r.word for r in words_of(jobs.subscribed(spark, sf001), keep=()).collect()]
    est = {r.word: r.est_count for r in jobs.approx_top_words(spark, sf001).collect()}
    _check_top(words, est, 100, 0.001)


def test_summary_function_runs_without_the_package(tmp_path):
    """Python workers may not have this package; the per-task function must travel by value."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from wordtide.operators.sketches import _summaries

    blob = tmp_path / "fn.pkl"
    blob.write_bytes(cloudpickle.dumps(_summaries(2)))
    script = (
        "import pickle, pyarrow as pa\n"
        f"fn = pickle.loads(open({str(blob)!r}, 'rb').read())\n"
        "out = list(fn(iter([pa.record_batch({'word': pa.array(['a', 'a', 'b', 'c', 'a'])})])))\n"
        "print(sorted(zip(out[0].column(0).to_pylist(), out[0].column(1).to_pylist())))\n"
    )
    res = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True,
                         env={"PATH": "/usr/bin:/bin"})
    assert res.returncode == 0, res.stderr
    assert res.stdout.strip() in ("[('a', 2), ('b', 0)]", "[('a', 2), ('c', 0)]")


def test_distinct_in_many_small_minutes(spark):
    from wordtide.operators.sketches import distinct_words_per_minute

    df = spark.range(2000).selectExpr("id % 18 + 2 AS n", "timestamp_seconds(id * 60) AS timestamp", "id").selectExpr(
        "timestamp", "n", "explode(transform(sequence(1, n), i -> concat(id, '-', i))) AS word")
    exact = df.groupBy("timestamp").agg({"n": "max"}).toDF("minute", "n")
    assert distinct_words_per_minute(df).join(exact, "minute").where("est_distinct != n").isEmpty()


def test_distinct_per_minute_within_five_percent(spark):
    import datetime as dt

    from wordtide.operators.sketches import distinct_words_per_minute

    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, exact = [], {}
    # Made-up words: minute m draws from a vocabulary of size 3**m (1 to 6561 words).
    for m in range(9):
        vocab = [f"m{m}w{i}" for i in range(3 ** m)] + ["", "The", "the"]
        words = [rnd.choice(vocab) for _ in range(4 * len(vocab))]
        exact[m] = len(set(words))
        rows += [(w, base + dt.timedelta(minutes=m, seconds=rnd.randrange(60))) for w in words]
    df = spark.createDataFrame(rows, "word string, timestamp timestamp").repartition(4)
    got = {int((r.minute.replace(tzinfo=dt.timezone.utc) - base).total_seconds() // 60): r.est_distinct
           for r in distinct_words_per_minute(df).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items()), (got, exact)


def test_delay_quantiles_from_stored_hours(spark, sf001, tmp_path):
    """Any range of hours is answered from the sketches within their rank error."""
    jobs.arrival_delay_quantiles(spark, sf001, str(tmp_path / "s"))
    stored = spark.read.parquet(str(tmp_path / "s"))
    delays = defaultdict(list)
    first = {}
    for r in jobs.archive_records(spark, sf001).select("topic", "partition", "offset", "landed_at", "timestamp").collect():
        first[r[:3]] = min(first.get(r[:3], r[3:]), r[3:])
    for (topic, *_), (landed, sent) in first.items():
        delays[topic, landed.replace(minute=0, second=0, microsecond=0)].append(round((landed - sent).total_seconds() * 1000))
    hours = sorted({h for _, h in delays})
    for some in (hours, hours[1:3]):
        found = sketches.delay_quantiles(stored.where(stored.hour.isin(some)), (0.1, 0.5, 0.99)).collect()
        for r in found:
            own = sorted(d for (t, h), ds in delays.items() if t == r.topic and h in some for d in ds)
            low, high = bisect_left(own, r.delay_ms) / len(own), bisect_right(own, r.delay_ms) / len(own)
            assert r.records == len(own) and low - 0.01 <= r.quantile <= high + 0.01
        assert len(found) == 3 * len({t for t, h in delays if h in some})


def test_vocabulary_overlap_near_exact_sets(spark, sf001):
    words = defaultdict(set)
    for r in jobs.explode_words(spark, sf001).select("word", "timestamp").distinct().collect():
        words[r.timestamp.replace(minute=0, second=0, microsecond=0)].add(r.word)
    found = jobs.vocabulary_overlap(spark, sf001).collect()
    assert {r.hour for r in found} == {h for h in words if h - timedelta(hours=1) in words}
    for r in found:
        now, before = words[r.hour], words[r.hour - timedelta(hours=1)]
        exact = (len(now), len(now & before), len(now - before), len(before - now))
        assert all(abs(a - b) <= 0.03 * len(now | before) for a, b in zip((r.words, r.shared, r.new, r.gone), exact, strict=True))
