"""The streaming job itself, fed slice by slice from small files built here."""

import tempfile
from collections import Counter
from dataclasses import replace

from tests import inputs
from wordtide.schemas import ARCHIVED_RECORD


def _emitted(spark, sink):
    return sorted(Counter((r.word, r.word_count) for r in spark.read.parquet(sink).collect()).elements())


def _expected(log):
    return sorted((w, n) for _, w, _, n in log)


def _batch(spark):
    # Rows made up for the test: one storable, one too long for the sink.
    return spark.createDataFrame([("a", inputs.at(10), 2), ("x" * 46, inputs.at(10), 1)], "word string, timestamp timestamp, word_count long")


def test_archive_merge_with_many_partitions_and_numeric_topics(spark, tmp_path):
    from wordtide.streaming.archive_merge import LandingMerge, read_record_table

    def landing(n, first):
        return spark.range(n).selectExpr(
            "'007' AS topic", "cast(id AS int) AS partition", f"{first} AS offset", "cast(null AS binary) AS key",
            "cast('m' AS binary) AS value", "timestamp_seconds(0) AS timestamp", "0 AS timestampType", f"timestamp_seconds({first}) AS landed_at")

    merge = LandingMerge(f"{tmp_path}/table")
    for batch in (landing(2000, 1), landing(2000, 1), landing(1000, 2)):
        merge(batch.select([batch[f.name].cast(f.dataType) for f in ARCHIVED_RECORD]), 0)
    stored = read_record_table(spark, f"{tmp_path}/table")
    assert stored.count() == 3000 and {r.topic for r in stored.select("topic").distinct().collect()} == {"007"}


def test_a_small_landing_adds_one_file_a_topic(spark, tmp_path):
    from wordtide.streaming.archive_merge import LandingMerge, read_record_table

    rows = [(t, i % 4, i, None, b"a", inputs.at(i), 0, inputs.landing(0)) for t in ("t", "u") for i in range(200)]
    LandingMerge(f"{tmp_path}/table")(inputs.archive_df(spark, rows), 0)
    assert len(read_record_table(spark, f"{tmp_path}/table").inputFiles()) == 2
