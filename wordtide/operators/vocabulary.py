"""Reports on the vocabulary: words split by a typing slip, and words that belong together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wordtide.session import fresh_dir

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _gap_hashes(word: str) -> np.ndarray:
    """A hash of the word without its i-th character for each i, and last one of the whole word; linear in its length."""
    points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(points) + 1, _BASE)
    powers[0] = 1
    before = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * np.multiply.accumulate(powers)[:-1], out=before[1:])
    gaps = before[:-1] + (before[-1] - before[1:]) * _INVERSE
    return np.append(gaps, before[-1]).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def gap_hashes(words: pd.Series) -> pd.Series:
    return words.map(_gap_hashes)


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced character turns into each other.

    ``counts`` has ``word`` (each once, not null) and ``occurrences``. ``word`` is the more
    frequent of both, on a tie the first by code points. Words meet on hashes of
    what is left without one character, so each is compared only with its
    possible variants; only the pairs found fetch their texts, which are then
    compared in full. Words of any length cost as much as they are long.

    All joins are merge joins: Spark takes the exploded hashes for as small as the
    words they come from, and would send them whole to the driver to broadcast them.
    """
    spark, path = counts.sparkSession, fresh_dir(counts.sparkSession, "vocabulary")
    counts.select("word", "occurrences", F.xxhash64("word").alias("id")).write.parquet(path)
    words = spark.read.parquet(path)
    hashed = words.select("id", F.char_length("word").alias("length"), gap_hashes("word").alias("h"))
    gaps = hashed.select("id", "length", F.posexplode("h").alias("at", "h"))
    whole = gaps.where("at = length").select("h", F.col("id").alias("other"))
    gaps = gaps.where("at < length")
    twins = gaps.select("length", "at", "h", F.col("id").alias("other"))
    pairs = (gaps.select("id", "h").distinct().join(whole.hint("merge"), "h").select("id", "other")
             .unionByName(gaps.join(twins.hint("merge"), ["length", "at", "h"]).where("id < other").select("id", "other")).distinct())
    one, two = F.struct("word", "occurrences").alias("one"), F.struct("word", "occurrences").alias("two")
    found = (pairs.join(words.select("id", one).hint("merge"), "id").join(words.select(F.col("id").alias("other"), two).hint("merge"), "other")
             .where(F.levenshtein("one.word", "two.word", 1) == 1))
    first = (F.col("one.occurrences") > F.col("two.occurrences")) | (
        (F.col("one.occurrences") == F.col("two.occurrences")) & (F.col("one.word") < F.col("two.word")))
    ordered = found.select(F.when(first, F.col("one")).otherwise(F.col("two")).alias("w"), F.when(first, F.col("two")).otherwise(F.col("one")).alias("v"))
    return ordered.select("w.word", F.col("v.word").alias("variant"), "w.occurrences", F.col("v.occurrences").alias("variant_occurrences"))


def word_collocations(messages: DataFrame, min_occurrences: int = 5, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains, by the likelihood ratio.

    ``messages`` has ``words``, the words of each message in order. Texts are
    read once; the counts of first and second words are sums over the counted pairs.
    """
    n = F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("words", F.lit(1), n).alias("first_word"), F.slice("words", F.lit(2), n).alias("second_word"))
    pairs = messages.select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences"))
    firsts = pairs.groupBy("first_word").agg(F.sum("occurrences").alias("row"))
    seconds = pairs.groupBy("second_word").agg(F.sum("occurrences").alias("column"))
    total = pairs.agg(F.sum("occurrences").cast("double")).scalar()

    def cell(o, row, column):
        return F.when(o > 0, o * F.ln(o / (row * column / F.col("total")))).otherwise(0.0)

    o, row, column, whole = (F.col(c).cast("double") for c in ("occurrences", "row", "column", "total"))
    score = 2 * (cell(o, row, column) + cell(row - o, row, whole - column) + cell(column - o, whole - row, column)
                 + cell(whole - row - column + o, whole - row, whole - column))
    return (pairs.where(F.col("occurrences") >= min_occurrences).join(firsts, "first_word").join(seconds, "second_word")
            .withColumn("total", total)
            .select("first_word", "second_word", "occurrences", (row * column / whole).alias("expected"), score.alias("score"))
            .where((F.col("occurrences") > F.col("expected")) & (F.col("score") >= min_score)))
