"""Toxic passages: maximum-scoring segments of token log-odds.

Every word carries the log-odds of toxic against clean documents. Its Dirichlet
prior comes from the documents that hold a word with the same beginning, so rare
inflections inherit what their stem shows. Words that speak for neither side cost
a little, and one linear scan per text (Ruzzo and Tompa) finds all segments that
no extension improves. The scores of chance segments follow an extreme-value
distribution; segments are summed by how far they exceed it for the text's
length, and a logistic curve turns that sum into a probability.

The model is fitted on at most ``max_labelled`` labelled documents, chosen by a
hash of their id; scoring reads every text completely.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.text import batches, release_memory

WORD = re.compile(r"[^\W_]+")
STEM = 5
# Weights of the stem's and of the whole sample's share in a word's log-odds, in documents.
STEM_PRIOR, BASE_PRIOR = 4.0, 10.0
# What a word without any toxic leaning costs a segment.
NEUTRAL = 0.05
# Words count once their log-odds exceed this.
LEANING = 1.5

Counts = dict[str, tuple[int, int]]


def segments(marks: Iterable[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``marks`` are positions and scores of the words that score above zero, in
    order; each word between them scores ``-neutral``. Every segment remembers the
    nearest earlier one that starts from a lower sum, so the search for it skips
    those in between and the whole scan is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum at the end, nearest lower
    total, seen = 0.0, 0
    for at, score in marks:
        before = total - neutral * (at - seen)
        total, seen = before + score, at + 1
        first, low, last, high = at, before, at, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, last, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the toxic-leaning words and stems, the chance law and the logistic curve."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    location: float
    intercept: float
    slope: float

    def marks(self, words: list[str]) -> list[tuple[int, float]]:
        score, stem = self.words.get, self.stems
        out = []
        for i, w in enumerate(words):
            s = score(w)
            if s is None:
                s = stem.get(w[:STEM], 0.0) if len(w) > STEM else 0.0
            if s > 0:
                out.append((i, s))
        return out

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Segments beyond chance as (first word, last word, excess over the chance law)."""
        chance = self.location + math.log(max(len(words), 1))
        return [(a, b, excess) for a, b, s in segments(self.marks(words)) if (excess := self.decay * s - chance) > 0]

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * math.log1p(evidence)))))


def _log_odds(toxic: float, clean: float, stem: tuple[float, float], base: float) -> float:
    share = (stem[0] + BASE_PRIOR * base) / (stem[0] + stem[1] + BASE_PRIOR)
    share = (toxic + STEM_PRIOR * share) / (toxic + clean + STEM_PRIOR)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return math.log(share / (1 - share)) - math.log(base / (1 - base))


def _held_out_marks(text: str, toxic: int, words: Counts, stems: Counts, base: float) -> tuple[int, list[tuple[int, float]]]:
    """A training text's marks, by the counts of all other texts."""
    out, found = [], WORD.findall(text.lower())
    own, nothing = (toxic, 1 - toxic), (0, 0)
    known: dict[str, float] = {}
    for i, w in enumerate(found):
        if w not in known:
            t, c = words.get(w, own)
            st, sc = stems.get(w[:STEM], own)
            known[w] = _log_odds(max(t - own[0], 0), max(c - own[1], 0), (max(st - own[0], 0), max(sc - own[1], 0)), base) \
                if (t, c) != nothing else 0.0
        if known[w] > LEANING:
            out.append((i, known[w]))
    return len(found), out


def _chance_law(lengths: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Decay and location (log K) of the best segment's score in clean texts, by the method of moments."""
    hit = best > 0
    if hit.sum() < 10:
        return 1.0, 0.0
    decay = min(2.0, max(0.2, math.pi / math.sqrt(6) / max(float(best[hit].std()), 1e-3)))
    return decay, float(np.mean(decay * best[hit] - np.log(lengths[hit])) - np.euler_gamma)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a weak prior; the slope is never negative."""
    a, b = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p)
        g = np.array([np.sum(y - p) - 0.01 * a, np.sum((y - p) * x) - 0.01 * b])
        h = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(max(b, 0.0))


def _document_counts(sample: DataFrame, stem: bool, among: Column | str = "t > 0") -> Counts:
    """Toxic and clean documents per word (or stem), by default for those in any toxic document."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    if stem:
        words = F.transform(words, lambda w: F.substring(w, 1, STEM))
    rows = (sample.select("toxic", F.explode(F.array_distinct(words)).alias("w")).groupBy("w")
            .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where(among))
    return {r.w: (int(r.t), int(r.c)) for r in rows.toLocalIterator()}


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the ``docs`` that ``labels`` marks 1 (toxic) or 0 by id.

    Rows with another or no label, or without an id, are left out; an id with
    both labels counts as toxic. Of more than ``max_labelled`` ids those with the
    lowest hashes are taken, so that they can be sent to the documents. Without
    both kinds of labels every text gets the same probability.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint())
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n or toxic in (0, n):
        return ToxicityModel({}, {}, 1.0, 0.0, 5.0 if toxic else -5.0, 0.0)
    base = toxic / n
    words, stems = _document_counts(sample, False), _document_counts(sample, True)
    shared = sample.sparkSession.sparkContext.broadcast((words, stems))

    def held_out(parts):
        for frame in parts:
            rows = [_held_out_marks(t, y, *shared.value, base) for t, y in zip(frame["text"], frame["toxic"], strict=True)]
            yield pd.DataFrame({"toxic": frame["toxic"], "length": [max(k, 1) for k, _ in rows],
                                "scores": [[s for _, _, s in segments(m)] for _, m in rows]})

    found = sample.mapInPandas(held_out, "toxic int, length long, scores array<double>").toPandas()
    lengths, y = found["length"].to_numpy(float), found["toxic"].to_numpy(float)
    best = np.array([max(s, default=0.0) for s in found["scores"]])
    decay, location = _chance_law(lengths[y == 0], best[y == 0])
    evidence = np.array([sum(max(0.0, decay * s - location - math.log(k)) for s in scores)
                         for scores, k in zip(found["scores"], lengths, strict=True)])
    intercept, slope = _logistic(np.log1p(evidence), y)
    nothing = (0, 0)
    odds = {w: _log_odds(t, c, stems.get(w[:STEM], nothing), base) for w, (t, c) in words.items()}
    roots = {s: _log_odds(0, 0, tc, base) for s, tc in stems.items()}
    roots = {s: v for s, v in roots.items() if v > LEANING}
    # A word that doesn't lean itself stays listed if its stem does, so that it isn't scored by the stem.
    if roots:
        odds |= dict.fromkeys(_document_counts(sample, False, (F.col("t") == 0) & F.substring("w", 1, STEM).isin(list(roots))), 0.0)
    odds = {w: v if v > LEANING else 0.0 for w, v in odds.items() if v > LEANING or w[:STEM] in roots}
    shared.unpersist()
    return ToxicityModel(odds, roots, decay, location, intercept, slope)


def scorer(spark, model: ToxicityModel) -> Callable:
    """A column function: text to ``score`` (0 to 1) and ``passages`` (first word, last word, excess)."""
    shared = spark.sparkContext.broadcast(model)

    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for series in parts:
            scores, passages = [], []
            for _, texts in batches(series.tolist()):
                for t in texts:
                    found = m.passages(WORD.findall(t.lower()))
                    scores.append(m.probability(sum(e for _, _, e in found)))
                    passages.append([{"first": a, "last": b, "excess": e} for a, b, e in found])
            yield pd.DataFrame({"score": scores, "passages": passages})
        release_memory()

    return F.pandas_udf(score, "score double, passages array<struct<first:int,last:int,excess:double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``out``: ``score`` and the toxic ``passages`` as word positions.

    A null or empty text has no passages and the score of a text without evidence.
    A column already named ``out`` is replaced.
    """
    return docs.withColumn(out, scorer(docs.sparkSession, model)(F.col(text_col)))
