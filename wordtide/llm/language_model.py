"""Log-probabilities of texts from a log-bilinear neural model.

Tokens are the words between white space, A-Z lower-cased, and one end per text.
The model predicts a token's class from the four tokens before it: the context's
vectors, weighted by position, are summed and compared with each class's vector.
Words with context vectors of their own grow in number with the corpus, as the
square root of its tokens. The most frequent words are also classes of their own to
predict; all others share one with the words of
the same ending, and within a class a word has its share of the corpus counts. A
word that the corpus lacks keeps the probability it has by counts alone, so the
probabilities of all words add up to one.

Training is noise-contrastive: each task runs over all its texts and learns to
tell their tokens from draws of the class frequencies, and the tasks' parameters
are averaged by their tokens. Texts in many small partitions are read by fewer tasks, as
one that sees few tokens learns little. Scoring normalises over all classes with one matrix
product per batch. Corpus counts cover every word: those of frequent words travel
to the tasks, whose number is bounded by the least count; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.text import batches, utf8
from wordtide.llm.vectors import ROWS, sum_rows

CONTEXT, DIMENSIONS = 4, 16
WORD_CLASSES, ENDING_CLASSES = 192, 62
# A word is sent to the tasks if it is at least this share of all tokens, so there are at most as many words as its inverse.
LISTED_SHARE = 1 / 2_000_000
NOISE, BATCH, RATE = 64, 2048, 0.1
SCORED = 512  # tokens whose scores for all classes fit a core's own cache
OWN_COUNT = 200  # a rarer word has its class's context vector
TASK_TOKENS = 1_000_000  # a training task reads about as many or more
BLOCK = 1024  # parameters sent as one row
COUNTED, TOGETHER = 1 << 22, 1 << 21  # characters of the texts that are counted and scored at once


def tokens(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in order, and how many each text has."""
    bare = (utf8(t).lower().strip() for t in texts)
    # The blank after a text's last word splits off an empty part, its end; a text without words is that part alone.
    parts = pc.ascii_split_whitespace(pa.array([t and t + b" " for t in bare], pa.string()))
    return parts.flatten().cast(pa.binary()), parts.value_lengths().to_numpy()


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (bytes; the end is empty) and its number ``n`` in the column ``text``."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in batches(chain.from_iterable(b.column(0).to_pylist() for b in parts), COUNTED):
            yield pa.record_batch(pc.value_counts(tokens(group)[0]).flatten(), ["token", "n"])

    return texts.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their class, context vector and log10 count, the classes of endings, and the size of each class."""

    words: dict[bytes, int]
    word_class: np.ndarray
    word_context: np.ndarray
    log_count: np.ndarray
    endings: dict[bytes, int]
    mass: np.ndarray
    total: int
    distinct: int

    @property
    def pad(self) -> int:
        return len(self.mass)

    @property
    def contexts(self) -> int:
        return int(max(self.pad, self.word_context.max())) + 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Context vectors in order with ``CONTEXT`` pads before each text, and of the tokens their places there, classes,
        listed words or -1, and bytes."""
        words, sizes = tokens(texts)
        found = words.dictionary_encode()  # each word is looked up once
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        number = np.fromiter(map(self.words.get, distinct, repeat(-1)), np.int64, len(distinct))
        classes, context = self.word_class[number], self.word_context[number]
        rest = np.flatnonzero(number < 0)
        other = len(self.mass) - 1
        classes[rest] = context[rest] = [self.endings.get(w[-2:], other) for w in distinct[rest]]
        each = found.indices.to_numpy()
        place = np.arange(len(words)) + CONTEXT * np.repeat(np.arange(1, len(texts) + 1), sizes)
        out = np.full(len(words) + CONTEXT * len(texts), self.pad, np.int64)
        out[place] = context[each]
        return out, place, classes[each], number[each], words


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = counts.where(F.col("n") >= total * LISTED_SHARE).orderBy(F.desc("n"), "token").toPandas()
    alone = min(WORD_CLASSES, len(listed))
    words = [bytes(w) for w in listed["token"]]
    ending = F.expr("substring(token, -2, 2)")
    others = counts.join(F.broadcast(counts.orderBy(F.desc("n"), "token").limit(alone).select("token")), "token", "left_anti")
    masses = others.groupBy(ending.alias("ending")).agg((F.sum("n") + 0.5 * F.count("*")).alias("mass"))
    top = [(bytes(r.ending), r.mass) for r in masses.orderBy(F.desc("mass"), "ending").limit(ENDING_CLASSES).collect()]
    rest = (masses.agg(F.sum("mass")).first()[0] or 0.0) - sum(m for _, m in top)
    endings = {e: alone + i for i, (e, _) in enumerate(top)}
    n = listed["n"].to_numpy(float)
    other = alone + len(top)
    classes = np.array([i if i < alone else endings.get(w[-2:], other) for i, w in enumerate(words)] + [other], np.int64)
    mass = np.concatenate((n[:alone] + 0.5, [m for _, m in top], [max(rest, 0.5)]))
    context = classes.copy()
    own = max(0, min(int((n >= OWN_COUNT).sum()) - alone, math.isqrt(total)))
    context[alone:alone + own] = len(mass) + 1 + np.arange(own)
    return Vocabulary({w: i for i, w in enumerate(words)}, classes, context, np.log10(np.append(n, 0) + 0.5), endings, mass, total, distinct)


def nearby(vectors: np.ndarray, i: int) -> np.ndarray:
    """Of the vectors that lie before each place, those ``i`` before the nearest."""
    return vectors[CONTEXT - 1 - i:len(vectors) - i]


class LogBilinear:
    """Context vectors, position weights, class vectors and biases, with one accumulated square per parameter."""

    def __init__(self, mass: np.ndarray, contexts: int):
        rng = np.random.default_rng(7)
        k = len(mass)
        self.share = (mass / mass.sum()).astype(np.float32)
        self.context = rng.normal(0, 0.3, (contexts, DIMENSIONS)).astype(np.float32)
        self.position = np.ones((CONTEXT, DIMENSIONS), np.float32)
        self.output = rng.normal(0, 0.1, (k, DIMENSIONS)).astype(np.float32)
        self.bias = np.log(self.share)
        self.squares = [np.full(p.shape, 0.1, np.float32) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.position, self.output, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for p in self.parameters():
            p[...] = flat[at:at + p.size].reshape(p.shape)
            at += p.size

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        """The weighted sums of every ``CONTEXT`` vectors that lie together."""
        total = nearby(vectors, 0) * self.position[0]
        for i in range(1, CONTEXT):
            total += nearby(vectors, i) * self.position[i]
        return total

    def learn(self, context: np.ndarray, place: np.ndarray, classes: np.ndarray, rng: np.random.Generator) -> None:
        """One noise-contrastive step per ``BATCH`` tokens; the noise draws are shared within a step."""
        columns, number, k = np.arange(DIMENSIONS), np.zeros(len(self.context), np.int64), len(self.share)
        drawn, up_to = np.log(NOISE * self.share), np.cumsum(self.share / self.share.sum(dtype=np.float64))
        up_to /= up_to[-1]

        def gather(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
            return np.bincount((index[:, None] * DIMENSIONS + columns).ravel(), rows.ravel(), size * DIMENSIONS).reshape(size, -1)

        for start in range(0, len(place), BATCH):
            at, target = place[start:start + BATCH], classes[start:start + BATCH]
            noise = up_to.searchsorted(rng.random(NOISE), side="right")
            # Neighbouring tokens share their context, so each of its vectors is read and changed once.
            before, at = context[at[0] - CONTEXT:at[-1]], at - at[0]
            vectors = self.context.take(before, axis=0)
            hidden = self.hidden(vectors).take(at, axis=0)
            own, other, offset = self.output.take(target, axis=0), self.output[noise], self.bias - drawn
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) + offset[target]))
            # In place and with rows that lie together, as these are the step's largest arrays.
            down = hidden @ np.ascontiguousarray(other.T)
            down += offset[noise]
            np.exp(np.negative(down, out=down), out=down)
            down += 1
            np.divide(-1, down, out=down)
            back = np.zeros((len(before) - CONTEXT + 1, DIMENSIONS), np.float32)
            back[at] = up[:, None] * own + down @ other

            output = gather(target, up[:, None] * hidden, k) + gather(noise, down.T @ hidden, k)
            bias = np.bincount(target, up, k) + np.bincount(noise, down.sum(axis=0), k)
            position = np.array([np.einsum("ij,ij->j", nearby(vectors, i), back) for i in range(CONTEXT)])
            change = np.zeros_like(vectors)
            for i in range(CONTEXT):
                nearby(change, i)[...] += self.position[i] * back
            # Only the vectors in use change, so a step costs the same however many there are.
            used = np.flatnonzero(np.bincount(before, minlength=len(number)))
            number[used] = np.arange(len(used))
            changes = gather(number[before], change, len(used)), position, output, bias
            for p, s, g, rows in zip(self.parameters(), self.squares, changes, (used, ..., ..., ...), strict=True):
                g = (g / len(at)).astype(np.float32) * 100
                squares = s[rows] + g * g
                s[rows] = squares
                p[rows] += RATE * g / np.sqrt(squares)

    def log_probabilities(self, context: np.ndarray, place: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's class, normalised over all classes."""
        out = np.empty(len(place), np.float32)
        weights, bias = np.ascontiguousarray(self.output.T), self.bias
        scores, ones = np.empty((SCORED, len(bias)), np.float32), np.ones(len(bias), np.float32)
        for start in range(0, len(place), SCORED):
            at, own = place[start:start + SCORED], classes[start:start + SCORED]
            hidden = self.hidden(self.context.take(context[at[0] - CONTEXT:at[-1]], axis=0)).take(at - at[0], axis=0)
            some = np.matmul(hidden, weights, out=scores[:len(at)])
            some += bias
            true, top = some[np.arange(len(at)), own], 0
            if some.max(initial=0) > 60 or true.min(initial=0) < -60:  # exponentials might leave the range of single precision
                top = some.max(axis=1)
                some -= top[:, None]
            np.exp(some, out=some)
            out[start:start + SCORED] = true - top - np.log(some @ ones)
        return out


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    network: LogBilinear
    counts: DataFrame


def fit(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Counts and the network's parameters from all rows of ``texts``; null texts are empty, and an empty table is allowed."""
    texts = texts.select(F.col(text_col).alias("text"))
    counts = count_tokens(texts).checkpoint()
    vocabulary = build_vocabulary(counts)
    start = LogBilinear(vocabulary.mass, vocabulary.contexts)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, network = shared.value
        own, rng, n = LogBilinear(words.mass, words.contexts), np.random.default_rng(11), 0
        own.load(network.flat())
        for frame in parts:
            for _, group in batches(frame["text"].tolist()):
                context, place, classes, _, _ = words.encode(group)
                own.learn(context, place, classes, rng)
                n += len(place)
        flat = np.append(own.flat().astype(float) * n, n)
        blocks = np.pad(flat, (0, -len(flat) % BLOCK)).reshape(-1, BLOCK)
        yield pd.DataFrame({"i": np.arange(len(blocks)), "sums": list(blocks)})

    if vocabulary.total:
        sums = sum_rows(texts.coalesce(-(-vocabulary.total // TASK_TOKENS)).mapInPandas(learn, ROWS), BLOCK).ravel()
        size = len(start.flat())
        start.load(sums[:size] / sums[size])
    shared.unpersist()
    return LanguageModel(vocabulary, start, counts)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, ``base_score`` by
    counts alone. ``n_known`` tokens occur in the training texts. A null or empty
    text is only its end.
    """
    words = model.vocabulary
    total = words.total + 0.5 * (words.distinct + 1)
    space = float(np.log10(total))
    seen = float(np.log10(1 - 0.5 / total)) if words.total else 0.0
    shared = docs.sparkSession.sparkContext.broadcast((words, model.network))

    def parts_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, network = shared.value
        class_mass = np.log10(v.mass)
        for b in parts:
            for start, group in batches(b.column(1).to_pylist(), TOGETHER):
                context, place, classes, listed, words = v.encode(group)
                ends = np.flatnonzero(np.diff(place, append=place[-1] + CONTEXT + 1) > 1) + 1
                starts = np.concatenate(([0], ends[:-1]))
                term = network.log_probabilities(context, place, classes) / np.log(10) - class_mass[classes] + seen
                known = listed >= 0
                count = np.where(known, v.log_count[listed], 0.0)
                rare = np.flatnonzero(~known)
                cuts = pa.array(np.searchsorted(rare, np.append(starts, len(words))), pa.int32())
                yield pa.record_batch({
                    "id": b.column(0).slice(start, len(group)), "n_tokens": ends - starts,
                    "n_known": np.add.reduceat(known.astype(np.int64), starts), "base_score": np.add.reduceat(count, starts),
                    "score": np.add.reduceat(np.where(known, term + count, 0.0), starts),
                    "rare": pa.ListArray.from_arrays(cuts, words.take(pa.array(rare))),
                    "terms": pa.ListArray.from_arrays(cuts, pa.array(term[rare].astype(np.float32)))})

    kind = docs.schema[id_col].dataType.simpleString()
    listed = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(parts_of, f"id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                    "rare array<binary>, terms array<float>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    counts = (model.counts.where(F.col("n") < words.total * LISTED_SHARE)
              .select(F.xxhash64("token").alias("token"), "n"))
    log_count: Column = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = (listed.select("row", F.explode(F.arrays_zip("rare", "terms")).alias("t"))
            .select("row", F.xxhash64("t.rare").alias("token"), F.col("t.terms").alias("term"))
            .join(counts, "token", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(log_count).alias("base"),
                 F.sum(F.when(F.col("n").isNull(), log_count - space).otherwise(log_count + F.col("term"))).alias("more")))
    return listed.drop("rare", "terms").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
