"""Near-duplicate texts: Jaccard join on word shingles by chosen paths.

Each distinct text becomes a set of five-word shingles and a short MinHash
embedding of it. Every run walks down a tree: a node samples one coordinate of
the embedding, and texts that share its value go to the same child. A path ends
where few texts are left; those are compared with one another. Texts of
similarity s meet in a run with probability s to the power of the path's length,
and runs repeat until the wanted share of pairs at the threshold has met.

The tree is walked with grouped counts and joins, one level at a time, so a
passage that a third of all texts share only deepens their paths. Texts that are
still crowded at the last level meet anew by the values of their embeddings that
fewest of them share: two texts that agree in ``a`` of ``n`` coordinates have one
in common among the ``n - a + 1`` rarest of each, whatever else they share with
all others. Texts that many hold even there are dealt into blocks, and each pair of
blocks that may hold a link is compared once, in full: their links are counted
where they are found, and only those leave a task that connect the same texts.
All links are checked on the complete shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wordtide.llm.components import connected_components
from wordtide.llm.text import batches, mix, release_memory, shingle_hashes

COORDINATES = 64
DEPTH = 3
# A link is checked if the embeddings agree to the threshold less three standard errors.
SLACK = 3.0
# Crowded texts compared as one side of a pair of blocks, and the bytes of their shingle sets.
BLOCK, BLOCK_BYTES = 512, 4 << 20
# Shingles counted at a time in such a comparison.
COLUMNS = 4096


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which pairs at the threshold have met with probability ``recall``, even on the longest paths."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH)))


def _embedder(width: int, runs: int):
    rng = np.random.default_rng(20240229)
    factors = rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
    sampled = np.stack([rng.permutation(COORDINATES)[:DEPTH] for _ in range(runs)])

    def embed(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in parts:
            sketches, paths = [], []
            for _, texts in batches(series.tolist()):
                hashes, offsets = shingle_hashes(texts, width)
                full = np.flatnonzero(np.diff(offsets))
                least = np.empty((len(full), COORDINATES), np.uint32)
                for j, factor in enumerate(factors if len(full) else ()):
                    least[:, j] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), offsets[full])
                keys = np.arange(1, runs + 1, dtype=np.uint64)[None, :]
                levels = []
                for level in range(DEPTH):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, sampled[:, level]])
                    levels.append(keys.view(np.int64))
                path = np.stack(levels, axis=2) if len(full) else None
                row = dict(zip(full.tolist(), range(len(full)), strict=True))
                sketches += [least[row[i]].tobytes() if i in row else None for i in range(len(texts))]
                paths += [path[row[i]].ravel() if i in row else None for i in range(len(texts))]
            yield pd.DataFrame({"sketch": sketches, "paths": paths})
        release_memory()

    return F.pandas_udf(embed, "sketch binary, paths array<bigint>")


def least_agreement(threshold: float) -> float:
    """The share of equal coordinates from which a link is checked."""
    return threshold - SLACK * math.sqrt(threshold * (1 - threshold) / COORDINATES)


def _comparer(threshold: float):
    least_share = least_agreement(threshold)

    def links(members: pd.Series) -> pd.Series:
        """All links of each bucket that pass the filter."""
        out = []
        for group in members:
            group = sorted({m["key"]: m["sketch"] for m in group}.items())
            ids = [k for k, _ in group]
            sketch = np.frombuffer(b"".join(s for _, s in group), np.uint32).reshape(len(ids), COORDINATES)
            share = np.stack([(sketch == s).mean(axis=1) for s in sketch])
            found = np.argwhere(np.triu(share >= least_share, 1)).tolist()
            out.append([{"u": ids[i], "v": ids[j]} for i, j in found])
        return pd.Series(out)

    return F.pandas_udf(links, "array<struct<u:bigint,v:bigint>>")


def _shared(rows: DataFrame, level: str) -> DataFrame:
    """The rows whose path at ``level`` holds other texts too, with their number."""
    sizes = rows.groupBy(level).agg(F.count("*").alias("size")).where("size > 1")
    return rows.drop("size").join(sizes, level)


def _rarest(sketches: DataFrame, threshold: float) -> DataFrame:
    """``key``, ``rare``: of each text's coordinates those that fewest of the texts share, enough to hold one of any link's."""
    values = sketches.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
        lambda j: F.xxhash64(j, F.substring("sketch", j * 4 + 1, F.lit(4))))).alias("rare")).checkpoint()
    kept = COORDINATES - math.ceil(least_agreement(threshold) * COORDINATES) + 1
    # Values of a single text are its rarest and lead nowhere: they only take up places.
    ranked = (values.join(values.groupBy("rare").agg(F.count("*").alias("size")).where("size > 1"), "rare")
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("size", "rare"))).alias("values")))
    places = F.greatest(F.lit(0), F.size("values") - (COORDINATES - kept))
    return ranked.select("key", F.explode(F.slice("values", 1, places)).alias("v")).select("key", "v.rare")


def _buckets(paths: DataFrame, sketches: DataFrame, threshold: float, bucket: int) -> tuple[DataFrame, DataFrame]:
    """``bucket``, ``key``: texts to compare with one another, at most ``bucket`` in each.

    The second table holds the larger groups: ``rare``, ``key`` and their ``size``.
    """
    first = _shared(paths, "p1").checkpoint()
    second = _shared(first.where(F.col("size") > bucket), "p2").checkpoint()
    third = _shared(second.where(F.col("size") > bucket), "p3").checkpoint()
    crowded = third.where(F.col("size") > bucket).select("key").distinct()
    fourth = _shared(_rarest(sketches.join(crowded, "key", "left_semi"), threshold), "rare").checkpoint()
    ends = [rows.where(F.col("size") <= bucket).select(F.col(p).alias("bucket"), "key")
            for rows, p in ((first, "p1"), (second, "p2"), (third, "p3"), (fourth, "rare"))]
    return reduce(DataFrame.unionByName, ends), fourth.where(F.col("size") > bucket)


def _blocks(crowded: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each crowded text with its set and ``block``, and the pairs of blocks (``a`` <= ``b``) that share a group.

    A text lies in one block only, with others of its largest group, so two texts
    meet once however many groups they share.
    """
    homes = crowded.groupBy("key").agg(F.max(F.struct("size", "rare")).alias("home")).select("key", "home.rare").join(sets, "key")
    parts = homes.groupBy("rare").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum(F.octet_length("s")) / BLOCK_BYTES)).alias("parts"))
    placed = homes.join(parts, "rare").select(
        "key", "s", F.xxhash64("rare", F.pmod(F.xxhash64("key", "rare"), "parts")).alias("block")).checkpoint()
    met = crowded.select("rare", "key").join(placed.select("key", "block"), "key").select("rare", "block").distinct()
    pairs = (met.withColumnRenamed("block", "a").join(met.withColumnRenamed("block", "b"), "rare")
             .where("a <= b").select("a", "b").distinct().checkpoint())
    return placed, pairs


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right``; only values of both sides are counted."""
    def cells(sets, shared):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        held = np.isin(values, shared)
        columns, rows = np.searchsorted(shared, values[held]), rows[held]
        order = np.argsort(columns, kind="stable")
        return rows[order], columns[order]

    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides, both = [(len(s), *cells(s, shared)) for s in (left, right)], np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        holds = []
        for n, rows, columns in sides:
            i, j = np.searchsorted(columns, (start, start + COLUMNS))
            held = np.zeros((n, min(COLUMNS, len(shared) - start)), np.float32)
            held[rows[i:j], columns[i:j] - start] = 1
            holds.append(held)
        both += holds[0] @ holds[1].T
    return both.astype(float)


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of a symmetric matrix that connect what all its links connect."""
    out, new = [], near.any(axis=1)
    while new.any():
        reached = np.array([new.argmax()])
        while len(reached):
            new[reached] = False
            ahead = np.flatnonzero(near[reached].any(axis=0) & new)
            out += zip(reached[near[np.ix_(reached, ahead)].argmax(axis=0)].tolist() if len(ahead) else [], ahead.tolist(), strict=True)
            reached = ahead
    return out


def _block_links(threshold: float):
    def links(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Per text the number of its links between two blocks (``v`` null), and links that connect the same texts."""
        rows = rows.sort_values(["block", "key"])
        keys, n = rows["key"].tolist(), int((rows["block"] == pair[0]).sum())
        sets = [np.frombuffer(s, np.uint32) for s in rows["s"]]
        sizes, similar = np.array([len(s) for s in sets]), np.zeros((len(sets), len(sets)))
        one, two = (slice(0, n), slice(n, None)) if pair[0] != pair[1] else (slice(None), slice(None))
        both = _overlaps(sets[one], sets[two])
        similar[one, two] = both / (sizes[one, None] + sizes[None, two] - both)
        similar = np.maximum(similar, similar.T)
        np.fill_diagonal(similar, 0)
        near = similar >= threshold
        counts, forest = near.sum(axis=1), _forest(near)
        linked = np.flatnonzero(counts).tolist()
        return pd.DataFrame({  # built by column: keys among nulls would lose their last digits as floats
            "u": [keys[i] for i in linked] + [min(keys[i], keys[j]) for i, j in forest],
            "v": pd.array([None] * len(linked) + [max(keys[i], keys[j]) for i, j in forest], "Int64"),
            "similarity": [None] * len(linked) + [similar[i, j] for i, j in forest],
            "n_links": [int(counts[i]) for i in linked] + [0] * len(forest)})

    return links


@F.pandas_udf(DoubleType())
def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / (len(a) + len(b) - both))
    return pd.Series(out, dtype=float)


def _shingle_set(width: int):
    def sets(series: pd.Series) -> pd.Series:
        out = []
        for _, texts in batches(series.tolist()):
            hashes, offsets = shingle_hashes(texts, width)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            out += [np.unique(short[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pd.Series(out)

    return F.pandas_udf(sets, "binary")


def _linked(texts: DataFrame, threshold: float, width: int, recall: float, bucket: int) -> tuple[DataFrame, DataFrame]:
    """Links that connect all similar texts (``u``, ``v``, ``similarity``), and of each linked text how many it has (``key``, ``n_links``)."""
    runs = runs_for(threshold, recall)
    embedded = (texts.select("key", _embedder(width, runs)("text").alias("e"))
                .select("key", "e.*").where("sketch IS NOT NULL").dropDuplicates(["key"]).checkpoint())
    paths = embedded.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.struct(*[F.get("paths", r * DEPTH + level).alias(f"p{level + 1}") for level in range(DEPTH)]),
    )).alias("p")).select("key", "p.*")
    buckets, crowded = _buckets(paths, embedded.select("key", "sketch"), threshold, bucket)
    together = (buckets.join(embedded.select("key", "sketch"), "key")
                .groupBy("bucket").agg(F.collect_list(F.struct("key", "sketch")).alias("members")))
    links = together.select(F.inline(_comparer(threshold)("members"))).distinct().checkpoint()
    linked = links.select(F.explode(F.array("u", "v")).alias("key")).unionByName(crowded.select("key")).distinct()
    # Copies are dropped before the join, so that a frequent text leaves each task once.
    sets = (texts.dropDuplicates(["key"]).join(linked, "key", "left_semi")
            .select("key", _shingle_set(width)("text").alias("s")).checkpoint())

    placed, pairs = _blocks(crowded, sets)
    in_blocks = (pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).join(placed, "block")
                 .groupBy("a", "b").applyInPandas(_block_links(threshold), "u long, v long, similarity double, n_links long").checkpoint())
    # What two blocks have counted is not counted again.
    at = [placed.select(F.col("key").alias(end), F.col("block").alias(f"{end}_block")) for end in ("u", "v")]
    apart = (links.join(at[0], "u", "left").join(at[1], "v", "left").join(
        pairs, (F.least("u_block", "v_block") == F.col("a")) & (F.greatest("u_block", "v_block") == F.col("b"))
        & F.col("u_block").isNotNull() & F.col("v_block").isNotNull(), "left_anti").select("u", "v"))
    checked = (apart.join(sets.select(F.col("key").alias("u"), F.col("s").alias("a")), "u")
               .join(sets.select(F.col("key").alias("v"), F.col("s").alias("b")), "v")
               .select("u", "v", _jaccard("a", "b").alias("similarity")).where(F.col("similarity") >= threshold).checkpoint())
    counts = (checked.select(F.explode(F.array("u", "v")).alias("key"), F.lit(1).cast("long").alias("n_links"))
              .unionByName(in_blocks.where("v IS NULL").select(F.col("u").alias("key"), "n_links"))
              .groupBy("key").agg(F.sum("n_links").alias("n_links")))
    return checked.unionByName(in_blocks.where("v IS NOT NULL").drop("n_links")), counts


def similar_texts(texts: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99,
                  bucket: int = 48) -> DataFrame:
    """``u``, ``v``, ``similarity``: checked links between distinct texts (columns ``key``, ``text``).

    Where more than ``bucket`` texts are alike, only links are returned that
    connect the same texts as all would, so links grow with the texts.
    """
    return _linked(texts, threshold, width, recall, bucket)[0]


def _classified(docs: DataFrame, threshold: float, width: int, recall: float, id_col: str, text_col: str, bucket: int = 48) -> DataFrame:
    """Per row its id and text key, with the class's first row (``head``: id and key) and the text's counts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    links, degree = _linked(keyed.select("key", "text"), threshold, width, recall, bucket)
    classes = connected_components(links.select("u", "v"))
    ids = keyed.select("id", "key").checkpoint()
    texts = (ids.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
             .join(classes.withColumnRenamed("node", "key"), "key", "left").join(degree, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    heads = texts.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("head"))
    return ids.join(texts.drop("id").join(heads, "component"), "key")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest id among all texts that links connect,
    ``n_links`` the number of different texts it is linked to, and ``n_copies``
    the number of rows with the same text. A null text counts as an empty one;
    texts without words are only grouped with equal texts. A class whose ids are
    all null has a null ``class_id``. An empty table gives an empty result.
    """
    return _classified(docs, threshold, width, recall, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("head.id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest id."""
    rows = _classified(docs, threshold, width, recall, id_col, text_col)
    kept = (rows.where(F.col("id").eqNullSafe(F.col("head.id")) & (F.col("key") == F.col("head.key")))
            .groupBy("id", "key").agg(F.count("*").alias("rows")).checkpoint())
    same = docs[id_col].eqNullSafe(F.col("k.id")) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col("k.key"))
    single = docs.join(kept.where("rows = 1").alias("k"), same, "left_semi")
    repeated = docs.join(kept.where("rows > 1").alias("k"), same, "left_semi").dropDuplicates([id_col, text_col])
    return single.unionByName(repeated)
