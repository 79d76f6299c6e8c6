"""Near-duplicate embeddings: all pairs above a cosine, found in tiles ordered by principal components.

Unit vectors are turned so that their leading dimensions hold most of their
length. A pair's product over these dimensions, plus the product of what is left
of both lengths, is the most its cosine can be; nearly all pairs fall below the
threshold there and are dropped before the other dimensions are read. The first
dimension alone bounds the angle between two vectors, so rows are sorted by it
and cut into tiles, and tiles that lie too far apart never meet.

Equal vectors are compared once, with their number as weight. Tiles give each row
its number of links and a tree that joins what is linked, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.order import stored, with_places
from wordtide.llm.vectors import matrix, scatter, usable, usual_length
from wordtide.sizing import bounded_broadcast

TILE_ENTRIES = 1 << 19  # numbers in a tile's matrix
BLOCK = 1024  # rows compared at once
SLACK32, SLACK64 = 1e-5, 1e-12  # more than rounding can change a bound


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square leaves the range of doubles
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class _Links:
    """Links between the rows of a tile pair: each row's weight of partners, and its tree's smallest row."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.links = np.zeros(len(weights))
        self.tree = np.arange(len(weights))

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        n = len(self.weights)
        self.links += np.bincount(i, self.weights[j], n) + np.bincount(j, self.weights[i], n)
        while True:
            a, b = self.tree[i], self.tree[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.tree, np.maximum(a, b), np.minimum(a, b))
            while (self.tree != (above := self.tree[self.tree])).any():
                self.tree = above


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the unit vectors ``x`` and ``y`` whose cosine reaches the threshold, by growing numbers of dimensions."""
    length = x.shape[1]
    steps = sorted({min(length, lead * 2**k) for k in range(length.bit_length())})
    # rest[k] is the length of each vector beyond the first steps[k] dimensions.
    rest = [[np.sqrt(np.clip(1 - (v[:, :s] ** 2).sum(axis=1), 0, None)) if s < length else np.zeros(len(v)) for s in steps] for v in (x, y)]
    bound = [np.column_stack([v[:, :steps[0]], r[0]]).astype(np.float32) for v, r in zip((x, y), rest, strict=True)]
    i, j = np.nonzero(bound[0] @ bound[1].T >= threshold - SLACK32)
    if len(i) > x.shape[0] * y.shape[0] // 16:  # most are alike, and a whole product costs less than gathering pairs
        return np.nonzero(x @ y.T >= threshold)
    product, start = np.zeros(len(i)), 0
    for k, end in enumerate(steps):
        product += np.einsum("ij,ij->i", x[i, start:end], y[j, start:end])
        reach = product + rest[0][k][i] * rest[1][k][j] >= (threshold - SLACK64 if end < length else threshold)
        i, j, product, start = i[reach], j[reach], product[reach], end
    return i, j


def _partners(placed: DataFrame, rows: int, reach: float) -> DataFrame:
    """``tile``, ``a``, ``b``, ``second``: the tile pairs each tile takes part in, as the first or second of both."""
    tile = F.floor(F.col("place") / rows)
    tiles = placed.groupBy(tile.alias("a")).agg(F.min("angle").alias("low"), (F.max("angle") + reach).alias("high"))
    # Tiles are in the order of their angles, so those that start within reach of a tile follow it without gaps.
    edges = tiles.select("a", F.col("high").alias("at"), F.lit(0).alias("starts")).unionByName(
        tiles.select("a", F.col("low").alias("at"), F.lit(1).alias("starts")))
    last = F.sum("starts").over(Window.orderBy("at", F.desc("starts"))) - 1  # two rows per tile
    pairs = (edges.withColumn("last", last).where("starts = 0")
             .select("a", F.explode(F.sequence("a", F.greatest("a", "last"))).alias("b")))
    return pairs.select(F.col("a").alias("tile"), "a", "b", F.lit(False).alias("second")).unionByName(
        pairs.where("a != b").select(F.col("b").alias("tile"), "a", "b", F.lit(True).alias("second")))


def _compared(distinct: DataFrame, length: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The distinct vectors with their ``place``, and per place and tile pair its ``links``, ``id`` and the tree's ``root``."""
    moments = scatter(distinct, "vector", np.zeros(length), unit)
    basis = np.linalg.eigh(moments)[1][:, ::-1]
    kind = distinct.schema["vector"].dataType.simpleString()

    def angles(batches):
        for b in batches:
            lead = unit(matrix(b.column("vector"), length)) @ basis[:, 0] if b.num_rows else np.zeros(0)
            yield pa.record_batch([*b.columns, pa.array(np.arccos(np.clip(lead, -1, 1)))], [*b.schema.names, "angle"])

    turned = distinct.withColumn("all", F.lit(0)).mapInArrow(angles, f"id long, weight long, k1 long, k2 long, vector {kind}, all int, angle double")
    placed = with_places(turned, "all", ["angle", "id"]).drop("all", "size")
    rows = max(1, TILE_ENTRIES // length)

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        x = unit(matrix(tile["vector"].combine_chunks(), length)) @ basis
        second = tile["second"].to_numpy()
        found = _Links(tile["weight"].to_numpy().astype(float))
        first = np.flatnonzero(~second)
        other = np.flatnonzero(second) if second.any() else first
        for s in range(0, len(first), BLOCK):
            some = first[s:s + BLOCK]
            for t in range(s if other is first else 0, len(other), BLOCK):
                more = other[t:t + BLOCK]
                i, j = linked_pairs(x[some], x[more], threshold, max(4, length // 4))
                if other is first and s == t:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    found.add(some[i], more[j])
        hit = np.flatnonzero(found.links)
        ids = tile["id"].to_numpy()
        return pa.table({"place": tile["place"].to_numpy()[hit], "id": ids[hit], "root": ids[found.tree[hit]],
                         "links": found.links[hit].astype(np.int64)})

    partners = _partners(placed, rows, float(np.arccos(threshold)) + 1e-7)
    links = (placed.select("place", "id", "weight", "vector", F.floor(F.col("place") / rows).alias("tile"))
             .join(bounded_broadcast(partners), "tile").drop("tile")
             .groupBy("a", "b").applyInArrow(compare, "place long, id long, root long, links long"))
    return placed, stored(links, "vector-links")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each row's ``id_col`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine in double precision is at least
    ``threshold`` (above 0). ``n_links`` counts the other rows linked with this one,
    ``component_id`` is the smallest id that links lead to, the row's own included,
    and the row that bears it is kept. Vectors that are null, empty, zero, of an
    unusual length, or hold null or non-finite entries link with nothing, and
    neither do rows without an id. Rows that share an id share their component.
    """
    vector, row_id = F.col(vector_col), F.col(id_col).cast("long")
    length = usual_length(vectors.where(usable(vector)), vector_col)
    sound = usable(vector) & (F.size(vector) == length) & F.exists(vector, lambda x: x != 0) & row_id.isNotNull()
    if not length:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), row_id.alias("component_id"), F.lit(True).alias("kept"))
    k1, k2 = F.xxhash64(vector), F.xxhash64(F.lit("second"), vector)
    distinct = (vectors.where(sound).select(row_id.alias("id"), vector.alias("vector")).groupBy("vector")
                .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
                .select("id", "weight", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit("second"), "vector").alias("k2"), "vector"))
    placed, links = _compared(distinct, length, threshold)
    components = connected_components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    judged = (placed.select("place", "id", "weight", "k1", "k2")
              .join(links.groupBy("place").agg(F.sum("links").alias("links")), "place", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("k1", "k2", "weight", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    judged = stored(judged, "vector-components")
    rows = vectors.select(id_col, row_id.alias("id"), F.when(sound, k1).alias("k1"), F.when(sound, k2).alias("k2"),
                          F.xxhash64(id_col, vector).alias("own"))
    return _spread_to_copies(rows, judged, id_col)


def _spread_to_copies(rows: DataFrame, judged: DataFrame, id_col: str) -> DataFrame:
    """What was found for each distinct vector, on all its rows; vectors with very many copies aren't gathered in a task."""
    total = judged.agg(F.sum("weight")).first()[0] or 0
    often: Column = F.col("weight") > total / 1000  # fewer than a thousand can be
    hot = judged.where(often).select("k1", "k2", F.struct("n_links", "component_id").alias("hot"))
    other = judged.where(~often).select("k1", "k2", F.struct("n_links", "component_id").alias("other"))
    marked = rows.join(F.broadcast(hot), ["k1", "k2"], "left")
    alone = F.col("hot").isNotNull() | F.col("k1").isNull()
    spread = F.when(alone, F.col("own")).otherwise(F.col("k1"))  # meets nothing
    found = F.coalesce("hot", "other")
    return (marked.withColumns({"k1": spread, "k2": F.coalesce("k2", F.lit(0))}).join(other, ["k1", "k2"], "left")
            .select(id_col, F.coalesce(found["n_links"], F.lit(0)).alias("n_links"), F.coalesce(found["component_id"], "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col).cast("long"), F.lit(True))))
