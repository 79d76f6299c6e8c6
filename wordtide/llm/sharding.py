"""Shards of nearly equal size, cut at sampled splitters of the texts' hash order.

A sample of keys, weighted by the size of their rows, gives the quantiles that
cut the key order into many small ranges. The ranges' exact sizes are then
counted. A range with more rows than usual is subdivided, and the ranges are
dealt to the shards, largest first, each to the shard with the fewest bytes. Equal texts share a
key and so a shard, unless their range alone exceeds a fair shard; its parts are
then dealt one by one.

Only the list of ranges, whose length is a parameter, passes through Spark's
driver. The shard of a row is then a column expression over its text and id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32


def text_size(text: Column) -> Column:
    """Bytes a text takes on disk: its UTF-8 length (null: none) and a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _key(text: Column) -> Column:
    """The text's place in the key order: 52 bits, exact as a double."""
    return F.shiftright(F.xxhash64(F.coalesce(text, F.lit(""))), 12)


def _spread(row_id: Column, key: Column) -> Column:
    return F.pmod(F.xxhash64(row_id, key, F.lit("spread")), F.lit(1 << 31))


@dataclass(frozen=True)
class ShardPlan:
    """Splitters of the key order, and for each range its parts, their shards and first slots."""

    splitters: list[float]
    first_part: list[int]
    parts: list[int]
    shard: list[int]
    slot: list[int]

    def range_of(self, key: Column) -> Column:
        """Splitters at or below the key, counted in two steps of about the square root of their number."""
        return _rank(self.splitters, key)

    def part_of(self, row_id: Column, key: Column) -> Column:
        at = self.range_of(key)
        return F.get(F.lit(self.first_part), at) + F.pmod(_spread(row_id, key), F.get(F.lit(self.parts), at)).cast("int")

    def shard_of(self, row_id: Column, text: Column) -> Column:
        return F.get(F.lit(self.shard), self.part_of(row_id, _key(text)))


def _rank(splitters: list[float], key: Column) -> Column:
    if not splitters:
        return F.lit(0)
    step = max(1, round(len(splitters) ** 0.5))
    groups = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    tops = F.lit([g[0] for g in groups[1:]]) if len(groups) > 1 else None
    group = F.size(F.filter(tops, lambda s: s <= key)) if tops is not None else F.lit(0)
    within = F.get(F.array(*[F.lit(g) for g in groups]), group)
    return (group * step + F.size(F.filter(within, lambda s: s <= key))).cast("int")


def _plan(rows: DataFrame, shards: int) -> ShardPlan:
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not n:
        return ShardPlan([], [0], [1], [0], [0])
    ranges = shards * RANGES_PER_SHARD
    # Expected draws of a row: its share of all bytes times the sample's length.
    draws = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    drawn = rows.where(F.pmod(F.xxhash64("key", "spread"), F.lit(1 << 31)) < draws * (1 << 31))
    quantiles = drawn.agg(F.percentile("key", F.lit([i / ranges for i in range(1, ranges)]),
                                       F.greatest(F.ceil(draws), F.lit(1)))).first()[0]
    splitters = sorted(set(quantiles or []))
    usual = max(1, -(-2 * n // ranges))
    at = rows.withColumn("range", _rank(splitters, F.col("key")))
    counted = {r.range: r.n for r in at.groupBy("range").agg(F.count("*").alias("n")).collect()}
    parts = [max(1, -(-counted.get(i, 0) // usual)) for i in range(len(splitters) + 1)]
    first = [sum(parts[:i]) for i in range(len(parts))]
    plan = ShardPlan(splitters, first, parts, [], [])
    part = F.get(F.lit(first), "range") + F.pmod("spread", F.get(F.lit(parts), "range")).cast("int")
    sizes = {r.part: (r.bytes, r.n) for r in at.groupBy(part.alias("part"))
             .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    shard, slot = _deal(plan, sizes, total / shards, shards)
    return ShardPlan(splitters, first, parts, shard, slot)


def _deal(plan: ShardPlan, sizes: dict[int, tuple[int, int]], fair: float, shards: int) -> tuple[list[int], list[int]]:
    """Shard and first slot of every part: units by falling size, each to the shard with the fewest bytes."""
    units = []
    for first, n in zip(plan.first_part, plan.parts, strict=True):
        members = list(range(first, first + n))
        size = sum(sizes.get(p, (0, 0))[0] for p in members)
        units += [(size, members)] if size <= fair else [(sizes.get(p, (0, 0))[0], [p]) for p in members]
    load = [(0, s) for s in range(shards)]
    shard, slot, rows = [0] * sum(plan.parts), [0] * sum(plan.parts), [0] * shards
    for size, members in sorted(units, key=lambda u: (-u[0], u[1])):
        held, s = heapq.heappop(load)
        heapq.heappush(load, (held + size, s))
        for p in members:
            shard[p], slot[p] = s, rows[s]
            rows[s] += sizes.get(p, (0, 0))[1]
    return shard, slot


def plan_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> ShardPlan:
    """The plan that deals ``docs`` to ``shards`` shards of nearly equal bytes; any table gets one, an empty one too."""
    text = F.col(text_col)
    key = _key(text)
    return _plan(docs.select(key.alias("key"), text_size(text).alias("size"),
                             _spread(F.col(id_col), key).alias("spread")).checkpoint(), shards)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots count the rows of a shard from 0 without gaps. A null text has size 1
    and an empty text's checksum. Rows without an id are dealt like any others;
    equal rows get different slots.
    """
    text = F.col(text_col)
    key = _key(text)
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), text_size(text).alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                       _spread(F.col(id_col), key).alias("spread")).checkpoint()
    plan = _plan(rows, shards)
    place = F.row_number().over(Window.partitionBy("part").orderBy("key", "spread", "id")) - 1
    return (rows.withColumn("part", plan.part_of(F.col("id"), F.col("key")))
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.get(F.lit(plan.shard), "part").alias("shard"),
                    (F.get(F.lit(plan.slot), "part").cast("long") + place).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """``docs`` as Parquet in a new folder with one subfolder ``shard=<n>`` each; a column ``shard`` is replaced."""
    plan = plan_shards(docs, shards, id_col, text_col)
    part = plan.part_of(F.col(id_col), _key(F.col(text_col)))
    (docs.withColumn("shard", plan.shard_of(F.col(id_col), F.col(text_col))).repartition("shard", part)
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
