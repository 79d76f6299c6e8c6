"""A manifest that proves each row of a dataset by a short list of digests.

Rows are the leaves of one Merkle tree per group, and the groups' roots are the
leaves of the tree above them. Of every tree only each fourth level is stored, so
the manifest stays little larger than its leaves. A proof needs the levels in
between as well: they are made again from the stored nodes below them, one
aligned subtree of at most 81 nodes at a time, give their siblings and are
dropped. No task or row ever holds more of a tree than such a subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.order import stored, with_places

ARITY, STRIDE = 3, 4
SPAN = ARITY**STRIDE
PROOF = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def group_key(group: Column) -> Column:
    """A text that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit(":"), group.cast("string")), F.lit("-"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda r: digest(F.array_join(F.slice(nodes, r * ARITY + 1, ARITY), "")))


def _steps(size: Column) -> Column:
    """Levels from ``size`` nodes up to the next stored level, or to the root if it comes first."""
    return F.size(F.filter(F.array(*[F.lit(ARITY**k) for k in range(STRIDE)]), lambda p: size > p))


def _levels(nodes: Column, steps: Column) -> Column:
    """An aligned subtree, level by level from its stored nodes."""
    rounds = F.slice(F.array(*[F.lit(k) for k in range(STRIDE)]), F.lit(1), steps)
    return F.aggregate(rounds, F.array(nodes), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))


def _siblings(levels: Column, place: Column, steps: Column) -> Column:
    """What stands left and right of a node's ancestors in their runs, from the stored level up."""
    found = []
    for k in range(STRIDE):
        at = F.floor(place / ARITY**k).cast("int")
        level, own = F.get(levels, F.lit(k)), at % ARITY
        found.append(F.struct(F.array_join(F.slice(level, at - own + 1, own), "").alias("left"),
                              F.array_join(F.slice(level, at + 2, ARITY - 1 - own), "").alias("right")))
    return F.slice(F.array(*found), F.lit(1), steps)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes gathered by aligned subtree: ``tree``, ``part``, ``size`` and ``members`` in order."""
    others = [c for c in nodes.columns if c not in ("tree", "size", "place", "digest")]
    return (nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("part"))
            .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest", *others))).alias("members")))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from their leaves (``tree``, ``place``, ``size``, ``digest``) to their roots."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        top = F.element_at(F.element_at(_levels(F.col("members.digest"), _steps(F.col("size"))), -1), 1)
        below = levels[-1].select("tree", "place", "size", "digest")
        above = _subtrees(below).select("tree", F.col("part").alias("place"), "size", top.alias("digest"))
        levels.append(stored(above.withColumn("size", F.ceil(F.col("size") / SPAN)), "merkle-level"))
        largest = -(-largest // SPAN)
    return levels


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and the columns of ``roots``, which has one row per ``tree`` with the root's own proof."""
    known = roots.withColumn("place", F.lit(0).cast("long"))
    carried = [c for c in roots.columns if c not in ("tree", "proof")]
    for nodes in reversed(levels if len(levels) == 1 else levels[:-1]):
        steps = _steps(F.col("size"))
        proved = _let(_levels(F.col("members.digest"), steps), lambda levels: F.transform(
            "members", lambda m, i: F.struct(m.alias("m"), F.concat(_siblings(levels, i, steps), F.col("proof")).alias("proof"))))
        known = (_subtrees(nodes).join(known.withColumnRenamed("place", "part"), ["tree", "part"])
                 .select("tree", *carried, F.inline(proved)).select("tree", *carried, "m.*", "proof"))
    return known


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the groups' trees and of the tree over them."""

    rows: list[DataFrame]
    groups: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset; null without rows."""
        top = self.groups[-1].select("digest").first()
        return top and top.digest

    def proofs(self) -> DataFrame:
        """Every row's kept columns with ``leaf``, ``subroot``, ``root`` and ``proof``.

        The proof lists, from the leaf up, the joined digests ``left`` and
        ``right`` of each ancestor in its run of three.
        """
        top = self.groups[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
        roots = _prove(self.groups, top).select(F.col("group").alias("tree"), "root", F.col("digest").alias("subroot"), "proof")
        return _prove(self.rows, roots).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str, keep: tuple[str, ...] = ()) -> Manifest:
    """The trees over ``rows``, one per value of ``group`` (null is one, and the first), leaves ascending by ``order``.

    ``leaf`` holds each row's digest, such as ``row_digest``; ``order`` and the columns
    that ``keep`` names stay with the leaves. A null in ``order`` comes first, and
    rows that tie follow by their digests, so equal tables have equal roots. A
    table without rows has no root and no proofs. Levels are written beside the
    session's checkpoints.
    """
    leaves = rows.select(group_key(F.col(group)).alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("digest"),
                         F.struct(order, *keep).alias("kept"))
    # Written first, so that sampling the ranges doesn't read and hash all texts a second time.
    placed = with_places(stored(leaves, "merkle-leaves"), "tree", ["_order", "digest"]).drop("_order")
    levels = _grow(placed)
    subroots = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("group"), "digest")
    above = with_places(subroots, "all", ["group"]).withColumnRenamed("all", "tree")
    return Manifest(levels, _grow(above))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))
