"""Manifests compared with a plain recursive tree over all rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wordtide.llm.merkle import build_manifest, fold, proof_digest, row_digest

ROWS = "doc_id long, source string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the leaf up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 3
            proofs[leaf] += [n for i, n in enumerate(level[start:start + 3], start) if i != place]
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        at = [p // 3 for p in at]
    return level[0], proofs


def plain_manifest(rows: list[tuple]) -> tuple[str, set[tuple]]:
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        groups[source].append((doc_id is not None, doc_id or 0, plain_digest(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(groups[s])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return root, sorted((doc_id or -1, leaf, trees[s][0], root, sha("".join(proof + above[i])))
                        for i, s in enumerate(names) for (_, _, leaf, doc_id), proof in zip(sorted(groups[s]), trees[s][1], strict=True))


# One group beyond two stored levels (81 * 81 leaves), groups of one, null, empty and odd names, repeated and null ids.
MANY = [(i * 7 % 6700, "big", f"text {i}") for i in range(6700)] + [(i, f"s{i % 90}", None) for i in range(7000, 7400)]
ODD = [(1, None, "a"), (2, None, None), (1, None, "a"), (None, "", ""), (4, "-", "x" * 100_000), (5, "é", "ü\n"), (5, "é", "v"), (6, "z", "\U0001f600")]


@pytest.mark.parametrize("rows", [MANY + ODD, ODD, ODD[:1], [(i, "one", "t") for i in range(10)]], ids=["many", "odd", "single", "one group"])
def test_proofs_equal_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, ROWS).repartition(5).withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    manifest = build_manifest(docs, "source", "doc_id", "leaf", keep=("text",))
    root, expected = plain_manifest(rows)
    found = manifest.proofs().select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p"),
                                     fold(F.col("leaf"), F.col("proof")).alias("folded"), fold(F.sha2("leaf", 256), F.col("proof")).alias("wrong"))
    got = found.collect()
    assert manifest.root() == root
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.p) for r in got) == expected
    assert all(r.folded == root != r.wrong for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], ROWS).withColumn("leaf", row_digest(F.col("doc_id")))
    manifest = build_manifest(docs, "source", "doc_id", "leaf")
    assert manifest.root() is None and manifest.proofs().count() == 0
