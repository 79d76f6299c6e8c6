import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, odd_documents, prose
from wordtide.llm import ngram_join
from wordtide.llm.components import connected_components
from wordtide.llm.ngram_join import drop_near_duplicates, near_duplicates, runs_for, similar_texts


def shingles(text, width=5):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def edited(text, *places, word="changed"):
    words = text.split()
    for p in places:
        words[p] = word
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = prose(10, 200)
    near = [edited(base, i) for i in range(0, 200, 2)]  # one large group of near copies
    passage = prose(11, 60)
    sharing = [f"{passage} {prose(100 + i, 80)}" for i in range(80)]  # alike in part only
    pairs = [t for i in range(30) for t in (prose(300 + i), edited(prose(300 + i), 5, 60))]
    return [base, *near, *sharing, *pairs, prose(12), prose(12), prose(12)]


def test_classes_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_links_hold_the_exact_similarity_and_grow_with_the_texts(spark, texts):
    keyed = spark.createDataFrame(list(enumerate(dict.fromkeys(texts))), "key long, text string")
    by_key = {r.key: shingles(r.text) for r in keyed.collect()}
    links = similar_texts(keyed).collect()
    for r in links:
        a, b = by_key[r.u], by_key[r.v]
        assert r.similarity == pytest.approx(len(a & b) / len(a | b))
    assert len(links) < 2 * runs_for(0.8, 0.99) * len(by_key)


@pytest.mark.parametrize("block", [512, 30])
def test_every_link_of_a_large_group_counts(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    base = prose(40, 200)
    rng = random.Random(7)
    near = [edited(base, *rng.sample(range(5, 195, 6), rng.choice([1, 3, 5])), word=f"new{i}") for i in range(150)]
    sets = [shingles(t) for t in near]
    links = [[j for j in range(150) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(150)]
    assert min(map(len, links)) < 100 < max(map(len, links))
    found = near_duplicates(spark.createDataFrame([*enumerate(near), (150, near[0])], DOCS)).collect()
    assert {r.doc_id: r.n_links for r in found} == {**dict(enumerate(map(len, links))), 150: len(links[0])}


def test_successive_revisions_stay_in_one_class(spark):
    rows = []
    for family in range(300):
        text, rng = prose(5000 + family, 200), random.Random(family)
        for revision in range(6):
            rows.append((len(rows), text))
            text = edited(text, *rng.sample(range(200), 3), word=f"new{family}x{revision}")
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    sets = [shingles(t) for _, t in rows]
    near = [[j for j in range(i // 6 * 6, i // 6 * 6 + 6) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
            for i in range(len(rows))]
    assert sum(r.n_links for r in found) >= 0.99 * sum(map(len, near))
    assert len({r.class_id for r in found}) == 300


def test_near_copies_among_texts_with_a_common_template(spark):
    template = prose(1, 165)
    texts = [t for i in range(4000) for t in (
        f"{template} {prose(10_000 + i, 35)}", edited(f"{template} {prose(10_000 + i, 35)}", 30, 70, 110, 150, word=f"new{i}"))]
    links = similar_texts(spark.createDataFrame(list(enumerate(texts)), "key long, text string")).collect()
    assert sum(r.u // 2 == r.v // 2 for r in links) >= 0.99 * 4000


def test_many_copies_that_only_their_original_connects(spark):
    original = prose(20, 200)
    copies = [edited(original, *(random.Random(i).sample(range(5, 195, 6), 4)), word=f"new{i}") for i in range(800)]
    rows = spark.createDataFrame(list(enumerate([original, *copies])), DOCS)
    found = near_duplicates(rows).where("class_id = 0").count()
    assert found >= 0.98 * len(copies)


def test_odd_rows_each_get_a_class(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS).withColumns({"class_id": F.lit("x"), "key": F.lit(1)})
    found = near_duplicates(docs).collect()
    assert len(found) == len(odd_documents())
    classes = {(r.doc_id, r.n_copies): r.class_id for r in found}
    assert classes[2, 3] == classes[3, 3] == 2  # null and empty texts are equal
    assert classes[8, 2] == 7
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [1, 1, 2, 4, 5, 7, 9]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(100)], [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (3, 2), (None, 4)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(1000, 1050), 1000)}
