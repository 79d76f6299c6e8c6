from collections import defaultdict

from tests.llm.rows import DOCS, odd_documents, prose
from wordtide.llm.sharding import assign_shards, write_shards


def test_shards_are_even_gapless_and_keep_equal_texts(spark):
    docs = [(i, prose(i, 20 + i % 50)) for i in range(4000)] + [(5000 + i, prose(1, 60)) for i in range(150)] + odd_documents()[:4]
    rows = assign_shards(spark.createDataFrame(docs, DOCS)).collect()
    size, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[r.text_crc32].add(r.shard)
    assert len(rows) == len(docs) and set(size) == set(range(16))
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())


def test_a_text_larger_than_a_shard_is_divided(spark):
    docs = [(i, "the same text again and again") for i in range(2000)] + [(9000 + i, prose(i, 10)) for i in range(500)]
    size = defaultdict(int)
    for r in assign_shards(spark.createDataFrame(docs, DOCS), shards=8).collect():
        size[r.shard] += r.size
    assert len(size) == 8 and max(size.values()) < 1.2 * min(size.values())


def test_odd_rows_and_files(spark, tmp_path):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    rows = assign_shards(docs, shards=3).collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(odd_documents())
    assert assign_shards(docs.limit(0)).count() == 0
    write_shards(docs, f"{tmp_path}/out", shards=3)
    written = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(r.shard for r in written.collect()) == sorted(r.shard for r in rows)
