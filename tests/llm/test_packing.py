import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import DOCS, odd_documents, prose
from wordtide.llm.packing import Bm25Shard, pack
from wordtide.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    plain.encode_special_tokens = True
    texts = ["", " \t\n", "The Cat's hat, isn't it?", "ΑΣ Σ İ ǅ ŉ ß É é", "a\x01b \x01 c", "1²3 x_y 日本、語 $$$ ok.", "a b\x1cc\u0085d",
             "<|endoftext|> is text"]
    for remember in (1_000_000, 3):
        own = WordTokenizer(vocabulary, remember)
        for _ in range(2):
            ids, first = own.encode(texts, 2)
            parts = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
            assert parts == [plain.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_round_trip_without_padding(spark, vocabulary):
    docs = [*odd_documents(), *((100 + i, prose(i, 100)) for i in range(300))]
    rows = pack(spark.createDataFrame(docs, DOCS), vocabulary, window=512, with_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert size <= 512 and size & (size - 1) == 0
    plain = Tokenizer.from_file(vocabulary)
    for i, text in docs[12:]:
        whole = [x for _, _, ids, _ in sorted(pieces[i]) for x in ids]
        assert whole == plain.encode(text, add_special_tokens=False).ids + [2]
    assert sum(r.length for r in rows) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in docs)
    assert pack(spark.createDataFrame([], DOCS), vocabulary).count() == 0


def test_neighbours_share_words():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * t, 1000 * t + 60, 50).astype(np.uint32) for t in (1, 2, 3) for _ in range(20)]
    order = Bm25Shard(topics).order(0, 500)
    assert sorted(order) == list(range(60))
    changes = sum(a // 20 != b // 20 for a, b in zip(order[:-1], order[1:], strict=True))
    assert changes <= 4


def test_all_neighbours_of_a_seed_come_before_other_texts():
    near = [np.array([5, 100 + i], np.uint32) for i in range(300)]
    apart = [np.array([100 + i], np.uint32) for i in range(300)]  # each is like one neighbour, but unlike the seed
    order = Bm25Shard([np.array([5], np.uint32), *near, *apart]).order(0, 4096)
    assert sorted(order) == list(range(601)) and set(order[:301]) == set(range(301))
