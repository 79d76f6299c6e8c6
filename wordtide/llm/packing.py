"""Training sequences of related documents: lexical retrieval packing.

Texts become token ids first, and each gets a key of two of its rarer tokens, drawn
so that texts draw the same ones as often as they share such tokens. Documents are
then sorted into ranges by their keys, so related ones meet in a task however many
tasks there are, and a key that very many share is split. Each task reads its range in
index shards of bounded size and builds a BM25 inverted index of each. A sequence
starts with a seed document; the index returns the seed's nearest documents that
are still unused, and they fill the window in order of their score. The last one
is cut where the window ends, and its rest opens the next window as its seed. So
every id is used once and only a task's very last tokens don't fill a window;
those are cut at powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.order import stored
from wordtide.llm.text import batches, release_memory
from wordtide.llm.tokens import word_tokenizer

# The usual BM25 constants, and how many of a seed's rarest tokens are looked up.
K1, B = 1.2, 0.75
QUERY_TOKENS = 32
SHARD_TOKENS, SHARD_DOCS = 1_000_000, 1 << 16
# Texts taken from Arrow at once, so that few of them exist as Python strings.
ROWS = 1024

TOKENS = 1 << 16  # ids are below this


def _draws(seed: int) -> np.ndarray:
    """For every token the time of its first draw; rarer tokens, which have higher ids, are drawn sooner on average."""
    return (np.random.default_rng(seed).exponential(size=TOKENS) / np.arange(1, TOKENS + 1)).astype(np.float32)


DRAWS = [_draws(0), _draws(1)]


def lexical_keys(flat: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two tokens of each document, those drawn first; ``first`` has each document's first index and one more."""
    keys = []
    for draws in DRAWS:
        at = draws[flat]
        least = np.minimum.reduceat(at, first[:-1])
        hits = np.flatnonzero(at == np.repeat(least, np.diff(first)))
        keys.append(flat[hits[np.searchsorted(hits, first[:-1])]].astype(np.int32))
    return keys


PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Bm25Shard:
    """An inverted index over the documents of one shard, given as arrays of token ids below 65536."""

    def __init__(self, docs: list[np.ndarray]):
        self.docs = docs
        self.sizes = sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        rows = np.repeat(np.arange(len(docs), dtype=np.uint32), sizes)
        keys = np.sort(np.concatenate(docs).astype(np.uint32) << np.uint32(16) | rows)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        tf = np.diff(first, append=len(keys)).astype(np.float32)
        keys = keys[first]
        self.doc = (keys & np.uint32(0xFFFF)).astype(np.int64)
        self.start = np.searchsorted(keys >> np.uint32(16), np.arange((1 << 16) + 1))
        df = np.diff(self.start)
        self.idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5)).astype(np.float32)
        norm = (K1 * (1 - B + B * sizes / sizes.mean())).astype(np.float32)
        self.weight = self.idf[keys >> np.uint32(16)] * tf * (K1 + 1) / (tf + norm[self.doc])

    def scores(self, doc: int) -> np.ndarray:
        tokens = np.unique(self.docs[doc])
        if len(tokens) > QUERY_TOKENS:
            shared = tokens[np.diff(self.start)[tokens] > 1]
            tokens = shared[np.argsort(-self.idf[shared], kind="stable")[:QUERY_TOKENS]]
        spans = [slice(self.start[t], self.start[t + 1]) for t in tokens]
        if not spans:
            return np.zeros(len(self.docs))
        return np.bincount(np.concatenate([self.doc[s] for s in spans]),
                           np.concatenate([self.weight[s] for s in spans]), len(self.docs))

    def order(self, filled: int, window: int) -> list[int]:
        """All documents as they follow one another in the sequences; the first window already holds ``filled`` ids."""
        unused = np.ones(len(self.docs), bool)
        out: list[int] = []
        free, following = window - filled, 0
        while len(out) < len(self.docs):
            if not out:
                seed = 0
                out.append(seed)
                unused[seed] = False
                free = (free - len(self.docs[seed])) % window
            scores = np.where(unused, self.scores(out[-1]), 0)
            near = np.flatnonzero(scores)
            if len(near) > 256:  # sorting the best is enough if they fill the window
                best = near[np.argpartition(-scores[near], 256)[:256]]
                near = best if self.sizes[best].sum() >= free else near
            near = near[np.argsort(-scores[near], kind="stable")].tolist()
            if not near:
                while following < len(unused) and not unused[following]:
                    following += 1
                near = [following] if following < len(unused) else []
            for doc in near:
                out.append(doc)
                unused[doc] = False
                size = len(self.docs[doc])
                if size >= free:
                    free = window - (size - free) % window
                    break
                free -= size
        return out


def _tail(length: int) -> list[int]:
    """A length as falling powers of two."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class _Writer:
    """Cuts a stream of documents into sequences."""

    def __init__(self, window: int, with_ids: bool):
        self.window, self.with_ids = window, with_ids
        self.held: list[tuple[object, int, np.ndarray, int]] = []  # id, start, ids, tokens of the document
        self.filled, self.sequence = 0, TaskContext.get().partitionId() << 33

    def _close(self, size: int, rows: list[tuple]) -> None:
        offset, rest = 0, []
        for doc, start, ids, total in self.held:
            part = ids[:max(0, size - offset)]
            if len(part):
                row = (doc, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), total, self.sequence, offset)
                rows.append((*row, part.astype(np.int32)) if self.with_ids else row)
                offset += len(part)
            if len(part) < len(ids):
                rest.append((doc, start + len(part), ids[len(part):], total))
        self.held, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def add(self, doc: object, ids: np.ndarray, rows: list[tuple]) -> None:
        self.held.append((doc, 0, ids, len(ids)))
        self.filled += len(ids)
        while self.filled >= self.window:
            self._close(self.window, rows)

    def end(self, rows: list[tuple]) -> None:
        for size in _tail(self.filled):
            self._close(size, rows)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, with_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and, ``with_ids``, the token ``ids``.

    ``tokenizer`` is a file every executor can read, with fewer than 65536 ids.
    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence. A null or empty text is only its end id; equal
    rows are packed as often as they occur.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for part in parts:
            for at in range(0, part.num_rows, ROWS):
                some = part.slice(at, ROWS)
                for start, texts in batches(some.column(1).to_pylist(), 1 << 21):
                    flat, first = encoder.encode(texts, end_id)
                    ends = pa.array((first * 2).astype(np.int32))
                    ids = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, ends.buffers()[1], pa.py_buffer(flat.astype("<u2"))])
                    yield pa.record_batch([some.column(0).slice(start, len(texts)), ids, *map(pa.array, lexical_keys(flat, first))],
                                          ["id", "tokens", "a", "b"])
        release_memory()

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()  # all texts are encoded, and the process's words only take memory from the index
        release_memory()
        writer = _Writer(window, with_ids)
        names: list = []
        shard: list[np.ndarray] = []
        size, schema = 0, None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

        def drain() -> pa.RecordBatch:
            rows: list[tuple] = []
            for i in Bm25Shard(shard).order(writer.filled, window):
                writer.add(names[i], shard[i], rows)
            return batch(rows)

        for part in parts:
            schema = pa.schema([("id", part.schema.field("id").type), *((c.split()[0], pa.int64()) for c in PIECE.split(", ")),
                                *([("ids", pa.list_(pa.int32()))] if with_ids else [])])
            for name, tokens in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                names.append(name)
                shard.append(np.frombuffer(tokens, "<u2").astype(np.uint32))
                size += len(shard[-1])
                if size >= SHARD_TOKENS or len(shard) == SHARD_DOCS:
                    yield drain()
                    names, shard, size = [], [], 0
        if shard:
            yield drain()
        if schema is not None:
            rows: list[tuple] = []
            writer.end(rows)
            yield batch(rows)
        release_memory()

    # Written once, so that neither sampling the ranges nor a lost task encodes a text again.
    encoded = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                     .mapInArrow(encode, f"id {kind}, tokens binary, a int, b int"), "tokens")
    order = ["a", "b", F.xxhash64("tokens", "id")]
    together = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "tokens")
    return together.mapInArrow(write, f"id {kind}, {PIECE}" + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)
