"""Benchmark passages in documents, found in spite of small edits.

A passage with at most ``e`` edits, cut into ``e + 1`` pieces, keeps at least one
piece unchanged (pigeonhole). One automaton finds the pieces of all test items in
a single pass over a text; around each hit, Myers' bit-parallel algorithm gives
the smallest edit distance of the whole item to any passage there.

Texts are compared in lower case with single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.order import stored
from wordtide.llm.text import batches, release_memory

# Items with fewer words and fewer characters are ordinary phrases and can't show a leak.
MIN_WORDS, MIN_CHARS = 5, 25
# Characters of Chinese and Japanese, which say about as much as three letters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def is_phrase(text: str) -> bool:
    """Whether a text is too short to show a leak, also in scripts without spaces between words."""
    words = text.split()
    return len(words) < MIN_WORDS and sum(map(len, words)) + 2 * len(DENSE.findall(text)) < MIN_CHARS


def edit_distance_within(item: str, window: str, budget: int) -> int | None:
    """Smallest edit distance of ``item`` to any substring of ``window``, or None above ``budget``."""
    if item in window:
        return 0
    n = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, distance, best = full, 0, n, n
    for c in window:
        eq = masks.get(c, 0)
        zero = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | ~(zero | plus) & full, plus & zero
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(zero | up) & full, up & zero
        best = min(best, distance)
    return best if best <= budget else None


class PieceIndex:
    """The pieces of a set of test items, and the search for their items in a text."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items: list[tuple[int, str, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalise(text)
            if is_phrase(text):
                continue
            budget = int(len(text) * edit_rate)
            self.items.append((item_id, text, budget))
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[a:b], []).append((len(self.items) - 1, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """Item ids with the smallest distance found in ``text``."""
        if not self.items:
            return []
        text, tried, found = normalise(text), set(), {}
        for end, places in self.automaton.iter(text):
            for k, piece_end in places:
                item_id, item, budget = self.items[k]
                start = end + 1 - piece_end
                if found.get(item_id) == 0 or (k, start // (budget + 1)) in tried:
                    continue
                tried.add((k, start // (budget + 1)))
                window = text[max(0, start - 2 * budget - 1):start + len(item) + 2 * budget + 1]
                distance = edit_distance_within(item, window, budget)
                if distance is not None and distance < found.get(item_id, budget + 1):
                    found[item_id] = distance
        return sorted(found.items())


def _searcher(shared: Broadcast, edit_rate: float):
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PieceIndex(shared.value, edit_rate)
        for series in parts:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in index.matches(t)]
                             for _, texts in batches(series.tolist()) for t in texts], dtype=object)
        release_memory()

    return F.pandas_udf(search, "array<struct<item_id:bigint,distance:int>>")


def find_leaks(docs: DataFrame, items: DataFrame, edit_rate: float = 0.06, max_items: int = 20_000,
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               out: str = "leaks") -> DataFrame:
    """``docs`` with an array column ``out``: each test item found in the text, with its edit distance.

    Up to ``edit_rate`` edits per character of an item are tolerated. Each
    automaton holds at most about ``max_items`` items; more are searched by
    several passes, each of which writes the documents. Null and empty texts hold no item,
    items without an id are left out, as are phrases of under five words and 25
    characters (a Chinese or Japanese one counts as three), and a column already
    named ``out`` is replaced.
    """
    spark = docs.sparkSession
    listed = (items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
              .where("id IS NOT NULL AND text IS NOT NULL").distinct())
    groups = max(1, -(-listed.count() // max_items))
    for g in range(groups):
        part = listed.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).orderBy("id", "text")
        shared = spark.sparkContext.broadcast([(r.id, r.text) for r in part.toLocalIterator()])
        found = _searcher(shared, edit_rate)(F.col(text_col))
        docs = docs.withColumn(out, F.concat(out, found) if g else found)
        if groups > 1:  # one pass for each group, so that only its items are in memory
            docs = stored(docs, "leaks")
            shared.destroy()
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a test item, other options as in ``find_leaks``."""
    return find_leaks(docs, items, out="_leaks", **options).where(F.size("_leaks") == 0).drop("_leaks")
