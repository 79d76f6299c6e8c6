"""Token ids of many texts from a public word-level BPE vocabulary.

The vocabulary's merges never cross white space, so each process remembers the
ids of the words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from wordtide.llm.text import utf8

# Stands between new words when they are encoded together; a control character is a token of its own.
_MARK = "\x01"
# Characters that form a run of their own after a word's letters.
PUNCTUATION = ".,;:!?|%$&*#"
# A run of them between a plain letter and white space; splitting it off leaves far fewer different words to remember.
_AFTER_LETTER = re.compile(rb"[.,;:!?](?<=[a-z].)[.,;:!?]*(?=\s)")
# Latin letters come before this one; they have one normal form and one lower case each.
AFTER_LATIN = "\u0250"


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer of a file; it keeps the words it has met from one task to the next."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file whose pre-tokenizer splits at white space.

    Strings of special tokens in a text are ordinary text. At most ``remember``
    words are kept between calls.
    """

    def __init__(self, path: str, remember: int = 450_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a process per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.mark = self._encode(_MARK)[0]
        self.ends_run = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_run[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.remember = remember
        self.known: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _spell(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and each word's first index (one more at the end)."""
        sizes = self.first[words + 1] - self.first[words]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.first[words] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _forget_rare(self) -> None:
        """Keep the words met more than twice since the last time, at most half of all."""
        names = list(self.known)
        often = np.flatnonzero(self.uses > 2)
        often = often[np.argsort(-self.uses[often], kind="stable")[:self.remember // 2]]
        self.ids, self.first = self._spell(often)
        self.known = {names[i]: k for k, i in enumerate(often.tolist())}
        self.uses = np.zeros(len(often), np.int64)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _ids(tokenizer: Tokenizer, lines: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(e.ids for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)), np.uint32)

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of lower-case words that spaces cut into the vocabulary's runs."""
        runs = np.fromiter((1 + (" " in w) for w in words), np.int64, len(words))
        ids = self._ids(self.bare, [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)])
        return ids, np.diff(np.flatnonzero(self.ends_run[ids])[np.cumsum(runs) - 1] + 1, prepend=0)

    def _marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of any words without the mark, by a mark after each."""
        ids = self._ids(self.tokenizer, [f" {_MARK} ".join(words[i:i + 64]) + f" {_MARK}" for i in range(0, len(words), 64)])
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, words: list[bytes]) -> None:
        plain: dict[bytes, str] = {}
        other: dict[bytes, str] = {}
        odd: dict[bytes, str] = {}
        for w in words:
            text = w.decode()
            if text.isalpha() and text.isascii():
                plain[w] = text
                continue
            low = text.lower()
            letters = low.rstrip(PUNCTUATION)
            if letters.isalpha() and (letters.isascii() or max(letters) < AFTER_LATIN):
                plain[w] = letters if len(letters) == len(low) else f"{letters} {low[len(letters):]}"
            else:
                (odd if _MARK in text else other)[w] = text
        groups = [learn(list(group.values())) for learn, group in ((self._plain, plain), (self._marked, other)) if group]
        groups += [(ids := np.array(self._encode(text), np.uint32), np.array([len(ids)])) for text in odd.values()]
        start = len(self.known)
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in groups)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate([n for _, n in groups]))])
        self.known.update(zip(chain(plain, other, odd), range(start, start + len(words)), strict=True))

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, ``end`` after each text, and each text's first index (one more at the end)."""
        if len(self.known) > self.remember:
            self._forget_rare()
        parts = [_AFTER_LETTER.sub(rb" \g<0>", utf8(t).lower()).split() for t in texts]  # as the vocabulary does, but cheaper here
        words = list(chain.from_iterable(parts))
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self._learn(list(dict.fromkeys(words[i] for i in new)))
            at[new] = [self.known[words[i]] for i in new]
        self.uses = np.bincount(at, minlength=len(self.known)) + np.pad(self.uses, (0, len(self.known) - len(self.uses)))
        flat, ends = self._spell(at)
        word_ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        offsets = ends[word_ends]
        return (np.insert(flat, offsets, end).astype(np.uint32),
                np.concatenate(([0], offsets + np.arange(1, len(parts) + 1))))
