"""Small document tables for the tests; all text is made up."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "ver", "do", "ri", "pel", "an", "gos", "tu"]
DOCS = "doc_id long, text string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Nulls in both columns, empty and very long texts, repeated rows and ids."""
    return [(1, prose(1)), (2, None), (3, ""), (4, "  \n"), (5, prose(2, 30_000)), (None, prose(3)), (1, prose(1)),
            (7, "one"), (8, "one"), (None, None), (1, prose(4)), (9, "ÄÖ\u0000 \U0001f600 日本語")]
