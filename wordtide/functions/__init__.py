"""Column expressions shared by the jobs; all are built-in Spark functions."""

from wordtide.functions.text import decode_text, split_words, word_rows

__all__ = [
    "decode_text",
    "split_words",
    "word_rows",
]
