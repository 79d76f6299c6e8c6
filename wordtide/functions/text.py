"""Decoding and tokenizing of message payloads.

The job's tokenizer splits on the single space U+0020 and nothing else, keeps
inner and leading empty words, and drops trailing empty words, as Java's
``String.split(" ")`` does. The rule, expressed with built-ins:

* ``''`` gives one empty word;
* any other text made only of spaces gives no words;
* everything else is ``split(rtrim(text), ' ')``.

Spark's ``rtrim`` removes only U+0020, so tabs, no-break spaces and line ends
stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(payload: str | Column) -> Column:
    """UTF-8 text of a binary payload; each maximal malformed subpart becomes U+FFFD.

    Valid text is returned byte for byte; a null payload stays null.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def split_words(text: str | Column) -> Column:
    """Array of words of a text column; null text gives null."""
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def word_rows(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("timestamp",),
              with_pos: bool = False) -> DataFrame:
    """One row per word of ``text``, carrying the ``keep`` columns.

    Rows whose text is null or only spaces give no rows; empty words are rows.
    ``with_pos`` adds the 0-based place of the word in its message.
    """
    keep_cols = [F.col(c) for c in keep]
    if with_pos:
        return lines.select(*keep_cols, F.posexplode(split_words(text)).alias("pos", "word")).select(
            *keep, F.col("pos").cast("int").alias("pos"), "word"
        )
    return lines.select(*keep_cols, F.explode(split_words(text)).alias("word"))
