"""Counts that describe how a text is written, taken over the whole text."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of markup, tables and decoration.
SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when found again.
WINDOW_WORDS = 5
#: Columns of a measured text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_small", "n_digits", "n_marks", "n_sentence_ends")

_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(0x41, 0x5B))
_SMALL = bytes(range(0x61, 0x7B))
_DIGITS = bytes(range(0x30, 0x3A))
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, until = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW_WORDS - max(at, until)
            until = at + WINDOW_WORDS
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for ``text``. Words are runs of anything but
    ASCII white space; capitals, small letters, digits and marks (punctuation and
    symbols) are the ASCII ones."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    solid = b"".join(words)
    count = lambda chars: len(solid) - len(solid.translate(None, chars))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(solid) - count(_CONTINUATION), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), count(_CAPITALS), count(_SMALL), count(_DIGITS), count(_MARKS),
            sum(word.endswith((b".", b"!", b"?")) for word in words))


def measured(documents: DataFrame, text: str = "text") -> Column:
    """A struct of ``MEASURES`` (longs) for column ``text``; NULL counts as empty."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts.fillna("")], columns=MEASURES, dtype="int64")

    return measures(documents[text])
