"""Counts that describe one text; the input of the quality rules and of the
quality classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII white space; everything else is part of a word.
SPACES = b" \t\n\x0b\x0c\r"
# Markup and table characters that prose hardly has.
SYMBOLS = b"#*$%&|<>"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_points", "n_bangs", "n_wide",
)
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_WIDE = bytes(range(128, 256))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    marked = bytearray(len(words))
    for at, window in enumerate(windows):
        if times[window] > 1:
            marked[at : at + 3] = b"\1\1\1"
    return sum(marked)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    having = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words), len(text) - having(SPACES), having(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), len(set(words)), having(_UPPER), having(_DIGITS), having(b".,;:?"), having(b"!"), having(_WIDE),
    )


def with_counts(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row and its ``COUNTS``, from the whole text."""
    chosen = documents.select(*keep, F.col("text").alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(value.as_py()) for value in batch.column(len(keep))]
            columns = zip(*rows) if rows else ([] for _ in COUNTS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(c, pa.int64()) for c in columns)], names=[*keep, *COUNTS]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(count, f"{kept}, " + ", ".join(f"{c} long" for c in COUNTS))
