"""Fingerprints of texts by the phrases that a Lempel-Ziv compressor finds.

A text is cut into phrases, each the shortest stretch that hasn't been a phrase
before. Texts with much in common share many phrases, as they would compress well
together, wherever the common parts stand. The set of phrases is kept as a
minimum-hash signature: of each of ``MINIMA`` hash functions the least value over the
set, shortened to 16 bits. The share of equal values in two signatures estimates
the share of phrases that both texts have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meridian.llm.blocks import BYTE_VALUES, mix, prefix_hashes, stretch_hashes

MINIMA = 64
CHUNK = 4096

_SEEDS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))[:, None]


def phrase_ends(text: bytes) -> list[int]:
    """Where each phrase ends. A rest that was a phrase before is one again."""
    phrases: dict[int, int] = {}
    known = phrases.get
    ends = []
    at, new = 0, 256
    for place, byte in enumerate(text, 1):
        # ``at`` is the phrase read so far, in steps of 256; with the next byte it is a key.
        longer = known(at | byte)
        if longer is None:
            phrases[at | byte] = new
            new += 256
            at = 0
            ends.append(place)
        else:
            at = longer
    if at:
        ends.append(len(text))
    return ends


def fingerprint(text: str) -> str:
    """The signature in hex; of an empty text zeros."""
    data = text.encode()
    if not data:
        return "0000" * MINIMA
    ends = np.array(phrase_ends(data))
    starts = np.concatenate([[0], ends[:-1]])
    phrases = mix(stretch_hashes(prefix_hashes(BYTE_VALUES[np.frombuffer(data, np.uint8)]), starts, ends))
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(phrases), CHUNK):
        np.minimum(least, mix(phrases[at : at + CHUNK] ^ _SEEDS).min(1), out=least)
    return least.astype(">u2").tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column in ``columns`` under the name given
    for it, replacing a column of that name. A null text counts as an empty one. Equal
    texts have equal fingerprints; a text that a neighbouring row has too is read once."""
    docs = docs.drop(*columns.values())
    schema = StructType([*docs.schema, *(StructField(name, StringType()) for name in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[str, str] = {}
        for batch in batches:
            texts = [batch.column(batch.schema.get_field_index(column)) for column in columns]
            found = []
            for row in zip(*texts):
                now = {}
                for text in row:
                    text = text.as_py() or ""
                    now[text] = before.get(text) or now.get(text) or fingerprint(text)
                found.append([now[text.as_py() or ""] for text in row])
                before = now
            added = [pa.array(column, pa.string()) for column in zip(*found)] or [pa.array([], pa.string())] * len(columns)
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return docs.mapInArrow(add, schema)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(MINIMA - 1)),
        F.lit(0),
        lambda total, i: total + (one.substr(i * 4 + 1, F.lit(4)) == other.substr(i * 4 + 1, F.lit(4))).cast("int"),
    )
    return same / F.lit(float(MINIMA))
