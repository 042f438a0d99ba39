"""Texts as flat numpy arrays, with hashes of any stretch in constant time.

Arrow batches are cut into blocks of about a megabyte of text, so memory
stays bounded whatever the batch size; one longer text is a block of its own.
A polynomial prefix hash (modulo 2**64, random odd base, random value per
byte) gives the hash of a stretch from two prefix values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BASE = int(_rng.integers(0, 1 << 62)) * 4 + 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes \x09-\x0D and \x20 separate words.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False

_tables = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    table = _tables[name]
    if len(table) < n:
        table = np.full(max(n, 2 * len(table), BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _tables[name] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums ``H`` of ``values[i] * base**i``; one longer than the input."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("power", _BASE, len(values)), out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``, the same wherever it stands."""
    return (prefix[ends] - prefix[starts]) * _powers("inverse", _BASE_INVERSE, len(prefix))[starts]


def stretches_from(prefix: np.ndarray, starts: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """For many lengths at the same starts: ``f(k, length)`` hashes the stretches
    at ``starts[k]``."""
    before, inverse = prefix[starts], _powers("inverse", _BASE_INVERSE, len(prefix))[starts]
    return lambda k, length: (prefix[starts[k] + length] - before[k]) * inverse[k]


def grams(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the stretch of ``size`` items at every start."""
    n = len(prefix) - size
    if n <= 0:
        return np.zeros(0, np.uint64)
    return (prefix[size:] - prefix[:n]) * _powers("inverse", _BASE_INVERSE, n)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", whole: bool = False
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) per block: row i's UTF-8 text is
    ``bytes[offsets[i]:offsets[i + 1]]``. A null text has no bytes. ``whole``
    keeps each batch in one block."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = len(texts) if whole else max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and how many words come
    before each text (one more value than texts)."""
    inside = WORD_BYTES[data]
    before = np.zeros(len(data), bool)
    after = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(stretch_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends))
