"""Which tokens of two tokenizers end at the same places of a corpus.

Each text is encoded by a byte-level tokenizer (A) and by a piece tokenizer (B).
Where tokens of both end at one byte they are linked. How often a pair of tokens
is linked in the whole corpus says which token of A stands for a token of B, for
example when embeddings are carried over to another vocabulary.

The links are counted outside memory. Tasks write each block of texts as runs of
(pair, document) records, compressed with zstd, dealt by the low bits of B's token
and sorted by B's token first. Runs are merged with a heap, ``FAN_IN`` at a time,
until one is left per radix; in its order all partners of a token of B stand
together, which gives the token's highest count. The counts then go back to the
stored records, document by document.

Of two tokens that end at one byte one is a suffix of the other. Hence there are
at most (size of A) x (longest token of A) + (size of B) x (longest token of B)
pairs however large the corpus is, and the table of pairs can be sent to all tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.blocks import text_blocks
from meridian.llm.storage import stored

RADIXES = 16
FAN_IN = 64
ID_BITS = 21
PIECE_CHARS = 1 << 18

# How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's pattern matcher overflows on very long white space.
LONG_SPACE = re.compile(r"\s{1000}")
WORD_GAP = re.compile(r"(?<=\w) (?=\w)")

FIGURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
_RUN = "radix int, pairs binary, documents binary"


class Vocabulary(NamedTuple):
    """``encode`` takes a text without the space that both tokenizers put first."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


@lru_cache(maxsize=4)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON file. Special tokens are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Bytes that print stand for themselves; the others, in order, for U+0100 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in model["added_tokens"]}
    ranks = {bytes(map(byte_of.get, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return plain.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    return Vocabulary(encode, tokens)


@lru_cache(maxsize=4)
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece BPE tokenizer, which puts a space first by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at single spaces between words. Neither tokenizer joins
    what stands on both sides, so the pieces give the tokens of the whole."""
    at = 0
    while len(text) - at > PIECE_CHARS and (gap := WORD_GAP.search(text, at + PIECE_CHARS)):
        yield text[at : gap.start()]
        at = gap.end()
    yield text[at:]


def _encode(texts: list[str | None], vocabularies: tuple[Vocabulary, Vocabulary]) -> tuple[list[np.ndarray], np.ndarray]:
    """Both sides' tokens of all texts, and how many each text has on each side.
    A text that its tokens don't spell exactly has none."""
    ids: tuple[list, list] = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    counts = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts):
        found: tuple[list, list] = ([], [])
        for piece in _pieces(text) if text else ():
            spelled = b" " + piece.encode()
            for side, vocabulary in enumerate(vocabularies):
                tokens = vocabulary.encode(piece)
                if b"".join(map(vocabulary.tokens.__getitem__, tokens)) != spelled:
                    break
                found[side].append(np.array(tokens, np.int64))
            else:
                continue
            break
        else:
            for side in (0, 1):
                ids[side].extend(found[side])
                counts[side, i] = sum(map(len, found[side]))
    return [np.concatenate(side) for side in ids], counts


@lru_cache(maxsize=2)
def _written(sizes: tuple[int, int]) -> list[bytes]:
    """Each token id as text, within a group (even entries) and as its side's last (odd)."""
    return [b"%d%c" % (i, end) for size, last in zip(sizes, b"|;") for i in range(size) for end in (44, last)]


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(column.astype(np.int64).tobytes() for column in columns))


def _unpacked(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(columns, -1)


def _align(texts: list[str | None], vocabularies: tuple[Vocabulary, Vocabulary]) -> tuple[dict, list[dict]]:
    """Figures of each text, and the block's runs."""
    (a, b), counts = _encode(texts, vocabularies)
    lengths = [np.array(list(map(len, v.tokens)), np.int64) for v in vocabularies]
    ends_a, ends_b = lengths[0][a].cumsum(), lengths[1][b].cumsum()
    common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    stops = counts.cumsum(1)
    owner = np.searchsorted(stops[0], last_a, "right")

    # Write groups in order: a token stands behind the tokens of its own side before
    # it and those of the other side in earlier groups (B: in its own group too).
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = 2 * a + np.isin(ends_a, common, assume_unique=True)
    out[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(lengths[0]) + b) + np.isin(ends_b, common, assume_unique=True)
    written = _written((len(lengths[0]), len(lengths[1])))
    digests, at = [], 0
    for stop in stops.sum(0).tolist():
        text = b"".join(map(written.__getitem__, out[at:stop].tolist()))[:-1]
        digests.append(hashlib.sha256(text).hexdigest() if text else "")
        at = stop

    records, links = np.unique(((b[last_b] << ID_BITS | a[last_a]) << ID_BITS) | owner, return_counts=True)
    pairs, document = records >> ID_BITS, records & ((1 << ID_BITS) - 1)
    radix = (pairs >> ID_BITS) % RADIXES
    runs = []
    for r in np.unique(radix).tolist():
        mine = radix == r
        found, first, documents = np.unique(pairs[mine], return_index=True, return_counts=True)
        runs.append({
            "radix": r,
            "pairs": _packed(found, np.add.reduceat(links[mine], first)),
            "documents": _packed(np.repeat(found, documents), document[mine], links[mine]),
        })
    groups = np.bincount(owner, minlength=len(texts))
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "groups_sha256": digests}, runs


def aligned_blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per block of about a megabyte of texts: its documents' figures and
    the runs of its (pair, document) records."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_vocabulary(byte_path), piece_vocabulary(piece_path)
        for rows, _, _ in text_blocks(batches):
            figures, runs = _align(rows.column(1).to_pylist(), vocabularies)
            columns = [[rows.column(0).to_pylist()], *([list(column)] for column in figures.values()), [runs]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], ["doc_id", *figures, "runs"]
            )

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id array<{kind}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
        f"groups_sha256 array<string>, runs array<struct<{_RUN}>>"
    )
    types = [to_arrow_type(field.dataType) for field in schema]
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _entries(run: bytes) -> Iterator[tuple[int, int]]:
    pairs, counts = _unpacked(run, 2)
    return zip(pairs.tolist(), counts.tolist())


def _merge(table: pa.Table) -> pa.Table:
    """One run of the summed counts of several runs."""
    merged = heapq.merge(*map(_entries, table.column("pairs").to_pylist()))
    totals = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))]
    run = _packed(*np.array(totals, np.int64).reshape(-1, 2).T)
    return pa.table({"radix": pa.array([table.column("radix")[0].as_py()], pa.int32()), "pairs": pa.array([run], pa.binary())})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.column("pairs").to_pylist():
            pairs, counts = _unpacked(run, 2)
            b = pairs >> ID_BITS
            first = np.flatnonzero(np.diff(b, prepend=-1))
            best = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(b)))
            a = pairs & ((1 << ID_BITS) - 1)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (b, a, counts, counts == best))), ["b", "a", "links", "best"])


def token_pairs(blocks: DataFrame) -> DataFrame:
    """Every linked pair: tokens ``b`` and ``a``, ``links`` in the whole corpus, and
    whether no other token of A has more with this ``b`` (``best``, also for ties)."""
    runs = blocks.select(F.explode("runs").alias("run")).select("run.radix", "run.pairs")
    most = runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 0
    while True:
        parts = -(-most // FAN_IN) or 1
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))
        runs = stored(runs.withColumn("part", part).groupBy("radix", "part").applyInArrow(_merge, "radix int, pairs binary"), "token-runs")
        if parts == 1:
            return runs.mapInArrow(_rows, "b bigint, a bigint, links bigint, best boolean")
        most = parts


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: tokens of both sides, groups, links and how common those are.

    ``folder`` holds the tokenizers' files, on every machine; by default the one that
    ``TOKENIZER_DIR`` names. Places where tokens of both sides end cut a text into
    groups. ``n_best`` counts the links whose pair is the commonest of its token of
    B, ``count_sum`` adds up the corpus-wide links of every link's pair, and
    ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that its tokens don't spell exactly (a tokenizer
    may change white space), has zeros and an empty digest. Every row counts by itself,
    also with a null or repeated doc_id. Columns other than doc_id and text are left out."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    blocks = stored(aligned_blocks(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), "token-blocks")
    table = token_pairs(blocks).toArrow()
    pairs = table["b"].to_numpy() << ID_BITS | table["a"].to_numpy()
    order = np.argsort(pairs)
    known = docs.sparkSession.sparkContext.broadcast((pairs[order], table["links"].to_numpy()[order], table["best"].to_numpy()[order]))

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            for i in range(len(batch)):
                doc_id, n_a, n_b, groups, digests, runs = (batch.column(k)[i].values for k in range(6))
                sums = np.zeros((2, len(doc_id)), np.int64)
                for run in runs.field("documents").to_pylist():
                    pair, document, links = _unpacked(run, 3)
                    at = np.searchsorted(pairs, pair)
                    np.add.at(sums[0], document, links * best[at])
                    np.add.at(sums[1], document, links * counts[at])
                columns = [doc_id, n_a, n_b, groups, groups, *map(pa.array, sums), digests]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FIGURES}"
    names = [column.split()[0] for column in schema.split(", ")]
    return blocks.mapInArrow(contributions, schema)
