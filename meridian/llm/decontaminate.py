"""Find passages of benchmark items in training texts, also edited ones.

Of an item's word triples those that the corpus hardly uses serve as seeds, one
in every few words. The seeds join the corpus's triples to the items; around each
match a passage is cut from the document and aligned with the item
(Smith-Waterman). The score tells how much of the item is there, with words
replaced, added or left out.

The documents are read three times, whatever the size of the benchmark: to count
the items' triples, to find the seeds, and to cut the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm import blocks
from meridian.llm.storage import stored

SEED_WORDS = 3
# The rarest of so many neighbouring triples is a seed: every unchanged stretch
# of SEED_WORDS + STRIDE - 1 words holds one.
STRIDE = 3
# Part of an item's words that must be aligned, less replaced and added ones.
LEAST_SCORE = 0.5
LEAST_WORDS = 8
# Bits of the filter that keeps other triples of the corpus out of the joins
# (8 MB, however large the benchmark).
FILTER_BITS = 1 << 26
# Passages sent on at a time.
PASSAGES = 1000

# A-Z become lower case, ASCII punctuation separates words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and the word numbers at which texts begin."""
    data = _PLAIN[data]
    starts, ends, edges = blocks.words(data, offsets)
    return blocks.word_hashes(data, starts, ends), edges


def triples(words: np.ndarray) -> np.ndarray:
    return blocks.mix(blocks.grams(blocks.prefix_hashes(words), SEED_WORDS)).view(np.int64)


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.view(np.int64)))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The items long enough to be told from ordinary phrases: item (a number of
    its own), item_id, words and triples (hashes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks.text_blocks(batches):
            words, edges = plain_words(data, offsets)
            # The last places, where no triple fits any more, are cut off below.
            padded = np.zeros(len(words), np.int64)
            found = triples(words)
            padded[: len(found)] = found
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), _lists(words, edges), _lists(padded, edges)], names=["item_id", "words", "triples"]
            )

    texts = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    items = texts.mapInArrow(read, "item_id long, words array<long>, triples array<long>").filter(F.size("words") >= LEAST_WORDS)
    return stored(
        items.select(
            F.monotonically_increasing_id().alias("item"), "item_id", "words",
            F.expr(f"slice(triples, 1, size(triples) - {SEED_WORDS - 1})").alias("triples"),
        ),
        "benchmark-items",
    )


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, set for each value of the column ``triple``."""
    place = F.col("triple").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS >> 3, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _matches(
    batches: Iterator[pa.RecordBatch], known: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Triples that pass the filter ``known``: the rows they are from, and of each
    its row, its first word's number in the text and its hash."""
    for rows, data, offsets in blocks.text_blocks(batches):
        words, edges = plain_words(data, offsets)
        found = triples(words)
        place = found & (FILTER_BITS - 1)
        hit = np.flatnonzero(known[place >> 3] >> (place & 7).astype(np.uint8) & 1)
        row = np.searchsorted(edges, hit, "right") - 1
        # A triple doesn't reach into the next text.
        inside = hit + SEED_WORDS <= edges[row + 1]
        hit, row = hit[inside], row[inside]
        yield rows, row, hit - edges[row], found[hit]


def corpus_counts(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """How often the corpus has each triple that passes the filter: triple, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, found in _matches(batches, known):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(found, return_counts=True)], names=["triple", "n"])

    return texts.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))


def rare_seeds(items: DataFrame, counts: DataFrame) -> DataFrame:
    """The places of items whose triple is the rarest of a stretch of ``STRIDE``:
    item, at (word in the item), triple."""
    stretch = Window.partitionBy("item").orderBy("at").rowsBetween(0, STRIDE - 1)
    places = items.select("item", F.posexplode("triples").alias("at", "triple")).join(counts, "triple", "left")
    return (
        places.select(
            "item", "at", F.count(F.lit(1)).over(stretch).alias("size"),
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "triple")).over(stretch).alias("seed"),
        )
        .filter((F.col("size") == STRIDE) | (F.col("at") == 0))
        .select("item", "seed.at", "seed.triple")
        .distinct()
    )


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment (1 for an equal word, -1 for a replaced, added or
    missing one): its score per item word, and its first and last word."""
    columns = np.arange(len(words) + 1)
    before = np.zeros(len(words) + 1, np.int64)
    origin = columns.copy()
    best, first, last = 0, 0, 0
    for word in item:
        across = np.r_[0, before[:-1] + np.where(words == word, 1, -1)]
        down = before - 1
        now = np.maximum(np.maximum(across, down), 0)
        source = np.where(now == 0, columns, np.where(across >= down, np.r_[0, origin[:-1]], origin))
        # Words added to the text: carry the best score so far along the row.
        carried = now + columns
        top = np.maximum.accumulate(carried)
        leader = np.maximum.accumulate(np.where(carried == top, columns, 0))
        before, origin = top - columns, source[leader]
        k = int(before.argmax())
        if before[k] > best:
            best, first, last = int(before[k]), int(origin[k]), k - 1
    return best / max(len(item), 1), first, last


def _places(texts: DataFrame, items: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where items may stand in documents: one row per text with its places, each
    an item and the first and last word to align it with."""
    known = _filter_of(seeds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row, word, found in _matches(batches, known):
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(row), rows.column(1).take(row), pa.array(word), pa.array(found)],
                names=["doc_id", "text_hash", "word", "triple"],
            )

    hits = texts.select("doc_id", "text_hash", "text").mapInArrow(search, "doc_id long, text_hash long, word long, triple long")
    sizes = items.select("item", F.size("words").alias("size"))
    margin = F.floor(F.col("size") / 4) + 4
    # Seeds whose items would begin at about the same word share a passage.
    step = F.floor(margin / 2)
    low = F.floor((F.col("word") - F.col("at")) / step) * step - margin
    return (
        hits.join(seeds.join(sizes, "item"), "triple")
        .select("doc_id", "text_hash", "item", low.alias("low"), (low + step + F.col("size") + 3 * margin).alias("high"))
        .distinct()
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("item", "low", "high")).alias("places"))
    )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks.text_blocks(batches):
        words, edges = plain_words(data, offsets)
        places = rows.column(rows.schema.get_field_index("places"))
        row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        item, low, high = (column.to_numpy() for column in places.flatten().flatten())
        low = np.maximum(low, 0)
        start, end = low + edges[row], np.minimum(high + edges[row], edges[row + 1])
        for at in range(0, len(row), PASSAGES):
            some = slice(at, at + PASSAGES)
            cut = [words[a:b] for a, b in zip(start[some], end[some])]
            taken = pa.array(row[some])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(taken), rows.column(1).take(taken), pa.array(item[some]), pa.array(low[some]),
                    _lists(np.concatenate(cut), np.cumsum([0, *map(len, cut)])),
                ],
                names=["doc_id", "text_hash", "item", "low", "passage"],
            )


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        kept, found = [], []
        for k, (low, passage, words) in enumerate(zip(*(rows.column(name) for name in ("low", "passage", "words")))):
            score, first, last = align(words.values.to_numpy(), passage.values.to_numpy())
            if score >= LEAST_SCORE and score * len(words) >= LEAST_WORDS:
                kept.append(k)
                found.append((score, first + low.as_py(), last + low.as_py()))
        scores = [pa.array([f[c] for f in found], kind) for c, kind in enumerate((pa.float64(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(name).take(pa.array(kept, pa.int64())) for name in ("doc_id", "text_hash", "item", "item_id")), *scores],
            names=["doc_id", "text_hash", "item", "item_id", "score", "first_word", "last_word"],
        )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, the
    alignment's score (1: the whole item word by word) and the first and last
    of the document's words it covers.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Null or
    empty texts match nothing, nor do items with a null item_id or fewer than
    ``LEAST_WORDS`` words: so few words stand in ordinary texts too. Rows that are
    repeated in either table count once, while texts that share a doc_id, or items
    that share an item_id, each have results of their own. Of several places in a
    document the best counts, of equally good ones the first. Other columns are
    ignored."""
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").filter("text <> ''")
    items = benchmark_items(benchmark)
    counts = corpus_counts(texts, _filter_of(items.select(F.explode("triples").alias("triple"))))
    seeds = stored(rare_seeds(items, counts), "benchmark-seeds")
    places = stored(_places(texts, items, seeds), "benchmark-places")
    same_text = texts["doc_id"].eqNullSafe(places["doc_id"]) & (texts["text_hash"] == places["text_hash"])
    passages = texts.join(places, same_text).select(texts["doc_id"], texts["text_hash"], "text", "places")
    # Stored, so that a task cuts passages or aligns them: for both at once it would hold two Python workers.
    passages = stored(
        passages.mapInArrow(_passages, "doc_id long, text_hash long, item long, low long, passage array<long>"), "benchmark-passages"
    )
    scored = passages.join(items.select("item", "item_id", "words"), "item").mapInArrow(
        _aligned, "doc_id long, text_hash long, item long, item_id long, score double, first_word long, last_word long"
    )
    best = F.max(F.struct("score", (-F.col("first_word")).alias("before"), "last_word")).alias("best")
    return (
        scored.groupBy("doc_id", "text_hash", "item", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.score", (-F.col("best.before")).alias("first_word"), "best.last_word")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    leaked = find_leaks(documents, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
