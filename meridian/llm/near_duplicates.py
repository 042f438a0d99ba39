"""Near-duplicate documents by order MinHash and banded alignment.

A sketch holds the few least hashes among a text's five-word shingles, kept in
text order; a shingle that occurs again counts as another one. Texts that
differ by a few edits share most of these short sequences, while the same
sentences in another order don't. Texts that share one are candidates, which
an alignment of their words then confirms.

Two passes find every link among candidates that matters to the groups. The
first compares each text with a few partners only and joins most groups. The
second looks at the candidates that are still apart: outlines of 128 bytes
show which of them can be similar at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import blocks
from meridian.llm.components import connected_components
from meridian.llm.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
# Each of the sketches keeps SAMPLED shingles: two texts with similarity 0.8
# agree in one with probability 0.8**3, so about one pair in 1,300 is missed.
SKETCHES = 10
SAMPLED = 3
# An outline has two bits for each of 512 parts of the hash range. Of one kind,
# similar texts differ in 51 on average, and in more than LEAST_DISTANCE about
# once in 200,000 pairs.
OUTLINE_BITS = 512
LEAST_DISTANCE = 82
# Texts of a crowded key are compared in blocks of so many.
BLOCK_TEXTS = 5000
# Long texts are aligned in strips of so many words (at most 32 MB).
STRIP_WORDS = 16_384

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, SKETCHES + 1, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.uint64((1 << 64) - 1)


def shingles(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle of a block; ``edges`` are the
    word numbers at which texts begin. A shorter text is one shingle."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    places = np.arange(len(words))
    chosen = (places + SHINGLE <= edges[text + 1]) | (places == edges[text])
    places, text = places[chosen], text[chosen]
    ends = np.minimum(places + SHINGLE, edges[text + 1])
    return blocks.mix(blocks.stretch_hashes(blocks.prefix_hashes(words), places, ends)), text


def occurrences(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each shingle has stood in its text before."""
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    ranks = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = ranks - np.maximum.accumulate(np.where(fresh, ranks, 0))
    return occurrence


def order_sketches(hashes: np.ndarray, occurrence: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of ``SKETCHES`` keys per text that has shingles."""
    labelled = blocks.mix(hashes + occurrence * _ODD)

    sizes = np.bincount(text, minlength=n_texts)
    some = np.flatnonzero(sizes)
    row = np.repeat(np.arange(len(some)), sizes[some])
    begins = np.cumsum(sizes[some]) - sizes[some]
    keys = np.empty((len(some), SKETCHES), np.uint64)
    for j in range(SKETCHES):
        values = blocks.mix(labelled ^ _SEEDS[j])
        picked = np.full((len(some), SAMPLED), len(labelled))
        for k in range(SAMPLED):
            least = np.minimum.reduceat(values, begins)
            at = np.flatnonzero((values == least[row]) & (values != _MOST))
            picked[row[at], k] = at
            values[at] = _MOST
        picked.sort(axis=1)
        key = np.full(len(some), _SEEDS[j + 1])
        for column in picked.T:
            key = blocks.mix(key * _ODD + np.append(labelled, np.uint64(0))[column])
        keys[:, j] = key
    return keys


def outlines(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of 64-bit words per text, from its distinct shingles.

    The first half tells for each part of the hash range whether the number of
    shingles in it is odd: texts differ there in no more parts than they have
    shingles apart. That is sharp for short texts. The second half has a bit of
    each part's least hash, which estimates the similarity of long ones."""
    values = blocks.mix(hashes ^ _SEEDS[-1])
    part = text * OUTLINE_BITS + (values % np.uint64(OUTLINE_BITS)).astype(np.int64)
    odd = np.bincount(part, minlength=n_texts * OUTLINE_BITS) & 1
    least = np.full(n_texts * OUTLINE_BITS, _MOST)
    np.minimum.at(least, part, blocks.mix(values))
    low = (least != _MOST) & ((least & np.uint64(1)) == 1)
    bits = np.stack([odd.astype(bool), low]).reshape(2, n_texts, OUTLINE_BITS)
    return np.packbits(np.concatenate(bits, axis=1), axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, two hashes of the whole text, the sketches (none without words), the
    outline and the number of distinct shingles."""
    for rows, data, offsets in blocks.text_blocks(batches):
        starts, ends, edges = blocks.words(data, offsets)
        keys: list = [None] * rows.num_rows
        outline: list = [None] * rows.num_rows
        size = np.zeros(rows.num_rows, np.int64)
        if len(starts):
            hashes, text = shingles(blocks.word_hashes(data, starts, ends), edges)
            occurrence = occurrences(hashes, text)
            first = occurrence == 0
            outline = list(outlines(hashes[first], text[first], rows.num_rows))
            size = np.bincount(text[first], minlength=rows.num_rows)
            for i, row in zip(np.unique(text), order_sketches(hashes, occurrence, text, rows.num_rows).view(np.int64)):
                keys[i] = row
        whole = blocks.stretch_hashes(blocks.prefix_hashes(blocks.BYTE_VALUES[data]), offsets[:-1], offsets[1:])
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0), rows.column(2), pa.array(blocks.mix(whole).view(np.int64)),
                pa.array(keys, pa.list_(pa.int64())), pa.array(outline, pa.list_(pa.int64())), pa.array(size),
            ],
            names=["doc_id", "copy_a", "copy_b", "keys", "outline", "size"],
        )


def edit_distance(a: np.ndarray, b: np.ndarray, band: int) -> int | None:
    """Insertions and deletions that turn ``a`` into ``b``, None if there are more
    than ``band``: the furthest reach on each diagonal, edit by edit."""
    n, m = len(a), len(b)
    reach = {1: 0}
    for edits in range(band + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or (diagonal != edits and reach[diagonal - 1] < reach[diagonal + 1])
            x = reach[diagonal + 1] if down else reach[diagonal - 1] + 1
            y = x - diagonal
            step = 16
            while x < n and y < m:
                width = min(step, n - x, m - y)
                differ = a[x : x + width] != b[y : y + width]
                k = int(differ.argmax())
                if differ[k]:
                    x, y = x + k, y + k
                    break
                x, y, step = x + width, y + width, 4 * step
            if x >= n and y >= m:
                return edits
            reach[diagonal] = x
    return None


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``.

    The time doesn't depend on how many edits lie between the two. ``a`` is taken
    in strips, which bound the memory; each hands its carries to the next."""
    carries, others, found = [0] * len(b), b.tolist(), 0
    for begin in range(0, len(a), STRIP_WORDS):
        strip = a[begin : begin + STRIP_WORDS].tolist()
        places: dict[int, int] = {}
        for i, word in enumerate(strip):
            places[word] = places.get(word, 0) | 1 << i
        every = (1 << len(strip)) - 1
        row = every
        for j, word in enumerate(others):
            met = row & places.get(word, 0)
            if met or carries[j]:
                total = row + met + carries[j]
                carries[j] = total >> len(strip)
                row = (total | (row - met)) & every
        found += len(strip) - row.bit_count()
    return found


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common shingles of two word sequences that can be aligned, else 0.

    They can if at most 1 - ``SIMILARITY`` of their words are left out. Replaced
    words are few where most shingles are common, and a search edit by edit finds
    them soon. A moved passage spoils few shingles but leaves out all its words,
    so what that search doesn't reach is decided by the common subsequence."""
    sets = [np.unique(shingles(w, np.array([0, len(w)]))[0], return_counts=True) for w in (a, b)]
    common, i, j = np.intersect1d(sets[0][0], sets[1][0], assume_unique=True, return_indices=True)
    share = len(common) / (len(sets[0][0]) + len(sets[1][0]) - len(common))
    if share < SIMILARITY:
        return share
    most = int((1 - SIMILARITY) * (len(a) + len(b)))
    spoiled = sets[0][1].sum() + sets[1][1].sum() - 2 * np.minimum(sets[0][1][i], sets[1][1][j]).sum()
    if edit_distance(a, b, int(min(spoiled, most))) is not None:
        return share
    return share if len(a) + len(b) - 2 * common_words(a, b) <= most else 0.0


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 32):
            rows = batch.slice(k, 32)
            sides = []
            for name in ("text_a", "text_b"):
                _, data, offsets = next(blocks.text_blocks(iter([rows]), name, whole=True))
                starts, ends, edges = blocks.words(data, offsets)
                sides.append((blocks.word_hashes(data, starts, ends), edges))
            (a, at), (b, bt) = sides
            found = [similarity(a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]) for i in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found, pa.float64())], names=["a", "b", "similarity"])


def shared_keys(sketched: DataFrame) -> DataFrame:
    """(key, id, n) for every key that ``n`` > 1 of the texts (id, keys) have."""
    keyed = sketched.select("id", F.explode("keys").alias("key"))
    return keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key")


def first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first among texts that share a key.

    Every text meets its key's center and the texts with the smallest and the
    largest id. The center is the text whose keys are the most common ones,
    which is the original where edited copies share a key. Work is linear in
    the number of texts."""
    common = shared.groupBy("id").agg(F.sum("n").alias("common"))
    ranked = shared.select("id", "key").join(common, "id")
    centers = ranked.groupBy("key").agg(
        F.max(F.struct("common", (-F.col("id")).alias("id"))).alias("center"), F.min("id").alias("low"), F.max("id").alias("high")
    )
    met = shared.select("id", "key").join(centers, "key").select(
        F.explode(F.array(-F.col("center.id"), F.col("low"), F.col("high"))).alias("a"), F.col("id").alias("b")
    )
    pair = [F.least("a", "b"), F.greatest("a", "b")]
    return met.filter("a <> b").groupBy(pair[0].alias("_low"), pair[1].alias("_high")).agg(F.min("a").alias("a")).select(
        "a", (F.col("_low") + F.col("_high") - F.col("a")).alias("b")
    )


def remaining_pairs(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a key, lie in different groups so far, and have
    outlines close enough for similar texts; ``grouped`` has id, outline, size and group.

    Of each key, the texts outside its largest group are held against all its
    texts. A key with many of both is cut into blocks, so that no task gets
    more than ``BLOCK_TEXTS`` of either side at once; only close pairs leave
    the join."""
    named = shared.select("key", "id").join(grouped, "id")
    sizes = named.groupBy("key", "group").agg(F.count("*").alias("texts"))
    mixed = sizes.groupBy("key").agg(F.sum("texts").alias("n"), F.max(F.struct("texts", "group")).alias("main")).filter("n > main.texts")
    members = stored(
        named.join(mixed, "key").select(
            "key", "id", "outline", "size", "group", (F.col("group") == F.col("main.group")).alias("in_main"),
            F.ceil(F.col("n") / BLOCK_TEXTS).alias("rows"), F.ceil((F.col("n") - F.col("main.texts")) / BLOCK_TEXTS).alias("columns"),
        ),
        "near-duplicate-rest",
    )
    own = lambda blocks_: F.pmod(F.xxhash64("id"), F.col(blocks_))
    every = lambda blocks_: F.explode(F.sequence(F.lit(0), F.col(blocks_) - 1))
    all_texts = members.select(
        "key", own("rows").alias("row"), every("columns").alias("column"),
        F.col("id").alias("a"), F.col("outline").alias("outline_a"), F.col("size").alias("size_a"), F.col("group").alias("group_a"), "in_main",
    )
    others = members.filter("NOT in_main").select(
        "key", every("rows").alias("row"), own("columns").alias("column"),
        F.col("id").alias("b"), F.col("outline").alias("outline_b"), F.col("size").alias("size_b"), F.col("group").alias("group_b"),
    )
    differ = [F.bit_count(F.col("outline_a")[i].bitwiseXOR(F.col("outline_b")[i])) for i in range(2 * OUTLINE_BITS // 64)]
    odd, least = sum(differ[: len(differ) // 2]), sum(differ[len(differ) // 2 :])
    # Two sets of similarity s differ in (1 - s) / (1 + s) of their summed sizes.
    close = (odd <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size_a") + F.col("size_b")) + 1e-6) & (least <= LEAST_DISTANCE)
    apart = F.col("in_main") | (F.col("group_a") < F.col("group_b"))
    met = all_texts.join(others, ["key", "row", "column"]).filter(apart & close)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are near duplicates; ``texts`` has one row per doc_id.

    A center meets many texts: as side a its text is joined first, so that the
    second join spreads the pairs by their other side."""
    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    compared = joined.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long, similarity double")
    return compared.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id and group_id, the smallest doc_id among its near duplicates, for
    each row of ``documents`` (doc_id, text).

    Texts are near duplicates if at least ``SIMILARITY`` of their shingles are
    common and stand in the same order; groups are the connected components.
    Exact copies are found by their hashes and compared once. A null text, or one
    without words, is a group of its own. Repeated rows of a doc_id get the
    same group. Rows without doc_id get none. Other columns are ignored."""
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", "text")
    sketched = stored(
        texts.withColumn("copy_a", F.coalesce(F.xxhash64("text"), F.lit(0))).mapInArrow(
            _sketch, "doc_id long, copy_a long, copy_b long, keys array<long>, outline array<long>, size long"
        ),
        "near-duplicate-sketches",
    )
    copies = sketched.filter("keys IS NOT NULL").groupBy("copy_a", "copy_b")
    distinct = stored(
        copies.agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("outline").alias("outline"), F.first("size").alias("size")),
        "near-duplicate-texts",
    )
    shared = stored(shared_keys(distinct), "near-duplicate-keys")
    placed = texts.dropDuplicates(["doc_id"])

    def regrouped(grouped: DataFrame, links: DataFrame) -> DataFrame:
        """``grouped`` after joining the groups that ``links`` (a, b) connect."""
        merged = connected_components(links).select(F.col("id").alias("group"), "component")
        return grouped.join(merged, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")

    alone = distinct.select("copy_a", "copy_b", "id", "outline", "size", F.col("id").alias("group"))
    grouped = stored(regrouped(alone, confirmed(first_pairs(shared), placed)), "near-duplicate-groups")
    late = confirmed(remaining_pairs(shared, grouped.select("id", "outline", "size", "group")), placed)
    group_of = lambda side: grouped.select(F.col("id").alias(side), F.col("group").alias(f"group_{side}"))
    links = late.join(group_of("a"), "a").join(group_of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))

    named = regrouped(grouped, links).select("copy_a", "copy_b", F.col("group").alias("group_id"))
    return sketched.join(named, ["copy_a", "copy_b"], "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def one_per_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the
    document with the smallest doc_id stays, one without doc_id only if no other
    has one.

    Rows are told apart by number, so different texts under one doc_id are
    documents of their own. Rows equal in doc_id and text count once."""
    numbered = documents.dropDuplicates(["doc_id", "text"]).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(numbered, "near-duplicate-rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").select(documents.columns)
