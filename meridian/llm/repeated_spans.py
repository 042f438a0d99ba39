"""Remove passages that an earlier document (or an earlier place) already has.

Two texts share a passage of ``LENGTH`` bytes exactly if two suffixes of the
corpus agree in their first ``LENGTH`` bytes, so a sorted list of suffixes has
them side by side. Sorting every suffix of a large corpus is out of reach, but
most cannot have a partner, which cheap anchors tell: of the short grams in a
window the one with the least hash is its anchor, and equal windows have equal
anchors. Neighbouring windows mostly share one, so there is about one anchor per
35 bytes. Only where an anchor occurs more than once are suffixes compared:

1. of occurrences in the same surroundings all but the first are copies, without
   looking at the text again;
2. where surroundings differ, the suffixes of the first ones are sorted by
   merging: two are compared by a binary search over prefix hashes for the end
   of their common extension, and equal ones are confirmed byte by byte;
3. an anchor with very many different surroundings would make too large a group
   to sort: there each window finds its first occurrence by an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import blocks
from meridian.llm.storage import stored

LENGTH = 100
GRAM = 24
# Anchors with more surroundings than this go by aggregation (case 3). So many
# take about 100 MB of working memory to sort.
SORTED_GROUP = 20_000

_PLACE = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 22


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, number of
    windows, where the anchor stands in the run, hash of the anchor, hash of the
    bytes that the run covers."""
    span = length - GRAM + 1
    prefix = blocks.prefix_hashes(blocks.BYTE_VALUES[data])
    found = []
    # Windows that start in [low, high); texts of any size pass in such chunks.
    for low in range(0, max(len(data) - length + 1, 0), _CHUNK):
        high = min(low + _CHUNK, len(data) - length + 1)
        places = np.arange(low, high + span - 1)
        grams = blocks.mix(blocks.stretch_hashes(prefix, places, places + GRAM))
        # The least hash wins, of equal ones the first.
        least = (grams & ~_PLACE) | (places - low).astype(np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: width - span], least[span - width :])
        anchor = (least & _PLACE).astype(np.int64) + low
        starts = np.arange(low, high)
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + length <= offsets[text + 1]
        starts, text, anchor = starts[inside], text[inside], anchor[inside]
        if not len(starts):
            continue
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
        count = np.diff(np.r_[first, len(starts)])
        begin = starts[first]
        found.append(
            (
                text[first], begin - offsets[text[first]], count, anchor[first] - begin, grams[anchor[first] - low],
                blocks.mix(blocks.stretch_hashes(prefix, begin, begin + count + length - 1)),
            )
        )
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 6


def _repeats(*columns: np.ndarray) -> np.ndarray:
    """Which rows equal their predecessor in all of ``columns``."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def _later(anchor: np.ndarray, run: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: the first of each (anchor, run), and the copies that
    stand at a later place than it. A repeated row of one document stands at
    the same place and is neither."""
    first = ~_repeats(anchor, run)
    leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    return first, (doc_id != doc_id[leader]) | (start != start[leader])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of every text. Copies within a block are marked here already, so
    that a passage found everywhere reaches its group once per block."""
    for rows, data, offsets in blocks.text_blocks(batches):
        text, begin, count, lead, anchor, run = anchor_runs(data, offsets)
        doc_id = rows.column(0).to_numpy()[text]
        anchor, run = anchor.astype(np.uint64).view(np.int64), run.astype(np.uint64).view(np.int64)
        order = np.lexsort((begin, doc_id, run, anchor))
        columns = [c[order] for c in (anchor, run, doc_id, begin, count, lead)]
        copy = _later(*columns[:4])[1]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns[:3]), *(pa.array(c.astype(np.int32)) for c in columns[3:]), pa.array(copy)],
            names=["anchor", "run", "doc_id", "start", "n", "lead", "copy"],
        )


_RUN = "anchor long, run long, doc_id long, start int, n int, lead int, copy boolean"

# What remains to be done with a run.
_COPY, _SORT, _AGGREGATE = 0, 1, 2


def _classify(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by anchor, run, doc_id and start: say what each needs, and
    leave out those without a partner. Of an anchor that goes on in the next
    batch only the first of each surroundings is held, up to ``most``."""
    names = ["anchor", "doc_id", "start", "n", "lead", "kind"]

    def out(rows: np.ndarray, kind: np.ndarray | int) -> pa.RecordBatch:
        anchor, _, doc_id, start, n, lead = rows
        small = [pa.array(c.astype(np.int32)) for c in (start, n, lead, np.broadcast_to(kind, len(start)))]
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc_id), *small], names=names)

    held = np.zeros((6, 0), np.int64)
    crowded = None  # an anchor whose group is known to be too large
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6)])
        copy = batch.column(6).to_numpy(zero_copy_only=False)
        yield out(rows[:, copy], _COPY)
        fresh = np.r_[np.zeros(held.shape[1], bool), np.ones((~copy).sum(), bool)]
        rows = np.concatenate([held, rows[:, ~copy]], axis=1)
        if not rows.shape[1]:
            continue
        first, later = _later(*rows[:4])
        yield out(rows[:, later], _COPY)
        # The leader of a crowded group has been passed on before.
        passed = ~fresh & (rows[0] == crowded) if crowded is not None else np.zeros(len(fresh), bool)
        rows, passed = rows[:, first], passed[first]
        _, group, sizes = np.unique(rows[0], return_inverse=True, return_counts=True)
        size = sizes[group]
        last = rows[0] == rows[0, -1]
        many = (size > most) | (rows[0] == crowded if crowded is not None else False)
        yield out(rows[:, many & ~passed], _AGGREGATE)
        yield out(rows[:, ~many & ~last & (size > 1)], _SORT)
        crowded = rows[0, -1] if many[-1] else None
        held = rows[:, -1:] if many[-1] else rows[:, last]
    if crowded is None and held.shape[1] > 1:
        yield out(held, _SORT)


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share."""
    hash_a, hash_b = blocks.stretches_from(prefix, a), blocks.stretches_from(prefix, b)
    agree = lambda k, n: hash_a(k, n) == hash_b(k, n)
    shared = np.zeros(len(a), np.int64)
    every = np.arange(len(a))
    whole = agree(every, length)
    shared[whole] = length
    left = every[~whole]
    low, high = np.zeros(len(left), np.int64), np.full(len(left), length)
    while len(left) and (high - low > 1).any():
        middle = (low + high) // 2
        same = agree(left, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle)
    shared[left] = low
    return shared


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Stable merge sort of the suffixes ``at`` by their first ``LENGTH`` bytes,
    within each run of equal ``group``; returns the new order. All groups are
    merged at once: an item's new place is its own rank plus the number of
    items of the neighbouring run before it, found by binary search."""
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    begin, end = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    order = np.arange(len(at))
    width = 1
    while (active := np.flatnonzero(end - begin > width)).size:
        base = begin[active] + (active - begin[active]) // (2 * width) * (2 * width)
        left = active - base < width
        low = np.minimum(base + np.where(left, width, 0), end[active])
        high = np.minimum(low + width, end[active])
        other = low.copy()
        left_open = np.flatnonzero(low < high)
        while left_open.size:
            middle = (low[left_open] + high[left_open]) // 2
            x, y = at[order[middle]], at[order[active[left_open]]]
            shared = common_extension(prefix, x, y)
            equal = shared >= LENGTH
            step = np.where(equal, 0, shared)
            before = np.where(equal, ~left[left_open], data[x + step] < data[y + step])
            low[left_open] = np.where(before, middle + 1, low[left_open])
            high[left_open] = np.where(before, high[left_open], middle)
            left_open = left_open[low[left_open] < high[left_open]]
        place = base + (active - base) - np.where(left, 0, width) + (low - other)
        merged = order.copy()
        merged[place] = order[active]
        order, width = merged, 2 * width
    return order


def _later_windows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Windows of the given pieces (sorted by anchor, doc_id, start) that an
    earlier piece has too, as doc_id, start, n."""
    anchor, doc_id, start, n, lead = (rows.column(i).to_numpy().astype(np.int64) for i in range(5))
    _, data, offsets = next(blocks.text_blocks(iter([rows]), "piece", whole=True))
    prefix = blocks.prefix_hashes(blocks.BYTE_VALUES[data])
    piece = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[piece] + window
    # Equal windows have their anchor at the same place.
    group = (np.cumsum(~_repeats(anchor)) * (2 * LENGTH))[piece] + lead[piece] - window
    by_group = np.argsort(group, kind="stable")
    order = by_group[sort_suffixes(data, prefix, at[by_group], group[by_group])]
    near = np.flatnonzero(_repeats(group[order]))
    a, b = at[order[near - 1]], at[order[near]]
    equal = common_extension(prefix, a, b) >= LENGTH
    for k in range(0, len(near), 1 << 15):
        bytes_of = lambda x: data[x[k : k + (1 << 15), None] + np.arange(LENGTH)]
        equal[k : k + (1 << 15)] &= (bytes_of(a) == bytes_of(b)).all(axis=1) if len(near) else True
    later = np.zeros(len(at), bool)
    later[order[near[equal]]] = True
    # The same place of a repeated row is no copy of itself.
    later &= ~_repeats(anchor, doc_id, start)[piece]
    begins = np.flatnonzero(later & ~(_repeats(piece) & np.r_[False, later[:-1]]))
    ends = np.flatnonzero(later & ~np.r_[_repeats(piece)[1:] & later[1:], False]) + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id[piece[begins]]), pa.array((start[piece] + window)[begins].astype(np.int32)), pa.array((ends - begins).astype(np.int32))],
        names=["doc_id", "start", "n"],
    )


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted pieces into blocks of whole groups and compare each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for k in range(0, batch.num_rows, 4096):
            held.append(batch.slice(k, 4096))
            size += held[-1].num_rows
            if size >= 8192:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                anchor = rows.column(0).to_numpy()
                cut = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
                if cut:
                    yield _later_windows(rows.slice(0, cut))
                    held, size = [rows.slice(cut)], rows.num_rows - cut
    if size:
        yield _later_windows(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _cut(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed windows out of each text."""
    for rows, data, offsets in blocks.text_blocks(batches):
        kept, spans = [], []
        windows = rows.column(2)
        for i in range(rows.num_rows):
            raw = data[offsets[i] : offsets[i + 1]]
            found = windows[i].values
            if not windows[i].is_valid or not len(found):
                kept.append(raw.tobytes())
                spans.append([])
                continue
            start, n = found.field(0).to_numpy(), found.field(1).to_numpy()
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + n + LENGTH - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept.append(raw[~gone].tobytes())
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, _SPANS), *rows.columns[3:]],
            names=["doc_id", "n_bytes", "kept", "spans", *names],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def cut_repeated_spans(documents: DataFrame, sorted_group: int = SORTED_GROUP, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_bytes, ``kept`` (the bytes that remain) and ``spans`` (start and
    end of each removed stretch, in bytes) for each row of ``documents``
    (doc_id, text).

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in
    a document with a smaller doc_id, or further ahead in the same one. Null and
    empty texts have no bytes; rows without doc_id are left whole. A doc_id
    stands for one text: its repeated rows are treated alike and aren't copies
    of each other. Of the other columns those named in ``carry`` are returned as
    ``carried_0``, ``carried_1`` and so on."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text")
    runs = texts.filter("doc_id IS NOT NULL").mapInArrow(_find_runs, _RUN)
    # Copies only pass through, so they are spread evenly.
    key = F.when(F.col("copy"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    sorted_runs = runs.repartition(parts, key).sortWithinPartitions("anchor", "run", "doc_id", "start")
    marked = stored(
        sorted_runs.mapInArrow(partial(_classify, sorted_group), "anchor long, doc_id long, start int, n int, lead int, kind int"), "repeated-runs"
    )

    # Both joins below read the same shuffled texts.
    placed = texts.repartition(parts, "doc_id")
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + LENGTH - 1)
    pieces = marked.join(placed, "doc_id").select(
        "anchor", "doc_id", "start", "n", "lead", piece.alias("piece"), "kind"
    )
    compared = (
        pieces.filter(F.col("kind") == _SORT).drop("kind").repartition(parts, "anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_compare_suffixes, "doc_id long, start int, n int")
    )
    windows = (
        pieces.filter(F.col("kind") == _AGGREGATE)
        .select("doc_id", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
        .select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.substring("piece", F.col("at") + 1, F.lit(LENGTH)).alias("window"))
    )
    place = F.struct("doc_id", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"))
    aggregated = windows.join(firsts, "window").filter(place != F.col("first")).select("doc_id", "start", F.lit(1).alias("n"))
    later = marked.filter(F.col("kind") == _COPY).select("doc_id", "start", "n").unionByName(compared).unionByName(aggregated)
    listed = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("windows"))
    carried = [f"carried_{i}" for i in range(len(carry))]
    if carry:
        placed = documents.select("doc_id", "text", *(F.col(c).alias(n) for c, n in zip(carry, carried)))
    kinds = "".join(f", {n} {documents.schema[c].dataType.simpleString()}" for c, n in zip(carry, carried))
    return placed.join(listed, "doc_id", "left").select("doc_id", "text", "windows", *carried).mapInArrow(
        partial(_cut, carried), "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>" + kinds
    )


def repeated_span_digest(documents: DataFrame, sorted_group: int = SORTED_GROUP) -> DataFrame:
    """What ``cut_repeated_spans`` takes out of each document, in numbers."""
    cut = cut_repeated_spans(documents, sorted_group)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated passages taken out of their texts. Half a
    character at the edge of a passage goes with it; so do the replacement
    characters of a text that is cut. A null text comes back empty."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    cut = cut_repeated_spans(documents, carry=others)
    text = F.col("kept").cast("string")
    whole = F.when(F.size("spans") > 0, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)
    found = {"doc_id": F.col("doc_id"), "text": whole} | {c: F.col(f"carried_{i}") for i, c in enumerate(others)}
    return cut.select(*(found[c].alias(c) for c in documents.columns))
