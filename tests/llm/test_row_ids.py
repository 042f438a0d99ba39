"""Stages of a corpus pipeline on documents that share a doc_id or have none.
All texts are made up for the tests."""

from __future__ import annotations

import random

from meridian.llm import decontaminate, mixing, quality_rules, repeated_spans
from meridian.llm.row_ids import by_row, free_name
from meridian.llm.storage import stored


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def table(spark, rows):
    names = "doc_id bigint, text string, lang string, source string, copy string, _hash string, _row string"
    return stored(spark.createDataFrame([(i, t, "en", "web", "c", "h", "r") for i, t in rows], names).coalesce(1), "test-documents")


def test_passages_leave_the_document_that_repeats_them(spark):
    passage = words(1)
    rows = [(1, f"{passage} {words(2)}"), (2, "short"), (2, f"{words(3)} {passage}"), (None, f"{passage} {words(4)}"), (None, words(5))]
    found = by_row(table(spark, rows), repeated_spans.without_repeated_spans).collect()
    texts = {r.text.strip() for r in found}
    assert texts == {rows[0][1], "short", words(3), words(4), words(5)}
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, 1, 2, 2]
    assert {(r.copy, r._hash, r._row) for r in found} == {("c", "h", "r")}


def test_leaks_go_without_their_namesakes(spark):
    item = words(6, 20)
    rows = [(1, words(7)), (1, f"{words(8)} {item}"), (None, f"{item} {words(9)}"), (None, words(10)), (2, f"{words(11)} one of the few")]
    items = spark.createDataFrame([(1, item), (2, "one of the")], "item_id bigint, text string")
    found = by_row(table(spark, rows), lambda docs: decontaminate.without_leaks(docs, items)).collect()
    assert {r.text for r in found} == {rows[0][1], rows[3][1], rows[4][1]}


def test_user_columns_survive_filter_and_mix(spark):
    rows = [(i // 2, words(i, 80)) for i in range(40)]
    docs = table(spark, rows)
    assert quality_rules.reject(docs).columns == docs.columns
    mixed = by_row(docs, mixing.mixed_corpus)
    assert mixed.columns == [*docs.columns, "copy_"]
    # Each document has its own text and its copies are numbered from 1.
    taken = {}
    for r in mixed.collect():
        taken.setdefault((r.doc_id, r.text), []).append(r.copy_)
    assert set(taken) <= set(rows) and all(sorted(n) == list(range(1, len(n) + 1)) for n in taken.values())
    assert 36 <= sum(map(len, taken.values())) <= 44


def test_free_name():
    assert free_name("copy", ["Copy", "copy_"]) == "copy__" and free_name("copy", ["text"]) == "copy"
