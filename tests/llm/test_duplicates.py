"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from meridian.llm import decontaminate, near_duplicates, repeated_spans
from meridian.llm.components import connected_components

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sol", "var", "") for c in ("a", "is", "um", "ok", "ei")]


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def removed_by_brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            window = raw[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("sorted_group", [repeated_spans.SORTED_GROUP, 3])
def test_repeated_passages_equal_brute_force(spark, sorted_group):
    rng = random.Random(5)
    shared = [made_up(rng, n) for n in (20, 40, 90)]
    rows = [(i, made_up(rng, rng.randint(0, 40)) + rng.choice(["", "é", *shared]) + made_up(rng, 25) + rng.choice(shared)) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "ab" * 900), (203, made_up(rng, 5)), (204, rows[3][1]), (5, rows[5][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS n").repartition(4)
    got = {r[0]: tuple(r[1:5]) for r in repeated_spans.repeated_span_digest(frame, sorted_group).collect()}
    assert got == removed_by_brute_force(rows)


def test_cut_texts_stay_valid(spark):
    passage = "ü" + made_up(random.Random(6), 30) + "ü"
    rows = [(1, passage + "a", "x"), (2, "b" + passage + "c", None), (None, "kept", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in repeated_spans.without_repeated_spans(docs).collect()}
    assert got == {1: passage + "a", 2: "bc", None: "kept"}


@pytest.mark.parametrize("second_pass_alone", [False, True])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, second_pass_alone):
    if second_pass_alone:
        monkeypatch.setattr(near_duplicates, "first_pairs", lambda shared: shared.filter("false").selectExpr("id AS a", "id AS b"))
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rng = random.Random(3)
    originals = [made_up(rng, rng.randint(90, 300)) for _ in range(12)]
    texts = originals + [edited(rng, t, rng.randint(0, 4)) for t in originals for _ in range(rng.choice([0, 1, 3, 20]))]
    rng.shuffle(texts)
    texts += ["one two", "one  two\n", "one three", "", None, " \n"]
    rows = list(enumerate(texts))

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").repartition(3)
    got = {r[0]: r[1] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    assert near_duplicates.one_per_group(docs).count() == len(set(got.values()))


def test_no_document_is_lost_for_its_doc_id(spark):
    rng = random.Random(10)
    a, b, c, d = (made_up(rng, 120) for _ in range(4))
    rows = [(3, a), (5, a + " more"), (5, b), (5, b), (None, c), (None, c + " more"), (None, b), (None, d), (7, None), (None, "")]
    kept = near_duplicates.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {(3, a), (5, b), (None, d), (7, None), (None, "")} < {tuple(r) for r in kept}


def test_same_sentences_in_another_order_are_no_duplicates():
    import numpy as np

    words = np.random.default_rng(1).integers(0, 1 << 60, 2000).astype(np.uint64)
    assert near_duplicates.similarity(words, words) == 1.0
    assert near_duplicates.similarity(words, np.roll(words, 1000)) == 0.0


def test_a_moved_sentence_leaves_near_duplicates(spark):
    words = [f"w{i}" for i in range(500)]
    moved = words[:100] + words[120:400] + words[100:120] + words[400:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(moved))], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()} == {(1, 1), (2, 1)}


@pytest.mark.parametrize("strip", [near_duplicates.STRIP_WORDS, 7])
def test_common_words_and_edits_agree(monkeypatch, strip):
    import numpy as np

    monkeypatch.setattr(near_duplicates, "STRIP_WORDS", strip)
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (rng.integers(0, 6, rng.integers(1, 90)).astype(np.uint64) for _ in range(2))
        assert len(a) + len(b) - 2 * near_duplicates.common_words(a, b) == near_duplicates.edit_distance(a, b, 200)


def test_outlines_of_similar_texts_are_close():
    import numpy as np

    rng = np.random.default_rng(2)
    for common in (4, 60, 400, 5000):
        own = common // 8
        hashes = rng.integers(0, 1 << 63, common + 2 * own).astype(np.uint64)
        sets = np.concatenate([hashes[: common + own], hashes[:common], hashes[common + own :]])
        bits = near_duplicates.outlines(sets, np.repeat([0, 1], common + own), 2)
        odd, least = (sum(int(x).bit_count() for x in half) for half in np.split((bits[0] ^ bits[1]).view(np.uint64), 2))
        assert odd <= 2 * own and least <= near_duplicates.LEAST_DISTANCE


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    items = [(i, made_up(rng, rng.randint(25, 60))) for i in range(20)]
    docs, planted = [], set()
    for i in range(60):
        text = made_up(rng, rng.randint(0, 200))
        if i % 3 == 0:
            item, said = items[i % 20]
            words = edited(rng, said, len(said.split()) // 10).split(" ")
            del words[7]
            text += " " + " ".join(words).upper() + ". " + made_up(rng, 30)
            planted.add((i, item))
        docs.append((i, text))
    docs += [(70, None), (71, "")]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "a b"), (None, items[1][1])], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted


def aligned_by_brute_force(item: list[str], text: list[str]) -> int:
    """Smith-Waterman score, cell by cell."""
    before, best = [0] * (len(text) + 1), 0
    for word in item:
        now = [0]
        for k, other in enumerate(text):
            now.append(max(0, before[k] + (1 if word == other else -1), before[k + 1] - 1, now[k] - 1))
        before, best = now, max(best, *now)
    return best


def test_leaks_equal_alignment_of_every_pair(spark):
    rng = random.Random(12)
    items = [(i, made_up(rng, rng.randint(9, 50))) for i in range(12)]
    docs = []
    for i in range(48):
        said = items[i % 12][1]
        # Made-up leaks: from a copy to one with a tenth of its words replaced, some in the middle of long texts.
        part = edited(rng, said, i // 12 * len(said.split()) // 30)
        docs.append((i, " ".join([made_up(rng, rng.choice([0, 5, 3000 if i < 4 else 50])), part, made_up(rng, 20)])))
    expected = {}
    for doc_id, text in docs:
        for item_id, said in items:
            score = aligned_by_brute_force(said.split(), text.split())
            if score >= 8 and score >= decontaminate.LEAST_SCORE * len(said.split()):
                expected[doc_id, item_id] = round(score / len(said.split()), 9)
    # Rows that are there twice, and one text without a doc_id.
    docs += [docs[5], (None, docs[6][1])]
    expected |= {(None, item): score for (doc, item), score in expected.items() if doc == 6}
    benchmark = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in found} == expected
    assert len(found) == len(expected) >= 48


def test_a_task_cuts_passages_or_aligns_them(spark, capsys):
    """Both in one task take two Python workers, which stay in memory afterwards."""
    text = made_up(random.Random(8), 30)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, text)], "item_id long, text string"))
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert found.count() == 1


def test_leaks_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, made_up(random.Random(1), 30))], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == 1


def test_a_text_may_begin_inside_an_item(spark):
    said = made_up(random.Random(9), 40)
    docs = spark.createDataFrame([(1, said.split(" ", 1)[1]), (2, said.split(" ", 3)[3])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, said)], "item_id long, text string")
    for parts in (1, 2):
        found = decontaminate.find_leaks(docs.repartition(parts, "doc_id"), benchmark)
        assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(1, 5, 0), (2, 5, 0)}


@pytest.mark.parametrize(
    "operator",
    [near_duplicates.near_duplicate_groups, near_duplicates.one_per_group, repeated_spans.repeated_span_digest, repeated_spans.without_repeated_spans],
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
