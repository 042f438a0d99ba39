"""Token alignment, phrase fingerprints and whitening against plain versions.
All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from meridian.llm import token_alignment, whitening
from meridian.llm.phrase_fingerprints import MINIMA, add_fingerprints, fingerprint, likeness, phrase_ends

TEXTS = [
    "The ship left the harbour at dawn.", "The ship left the harbour at dawn.", None, "", " ", "  two  spaces\n\tand tabs ",
    "<|endoftext|> and </s> are words", "naïve 東京 😀 <0x41> ▁", "x" * 5000, "it's 1,000 km; isn't it?", "▁mark", " " * 3000 + "end",
]


def plain_alignment(texts, monkeypatch=None):
    """Every text encoded whole and each link counted one by one."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    a_tokens = token_alignment.byte_vocabulary(f"{folder}/byte_bpe_50k.json").tokens
    b_side = token_alignment.piece_vocabulary(f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_tokens[i] for i in a) != whole or b"".join(b_side.tokens[i] for i in b) != whole:
            found.append(([], [], [], ""))
            continue
        ends_b, at = {}, 0
        for k, i in enumerate(b):
            at += len(b_side.tokens[i])
            ends_b[at] = k
        at, start_a, start_b, links, groups = 0, 0, 0, [], []
        for k, i in enumerate(a):
            at += len(a_tokens[i])
            if at in ends_b:
                links.append((i, b[ends_b[at]]))
                groups.append(",".join(map(str, a[start_a : k + 1])) + "|" + ",".join(map(str, b[start_b : ends_b[at] + 1])))
                start_a, start_b = k + 1, ends_b[at] + 1
        found.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for a, b, links, digest in found
    ]


@pytest.mark.parametrize("fan_in", [64, 2])
def test_alignment_equals_plain_count(spark, monkeypatch, fan_in):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a string")
    rows = token_alignment.align_tokens(docs.repartition(5)).collect()
    assert sorted(tuple(r[1:]) for r in rows) == sorted(plain_alignment(TEXTS))
    assert sorted(r.doc_id or 0 for r in rows) == sorted(0 if i == 3 else i // 2 for i in range(len(TEXTS)))


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_long_text_in_pieces_has_the_same_tokens(monkeypatch):
    text = "It's a long road, isn't it? 12 km_ to  go … über Berge " * 400
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", 300)
    folder = os.environ["TOKENIZER_DIR"]
    for side in (token_alignment.byte_vocabulary(f"{folder}/byte_bpe_50k.json"), token_alignment.piece_vocabulary(f"{folder}/piece_bpe_32k.model")):
        pieces = list(token_alignment._pieces(text))
        assert len(pieces) > 10
        assert [i for piece in pieces for i in side.encode(piece)] == list(side.encode(text))


def test_phrases_are_new_stretches():
    text = b"abababababcabc"
    ends = [0, *phrase_ends(text)]
    phrases = [text[a:b] for a, b in zip(ends, ends[1:])]
    assert phrases == [b"a", b"b", b"ab", b"aba", b"ba", b"bc", b"abc"]


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(900)]
    one, other = " ".join(rng.choice(words[:400], 900)), " ".join(rng.choice(words[500:], 900))
    edited = one[: len(one) // 2] + other[len(other) // 2 :]
    rows = [(one, one, "x"), (one, edited, "x"), (one, other, "x"), (None, "", "x"), ("", one, "x")]
    docs = spark.createDataFrame(rows, "a string, b string, fa string")
    marked = add_fingerprints(docs, {"a": "fa", "b": "fb"})
    alike = [r[0] for r in marked.select(likeness(marked.fa, marked.fb)).collect()]
    assert alike[0] == alike[3] == 1 and alike[4] == 0
    assert alike[1] > alike[2] + 0.15
    assert len(fingerprint("x")) == 4 * MINIMA
    assert add_fingerprints(docs.limit(0), {"a": "fa"}).collect() == []


def test_signature_estimates_shared_phrases():
    rng = np.random.default_rng(6)
    sets, signatures = [], []
    base = " ".join(str(n) for n in rng.integers(0, 500, 4000))
    for cut in (0, 2000, 8000):
        text = (base[cut:] + base[:cut][::-1]).encode()
        ends = [0, *phrase_ends(text)]
        sets.append({text[a:b] for a, b in zip(ends, ends[1:])})
        signatures.append(fingerprint(text.decode()))
    for k in (1, 2):
        exact = len(sets[0] & sets[k]) / len(sets[0] | sets[k])
        equal = sum(signatures[0][i : i + 4] == signatures[k][i : i + 4] for i in range(0, 4 * MINIMA, 4)) / MINIMA
        assert abs(equal - exact) < 0.2


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 40).tolist()
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:50] + odd + [[1.0]])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string")
    result, model = whitening.whiten(table.repartition(7))
    found = {r.vec_id: r for r in result.collect()}
    assert sorted(found) == [*range(350), 354] and found[354].whitened is None

    x = np.floor(np.array(vectors) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 300 and np.allclose(model.variances, values[::-1], rtol=1e-9)
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-6)
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0))) for row in x]
    assert [int(found[i].deviation) for i in range(300)] == exact
    assert whitening.identity_error(model) < 1e-9


def test_whitening_of_odd_tables(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind))[0].collect() == []
    # Equal vectors have no variance; huge values still add up exactly.
    rows, model = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind))
    assert model.n == 1 and [r.whitened for r in rows.collect()] == [[None, None]] * 2
    rows, model = whitening.whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 0.0])], kind))
    # Next to such a variance the second one is rounding noise.
    found = [r.whitened for r in rows.orderBy("vec_id").collect()]
    assert np.allclose(np.abs([v[0] for v in found]), [1.5**0.5, 1.5**0.5, 0]) and {v[1] for v in found} == {None}
