"""Quality, licenses, URLs, chats, archive revisits and source mixing."""

from __future__ import annotations

import datetime
import hashlib
import random
import time

import pytest

from meridian.llm import chat_format, license_scan, mixing, quality_classifier, quality_rules, revisits, url_filter

DOCS = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80 + i % 50), "en", rng.choice(["a", None])) for i in range(300)]
    rows += [
        (1000, None, None, None), (1001, "", "en", "a"), (1002, "x y z x y z\nx\n \nx", "en", "a"),
        (1003, " ".join(w + "###" for w in prose(rng, 100).split()), "en", "a"), (1004, "été\x0bça va", "fr", "b"),
    ]
    got = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["kept"] for i in range(300))
    assert not any(got[i]["kept"] for i in range(1000, 1005))
    count = lambda i: tuple(got[i])[1:6]
    assert count(1000) == count(1001) == (0, 0, 0, 0, 0)
    assert count(1002) == (8, 8, 0, 1, 7)
    assert count(1004)[:2] == (2, 8)
    assert got[1003]["broken_rules"] == ["symbol_share"] and not got[1003]["base_failed"]
    assert quality_rules.reject(spark.createDataFrame(rows, DOCS)).count() == 300


@pytest.mark.parametrize("size", [20, 199, 200, 400])
def test_a_source_full_of_symbols_is_rejected_at_any_size(spark, size):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80), "en", "clean") for i in range(1000)]
    junk = lambda text: " ".join(w + "##" for w in text.split())
    rows += [(2000 + i, junk(prose(rng, 80)) if i % 10 < 3 else prose(rng, 80), "en", "mixed") for i in range(size)]
    kept = {r["doc_id"] for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).filter("kept").collect()}
    assert kept == {i for i, *_ in rows if i < 2000 or i % 10 >= 3}


def test_rows_are_rejected_by_their_own_text(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 80), "en", "a") for i in range(20)]
    good = [(None, prose(rng, 80), "en", "a"), (5, prose(rng, 80), None, "a")]
    bad = [(None, "short", "en", "a"), (5, "short", "en", "a"), (None, None, None, None)]
    kept = quality_rules.reject(spark.createDataFrame([*rows, *good, *bad], DOCS)).collect()
    assert {tuple(r) for r in kept} == {*rows, *good} and len(kept) == 22


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 100)) for i in range(400)]
    bad = [(i, (prose(rng, 4) + "!! ").upper() * 20) for i in range(400, 600)]
    docs = spark.createDataFrame([*good, *bad, (700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(600)] + [(3, None)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, labels).collect()
    assert len(scored) == 602 and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 80 and all(r["predicted"] == int(r["doc_id"] < 400) for r in held)
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_license_scan():
    text = "x Licensed under the Apache License, Version 2.0; cc by cc by. Größe MIT license"
    n_words, n_base, first, last, base, labels, score, spans = license_scan.scan_text(text)
    assert (n_words, n_base, first, last, base) == (16, 4, 4, 14, "apache,cc-by,mit")
    assert labels == "apache,apache-2.0,cc-by,mit" and 0.5 < score <= 1
    assert [s["label"] for s in spans] == ["apache-2.0", "cc-by", "cc-by", "mit"]
    assert license_scan.scan_text(None)[:6] == (0, 0, None, None, "", "")
    assert len(license_scan.signature_rules()) + len(license_scan.IDENTIFIERS) > 400


def test_a_license_name_hides_the_names_inside_it():
    labels = lambda text: license_scan.scan_text(text)[5]
    assert labels("under the GNU Lesser General Public License version 2.1 or") == "lgpl-2.1"
    assert labels("under the GNU Lesser General Public License or") == "lgpl"
    assert labels("under the GNU Affero General Public License version 3 or") == "agpl-3"


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"),
        ("SPDX-License-Identifier: BSD-3-Clause OR MIT\n\nReads XML or JSON", "bsd-3-clause,mit"),
        ("SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR ISC", "gpl-2,isc"),
        ("Released under GPLv3.", "gpl-3"),
        ("GNU GPLv3", "gpl-3"),
        ("licensed under the GPL", "gpl"),
        ("LGPL-2.1", "lgpl-2.1"),
        ("under the GNU Lesser General Public License version 2.1", "lgpl-2.1"),
        ("the GNU Lesser General Public License", "lgpl"),
        ("the GNU Affero General Public License, version 3", "agpl-3"),
        ("version 2 of the GNU Library General Public License", "lgpl-2"),
        ("https://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
        ("https://opensource.org/licenses/ISC", "isc"),
        ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
        ("Redistributions of source code must retain the above copyright notice", "bsd"),
        ("Python 2.0 and PHP 3.0 served a json page", ""),
    ],
)
def test_license_notices(notice, labels):
    assert license_scan.scan_text(f"some words {notice} more words")[5] == labels


def test_url_cascade_is_exact(spark):
    pages = [(i, f"http://{'spam' if i % 7 == 0 else 'site'}-{i % 900}.Example.net/p/{i}?q#f") for i in range(3000)]
    pages += [(9001, None), (9002, "no-scheme/x"), (9003, "https://a.ORG"), (9004, "https://b.example.org/es/x"), (9005, "ftp://x.com/de/1")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(frame, url_filter.spam_hosts(frame)).collect()}
    for i, url in pages[:3000]:
        assert got[i]["listed"] == ("spam" in url) and got[i]["verdict"] == ("block" if "spam" in url else "allow")
    assert (got[9001]["host"], got[9001]["path"], got[9001]["rule"]) == ("", "", None) and got[9002]["host"] == ""
    assert got[9003]["rule"] is None and got[9003]["host"] == "a.org"
    assert (got[9004]["rule"], got[9004]["verdict"]) == ("example.org/es/", "block")
    assert (got[9005]["rule"], got[9005]["verdict"]) == ("com/de/", "block")


def test_chat_round_trip(spark):
    # Invented turns that hold the template's own control strings.
    odd = r"\### Assistant: </turn> ok \1 \\0 </turn>"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 1, "assistant", None), (2, 0, "user: x", "a"), (None, 0, None, "\n")]
    got = {r["conv_id"]: r for r in chat_format.formatting_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == sha(f"user\n{odd}\nassistant\n{odd}\n") and got[1]["loss_sha256"] == sha(odd) and got[1]["valid"]
    assert got[2]["turns_sha256"] == sha("user: x\na\nassistant\n\n") and got[2]["loss_chars"] == 0 and not got[2]["valid"]
    assert got[None]["turns_sha256"] == sha("\n\n\n") and got[None]["n_turns"] == 1


def test_revisits(spark):
    at = lambda h: datetime.datetime(2026, 1, 1, h)
    tag = lambda t, **more: {"ETag": t, **more}
    rows = [
        (1, "http://www.a.example/x/", at(1), 200, tag('"1"', **{"Content-Length": "5", "Age": "1"}), "first"),
        (2, "https://A.example/x#top", at(2), 304, tag('W/"1"', **{"Content-Length": "0", "Age": "9"}), None),
        (3, "http://a.example/x", at(5), 200, tag('"2"'), "second"),
        (4, "http://a.example/x", at(5), 304, tag('"1"'), None),
        (5, "http://a.example/x", at(9), 304, tag('"2"'), None),
        (6, "http://b.example/", at(9), 304, tag('"2"'), None),
        (7, None, at(9), 304, None, None),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    assert {i: (r["outcome"], r["source_id"], r["body"]) for i, r in got.items()} == {
        2: ("resolved", 1, "first"), 4: ("changed", None, None), 5: ("resolved", 3, "second"), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert got[2]["headers"] == {"etag": 'W/"1"', "content-length": "5", "age": "9"}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.choice([3, 40, 40, 200])), "en", rng.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(1000, None, "en", "a"), (1001, "", "en", "empty")]
    frame = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(frame)
    got = mixed.collect()
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    for source in ("a", "b", None, "empty"):
        part = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 5
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(map(tuple, mixing.mix_sources(frame.repartition(3)).collect()), key=lambda r: r[0])


def test_a_mix_sends_no_rows_through_python_workers_of_their_own(spark, monkeypatch):
    """Rows given as a list are turned into a table by a second set of Python workers."""
    rng = random.Random(6)
    frame = spark.createDataFrame([(i, prose(rng, 20 + i), "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")

    def refuse(*args, **kwargs):
        raise AssertionError("rows from a list")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    assert mixing.mix_sources(frame).count() == 20


@pytest.mark.parametrize("operator", [quality_rules.judge, license_scan.scan_licenses, mixing.mix_sources, mixing.mixed_corpus])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: (ISC OR BSD-3-Clause-Clear) AND Zlib", {"isc", "bsd-3-clause-clear", "zlib"}),
    ("SPDX-License-Identifier: foo-1.2 or later OR Ruby. with curl", {"ruby", "curl"}),
    ("SPDX-License-Identifier: foo. Ruby", set()),
    ("Ruby and curl", set()),
])
def test_tagged_license_expressions(text, labels):
    normal, _ = license_scan.normal_words(text)
    assert {d.label for d in license_scan.detect(normal)} == labels


def test_long_license_expressions_take_linear_time():
    # Made up to have very many readings: "or later" as a suffix, or "or" and a name.
    license_scan.signature_rules()  # compiled once, before the clock starts
    began = time.monotonic()
    for text in ("SPDX-License-Identifier: foo" + " or later" * 10_000, "SPDX-License-Identifier: MIT or " * 10_000):
        license_scan.scan_text(text)
    assert time.monotonic() - began < 2
