"""Graph patterns against trying every combination of triples, and silences against a
plain walk through the messages."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby

import pytest
from meridian.functions.status import normalize_status
from meridian.operators.graph_pattern import Iri, Literal, Variable, partly_delivered_orders, query_graph
from meridian.operators.validation import accepted, checked
from meridian.plans import shipments

A, B, C = Variable("a"), Variable("b"), Variable("c")
TYPE = "http://example.org/type"
TRIPLES = [
    ("x", "p", "y", False, None), ("y", "p", "x", False, None), ("z", "p", "z", False, None),
    ("x", "q", "y", True, None), ("y", "q", "7", True, TYPE), ("z", "q", "7", True, None), ("x", "q", None, True, None),
]


def solutions(triples, pattern, known=None):
    """Try every triple for every item, one after the other."""
    known = known or {}
    if not pattern:
        return {tuple(sorted(known.items(), key=lambda kv: kv[0].name))}
    out = set()
    for s, p, o, is_literal, datatype in triples:
        if o is None:
            continue
        mine = dict(known)
        terms = Iri(s), Iri(p), Literal(o, datatype) if is_literal else Iri(o)
        if all(mine.setdefault(part, term) == term if isinstance(part, Variable) else part == term for part, term in zip(pattern[0], terms)):
            out |= solutions(triples, pattern[1:], mine)
    return out


@pytest.mark.parametrize("pattern", [
    [(A, Iri("p"), B), (B, Iri("p"), A)],
    [(A, Iri("p"), A)],
    [(A, B, C)],
    [(A, Iri("q"), C), (B, Iri("q"), C)],
    [(A, Iri("q"), Literal("7", TYPE))],
    [(A, Iri("q"), B), (C, Iri("p"), B)],
    [(A, Iri("p"), Iri("y")), (Iri("z"), Iri("p"), Iri("z"))],
    [(A, Iri("p"), Iri("y")), (Iri("z"), Iri("p"), Iri("x"))],
    [(A, Iri("p"), Iri("y")), (B, Iri("q"), Literal("7"))],
], ids=str)
def test_patterns_equal_trying_every_triple(spark, pattern):
    table = spark.createDataFrame(TRIPLES, "subject string, predicate string, object string, is_literal boolean, datatype string")
    expected = sorted(tuple(getattr(t, "value", None) or t.text for _, t in found) for found in solutions(TRIPLES, pattern))
    for items in (pattern, pattern[::-1]):
        got = query_graph(table, items)
        assert sorted(map(tuple, got.select(*sorted(got.columns)).collect())) == expected


def test_partly_delivered_orders(spark, data_root):
    folder = str(data_root / "sf0.001")
    links, status, ids = {}, {}, {}
    for r in shipments.merged_graph(spark, folder).collect():
        word = r.predicate.rsplit("/", 1)[-1].rsplit("#", 1)[-1]
        if word == "hasOrder":
            links.setdefault(r.object, set()).add(r.subject)
        elif word == "hasStatus":
            status.setdefault(r.subject, set()).add(r.object)
        elif word == "orderId":
            ids.setdefault(r.subject, set()).add(r.object)
    done, moving = (partly_delivered_orders()[k][2].value for k in (0, 3))
    expected = {
        (order, order_id, a, b)
        for order, mine in links.items() for a in mine for b in mine for order_id in ids.get(order, ())
        if done in status.get(a, ()) and moving in status.get(b, ())
    }
    got = [tuple(r) for r in shipments.query_graph(spark, folder).collect()]
    assert set(got) == expected and len(got) == len(expected)


def walked_silences(messages, now):
    out, limit = set(), timedelta(hours=48)
    for key, mine in groupby(sorted(messages, key=lambda r: (r.doc_key, r.timestamp, r.partition, r.offset)), key=lambda r: r.doc_key):
        mine = list(mine)
        for this, after in zip(mine, [*mine[1:], None]):
            if (after.timestamp if after else now) - this.timestamp > limit and (this.raw or "").lower() not in ("delivered", "returned"):
                out.add((key, this.timestamp, this.status, after.timestamp if after else None))
    return out
