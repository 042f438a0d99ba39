"""Questions to a triple table, asked as a graph pattern.

A pattern is a list of (subject, predicate, object). Each part is a :class:`Variable`, an
:class:`Iri` or a :class:`Literal`; triples that share a variable are joined on it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import DEFAULT_NAMESPACE


@dataclass(frozen=True)
class Variable:
    """Stands for one term, the same wherever it occurs; names a column of the answer."""

    name: str


@dataclass(frozen=True)
class Iri:
    value: str


@dataclass(frozen=True)
class Literal:
    """``datatype`` is the IRI of the literal's type, None for a plain string."""

    text: str
    datatype: str | None = None


Term = Variable | Iri | Literal
Pattern = list[tuple[Term, Term, Term]]


def partly_delivered_orders(ns: str = DEFAULT_NAMESPACE) -> Pattern:
    """Orders with one shipment delivered and another under way."""
    delivered, underway, order = Variable("delivered_iri"), Variable("underway_iri"), Variable("order_iri")
    return [
        (delivered, Iri(ns + "hasStatus"), Iri(ns + "Delivered")),
        (delivered, Iri(ns + "hasOrder"), order),
        (underway, Iri(ns + "hasOrder"), order),
        (underway, Iri(ns + "hasStatus"), Iri(ns + "Shipped")),
        (order, Iri(ns + "orderId"), Variable("order_id")),
    ]


# Terms are compared as text: "<" and an IRI, or the datatype in quotes and a literal.
def _written(term: Iri | Literal) -> str:
    return f"<{term.value}" if isinstance(term, Iri) else f'"{term.datatype or ""}"{term.text}'


def _object() -> Column:
    literal = F.concat(F.lit('"'), F.coalesce("datatype", F.lit("")), F.lit('"'), "object")
    return F.when(F.col("is_literal"), literal).otherwise(F.concat(F.lit("<"), "object"))


def _text(term: str) -> Column:
    return F.regexp_replace(term, '^(<|"[^"]*")', "")


def _matches(triples: DataFrame, item: tuple[Term, Term, Term]) -> DataFrame:
    """The distinct terms that one item's variables can have."""
    iri = [F.concat(F.lit("<"), F.col(part)) for part in ("subject", "predicate")]
    places: dict[str, Column] = {}
    for part, term in zip(("subject", "predicate", "object"), item):
        is_object = part == "object"
        column = _object() if is_object else iri[part == "predicate"]
        if isinstance(term, Variable):
            if term.name in places:
                triples = triples.filter(places[term.name] == column)
            places.setdefault(term.name, column)
        elif is_object:
            # The plain columns reach the scan as filters.
            value = term.value if isinstance(term, Iri) else term.text
            triples = triples.filter((F.col("object") == value) & (column == _written(term)))
        else:
            triples = triples.filter(F.col(part) == term.value if isinstance(term, Iri) else F.lit(False))
    return triples.select(*(column.alias(name) for name, column in places.items())).distinct()


def _names(item: tuple[Term, Term, Term]) -> set[str]:
    return {term.name for term in item if isinstance(term, Variable)}


def _connected_order(pattern: Pattern) -> Pattern:
    """Items in an order in which each shares a variable with those before it, as far as
    the pattern allows; of several the one with the fewest new variables."""
    left, known, out = list(pattern), set(), []
    while left:
        item = min(left, key=lambda i: (bool(known) and not known & _names(i) and bool(_names(i)), len(_names(i) - known)))
        left.remove(item)
        out.append(item)
        known |= _names(item)
    return out


def _joined(found: DataFrame, more: DataFrame) -> DataFrame:
    if not more.columns:
        # An item without variables is there or isn't.
        return found.join(more.limit(1), F.lit(True), "left_semi")
    shared = [name for name in more.columns if name in found.columns]
    return found.join(more, shared) if shared else found.crossJoin(more)


def query_graph(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """Every distinct way to give the pattern's variables terms so that all its items are
    in ``triples``: one column per variable with the IRI or the literal's text.

    Terms are equal only if they are of the same kind and datatype. The order of the
    items doesn't matter. Parts of a pattern that share no variable are combined freely, as
    their meaning asks. ``triples`` is read once per item: pass a stored table. Triples
    with a null subject, predicate or object are left out."""
    names = list(dict.fromkeys(term.name for item in pattern for term in item if isinstance(term, Variable)))
    if not names:
        raise ValueError("the pattern has no variable")
    whole = triples.dropna(subset=["subject", "predicate", "object"])
    items = sorted(_connected_order(pattern), key=lambda item: not _names(item))
    found = reduce(_joined, (_matches(whole, item) for item in items))
    return found.select(*(_text(name).alias(name) for name in names))
