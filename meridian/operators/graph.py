"""Shipment documents as RDF triples and Turtle.

Each current shipment document (one row of latest shipments) becomes an
array of triple structs built from column expressions; deduplication inside a
document is ``array_distinct`` on that row, so per-document graphs need no
shuffle. Only the merged graph, which deduplicates across documents, does.

Triple layout: ``subject, predicate, object`` (IRIs or literal text),
``is_literal`` and ``datatype`` (the XML Schema IRI of a typed literal, null
for IRIs and plain strings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions import rdf
from meridian.functions.status import ALLOWED_STATUSES
from meridian.functions.text import DEFAULT_NAMESPACE, slug

CLASSES = ("Shipment", "Order", "Carrier", "Location", "Status")
# Triples in one part of a graph's Turtle export, at most.
MAX_TRIPLES = 100_000
TRIPLE_FIELDS = ("subject", "predicate", "object", "is_literal", "datatype")


def _as_col(x: Column | str) -> Column:
    return F.lit(x) if isinstance(x, str) else x


def _triple(s: Column, p: Column | str, o: Column | str, is_literal: bool = False, datatype: str | None = None) -> Column:
    as_col = _as_col
    return F.struct(
        as_col(s).alias("subject"),
        as_col(p).alias("predicate"),
        as_col(o).alias("object"),
        F.lit(is_literal).alias("is_literal"),
        F.lit(datatype).cast("string").alias("datatype"),
    )


def vocabulary(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    """The eleven constant triples: five classes, three status individuals
    and their labels."""
    out = [_triple(F.lit(ns + c), rdf.RDF_TYPE, rdf.RDFS + "Class") for c in CLASSES]
    for s in ALLOWED_STATUSES:
        out.append(_triple(F.lit(ns + s), rdf.RDF_TYPE, ns + "Status"))
        out.append(_triple(F.lit(ns + s), rdf.RDFS + "label", s, is_literal=True))
    return out


def _shipment_iri(ns: str) -> Column:
    return F.concat(F.lit(ns + "shipment_"), F.col("doc_key"))


def _entity_iri(ns: str, kind: str, col: str) -> Column:
    return F.concat(F.lit(f"{ns}{kind}_"), slug(col))


def shipment_part(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    s = _shipment_iri(ns)
    return [
        _triple(s, rdf.RDF_TYPE, ns + "Shipment"),
        _triple(s, ns + "shipmentId", F.col("shipment_id"), is_literal=True),
        _triple(s, ns + "weightInKg", rdf.decimal_lexical("weight_kg"), True, rdf.XSD_DECIMAL),
        _triple(s, ns + "estimatedDelivery", F.col("estimated_delivery"), True, rdf.XSD_DATETIME),
        _triple(s, ns + "hasStatus", F.concat(F.lit(ns), F.col("status"))),
    ]


def order_part(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    o = _entity_iri(ns, "order", "order_id")
    return [
        _triple(o, rdf.RDF_TYPE, ns + "Order"),
        _triple(o, ns + "orderId", F.col("order_id"), is_literal=True),
        _triple(_shipment_iri(ns), ns + "hasOrder", o),
    ]


def carrier_part(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    c = _entity_iri(ns, "carrier", "carrier")
    return [
        _triple(c, rdf.RDF_TYPE, ns + "Carrier"),
        _triple(c, ns + "carrierName", F.col("carrier"), is_literal=True),
        _triple(_shipment_iri(ns), ns + "hasCarrier", c),
    ]


def location_part(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    out = []
    for col, link in (("origin", "hasOrigin"), ("destination", "hasDestination")):
        loc = _entity_iri(ns, "location", col)
        out += [
            _triple(loc, rdf.RDF_TYPE, ns + "Location"),
            _triple(loc, ns + "locationName", F.col(col), is_literal=True),
            _triple(_shipment_iri(ns), ns + link, loc),
        ]
    return out


PARTS = {
    "shipment": shipment_part,
    "order": order_part,
    "carrier": carrier_part,
    "location": location_part,
}


def _explode(latest: DataFrame, triples: list[Column]) -> DataFrame:
    return latest.select(
        "doc_key", F.inline(F.array_distinct(F.array(*triples)))
    ).select("doc_key", *TRIPLE_FIELDS)


def part_triples(latest: DataFrame, part: str, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The shipment, order, carrier or location triples of every document."""
    return _explode(latest, PARTS[part](ns))


def ontology_triples(latest: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The vocabulary, once, when there is at least one document."""
    any_doc = latest.agg(F.count(F.lit(1)).alias("_docs")).where(F.col("_docs") > 0)
    return any_doc.select(F.inline(F.array(*vocabulary(ns)))).select(*TRIPLE_FIELDS)


def all_triples(ns: str = DEFAULT_NAMESPACE) -> list[Column]:
    """One document's triples, repeats included: vocabulary plus shipment, order,
    carrier and location triples."""
    return vocabulary(ns) + shipment_part(ns) + order_part(ns) + carrier_part(ns) + location_part(ns)


def document_triples(ns: str = DEFAULT_NAMESPACE) -> Column:
    """The deduplicated array of one document's triples."""
    return F.array_distinct(F.array(*all_triples(ns)))


def shipment_graph(latest: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Every document's set of triples, one row per triple."""
    return latest.select("doc_key", F.inline(document_triples(ns))).select("doc_key", *TRIPLE_FIELDS)


def merged_graph(latest: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Distinct triples across all documents. The distinct aggregates
    partially before its shuffle, so the vocabulary and shared entities leave
    each map task once."""
    return shipment_graph(latest, ns).drop("doc_key").distinct()


def graph_changes(old: DataFrame, new: DataFrame, ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """What to ``remove`` from and ``add`` to the merged graph of the shipments ``old`` to
    get that of ``new``, one row per triple. Triples that need a null value are left out.

    Both sides are added up in one aggregation, so a triple that other shipments still
    have stays, and the whole graphs are never compared row by row."""
    sides = shipment_graph(old, ns).withColumn("_new", F.lit(False)).unionByName(
        shipment_graph(new, ns).withColumn("_new", F.lit(True))
    )
    present = sides.filter("subject IS NOT NULL AND object IS NOT NULL").groupBy(*TRIPLE_FIELDS).agg(
        F.bool_or("_new").alias("_after"), F.bool_or(~F.col("_new")).alias("_before")
    )
    change = F.when(F.col("_after"), "add").otherwise("remove").alias("change")
    return present.filter("_after <> _before").select(change, *TRIPLE_FIELDS)


# Marks a triple that has no line because a value is null: it counts, but isn't written.
_NO_LINE = "\0"


def _line(t: Column) -> Column:
    line = rdf.turtle_line(t["subject"], t["predicate"], t["object"], t["is_literal"], t["datatype"])
    return F.coalesce(line, F.concat(F.lit(_NO_LINE), F.to_json(t)))


def turtle_documents(latest: DataFrame, ns: str = DEFAULT_NAMESPACE, also: tuple[str, ...] = ()) -> DataFrame:
    """One self-contained Turtle text per document: prefix declarations, then
    one sorted triple per line.

    Equal triples have equal lines, so repeats are found among the lines: comparing
    texts by hash is faster than comparing every two triples."""
    lines = F.array_distinct(F.array(*[_line(t) for t in all_triples(ns)]))
    with_lines = latest.select("doc_key", "shipment_id", *also, lines.alias("_lines"))
    written = F.filter("_lines", lambda line: ~F.startswith(line, F.lit(_NO_LINE)))
    return with_lines.select(
        "doc_key",
        "shipment_id",
        F.size("_lines").cast("long").alias("n_triples"),
        F.concat(F.lit(rdf.turtle_prefixes(ns)), F.array_join(F.sort_array(written), "\n")).alias("turtle"),
        *also,
    )


def turtle_parts(triples: DataFrame, ns: str = DEFAULT_NAMESPACE, max_triples: int = MAX_TRIPLES) -> DataFrame:
    """Render a triple table as Turtle, in self-contained documents of at most
    ``max_triples`` triples (each repeats the prefix declarations). The union of
    the parts' graphs is the whole table.

    Rows are numbered within their Spark partition and dealt into parts by number. They
    are sorted first, so that a task that runs again numbers them alike."""
    line = rdf.turtle_line(F.col("subject"), F.col("predicate"), F.col("object"), F.col("is_literal"), F.col("datatype"))
    lines = triples.select(line.alias("line")).sortWithinPartitions("line").withColumn("_id", F.monotonically_increasing_id())
    # An id is the partition's number above 33 bits that count its rows.
    place = F.struct(F.shiftright("_id", 33), F.floor(F.col("_id").bitwiseAND((1 << 33) - 1) / max_triples))
    per_part = lines.groupBy(place.alias("_part")).agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("_body"),
    )
    return per_part.select(
        "n_triples", F.concat(F.lit(rdf.turtle_prefixes(ns)), F.col("_body")).alias("turtle")
    )
