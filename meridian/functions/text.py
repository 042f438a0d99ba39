"""Slugs and graph identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "http://example.org/shipment#"

# Entity kinds that get an identifier of their own: the IRI is
# namespace + kind + "_" + slug(name).
KINDS = ("shipment", "order", "carrier", "location")


def slug(col: Column | str) -> Column:
    """Each maximal run of characters outside A-Z, a-z, 0-9 becomes one
    underscore, then leading and trailing underscores are removed. Case is
    kept; a name with no ASCII letter or digit gives the empty string.

    ``\\P{Alnum}`` is the same set of characters as ``[^A-Za-z0-9]``. Java looks a
    character up in a table for it, which is about ten times as fast."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(F.regexp_replace(c, r"\P{Alnum}+", "_"), F.lit("_"))


def mint_iri(col: Column | str, kind: str, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """``namespace + kind + '_' + slug(col)``; null when the name is null."""
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; use one of {KINDS}")
    return F.concat(F.lit(f"{namespace}{kind}_"), slug(col))
