"""Shipment status normalization to the three allowed statuses."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOWED_STATUSES = ("Booked", "Shipped", "Delivered")
DEFAULT_STATUS = "Booked"

# Lower-cased lifecycle words and the allowed status each one maps to.
STATUS_MAP = {
    "label_created": "Booked",
    "picked_up": "Shipped",
    "in_transit": "Shipped",
    "out_for_delivery": "Shipped",
    "delivered": "Delivered",
    "returned": "Booked",
    "booked": "Booked",
    "shipped": "Shipped",
}


def normalize_status(
    col: Column | str, mapping: dict[str, str] | None = None, default: str = DEFAULT_STATUS
) -> Column:
    """Lower-case (no trimming) and look up; anything unknown, missing or
    null becomes ``default``. The lookup is a map literal, so it stays in
    generated code with no join."""
    c = F.col(col) if isinstance(col, str) else col
    m = mapping or STATUS_MAP
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(m.items())])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), F.lit(default))
