"""Rows of documents kept apart where doc_ids are null or shared.

Operators that look at several documents at once tell them apart by doc_id. Corpora
put together from several sources may repeat an id or lack it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored
from meridian.session import broadcast_if_small


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores behind it if ``columns`` has it already."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_row(documents: DataFrame, operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operate(documents)``, with every row standing for a document of its own.

    The first row of each doc_id keeps it. Others, and rows without one, go through
    ``operate`` under an id above all others and get their own back afterwards;
    ``operate`` must return columns that it doesn't know. ``documents`` must be a stored
    table, whose rows are read in the same order each time."""
    row, own = free_name("_row", documents.columns), free_name("_own_id", documents.columns)
    rows = documents.withColumn(row, F.monotonically_increasing_id())
    ids = rows.select("doc_id", F.col(row).alias("_row"))
    shared = ids.groupBy("doc_id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    top = documents.agg(F.coalesce(F.max("doc_id"), F.lit(0)).alias("_top"))
    again = shared.filter("_n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_shared"), "_first")
    again = ids.join(again, F.col("doc_id").eqNullSafe(F.col("_shared"))).filter("doc_id IS NULL OR _row <> _first")
    renamed = stored(again.crossJoin(top).select("_row", (F.col("_top") + 1 + F.col("_row")).alias("_new")), "renamed-rows")
    if renamed.isEmpty():
        return operate(documents)
    renamed = broadcast_if_small(renamed)
    placed = rows.join(renamed, F.col(row) == renamed["_row"], "left").select(
        *(F.coalesce("_new", "doc_id").alias(c) if c == "doc_id" else rows[c] for c in documents.columns), rows["doc_id"].alias(own)
    )
    return operate(stored(placed, "documents-by-row")).withColumn("doc_id", F.col(own)).drop(own)
