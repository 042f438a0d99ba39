"""Distributed exact ranking.

A window with no ``partitionBy`` moves every row to one task, so global ranks
are built from value counts instead: equal values are counted first (a value
that half the rows share is one row then), the counts are range-partitioned and
stored, each partition adds up its own, and the partition totals give each its
starting rank. Only those totals, one row per partition, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import DIMENSION_ROWS, broadcast_if_small, reliable_checkpoint


def ranked_values(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values ``_v`` of ``col`` with the rank before their first
    (``_before``) and of their last occurrence (``_last``), within each group of ``by``.

    The ranges are sampled anew whenever the partitioning is planned, so it is
    stored once and everything after reads the same ranges. A group may span
    several ranges, so one that holds most rows is ranked by many tasks."""
    counts = df.select(*by, F.col(col).alias("_v")).where(F.col("_v").isNotNull()).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = reliable_checkpoint(counts.repartitionByRange(*by, "_v").withColumn("_pid", F.spark_partition_id()))
    running = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(*by, "_pid").agg(F.sum("_n").alias("_all"))
    starts = totals.select(*by, "_pid", (F.sum("_all").over(running) - F.col("_all")).alias("_start"))
    within = Window.partitionBy("_pid", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_start") + F.col("_local")
    return (
        ranged.withColumn("_local", F.sum("_n").over(within))
        .join(starts if by else F.broadcast(starts), ["_pid", *by])
        .select(*by, "_v", (last - F.col("_n")).alias("_before"), last.alias("_last"))
    )


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based position in
    ascending order (binary, i.e. code-point order for strings)."""
    ranked = ranked_values(df.select(col).distinct(), col)
    return ranked.select(F.col("_v").alias(col), F.col("_before").cast("int").alias(out))


def rank_of(p: Column, n: Column) -> Column:
    """``max(1, ceil(p * n))``, with ``p`` as text so that 0.07 of 100 is rank 7."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(p.cast("decimal(20,12)") * n.cast("decimal(20,0)")).cast("long"))


def values_at_ranks(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    label: str = "prob",
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``p`` in ``probs``, the value at ascending rank
    ``max(1, ceil(p * n))`` among the ``n`` non-null values of ``col``,
    duplicates kept. One row per prob; the value is null when ``n`` is 0.
    With ``by``, one row per prob and group that has values."""
    ranked = ranked_values(df, col, by)
    total = ranked.groupBy(*by).agg(F.max("_last").alias("_total"))
    prob_rows = df.sparkSession.createDataFrame([(float(p), str(p)) for p in probs], f"{label} double, _p string")
    targets = prob_rows.crossJoin(total).withColumn("_rank", rank_of(F.col("_p"), F.col("_total")))
    inside = (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_last"))
    if by:
        targets = broadcast_if_small(targets, max_rows=DIMENSION_ROWS)
        return ranked.join(targets, list(by)).filter(inside).select(*by, label, F.col("_v").alias("value"))
    picked = ranked.join(F.broadcast(targets), inside)
    return prob_rows.select(label).join(picked.select(label, F.col("_v").alias("value")), label, "left")
