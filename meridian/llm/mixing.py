"""Mix sources to target weights by entropy balancing.

Among all document rates that give each source its target number of words,
take those closest to 1 in relative entropy, each document counting with its
own words plus a tenth of its source's mean size. The answer is an exponential tilt:

    rate = min(3, exp(lambda[source] * size / (size + mean size / 10))),

so a source is scaled nearly evenly, and short texts, which hardly help to meet the
target, stay near one copy. The multipliers maximize a concave dual and are
found by Newton steps, each of which sums over the data in one Spark job.
Rates are then rounded into whole copies so that a source's words still meet
its target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from meridian.llm.row_ids import free_name
from meridian.llm.storage import stored

MAX_COPIES = 3
# Totals of so many sources at most are held on the driver (three numbers each).
MAX_SOURCES = 1_000_000
# Part of the mean size that holds each document near one copy.
PULL = 0.1
TOLERANCE = 1e-7
MAX_STEPS = 80
# Equal documents of a source are ranked in so many separate parts.
RANK_PARTS = 64


def cyclic_weights(sources: list[str | None]) -> np.ndarray:
    """1, 2, 3, 1, 2, 3, ... over the sources in order."""
    return np.arange(len(sources)) % 3 + 1.0


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Share ``total`` by weight; a source gets ``MAX_COPIES`` times its words at
    most, and what is over goes to the others by weight."""
    caps = MAX_COPIES * sizes
    targets = np.zeros(len(sizes))
    free = sizes > 0
    while free.any():
        left = total - targets[~free].sum()
        targets[free] = left * weights[free] / weights[free].sum()
        over = free & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        free &= ~over
    return targets


def _multipliers(cells: DataFrame, sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Newton steps on the dual, kept inside a shrinking bracket per source."""
    spark = cells.sparkSession
    full = targets >= MAX_COPIES * sizes * (1 - 1e-12)
    low, high = np.full(len(sizes), -1e4), np.full(len(sizes), 1e7)
    found = np.where(full, np.inf, 2 * np.log(np.maximum(targets, 1e-300) / np.maximum(sizes, 1e-300)))
    open_ = ~full & (sizes > 0)
    for _ in range(MAX_STEPS):
        if not open_.any():
            break
        at = np.flatnonzero(open_)
        now = spark.createDataFrame(pa.table({"source_number": at, "multiplier": found[at]}))
        tilted = F.exp(F.least(F.col("multiplier") * F.col("dose"), F.lit(50.0)))
        words = F.col("n") * F.col("size")
        sums = (
            cells.join(now, "source_number")
            .groupBy("source_number")
            .agg(
                F.sum(words * F.least(tilted, F.lit(float(MAX_COPIES)))).alias("words"),
                F.sum(F.when(tilted < MAX_COPIES, words * F.col("dose") * tilted).otherwise(0.0)).alias("slope"),
            )
            .toPandas()
        )
        k = sums["source_number"].to_numpy()
        miss = sums["words"].to_numpy() - targets[k]
        high[k] = np.where(miss > 0, found[k], high[k])
        low[k] = np.where(miss <= 0, found[k], low[k])
        step = found[k] - miss / np.maximum(sums["slope"].to_numpy(), 1e-300)
        done = (np.abs(miss) <= TOLERANCE * targets[k]) | (high[k] - low[k] < 1e-12)
        found[k] = np.where(done, found[k], np.where((step > low[k]) & (step < high[k]), step, (low[k] + high[k]) / 2))
        open_[k[done]] = False
    return found


def _round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one source: from the longest texts to the shortest,
    each size takes the number of extra copies that brings the words so far
    closest to what the rates ask for."""
    cells = cells.sort_values("size", ascending=False)
    owed, extras = 0.0, []
    for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
        owed += n * size * (rate - int(rate))
        extra = min(max(round(owed / size), 0), n if rate < MAX_COPIES else 0) if size else 0
        owed -= extra * size
        extras.append(extra)
    return cells.assign(extra=np.array(extras, np.int64))[["source_number", "size", "rate", "extra"]]


def mix_sources(
    documents: DataFrame, weigh: Callable[[list[str | None]], np.ndarray] = cyclic_weights, seed: int = 1
) -> DataFrame:
    """doc_id, source, size (words), source_size, target, rate, copies and
    ``taken`` (words the mix takes) for each row of ``documents`` (doc_id, text,
    source).

    ``weigh`` gets the sources by code point, null last, and gives their
    weights. A null or empty text has size 0, belongs to the mix once and adds
    nothing. Repeated rows are separate documents, of which some may get one
    copy more than others. The choice among documents of equal size depends on
    doc_id and ``seed`` only. An empty table gives an empty result."""
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", size.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in rows], float)
    targets = target_words(sizes, np.asarray(weigh([r["source"] for r in rows]), float), sizes.sum())

    # Small tables go to Spark as Arrow data: rows from a list would start Python workers
    # beside those of the operators, and both stay in memory for a while.
    numbers = spark.createDataFrame(
        pa.table({
            "_source": [r["source"] for r in rows],
            "source_number": np.arange(len(rows)),
            "source_size": pa.array([r["size"] for r in rows], pa.int64()),
            "target": targets,
            "pull": np.array([PULL * r["size"] / r["n"] for r in rows], float),
        }),
        T.StructType()
        .add("_source", documents.schema["source"].dataType).add("source_number", "long")
        .add("source_size", "long").add("target", "double").add("pull", "double"),
    )
    placed = sized.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dose = F.coalesce(F.try_divide(F.col("size"), F.col("size") + F.col("pull")), F.lit(0.0))
    cells = stored(
        placed.groupBy("source_number", "size", dose.alias("dose")).agg(F.count("*").alias("n")), "mix-cells"
    )
    found = _multipliers(cells, sizes, targets)
    multipliers = spark.createDataFrame(
        pa.table({"source_number": np.arange(len(rows)), "multiplier": np.minimum(found, 1e300)})
    )
    tilt = F.exp(F.least(F.col("multiplier") * F.col("dose"), F.lit(50.0)))
    rated = cells.join(multipliers, "source_number").withColumn("rate", F.least(tilt, F.lit(float(MAX_COPIES))))
    # One row per source and text length, so a group is small whatever the source.
    rounded = rated.groupBy("source_number").applyInPandas(
        _round_cells, "source_number long, size long, rate double, extra long"
    )

    # Rank the documents of one size by a keyed hash, in parts that stay apart.
    drawn = placed.withColumn("_draw", F.xxhash64("doc_id", F.lit(seed)))
    drawn = drawn.withColumn("_part", F.pmod("_draw", F.lit(RANK_PARTS)))
    cell = ["source_number", "size"]
    parts = drawn.groupBy(*cell, "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*cell).orderBy("_part")) - F.col("_n")
    starts = rounded.join(parts, cell).select(*cell, "_part", "rate", "extra", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(*cell, "_part").orderBy("_draw", "doc_id"))
    copies = F.floor("rate") + (F.col("_before") + F.col("_within") <= F.col("extra")).cast("long")
    return (
        drawn.withColumn("_within", within)
        .join(starts, [*cell, "_part"])
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate",
            copies.alias("copies"), (copies * F.col("size")).alias("taken"),
        )
    )


def mixed_corpus(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it, numbered from 1 in
    a new column ``copy`` (with underscores behind it if there is such a column)."""
    number = free_name("copy", documents.columns)
    copies = mix_sources(documents).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    repeated = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_id"])).filter(copies["_copies"] > 0)
    return repeated.withColumn(number, F.explode(F.sequence(F.lit(1), copies["_copies"].cast("int")))).select(*documents.columns, number)
