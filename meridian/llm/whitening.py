"""Whitening of embeddings: centred, turned to the principal components and
scaled so that every component has variance one and none goes with another.

The covariances come from variances alone (polarisation): for two dimensions,
``var(x + y) = var(x) + var(y) + 2 cov(x, y)``. Tasks add up the squares of every
centred dimension and of every sum of two; only these sums, whose number depends
on the dimensions and not on the rows, reach the driver.

Values are put on a grid of 1/256 first, so all sums are whole numbers and exact,
in whatever order tasks add them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import stored

GRID = 256
CHUNK = 4096
SAFE = 2.0**62
PART = 10**18


class Whitening(NamedTuple):
    """Of the ``n`` different vectors in ``vectors``: sums per dimension, components
    (columns) by falling variance, and each component's variance and share of all variance."""

    vectors: DataFrame
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def grid_vector(column: str, grid: int = GRID) -> Column:
    """The vector in whole steps of 1/``grid``; null for a null vector and for one
    with a null, infinite or undefined entry. Values beyond 64 bits stop at the limit."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(column, lambda c: F.floor(c.cast("double") * F.lit(float(grid)))))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as a matrix of whole numbers."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            rows = batch.slice(at, CHUNK)
            vectors = rows.column(rows.schema.get_field_index("x"))
            yield rows, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _exact(values: np.ndarray, squares: bool = False) -> np.ndarray:
    """``values``, as Python's unbounded integers if sums or products over the rows
    could leave 64 bits."""
    largest = float(np.abs(values.astype(float)).max(initial=0))
    reach = (4 * largest) ** (2 if squares else 1) * max(values.shape)
    return values if reach < SAFE else values.astype(object)


def _added(vectors: DataFrame, sums_of) -> list[int]:
    """Exact totals over all rows of what ``sums_of`` adds up per matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for _, matrix in _matrices(batches):
            found = sums_of(matrix).astype(object)
            totals = found if totals is None else totals + found
        if totals is not None:
            # In two parts: a total may have more digits than a decimal column.
            parts = [[str(total // PART) for total in totals], [str(total % PART) for total in totals]]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int64()), *map(pa.array, parts)], ["i", "high", "low"])

    rows = vectors.select("x").mapInArrow(partial, "i bigint, high string, low string")
    sums = rows.groupBy("i").agg(*(F.sum(F.col(part).cast("decimal(38,0)")) for part in ("high", "low"))).collect()
    return [int(high) * PART + int(low) for _, high, low in sorted(sums)]


def _centred_squares(centre: np.ndarray):
    def sums_of(matrix: np.ndarray) -> np.ndarray:
        y = _exact(matrix, squares=True) - centre
        alone = (y * y).sum(0)
        together = [((y[:, i + 1 :] + y[:, i : i + 1]) ** 2).sum(0) for i in range(y.shape[1])]
        return np.concatenate([alone, *together])

    return sums_of


def covariance(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """Covariances (divisor ``n``) in squared grid steps. ``squares`` holds the sum of
    squares of each dimension less the whole number nearest to its mean, then that
    of each two dimensions' sum. What the mean has beyond a whole number is taken off exactly."""
    d = len(sums)
    rest = [Fraction(s, n) - round(Fraction(s, n)) for s in sums]
    pairs = iter(squares[d:])
    alone = [Fraction(q, n) - r * r for q, r in zip(squares, rest)]
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = float(alone[i])
        for j in range(i + 1, d):
            both = Fraction(next(pairs), n) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = float((both - alone[i] - alone[j]) / 2)
    return out


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the distinct vectors of column ``x``, all of one length; None without any."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    sums = _added(distinct, lambda matrix: _exact(matrix).sum(0))
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    variances, components = np.linalg.eigh(covariance(n, sums, _added(distinct, _centred_squares(centre))))
    variances, components = np.maximum(variances[::-1], 0), components[:, ::-1]
    noise = variances[0] * len(sums) * np.finfo(float).eps
    variances = np.where(variances > noise, variances, 0)
    return Whitening(distinct, n, sums, components, variances, variances / (variances.sum() or 1))


def _projection(model: Whitening, components: int):
    """Function of a column of grid vectors: whitened values and deviation."""
    sums, n = np.array(model.sums, object), model.n
    variances = model.variances[:components]
    scale = model.components[:, :components] / np.sqrt(np.where(variances > 0, variances, np.nan))
    width = scale.shape[1]

    @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
    def project(vectors: pa.Array) -> pa.Array:
        there = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(there.sum(), -1)
        reach = float(np.abs(matrix.astype(float)).max(initial=0)) * n + float(np.abs(sums).max())
        kind = np.int64 if reach * reach * len(sums) < SAFE else object
        off = matrix.astype(kind).reshape(-1, len(sums)) * n - sums.astype(kind)
        values = (off.astype(float) / n) @ scale
        flat = pa.array(values.ravel(), from_pandas=True)
        far = [Decimal(v) if v < 10**38 else None for v in (off * off).sum(1).tolist()]
        found = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * width, flat), pa.array(far, pa.decimal128(38, 0))],
            ["whitened", "deviation"],
        )
        return found.take(pa.array(there.cumsum() - 1, mask=~there))

    return project


def identity_error(model: Whitening, components: int = 4) -> float | None:
    """How far the whitened fit vectors' covariances are from one (a component with
    itself) and zero (with another), at most. Components without variance don't count."""
    width = int((model.variances[:components] > 0).sum())
    rows = model.vectors.select(_projection(model, components)("x")["whitened"].alias("z"))
    errors = [
        F.abs(F.covar_pop(F.col("z")[i], F.col("z")[j]) - F.lit(float(i == j))) for i in range(width) for j in range(i + 1)
    ]
    return max(rows.agg(*errors).first(), default=None) if errors else None


def whiten(embeddings: DataFrame, components: int = 4, column: str = "embedding", grid: int = GRID) -> tuple[DataFrame, Whitening | None]:
    """Add to each row its first ``components`` whitened values (array ``whitened``)
    and ``deviation``, the squared distance from the mean times (n * grid) squared, exact.

    Rows whose vector is null or has a null, infinite or undefined entry are dropped.
    Equal vectors count once in the fit and each get a row. The commonest length is
    the space's; a vector of another length has null results. A component without
    variance has null values, and a deviation beyond 38 digits is null. Columns named
    ``whitened`` and ``deviation`` are replaced."""
    kept = embeddings.drop("whitened", "deviation").withColumn("_grid", grid_vector(column, grid)).filter("_grid is not null")
    lengths = kept.groupBy(F.size("_grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    fitting = F.when(F.size("_grid") == length, F.col("_grid"))
    model = fit_whitening(kept.filter(fitting.isNotNull()).select(fitting.alias("x"))) if length else None
    result = _projection(model, components)(fitting) if model else F.lit(None).cast("struct<whitened: array<double>, deviation: decimal(38,0)>")
    kept = kept.withColumn("_grid", result)
    return kept.withColumns({name: F.col("_grid")[name] for name in ("whitened", "deviation")}).drop("_grid"), model
