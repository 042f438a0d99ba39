"""Instrument-level operators: conform, normalize weights, index sectors,
portfolio factor exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian import schemas
from meridian.operators.ranking import dense_index


def load_instruments(df: DataFrame) -> DataFrame:
    """Conform any instrument table to the ten-column instrument schema.

    Values are kept as stored (no trimming, rounding or null filling); absent
    columns come out null and extra columns are dropped."""
    return schemas.conform(df, schemas.INSTRUMENTS)


def weight_total(instruments: DataFrame) -> DataFrame:
    """One row: ``_weight_total``, the sum of all non-null raw weights."""
    return instruments.agg(F.sum("weight").alias("_weight_total"))


def normalize_weights(instruments: DataFrame) -> DataFrame:
    """Replace each raw weight by ``weight / S``, ``S`` the sum of all non-null
    raw weights (negative and zero ones included, repeated rows counted each
    time). The job fails when ``S`` is zero."""
    cols = instruments.columns
    total = weight_total(instruments)
    guarded = F.when(
        F.col("_weight_total") == 0.0,
        F.raise_error(F.lit("portfolio weights sum to zero; cannot normalize")),
    ).otherwise(F.col("weight") / F.col("_weight_total"))
    return (
        instruments.crossJoin(F.broadcast(total))
        .withColumn("weight", guarded.cast("double"))
        .select(*cols)
    )


def sector_index(instruments: DataFrame) -> DataFrame:
    """Distinct non-null sector strings, compared exactly as stored, numbered
    from 0 in ascending code-point order."""
    return dense_index(instruments, "sector", "sector_idx")


def index_sectors(instruments: DataFrame) -> DataFrame:
    """Attach ``sector_idx`` to every instrument row (null for a null sector).

    The join is left to the planner: the sector list is at most as large as
    the instrument table, so it is broadcast whenever that table's estimated
    size is within the broadcast threshold and shuffled otherwise."""
    index = sector_index(instruments)
    return instruments.join(index, "sector", "left").select(*instruments.columns, "sector_idx")


def prepared_instruments(instruments: DataFrame) -> DataFrame:
    """Normalized weights plus sector index: the instrument side of every
    revaluation."""
    return index_sectors(normalize_weights(load_instruments(instruments)))


def portfolio_exposures(instruments: DataFrame) -> DataFrame:
    """One row of portfolio-level factor exposures of the normalized portfolio:
    weighted drift, beta, credit sensitivity and idiosyncratic variance."""
    inst = normalize_weights(load_instruments(instruments))
    w = F.col("weight")
    return inst.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(w * F.col("annual_return")).alias("drift_exposure"),
        F.sum(w * F.col("beta")).alias("beta_exposure"),
        F.sum(w * (F.col("credit_rating_score") / F.lit(10.0))).alias("credit_exposure"),
        F.sum(w * w * F.col("annual_volatility") * F.col("annual_volatility")).alias("idio_variance"),
    )


def sector_exposures(instruments: DataFrame) -> DataFrame:
    """Per non-null sector: its index, row count and volatility-weighted
    exposure ``sum(w * annual_volatility)``, the amount a sector shock scales."""
    inst = prepared_instruments(instruments)
    return (
        inst.where(F.col("sector").isNotNull())
        .groupBy("sector", "sector_idx")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col("weight") * F.col("annual_volatility")).alias("vol_exposure"),
        )
        .select("sector", F.col("sector_idx").cast("int"), "n_rows", "vol_exposure")
    )
