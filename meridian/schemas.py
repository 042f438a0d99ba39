"""Declared schemas of the tables the operators read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INSTRUMENTS = _schema(
    ("instrument_id", LongType()),
    ("ticker", StringType()),
    ("sector", StringType()),
    ("asset_class", StringType()),
    ("weight", DoubleType()),
    ("annual_return", DoubleType()),
    ("annual_volatility", DoubleType()),
    ("dividend_yield", DoubleType()),
    ("beta", DoubleType()),
    ("credit_rating_score", IntegerType()),
)

SCENARIOS = _schema(
    ("scenario_id", LongType()),
    ("time_step", LongType()),
    ("market_shock", DoubleType()),
    ("rate_shock", DoubleType()),
    ("vol_shock", DoubleType()),
    ("sector_shock_idx", IntegerType()),
    ("tail_event_flag", BooleanType()),
    ("credit_spread_shock", DoubleType()),
    ("momentum_factor", DoubleType()),
)

SCENARIO_RESULTS = _schema(
    ("scenario_id", LongType()),
    ("avg_daily_return", DoubleType()),
    ("daily_vol", DoubleType()),
    ("worst_day", DoubleType()),
    ("best_day", DoubleType()),
    ("total_tail_pnl", DoubleType()),
    ("avg_cross_section_vol", DoubleType()),
    ("cumulative_return", DoubleType()),
    ("annualized_return", DoubleType()),
    ("annualized_vol", DoubleType()),
    ("sharpe_ratio", DoubleType()),
)

# The same per portfolio of a book, without the figure that weights don't change.
BOOK_RESULTS = _schema(
    ("portfolio_id", LongType()),
    *[(field.name, field.dataType) for field in SCENARIO_RESULTS if field.name != "avg_cross_section_vol"],
)

# Kafka record layout, as Spark's Kafka source returns it.
ENVELOPE = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# A flat shipment status update, typed.
SHIPMENT_UPDATES = _schema(
    ("shipment_id", StringType()),
    ("order_id", StringType()),
    ("carrier", StringType()),
    ("status", StringType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("weight_kg", DoubleType()),
    ("estimated_delivery", TimestampType()),
    ("timestamp", TimestampType()),
)

# Latest-state snapshot, one row per shipment document.
TRACKING_STATE = _schema(
    ("doc_key", StringType()),
    ("shipment_id", StringType()),
    ("order_id", StringType()),
    ("carrier", StringType()),
    ("status", StringType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("weight_kg", DoubleType()),
    ("estimated_delivery", StringType()),
    ("last_partition", IntegerType()),
    ("last_offset", LongType()),
    ("last_timestamp", TimestampType()),
)

TRIPLES = _schema(
    ("doc_key", StringType()),
    ("subject", StringType()),
    ("predicate", StringType()),
    ("object", StringType()),
    ("is_literal", BooleanType()),
    ("datatype", StringType()),
)


def conform(df, schema):
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as
    nulls, drop the rest. Values are not otherwise changed."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
