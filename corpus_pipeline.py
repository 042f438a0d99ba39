"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before has kept and decides on them
for good; ``run`` writes what a stage returns before the next one reads it. Documents
without a doc_id, or with one that another document has too, are judged by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import decontaminate, mixing, near_duplicates, quality_rules, repeated_spans
from meridian.llm.row_ids import by_row
from meridian.llm.storage import stored
from meridian.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.reject(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that an earlier document has too."""
    return by_row(docs, repeated_spans.without_repeated_spans).withColumn("n_chars", F.length("text").cast("long"))


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return by_row(docs, lambda rows: decontaminate.without_leaks(rows, items))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights."""
    return by_row(docs, mixing.mixed_corpus)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", decontaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
