"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (
    decontaminate,
    license_scan,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_spans,
    token_alignment,
    url_filter,
    whitening,
)
from meridian.llm.near_duplicates import near_duplicate_groups
from meridian.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the adaptive quality rules' verdict of every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by path rules and a list of spam hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.spam_hosts(pages))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from labels."""
    return quality_classifier.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses if repeated passages are taken out."""
    return repeated_spans.repeated_span_digest(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also edited ones."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens line up between two tokenizers."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding, one row each, with the fit's figures."""
    rows, model = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    explained = [] if model is None else model.explained.tolist()
    error = None if model is None else whitening.identity_error(model)
    values = F.coalesce("whitened", F.array_repeat(F.lit(None).cast("double"), min(4, len(explained))))
    return rows.select(
        "vec_id", F.posexplode(values).alias("position", "whitened"), F.expr("try_cast(deviation as bigint)").alias("deviation")
    ).select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(None if model is None else model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "position").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
