"""Quality rules whose cutoffs follow each language and source.

A fixed cutoff suits one language or site and misjudges the next. Here each
rule looks at a ratio (symbols per character, repeated words per word, ...)
and rejects a document only if it lies far outside what documents of the same
language and source usually show. What is usual comes from mergeable quantile
sketches: one per (lang, source), merged into one per language and one over
all documents. The smaller a group, the more the wider ones count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.statistics import with_counts
from meridian.llm.row_ids import free_name
from meridian.llm.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A group's own sketch counts in proportion to its documents, and fully from so many on.
GROUP_DOCUMENTS = 200
# A source's cutoff is at most so many times its language's: where much of a source is
# junk, junk is usual there, and the rule would pass all of it.
MOST_TIMES = 3.0
# A cutoff lies so many interquartile ranges above the upper quartile, with a
# least range per rule for groups in which nearly all documents are alike.
SPREADS = 6.0


# Each ratio: what is counted, out of how many, and the least range.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars", 0.01),
    "bang_share": ("n_bangs", "word_chars", 0.01),
    "upper_share": ("n_upper", "word_chars", 0.04),
    # A heading that comes again once is no fault.
    "duplicate_line_share": ("greatest(n_dup_lines - 1, 0)", "n_lines", 0.05),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.08),
    "word_length": ("word_chars", "n_words", 0.5),
}


def _ratio(name: str) -> Column:
    part, whole, _ = RATIOS[name]
    return F.coalesce(F.try_divide(F.expr(part).cast("double"), F.col(whole)), F.lit(0.0))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Per (lang, source): the cutoff of each ratio, as column ``<ratio>_max``.

    Languages differ too much for a bound of their own: if over a quarter of a
    whole language is junk, its cutoffs are too high.

    One sketch is built per group with partial aggregation, so a source that
    holds a third of all rows costs its tasks one sketch each."""
    sketched = stored(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATIOS)
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATIOS)]

    def cutoffs(frame: DataFrame, level: str, keys: list[str]) -> DataFrame:
        quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        fence = lambda name, least: quartile(name, 0.75) + SPREADS * F.greatest(
            quartile(name, 0.75) - quartile(name, 0.25), F.lit(least)
        )
        return frame.select(
            *keys, F.struct(F.col("n"), *(fence(name, least).alias(name) for name, (_, _, least) in RATIOS.items())).alias(level)
        )

    own = cutoffs(sketched, "own", ["lang", "source"])
    language = cutoffs(sketched.groupBy("lang").agg(*merged), "language", ["lang"]).withColumnRenamed("lang", "_lang")
    overall = cutoffs(sketched.agg(*merged), "overall", [])
    joined = own.join(language, F.col("lang").eqNullSafe(F.col("_lang")), "left").crossJoin(overall)

    def blend(level: str, name: str, wider: Column) -> Column:
        weight = F.least(F.col(f"{level}.n") / GROUP_DOCUMENTS, F.lit(1.0))
        return weight * F.col(f"{level}.{name}") + (1 - weight) * wider

    def limit(name: str) -> Column:
        usual = blend("language", name, F.col(f"overall.{name}"))
        return F.least(blend("own", name, usual), MOST_TIMES * usual)

    return joined.select("lang", "source", *(limit(name).alias(f"{name}_max") for name in RATIOS))


def judge(documents: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Counts and verdict per row of ``documents`` (doc_id, text, lang, source).

    Returns doc_id, the counts, ``base_failed``, ``broken_rules`` (names of
    the ratios beyond their cutoff) and ``kept``. A null or empty text has no
    words and fails the base rule; null languages and sources form groups of
    their own; repeated rows are judged alike, each in its own row; of columns
    beyond the four those named in ``also`` come along; an empty table gives an
    empty result."""
    counted = with_counts(documents, list(dict.fromkeys(["doc_id", "lang", "source", *also])))
    measured = stored(counted.withColumns({name: _ratio(name) for name in RATIOS}), "quality-counts")
    # Documents that fail the base rule say nothing about what is usual.
    limits = thresholds(measured.filter(~base_failed())).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"{name}_max" for name in RATIOS)
    )
    judged = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    broken = F.array_compact(F.array(*(F.when(F.col(name) > F.col(f"{name}_max"), F.lit(name)) for name in RATIOS)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        broken.alias("broken_rules"),
        (~base_failed() & (F.size(broken) == 0)).alias("kept"),
        *also,
    )


def reject(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, unchanged.

    Each row is judged by its own text, also without a doc_id or where another
    row has the same one."""
    mark = free_name("_hash", documents.columns)
    marked = documents.withColumn(mark, F.xxhash64("text"))
    keys = ["doc_id", "lang", "source", mark]
    kept = judge(marked, ("lang", "source", mark)).filter("kept").select(*(F.col(k).alias(f"_kept_{k}") for k in keys)).distinct()
    same = [marked[k].eqNullSafe(kept[f"_kept_{k}"]) for k in keys]
    return marked.join(kept, same, "left_semi").drop(mark)
