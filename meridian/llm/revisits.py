"""Give not-modified captures of a web archive the content they stand for.

A crawler that asks for a page again may be told that it hasn't changed (status
304); the archive then holds a revisit record without a body. Its content is
that of the latest earlier full response for the same URL, if the validators
agree, with the headers that a 304 may renew taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that describe the stored body or one connection; a 304 doesn't renew them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
# A URL's captures are put in order within such stretches of time, so one that is
# fetched all the time is spread over many tasks.
SLICE = "hour"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, default port, leading ``www.``, fragment and closing
    slash, its host in lower case: what counts as the same address."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(host, r"^www\.|:(?:80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/$", ""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of equal names the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(entries["key"])
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    return F.coalesce(F.map_from_arrays(names, F.transform(names, last)), F.create_map().cast("map<string,string>"))


def _tag(headers: Column) -> Column:
    """The entity tag for weak comparison."""
    return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), r"^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record of ``records``: record_id, url, fetched_at,
    ``outcome``, source_id, status, headers and body.

    ``records`` has record_id, url, fetched_at (timestamp), status (int), headers
    (map of strings) and body. Records with status 304 are revisits; those with
    status 200 and a body are full responses. The outcome is ``resolved``,
    ``changed`` (a validator of the revisit contradicts the latest full
    response, or they have none in common) or ``missing`` (there is no earlier
    one; also for a null url or time); only a resolved one has source_id,
    status 200, merged headers and body. Of captures at the same moment the
    one with the larger record_id is later. Repeated rows of a revisit are
    resolved once each."""
    narrow = records.select(
        "record_id", "url", "fetched_at", "status", _lower_keys(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("address"), F.date_trunc(SLICE, "fetched_at").alias("slice"),
        ((F.col("status") == 200) & F.col("body").isNotNull()).alias("full"),
    ).filter("(full OR status = 304)")
    known = F.struct(
        F.col("record_id").alias("id"), _tag(F.col("headers")).alias("tag"),
        F.try_element_at("headers", F.lit("last-modified")).alias("modified"),
    )
    timed = narrow.filter("address IS NOT NULL AND fetched_at IS NOT NULL")

    # The latest full response before each slice: one row per address and slice.
    place = F.struct("fetched_at", "record_id")
    by_slice = timed.groupBy("address", "slice").agg(F.max_by(F.when(F.col("full"), known), F.when(F.col("full"), place)).alias("newest"))
    earlier = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slice.select("address", "slice", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    # The latest one within the slice.
    within = Window.partitionBy("address", "slice").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = timed.withColumn("within", F.last(F.when(F.col("full"), known), ignorenulls=True).over(within))
    found = seen.filter("status = 304").join(carried, ["address", "slice"]).withColumn("source", F.coalesce("within", "carried"))

    tag, modified = _tag(F.col("headers")), F.try_element_at("headers", F.lit("last-modified"))
    # An entity tag is the stronger validator; the date counts where one has no tag.
    agrees = F.coalesce(tag == F.col("source.tag"), modified == F.col("source.modified"), F.lit(False))
    untimed = narrow.filter("status = 304 AND (address IS NULL OR fetched_at IS NULL)")
    judged = found.select(
        "record_id", "url", "fetched_at", "headers",
        F.when(F.col("source").isNull(), "missing").when(agrees, "resolved").otherwise("changed").alias("outcome"),
        F.when(agrees, F.col("source.id")).alias("source_id"),
    ).unionByName(
        untimed.select("record_id", "url", "fetched_at", "headers", F.lit("missing").alias("outcome")), allowMissingColumns=True
    )
    stored_ = records.filter("status = 200 AND body IS NOT NULL").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("source_id"), _lower_keys(F.col("headers")).alias("_stored"), "body"
    )
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("_stored", lambda name, _: ~F.map_contains_key(renewed, name))
    return judged.join(stored_, "source_id", "left").select(
        "record_id", "url", "fetched_at", "outcome", "source_id",
        F.when(F.col("source_id").isNotNull(), 200).alias("status"),
        F.when(F.col("source_id").isNotNull(), F.map_concat(kept, renewed)).alias("headers"),
        "body",
    )
