"""Web archives: resolves "not modified" revisits to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update in a stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host in lower case, without default port and fragment, ``/`` for an empty path."""
    plain = F.regexp_replace(url, "#.*$", "")
    start = F.lower(F.regexp_extract(plain, r"^[^/?]*//[^/?]*", 0))
    rest = F.substring(plain, F.length(start) + 1, F.length(plain))
    port = F.when(start.startswith("https:"), F.regexp_replace(start, ":443$", "")).otherwise(F.regexp_replace(start, ":80$", ""))
    return F.concat(port, F.when((start != "") & ~rest.startswith("/"), F.concat(F.lit("/"), rest)).otherwise(rest))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit (``status`` 304) with the response it refers to.

    ``captures`` have ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers`` (map). A revisit refers to the latest full response (200) of
    its canonical url that is strictly earlier; of several at that instant,
    to the one with the largest id. ``outcome`` is ``resolved`` if their ETags
    agree, or their Last-Modified where either lacks an ETag;
    ``changed`` if they differ; ``unvalidated`` if there is nothing to compare;
    and ``no_response`` if there is no earlier one or url or time are null.
    ``headers`` are the response's, updated by the permitted ones of the
    revisit if resolved. Header names are compared in lower case. The payload
    is that of ``original_id``. Repeated rows come back repeated; other
    columns are ignored.

    Days are searched apart and linked by their last responses, so that a
    url captured very often is spread over its days.
    """
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    lowered = F.map_from_entries(F.array_distinct(F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), F.lit(None).cast("string").alias("value")))))
    named = F.transform_values(lowered, lambda k, _: F.element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == k), 1)["value"])
    rows = captures.where("status in (200, 304)").select(
        "record_id", "url", canonical_url(F.col("url")).alias("key"), F.unix_micros("captured_at").alias("at"), F.to_date("captured_at").alias("day"), "captured_at", "status", named.alias("headers"))
    response = F.when((F.col("status") == 200), F.struct("at", "record_id"))
    earlier = Window.partitionBy("key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    light = rows.where("key is not null and at is not null").select("key", "day", "at", "record_id", "status")
    same_day = light.withColumn("same_day", F.max(response).over(earlier)).where("status = 304")
    days = light.groupBy("key", "day").agg(F.max(response).alias("last"))
    before = days.withColumn("before", F.max("last").over(Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    links = same_day.join(before, ["key", "day"]).select(
        "record_id", "key", "at", F.coalesce("same_day.record_id", "before.record_id").alias("original_id")).distinct()

    originals = rows.where("status = 200").groupBy("record_id").agg(F.max_by("headers", "at").alias("stored"))
    revisits = rows.where("status = 304").join(links, ["record_id", "key", "at"], "left").join(originals.withColumnRenamed("record_id", "original_id"), "original_id", "left")

    def validator(source: str, name: str) -> Column:
        return F.regexp_replace(F.col(source)[name], "^W/", "")

    same_tag, same_date = (validator("headers", n) == validator("stored", n) for n in ("etag", "last-modified"))
    agree = F.coalesce(same_tag, same_date)
    update = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    outcome = F.when(F.col("original_id").isNull(), "no_response").when(agree.isNull(), "unvalidated").when(agree, "resolved").otherwise("changed")
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "original_id", "outcome", F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("stored")).alias("headers"))
