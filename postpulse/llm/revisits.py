"""Web captures whose server answered "not modified", resolved to the page they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer may renew on the stored response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str) -> Column:
    """Lower-case host, no scheme, port 80 or 443, "www.", fragment, tracking parameters or closing slash; sorted query."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    rest = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    path = F.regexp_replace(F.substring_index(rest, "?", 1), "/+$", "")
    given = F.when(F.contains(rest, F.lit("?")), F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")).otherwise(F.array().cast("array<string>"))
    kept = F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def latest_responses(captures: DataFrame) -> DataFrame:
    """page, captured_at, response_id: for each URL and time of a capture, the latest full response before it.

    Captures of one URL at one time are folded first. A window then holds at most
    one row for each distinct time of a day, and another one for each day, however
    often a URL was captured.
    """
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))
    times = captures.groupBy("page", F.to_date("captured_at").alias("day"), "captured_at").agg(F.max(response).alias("last"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    today = F.last("last", ignorenulls=True).over(before.partitionBy("page", "day").orderBy("captured_at"))
    days = times.groupBy("page", "day").agg(F.max("last").alias("last"))
    carried = days.select("page", "day", F.last("last", ignorenulls=True).over(before.partitionBy("page").orderBy("day")).alias("carried"))
    return (times.withColumn("today", today).join(carried, ["page", "day"])
            .select("page", "captured_at", F.coalesce("today", "carried").getField("record_id").alias("response_id")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit: revisit_id, url, captured_at, response_id, outcome, headers, payload.

    ``captures`` has record_id, url, captured_at, kind ("response" or
    "revisit"), headers (a map with lower-case names) and payload. A revisit
    refers to the latest earlier full response of its canonical URL; of several
    at one time, the one with the largest id. The outcome is

    - ``resolved``: no validator (etag, else last-modified) that both have
      differs; the payload is the response's, and so are the headers, except
      those that a "not modified" answer may renew;
    - ``changed``: the validators differ; headers and payload are null;
    - ``missing``: there is no earlier response, or the URL or time is null.

    Repeated rows are not folded: a revisit gives a row for each copy of its own
    and of its response. Responses are found by their ids and times alone;
    payloads are shuffled once, in the last join.
    """
    known = captures.select("record_id", "kind", "captured_at", canonical_url("url").alias("page")).filter("page is not null and captured_at is not null")
    revisits = captures.filter("kind = 'revisit'").select(F.col("record_id").alias("revisit_id"), "url", "captured_at", F.col("headers").alias("sent"),
                                                          canonical_url("url").alias("page"))
    full = (captures.filter("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload"))
    joined = revisits.join(latest_responses(known), ["page", "captured_at"], "left").join(full, "response_id", "left")
    differs = F.coalesce(F.col("sent")["etag"] != F.col("stored")["etag"], F.col("sent")["last-modified"] != F.col("stored")["last-modified"], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    renewed = F.map_filter(F.coalesce("sent", F.create_map().cast("map<string,string>")), lambda name, value: name.isin(*RENEWED) & value.isNotNull())
    kept = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "revisit_id", "url", "captured_at", "response_id", "outcome",
        F.when(resolved, F.map_concat(kept, renewed)).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"))
