"""Web archive records, and what "not modified" revisits stand for.

A crawler that fetches a page again and is told 304 stores a revisit record without a
body. Its content is that of the latest earlier full response for the same URL, if the
validators agree, with the headers that a 304 may update taken from the revisit.

The as-of join runs on ids and times only. Time is cut into hours: inside an hour a
window finds the latest response, and the last response of each earlier hour is carried
along a much smaller table, so a URL with a third of all records spreads over as many
tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_dir

#: Headers that a 304 response may bring up to date.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_BREAK = "\r\n\r\n"


def _headers(block: Column) -> Column:
    """Header lines as a map from lower-case name to value; repeated headers are joined
    by commas, as HTTP allows, and lines without a colon are passed over."""
    lines = F.filter(F.split(block, "\r\n"), lambda x: F.instr(x, ":") > 1)
    named = F.transform(lines, lambda x: F.struct(
        F.lower(F.trim(F.substring_index(x, ":", 1))).alias("name"), F.trim(F.regexp_replace(x, "^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(named, lambda x: x["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.concat_ws(
        ", ", F.transform(F.filter(named, lambda x: x["name"] == n), lambda x: x["value"]))))


def _split_at_break(text: Column) -> tuple[Column, Column]:
    at = F.instr(text, _BREAK)
    return (F.when(at > 0, F.left(text, at - 1)).otherwise(text),
            F.when(at > 0, F.right(text, F.length(text) - at - len(_BREAK) + 1)).otherwise(F.lit("")))


def parse_records(raw: DataFrame) -> DataFrame:
    """Records from ``raw`` (``record string``, one archive record each).

    Returns ``record_id, kind, url string, fetched_at timestamp, status int, headers
    map<string,string>, payload string``. A field that is missing or can't be read is
    NULL.
    """
    head, rest = _split_at_break(F.col("record"))
    parts = raw.select(_headers(head).alias("own"), rest.alias("http"))
    http_head, payload = _split_at_break(F.col("http"))
    return parts.select(
        F.col("own")["warc-record-id"].alias("record_id"), F.col("own")["warc-type"].alias("kind"),
        F.col("own")["warc-target-uri"].alias("url"), F.try_to_timestamp(F.col("own")["warc-date"]).alias("fetched_at"),
        F.regexp_extract(http_head, r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _headers(http_head).alias("headers"), payload.alias("payload"))


def canonical_url(url: Column) -> Column:
    """The URL with scheme and host in lower case and without fragment, default port
    or an empty path; one that has no host stays as it is."""
    plain = F.regexp_replace(url, "#.*$", "")
    origin = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^:/?]+://[^/?]*", 0)), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(plain, r"^[^:/?]+://[^/?]*", "")
    return F.when(origin == "", plain).otherwise(F.concat(origin, F.when(F.startswith(rest, F.lit("/")), "").otherwise("/"), rest))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """What each not-modified revisit among ``records`` (see :func:`parse_records`)
    stands for.

    Returns one row per revisit (kind "revisit", status 304): ``record_id, url,
    fetched_at, source_id`` (the latest earlier full response, kind "response" and status
    200, of the same canonical URL), ``outcome``, ``headers`` and ``payload``.

    The outcome is "validated" if the entity tags agree (weak marks aside), or, where one
    side has no tag, the modification dates; "unchecked" if no validator is on both
    sides; "changed" if they differ; "missing" without an earlier response. Only the
    first two have a payload and merged headers: the response's own, updated by
    those of the revisit that a 304 may update. A response at the revisit's very time
    isn't earlier; of several at one time the highest id counts. Records with a NULL id
    are left out; a NULL URL or time resolves to "missing". Rows that repeat a record id
    are copies, of which one counts. The records needed are written to the shared folder
    first, so that they are parsed once.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    revisit = (F.col("kind") == "revisit") & (F.col("status") == 304)
    folder = run_dir(records.sparkSession, "archive")
    (records.filter(F.col("record_id").isNotNull() & (full | revisit)).withColumn("page", canonical_url(F.col("url")))
     .write.parquet(folder))
    records = records.sparkSession.read.parquet(folder)
    times = records.filter((full | revisit) & F.col("page").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "page", "fetched_at", F.date_trunc("hour", "fetched_at").alias("hour"), "record_id", full.alias("full"))
    last = F.max(F.when(F.col("full"), F.struct("fetched_at", "record_id")))
    hours = times.groupBy("page", "hour").agg(last.alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.max("latest").over(before).alias("carried"))
    # A time as a range bound in microseconds leaves out responses at the same instant.
    inside = Window.partitionBy("page", "hour").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    sources = (times.withColumn("within", last.over(inside)).filter("not full").join(carried, ["page", "hour"])
               .select("record_id", F.coalesce("within", "carried")["record_id"].alias("source_id")).dropDuplicates(["record_id"]))
    stored = records.filter(full).select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), F.col("payload").alias("body")).dropDuplicates(["source_id"])
    found = (records.filter(revisit).select("record_id", "url", "fetched_at", "headers").dropDuplicates(["record_id"]).join(sources, "record_id", "left")
             .join(stored, "source_id", "left"))
    tag = lambda h: F.regexp_replace(F.col(h)["etag"], "^W/", "")
    dated = lambda h: F.col(h)["last-modified"]
    agree = F.coalesce(tag("headers") == tag("stored"), dated("headers") == dated("stored"))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(agree.isNull(), "unchecked").when(agree, "validated").otherwise("changed")
    updates = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(updates, k))
    usable = F.col("outcome").isin("validated", "unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "source_id", "outcome",
        F.when(usable, F.map_concat(kept, updates)).alias("headers"), F.when(usable, F.col("body")).alias("payload"))
