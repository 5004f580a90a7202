"""Allow and block rules for URLs.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains. Each URL is expanded into its host suffixes joined with its path
prefixes, the expressions meet the rules on four bytes of their digest, the full
digests confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_PREFIX = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for a NULL url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (``url string`` and any columns but the four added) with ``host``,
    ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host string, path string, verdict string``; host and path match
    exactly, except that the host's case is ignored. Of the rules that fit, the one
    with the longest host and path wins, then the one with the longer host; of rules
    that repeat a host and path, a blocking one wins. ``rule`` is the winner's host
    and path; a URL that no rule fits has a NULL rule and the ``default`` verdict.
    Rules with a NULL are ignored, and so are repeated ones. Each distinct host and
    path is judged once; the verdicts then join back to the rows, so a URL that fills
    a third of the table costs one lookup.
    """
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rules = (rules.dropna(subset=["host", "path", "verdict"]).select(F.lower("host").alias("rule_host"),
                                                                      F.col("path").alias("rule_path"), "verdict")
             .groupBy("rule_host", "rule_path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict")))
    rules = rules.withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256))
    # Only suffixes and prefixes of a size that some rule has are worth an expression.
    # Their number is bounded by a URL's length, whatever the number of rules.
    sizes = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in sorted(rules.select(
        F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect())]).cast(
        "array<struct<labels: int, length: int>>")
    distinct = pages.select("host", "path").distinct()
    expressions = (distinct.select("host", "path", F.explode(sizes).alias("s"))
                   .filter((F.size(F.split("host", r"\.")) >= F.col("s.labels")) & (F.length("path") >= F.col("s.length")))
                   .select("host", "path", F.sha2(F.concat_ws(
                       "\n", F.expr("substring_index(host, '.', -s.labels)"),
                       F.expr("substring(path, 1, s.length)")), 256).alias("found")))
    matched = (expressions.withColumn("short", F.substring("found", 1, _DIGEST_PREFIX))
               .join(rules.withColumn("short", F.substring("digest", 1, _DIGEST_PREFIX)), "short")
               .filter(F.col("found") == F.col("digest")))
    best = matched.groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
        F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
