"""Judging URLs by host and path rules: expand, look up short hashes, confirm, pick the longest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All rows of `pages` with the columns host, path, rule and verdict put last.

    `rules` has host, path and verdict.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; of the rules
    that fit, the longest decides, `block` before `allow` if one rule is listed
    with both.  `rule` is host and path of that rule, null where none fits;
    the verdict is then `otherwise`.  A null URL, or one without `://`, has an
    empty host and path.  Columns of `pages` that bear one of the four names
    are replaced.

    Each distinct host and path is expanded once into host suffixes and path
    prefixes, only of the lengths that rules have, so the number of
    expressions of a URL does not grow with its own length.  Expressions meet
    rules on the first digits of their digests; the full digest confirms.
    """
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("says"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"),
    ).filter(F.col("rule").isNotNull())
    shape = listed.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("chars"))).first()
    label_counts, path_lengths = (list(x) for x in shape)
    listed = listed.groupBy("rule").agg(F.max("says").alias("says"))  # block sorts after allow
    digest = F.sha2(F.col("rule"), 256)
    listed = listed.select("rule", "says", digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("short"))

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = [
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), "."))
        for n in label_counts
    ]
    prefixes = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in path_lengths]
    tried = [F.concat(s, p) for s in suffixes for p in prefixes]
    urls = rows.select("host", "path").distinct()
    expressions = urls.select("host", "path", F.explode(F.array_compact(F.array(*tried)) if tried else F.array().cast("array<string>")).alias("expression"))
    full = F.sha2(F.col("expression"), 256)
    found = (
        expressions.withColumn("full", full).withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
        .join(listed, "short").filter("full = digest")
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "says")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.says").alias("says"))
    )
    return rows.join(found, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce("says", F.lit(otherwise)).alias("verdict")
    )
