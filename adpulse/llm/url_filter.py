"""Judging URLs by a list of sites and folders, through a Bloom filter.

A listed entry is a host and a folder path (``example.com`` + ``/en/``). It covers
the host, its subdomains and everything below the folder. Every URL therefore asks
for a handful of keys: each parent domain with each of its folders. A blocked Bloom
filter over the listed keys lets only possible hits through to the exact hash join,
so the join handles few rows however many URLs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of one filter block, all set and tested in a single 64-bit word.
BITS_PER_KEY = 5
KEYS_PER_BLOCK = 4
# A filter of at most this many blocks (16 MB) is broadcast; a larger one is joined.
MAX_BROADCAST_BLOCKS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column) -> Column:
    """The host and its parent domains: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _folders(path: Column) -> Column:
    """Every start of the path that ends in a slash: /, /a/, /a/b/."""
    parts = F.split(path, "/")
    inner = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.when(F.size(parts) > 1, inner).otherwise(F.array().cast("array<string>"))


def _bits(key: Column) -> Column:
    """The key's bits in its filter block."""
    word = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        shift = F.pmod(F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * i), F.lit(64)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), shift))
    return word


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to ``pages``, replacing columns so named.

    ``rules`` has host, path and verdict. A path ends in ``/``. The longest entry that
    covers a URL decides; of equally long ones the first in text order. A URL that no
    entry covers gets the ``default`` verdict and a null rule; so do null and malformed
    URLs. An empty list gives every URL the default. Repeated rows are all kept.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("rule")).agg(F.min("verdict").alias("verdict"))
    n_blocks = max(1, listed.count() // KEYS_PER_BLOCK)
    block = lambda key: F.pmod(F.xxhash64(key), F.lit(n_blocks))
    bloom = listed.groupBy(block("rule").alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*kept, url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    places = pages.select(url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path")).distinct()
    asked = places.select("host", "path", F.explode(_parents(F.col("host"))).alias("domain")).select(
        "host", "path", F.explode(F.transform(_folders(F.col("path")), lambda p: F.concat("domain", p))).alias("rule")
    )
    possible = (
        asked.withColumns({"block": block(F.col("rule")), "own": _bits(F.col("rule"))})
        .join(bloom, "block")
        .where(F.col("bits").bitwiseAND(F.col("own")) == F.col("own"))
    )
    best = (
        possible.join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("n"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return parsed.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")
