"""Allow and block rules for URLs, looked up by hashed URL expressions.

A rule names a host and the beginning of a path, and holds for that host and its subdomains.
Each URL is expanded into every (host suffix, path prefix) expression that a rule could name.
Expressions meet rules in an equi-join on a short hash prefix, which keeps the join key small
however many rules there are; the full digest then confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import read_corpus

#: (host, path, verdict): one top-level domain, one site or one section of a site each.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """SHA-256 of the expression; a host has no slash, so the first slash or line end parts the two."""
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct (host, path) that any rule fits: host, path, rule, verdict.

    ``rules`` has host, path and verdict.  The longest rule wins; of rules equally long the one
    with the longer host, then a block.  Nulls in either table fit nothing.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]
    if not lengths:
        return addresses.select("host", "path").limit(0).withColumns({"rule": F.lit(""), "verdict": F.lit("")})
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
    expressions = (
        addresses.select("host", "path").dropna().distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.array_compact(prefixes)).alias("prefix"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "digest", F.substring("digest", 1, 8).alias("short"))
    )
    hashed = rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, 8))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    return (
        expressions.join(hashed, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every page with host, path, the rule that decides (null: none) and its verdict.

    A URL that is null or has no ``://`` has an empty host and path, and gets ``default`` like any
    URL that no rule fits.  Repeated pages are judged alike and all stay.
    """
    addressed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return addressed.join(match_rules(addressed, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_corpus(spark, tables_dir, "pages"), rules)


#: The same verdicts by direct comparison of every page with every rule.
PAGE_VERDICTS_SQL = """
with rules(host, path, verdict) as (
    values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addressed as (
    select page_id,
        translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') as path
    from pages
), ranked as (
    select a.*, r.host || r.path as rule, r.verdict,
        row_number() over (partition by a.page_id order by length(r.host || r.path) desc nulls last) as place
    from addressed a left join rules r
        on (a.host = r.host or ends_with(a.host, '.' || r.host)) and starts_with(a.path, r.path)
)
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict from ranked where place = 1
"""
