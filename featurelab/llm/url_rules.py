"""Allow and block decisions for URLs from a table of host and path rules.

Each URL is expanded into every (host suffix, path prefix) it belongs to. The short
hashes of these expressions are joined with those of the rules, full digests then
confirm the match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.llm.common import lower_ascii


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # A host cannot hold a slash, so its end is unambiguous.
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def _short(digest: Column) -> Column:
    """The first 32 bits of a digest."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule covers its host and all
    subdomains where the URL's path starts with the rule's. The longest one wins
    (host and path together), then the one with the longer host, then ``block``.
    Without a rule, ``rule`` is NULL and the verdict ``default``. A NULL URL or one
    without ``://`` has an empty host and path. Rules with a NULL field are ignored.
    Columns of ``pages`` with the names of the added ones are replaced.
    """
    parsed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    known = known.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn("short", _short(F.col("digest")))
    # Only path lengths that some rule has can match: one small array for all URLs.
    lengths = known.agg(F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths")).first().lengths

    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels)))
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (
        parsed.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("wanted", _digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "wanted", _short(F.col("wanted")).alias("short"))
    )
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")),
        F.length("rule_host"),
        F.when(F.col("rule_verdict") == "block", 1).otherwise(0),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    # The digests are compared inside the aggregate: as a filter they would join the short
    # hashes in the join key. The result is written first, so that Spark can split a
    # host and path that very many pages share.
    decided = materialize(
        expressions.join(known, "short")
        .groupBy("host", "path")
        .agg(F.max(F.when(F.col("wanted") == F.col("digest"), rank)).alias("best"))
        .where(F.col("best").isNotNull())
        .select("host", "path", "best.rule", "best.verdict"),
        "url-verdicts",
    )
    return (
        parsed.drop("rule", "verdict")
        .join(decided, ["host", "path"], "left")
        .select(*parsed.drop("rule", "verdict").columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
