"""Allow and block rules for web addresses, looked up by hashes.

A rule names a host and the start of a path. An address is expanded into every pair of
a host suffix and a path prefix that a rule for it could have, and pairs meet rules on
the first bytes of their digests. The few that meet are confirmed by the whole digest,
and of an address's rules the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.tables import table_path

#: Rules of the registered job: host, path prefix, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_SHORT = 8  # hexadecimal digits of a digest that rules are looked up by
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page of a folder."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule fits its
    host and all hosts under it where the address's path starts with the rule's. The
    longest rule wins; of equally long ones that with the longer host, then 'block'. An
    address without a rule gets ``default`` and a NULL ``rule``.

    The host, with A-Z in lower case, ends at the first '/', '?' or '#' after '://', the
    path at '?' or '#'. NULL and anything without '://' have an empty host and path.
    Rules with a NULL are ignored; repeated rows all stay. Columns of ``pages`` that are
    named like the added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*added).select("*", _host("url").alias("host"), _path("url").alias("path"))
    address = pages.select("host", "path").where("host <> ''").distinct()
    met = _expanded(address, rules).join(_digests(rules), "short").where("digest = rule_digest and startswith(path, rule_path)")
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    decided = met.groupBy("host", "path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict")
    judged = pages.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return judged.select(*(F.col(f"`{c}`") for c in pages.columns), "rule", "verdict")


def _host(url: str) -> Column:
    host = F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def _path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    # No host holds a slash and every folder but the empty one starts with it.
    return F.sha2(F.concat(host, folder), 256)


def _folder(path: str) -> Column:
    """A path up to its last slash, where a rule is looked up."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digests(rules: DataFrame) -> DataFrame:
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.withColumn("host", F.translate("host", _UPPER, _LOWER))
    digest = _digest(F.col("host"), _folder("path"))
    return rules.select(
        F.substring(digest, 1, _SHORT).alias("short"), digest.alias("rule_digest"), F.concat("host", "path").alias("rule"),
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
    )


def _expanded(address: DataFrame, rules: DataFrame) -> DataFrame:
    """A row for every pair of host suffix and folder that is no deeper than the rules'."""
    labels, parts = F.split("host", r"\."), F.split(_folder("path"), "/")
    deepest = rules.agg(F.max(F.size(labels)), F.max(F.size(parts))).first()
    hosts, depth = (F.lit(n or 0) for n in deepest)
    tail = F.slice(labels, F.greatest(F.size(labels) - hosts, F.lit(0)) + 1, F.greatest(hosts, F.lit(1)))
    suffixes = F.transform(tail, lambda _, k: F.array_join(F.slice(tail, k + 1, F.size(tail)), "."))
    # What follows the last slash is empty, so the last part ends no folder of its own.
    folders = F.transform(F.slice(parts, F.lit(1), F.least(F.size(parts) - 1, depth)), lambda _, k: F.array_join(F.slice(parts, F.lit(1), k + 1), "/"))
    folders = F.concat(F.array(F.lit("")), F.transform(folders, lambda p: F.concat(p, F.lit("/"))))
    rows = address.select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
    rows = rows.select("host", "path", "suffix", F.explode("folders").alias("folder"))
    digest = _digest(F.col("suffix"), F.col("folder"))
    return rows.select("host", "path", digest.alias("digest"), F.substring(digest, 1, _SHORT).alias("short"))
