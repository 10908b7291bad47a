"""URL rules applied by a sorted sweep over reversed-host keys.

A rule names a host and a path prefix; it fits the host and all its
subdomains.  Reversing a host's labels (``a.example.net`` becomes
``net.example.a.``) turns "host and subdomains" into a prefix, and all keys
with one prefix form an interval of the sorted order.  Rules and pages are
sorted together; a sweep keeps the stack of rule hosts whose interval is still
open, so a page is compared only with rules that fit its host.

The sorted order is dealt to partitions by boundaries drawn from a bounded
sample of the page keys.  The key continues with the path, so one busy host
spreads over many partitions; equal keys that span several boundaries are dealt
by page id.  A rule is copied to every partition that its interval touches.
The sample only places the boundaries: every page is judged.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = "\U0010ffff"  # sorts after every host character


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _boundaries(keys: DataFrame, partitions: int, sample_rows: int) -> list[str]:
    """At most ``partitions - 1`` keys that cut a sample of about ``sample_rows`` rows evenly."""
    every = keys.count() // sample_rows + 1
    drawn = sorted(r[0] for r in keys.where(F.pmod(F.xxhash64("page_id", "_key"), F.lit(every)) == 0)
                   .select("page_id", "_key").distinct().select("_key").collect())
    return [drawn[k * len(drawn) // partitions] for k in range(1, partitions)] if drawn else []


class _Rules:
    """The rules of one host: verdict by path, longest path first."""

    def __init__(self, key: str):
        self.key, self.paths, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.paths[path] = min(self.paths.get(path, (rule, verdict)), (rule, verdict))
        self.lengths = sorted({len(p) for p in self.paths}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.lengths
                     if n <= len(path) and path[:n] in self.paths), None)


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    part, stack = None, []
    for rows in batches:
        found = []
        for p, key, is_page, path, rule, verdict in zip(
                rows["_part"], rows["_host"], rows["_page"], rows["path"], rows["rule"],
                rows["verdict"]):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if not is_page:
                if not stack or stack[-1].key != key:
                    stack.append(_Rules(key))
                stack[-1].add(path, rule, verdict)
            else:
                fits = [hit for hit in (level.longest(path) for level in stack) if hit]
                # later levels have longer hosts and win between rules of equal length
                found.append(max(reversed(fits), key=lambda hit: len(hit[0]))
                             if fits else (None, default))
        pages = rows.loc[rows["_page"], ["page_id", "host", "path"]]
        if found:
            yield pages.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               sample_rows: int = 20_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    (host and path together) wins, then the one with the longer host; a rule given
    twice takes the verdict that sorts first.  Pages that no rule fits get
    ``default`` and a null rule.  A null URL, or one without ``://``, has an empty
    host and path and fits no rule; rules with a null or empty host are ignored.
    """
    spark = pages.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = pages.select("page_id", host_of(F.col("url")).alias("host"),
                       path_of(F.col("url")).alias("path"))
    url = url.withColumn("_host", _host_key(F.col("host"))).withColumn(
        "_key", F.concat("_host", "path"))
    cuts = _boundaries(url, partitions, sample_rows)

    @F.pandas_udf("struct<low: int, high: int>")
    def page_parts(keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect_left(cuts, k) for k in keys],
                             "high": [bisect_right(cuts, k) for k in keys]})

    @F.pandas_udf("struct<low: int, high: int>")
    def rule_parts(keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect_left(cuts, k) for k in keys],
                             "high": [bisect_right(cuts, k + LAST) for k in keys]})

    spread = F.pmod(F.xxhash64("page_id"), F.col("_at.high") - F.col("_at.low") + 1)
    dealt = url.withColumn("_at", page_parts("_key")).select(
        (F.col("_at.low") + spread).cast("int").alias("_part"), "_host", F.lit(True).alias("_page"),
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"))
    lower = F.lower("host")
    named = (rules.where(F.length("host") > 0)
             .select(_host_key(lower).alias("_host"), lower.alias("host"),
                     F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .withColumn("_at", rule_parts("_host"))
             .select(F.explode(F.sequence("_at.low", "_at.high")).alias("_part"), "_host",
                     F.lit(False).alias("_page"),
                     F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
                     "host", "path", F.concat("host", "path").alias("rule"), "verdict"))
    schema = url.select("page_id", "host", "path", F.lit("").alias("rule"),
                        F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True
    return (dealt.unionByName(named).repartition(partitions, "_part")
            .sortWithinPartitions("_part", "_host", "_page")
            .mapInPandas(lambda batches: _sweep(batches, default), schema))
