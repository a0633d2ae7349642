"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the start of a path.  It fits URLs of its host and all
subdomains whose path starts so.  With the labels of a host reversed
(``com.example.``), a host and its subdomains form one interval of sorted keys,
and intervals of rules are nested or apart.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_A_Z, _a_z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _A_Z, _a_z), path


def _key(host: Column, path: Column, length: Column) -> Column:
    """Path length and start, then the reversed host: rule intervals are prefixes."""
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.concat(length.cast("string"), F.lit(":"), F.expr("left(path, length)"), labels)


def _sweep(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk sorted keys with a stack of the rules whose intervals are open."""
    open_rules: list[tuple[str, str, str]] = []
    now = None
    for rows in parts:
        found = []
        for part, key, rule, verdict, host, head in rows.itertuples(index=False):
            if part != now:
                now, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule, verdict))
            elif open_rules:
                found.append((host, head, *open_rules[-1][1:]))
        yield pd.DataFrame(found, columns=["host", "head", "rule", "verdict"])


def match_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each request.

    ``requests`` has distinct ``host`` and ``head`` (a path, or as much of it
    as the longest rule path has); ``rules`` has ``host``, ``path`` and
    ``verdict``.  Returns ``host``, ``head``, ``rule`` (host and path) and
    ``verdict`` for requests that a rule fits; of equally long rules the
    greatest by text, then verdict, wins.

    Keys are cut into ranges of about equal size.  A rule goes to every range
    that its interval meets, so ranges are swept independently.
    """
    spark = requests.sparkSession
    lengths = [x.n for x in rules.select(F.length("path").alias("n")).distinct().collect()]
    keys = (requests.withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
            .withColumnRenamed("head", "path").where("length(path) >= length")
            .select(_key(F.col("host"), F.col("path"), F.col("length")).alias("key"), "host", F.col("path").alias("head")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One short row per range: the ranges' first keys.
    cuts = sorted(x.low for x in keys.select("key").repartitionByRange(ranges, "key").groupBy(F.spark_partition_id())
                  .agg(F.min("key").alias("low")).collect())

    def deal(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            low = [max(bisect_right(cuts, x) - 1, 0) for x in rows["key"]]
            high = [max(bisect_left(cuts, x + "\U0010ffff") - 1, 0) if y is not None else z
                    for x, y, z in zip(rows["key"], rows["rule"], low, strict=True)]
            rows["part"] = [list(range(x, y + 1)) for x, y in zip(low, high, strict=True)]
            yield rows.explode("part")[["part", "key", "rule", "verdict", "host", "head"]]

    schema = "part int, key string, rule string, verdict string, host string, head string"
    starts = (rules.withColumn("length", F.length("path"))
              .select(_key(F.col("host"), F.col("path"), F.col("length")).alias("key"),
                      F.concat("host", "path").alias("rule"), "verdict", F.lit(None).cast("string").alias("host"),
                      F.lit(None).cast("string").alias("head")))
    dealt = (keys.select("key", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
                         "host", "head").unionByName(starts).mapInPandas(deal, schema))
    swept = (dealt.repartition("part").sortWithinPartitions("part", "key", F.col("rule").asc_nulls_last(), "verdict")
             .mapInPandas(_sweep, "host string, head string, rule string, verdict string"))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    return swept.groupBy("host", "head").agg(best).select("host", "head", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule decides; without one, ``rule`` is NULL and the
    verdict is ``otherwise``.  NULL and malformed URLs have an empty host and
    path, which no rule with a path fits.  Columns of these names are replaced.
    """
    longest = rules.agg(F.max(F.length("path"))).first()[0] or 0
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("__head", F.substring("path", 1, longest))
    requests = pages.select("host", F.col("__head").alias("head")).distinct()
    found = match_rules(requests, rules).withColumnsRenamed({"host": "__host", "head": "__found"})
    return (pages.join(found, (F.col("host") == F.col("__host")) & (F.col("__head") == F.col("__found")), "left")
            .drop("__host", "__found", "__head").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules from a short list of (verdict, host, path)."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")
