"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path, and holds for the host's subdomains too. With
the host's labels reversed, everything under a rule is one interval of sorted keys. Rules
and addresses are sorted together; a sweep along the order knows at every point which rules
are open, innermost last, as intervals of this kind nest and never cross.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPENS, ADDRESS, CLOSES = 0, 1, 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or when null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Sort key: reversed host labels, a mark that neither host nor path can hold, the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("#"), path).cast("binary")


def _open_rules(rules: DataFrame) -> DataFrame:
    """Points of the order where the innermost open rule changes, and what it is from there.

    Rules can nest only within one host. Where a rule closes, the innermost open one is the
    last that opened one level further out.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
             .dropna().where("host <> ''")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", _key(F.split("host", r"\."), F.col("path"))))
    opened = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    ends = rules.select(
        "host", F.concat("key", F.to_binary(F.lit("FF"), F.lit("hex"))).alias("key"),
        F.lit(CLOSES).alias("kind"), F.lit(-1).alias("step"),
        F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"))
    events = rules.select("host", "key", F.lit(OPENS).alias("kind"), F.lit(1).alias("step"),
                          opened.alias("opened")).unionByName(ends)
    along = Window.partitionBy("host").orderBy("key")
    depth = events.withColumn("depth", F.sum("step").over(along))
    level = Window.partitionBy("host", "depth").orderBy("key")
    inner = F.when(F.col("depth") > 0, F.last("opened", ignorenulls=True).over(level))
    return depth.select("key", "kind", F.struct(inner.alias("inner")).alias("open"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``pages`` has page_id and url, ``rules`` host, path and verdict (allow or block); other
    columns are not read. The longest rule that fits decides; of two equal ones with
    different verdicts, block. Pages that no rule fits, those without a readable URL among
    them, get a null rule and the verdict ``otherwise``. Every input row gives a row.

    Each address is swept once, however many pages have it. The order is cut into ranges of
    equal size, so a common host is spread over many tasks, and so is a key that many hosts
    share, such as the home pages under one ending; each range starts with the rule left open
    by those before it.
    """
    host, path = host_and_path(F.col("url"))
    addressed = pages.select("page_id", host.alias("host"), path.alias("path")).fillna("")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    addresses = addressed.select("host", "path").distinct().select(
        "host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
            lambda n: _key(F.slice(labels, -n, n), F.col("path")))).alias("key"),
        F.lit(ADDRESS).alias("kind"))
    ordered = stored(
        addresses.unionByName(_open_rules(rules), allowMissingColumns=True)
        .repartitionByRange("key", "kind", F.xxhash64("host"))
        .withColumn("range", F.spark_partition_id()),
        "url-order")
    before = Window.partitionBy("range").orderBy("key", "kind")
    left_open = (ordered.where("open is not null").groupBy("range")
                 .agg(F.max_by("open", "key").alias("open")))
    ranges = ordered.select("range").distinct().join(left_open, "range", "left")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range", F.last("open", ignorenulls=True).over(earlier).alias("carried"))
    swept = (ordered.withColumn("open", F.last("open", ignorenulls=True).over(before))
             .where(F.col("kind") == ADDRESS)
             .join(F.broadcast(carried), "range")     # one row for each range
             .select("host", "path", F.coalesce("open", "carried")["inner"].alias("rule")))
    decided = swept.where("rule is not null").groupBy("host", "path").agg(
        F.max_by("rule", F.struct(F.length("rule.rule"), "rule.rule")).alias("found"))
    return addressed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
