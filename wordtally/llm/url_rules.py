"""Allow and block rules for web addresses, found with a sort-merge range join.

Host names are compared from the end, label by label: ``www.example.com`` becomes the
key ``com!example!www!``, so that a host and all its subdomains are one interval of keys. Rules'
intervals are nested or apart. One sweep over the sorted keys of rules and addresses
together keeps the stack of rule hosts whose interval is open; each address then takes
the longest rule on its stack whose path starts its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored

RULES = "host string, path string, verdict string"
# Interval ends sort after every key with the same prefix.
AFTER_ALL = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by ``!``, which sorts before all characters of names."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "!"), F.lit("!"))


def _rule_events(rules: DataFrame) -> DataFrame:
    """Where the stack of open rule hosts changes: (key, stack), one row per start or end.

    A stack is an array of rules. A host's stack holds the rules of the host and
    of its parent domains, so it is as long as the rules written for that one chain.
    """
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chain = (hosts.select("host", F.explode(parents).alias("parent")).alias("h")
             .join(hosts.select(F.col("host").alias("parent"), "own"), "parent")
             .groupBy("host").agg(
                 F.flatten(F.collect_list("own")).alias("inside"),
                 F.flatten(F.collect_list(F.when(F.col("parent") != F.col("host"), F.col("own")))).alias("outside")))
    key = host_key(F.col("host"))
    return chain.select(key.alias("key"), F.col("inside").alias("stack")).unionByName(
        chain.select(F.concat(key, F.lit(AFTER_ALL)).alias("key"), F.col("outside").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Find the rule for each address.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains
    where the address's path starts with the rule's; the longest fitting rule
    (host and path together) wins, and ``default`` holds without any. Returns one row per input row: ``page`` (a struct of all
    its columns, so no name can clash), host, path, rule and verdict. A null address or one
    without ``://`` has an empty host and path, which no rule fits. Without rules
    every address gets the default.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    points = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    points = points.withColumn("key", host_key(F.col("host"))).withColumn("tie", F.xxhash64("path"))
    events = _rule_events(rules).withColumn("tie", F.lit(None).cast("long"))
    rows = points.withColumn("stack", F.lit(None).cast(events.schema["stack"].dataType)) \
        .unionByName(events, allowMissingColumns=True)
    # Ranges of keys; addresses of one host are spread by path, so none outgrows a task.
    # At equal keys a rule's start comes before the addresses (nulls first).
    swept = stored(rows.repartitionByRange("key", "tie").withColumn("part", F.spark_partition_id()), "url-sweep")
    so_far = Window.partitionBy("part").orderBy("key", F.col("tie").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The stack that each range begins with: one row per range.
    last = F.max_by("stack", "key")
    ends = swept.where("stack is not null").groupBy("part").agg(last.alias("stack"))
    ranges = swept.select("part").distinct().join(ends, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("part", F.last("stack", ignorenulls=True).over(earlier).alias("carried"))
    open_rules = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "carried")
    judged = (swept.join(carried, "part").withColumn("open", open_rules).where("page is not null"))
    # Hosts with "!" in a name lie in the range of a rule's host without being below it.
    fitting = F.filter("open", lambda r: F.col("path").startswith(r["path"])
                       & F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), r["host"])))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(F.concat(r["host"], r["path"])).alias("size"), F.length(r["host"]).alias("of_host"),
        F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict"))))
    return judged.withColumn("best", longest).select(
        "page", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the language sections of the example hosts allow or block."""
    rules = spark.createDataFrame([
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
        ("net", "/es/", "block"), ("net", "/fr/", "block")], RULES)
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict", "page.url")
