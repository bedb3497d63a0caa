"""Allow and block rules for URLs, matched by a sorted sweep.

The labels of a host are written in reverse order, followed by the path: ``com/example?/en/``, with
characters between them that no host can hold. In
this order everything under a rule is one interval that starts at the rule, and intervals are either
nested or apart. Sorting rules and URLs together and going through them once, the rules that can
hold at a URL are those on the stack of the last rule passed. A URL is looked up once for each
domain above its host that is no longer than the longest rule's, since a rule covers subdomains.

The sweep runs in many slices: by top-level domain, and by row within one. Each slice has all rules of
its domain, so a domain with most of the URLs is shared out evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end, A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "/"), F.lit("?"), path)


def _stacks(rules: DataFrame) -> DataFrame:
    """Rules with their key and the stack that is active where they start: every rule of the same
    host whose path begins theirs, shortest first."""
    keyed = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict")).select(
        _labels(F.col("host")).alias("labels"),
        F.struct(F.length(F.concat("host", "path")).alias("length"),
                 F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"),
                 "verdict", _key(_labels(F.col("host")), F.col("path")).alias("key")).alias("own"))
    hosts = keyed.groupBy("labels").agg(F.sort_array(F.collect_list("own")).alias("all"))
    return hosts.select(F.col("labels")[0].alias("domain"), "all",
                        F.explode("all").alias("own")).select(
        "domain", F.col("own.key").alias("key"),
        F.expr("filter(all, r -> startswith(own.key, r.key))").alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """For each row of ``pages`` (columns page_id and url): page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the URL's path
    starts with its own. The longest fitting rule decides, of equally long ones that with the longer
    host; without any, rule is null and the verdict is ``default``. A rule listed with both verdicts allows. URLs that are null or lack ``://``
    have an empty host and path and fit no rule. Repeated rows are judged each."""
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = urls.withColumn("labels", _labels(F.col("host")))
    asked = labels.select(
        "page_id", "host", "path", "row", F.col("labels")[0].alias("domain"),
        F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"),
        F.explode(F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(longest))),
                              lambda n: _key(F.slice("labels", F.lit(1), n), F.col("path")))).alias("key"))
    starts = _stacks(rules).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sweep = (Window.partitionBy("domain", "slice").orderBy("key", F.col("row").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passed = (asked.unionByName(starts, allowMissingColumns=True)
              .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
              .where(F.col("row").isNotNull()))
    innermost = F.expr("try_element_at(filter(stack, r -> startswith(key, r.key)), -1)")
    best = passed.groupBy("domain", "slice", "row", "page_id", "host", "path").agg(
        F.max(innermost).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
