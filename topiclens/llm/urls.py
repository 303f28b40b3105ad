"""Allow and block rules for URLs, matched by a sorted sweep over hosts.

A host's labels in reverse order, each closed by a mark lower than any letter,
make a key under which a host and its subdomains are one interval and intervals
nest like the hosts.  Rule hosts open and close intervals; in key order, the
rules around a point form a stack, of which the last opening or closing before
the point is the state.  Each distinct host is swept once, in range-partitioned
order, and takes the stack it meets to its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.session import checkpoint_root

#: Ends each label of a key; the next character is higher than every key inside the interval.
_LABEL_END, _INTERVAL_END = "\x01", "\x02"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOCATION = r"://([^/?#]*)([^?#]*)"

_STACK = "array<struct<host:string,path:string,verdict:string>>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _LOCATION, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _LOCATION, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The reversed labels of a host; every subdomain's key starts with it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _LABEL_END), F.lit(_LABEL_END))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``id_col, host, path, rule, verdict`` of every row.

    ``rules`` has columns ``host, path, verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's; the longest host and
    path together win, then the longer host, then the verdict that sorts last.
    ``rule`` is the winner's host and path, null if none fits; then ``default``
    is the verdict.  Rules with a null column fit nothing, and a null URL has an
    empty host and path.
    """
    checkpoint_root(pages.sparkSession)
    located = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(F.col(f"`{url_col}`")).alias("host"),
                           path_of(F.col(f"`{url_col}`")).alias("path"))
    stacks = _sweep(located.select("host").distinct(), _openings(rules))
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["path"])
                    & ((F.col("host") == r["host"]) | F.col("host").endswith(F.concat(F.lit("."), r["host"]))))
    best = F.array_max(F.transform(fits, lambda r: F.struct(
        (F.char_length(r["host"]) + F.char_length(r["path"])).alias("length"),
        F.char_length(r["host"]).alias("host_length"), r["verdict"].alias("verdict"),
        F.concat(r["host"], r["path"]).alias("rule"))))
    return (located.join(stacks, "host", "left").withColumn("best", best)
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def _openings(rules: DataFrame) -> DataFrame:
    """``key, stack, outer``: at each rule host, the rules active inside it and around it."""
    own = (rules.dropna(subset=["host", "path", "verdict"])
           .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"))
           .agg(F.collect_set(F.struct(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict"))
                .alias("own")))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    nested = (own.select("host", F.explode(parents).alias("parent"))
              .join(own.select(F.col("host").alias("parent"), "own"), "parent"))
    inside = lambda rows: F.flatten(F.collect_list(rows))
    return (nested.groupBy("host").agg(
        inside(F.col("own")).alias("stack"),
        inside(F.when(F.col("parent") != F.col("host"), F.col("own"))).alias("outer"))
        .select(host_key(F.col("host")).alias("key"), "stack", "outer"))


def _sweep(hosts: DataFrame, openings: DataFrame) -> DataFrame:
    """``host, stack``: the rules whose intervals hold each host."""
    closing = F.concat(F.expr("substring(key, 1, char_length(key) - 1)"), F.lit(_INTERVAL_END))
    # At equal keys, an interval opens before the host is met.
    events = (openings.select("key", F.lit(0).alias("kind"), F.col("stack").cast(_STACK), F.lit(None).cast("string").alias("host"))
              .unionByName(openings.select(closing.alias("key"), F.lit(0).alias("kind"),
                                           F.col("outer").cast(_STACK).alias("stack"),
                                           F.lit(None).cast("string").alias("host")))
              .unionByName(hosts.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"),
                                        F.lit(None).cast(_STACK).alias("stack"), "host")))
    partitions = int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (events.repartitionByRange(partitions, "key")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # The state at the end of each range is where the next one starts; one row for each range.
    ends = (ranged.where("stack is not null").groupBy("part")
            .agg(F.max_by("stack", F.struct("key", "kind")).alias("state"))
            .unionByName(ranged.select("part").distinct().withColumn("state", F.lit(None).cast(_STACK)))
            .groupBy("part").agg(F.first("state", ignorenulls=True).alias("state")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("state", ignorenulls=True).over(before).alias("carried"))
    so_far = (Window.partitionBy("part").orderBy("key", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = ranged.withColumn("state", F.last("stack", ignorenulls=True).over(so_far)).where("kind = 1")
    return met.join(carried, "part").select("host", F.coalesce("state", "carried").alias("stack"))
