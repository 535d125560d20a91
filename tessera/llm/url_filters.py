"""Judging web captures by the block list that was in force when they were fetched.

List entries are dated: a pattern is listed one day and may be taken off or
listed again later. The changes of each pattern become validity intervals, and
an as-of join finds the entries that were active at each capture's fetch time.

A pattern is a host, which covers its subdomains (``example.com``), or a host
with leading path segments (``example.com/ads``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.filters import split_by_filter
from tessera.llm.tables import join_on, stored


def intervals(changes: DataFrame) -> DataFrame:
    """``pattern`` and ``periods`` (``since`` and ``until``, the end exclusive
    and NULL while the entry stands) for dated list changes.

    ``changes`` has ``pattern``, ``changed_at`` (timestamp) and ``listed``
    (whether the change puts the pattern on the list). Of several changes at one
    time, taking off wins. Rows with a NULL in any of the three say nothing and
    are left out; repeated rows and repeated listings change nothing. Patterns
    are compared in lower case, without a trailing slash.
    """
    pattern = F.lower(F.regexp_replace("pattern", "/+$", ""))
    dated = (
        changes.select(pattern.alias("pattern"), "changed_at", "listed")
        .na.drop()
        .groupBy("pattern", "changed_at")
        .agg(F.min("listed").alias("listed"))
    )
    order = Window.partitionBy("pattern").orderBy("changed_at")
    turns = (
        dated.withColumn("was", F.lag("listed", 1, False).over(order))
        .where("listed <> was")
        .withColumn("until", F.lead("changed_at").over(order))
        .where("listed")
    )
    period = F.struct(F.col("changed_at").alias("since"), "until")
    return turns.groupBy("pattern").agg(F.array_sort(F.collect_list(period)).alias("periods"))


def patterns_of(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the host's parent domains, and
    the host with each run of leading path segments. NULL if it has no host."""
    whole = F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)", 0)
    place = F.regexp_replace(whole, r"^[^/]*//(?:[^/?#@]*@)?", "")
    host = F.lower(F.regexp_replace(F.substring_index(place, "/", 1), r"[.]?(:\d*)?$", ""))
    labels = F.split(host, "[.]")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    segments = F.filter(F.split(F.lower(F.regexp_replace(place, "^[^/]*", "")), "/"), lambda s: s != "")
    paths = F.transform(
        segments, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i + 1), "/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(
    captures: DataFrame, changes: DataFrame, url_col: str = "url", fetched_col: str = "fetched_at"
) -> DataFrame:
    """``captures`` with ``blocked``, and for blocked ones the longest active
    ``pattern`` and the time ``listed_since``.

    Captures without a URL, host or fetch time match nothing and are not
    blocked. Columns of ``captures`` with one of the three names are replaced; all
    others are kept, whatever their names.
    Verdicts are worked out once for each distinct URL and fetch time.
    """
    entries = stored(intervals(changes), "url-list")
    fetched = captures.select(F.col(url_col).alias("key_url"), F.col(fetched_col).alias("key_time")).na.drop().distinct()
    asked = fetched.withColumn("pattern", F.explode(patterns_of(F.col("key_url"))))

    def active(period: Column) -> Column:
        time = F.col("key_time")
        return (period["since"] <= time) & (period["until"].isNull() | (time < period["until"]))

    # Very many captures ask for the same top-level domain, which no list has.
    asked, _ = split_by_filter(asked, F.col("pattern"), entries, "pattern")
    hits = asked.join(entries, "pattern").withColumn("period", F.try_element_at(F.filter("periods", active), F.lit(1)))
    longest = F.max(F.struct(F.length("pattern").alias("length"), "pattern", F.col("period.since").alias("since")))
    verdicts = hits.where("period is not null").groupBy("key_url", "key_time").agg(longest.alias("found"))
    own = [F.col(f"`{c}`") for c in captures.columns if c not in ("blocked", "pattern", "listed_since")]
    keyed = captures.select(F.struct(*own).alias("capture"), F.col(url_col).alias("key_url"), F.col(fetched_col).alias("key_time"))
    return join_on(keyed, verdicts, ["key_url", "key_time"], "left").select(
        "capture.*",
        F.col("found").isNotNull().alias("blocked"),
        F.col("found.pattern").alias("pattern"),
        F.col("found.since").alias("listed_since"),
    )
