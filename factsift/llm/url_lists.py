"""URL filtering against dated block lists, as of the time of each capture.

A list entry names a domain with its subdomains, a single host, or a host with the
start of a path, and the time for which it was listed.  Entries become validity
intervals, and every capture is held against those that were valid when it was
fetched.

1. Each distinct address is turned into the few values that could list it, and
   those are matched exactly to what is listed.
2. Intervals are cut at the bounds of weeks and merged within each week, so however often a
   value was listed, few intervals of one week remain.
3. Captures meet the intervals of their own week only.

No step gathers what belongs to one host or value: a site with a third of all captures
and entries is spread over its addresses and weeks, and Spark splits what is still uneven.

Defined results: upper and lower case are the same.  A user name, a port, a dot after the
host, a query and a fragment do not matter, nor does a missing scheme.  A capture
without a host or a fetch time is on no list.  An entry without a list, value or
start, or lifted the moment it was listed, is ignored.  Repeated entries change nothing;
repeated captures are kept.  Other columns of the captures are unchanged, but for
``lists`` and ``listed``, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 86400
_ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:@]+)(?::[0-9]*)?(/[^?#]*)?"


def host_of(url: Column | str) -> Column:
    """The lower-case host of a URL, without user, port or final dots; null if there is none."""
    return F.nullif(F.regexp_replace(F.lower(F.regexp_extract(url, _ADDRESS, 1)), "[.]+$", ""), F.lit(""))


def path_of(url: Column | str) -> Column:
    """The lower-case path of a URL, at least ``/``."""
    path = F.lower(F.regexp_extract(url, _ADDRESS, 2))
    return F.when(path == "", F.lit("/")).otherwise(path)


def _week(moment: Column) -> Column:
    return F.floor(F.unix_timestamp(moment) / WEEK)


def weekly_intervals(entries: DataFrame, first: Column, last: Column) -> DataFrame:
    """``(list_name, kind, value, week, valid_from, valid_until)``: when each value was listed, between two moments.

    ``entries`` are ``(list_name, kind, value, listed_at, removed_at)``.
    """
    value = F.lower("value")
    value = F.when(F.col("kind") == "prefix", value).otherwise(F.regexp_replace(value, "[.]+$", ""))
    end = F.coalesce("removed_at", last + F.expr("interval 1 second"))
    named = entries.where("list_name is not null and value is not null and listed_at is not null").select(
        "list_name", "kind", value.alias("value"), F.greatest("listed_at", first).alias("valid_from"), F.least(end, last + F.expr("interval 1 second")).alias("valid_until")
    )
    # Repeats go first, so that one value listed many times is no hot key.
    named = named.where("valid_from < valid_until").distinct()
    weeks = named.withColumn("week", F.explode(F.sequence(_week(F.col("valid_from")), _week(F.col("valid_until")))))
    start, stop = F.timestamp_seconds(F.col("week") * WEEK), F.timestamp_seconds((F.col("week") + 1) * WEEK)
    cut = weeks.withColumn("valid_from", F.greatest("valid_from", start)).withColumn("valid_until", F.least("valid_until", stop))
    cut = cut.where("valid_from < valid_until").distinct()
    own = Window.partitionBy("list_name", "kind", "value", "week").orderBy("valid_from", "valid_until")
    before = F.max("valid_until").over(own.rowsBetween(Window.unboundedPreceding, -1))
    parts = cut.withColumn("opens", F.coalesce(F.col("valid_from") > before, F.lit(True)).cast("int")).withColumn("part", F.sum("opens").over(own))
    return parts.groupBy("list_name", "kind", "value", "week", "part").agg(F.min("valid_from").alias("valid_from"), F.max("valid_until").alias("valid_until")).drop("part")


def _values(prefix_lengths: list[int]) -> Column:
    """The entries that could list an address of ``host`` and ``path``."""
    labels = F.split("host", "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    whole = F.concat("host", "path")
    lengths = F.filter(F.array(*map(F.lit, prefix_lengths)).cast("array<int>"), lambda n: (n > F.length("host")) & (n <= F.length(whole)))
    starts = F.transform(lengths, lambda n: F.substring(whole, F.lit(1), n))

    def named(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    return F.concat(named("domain", domains), named("host", F.array("host")), named("prefix", starts))


def listed_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with two more columns: ``lists``, the sorted names of the lists they were on when fetched, and ``listed``."""
    moments = captures.select(F.col(url).alias("url"), F.col(fetched_at).alias("moment")).where("url is not null and moment is not null").distinct()
    period = moments.agg(F.unix_micros(F.min("moment")), F.unix_micros(F.max("moment"))).first()
    weekly = weekly_intervals(entries, *(F.timestamp_micros(F.lit(x).cast("bigint")) for x in period))
    # As many lengths as the longest address has signs, at most.
    lengths = sorted(r[0] for r in entries.where("kind = 'prefix' and value is not null").select(F.length("value")).distinct().collect())
    addresses = moments.select("url").distinct().withColumn("host", host_of("url")).withColumn("path", path_of("url")).where("host is not null")
    could = addresses.select("url", F.explode(_values(lengths)).alias("entry")).select("url", "entry.*")
    matches = could.join(weekly.select("kind", "value").distinct(), ["kind", "value"])
    active = moments.join(matches, "url").withColumn("week", _week(F.col("moment"))).join(weekly, ["kind", "value", "week"])
    active = active.where("valid_from <= moment and moment < valid_until")
    found = active.groupBy("url", "moment").agg(F.array_sort(F.collect_set("list_name")).alias("names"))
    found = found.select(F.col("url").alias("_url"), F.col("moment").alias("_moment"), "names")
    names = F.coalesce(found["names"], F.array().cast("array<string>"))
    return captures.join(found, (captures[url] == found["_url"]) & (captures[fetched_at] == found["_moment"]), "left").select(
        *(captures[c] for c in captures.columns if c.lower() not in ("lists", "listed")), names.alias("lists"), (F.size(names) > 0).alias("listed")
    )


#: Holds every capture against every entry.
LISTED_CAPTURES_SQL = r"""WITH parts AS (SELECT *,
    rtrim(lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:@]+)', 1)), '.') AS host,
    lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*(/[^?#]*)', 1)) AS path FROM captures),
found AS (SELECT c.capture_id, list_sort(list(DISTINCT e.list_name)) AS lists FROM parts c JOIN block_entries e
    ON e.listed_at <= c.fetched_at AND (e.removed_at IS NULL OR c.fetched_at < e.removed_at) AND c.host <> '' AND CASE e.kind
        WHEN 'prefix' THEN starts_with(c.host || CASE c.path WHEN '' THEN '/' ELSE c.path END, lower(e.value)) AND contains(e.value, '/')
        WHEN 'host' THEN c.host = lower(e.value)
        ELSE c.host = lower(e.value) OR ends_with(c.host, '.' || lower(e.value)) END
    GROUP BY ALL)
SELECT c.*, coalesce(lists, []) AS lists, lists IS NOT NULL AS listed FROM captures c LEFT JOIN found USING (capture_id)"""
