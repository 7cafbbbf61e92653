"""Judge page captures by the URL lists that were in force when they were fetched.

Lists change over time.  Their dated entries become validity intervals: an entry
holds from its date until the next entry for the same pattern.  Each capture is
joined with the intervals of all patterns that cover its URL, as of its fetch
time, and the most specific one decides.  Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[^:/?#]+://[^/?#]*([^?#]*)"


def patterns(url: Column) -> Column:
    """All patterns that cover a URL.

    These are its host and every parent domain, as in ``example.com``, alone and with
    each leading part of its path, as in ``example.com/ads/``.  Hosts are compared in
    lower case, paths as they are; text that is no absolute URL has no patterns.
    """
    host = F.lower(F.regexp_extract(url, _AUTHORITY, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.split(F.regexp_extract(url, _PATH, 1), "(?<=/)")
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.array_join(F.slice(folders, F.lit(1), i), ""))
    covered = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host != "", F.array_distinct(F.concat(domains, covered)))


def _host(pattern: Column) -> Column:
    return F.substring_index(pattern, "/", 1)


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, action, valid_from, valid_to`` of dated list entries.

    ``entries`` has ``pattern, action, since``; an action of ``remove`` ends the
    entry before it.  Of several entries for one pattern and date, the first by
    name counts, which puts ``allow`` before ``block``.  The latest entry has no end.
    Entries with a null are left out.  Letter case counts in paths but not in hosts.
    """
    daily = entries.where("pattern is not null and action is not null and since is not null").groupBy(
        F.concat(F.lower(_host(F.col("pattern"))), F.regexp_extract("pattern", "(?s)^[^/]*(.*)$", 1)).alias("pattern"),
        "since").agg(F.min("action").alias("action"))
    later = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return (daily.select("pattern", "action", F.col("since").alias("valid_from"), later.alias("valid_to"))
            .where("action != 'remove'"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the list entry that decides on it.

    ``captures`` has ``page_id, url, fetched_at``; other columns are not read.
    Returns these three, ``blocked``, and ``pattern, action, valid_from`` of the
    pattern in force at ``fetched_at`` that has the longest host and, of these, the
    longest path; without one they are null and the capture is not blocked.  The same holds for a null or malformed URL and a null
    time.  Repeated rows are all returned.

    Copies of a URL fetched at one time are judged once, so a host that fills much
    of the table is reduced before the join, and Spark splits what remains of it.
    """
    rules = stored(validity(entries), "url-rules")
    rows = captures.select("page_id", "url", "fetched_at")
    seen = rows.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = seen.select("url", "fetched_at", F.explode(patterns(F.col("url"))).alias("pattern"))
    in_force = (asked["pattern"] == rules["pattern"]) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (asked.join(rules, in_force)
               .select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"),
                       F.struct(F.length(_host(rules["pattern"])).alias("host"), F.length(rules["pattern"]).alias("n"),
                                rules["pattern"], "action", "valid_from").alias("rule"))
               .groupBy("_url", "_at").agg(F.max("rule").alias("rule")))
    return rows.join(decided, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left").select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("rule.action") == "block", F.lit(False)).alias("blocked"),
        "rule.pattern", "rule.action", "rule.valid_from")
