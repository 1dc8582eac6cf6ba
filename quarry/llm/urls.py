"""Judging web captures by block-list entries as they stood when each page was fetched.

List entries are dated: a domain or an address is listed one day and may be cleared later. Every entry
becomes a validity interval, from its date to the next date of the same pattern, and a capture is judged
by the one interval of each matching pattern that holds its fetch time. All steps are joins and
aggregates of SQL functions; a capture matches on equality of patterns, so no pair is ever tried in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of an http(s) address, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1)
    return F.when(F.length(host) > 0, host)


def address_of(url: Column) -> Column:
    """Host and path without scheme, ``www.``, query, fragment and final slash: what an address entry names."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def patterns_of(url: Column) -> Column:
    """Every pattern that can match an address: its host, each parent domain, and the address itself."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_append(domains, address_of(url)))


def entry_pattern(pattern: Column) -> Column:
    """A list entry as :func:`patterns_of` writes it: the host in lower case, the path as it is."""
    return F.concat(F.lower(F.regexp_extract(pattern, "^[^/]*", 0)), F.regexp_extract(pattern, "(?s)/.*", 0))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``category``, ``valid_from`` and ``valid_to`` (exclusive, null if still open) of the listed spans.

    ``entries`` has ``pattern``, ``listed_at`` (timestamp), ``category`` and ``listed`` (false clears the
    pattern). Of several entries for one pattern and moment the clearing one counts, then the first
    category by name. Entries with a null pattern, time or flag are left out.
    """
    dated = (entries.filter("pattern is not null and listed_at is not null and listed is not null")
             .groupBy(entry_pattern(F.col("pattern")).alias("pattern"), "listed_at")
             .agg(F.min("listed").alias("listed"), F.min("category").alias("category")))
    own = Window.partitionBy("pattern").orderBy("listed_at")  # one pattern's own history of changes
    return (dated.withColumn("valid_to", F.lead("listed_at").over(own)).filter("listed")
            .select("pattern", "category", F.col("listed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with ``blocked``, the ``matched`` pattern and its ``category``.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. The longest matching pattern is named, ties
    by name. An entry counts from its date on. A capture without host or fetch time is not blocked.
    """
    spans = validity_intervals(entries).alias("s")
    asked = (captures.filter("fetched_at is not null")
             .select("page_id", "url", "fetched_at", F.explode(patterns_of(F.col("url"))).alias("pattern")).alias("a"))
    active = ((F.col("a.pattern") == F.col("s.pattern")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    hits = (asked.join(spans, active)
            .groupBy("page_id", "url", "fetched_at")
            .agg(F.max(F.struct(F.length("a.pattern").alias("size"), F.col("a.pattern").alias("pattern"), "category")).alias("hit")))
    same = [F.col(f"c.{x}").eqNullSafe(F.col(f"h.{x}")) for x in ("page_id", "url", "fetched_at")]
    return (captures.alias("c").join(hits.alias("h"), same[0] & same[1] & same[2], "left")
            .select("c.page_id", "c.url", "c.fetched_at", F.col("hit").isNotNull().alias("blocked"),
                    F.col("hit.pattern").alias("matched"), F.col("hit.category").alias("category")))
