"""URL filtering against lists as they stood when a page was fetched.

Block lists change: a domain is listed, removed and listed again.  The dated
changes become validity intervals, and each capture is judged by the entries
that were active at its own fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and final dot; null
    where there is none.  A numeric address in brackets keeps them."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#@]+\]|[^/?#:@\[\]]+)", 1)
    host = F.rtrim(host, F.lit("."))
    return F.when(host != "", host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``changes`` (list_name, domain, listed, changed_at) as intervals:
    list_name, domain, valid_from, valid_to (null: still listed).

    A change holds until the next one of the same list and domain.  Of changes
    at the same time, a listing wins over a removal.  Repeats change nothing;
    rows with a null in any of the four columns are ignored.
    """
    known = changes.select("list_name", F.lower("domain").alias("domain"), "listed", "changed_at").dropna()
    moments = known.groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    in_order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (
        moments.withColumn("valid_to", F.lead("changed_at").over(in_order))
        .where("listed")
        .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_by_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of ``captures`` (with ``url`` and ``fetched_at``) and what
    the lists said at its fetch time.

    Adds ``blocked`` and ``matches``, an array of (list_name, domain) for the
    active entries that name the capture's host or a domain above it; columns
    of those names are replaced.  A capture without a host or a fetch time
    matches nothing.

    Entries meet the distinct hosts first.  The captures then join on their
    whole host and compare times within a short array, so a domain with many
    captures never multiplies its rows.
    """
    kept = captures.drop("blocked", "matches")
    rows = kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        host_of(F.col("url")).alias("host"),
        F.col("fetched_at").alias("at"),
    )
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entries = (
        rows.select("host").where("host IS NOT NULL").distinct()
        .select("host", F.explode(domains).alias("domain"))
        .join(validity_intervals(changes), "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("list_name", "domain", "valid_from", "valid_to"))).alias("entries"))
    )

    def active(entry: Column) -> Column:
        return (entry["valid_from"] <= F.col("at")) & (entry["valid_to"].isNull() | (F.col("at") < entry["valid_to"]))

    matches = F.transform(
        F.filter("entries", active), lambda e: F.struct(e["list_name"].alias("list_name"), e["domain"].alias("domain"))
    )
    judged = rows.join(entries, "host", "left").withColumn("matches", F.coalesce(matches, F.expr("array()")))
    return judged.select("row.*", (F.size("matches") > 0).alias("blocked"), "matches")
