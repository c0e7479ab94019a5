"""Filtering captured URLs by the list entries that were active when each was fetched.

Block lists change: a domain is listed, cleared and listed again.  Dated
entries become validity intervals, and a capture is judged by the interval
that holds its fetch time, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Tasks that may share the captures of one domain; those of a top-level domain have eight times as many.
SALTS = 8


def host_sql(url: str) -> str:
    """SQL for the lower-case host of a URL without user, port or closing dot; null without one."""
    return rf"nullif(lower(regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\\.?(?:[:/?#]|$)', 1)), '')"


def intervals(entries: DataFrame) -> DataFrame:
    """``domain, action, valid_from, valid_to`` from dated entries (``domain, action, listed_at``).

    An entry holds until the domain's next one (``valid_to`` null: still
    active).  Of entries of one moment, ``block`` wins.  Entries that repeat
    the action before them add nothing.  Nulls in any column drop an entry.
    """
    known = entries.select(F.lower("domain").alias("domain"), "action", "listed_at").dropna()
    moments = known.groupBy("domain", "listed_at").agg(F.min(F.when(F.col("action") == "block", "block").otherwise("clear")).alias("action"))
    order = Window.partitionBy("domain").orderBy("listed_at")
    changes = moments.withColumn("_last", F.lag("action").over(order)).where("NOT action <=> _last").drop("_last")
    return changes.select("domain", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(order).alias("valid_to"))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds ``blocked``, ``matched_domain`` and ``listed_at`` to every capture (``url, fetched_at``, any others).

    A host is judged by the longest of its domains that has an entry active at
    ``fetched_at`` (from its date on, up to the next entry).  Captures without
    a host, without a time or without an active entry aren't blocked.  Repeated
    captures are looked up once.  Many hosts share an ending such as ``com``,
    so each listed domain has a row for each of several salts, and captures
    are dealt among them.
    """
    hosts = captures.withColumn("_host", F.expr(host_sql("url")))
    asked = hosts.select("_host", "fetched_at").dropna().distinct()
    labels = asked.selectExpr("*", "split(_host, '\\\\.') AS _labels").selectExpr(
        "_host", "fetched_at", "explode(transform(sequence(1, size(_labels)), i -> array_join(slice(_labels, i, size(_labels)), '.'))) AS domain"
    )
    salts = f"IF(contains(domain, '.'), {SALTS}, {8 * SALTS})"
    salted = labels.selectExpr("*", f"pmod(xxhash64(_host, fetched_at), {salts}) AS salt")
    listed = intervals(entries).selectExpr("*", f"explode(sequence(0L, {salts} - 1L)) AS salt")
    active = salted.join(listed, ["domain", "salt"]).where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    answers = active.groupBy(F.col("_host").alias("_h"), F.col("fetched_at").alias("_at")).agg(
        F.max_by(F.struct("action", "domain", "valid_from"), F.length("domain")).alias("_entry")
    )
    found = hosts.join(answers, (F.col("_host") == F.col("_h")) & (F.col("fetched_at") == F.col("_at")), "left")
    return found.select(
        *captures.columns,
        F.coalesce(F.col("_entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("_entry.domain").alias("matched_domain"),
        F.col("_entry.valid_from").alias("listed_at"),
    )
