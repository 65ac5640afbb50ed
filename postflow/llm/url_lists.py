"""Filtering captures by dated URL lists.

A list changes over time: hosts are added and removed on given dates. Its entries
become validity intervals, and each capture is judged by the entries that were in
force when it was fetched, so a rerun over old captures gives the old verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: str | Column) -> Column:
    """The host of an address in lower case, without user, port and final dot; null if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    found = F.regexp_extract(url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(found, r"\.$", "")), F.lit(""))


def covering_hosts(name: Column) -> Column:
    """The host itself and every domain above it: a.b.org gives a.b.org, b.org and org."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``list, host, valid_from, valid_to`` from ``list, host, action, changed_at``.

    An entry holds from an ``add`` until the next ``remove`` of the same host in the same
    list; ``valid_to`` is null while it still holds. Repeated changes alter nothing.
    At one instant a removal counts after an addition. Changes with a null are ignored.
    """
    entry = Window.partitionBy("list", "host").orderBy("changed_at", "action")
    known = (changes.select("list", F.lower("host").alias("host"), F.lower("action").alias("action"), "changed_at")
             .dropna().where(F.col("action").isin("add", "remove")))
    turns = known.withColumn("before", F.lag("action").over(entry)).where("before IS NULL OR before != action")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(entry))
            .where("action = 'add' AND (valid_to IS NULL OR valid_to > changed_at)")
            .select("list", "host", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge(captures: DataFrame, changes: DataFrame, allow: str = "allow") -> DataFrame:
    """``page_id, url, fetched_at, matched_host, matched_list, valid_from, kept`` for every capture.

    The entry for the most specific host or domain decides; of several for the same
    host, an ``allow`` entry wins, then the first list by name. Any other list
    rejects the capture. Captures that match no entry are kept, and so are those
    without a host or fetch time. Repeated rows are each judged.
    """
    rows = captures.select("page_id", "url", "fetched_at", host("url").alias("captured_host"))
    # One verdict serves all captures of a host at one instant, so copies don't multiply the join.
    wanted = rows.select("captured_host", "fetched_at").dropna().distinct()
    # Hosts meet the list once each, whatever the number of their captures.
    names = wanted.select("captured_host").distinct().select(
        "captured_host", F.explode(covering_hosts(F.col("captured_host"))).alias("host"))
    listed = names.join(validity(changes), "host")
    active = wanted.join(listed, "captured_host").where(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    strength = F.struct((-F.length("host")).alias("size"), (F.col("list") != allow).alias("rejects"), "list", "host",
                        "valid_from")
    verdicts = active.groupBy("captured_host", "fetched_at").agg(F.min(strength).alias("entry"))
    return (rows.join(verdicts, ["captured_host", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.col("entry.host").alias("matched_host"),
                    F.col("entry.list").alias("matched_list"), "entry.valid_from",
                    F.coalesce(~F.col("entry.rejects"), F.lit(True)).alias("kept")))
