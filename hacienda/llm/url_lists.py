"""Captured pages checked against domain lists as they stood on the day of the capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> F.Column:
    """The URL's host in lower case, without user, port and a trailing dot; NULL where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """`domain`, `valid_from` and `valid_to` (exclusive; NULL: still listed) from dated additions and removals.

    `entries` has `domain`, `listed` (false: taken off) and `since`. Of several entries for a domain and day, a
    listing wins. Rows with a NULL in them say nothing and are left out.
    """
    days = (
        entries.where("domain IS NOT NULL AND listed IS NOT NULL AND since IS NOT NULL")
        .groupBy(F.lower("domain").alias("domain"), F.to_date("since").alias("since"))
        .agg(F.bool_or("listed").alias("listed"))
    )
    later = Window.partitionBy("domain").orderBy("since")  # one row a day at most
    return days.select(
        "domain", "listed", F.col("since").alias("valid_from"), F.lead("since").over(later).alias("valid_to")
    ).where("listed").drop("listed")


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures with `blocked` and `matched_domain`: the host's longest ending that was listed when it was fetched.

    `captures` has `url` and `fetched_on`. An entry holds for its domain and all hosts below it, from the day it was
    added until the day it was taken off. Captures without a host or a date are not blocked. Every distinct host and
    day is evaluated once, however many captures it has. Columns with the two names are replaced, others stay.
    """
    own = captures.drop("blocked", "matched_domain", "host", "day").withColumns(
        {"host": host_of("url"), "day": F.to_date("fetched_on")}
    )
    asked = own.where("host IS NOT NULL AND day IS NOT NULL").select("host", "day").distinct()
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = (
        asked.select("host", "day", F.explode(endings).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
        .groupBy("host", "day")
        .agg(F.max_by("domain", F.length("domain")).alias("matched_domain"))
    )
    return own.join(active, ["host", "day"], "left").select(
        *(c for c in own.columns if c != "day"), F.col("matched_domain").isNotNull().alias("blocked"), "matched_domain"
    )
