"""Connected components of a link table, by repeated joins that never gather one component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hacienda.llm.storage import saved


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours to the smallest one of each node: the larger neighbours, or the smaller ones with the node."""
    both = links if not larger_only else links.union(links.select("b", "a"))
    # links run from the larger end (a) to the smaller end (b)
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
    tied = both.join(least, "a")
    if larger_only:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node reachable) for every node that has a link.

    `links` has two columns of ids; direction, repeats and links of a node to itself do not matter, links with a
    NULL end are ignored. Alternates the two star operations until nothing changes, which takes a logarithmic
    number of steps; each step is saved to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            break
        state = summary
        links = saved(_star(_star(links, larger_only=True), larger_only=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
