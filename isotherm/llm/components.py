"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``node``, ``component``.

    ``edges`` has two columns of one sortable type, in any direction, repeated or
    not.  Each pass points all larger neighbours of a node at its smallest
    neighbour, then does the same for the smaller ones, until every node points at
    the smallest of its component; the passes grow with the logarithm of the
    longest path.  Minima are combined before they are shuffled, so a node with
    very many edges costs no task more than its share.  Every pass is checkpointed
    in the shared folder, so a lost executor repeats one pass at most.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    mark = _mark(links)
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u > v").distinct().checkpoint())
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _mark(links: DataFrame) -> tuple:
    """A count and a sum that tell whether a pass has changed any edge."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
