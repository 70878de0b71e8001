"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(pairs: DataFrame) -> DataFrame:
    # Aggregate and join instead of a window: the aggregate combines on the
    # map side and the join lets Spark split the rows of a node with very
    # many links.
    low = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return pairs.join(low, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1000003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns a, b) with its component.

    Returns (node, component), where component is the smallest node that can
    be reached.  Each round first links the larger neighbours of a node to
    its smallest neighbour, then the smaller ones; a graph of n nodes needs
    about log n rounds.  Every round is checkpointed in the session's shared
    folder, so lost executors cost one round at most.  Links with a NULL end
    and links of a node to itself are ignored; without links the result is
    empty.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = (_to_smallest(large)
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("link"))
                 .select("link.*").where("a <> b").distinct())
        links = small.checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
