"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensmeter.llm.tables import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (least node of its component) for every node of the links ``u``-``v``.

    Alternates two kinds of rounds: every node passes its least neighbour first to its larger neighbours,
    then to its smaller ones, until each component is a star.  Rounds grow with
    the logarithm of the longest path.  Least neighbours are aggregated before they are
    shuffled, so a node with very many links costs no single task more than its share.
    Nodes that only link to themselves do not appear.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = written(links, "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        wide = both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        wide = written(wide.where("u <> v").distinct(), "components")
        near = wide.join(_least_neighbour(wide), "u")
        near = near.select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("x"))
        links = written(near.select("x.*").where("u <> v").distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
