"""Connected components of an undirected graph given as an edge DataFrame.

Edges are rewritten round by round until every component is a star around its smallest vertex:
each vertex links its larger neighbours to the smallest vertex it knows, then its smaller ones.
The number of rounds grows with the logarithm of the graph's size, not with its diameter. Every
round is written under the checkpoint root, so the plan never grows and a lost executor only
repeats one round; a round's files go once the next one is written. Each vertex's smallest neighbour
is written before the edges are joined with it: adaptive execution only splits joins of which both sides
come straight from a shuffle, and so a vertex with very many edges does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.sources.tables import materialize, release


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """(u, low): the smallest among each vertex and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def link_larger(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex among it and its neighbours."""
    return edges.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def link_smaller(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    rest = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return rest.unionByName(low.withColumnRenamed("low", "v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id reachable."""
    given = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")), "graph-edges")
    vertices = given.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    links = given.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        low = materialize(smallest_neighbours(both_ways(links)), "graph-low")
        larger = materialize(link_larger(both_ways(links), low), "graph-round")
        release(low)
        low = materialize(smallest_neighbours(larger), "graph-low")
        smaller = materialize(link_smaller(larger, low), "graph-round")
        release(low)
        before, state = state, smaller.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        release(larger)
        if before is not None:
            release(links)
        links = smaller
        if state == before:
            break
    return vertices.join(links, F.col("vertex") == F.col("u"), "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component")
    )
