"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest ``b`` of each ``a`` as ``low``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    links never grows, and rounds grow with the logarithm of a chain's length.
    Each round is written to the shared checkpoint folder.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        smaller = _nearest(larger.distinct())
        links = materialize(
            smaller.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct(F.col("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct(), "components")
