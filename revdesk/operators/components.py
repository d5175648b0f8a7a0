"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every linked id.

    ``links`` has columns ``a`` and ``b``; direction, repeats, self-links and
    rows with a null do not matter.  Ids without a link are absent.  Each pass
    points ids at the smallest id among their neighbours, first for larger
    neighbours, then for smaller ones, until nothing changes; the number of
    passes grows with the logarithm of the longest chain.  The smallest
    neighbour is a grouped minimum, which combines before the shuffle, so an id
    with very many links is no heavier than the others.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("hi") != F.col("lo")))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest of the id and its neighbours."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    return larger.join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of an id, and the id, to the smallest of them."""
    least = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    smaller = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).join(least, "u")
    moved = smaller.where("v != m").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))).distinct()
