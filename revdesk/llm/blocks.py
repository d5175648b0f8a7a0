"""Comparing members of large groups with each other in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, load: Column, most: int) -> DataFrame:
    """``members`` dealt over blocks (hub, row, column) in which each one outside its hub's group ``asks`` all others.

    Members have columns ``hub``, ``id`` and ``outside``; each side of a block
    has a load of about ``most``.
    """
    sums = members.groupBy("hub").agg(
        F.ceil(F.sum(F.when(F.col("outside"), load)) / most).alias("rows"), F.ceil(F.sum(load) / most).alias("columns")
    )
    members = members.join(sums.where("rows > 0"), "hub")
    cell = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    rows = members.where("outside").select("*", F.lit(True).alias("asks"), cell("rows").alias("row"), every("columns").alias("column"))
    columns = members.select("*", F.lit(False).alias("asks"), every("rows").alias("row"), cell("columns").alias("column"))
    return rows.unionByName(columns).drop("rows", "columns")


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of as few links of the matrix as connect all that its links connect."""
    sides, unseen, links = (linked, linked.T), (linked.any(1), linked.any(0)), []
    for start in np.flatnonzero(unseen[0]):
        todo = [(0, start)] if unseen[0][start] else []
        unseen[0][start] = False
        while todo:
            side, at = todo.pop()
            found = np.flatnonzero(sides[side][at] & unseen[1 - side])
            unseen[1 - side][found] = False
            links += [(x, at) if side else (at, x) for x in found]
            todo += [(1 - side, x) for x in found]
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)
