"""Pick one row per key by an ordering, as a grouped aggregate.

Both helpers aggregate a ``struct`` with ``max``/``min`` instead of ranking rows
in a window.  A grouped aggregate combines map-side, so a hot key (one account
holding a large share of the rows) is reduced on every partition before the
shuffle, whereas a window would have to pull all of that key's rows into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by``; values copied from it.

    Rows tied on ``order_by`` are treated as repeats of one load; among tied rows
    that differ, the one with the largest values is taken, so reruns agree.
    """
    packed = F.max(F.struct(F.col(order_by), *[F.col(v) for v in values])).alias("_pick")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values], F.col(f"_pick.{order_by}").alias(order_by))


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULLs last in every field).

    ``order`` fields are compared left to right; ``values`` are copied from the
    chosen row.  Output columns are ``keys`` then ``values``.
    """
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_o{i}"))
    fields += [F.col(v).alias(f"_v{j}") for j, v in enumerate(values)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._v{j}").alias(v) for j, v in enumerate(values)])
