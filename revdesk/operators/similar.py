"""Nearest spellings: match typed keys to known ones at an edit distance of at most two.

Comparing every key with every other doesn't scale, so both sides are given
signatures that two keys at that distance must share, and only keys with a
common signature are compared:

* keys of up to ``SHORT`` characters: every text left after deleting up to two
  characters.  Each insertion, deletion or replacement between two keys is
  undone by one deletion on either side;
* longer keys, whose deletions would be too many: the known key is cut into
  three parts, of which two edits leave one as it was, moved by at most two
  places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most edits between a typed key and the known one it stands for.
MAX_EDITS = 2
#: Longest known key that is found by deletions; it has at most 301 of them.
SHORT = 24

# Position 0 deletes nothing, so this covers none, one and two deletions.
_DELETIONS = """
    transform(sequence(0, length(key)), i -> transform(sequence(i, length(key)), j ->
        xxhash64(concat(substring(key, 1, i - 1), substring(key, i + 1, j - i - 1), substring(key, j + 1)))))"""

_PARTS = """
    transform(sequence(0, 2), part ->
        xxhash64(length(key), part, substring(key, 1 + length(key) * part div 3, length(key) * (part + 1) div 3 - length(key) * part div 3)))"""

# The same parts of known keys of any length n within reach, wherever edits may have moved them.
_MOVED_PARTS = f"""
    flatten(transform(sequence(length(key) - {MAX_EDITS}, length(key) + {MAX_EDITS}), n -> flatten(transform(sequence(0, 2), part ->
        transform(sequence(greatest(-{MAX_EDITS}, -(n * part div 3)), {MAX_EDITS}), moved ->
            xxhash64(n, part, substring(key, 1 + n * part div 3 + moved, n * (part + 1) div 3 - n * part div 3)))))))"""


def _signed(keys: DataFrame, longest_short: int, parts: str, shortest_long: int) -> DataFrame:
    """(key, signature) rows; keys near the limit of length get the signatures of both kinds."""
    signatures = [
        F.when(F.length("key") <= longest_short, F.flatten(F.expr(_DELETIONS))),
        F.when(F.length("key") >= shortest_long, F.expr(parts)),
    ]
    every = F.array_distinct(F.flatten(F.filter(F.array(*signatures), lambda x: x.isNotNull())))
    return keys.select("key", F.explode(every).alias("signature"))


def nearest_keys(typed: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest ``known`` key of every ``typed`` key: (key, nearest, distance).

    Both tables have one column ``key`` of distinct texts without nulls.  Typed
    keys with nothing within ``MAX_EDITS`` edits are absent; ``nearest`` is null
    where several known keys are equally near.  Keys that are known themselves
    are at distance 0 and aren't compared with others.
    """
    exact = typed.join(known, "key", "left_semi").select("key", F.col("key").alias("nearest"), F.lit(0).alias("distance"))
    asked = _signed(typed.join(known, "key", "left_anti"), SHORT + MAX_EDITS, _MOVED_PARTS, SHORT + 1 - MAX_EDITS)
    offered = _signed(known, SHORT, _PARTS, SHORT + 1).withColumnRenamed("key", "other")
    # Spark takes the signatures for as small as the keys they are made of, and would broadcast them: hence the merge join.
    pairs = asked.hint("merge").join(offered, "signature").select("key", "other", F.levenshtein("key", "other").alias("distance"))
    # The first and the last of the nearest keys differ when there are several.
    near = pairs.where(F.col("distance") <= MAX_EDITS).groupBy("key").agg(
        F.min(F.struct("distance", "other")).alias("first"), F.max(F.struct(-F.col("distance"), "other")).alias("last")
    )
    only = F.when(F.col("first.other") == F.col("last.other"), F.col("first.other"))
    return exact.unionByName(near.select("key", only.alias("nearest"), F.col("first.distance").alias("distance")))
