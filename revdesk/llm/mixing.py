"""Mix sources to target weights in blocks of equal word counts.

Every source gets a target number of words.  Its documents are spread over
shards of bounded size; highest-quotient apportionment (Sainte-Lague) hands
whole blocks to the shards, and each shard takes its blocks from a seeded
order of its documents, a second time around once all are taken.  The smallest
shard's target sets the size of the blocks, so that a small source is neither
left out nor rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revdesk.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
#: Blocks that the smallest shard is due at least, unless they would be shorter than a word.
LEAST_BLOCKS = 8
SHARD_WORDS = 500_000


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    percent: int = 150,
    most: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """(id, size, source_size, target, taken) of every row of ``docs``.

    ``size`` is the number of words of the text (null: 0), ``taken`` how many
    of them the mix takes, repeats counted.  Sources in code-point order, null
    last, weigh ``weights``, repeating, and share ``percent`` per cent of all
    words; no target exceeds ``most`` times its source, nor what is taken of a
    document ``most`` times its size.  A source's taken words differ from its
    target by about one block per shard; a block has ``block_words`` words at
    most, and an eighth of the smallest shard's target.  Equal inputs give equal
    results whatever the order of rows.  A source without words has target 0.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent, most).checkpoint()
    same = F.col("s.source").eqNullSafe(F.col("r.source"))

    # One row per source, which the optimizer broadcasts only while it is small.
    rows = rows.alias("r").join(sources.alias("s"), same).select("r.*", "source_size", "target", "place")
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    rows = rows.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("shard", F.pmod(F.xxhash64("order"), shards))
    sizes = rows.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    sizes = sizes.where("shard_size > 0").withColumn("weight", F.col("target") * F.col("shard_size") / F.col("source_size")).checkpoint()
    smallest = sizes.agg(F.min("weight")).first()[0] or 0
    block = max(1, min(block_words, int(smallest / LEAST_BLOCKS)))
    quotas = apportion(sizes.withColumn("limit", F.ceil(most * F.col("shard_size") / block)), ["place", "shard"], block, "limit")
    quotas = sizes.select("place", "shard", "shard_size").join(quotas, ["place", "shard"])

    # The words of `quota` blocks: all of the shard's words `rounds` times, then the first ones of the seeded order.
    due = F.least(F.col("quota") * block, most * F.col("shard_size"))
    quotas = quotas.select("place", "shard", F.floor(due / F.col("shard_size")).alias("rounds"), (due % F.col("shard_size")).alias("more"))
    before = F.sum("size").over(W.partitionBy("place", "shard").orderBy("order", "id", "size").rowsBetween(W.unboundedPreceding, -1))
    out = rows.withColumn("before", F.coalesce(before, F.lit(0))).join(quotas, ["place", "shard"], "left")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("more") - F.col("before")))
    taken = F.coalesce(F.col("rounds") * F.col("size") + extra, F.lit(0)).cast("long")
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], percent: int, most: int) -> DataFrame:
    """``sources`` (source, source_size) with ``place`` in order and ``target`` words.

    Sources reach their limit in the order of limit per weight, so the shares of
    the others follow from running sums over the table of sources.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, weights))
    s = sources.withColumn("place", place).withColumn("w", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    s = s.withColumn("limit", most * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("w"), "place")
    earlier, later, every = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing), W.partitionBy()
    total = F.sum("source_size").over(every) * percent / 100
    s = s.withColumn("per_weight", (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("w").over(later))
    s = s.withColumn("open", F.col("limit") > F.col("per_weight") * F.col("w"))
    rest = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("w"), "place", "per_weight"))).over(every)["per_weight"]
    target = F.when(F.col("open"), rest * F.col("w")).otherwise(F.col("limit"))
    return s.select("source", "source_size", "place", target.cast("double").alias("target"))


def apportion(shares: DataFrame, keys: list[str], seat: float, limit: str | None = None) -> DataFrame:
    """Whole seats by highest quotients weight / (2k - 1): (keys, quota), one seat per ``seat`` of weight in total.

    With a price ``d`` per seat, a share gets weight / d rounded; the price at
    which the seats add up is narrowed down by sums over all shares for many
    prices at once.  The last few seats go to the highest remaining quotients.
    No share gets more seats than its column ``limit`` says, which must cover its
    weight.
    """
    shares = shares.select(*keys, "weight", *([limit] if limit else [])).checkpoint()
    positive = F.when(F.col("weight") > 0, F.col("weight"))
    weight, least, n = shares.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.min(positive), F.count(F.lit(1))).first()
    seats = round(weight / seat)
    rounded = lambda d: F.floor(F.col("weight") / F.lit(d) + 0.5)
    at = lambda d: F.least(rounded(d), limit) if limit else rounded(d)
    # At the low price every share gets its weight rounded up, limit or not.
    low, high = min(weight / (seats + n + 1), seat / 2, 2 * (least or 0.0)), 2 * weight + 1.0
    given = {high: 0}
    for _ in range(12):
        steps = [low * (high / low) ** (i / 32) for i in range(33)] if weight else []
        sums = shares.agg(*(F.sum(at(d)) for d in steps)).first() if steps else []
        given = dict(zip(steps, sums))
        low, high = max((d for d in steps if given[d] >= seats), default=low), min((d for d in steps if given[d] <= seats), default=high)
        if not steps or given.get(high) == seats or high / low < 1 + 1e-12:
            break
    quotas = shares.withColumn("quota", at(high))
    missing = seats - int(given.get(high, seats))
    if missing <= 0:
        return quotas.select(*keys, "quota")
    seat_no = F.explode(F.sequence(F.col("quota") + 1, at(low)))
    open_seats = quotas.where(at(low) > F.col("quota")).select(*keys, "weight", seat_no.alias("k"))
    best = open_seats.orderBy((F.col("weight") / (2 * F.col("k") - 1)).desc(), *keys, "k").limit(missing)
    more = best.groupBy(*keys).agg(F.count(F.lit(1)).alias("more"))
    return quotas.join(more, keys, "left").select(*keys, (F.col("quota") + F.coalesce("more", F.lit(0))).alias("quota"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """``docs`` as the mix takes them, in whole copies.

    A document taken in part is rounded up as often as that part says, by a
    seeded draw from its id, so that many sources of one document each keep
    their share together.  Documents without words stay once.
    """
    mixed = mix_sources(docs, id_col=id_col, seed=seed, **options)
    draw = F.pmod(F.xxhash64(F.lit("copies"), id_col, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + draw)).cast("int")
    copies = mixed.groupBy(F.col(id_col).alias("of")).agg(F.max(copies).alias("copies")).where("copies > 0")
    copies = copies.select("of", F.explode(F.sequence(F.lit(1), "copies")))
    return docs.join(copies, docs[id_col].eqNullSafe(copies["of"])).select(*(docs[c] for c in docs.columns))
