"""Groups of near copies, found through bottom-k sketches and confirmed on full shingle sets.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest hashes.  Two sets as similar as the threshold share most of their
sketches, so they also share one of the values that are rarest over all
sketches among a known number of them.  Inverted lists of those values give
the pairs to compare:

* lists of up to ``SHORT_LIST`` documents compare their members with each other;
* in a longer list every member is compared with its hub, the member whose
  values are the most widely shared, so a group of any size costs one
  comparison a member;
* members that this leaves outside the hub's group are then compared with the
  whole list, in blocks of bounded size: sketches first, full sets where the
  sketches of two groups come close.

The union of two sketches estimates the similarity and drops clear misses;
what remains is decided on the full sets.  Documents with equal sets are one
until the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.blocks import deal_blocks, spanning_links
from revdesk.llm.words import send_short_batches, shingle_hashes, word_blocks
from revdesk.operators.components import connected_components
from revdesk.session import shared_dir

SKETCH = 64
SHORT_LIST = 32
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 200_000
#: Distinct values on the shared side of one product of incidence matrices.
BLOCK_VALUES = 1_024
BROADCAST_IDS = 1_000_000


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, short_list: int = SHORT_LIST
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``.

    Texts are lower-cased (A to Z) and cut into runs of ``words`` words; a
    shorter text is one run.  Documents are linked when their sets' Jaccard
    similarity is at least ``percent`` per cent; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that document.  Null and
    empty texts have no shingles, link with nothing and are kept.  Rows that
    repeat an id belong to one document; rows with a null id are kept and have
    no component.
    """
    shared_dir(docs.sparkSession)
    send_short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(
        lambda batches: _sketch_batches(batches, words),
        f"id {id_type}, n long, set_key binary, sketch array<long>",
    ).checkpoint()
    usable = sketches.where("n > 0 AND id IS NOT NULL")
    sets = usable.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")).checkpoint()

    pairs, members = _candidates(sets, percent, short_list)
    near = _estimate(pairs.checkpoint(), sets, percent).checkpoint()
    full = _full_sets(near.select(F.col("a").alias("id")).union(near.select("b")), texts, words)
    is_link = F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")
    compared = _compare(near, full).where(is_link).select("a", "b").checkpoint()
    same_id = usable.groupBy("id").agg(F.min("set_key").alias("k"), F.max("set_key").alias("l")).where("k != l").select("id")
    repeats = usable.join(same_id, "id").join(sets.select("set_key", F.col("id").alias("b")), "set_key").select(F.col("id").alias("a"), "b")
    links = compared.unionByName(repeats)
    groups = connected_components(links)
    missed = _close_members(_outside(members, groups), sets, percent).checkpoint()
    if not missed.isEmpty():
        links = links.unionByName(_compare_blocks(missed, _full_sets(missed.select("id"), texts, words), percent))
        groups = connected_components(links)

    groups = sets.select("set_key", "id").join(groups, "id", "left")
    groups = groups.select("set_key", F.coalesce("component", "id").alias("component"))
    out = sketches.select("id", "n", "set_key").join(groups, "set_key", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns as they are, without the near copies of a document that stays.

    Rows that repeat an id are one document: they stay or go together.
    """
    gone = near_copies(docs, id_col=id_col, **options).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in word_blocks(texts, lower=True):
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            yield np.unique(shingle_hashes(block.hash[a:b], words))


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketch_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, keys, sketches = [], [], []
        for s in _sets(batch.column("text"), words):
            n.append(len(s))
            keys.append(_set_key(s))
            sketches.append(s[:SKETCH].copy())
        columns = [batch.column("id"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), _list_array(sketches)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_key", "sketch"])


def _set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = list(_sets(part.column("text"), words))
            columns = [part.column("id"), pa.array(map(_set_key, sets), pa.binary()), _list_array(sets)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "set_key", "shingles"])


def shared_values(percent: int) -> int:
    """How many of ``SKETCH`` values two sets at the threshold share, less seven standard deviations."""
    share = 2 * percent / (100 + percent)
    return max(1, math.floor(SKETCH * share - 7 * math.sqrt(SKETCH * share * (1 - share))))


def _candidates(sets: DataFrame, percent: int, short_list: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of sets that share a rare retained value, and the members (hub, id, n) of long lists.

    Of a long list, only the pairs with its hub are among the pairs.
    """
    values = sets.select("id", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    retained = F.least("n", F.lit(SKETCH))
    needed = F.least(F.lit(shared_values(percent)), F.expr(f"(n * {percent} + 99) div 100"))
    lists = (
        values.join(shared, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("by_df"))
        .withColumn("take", (F.size("by_df") - needed + 1).cast("int"))
        .where("take > 0")
        .withColumn("common", F.size(F.filter("by_df", lambda x: x["df"] > short_list)))
        .select("id", "n", "common", F.explode(F.slice("by_df", F.lit(1), F.col("take"))).alias("v"))
        .select("id", "n", "common", "v.*")
        .checkpoint()
    )
    near_size = F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")

    long = lists.where(F.col("df") > short_list).select("value", "common", F.struct("id", "n").alias("x"))
    hubs = long.groupBy("value").agg(F.min(F.struct(-F.col("common"), "x")).alias("h"), F.count(F.lit(1)).alias("size"))
    long = long.join(hubs.select("value", "size", F.col("h.x").alias("y")), "value")
    members = long.where(F.col("size") > short_list).select("x", "y").distinct().checkpoint()

    # A widely shared value can be among the rarest of a few sets only.
    short = lists.where(F.col("df") <= short_list).select("value", F.struct("id", "n").alias("x"))
    short = short.unionByName(long.where(F.col("size") <= short_list).select("value", "x"))
    short = short.groupBy("value").agg(F.sort_array(F.collect_list("x")).alias("members"))
    short = short.select("members", F.posexplode("members").alias("at", "x"))
    short = short.select("x", F.explode(F.expr(f"slice(members, at + 2, {short_list})")).alias("y"))
    pairs = short.unionByName(members.where("x.id != y.id")).where(near_size)
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    return pairs, members.select(F.col("y.id").alias("hub"), F.col("x.id").alias("id"), F.col("x.n").alias("n"))


def least_estimate(percent: int) -> float:
    """The similarity that sketches of two sets at the threshold show at least: five standard deviations less."""
    t = percent / 100
    return t - 5 * math.sqrt(t * (1 - t) / SKETCH)


def _estimate(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` that the union of their sketches does not rule out."""
    least = least_estimate(percent)
    side = lambda c: sets.select(F.col("id").alias(c), F.col("sketch").alias(f"s_{c}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    near = near.withColumn("u", F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH))
    both = F.array_intersect("u", F.array_intersect("s_a", "s_b"))
    return near.where(F.size(both) >= least * F.size("u")).select("a", "b")


def _compare(near: DataFrame, full: DataFrame) -> DataFrame:
    """``near`` with both set sizes and the number of common shingles; an id with several texts is compared by each."""
    near = near.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("f_a")), "a")
    near = near.join(full.select(F.col("id").alias("b"), F.col("shingles").alias("f_b")), "b")
    common = F.size(F.array_intersect("f_a", "f_b")).cast("long")
    return near.select("a", "b", F.size("f_a").alias("n_a"), F.size("f_b").alias("n_b"), common.alias("common"))


def _full_sets(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the given documents, worked out from their texts again; one row for each different text of an id."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, set_key binary, shingles array<long>"
    ids = ids.distinct().checkpoint()
    # Few ids are sent to the texts; many are joined by a shuffle.
    chosen = texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")
    return chosen.mapInArrow(lambda batches: _set_batches(batches, words), schema).dropDuplicates(["id", "set_key"]).drop("set_key").checkpoint()


def _outside(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their component, and whether that is another than their hub's."""
    of = lambda c: groups.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}"))
    members = members.join(of("id"), "id", "left").join(of("hub"), "hub", "left")
    component = F.coalesce("of_id", "id")
    return members.select("hub", "id", "n", component.alias("component"), (component != F.coalesce("of_hub", "hub")).alias("outside"))


def _close_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(hub, id, n, outside) of the members whose sketches come close to one of another group in their hub's lists."""
    blocks = deal_blocks(members, F.lit(1), BLOCK_SETS).join(sets.select("id", "sketch"), "id")
    id_type = sets.schema["id"].dataType.simpleString()
    schema = f"hub {id_type}, id {id_type}, n long, outside boolean"
    return blocks.groupBy("hub", "row", "column").applyInArrow(lambda block: _block_close(block, percent), schema).distinct()


def _compare_blocks(near: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between members outside a hub's group and all others of ``near``, as few as hold the groups together."""
    load = F.greatest("n", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    blocks = deal_blocks(near, load, BLOCK_SHINGLES).join(full, "id")
    id_type = full.schema["id"].dataType.simpleString()
    return blocks.groupBy("hub", "row", "column").applyInArrow(lambda block: _block_links(block, percent), f"a {id_type}, b {id_type}").distinct()


def _block_close(block: pa.Table, percent: int) -> pa.Table:
    """The members of one block that come close, by sketch and size, to a member of another component."""
    block = block.combine_chunks()
    row, column, kept, common = _common(block, "sketch")
    n = block.column("n").to_numpy()
    component = block.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    a, b = row[:, None], column[None, :]
    close = common >= least_estimate(percent) * np.minimum(SKETCH, kept[a] + kept[b] - common)
    close &= (component[a] != component[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
    found = np.concatenate([row[close.any(1)], column[close.any(0)]])
    return block.select(["hub", "id", "n", "outside"]).take(pa.array(found))


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links between the asking and the other sets of one block."""
    block = block.combine_chunks()
    row, column, n, common = _common(block, "shingles")
    i, j = spanning_links(100 * common >= percent * (n[row][:, None] + n[column][None, :] - common))
    ids = block.column("id")
    return pa.table({"a": ids.take(pa.array(row[i])), "b": ids.take(pa.array(column[j]))})


def _common(block: pa.Table, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the asking and of the other sets, all sizes, and the common values of each two, from a product of incidence matrices."""
    asks = block.column("asks").to_numpy()
    sets = block.column(values).combine_chunks()
    n = np.diff(sets.offsets.to_numpy())
    _, value, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(n)), n)
    # A value that occurs once has no partner.
    shared = times > 1
    owner, value = owner[shared[value]], (np.cumsum(shared) - 1)[value[shared[value]]]
    row, column = np.flatnonzero(asks), np.flatnonzero(~asks)
    common = np.zeros((len(row), len(column)), np.float32)
    place = np.where(asks, np.cumsum(asks), np.cumsum(~asks)) - 1
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for low in range(0, int(value.max(initial=-1)) + 1, BLOCK_VALUES):
        some = slice(*np.searchsorted(value, (low, low + BLOCK_VALUES)))
        sides = []
        for is_side, size in ((asks, len(row)), (~asks, len(column))):
            own = is_side[owner[some]]
            matrix = np.zeros((size, BLOCK_VALUES), np.float32)
            matrix[place[owner[some][own]], value[some][own] - low] = 1
            sides.append(matrix)
        common += sides[0] @ sides[1].T
    return row, column, n, common
