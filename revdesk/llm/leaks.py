"""Find passages of benchmark items in documents, tolerating replaced words.

Spaced seeds: a mask looks at some words of a short window and ignores the
others, so a window with a replaced word still matches under another mask.
Windows of all documents are hashed under every mask and joined to the
benchmark's windows.  A hit puts an item at a place of a document; there all
their words are compared, and the share of equal ones decides.  Items shorter
than a window are looked up by a hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revdesk.session import shared_dir

#: Word offsets within a window that each mask compares.
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 5, 7), (1, 2, 4, 5, 6))
WINDOW = 8
#: Items of fewer words are everyday phrases.
SHORTEST = 4
PART_WORDS = 500_000
BROADCAST_HITS = 1_000_000
_WORD = r"[\p{L}\p{N}]+"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, percent: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", part_words: int = PART_WORDS
) -> DataFrame:
    """(id, item, matched_words, item_words) where a document holds ``percent`` per cent of an item's words in place.

    Words are runs of letters and digits in lower case.  Items of fewer than
    ``WINDOW`` words must be held whole; those of fewer than ``SHORTEST`` are
    too short to tell a leak from chance and match nothing, as do null and empty
    texts.  Texts of any length are searched whole.  Rows that repeat an id are
    one document, and rows that repeat an item id one item.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item"), _words(text_col).alias("item_text"))
    items = items.where(F.size("item_text") >= SHORTEST).distinct()
    size = F.size("item_text")
    total, lengths = items.agg(F.coalesce(F.sum(size), F.lit(0)), F.sort_array(F.collect_set(F.when(size < WINDOW, size)))).first()
    parts = max(1, -(-total // part_words))
    # Short items have masks of all their words, for the lengths that occur.
    masks = [*MASKS, *(tuple(range(n)) for n in lengths)]
    wanted = F.when(size >= WINDOW, F.lit(-1)).otherwise(size)
    seeds = items.select("item", wanted.alias("wanted"), _padded(F.col("item_text")).alias("words")).select("item", "wanted", _windows("words"))
    seeds = seeds.select("item", "wanted", F.col("pos").alias("at"), F.posexplode(F.array(*_hashes(masks))).alias("mask", "hash"))
    kind = F.element_at(F.array(*(F.lit(-1) for _ in MASKS), *map(F.lit, lengths)), F.col("mask") + 1)
    seeds = seeds.where((F.col("wanted") == kind) & ((kind < 0) | (F.col("at") == 0))).select("item", "at", "hash").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The words have a projection of their own, so that each text is cut into words once.
    found = texts.select("id", _padded(_words("text")).alias("words")).select("id", _windows("words")).select("id", "pos", F.explode(F.array(*_hashes(masks))).alias("hash"))

    # A part of the benchmark has about part_words words, which bounds what is broadcast; a larger benchmark takes more passes.
    hits = None
    for part in range(parts):
        own = seeds.where(F.pmod(F.xxhash64("item", "at"), F.lit(parts)) == part)
        joined = found.join(F.broadcast(own), "hash").select(F.col("id").alias("in"), "item", (F.col("pos") - F.col("at")).alias("shift"))
        hits = joined if hits is None else hits.unionByName(joined)

    # Only documents with hits are cut into words again, once each.
    hits = hits.distinct().checkpoint()
    hit = hits.select("in").distinct()
    # Few ids are sent to the texts; many are joined by a shuffle.
    hit = F.broadcast(hit) if hits.count() <= BROADCAST_HITS else hit
    again = texts.join(hit, texts["id"].eqNullSafe(hit["in"]), "left_semi").select("id", _words("text").alias("words"))
    placed = again.join(hits, F.col("id").eqNullSafe(F.col("in"))).join(items, "item")
    own = F.slice("item_text", 1 + F.greatest(F.lit(0), -F.col("shift")), size)
    there = F.slice("words", 1 + F.greatest(F.lit(0), F.col("shift")), size)
    equal = F.size(F.filter(F.zip_with(own, there, lambda a, b: a == b), lambda x: x))
    placed = placed.select("id", "item", equal.alias("matched_words"), size.alias("item_words"))
    share = F.when(F.col("item_words") < WINDOW, 100).otherwise(percent)
    leaks = placed.where(100 * F.col("matched_words") >= share * F.col("item_words"))
    leaks = leaks.groupBy("id", "item").agg(F.max(F.struct("matched_words", "item_words")).alias("best")).select("id", "item", "best.*")
    return leaks.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no benchmark passage.

    Rows without an id can't be told apart: if one of them leaks, all go.
    """
    leaks = find_leaks(docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("of")).distinct()
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["of"]), "left_anti")


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), F.lit(_WORD), F.lit(0))


def _padded(words: Column) -> Column:
    """``words`` with blanks after them, so that the last few of them have a window too."""
    return F.concat(words, F.array_repeat(F.lit(""), WINDOW - SHORTEST))


def _windows(words: str) -> Column:
    """(pos, w): every window as a row of its words, from shifted copies of the array."""
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))).alias(f"w{i}") for i in range(WINDOW)]
    return F.posexplode(F.arrays_zip(*shifted)).alias("pos", "w")


def _hashes(masks: list[tuple[int, ...]]) -> list[Column]:
    """For each mask, the hash of the mask and the words it compares."""
    return [F.xxhash64(F.lit(k), *(F.col("w")[f"w{i}"] for i in mask)) for k, mask in enumerate(masks)]
