"""How the sources of a language differ in their words: by pairs of sources, and the words that set each apart.

Words are counted in numpy, block by block.  A word of up to 8 bytes is packed
into one 64-bit number and one of up to 16 bytes into two, whose order is the
order of the bytes; these are sorted by radix, 16 bits a pass, and equal
neighbours are counted.  Longer words are sorted as bytes, in buckets of similar
length, so that one very long word doesn't widen the others.  Spark adds the
counts of the blocks up.

All shares are whole numbers, so results don't depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revdesk.llm.words import send_short_batches, slices, text_blocks
from revdesk.session import shared_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BLOCK_BYTES = 4 << 20
#: Cells of a table of terms by sources that one step compares.
BLOCK_CELLS = 1 << 20

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Terms are runs of letters (A to Z lower-cased) and characters beyond ASCII;
    a language keeps those found in at least ``min_documents`` of its
    documents.  A term's share in a source or language is smoothed and scaled to
    ``SCALE``; two shares p and q differ by ``(p - q)^2 / (p + q)``.  Part
    ``pair`` adds this up over all kept terms for a source and each other source
    of its language; part ``term`` lists the ``TOP_TERMS`` terms that are most
    overrepresented in the source against the whole language.

    Null texts, languages and sources count as empty; every row is a document,
    also when its id repeats.  Groups without terms have pairs and no terms; an
    empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    send_short_batches(docs.sparkSession)
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    texts = docs.select(*filled)
    # A source's place among those of its language, from 0.
    places = texts.select("lang", "source").distinct()
    places = places.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).checkpoint()

    counts = texts.mapInArrow(lambda batches: _count_batches(batches, block_bytes), "lang string, source string, term string, count long, documents long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    # One row per term, with at most one entry for each source of the language.
    terms = counts.join(places, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("place", "count")).alias("sources")
    )
    terms = terms.where(F.col("documents") >= min_documents).drop("documents").checkpoint()

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("total").alias("lang_n"))
    by_place = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.place").agg(F.sum("s.count").alias("n"))
    groups = places.join(by_place, ["lang", "place"], "left").join(sizes, "lang", "left").fillna(0, ["n", "v", "lang_n"]).checkpoint()
    return _pairs(terms, groups).unionByName(_top_terms(terms, groups))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` (lang, source, item, value) with their rank in each source, the largest value first."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with the sum of their terms' differences."""
    sides = groups.select("lang", F.struct("place", "n").alias("s")).groupBy("lang").agg(F.sort_array(F.collect_list("s")).alias("s"))
    rows = terms.select("lang", "sources").join(sides.select("lang", F.col("s.n").alias("sizes")), "lang")
    rows = rows.join(groups.select("lang", "v").distinct(), "lang")
    sums = rows.mapInArrow(_pair_batches, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = lambda place, name: groups.select("lang", F.col("place").alias(place), F.col("source").alias(name))
    every = names("a", "source").join(names("b", "item"), "lang").where("a != b")
    found = every.join(sums, (every["lang"] == sums["lang"]) & (F.least(every["a"], every["b"]) == sums["a"]) & (F.greatest(every["a"], every["b"]) == sums["b"]), "left")
    return _ranked(found.select(every["lang"], "source", "item", F.coalesce("value", F.lit(0)).alias("value")), "pair")


def _share(count: str, n: str, v: str) -> str:
    """A term's smoothed share as SQL, in decimals, since ``SCALE`` times a count can exceed 64 bits."""
    return f"1 + CAST({SCALE} AS DECIMAL(10,0)) * ({count} + 2) div ({n} + 2 * {v})"


def _top_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    rows = terms.select("lang", F.col("term").alias("item"), "total", F.explode("sources").alias("s")).select("lang", "item", "total", "s.*")
    rows = rows.join(groups, ["lang", "place"])
    rows = rows.selectExpr("lang", "source", "item", f"{_share('count', 'n', 'v')} AS p", f"{_share('total', 'lang_n', 'v')} AS q")
    rows = rows.where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div (p + q) AS value")
    return _ranked(rows, "term").where(F.col("rank") <= TOP_TERMS)


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the differences between sources over the terms of each batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == code))
            sizes, v = np.array(rows.column("sizes")[0].as_py(), np.int64), rows.column("v")[0].as_py()
            sums = np.zeros((len(sizes), len(sizes)), np.int64)
            step = max(1, BLOCK_CELLS // len(sizes))
            for at in range(0, rows.num_rows, step):
                _add_differences(sums, rows.column("sources").slice(at, step), sizes, v)
            a, b = np.triu_indices(len(sizes), 1)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(sums[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def _add_differences(sums: np.ndarray, sources: pa.ListArray, sizes: np.ndarray, v: int) -> None:
    entries = sources.flatten()
    counts = np.full((len(sizes), len(sources)), 2, np.int64)
    term = np.repeat(np.arange(len(sources)), np.diff(sources.offsets.to_numpy()))
    counts[entries.field("place").to_numpy(), term] += entries.field("count").to_numpy()
    # SCALE is a thousand cubed: three steps of long division stay within 64 bits.
    of = (sizes + 2 * v)[:, None]
    share, rest = np.divmod(counts, of)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, of)
        share = share * 1000 + digit
    share += 1
    for a in range(len(sizes) - 1):
        other = share[a + 1 :]
        sums[a, a + 1 :] += ((share[a] - other) ** 2 // (share[a] + other)).sum(1)


def _count_batches(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, and documents with it, by language and source in each block."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text"), block_bytes):
            rows = batch.slice(first, len(offsets) - 1)
            lang, source = [rows.column(c).dictionary_encode() for c in ("lang", "source")]
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            data = _LOWER[data]
            start, end, doc = _terms(data, offsets)
            # With documents in order of their groups, equal terms of one group end up side by side.
            by_group = np.argsort(group, kind="stable")
            place = np.empty(len(group), np.int64)
            place[by_group] = np.arange(len(group))
            found = [_count(*bucket, place[doc], group[doc]) for bucket in _buckets(data, start, end)]
            term, count, documents = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
            order = np.argsort(term)
            term = term[order]
            columns = [
                lang.dictionary.take(pa.array(group[doc[term]] // len(source.dictionary))),
                source.dictionary.take(pa.array(group[doc[term]] % len(source.dictionary))),
                slices(data, start[term], end[term]),
                pa.array(count[order]),
                pa.array(documents[order]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every term, and the text it is in."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_LETTER[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def _buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """(terms, their keys) by length: the keys are the term's bytes, as one or two numbers or as a byte string."""
    size = end - start
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(data) + 9, ">u8", padded, strides=(1,))

    def packed(terms: np.ndarray, skip: int) -> np.ndarray:
        unused = 8 * (8 - np.minimum(size[terms] - skip, 8)).astype(np.uint64)
        return eight[start[terms] + skip].astype(np.uint64) >> unused << unused

    one, two = np.flatnonzero(size <= 8), np.flatnonzero((size > 8) & (size <= 16))
    yield one, [packed(one, 0)]
    yield two, [packed(two, 0), packed(two, 8)]
    width = 16
    while (size > width).any():
        long = np.flatnonzero((size > width) & (size <= 2 * width))
        width *= 2
        if len(long):
            yield long, [np.array([data[a:b].tobytes() for a, b in zip(start[long], end[long])], f"S{width}")]


def _count(terms: np.ndarray, keys: list[np.ndarray], place: np.ndarray, group: np.ndarray) -> np.ndarray:
    """One of the equal terms of each group, how often it occurs there and in how many documents."""
    order = _radix_sorted(place[terms], np.arange(len(terms)))
    for key in reversed(keys):
        order = order[np.argsort(key[order], kind="stable")] if key.dtype.kind == "S" else _radix_sorted(key, order)
    if not len(order):
        return np.zeros((3, 0), np.int64)
    differs = lambda x: np.concatenate([[True], x[order[1:]] != x[order[:-1]]])
    new_term = np.logical_or.reduce([differs(key) for key in keys])
    new_document = new_term | differs(place[terms])
    first = np.flatnonzero(new_term | differs(group[terms]))
    count = np.diff(np.append(first, len(order)))
    return np.stack([terms[order[first]], count, np.add.reduceat(new_document.astype(np.int64), first)])


def _radix_sorted(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted by 64-bit keys without changing the order of equal ones, 16 bits a pass."""
    key = key.astype(np.uint64)
    for shift in range(0, 64, 16):
        digit = (key >> np.uint64(shift)).astype(np.uint16)
        if len(digit) and digit.min() != digit.max():
            order = order[np.argsort(digit[order], kind="stable")]
    return order
