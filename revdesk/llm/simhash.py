"""Near copies by 64-bit fingerprints that differ in few bits, found through a perfect Golay code.

A bit of a text's fingerprint is 1 when most of its shingles' hashes have it.
To find fingerprints at a distance of at most three bits without comparing all,
each is cut into three segments, and a segment is decoded to the index of the
nearest codeword of the (23, 12) Golay code.  Every 23-bit word lies within
three bits of exactly one codeword, so a segment and all its neighbours at one
bit decode to six indices at most; a segment that differs from another in one
bit at most has the other's index among them.

Three differing bits leave two kinds of pairs:

* some segment is equal, and one of the other two differs in one bit at most:
  the key is the equal segment with the index of the other;
* each segment differs in one bit: the key is two indices, with the half of the
  third segment that is equal.

Every fingerprint is stored under its own eight keys and looked up under its
neighbours' too (about a hundred), and what meets is compared.  Keys of many
fingerprints are compared with one of them first; those outside its group are
then compared with all of the key in blocks, so large groups of copies give no
pairs of all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.blocks import deal_blocks, spanning_links
from revdesk.llm.words import Words, send_short_batches, word_blocks
from revdesk.operators.components import connected_components
from revdesk.session import shared_dir

SEED = 42
MAX_BITS = 3
#: Most fingerprints stored under a key that are all compared with those looked up.
SHORT_LIST = 32
#: Members on each side of a block of comparisons.
BLOCK_MEMBERS = 1_000

#: Lowest bit and width of each segment of a fingerprint.
SEGMENTS = [(42, 22), (21, 21), (0, 21)]
_HALF = 11

#: Check bits of the code, and its generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_CHECK_BITS = 11
_GENERATOR = 0b110001110101


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, short_list: int = SHORT_LIST) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Fingerprints are of runs of ``words`` lower-cased (A to Z) words, repeats
    included; a shorter text is one run.  Documents are linked when their
    fingerprints differ in at most ``MAX_BITS`` bits; ``component_id`` is the
    smallest id that links lead to.  Null and empty texts have fingerprint zero
    and are linked like any other.  Rows that repeat an id are one document;
    rows with a null id have no component and link nothing.
    """
    shared_dir(docs.sparkSession)
    send_short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = texts.mapInArrow(lambda batches: _print_batches(batches, words), f"id {id_type}, print long").checkpoint()
    known = prints.where("id IS NOT NULL")
    first = known.groupBy("id").agg(F.min("print").alias("a"), F.max("print").alias("z")).where("a != z")
    same_id = known.join(first, "id").select("a", F.col("print").alias("b"))
    groups = connected_components(linked_prints(known.select("print").distinct(), short_list).unionByName(same_id))

    groups = known.groupBy("print").agg(F.min("id").alias("id")).join(groups.withColumnRenamed("id", "of"), F.col("print") == F.col("of"), "left")
    groups = groups.select("print", "id", F.coalesce("component", "print").alias("component")).checkpoint()
    least = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(least, "component").select("print", "component_id")
    return prints.join(groups, "print", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def linked_prints(prints: DataFrame, short_list: int = SHORT_LIST) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all at most ``MAX_BITS`` bits apart."""
    # A print is small but has about a hundred keys, so the number of tasks isn't left to its size.
    n_tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = prints.select("print").repartition(n_tasks, "print").mapInArrow(_key_batches, "key long, print long, stored boolean")
    stored = keys.where("stored").select("key", F.col("print").alias("a")).checkpoint()
    sizes = stored.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("a").alias("a"))
    # Spark takes the keys for as small as the prints they are made of, and would broadcast them: hence the merge joins.
    long = sizes.where(F.col("size") > short_list).select("key", "a", F.lit(True).alias("long"))
    short = stored.hint("merge").join(sizes.where(F.col("size") <= short_list).select("key"), "key", "left_semi").withColumn("long", F.lit(False))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    met = keys.select("key", F.col("print").alias("b")).hint("merge").join(short.unionByName(long), "key")
    met = met.where(F.col("long") | ((F.col("a") < F.col("b")) & near)).withColumn("near", near).checkpoint()
    links = met.where("near AND a != b").select("a", "b").distinct()
    members = met.where("long").select(F.col("key").alias("hub"), "a", F.col("b").alias("id"))
    if members.isEmpty():
        return links

    groups = connected_components(links)
    of = lambda c: groups.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}"))
    members = members.join(of("id"), "id", "left").join(of("a"), "a", "left")
    outside = F.coalesce("of_id", "id") != F.coalesce("of_a", "a")
    members = members.select("hub", "id", outside.alias("outside")).checkpoint()
    blocks = deal_blocks(members, F.lit(1), BLOCK_MEMBERS)
    return links.unionByName(blocks.groupBy("hub", "row", "column").applyInArrow(_block_links, "a long, b long"))


def _block_links(block: pa.Table) -> pa.Table:
    """Links between the asking and the other fingerprints of one block."""
    asks, prints = block.column("asks").to_numpy(), block.column("id").to_numpy().view(np.uint64)
    a, b = prints[asks], prints[~asks]
    row, column = spanning_links(np.bitwise_count(a[:, None] ^ b[None, :]) <= MAX_BITS)
    return pa.table({"a": a[row].view(np.int64), "b": b[column].view(np.int64)})


def _print_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [np.empty(0, np.int64), *(fingerprints(block, size) for block in word_blocks(batch.column("text"), lower=True))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(prints))], ["id", "print"])


def fingerprints(block: Words, size: int, step: int = 1 << 16) -> np.ndarray:
    """The fingerprint of each text of ``block``, from its runs of ``size`` words."""
    length = block.end - block.start
    # All words again, with one space after each.
    end = np.cumsum(length + 1) - 1
    start = end - length
    is_space = np.zeros(int(end[-1]) + 1 if len(end) else 0, bool)
    is_space[end] = True
    joined = np.full(len(is_space), 32, np.uint8)
    inside = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(inside, block.start, 1)
    np.add.at(inside, block.end, -1)
    joined[~is_space] = block.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    data = joined.tobytes()

    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    word = np.arange(len(text))
    last = np.minimum(word + size, block.bounds[text + 1]) - 1
    runs = word[(last - word == size - 1) | (word == block.bounds[text])]
    ones, total = np.zeros((len(block.bounds) - 1, 64), np.int64), np.bincount(text[runs], minlength=len(block.bounds) - 1)
    for at in range(0, len(runs), step):
        some = runs[at : at + step]
        places = zip(start[some].tolist(), end[last[some]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in places], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        texts, first = np.unique(text[some], return_index=True)
        ones[texts] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > total[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def _remainders(bits: range) -> np.ndarray:
    """Remainder by the generator of every number made of the given bits."""
    out = np.zeros(1, np.int64)
    for bit in bits:
        rest = 1 << bit
        for high in range(bit, _CHECK_BITS - 1, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << (high - _CHECK_BITS)
        out = np.concatenate([out, out ^ rest])
    return out


_LOW, _HIGH = _remainders(range(12)), _remainders(range(12, 23))


def _remainder(words: np.ndarray) -> np.ndarray:
    return _LOW[words & 4095] ^ _HIGH[words >> 12]


def _corrections() -> np.ndarray:
    """By remainder, the bits (three at most) to flip to get to the nearest codeword."""
    flips = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    out = np.zeros(1 << _CHECK_BITS, np.int64)
    out[_remainder(flips)] = flips
    return out


_FLIPS = _corrections()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _FLIPS[_remainder(words)]) >> _CHECK_BITS


def _key_batches(batches: Iterator[pa.RecordBatch], step: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        for at in range(0, len(prints), step):
            some = prints[at : at + step]
            for keys, stored in fingerprint_keys(some):
                row, column = np.nonzero(keys >= 0)
                columns = [keys[row, column], some[row], stored[row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "print", "stored"])


def fingerprint_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tables with the keys of each print in its row, -1 for none, and which of them it is stored under."""
    segments = [(prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [_indices(segment, width) for segment, (_, width) in zip(segments, SEGMENTS)]

    def table(rule: int, equal: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (np.int64(rule) << 48 | equal[:, None] << 24) | index
        stored = np.zeros(keys.shape, bool)
        stored[:, 0] = True
        return np.where(index >= 0, keys, -1), stored

    for i in range(3):
        for j in range(3):
            if i != j:
                yield table(3 * i + j, segments[i], near[j])
    both = np.where((near[0][:, :, None] >= 0) & (near[1][:, None, :] >= 0), near[0][:, :, None] << 12 | near[1][:, None, :], -1)
    both = both.reshape(len(prints), -1)
    yield table(9, segments[2] >> _HALF, both)
    yield table(10, segments[2] & ((1 << _HALF) - 1), both)


def _indices(segment: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each segment, first its own, then those of its neighbours at one bit; -1 fills up."""
    own = nearest_codeword(segment)
    others = np.sort(nearest_codeword(segment[:, None] ^ (1 << np.arange(width))), axis=1)
    others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
    others[others == own[:, None]] = -1
    others = -np.sort(-others, axis=1)
    most = int((others >= 0).sum(1).max(initial=0))
    return np.concatenate([own[:, None], others[:, :most]], axis=1)
