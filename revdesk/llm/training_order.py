"""Write a tokenised corpus in training order, as shards of fixed-size sequences.

The token stream is cut into sequences of one length.  A keyed Feistel
permutation gives sequence ``i`` of ``n`` its slot: values outside the range
are permuted again until they fall inside (cycle-walking), so every slot from
0 to n - 1 is taken once and no shuffled list is ever stored.  Each range of
slots is one shard file, in which slot ``s`` lies at a fixed place; a reader
resumes anywhere by arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.files import new_file, read_range
from revdesk.llm.tokens import encoder, id_type
from revdesk.llm.words import mix, send_short_batches

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192


def permute(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """Slots of the given indices under the permutation of range(n) that ``key`` selects."""
    half = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    low, half = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = value[todo] >> half, value[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        value[todo] = (left << half) | right
        todo = todo[value[todo] >= n]
    return value.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    folder: str,
    ranks: bytes,
    key: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the shards into the new folder ``folder`` and return their index, one row per sequence.

    Index: slot, file, start (byte), n_tokens (without padding) and doc_ids,
    the documents that the sequence holds parts of.  Every text, null and empty
    ones too, is closed by the end id; the last sequence of each input
    partition is padded with it.  ``docs`` is read twice, first for the number
    of sequences, so it must give equal rows in equal partitions both times, as
    tables in files do; a difference stops the job.
    """
    send_short_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(sent.value)
        n = sum(own.count(batch.column("text")) for batch in batches)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "n": n}])

    # One row per input partition.
    counted = dict(texts.mapInArrow(count, "part long, n long").collect())
    n_sequences = {part: -(-n // sequence_tokens) for part, n in counted.items()}
    total = sum(n_sequences.values())
    first = dict(zip(sorted(counted), np.cumsum([0] + [n_sequences[p] for p in sorted(counted)]).tolist()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(sent.value), TaskContext.get().partitionId()
        at, n = first.get(part, 0), 0
        rest, owners = np.empty(0, own.dtype), np.empty(0, np.int64)
        ids_seen = pa.array([], ids_type)
        for batch in batches:
            for row, ids, bounds in own.blocks(batch.column("text")):
                n += len(ids)
                owner = np.repeat(np.arange(len(bounds) - 1) + len(ids_seen), np.diff(bounds))
                ids_seen = pa.concat_arrays([ids_seen, batch.column("id").slice(row, len(bounds) - 1)])
                rest, owners = np.concatenate([rest, ids]), np.concatenate([owners, owner])
                full = len(rest) // sequence_tokens * sequence_tokens
                yield sequences(at, rest[:full], owners[:full], ids_seen, full)
                at, rest, owners = at + full // sequence_tokens, rest[full:], owners[full:]
                kept = int(owners[0]) if len(owners) else len(ids_seen)
                ids_seen, owners = ids_seen.slice(kept), owners - kept
        if n != counted.get(part, 0):
            raise RuntimeError(f"partition {part} held {counted.get(part, 0)} tokens at first and {n} now; write the documents to files first")
        pad = -len(rest) % sequence_tokens
        yield sequences(at, np.append(rest, np.full(pad, own.end, own.dtype)), np.append(owners, owners[-1:].repeat(pad)), ids_seen, len(rest))

    def sequences(at: int, ids: np.ndarray, owners: np.ndarray, seen: pa.Array, n: int) -> pa.RecordBatch:
        rows = len(ids) // sequence_tokens
        new = np.ones((rows, sequence_tokens), bool)
        new[:, 1:] = np.diff(owners.reshape(rows, sequence_tokens), axis=1) != 0
        doc_ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(new.sum(1))).astype(np.int32)), seen.take(pa.array(owners[new.ravel()])))
        size = sequence_tokens * ids.itemsize
        tokens = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((np.arange(rows + 1) * size).astype(np.int32)), pa.py_buffer(ids.tobytes())])
        lengths = np.minimum(sequence_tokens, n - sequence_tokens * np.arange(rows))
        slots = permute(np.arange(at, at + rows), total, key)
        return pa.RecordBatch.from_arrays([pa.array(slots), tokens, pa.array(lengths), doc_ids], ["slot", "tokens", "n_tokens", "doc_ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, rows in _shards(batches, folder, shard_sequences):
            with new_file(uri) as out:
                start = 0
                for batch in rows:
                    tokens = batch.column("tokens")
                    offsets = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset : tokens.offset + len(tokens) + 1]
                    out.write(memoryview(tokens.buffers()[2])[offsets[0] : offsets[-1]])
                    size = int(offsets[1] - offsets[0])
                    columns = [batch.column("slot"), pa.array([uri] * len(tokens)), pa.array(start + size * np.arange(len(tokens)))]
                    start += size * len(tokens)
                    yield pa.RecordBatch.from_arrays([*columns, batch.column("n_tokens"), batch.column("doc_ids")], ["slot", "file", "start", "n_tokens", "doc_ids"])

    kind = texts.schema["id"].dataType.simpleString()
    ids_type = texts.select("id").limit(0).toArrow().schema.field("id").type
    ordered = texts.mapInArrow(cut, f"slot long, tokens binary, n_tokens long, doc_ids array<{kind}>")
    shard = (F.col("slot") / shard_sequences).cast("int")
    ordered = ordered.repartitionById(max(1, -(-total // shard_sequences)), shard).sortWithinPartitions("slot")
    index = f"{folder}/index"
    ordered.mapInArrow(write, f"slot long, file string, start long, n_tokens long, doc_ids array<{kind}>").write.parquet(index)
    return docs.sparkSession.read.parquet(index)


def shard_name(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _shards(batches: Iterator[pa.RecordBatch], folder: str, shard_sequences: int) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Runs of sorted rows that belong to one shard, with the shard's file."""
    def parts() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard = batch.column("slot").to_numpy() // shard_sequences
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            yield from ((int(shard[a]), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)

    source = parts()
    ahead = next(source, None)

    def run(shard: int) -> Iterator[pa.RecordBatch]:
        nonlocal ahead
        while ahead and ahead[0] == shard:
            yield ahead[1]
            ahead = next(source, None)

    while ahead:
        yield shard_name(folder, ahead[0]), run(ahead[0])


def read_sequences(folder: str, first: int, count: int, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The token ids of slots ``first`` to ``first + count - 1``, one sequential read per shard."""
    kind = id_type(end_id)
    size, last = sequence_tokens * kind.itemsize, first + count
    while first < last:
        shard, at = divmod(first, shard_sequences)
        n = min(last - first, shard_sequences - at)
        yield from np.frombuffer(read_range(shard_name(folder, shard), at * size, n * size), kind).reshape(-1, sequence_tokens)
        first += n
