"""Byte-pair token ids of whole Arrow text columns.

Text is cut where white space follows other characters; the tokenizer's split
pattern starts a new piece there in any context, so each cut-out is encoded
once and looked up when it occurs again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.files import new_file
from revdesk.llm.words import distinct, is_space, send_short_batches, slice_hashes, text_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_MOST_KEPT = 1 << 21


def read_ranks(path: str | None = None) -> bytes:
    """The tokenizer's rank file; by default the English one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class Encoder:
    """Encodes blocks of texts; ``end`` is the first id that the vocabulary leaves free."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = max(table.values()) + 1
        self.dtype = id_type(self.end)
        self._bytes = np.zeros(self.end, np.int64)
        self._bytes[list(table.values())] = [len(token) for token in table]
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._forget()

    def _forget(self, room: int = _MOST_KEPT) -> None:
        # Hash table of known pieces, by open addressing: key (0 is free), place in the pool and number of ids.
        self._keys = np.zeros(2 * room, np.uint64)
        self._from, self._length = np.zeros((2, 2 * room), np.int32)
        self._known = 0
        self._pool = np.empty(1 << 16, self.dtype)
        self._used = 0

    def _slots(self, keys: np.ndarray, wanted: int | None = None) -> np.ndarray:
        """The table's slot of each distinct key, -1 if it has none; with ``wanted`` = 0, a free slot that is now the key's."""
        slot, out = (keys % np.uint64(len(self._keys))).astype(np.int64), np.full(len(keys), -1)
        todo = np.arange(len(keys))
        while len(todo):
            at = slot[todo]
            if wanted == 0:
                free = self._keys[at] == 0
                self._keys[at[free]] = keys[todo[free]]
            there = self._keys[at]
            hit = there == keys[todo]
            out[todo[hit]] = at[hit]
            todo = todo[~hit & (there != 0)]
            slot[todo] = (slot[todo] + 1) % len(self._keys)
        return out

    def _add(self, keys: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Keep the ids of new pieces, ``length`` of them each."""
        until = self._used + np.cumsum(length)
        while until[-1] > len(self._pool):
            self._pool = np.concatenate([self._pool, np.empty_like(self._pool)])
        self._pool[self._used : until[-1]] = ids
        slots = self._slots(keys, wanted=0)
        self._from[slots], self._length[slots] = until - length, length
        self._used, self._known = int(until[-1]), self._known + len(keys)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> None:
        """Encode new pieces: together where the text between them would be cut at the same places, else one by one."""
        after = np.concatenate([np.zeros(3, np.uint8), data])
        joins = is_space(data[start]) & ~is_space(data[end - 1]) & ~_may_end_space(after[end + 1], after[end])
        together, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        for some in np.array_split(together, 1 + len(together) // 4096) if len(together) else []:
            pieces = [data[a:b].tobytes() for a, b in zip(start[some].tolist(), end[some].tolist())]
            ids = np.array(self._encoding.encode_ordinary(b"".join(pieces).decode()), self.dtype)
            last = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(end[some] - start[some]))
            self._add(keys[some], ids, np.diff(last, prepend=-1))
        for i in alone.tolist():
            ids = self._encoding.encode_ordinary(data[start[i] : end[i]].tobytes().decode())
            self._add(keys[i : i + 1], np.array(ids, self.dtype), np.array([len(ids)]))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of every piece of a block, and where the pool keeps its ids and how many they are."""
        start = _cuts(data, offsets)
        end = np.append(start[1:], len(data))
        keys, example, at = distinct(np.maximum(slice_hashes(data, start, end), np.uint64(1)))
        if self._known + len(keys) > _MOST_KEPT or self._used > 8 * _MOST_KEPT:
            self._forget(max(_MOST_KEPT, len(keys)))
        slots = self._slots(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            self._encode(data, start[example[new]], end[example[new]], keys[new])
            slots[new] = self._slots(keys[new])
        return start, self._from[slots[at]].astype(np.int64), self._length[slots[at]].astype(np.int64)

    def count(self, texts: pa.Array) -> int:
        """Number of ids that ``blocks`` gives, end ids included."""
        return len(texts) + sum(int(self._pieces(data, offsets)[2].sum()) for _, data, offsets in text_blocks(texts, 1 << 20))

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, token ids, token offset of each text) for runs of rows; an end id closes every text."""
        for first, data, offsets in text_blocks(texts, 1 << 20):
            start, from_, length = self._pieces(data, offsets)
            until = np.concatenate([[0], np.cumsum(length)])
            sizes = np.diff(until[np.searchsorted(start, offsets)])
            bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
            # Every text's ids move up by one place per end id before them.
            shift = np.repeat(np.arange(len(sizes)), np.diff(np.searchsorted(start, offsets)))
            ids = np.full(bounds[-1], self.end, self.dtype)
            ids[np.arange(until[-1]) + np.repeat(shift, length)] = self._pool[np.repeat(from_ - until[:-1], length) + np.arange(until[-1])]
            yield first, ids, bounds


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the separately encoded pieces: white space after other characters, and every text's start.

    Behind bytes that may end a white space character beyond ASCII there is no cut.
    """
    space = is_space(data)
    before = np.concatenate([np.zeros(3, np.uint8), data])
    cut = space & ~np.concatenate([[True], space[:-1]])[: len(space)] & ~_may_end_space(before[1:-2], before[:-3])
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def _may_end_space(two: np.ndarray, three: np.ndarray) -> np.ndarray:
    """Whether a place may follow a white space character beyond ASCII, by the bytes two and three places before it."""
    return (two == 0xC2) | (three == 0xE1) | ((three == 0xE2) & (two <= 0x81)) | ((three == 0xE3) & (two == 0x80))


def id_type(largest: int) -> np.dtype:
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


_ENCODERS: dict[int, Encoder] = {}


def encoder(ranks: bytes) -> Encoder:
    """The worker process's encoder for a rank file."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, folder: str, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Write the token ids of all texts, each closed by the end id, to flat files; returns (file, n_documents, n_tokens).

    One file per partition, little-endian, without header or index.
    """
    send_short_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n_documents, n_tokens = encoder(sent.value), 0, 0
        uri = f"{folder}/tokens-{TaskContext.get().partitionId():06d}.bin"
        with new_file(uri) as out:
            for batch in batches:
                for _, ids, bounds in own.blocks(batch.column(0)):
                    out.write(ids.tobytes())
                    n_documents, n_tokens = n_documents + len(bounds) - 1, n_tokens + len(ids)
        yield pa.RecordBatch.from_pylist([{"file": uri, "n_documents": n_documents, "n_tokens": n_tokens}])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(write, "file string, n_documents long, n_tokens long").checkpoint()
