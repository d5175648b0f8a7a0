"""Stretches of a text that repeat themselves: found, and collapsed to one repetition.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), as long as it goes, and at least three periods and ``MIN_WORDS`` words
long.  Candidates come from a dictionary of basic factors: for lengths 1, 2, 4
and so on, all stretches of that length are numbered so that equal ones of a
document have equal numbers, each length from the numbers of the one before.
The next occurrence of a stretch of length ``L``, when it lies more than ``L``
and at most ``2 L`` words on, proposes that distance as a period, and
occurrences that follow each other at one distance form an arithmetic
progression.  A run with a period in that range has a stretch that occurs only
once in each period, so none is missed.  Progressions of one distance that
overlap by a period are one, and what lies before and after is compared word by
word, which takes less than a period on either side.

Only the numbers of one length are held at a time, and stretches that occur
once in their document are left out of the next length, so ordinary text costs
little more than its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.words import distinct, mix, select_words, send_short_batches, word_blocks

MIN_WORDS = 24
MIN_PERIODS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period of every run,
    by start, then period.  ``collapsed`` holds the words, joined by single
    spaces, without those that a run repeats after its first period.  Null and
    empty texts have no runs and collapse to an empty text; rows that repeat an
    id each give a row.
    """
    send_short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(_run_batches, schema).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per document: number of runs, the run with the most repetitions, and digests of runs and collapsed text.

    The most repeated run has the greatest length by period, compared exactly;
    of equal ones the first, then that with the smallest period.
    """
    order = """(a, b) -> CASE WHEN a.length * b.period != b.length * a.period
        THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1) ELSE CAST(sign(a.period - b.period) AS INT) END"""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.expr(f"get(array_sort(runs, {order}), 0)"))
    return top.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        for block in word_blocks(batch.column("text"), lower=False):
            start, length, period = find_runs(block.hash, block.bounds)
            # A word goes when any run holds it after its first period.
            change = np.zeros(len(block.hash) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            collapsed = select_words(block, np.cumsum(change[:-1]) == 0)
            doc = np.searchsorted(block.bounds, start, "right") - 1
            offsets = np.searchsorted(doc, np.arange(len(block.bounds)))
            columns = [pa.array(x, pa.int64()) for x in (start - block.bounds[doc], length, period)]
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([ids.slice(block.first, len(collapsed)), runs, collapsed], ["id", "runs", "collapsed"])


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of texts ``words[bounds[i]:bounds[i + 1]]``, by start, then period."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Words of two documents never count as equal.
    words = mix(words + mix(doc.astype(np.uint64)))
    number = np.full(len(words), -1, np.int64)
    at, keys = np.arange(len(words)), words
    found = []
    length, longest = 1, int(np.diff(bounds).max(initial=0))
    while len(at) and length * MIN_PERIODS < longest:
        at, same, following = _repeated(at, keys)
        number[:] = -1
        number[at] = same
        gap = following - at
        near = (gap > (length if length > 1 else 0)) & (gap <= 2 * length)
        found.append(_extend(words, doc, bounds, at[near], gap[near], length))
        at = at[at + length < len(words)]
        at = at[number[at + length] >= 0]
        keys = mix(number[at].astype(np.uint64)) + number[at + length].astype(np.uint64)
        length *= 2
    start, size, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _repeated(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending places whose key occurs again, a number for each key, and the next place with the same key (0 if none)."""
    _, _, number = distinct(keys)
    often = np.bincount(number)[number] > 1
    at, number = at[often], number[often]
    order = np.argsort(number, kind="stable")
    following = np.zeros(len(at), np.int64)
    same = number[order[1:]] == number[order[:-1]]
    following[order[:-1][same]] = at[order[1:][same]]
    return at, number, following


def _extend(words: np.ndarray, doc: np.ndarray, bounds: np.ndarray, at: np.ndarray, gap: np.ndarray, length: int) -> np.ndarray:
    """Rows start, length and period of the runs behind pairs of equal stretches at ``at`` and ``at + gap``."""
    order = np.lexsort((at, gap))
    start, period = at[order], gap[order]
    end = start + period + length
    # Ends of one period ascend with the starts; stretches that share a whole period have one run.
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > end[:-1] - period[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    runs = set()
    for s, e, q in zip(start[first].tolist(), end[last].tolist(), period[first].tolist()):
        low, high = bounds[doc[s]], bounds[doc[s] + 1]
        # Less than a period can be missing on either side of a progression, but gaps between two of them may hide more.
        if high - low < max(MIN_WORDS, MIN_PERIODS * q):
            continue
        while e < high:
            differs = np.flatnonzero(words[e : min(e + q, high)] != words[e - q : min(e, high - q)])
            e += int(differs[0]) if len(differs) else min(q, high - e)
            if len(differs):
                break
        while s > low:
            differs = np.flatnonzero(words[max(s - q, low) : s] != words[max(s - q, low) + q : s + q])
            s -= min(q, s - low) - int(differs[-1]) - 1 if len(differs) else min(q, s - low)
            if len(differs):
                break
        if e - s >= max(MIN_WORDS, MIN_PERIODS * q):
            runs.add((s, e - s, q))
    return np.array(sorted(runs), np.int64).reshape(-1, 3).T
