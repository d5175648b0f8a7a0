"""Quality rules over document statistics: two fixed limits, then boosted trees.

The statistics of a whole text are counted in numpy over blocks of texts.  A
text fails the fixed limits with fewer than 50 words, or when over half of its
words lie in repeated three-word windows.  The rest is judged by gradient-
boosted trees fitted to quality labels; more symbols, repeated lines or
repeated words can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk.llm.boosting import Trees, fit_trees, score_trees
from revdesk.llm.words import Words, mix, send_short_batches, shingle_hashes, slice_hashes, word_blocks

SAMPLE_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Effect of each model feature on the score: symbols, repeated lines and repeated words only lower it.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "capital_share": 0,
    "digit_share": 0,
    "mark_share": 0,
    "line_words": 0,
    "distinct_share": 0,
}

_SYMBOL, _CAPITAL, _DIGIT, _MARK = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", range(65, 91), range(48, 58), b"!?.,;:-_=/\\()[]{}\"'~^@+"))


def quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and verdict of every row: (id, the counts, base_failed, score, kept).

    ``labels`` has the id and ``quality`` (1 good, 0 bad); the trees are fitted
    on at most ``sample_rows`` labelled documents, chosen by a hash of the id.
    Without labels of both kinds only the fixed limits decide.  Null and empty
    texts have no words and fail the limits.
    """
    trees = fit_quality(docs, labels, id_col, text_col, sample_rows)
    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    columns = [id_col, *COUNTS, "base_failed", "score", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, failed, score, kept = _verdicts(batch.column("text"), trees)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T), pa.array(failed), pa.array(score), pa.array(kept)], columns)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(judge, f"`{id_col}` {kind}, {counts}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that the quality rules keep."""
    trees = fit_quality(docs, labels, id_col, text_col, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(text_col), trees)[3]))

    return docs.mapInArrow(keep, docs.schema)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, sample_rows: int) -> Trees:
    """Trees fitted on the labelled documents with the smallest hashed ids, ``sample_rows`` at most."""
    send_short_batches(docs.sparkSession)
    marks = labels.select(F.col(id_col).alias("id"), F.col("quality").alias("y")).where("id IS NOT NULL AND y IN (0, 1)")
    marks = marks.groupBy("id").agg(F.max("y").alias("y")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ", ".join(f"{c} double" for c in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(*_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("y").cast(pa.int32()), *map(pa.array, x.T)], ["y", *FEATURES])

    # The labelled sample has at most sample_rows ids, so it is safe to broadcast.
    rows = texts.join(F.broadcast(marks), "id").select("text", "y").mapInArrow(measure, f"y int, {names}").toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit_trees(rows[list(FEATURES)].to_numpy(float), rows["y"].to_numpy(float), np.array([*FEATURES.values()]))


def text_scores(texts: pa.Array, trees: Trees) -> np.ndarray:
    """Probability that each text is good by the trees alone."""
    return score_trees(trees, _features(*_statistics(texts)))


def _verdicts(texts: pa.Array, trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, more = _statistics(texts)
    n_words, n_repeat = counts[:, 0], counts[:, 4]
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    score = score_trees(trees, _features(counts, more))
    return counts, failed, score, ~failed & (score >= 0.5)


def _features(counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    n_words, chars, symbols, dup_lines, repeats = counts.T.astype(float)
    capitals, digits, marks, lines, distinct = more.T.astype(float)
    words, letters, lines = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    shares = [symbols / letters, dup_lines / lines, repeats / words, capitals / letters, digits / letters, marks / letters, words / lines, distinct / words]
    return np.stack([np.log1p(n_words), chars / words, *shares], axis=1)


def _statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The COUNTS of each text, and its capitals, digits, marks, lines with a word and distinct words."""
    counts, more = [np.empty((0, 5), np.int64)], [np.empty((0, 5), np.int64)]
    for b in word_blocks(texts, lower=False):
        n_words = np.diff(b.bounds)
        row = np.repeat(np.arange(len(n_words)), n_words)
        rows = len(n_words)
        of_bytes = lambda flags: _sums(flags, b.offsets)
        length = _sums((b.data & 0xC0) != 0x80, np.concatenate([b.start, b.end]).reshape(2, -1).T.ravel())[::2]
        chars = np.bincount(row, length, rows).astype(np.int64)
        lines, distinct_lines = _lines(b)
        distinct = _distinct_by_row(row, b.hash, rows)
        counts.append(np.stack([n_words, chars, of_bytes(_SYMBOL[b.data]), lines - distinct_lines, _repeats(b, row)], axis=1))
        more.append(np.stack([of_bytes(_CAPITAL[b.data]), of_bytes(_DIGIT[b.data]), of_bytes(_MARK[b.data]), lines, distinct], axis=1))
    return np.concatenate(counts), np.concatenate(more)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between each bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _in_row(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """``value`` mixed with its row, so that equal results mean equal values of one row."""
    return mix(value + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def _distinct_by_row(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    keys = _in_row(row, value)
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return np.bincount(row[order][new], minlength=rows)


def _lines(b: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and distinct ones, of each text."""
    cuts = np.unique(np.concatenate([b.offsets, np.flatnonzero(b.data == 10) + 1]))
    start = cuts[:-1][np.diff(np.searchsorted(b.start, cuts)) > 0]
    end = cuts[np.searchsorted(cuts, start, "right")]
    end = end - (b.data[end - 1] == 10)
    row = np.searchsorted(b.offsets, start, "right") - 1
    rows = len(b.offsets) - 1
    return np.bincount(row, minlength=rows), _distinct_by_row(row, slice_hashes(b.data, start, end), rows)


def _repeats(b: Words, row: np.ndarray) -> np.ndarray:
    """Words of each text inside a three-word window that occurs at least twice in it."""
    rows = len(b.bounds) - 1
    if len(row) < 3:
        return np.zeros(rows, np.int64)
    windows = np.flatnonzero(row[2:] == row[:-2])
    keys = _in_row(row[windows], shingle_hashes(b.hash, 3)[windows])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(row), bool)
    for i in range(3):
        inside[windows[again] + i] = True
    return np.bincount(row[inside], minlength=rows)
