"""Score texts with a context-tree-weighted byte model and a word model learned from the corpus.

Byte model: the next byte is decided bit by bit along a binary tree.  At each
of its 255 nodes the training corpus gives Krichevsky-Trofimov estimates in
the contexts of no to ``DEPTH`` preceding bytes, and context-tree weighting
mixes them by how well each explains the training data.

A word is coded in the context of its own earlier bytes, from its start, up to
and including its end.  All places of a word thus cost the same, so the long
contexts are gathered and weighed over the distinct words, whose number grows
with the corpus, and never over its bytes.  Contexts that share their last two
bytes meet in one task; a context that training has not seen passes on the
estimate of the next shorter one.  Which white space follows a word, and
whether more of it follows, is coded in the context of two bytes: a table of
2**24 entries, which bounds what is sent to the executors.  The weights of the
contexts of no and one byte are those against two bytes, from the same table.

Word model: every token's count over the training texts.  Frequent tokens
(at most ``FREQUENT`` by arithmetic, since each has that share of all tokens)
are looked up in a broadcast table; the others are joined by a shuffle, in
which no token can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revdesk.llm.words import distinct, is_space, send_short_batches, slices, word_blocks
from revdesk.session import run_dir

FREQUENT = 1 << 20
END_OF_TEXT = 0xFF
_END_TOKEN = np.uint64(1)
_MERGE_ROWS = 1 << 20

#: Preceding bytes in the longest context; with the next byte they fill a 64-bit key.
DEPTH = 7
#: Bytes of distinct words, and rows of contexts, that one task handles at a time.
WORD_BYTES, CONTEXT_ROWS = 1 << 21, 1 << 20


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    Texts are lower-cased (A to Z).  ``base_score`` is the word model's log10
    probability with 0.5 added to each count, ``score`` the byte model's log10
    probability of the whole text and its end; ``-score / log10(2)`` over the
    bytes is the code length per byte.  Null and empty texts hold the end
    token alone.  A row for which ``is_training`` is null is learned from.
    Repeated rows are scored, and learned from, as often as they occur.
    """
    spark = docs.sparkSession
    send_short_batches(spark)
    folder = run_dir(spark, "language-scores")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    train = F.coalesce(is_training, F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), train.alias("train"), F.col(text_col).cast("string").alias("text"))

    gathered = texts.select("train", "text").mapInArrow(_gather, "kind int, key long, n long, trained long, word string")
    gathered = gathered.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"), F.any_value("word").alias("word"))
    gathered = stored(gathered, "counts")
    tokens = gathered.where("kind = 0").select("key", "n", "trained", "word")
    n_all, n_train, known, n_bytes = tokens.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.coalesce(F.sum("trained"), F.lit(0)),
        F.count(F.when(F.col("trained") > 0, 1)),
        F.coalesce(F.sum(F.octet_length("word") + 1), F.lit(0)),
    ).first()
    log_total = float(np.log10(n_train + 0.5 * (known + 1)))
    table, short = _byte_model(gathered.where("kind = 1"))
    tokens = stored(_code_words(tokens, n_bytes, short), "tokens")
    is_frequent = F.col("n") * FREQUENT >= n_all
    frequent = tokens.where(is_frequent).select("key", "trained", "code").toPandas().sort_values("key")
    model = spark.sparkContext.broadcast((*(frequent[c].to_numpy() for c in frequent), _between_words(table)))

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, train boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
    scored = texts.mapInArrow(lambda batches: _score(batches, *model.value), schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("key")).join(tokens.where(~is_frequent), "key", "left")
    count = F.coalesce("trained", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(count + 0.5)).alias("rare_base"), F.sum((count > 0).cast("long")).alias("rare_known"), F.sum("code").alias("rare_code")
    )
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("score") + F.coalesce("rare_code", F.lit(0.0))).alias("score"),
    )


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three-byte runs ending at every byte and at each text's end, and where each text's runs begin.

    Every text is followed by an end byte that no text holds, and starts in the
    context of two such bytes.
    """
    n = len(offsets) - 1
    shift = np.repeat(np.arange(n), np.diff(offsets))
    padded = np.full(len(data) + 3 * n, END_OF_TEXT, np.uint32)
    padded[np.arange(len(data)) + 3 * shift + 2] = data
    runs = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    begin = offsets + 3 * np.arange(n + 1)
    inside = np.ones(len(padded), bool)
    inside[begin[1:] - 1] = inside[begin[1:] - 2] = False
    return runs[inside[: len(runs)]], offsets + np.arange(n + 1)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (kind 0: all, in training) and of training byte runs (kind 1), summed as far as memory allows."""
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []
    runs = np.zeros(1 << 24, np.uint32)

    def flush() -> pa.RecordBatch:
        keys, at, place = distinct(np.concatenate([k[0] for k in kept]))
        n, trained = (np.bincount(place, np.concatenate([k[i] for k in kept]), len(keys)).astype(np.int64) for i in (1, 2))
        words = pa.concat_arrays([k[3] for k in kept]).take(pa.array(at))
        kept.clear()
        return _counts(0, keys.view(np.int64), n, trained, words)

    for batch in batches:
        train = batch.column("train").to_numpy(zero_copy_only=False)
        for b in word_blocks(batch.column("text"), lower=True):
            rows = len(b.bounds) - 1
            used = train[b.first : b.first + rows]
            keys, at, place = distinct(b.hash)
            order = np.argsort(at)
            words = slices(b.data, b.start[at[order]], b.end[at[order]])
            n, trained = np.bincount(place, minlength=len(keys)), np.bincount(place, np.repeat(used, np.diff(b.bounds)), len(keys))
            kept.append((keys[order], n[order], trained[order], words))
            kept.append((np.array([_END_TOKEN]), np.array([rows]), np.array([used.sum()]), pa.nulls(1, pa.string())))
            found, begin = _runs(b.data, b.offsets)
            found = np.sort(found[np.repeat(used, np.diff(begin))])
            first = np.flatnonzero(np.diff(found, prepend=np.uint32(0xFFFFFFFF)))
            runs[found[first]] += np.diff(first, append=len(found)).astype(np.uint32)
            if sum(len(k[0]) for k in kept) > _MERGE_ROWS:
                yield flush()
    if kept:
        yield flush()
    seen = np.flatnonzero(runs)
    yield _counts(1, seen, runs[seen].astype(np.int64), runs[seen].astype(np.int64), pa.nulls(len(seen), pa.string()))


def _counts(kind: int, keys: np.ndarray, n: np.ndarray, trained: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    columns = [np.full(len(keys), kind, np.int32), keys, n, trained]
    return pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), words], ["kind", "key", "n", "trained", "word"])


# --- words in the contexts of their own bytes -----------------------------------


def _code_words(tokens: DataFrame, n_bytes: int, short: tuple[np.ndarray, ...]) -> DataFrame:
    """(key, n, trained, code): ``tokens`` with the log10 probability of each word's bytes and its end.

    Words are dealt into buckets of bounded size.  Each bucket sends every
    context that its words hold once, and gets its estimate back.
    """
    buckets = 1 + n_bytes // WORD_BYTES
    tokens = tokens.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    words = tokens.where("word IS NOT NULL").select("bucket", "trained", "word")
    contexts = words.groupBy("bucket").applyInArrow(_bucket_contexts, "bucket long, context long, n long")
    contexts = contexts.withColumn("part", F.pmod(F.xxhash64(F.expr("shiftrightunsigned(context, 48)")), F.lit(1 + n_bytes // CONTEXT_ROWS)))
    estimates = contexts.groupBy("part").applyInArrow(lambda part: _weigh_contexts(part, short), "bucket long, context long, code double")
    return tokens.groupBy("bucket").cogroup(estimates.groupBy("bucket")).applyInArrow(_add_codes, "key long, n long, trained long, code double")


def _contexts(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Key of every byte and the end of every word, and the word that each belongs to.

    From its highest byte down a key holds the preceding bytes, the nearest
    first, then the next byte.  A space stands for a word's start and its end,
    zeros for what lies before the start.
    """
    texts = [w.encode() for w in words.to_pylist()]
    length = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(texts)), length)
    before = np.arange(len(word)) - (np.cumsum(length) - length)[word]
    keys = data[1:].copy()
    for back in range(1, DEPTH + 1):
        inside = np.flatnonzero(before >= back - 1)
        keys[inside] |= data[inside + 1 - back] << np.uint64(64 - 8 * back)
    return keys, word


def _bucket_contexts(bucket: pa.Table) -> pa.Table:
    keys, word = _contexts(bucket.column("word"))
    keys, _, place = distinct(keys)
    n = np.bincount(place, bucket.column("trained").to_numpy()[word], len(keys)).astype(np.int64)
    return pa.table({"bucket": np.full(len(keys), bucket.column("bucket")[0].as_py()), "context": keys.view(np.int64), "n": n})


def _weigh_contexts(part: pa.Table, short: tuple[np.ndarray, ...]) -> pa.Table:
    """log10 probability of each next byte, mixed over the contexts of all lengths.

    ``part`` holds all contexts that end in its pairs of bytes, so that the
    weights of two and more bytes are found here, the longest first.
    """
    keys, _, back = distinct(part.column("context").to_numpy().view(np.uint64))
    n = np.bincount(back, part.column("n").to_numpy(), len(keys))
    following, nearest = keys & np.uint64(255), (keys >> np.uint64(56)).astype(np.int64)
    mixed = np.full((8, len(keys)), np.nan)
    longer: list = [None] * 8
    for depth in range(DEPTH, 1, -1):
        unused = np.uint64(64 - 8 * depth)
        nodes = (keys >> unused << np.uint64(8)) | following
        order = np.argsort(nodes, kind="stable")
        nodes, counts = nodes[order], n[order]
        for level in range(8):
            bit = nodes >> np.uint64(7 - level) & np.uint64(1)
            new = np.diff(nodes >> np.uint64(8 - level), prepend=~nodes[:1]) != 0
            first = np.flatnonzero(new)
            place = np.empty(len(keys), np.int64)
            place[order] = np.cumsum(new) - 1
            ones, total = np.add.reduceat(counts * bit, first), np.add.reduceat(counts, first)
            own = weight = _log_kt(total - ones, ones)
            estimate = np.where(total > 0, (ones + 0.5) / (total + 1), np.nan)[place]
            if longer[level] is not None:
                at, weights = longer[level]
                children = np.bincount(place[at], weights, len(first))
                share = _share(own, children)[place]
                estimate = np.where(np.isnan(mixed[level]), estimate, share * estimate + (1 - share) * mixed[level])
                weight = np.logaddexp(own, children) - np.log(2)
            mixed[level], longer[level] = estimate, (order[first], weight)
    base, rest, one_byte = short
    code = np.zeros(len(keys))
    for level in range(8):
        node = (1 << level) | (following >> np.uint64(8 - level)).astype(np.int64)
        one = np.where(np.isnan(mixed[level]), one_byte[nearest, node], mixed[level])
        one = base[nearest, node] + rest[nearest, node] * one
        code += np.log10(np.where(following >> np.uint64(7 - level) & np.uint64(1), one, 1 - one))
    return pa.table({"bucket": part.column("bucket"), "context": part.column("context"), "code": code[back]})


def _add_codes(tokens: pa.Table, estimates: pa.Table) -> pa.Table:
    code = np.zeros(len(tokens))
    is_word = np.flatnonzero(tokens.column("word").is_valid().to_numpy())
    if len(is_word):
        keys, word = _contexts(tokens.column("word").take(pa.array(is_word)))
        known = estimates.column("context").to_numpy().view(np.uint64)
        order = np.argsort(known)
        found = order[np.searchsorted(known[order], keys)]
        code[is_word] = np.bincount(word, estimates.column("code").to_numpy()[found], len(is_word))
    return tokens.select(["key", "n", "trained"]).append_column("code", pa.array(code))


# --- the byte model -------------------------------------------------------------


def _byte_model(runs: DataFrame) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """log10 probability of every byte (third index) after every two bytes, as a 256 x 256 x 256 table.

    Also, per last byte and node, what longer contexts need to be mixed with
    shorter ones: the part that the contexts of no and one byte add, the weight
    left for longer ones, and the estimate of the one-byte context.

    The last context byte splits the work: each of the 256 groups has at most
    65,536 counts and weighs its one- and two-byte contexts; the empty context
    is then added from the groups' sums.
    """
    split = runs.select(F.expr("shiftright(key, 8) & 255").alias("last"), F.expr("shiftright(key, 16)").alias("older"), (F.col("key") % 256).alias("byte"), "n")
    schema = "last long, weight array<double>, zeros array<double>, ones array<double>, share array<double>, mixed array<float>"
    groups = split.groupBy("last").applyInArrow(_weigh_group, schema).toArrow()
    values = lambda c, width: np.concatenate([np.empty(0), *(x.flatten().to_numpy() for x in groups.column(c).chunks)], dtype=np.float32 if width > 256 else float).reshape(-1, width)
    zeros, ones, children = (values(c, 256).sum(0) for c in ("zeros", "ones", "weight"))
    share, one = _share(_log_kt(zeros, ones), children), (ones + 0.5) / (zeros + ones + 1)
    mixed = np.full((256, 256, 256), 0.5, np.float32)
    last = groups.column("last").to_numpy()
    mixed[:, last] = values("mixed", 1 << 16).reshape(-1, 256, 256).transpose(1, 0, 2)
    one_byte, of_one_byte = np.tile(one, (256, 1)), np.zeros((256, 256))
    seen = values("zeros", 256) + values("ones", 256)
    one_byte[last] = np.where(seen > 0, (values("ones", 256) + 0.5) / (seen + 1), one)
    of_one_byte[last] = values("share", 256)
    short = share * one + (1 - share) * of_one_byte * one_byte, (1 - share) * (1 - of_one_byte), one_byte
    table = np.empty((256, 256, 256), np.float32)
    for older in range(256):
        table[older] = _byte_logs(share * one + (1 - share) * mixed[older])
    return table, short


def _between_words(table: np.ndarray) -> np.ndarray:
    """log10 probability of what the words leave open, for every three-byte run.

    After a word's last byte: which white space, or the text's end, follows.
    After white space and at a text's start: the same, or that a word begins.
    """
    space = is_space(np.arange(256))
    space[END_OF_TEXT] = True
    for after in table:
        ends = np.log10((10.0 ** after[:, space]).sum(1))
        after[np.ix_(~space, space)] -= ends[~space, None]
        after[np.ix_(~space, ~space)] = 0
        after[np.ix_(space, ~space)] = np.log10(np.maximum(1 - 10.0 ** ends[space, None], 1e-12))
    return table.ravel()


def _nodes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones at the 255 inner nodes (1 to 255) of the bit tree, from counts of 256 bytes."""
    zeros, ones = np.zeros(counts.shape), np.zeros(counts.shape)
    for level in range(7, -1, -1):
        pairs = counts.reshape(*counts.shape[:-1], -1, 2)
        zeros[..., 1 << level : 2 << level], ones[..., 1 << level : 2 << level] = pairs[..., 0], pairs[..., 1]
        counts = pairs.sum(-1)
    return zeros, ones


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by eight steps for accuracy near zero."""
    shift = np.ones_like(x)
    for i in range(8):
        shift = shift * (x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _share(own: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Weight of a context's own estimate against its longer contexts'."""
    return 1 / (1 + np.exp(np.clip(children - own, -700, 700)))


def _weigh_group(group: pa.Table) -> pa.Table:
    counts = np.zeros((256, 256))
    np.add.at(counts, (group.column("older").to_numpy(), group.column("byte").to_numpy()), group.column("n").to_numpy())
    deep_zeros, deep_ones = _nodes(counts)
    zeros, ones = deep_zeros.sum(0), deep_ones.sum(0)
    own, children = _log_kt(zeros, ones), _log_kt(deep_zeros, deep_ones).sum(0)
    share = _share(own, children)
    mixed = share * (ones + 0.5) / (zeros + ones + 1) + (1 - share) * (deep_ones + 0.5) / (deep_zeros + deep_ones + 1)
    weight = np.logaddexp(own, children) - np.log(2)
    row = {"last": [group.column("last")[0].as_py()], "weight": [weight], "zeros": [zeros], "ones": [ones], "share": [share]}
    columns = {k: pa.array(v) for k, v in row.items()} | {"mixed": pa.array([mixed.astype(np.float32).ravel()])}
    return pa.table(columns)


def _byte_logs(one: np.ndarray) -> np.ndarray:
    """log10 probability of each of 256 bytes from the probability of a one at each node."""
    total = np.zeros((len(one), 1))
    for level in range(8):
        p = one[:, 1 << level : 2 << level]
        total = np.stack([total + np.log10(1 - p), total + np.log10(p)], axis=-1).reshape(len(one), -1)
    return total


def _score(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray, trained: np.ndarray, code: np.ndarray, between: np.ndarray
) -> Iterator[pa.RecordBatch]:
    trained, code = np.concatenate([trained, [0]]), np.concatenate([code, [0.0]])
    frequent = np.concatenate([frequent, [np.iinfo(np.int64).max]])
    for batch in batches:
        for b in word_blocks(batch.column("text"), lower=True):
            rows = len(b.bounds) - 1
            row = np.concatenate([np.repeat(np.arange(rows), np.diff(b.bounds)), np.arange(rows)])
            keys = np.concatenate([b.hash, np.full(rows, _END_TOKEN)]).view(np.int64)
            found, _, at = distinct(keys)
            place = np.searchsorted(frequent, found)
            known = (frequent[place] == found) & (place < len(frequent) - 1)
            count = np.where(known, trained[place], 0)
            base = np.bincount(row, np.where(known, np.log10(count + 0.5), 0)[at], rows)
            rare = np.flatnonzero(~known[at])
            rare = rare[np.argsort(row[rare], kind="stable")]
            bounds = np.searchsorted(row[rare], np.arange(rows + 1)).astype(np.int32)
            runs, begin = _runs(b.data, b.offsets)
            score = np.add.reduceat(between[runs].astype(float), begin[:-1]) + np.bincount(row, np.where(known, code[place], 0)[at], rows)
            source = batch.slice(b.first, rows)
            columns = [
                source.column("id"), source.column("train"), pa.array(np.bincount(row, minlength=rows)),
                pa.array(np.bincount(row, (count > 0)[at], rows).astype(np.int64)), pa.array(base), pa.array(score),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[rare])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "train", "n_tokens", "n_known", "base", "score", "rare"])
