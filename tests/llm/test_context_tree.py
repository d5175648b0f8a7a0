"""The language model's scores against a context tree built node by node."""

import math
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from revdesk.llm.context_tree import DEPTH, END_OF_TEXT, score_texts

SPACE = {*range(9, 14), 32, END_OF_TEXT}
# Made-up texts; the last two are scored only.
TRAINING = ["abcab abd abcab", "abd\nabcabcabcabcd  é", "", None, "abcab", "x" * 40]
HELD_OUT = ["abcabd  zq\tabcab", "é abcabcabcabcx"]


def _kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class Tree:
    """Counts of next bytes by context (nearest byte first), and the estimates they give."""

    def __init__(self, depth):
        self.depth, self.counts, self.longer = depth, {}, {}
        self.weight = cache(self.weight)

    def add(self, context, byte):
        for d in range(self.depth + 1):
            self.counts.setdefault(context[:d], Counter())[byte] += 1
            if d:
                self.longer.setdefault(context[: d - 1], set()).add(context[:d])

    def node(self, context, level, byte):
        """Zeros and ones after the first ``level`` bits of ``byte``."""
        out = [0, 0]
        for other, n in self.counts.get(context, {}).items():
            if other >> (8 - level) == byte >> (8 - level):
                out[other >> (7 - level) & 1] += n
        return out

    def weight(self, context, level, prefix):
        own = _kt(*self.node(context, level, prefix << (8 - level)))
        if len(context) == self.depth:
            return own
        return math.log((math.exp(own) + math.exp(self.children(context, level, prefix))) / 2)

    def children(self, context, level, prefix):
        return sum(self.weight(c, level, prefix) for c in self.longer.get(context, ()))

    def share(self, context, level, byte):
        own = _kt(*self.node(context, level, byte))
        return 1 / (1 + math.exp(self.children(context, level, byte >> (8 - level)) - own))

    def one(self, context, level, byte):
        zeros, ones = self.node(context, level, byte)
        return (ones + 0.5) / (zeros + ones + 1)


def _log_of_bits(one, byte):
    return sum(math.log10(p if byte >> (7 - level) & 1 else 1 - p) for level, p in enumerate(one))


def _score(text, runs, words):
    def short(context, level, byte, one_byte, longest):
        first, second = runs.share((), level, byte), runs.share(context[:1], level, byte)
        return first * runs.one((), level, byte) + (1 - first) * (second * one_byte + (1 - second) * longest)

    def after_two(context, byte):
        return _log_of_bits([short(context, level, byte, runs.one(context[:1], level, byte), runs.one(context, level, byte)) for level in range(8)], byte)

    def in_word(context, byte):
        bits = []
        for level in range(8):
            estimate = None
            for d in range(DEPTH, 1, -1):
                if sum(words.node(context[:d], level, byte)):
                    share = 1 if estimate is None else words.share(context[:d], level, byte)
                    estimate = share * words.one(context[:d], level, byte) + (1 - share) * (estimate or 0)
            seen = context[:1] if sum(runs.node(context[:1], level, byte)) else ()
            one_byte = runs.one(seen, level, byte)
            bits.append(short(context, level, byte, one_byte, one_byte if estimate is None else estimate))
        return _log_of_bits(bits, byte)

    total = 0.0
    data = [END_OF_TEXT, END_OF_TEXT, *text.lower().encode(), END_OF_TEXT]
    for i in range(2, len(data)):
        context, byte = (data[i - 1], data[i - 2]), data[i]
        space = math.log10(sum(10 ** after_two(context, s) for s in SPACE))
        if context[0] in SPACE:
            total += after_two(context, byte) if byte in SPACE else math.log10(1 - 10**space)
        elif byte in SPACE:
            total += after_two(context, byte) - space
    return total + sum(in_word(c, b) for word in text.lower().split() for c, b in _word_contexts(word))


def _word_contexts(word):
    data = [32, *word.encode(), 32]
    for i in range(1, len(data)):
        yield tuple([*data[:i][::-1], *[0] * DEPTH][:DEPTH]), data[i]


def test_scores_equal_a_tree_built_node_by_node(spark):
    runs, words = Tree(2), Tree(DEPTH)
    for text in TRAINING:
        data = [END_OF_TEXT, END_OF_TEXT, *(text or "").encode(), END_OF_TEXT]
        for i in range(2, len(data)):
            runs.add((data[i - 1], data[i - 2]), data[i])
        for word in (text or "").split():
            for context, byte in _word_contexts(word):
                words.add(context, byte)
    texts = TRAINING + HELD_OUT
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < len(TRAINING)).collect()}
    assert got == {i: pytest.approx(_score(text or "", runs, words), rel=1e-4) for i, text in enumerate(texts)}
