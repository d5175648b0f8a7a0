"""Divergence of sources against counts of single words in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from revdesk.llm import source_divergence as module
from revdesk.llm.source_divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, place int"


def _rows():
    """Made-up texts of words of all lengths; some sources have no terms."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aBcdé号", k=k)) for k in [1, 2, 3, 7, 8, 9, 12, 15, 16, 17, 20, 33, 70] * 6]
    vocabulary += ["abcdefgh", "abcdefghi", "ABCDEFGH", "a" * 16, "a" * 17]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["x", "y", "é", None])
        words = rng.choices(vocabulary, k=rng.randrange(12)) + rng.choices(vocabulary[: 9 + 9 * len(source or "")], k=4)
        rows.append((i, "".join(w + rng.choice([" ", "1", "_", "\n"]) for w in words), lang, source, "x", 1))
    rows += [(500, None, "en", "empty"), (501, "1 2", "fr", "only"), (502, "a b", "it", "p"), (502, "a b", "it", "q"), (503, "号" * 40_000, "en", "x")]
    return [(*r, "x", 1)[:6] for r in rows]


def _expected(rows, least):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(group):
            n = sum(group[t] for t in kept)
            return {t: 1 + 10**9 * (group[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        f = lambda x, y: (x - y) ** 2 // (x + y)
        for s in names:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_divergence_equals_plain_counts(spark, block_bytes):
    rows = _rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), block_bytes=block_bytes).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(rows, 10)
    assert {r.part for r in got} == {"pair", "term"}


def test_shares_stay_exact_for_large_counts(spark):
    import numpy as np
    import pyarrow as pa

    counts = [[10**13, 7], [3, 10**12 + 1]]
    sizes = [10**13 + 3, 10**12 + 8]
    entries = pa.array([[{"place": s, "count": counts[s][t]} for s in (0, 1)] for t in (0, 1)], pa.list_(pa.struct([("place", pa.int32()), ("count", pa.int64())])))
    sums = np.zeros((2, 2), np.int64)
    module._add_differences(sums, entries, np.array(sizes), 2)
    p = [[1 + 10**9 * (c + 2) // (n + 4) for c in row] for row, n in zip(counts, sizes)]
    assert sums[0, 1] == sum((a - b) ** 2 // (a + b) for a, b in zip(*p))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
