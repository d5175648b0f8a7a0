"""Fingerprints and their groups against plain Python."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from revdesk.llm.simhash import MAX_BITS, fingerprint_keys, linked_prints, nearest_codeword, simhash_groups
from revdesk.operators.components import connected_components


def groups_of(prints, linked):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(prints), 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {p: find(p) for p in prints}


def bits_apart(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_neighbours_have_few_codewords_and_share_one():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    found = np.stack([nearest_codeword(words ^ flip) for flip in [0, *(1 << b for b in range(23))]], axis=1)
    assert {len(set(row)) for row in found.tolist()} == {1, 6}


def test_every_close_pair_has_a_common_key():
    rng = random.Random(2)
    for bits in range(MAX_BITS + 1):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), bits))
            tables = list(fingerprint_keys(np.array([a, b], np.uint64).view(np.int64)))
            stored = {int(k) for keys, own in tables for k in keys[0][own[0]]}
            assert stored & {int(k) for keys, _ in tables for k in keys[1]} - {-1}


@pytest.mark.parametrize("short_list", [32, 2])
def test_links_connect_what_all_pairs_connect(spark, short_list):
    rng, prints = random.Random(3), set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([2, 10, 90])):
            prints.add(at - (1 << 63))
            # Chains lead far from where they began.
            at ^= sum(1 << k for k in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])))
    found = dict(map(tuple, connected_components(linked_prints(spark.createDataFrame([(p,) for p in prints], "print long"), short_list)).collect()))
    assert {p: found.get(p, p) for p in prints} == groups_of(prints, lambda a, b: bits_apart(a, b) <= MAX_BITS)


def test_keys_are_never_broadcast(spark, monkeypatch):
    prints, plans = spark.range(100).selectExpr("xxhash64(id) AS print"), []
    checkpoint = type(prints).checkpoint

    def noted(self, *args):
        out = checkpoint(self, *args)
        plans.append(self._jdf.queryExecution().toString())
        return out

    monkeypatch.setattr(type(prints), "checkpoint", noted)
    linked_prints(prints)
    # A print has about a hundred keys, which the planner's estimate leaves out.
    joins = re.findall(r"(\w+Join) \[key#", "".join(plans))
    assert set(joins) == {"SortMergeJoin"}


def test_documents_and_odd_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(30)]
    texts += [t.upper().replace("É", "é").replace(" ", "\n ") + " end" for t in texts[:10]] + [None, "", " \t", "one", "One", "two words", "x " * 100_000]
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)] + [(5, texts[0], "x"), (5, texts[1], "x"), (None, texts[2], None)]

    def fingerprint(text):
        found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, print string").repartition(3), words=3).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, f"{fingerprint(t):016x}") for i, t, _ in rows)
    prints = {(i, fingerprint(t)) for i, t, _ in rows if i}
    want = groups_of(prints, lambda a, b: a[0] == b[0] or bits_apart(a[1], b[1]) <= MAX_BITS)
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id} == {(p[0], want[p][0]) for p in prints}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
