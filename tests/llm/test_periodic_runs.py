"""Runs of repeated words against a search over all periods."""

import random

from revdesk.llm.periodic_runs import MIN_WORDS, periodic_runs, run_summary


def all_runs(words):
    """(start, length, period) of every run, from comparing the words at every distance."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                stretch = words[start : i + q]
                smallest = not any(q % d == 0 and stretch[d:] == stretch[:-d] for d in range(1, q))
                if length >= max(MIN_WORDS, 3 * q) and smallest:
                    runs.append((start, length, q))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts():
    """Made-up texts of few different words, some with repeated parts, and odd ones."""
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choices("abé" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(1, 30))
            words += part * rng.choice([1, 1, 3, 4, 9]) + part[: rng.randrange(len(part) + 1)]
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    return [*texts, None, "", " \t", "word", "a " * 24, "a " * 23, "x y z " * 20_000, " ".join(map(str, range(50_000)))]


def test_runs_equal_those_of_all_periods(spark):
    texts = _texts()
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(0, texts[0], "en"), (None, texts[1], None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 60_000, 3)] if i == len(texts) - 2 else [] if len(words) > 10_000 else all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert sum(len(r.runs) > 1 for r in got.values()) > 20


def test_summary_names_the_most_repeated_run(spark):
    rows = spark.createDataFrame([(1, "a b " * 12 + "c d " * 12 + "e f g " * 12), (2, None)], "doc_id long, text string")
    one, two = sorted(run_summary(periodic_runs(rows)).collect())
    assert tuple(one)[:6] == (1, 3, 0, 24, 2, 12000)
    assert tuple(two)[:6] == (2, 0, None, None, None, None) and two.runs_sha256 == two.collapsed_sha256
    assert run_summary(periodic_runs(rows.limit(0))).collect() == []
