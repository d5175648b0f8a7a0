"""Corpus operators against brute-force versions, exact round trips and held-out labels, on small built tables."""

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revdesk.llm import boosting, leaks, mixing, tokens, training_order, warc_packages
from revdesk.operators.components import connected_components
from revdesk.llm.context_tree import score_texts
from revdesk.llm.near_copies import drop_copies, near_copies
from revdesk.llm.personal_data import find_personal_data
from revdesk.llm.quality_rules import keep_good, quality_rules
from revdesk.llm.separators import document_lengths
from revdesk.llm.site_quality import site_quality
from revdesk.llm.warc_packages import read_packages, write_packages
from revdesk.llm.words import word_blocks

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, n long"


def _documents():
    """Made-up documents: random words, near copies of them, and odd rows; two columns clash with inner names."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(40)]
    for text in texts[:8]:
        for edits in (0, 1, 2, 5, 12):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(words[:50]), " ".join(words[50:])]))
    texts += [None, "", " \n\t", "one", "one", "two words", "x " * 30_000, "$$$ ### " * 40 + "word " * 60]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "c", None]), "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(_documents(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(docs):
    good = (~F.coalesce(F.col("text"), F.lit("")).contains("$$$")).cast("int")
    return docs.select("doc_id", good.alias("quality"))


def _root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def _all_pairs(rows):
    """(n_shingles, component_id, kept) by id, from comparing each two documents."""
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    parent = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((_root(parent, a), _root(parent, b)))
            parent[high] = low
    return {i: (len(s), _root(parent, i), _root(parent, i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("short_list", [32, 2])
def test_near_copies_match_all_pairs(docs, short_list):
    got = {r[0]: tuple(r)[1:] for r in near_copies(docs, words=3, percent=85, short_list=short_list).collect()}
    assert got == _all_pairs(_documents())


def test_copies_are_found_beside_a_longer_document_with_their_text(spark):
    # Made-up words: copies of one text, short documents that share a passage, and one document that holds both.
    text, passage = " ".join(f"t{k}" for k in range(22)), " ".join(f"p{k}" for k in range(12))
    texts = [f"{text} own{k}" for k in range(40)] + [" ".join([passage, *(f"s{k}x{j}" for j in range(6))]) for k in range(60)]
    rows = list(enumerate([*texts, f"{text} {passage}"]))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _all_pairs(rows)


def test_texts_of_one_id_link_their_copies(spark):
    # Made-up texts: one document holds two texts under its id, of which others have copies.
    one, two = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    rows = [(9, one), (9, f"{one} {two}"), (9, two), (1, f"{one} end"), (2, f"{two} end"), (3, f"{one} {two} end"), (4, "other text")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 1, 4: 4, 9: 1}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 400), (400, 500), (7, 7), (None, 3)], "a long, b long"))
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(200)} | {400: 400, 500: 400}


def test_personal_data_places_and_checks(spark):
    # Made-up contact details and numbers.
    texts = ["é a@b.co.uk, x@y", "4111 1111 1111 1111 1.2.3.4.5 256.1.1.1", "+1 (644) 555-7859 DE89 3704 0044 0532 0130 00", None, "", "1" * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(rows).collect()}
    assert got == {0: "email:2:11", 1: "card:0:19,ip:20:27", 2: "phone:0:17,iban:18:45", 3: "", 4: "", 5: ""}


def test_leaks_survive_replaced_words(spark):
    item = "the quick brown fox jumps over a lazy dog while seven small birds sing in tall green trees"
    changed = item.replace("lazy", "tired").replace("seven", "eight").upper()
    rows = [(1, f"before {item}, after"), (2, f"Some text: {changed}."), (3, "the quick brown fox is here and nothing else of it"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None)], "item_id long, text string")
    for part_words in (500_000, 5):
        assert {tuple(r)[:2] for r in leaks.find_leaks(docs, items, part_words=part_words).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in leaks.drop_leaks(docs, items).collect()} == {3, 4, 5}


def test_quality_counts_and_verdicts(docs, labels):
    got = {r.doc_id: r for r in quality_rules(docs, labels).collect()}
    for i, text, *_ in _documents():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {w for w in set(windows) if len(windows) < 2000 and windows.count(w) > 1} or (set(windows) if len(windows) > 2000 else set())
        inside = {k + j for k, w in enumerate(windows) if w in repeated for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert keep_good(docs, labels).columns == docs.columns
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {i for i, r in got.items() if r.kept}


def test_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 2))
    y = (x[:, 0] + 0.2 * np.sin(20 * x[:, 1]) + 0.1 * rng.standard_normal(4000) < 0.5).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000], np.array([-1, 0]))
    assert ((boosting.score_trees(trees, x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.3)], axis=1)
    assert (np.diff(boosting.score_trees(trees, line)) <= 1e-12).all()


def test_site_prior_shrinks_and_every_row_is_judged(docs, labels):
    rows = site_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and 0 < r.source_prior < 1 for r in rows)


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    source = {i: s for i, _, _, s, *_ in _documents()}
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 32 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


@pytest.mark.parametrize("percent", [150, 20])
def test_small_sources_keep_their_share(spark, percent):
    # Made-up texts: three large sources and 300 sources of one short document each.
    rows = [(i, "word " * 500, f"a{i % 3}") for i in range(60)] + [(100 + i, "word " * 60, f"b{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mixing.mix_sources(docs, percent=percent).collect()}
    assert all(r.taken <= 2 * r.size for r in mixed.values())
    small = [r for i, r in mixed.items() if i >= 100]
    assert all(abs(r.taken - r.target) <= 1 for r in small)
    for k in range(3):
        own = [r for i, r in mixed.items() if i < 100 and i % 3 == k]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 256
    kept = mixing.take_mix(docs, percent=percent).where("doc_id >= 100").count() * 60
    assert kept == pytest.approx(sum(r.target for r in small), rel=0.1)


def test_apportionment_keeps_limits(spark):
    shares = spark.createDataFrame([(0, 10.0, 10), (1, 10.4, 11), (2, 0.3, 2), (3, 0.3, 2), (4, 4.0, 4)], "k int, weight double, most int")
    assert {r.k: r.quota for r in mixing.apportion(shares, ["k"], 1, "most").collect()} == {0: 10, 1: 11, 2: 0, 3: 0, 4: 4}


def test_apportionment_goes_to_the_highest_quotients(spark):
    weights = [5.0, 5.0, 5.0, 100.0, 37.5, 2.0, 0.4, 1000.0]
    shares = spark.createDataFrame(list(enumerate(weights)), "k int, weight double")
    seats = sorted((-w / (2 * s + 1), k) for k, w in enumerate(weights) for s in range(300))[: round(sum(weights) / 7)]
    assert {r.k: r.quota for r in mixing.apportion(shares, ["k"], 7.0).collect()} == {k: sum(s[1] == k for s in seats) for k in range(len(weights))}


def test_language_scores(docs):
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    texts = {i: WORD.findall((t or "").lower()) + ["<end>"] for i, t, *_ in _documents()}
    counts = {}
    for i, words in texts.items():
        for w in words if i % 4 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total and rows[i].held_out == (i % 4 == 1)
        assert rows[i].n_known == sum(w in counts for w in words) and rows[i].score < 0
    held_out = [i for i in texts if i % 4 == 1 and len(texts[i]) > 50]
    n_bytes = sum(len(" ".join(texts[i]).encode()) for i in held_out)
    assert -sum(rows[i].score for i in held_out) / math.log10(2) / n_bytes < 4


def test_pages_come_back_from_packages(spark, scratch):
    # Made-up pages; three share a payload.
    pages = spark.createDataFrame([(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "\r\n\r\n" * 5)], "page_id long, url string, html string")
    write_packages(pages.repartition(2), scratch).collect()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_packages(spark, scratch).collect()}
    assert got == {"1": (9, "response", None), "3": (9, "revisit", "1"), "2": (0, "response", None), "4": (0, "revisit", "2"), "5": (20, "response", None)}


def test_training_order_round_trip(docs, spark, scratch):
    ranks = tokens.read_ranks()
    encoder = tokens.encoder(ranks)
    index = training_order.write_training_order(docs, f"{scratch}/order", ranks, sequence_tokens=64, shard_sequences=100)
    slots = sorted(r.slot for r in index.collect())
    assert slots == list(range(len(slots)))
    stored = list(training_order.read_sequences(f"{scratch}/order", 0, len(slots), encoder.end, 64, 100))
    # Taken back from their slots, the sequences give every partition's texts word for word, padded at its end.
    got = np.concatenate([stored[slot] for slot in training_order.permute(np.arange(len(slots)), len(slots), 1)])
    want = []
    for _, part in itertools.groupby(docs.select(F.spark_partition_id(), "text").collect(), lambda r: r[0]):
        ids = [i for _, text in part for i in [*encoder._encoding.encode_ordinary(text or ""), encoder.end]]
        want += ids + [encoder.end] * (-len(ids) % 64)
    assert got.tolist() == want


def test_leaks_with_many_replaced_words_and_short_items(spark):
    # Made-up words; the sixth column's name is one that the search uses inside.
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(3000)]
    items = {i: rng.choices(vocabulary, k=40) for i in range(200)}
    rows = []
    for i, words in items.items():
        changed = [rng.choice(vocabulary) if rng.random() < 0.3 else w for w in words]
        rows.append((i, " ".join(rng.choices(vocabulary, k=rng.randrange(50)) + changed + rng.choices(vocabulary, k=20)), i))
    rows += [(1000 + k, " ".join(rng.choices(vocabulary, k=200)), k) for k in range(100)]
    rows += [(2000, "so What is the answer here", 0), (2001, "what is the", 0), (2002, "what is the answers here", 0), (2003, "x " * 50_000 + "what is the answer here", 0), (None, "what is the answer here", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, of long")
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(500, "What is the answer here?"), (501, "is the"), (502, None)]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()}
    assert sum((i, i) in found for i in items) >= 0.95 * len(items)
    assert found - {(i, i) for i in items} == {(2000, 500), (2003, 500), (None, 500)}
    kept = leaks.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {2001, 2002, *range(1000, 1100)}


def test_mix_keeps_columns_with_any_name(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('word ', 20) AS text", "'s' AS source", "id AS _id", "id AS of", "id AS copies")
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and 60 <= taken.count() <= 90


def test_more_pieces_than_the_encoder_keeps(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_KEPT", 50)
    encoder = tokens.Encoder(tokens.read_ranks())
    texts = [" ".join(f"w{k % 37}x{k}" for k in range(at, at + 200)) for at in (0, 100, 0)]
    # Every kind of white space between and after words.
    spaces = [" ", "  ", "\n", "\r\n\t", "\u00a0", "\u3000 ", " \u2003", "\u2028", "\u1680 ", "\x1c", "\x85 "]
    texts += [f"é{a}it's{b}日本{b}{a}end。{a}" for a in spaces for b in spaces]
    for text in [*texts, *texts[-9:]]:
        (_, ids, _), = encoder.blocks(pa.array([text]))
        assert ids.tolist() == [*encoder._encoding.encode_ordinary(text), encoder.end]


def test_separator_scan_joins_blocks(docs, spark, scratch):
    ranks = tokens.read_ranks()
    end = tokens.encoder(ranks).end
    written = tokens.write_token_files(docs, f"{scratch}/flat", ranks)
    got = document_lengths(spark, f"{scratch}/flat", end, block_tokens=37)
    want = sorted(len(tokens.encoder(ranks)._encoding.encode_ordinary(t or "")) for _, t, *_ in _documents())
    assert sorted(r.n_tokens for r in got.collect()) == want and written.agg(F.sum("n_documents")).first()[0] == len(want)
    os.makedirs(f"{scratch}/open")
    np.array([7, end, end, 8, 9], "<u2").tofile(f"{scratch}/open/a.bin")
    rows = document_lengths(spark, f"{scratch}/open", end, block_tokens=2).orderBy("document").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 1, True), (1, 2, 0, True), (2, 3, 2, False)]


def test_many_small_index_rows_are_read_by_several_tasks(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/many")
    np.arange(4000, dtype="<u2").tofile(f"{scratch}/many/a.bin")
    got = document_lengths(spark, f"{scratch}/many", 3999, block_tokens=10)
    assert [tuple(r)[1:] for r in got.collect()] == [(0, 0, 3999, True)]
    monkeypatch.setattr(warc_packages, "TASK_BYTES", 2000)
    write_packages(spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 9) AS html"), f"{scratch}/packages").collect()
    assert read_packages(spark, f"{scratch}/packages").rdd.getNumPartitions() > 8


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 9)) == list(range(n))


def test_words_keep_rows_apart():
    texts = pa.array(["a b", None, "c", "", " d\n"])
    counts = [int(n) for block in word_blocks(texts, True, block_bytes=2) for n in np.diff(block.bounds)]
    assert counts == [2, 0, 1, 0, 1]


def test_empty_tables(spark, empty, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near_copies(empty), drop_copies(empty), find_personal_data(empty), leaks.find_leaks(empty, items), quality_rules(empty, labels), keep_good(empty, labels)]
    results += [site_quality(empty, labels), mixing.mix_sources(empty), mixing.take_mix(empty), score_texts(empty, F.lit(True))]
    results += [training_order.write_training_order(empty, f"{scratch}/order", tokens.read_ranks())]
    assert [r.count() for r in results] == [0] * len(results)
