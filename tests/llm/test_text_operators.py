"""Operators on documents against plain-Python versions, on rows made up here."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import decontamination, quality, repeats, similarity, toxicity
from tests.llm import brute


def made_up_documents(count, seed, long=False):
    """Near copies, exact copies, texts with a shared passage, short and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)] + ["Élan", "ÉLAN", "naïve", "x-1"]
    bases = [[rng.choice(words) for _ in range(n)] for n in (4, 9, 15, 40, 90, 200)]
    passage, rows = [rng.choice(words) for _ in range(60)], []
    for i in range(count):
        kind = rng.random()
        if kind < 0.5:
            text = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif kind < 0.7:
            text = [rng.choice(words) for _ in range(70)] + passage
        else:
            text = [rng.choice(words) for _ in range(rng.randrange(6))]
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(text)))
    rows += [(count, None), (count + 1, ""), (count + 2, " \t\n"), (count + 3, "A"), (count + 4, "a")]
    return rows + ([(count + 5, "long text " * 300_000)] if long else [])


def frame(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, n_words string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_are_found_word_by_word(spark, block_bytes):
    documents = made_up_documents(60, 1)
    items = [(1, " ".join(documents[3][1].split()[:25])), (2, "W1, w2"), (3, ""), (4, None), (5, "a"),
             (10, documents[8][1]), (10, documents[8][1]), (11, "w5 " * 12)]
    documents += [(100, "w1 W2 w1 w2"), (101, "w5 " * 30), (102, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(frame(spark, documents), benchmark, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.hit_spans), sorted(r.hit_items)) for r in found.collect()}
    want = brute.contamination(documents, items)
    assert {k: (v[0], v[1], len(v[2])) for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got[100][2] == ["2"]


def test_no_benchmark_and_no_documents(spark):
    documents, benchmark = frame(spark, [(1, "a b")]), spark.createDataFrame([], "item_id long, text string")
    assert [r.hit_items for r in decontamination.find_benchmark_passages(documents, benchmark).collect()] == [[]]
    assert decontamination.find_benchmark_passages(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("percent, shingle, block_rows", [(80, 5, 10_000), (90, 3, 12)])
def test_similar_groups_lose_no_link(spark, percent, shingle, block_rows):
    rows = made_up_documents(220, percent, long=block_rows > 100)
    got = similarity.group_similar(frame(spark, rows), Fraction(percent, 100), shingle, block_rows=block_rows)
    want = brute.similar_groups(rows, percent, shingle)
    assert sum(component != doc for doc, (_, component) in want.items()) > 30
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_every_query_is_searched_where_others_do_not_ask():
    words = np.arange(24, dtype=np.uint64)
    main, near, far = words[:20], words[2:22], words[4:24]  # only neighbours are similar
    for sets, asks, links in [([main, far, near], [False, True, True], 2), ([near, main], [True, False], 1), ([main, far, near], [True] * 3, 2)]:
        assert len(similarity.spanning_links(sets, np.array(asks), Fraction(8, 10))) == links


def test_similar_sets_have_a_signature_in_common():
    rng, none = np.random.default_rng(4), np.empty(0, np.uint64)
    for size in [*range(5, 60), 300, 2000]:
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        other = one[len(one) // 5:]
        frequent = np.sort(rng.permutation(one)[:size // 2])
        for left_out in (none, frequent, one):
            for fine in (False, True):
                common = np.intersect1d(*(similarity.signatures_of(s, Fraction(8, 10), left_out, fine) for s in (one, other)))
                assert len(common) or len(other) < 0.8 * len(one), size


def test_short_sets_of_frequent_shingles_have_a_fine_signature_in_common():
    rng = np.random.default_rng(5)
    for size in [*range(9, 21)] * 40:
        one = np.unique(rng.integers(0, 2**63, size + 1).astype(np.uint64))
        frequent, other = one[2:], np.delete(one, 1)
        common = np.intersect1d(*(similarity.signatures_of(s, Fraction(9, 10), frequent, fine=True) for s in (one, other)))
        assert len(common), size


def test_outlines_rule_out_no_similar_sets():
    rng = np.random.default_rng(6)
    for size in [*range(5, 140), 1030, 9000, 20_000]:
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        fifth = len(one) // 5
        others = [one[fifth:], rng.integers(0, 2**63, size).astype(np.uint64)]
        sets = [one, *others] if size < 9000 else [one, others[0]]
        links = similarity.possible_links([similarity.outline_of(s) for s in sets], np.array([len(s) for s in sets]), Fraction(8, 10))
        assert {tuple(sorted(map(int, link))) for link in links} >= {(0, 1)}, size
        assert size < 60 or len(links) == 1, size


def test_shared_passages_string_no_texts_together(spark, monkeypatch):
    rng, compared, search = random.Random(7), [], similarity._links_of_clusters
    passages = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(81)]
    rows = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(80)] + [(80, f"{passages[3]} {passages[4]} more")]
    monkeypatch.setattr(similarity, "_links_of_clusters", lambda texts, clusters, *more: (
        compared.extend(clusters.collect()), search(texts, clusters, *more))[1])
    got = similarity.group_similar(frame(spark, rows)).where("doc_id != component_id").collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(80, 3)]
    assert sorted(tuple(r) for r in compared) == [(3, 3), (80, 3)]


def test_group_similar_without_rows(spark):
    assert similarity.group_similar(frame(spark, [(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("keep_first, group_bytes", [(True, 6_000_000), (False, 6_000_000), (True, 1), (False, 1)])
def test_repeated_passages_are_removed_byte_for_byte(spark, keep_first, group_bytes):
    rows = made_up_documents(90, 7)
    got = repeats.remove_repeats(frame(spark, rows), 100, keep_first, group_bytes=group_bytes).collect()
    want = brute.without_repeats(rows, 100, keep_first)
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert any(r.removed for r in got) and {r.n_words for r in got} == {"other"}


def test_repeats_across_the_pieces_of_a_long_text(spark):
    rng = random.Random(2)
    passage, filler = rng.randbytes(150).hex(), rng.randbytes((1 << 19) - 100).hex()
    rows = [(1, filler + passage + "end"), (2, passage)]
    got = {r.doc_id: [(s.start, s.end) for s in r.removed] for r in repeats.remove_repeats(frame(spark, rows), keep_first=False).collect()}
    assert got == {1: [(len(filler), len(filler) + 300)], 2: [(0, 300)]}


def test_text_statistics_and_learned_rules(spark):
    rows = made_up_documents(80, 5) + [(500 + i, f"buy {i} ### now ### {i}\n" * 3) for i in range(40)]
    statistics = quality.text_statistics(frame(spark, rows))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in statistics.collect()}
    assert got == {doc: brute.statistics(text) for doc, text in rows}
    rules = quality.learn_rules(statistics.withColumn("bad", F.col("doc_id") >= 500))
    assert rules and {r.doc_id for r in statistics.where(~quality.keeps(rules)).collect()} == set(range(500, 540))
    assert statistics.where(quality.keeps([])).count() == len(rows)
    assert quality.learn_rules(statistics.withColumn("bad", F.lit(None).cast("boolean")).limit(0)) == []


def test_toxicity_is_learned_and_scored(spark):
    """Insults in these texts are made up for the test."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(40)]
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["Blorfhead", "you snork."])
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, toxic int")
    documents = frame(spark, rows + [(900, None), (901, "")])
    weights = toxicity.fit_toxicity(documents, labels)
    assert len(weights[0]) < 2_000
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, weights).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 95 and scores[900] == scores[901] < 0.5
    assert len(toxicity.fit_toxicity(documents, labels.limit(0))[0]) == 1
