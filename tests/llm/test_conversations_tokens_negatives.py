"""Conversation repair, token files and hard negatives against plain Python, on rows made up here."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import conversations, negatives, tokens
from tests.llm import brute

TURNS = "conv_id long, turn long, role string, text string, edits string"


def repairs(spark, rows):
    frame = spark.createDataFrame([(*r, "other") for r in rows], TURNS)
    found = conversations.summarize_repairs(conversations.repair_conversations(frame)).collect()
    return {r.conv_id: r for r in found}


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit, turns = brute.repaired(tuple(r[1:] for r in rows))
    return cost, audit, hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


def made_up_turns(conversations_, turns, seed):
    """Chat turns made up for the test, with every fault."""
    rng = random.Random(seed)
    return [(c, rng.choice([None, *range(turns)]), rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]),
             rng.choice(["", " \n", None, "Yes.", "Yes.", "And then", f"Number {t}!", f"Why {t}"])) for c in range(conversations_) for t in range(rng.randrange(1, turns))]


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns(150, 12, 3)
    by_key, found = defaultdict(list), repairs(spark, rows)
    for row in rows:
        by_key[row[0]].append(row)
    assert {k: (r.cost, r.audit, r.repaired_sha256) for k, r in found.items()} == {k: expected(v) for k, v in by_key.items()}


@pytest.mark.parametrize("block_rows", [1 << 16, 7])
def test_one_conversation_holds_most_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversations, "_BLOCK_ROWS", block_rows)
    long = [(1, t, "user" if t % 2 or t % 50 == 0 else "assistant", f"Turn {t}.") for t in range(3000) if t % 37]  # made up
    found = repairs(spark, long + [(2, 0, "user", "Hm."), (None, 0, "user", "?"), (None, 1, "assistant", "!")])
    assert (found[2].audit, found[None].audit) == ("KI", "KK")
    edits = found[1].audit
    assert len(edits) - edits.count("I") == len(long) and found[1].gaps == 81
    assert found[1].cost == 3 * edits.count("I") + 3 * edits.count("R") + 4 * edits.count("D")


def test_equal_rows_are_one_power(spark):
    for fault in range(4):
        for count in (1, 2, 3, 21):
            one_by_one = conversations.cheapest_edits([("u", fault, 1)] * count)
            at_once = conversations.cheapest_edits([("u", fault, count)])
            assert (one_by_one[0], "".join(one_by_one[1])) == (at_once[0], "".join(at_once[1]))
    assert repairs(spark, []) == {}


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_return_every_id(spark, scratch, definition, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n a", "a  b  c", "nul \0 byte", "<|endoftext|> is text", "Été\t\tà  la\r\nplage 12,5!", "x " * 200_000]
    texts += ["".join(rng.choice([" ", "  ", "\n", "don't", "É", "abc", "12", ",", "😀", "　"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)] + [(None, "no key"), (10**12, "last"), (10**12, "last one")]
    monkeypatch.setattr(tokens, "BLOCK_TOKENS", 500)
    tokens.write_token_files(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int"), f"{scratch}/a", definition)
    found = sorted(map(tuple, tokens.read_token_files(spark, f"{scratch}/a").collect()), key=lambda r: r[1])
    encoder = tokens.TextEncoder(definition).tokenizer
    want = brute.token_places(rows, lambda text: encoder.encode(text, add_special_tokens=False).ids)
    assert [(k, s, n, bytes(b)) for k, s, n, b in found] == want


def test_no_documents_give_no_tokens(spark, scratch, definition):
    tokens.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/a", definition)
    assert tokens.read_token_files(spark, f"{scratch}/a").collect() == []


def test_ranks_take_as_many_bytes_as_they_need():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = tokens.pack_ranks(ranks)
    assert len(control) == 3 and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1 + 3  # three to fill up
    assert tokens.unpack_ranks(control, data, len(ranks)).tolist() == ranks.tolist()


def test_hard_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 5)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)) * rng.choice([0.2, 1, 5], size=(300, 1))
    vectors[::4] = vectors[0]  # a very common vector
    vectors[5] = 0
    rows = [(i, i % 3 if i % 11 else 7, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [float("nan")] * 6), (403, 1, [float("inf")] * 6), (404, 1, [1.0, None]), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + rows[:20] + odd], "vec_id long, label int, embedding array<double>, rank int")
    found = negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    whole = [(i, kind, np.floor(256 * np.array(v)).astype(int).tolist()) for i, kind, v in rows]
    want = brute.hard_negatives(whole, set(range(0, 300, 10)), 5, 10)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 500
    assert negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_sorted_lists_leave_out_no_close_vector():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 8))
    for bucket in negatives.length_buckets(vectors):
        for cosine in (0.5, 0.9, 0.99):
            one = vectors[7] / np.linalg.norm(vectors[7])
            close = set(bucket.rows[bucket.directions @ one >= cosine].tolist())
            found = bucket.feasible(one, cosine)
            assert close <= set(found.tolist())
            assert cosine < 0.9 or len(found) < len(bucket.rows) / 2
