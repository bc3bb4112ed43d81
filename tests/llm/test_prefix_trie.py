"""The prefix trie on small conversations built here, compared with plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from journey_credit.llm import running
from journey_credit.llm.prefix_trie import prefix_trie, trie_digests
from journey_credit.llm.running import distances_to_end, running_sums

TURNS = "conv_id long, turn long, role string, text string, id string, depth string, tokens string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turns_of(spark, conversations):
    """Conversations as lists of (role, text), with three columns whose names the operator uses itself."""
    rows = [(c, i, *turn, "x", "y", "z") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def expected(conversations, size=len):
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[b] for b in children[path]) or 1
        saved[path] = sum(saved[b] for b in children[path]) + (len(members[path]) - 1) * (size(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p])
                  for p, m in members.items())


def nodes_of(trie):
    return sorted(tuple(-1 if x is None else x for x in r) for r in trie.nodes.select(COLUMNS).collect())


def made_up_conversations(n, longest):
    """Made-up turns from few words, so that many conversations begin alike."""
    rng = random.Random(n)
    pick = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "", None]))
    return {c: [pick() for _ in range(1 + int(longest * rng.random() ** 4))] for c in range(n)}


@pytest.mark.parametrize("one_task", [0, 20_000])
def test_nodes_match_brute_force(spark, monkeypatch, one_task):
    monkeypatch.setattr(running, "ONE_TASK", max(one_task, 3))
    conversations = made_up_conversations(150, 40)
    assert nodes_of(prefix_trie(turns_of(spark, conversations))) == expected(conversations)


def test_one_long_conversation_many_children_and_other_lengths(spark):
    conversations = {0: [("user", "x")] * 700} | {c: [("user", "x"), ("user", f"{c} z")] for c in range(1, 500)}
    trie = prefix_trie(turns_of(spark, conversations), tokens=F.size(F.split("text", " ")))
    assert nodes_of(trie) == expected(conversations, lambda text: len(text.split(" ")))


def test_conversations_without_turns_repeated_rows_and_null_ids(spark):
    one = {5: [("user", "hi"), ("assistant", None)]}
    turns = turns_of(spark, one)
    odd = turns.unionAll(turns).withColumn("turn", F.lit(None).cast("long")).unionAll(
        turns.withColumn("conv_id", F.lit(None).cast("long")))
    listed = spark.createDataFrame([(3,), (5,), (None,), (3,)], "conv_id long")
    trie = {(r.conv_id, r.depth): r for r in trie_digests(odd, listed).collect()}
    assert sorted(trie) == [(3, 0), (5, 1), (5, 2), (5, 3), (5, 4)]
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert [trie[k].ends_sha256 for k in sorted(trie)] == [digest("3"), *[digest("")] * 3, digest("5")]
    assert trie[3, 0].n_convs == 2 and trie[5, 1].parent_conv_id == 3


def test_no_conversations(spark):
    none = turns_of(spark, {1: [("user", "x")]}).limit(0)
    assert trie_digests(none).count() == 0
    only_root = trie_digests(none, spark.createDataFrame([(8,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_leaves) for r in only_root] == [(8, 0, None, 1)]


def test_running_sums_over_a_frequent_key(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(-9, 9)) for i in range(3000)]
    got = {r.i: r for r in running_sums(spark.createDataFrame(rows, "k long, i long, v long").repartition(7), ["k"], ["i"], ["v"]).collect()}
    total, place = defaultdict(int), defaultdict(int)
    for row, (k, i, v) in enumerate(sorted(rows)):
        place[k] += 1
        assert (got[i].row, got[i].place, got[i].v_before, got[i].v_sum) == (row, place[k], total[k], total[k] + v)
        total[k] += v


def test_distances_in_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr(running, "ONE_TASK", 50)
    order = random.Random(2).sample(range(2000), 2000)
    links = spark.createDataFrame([(a, b, 1) for a, b in zip(order, order[1:], strict=False)], "item long, next long, steps long")
    got = {r.item: r.steps for r in distances_to_end(links, order[-1]).collect()}
    assert got == {item: 1999 - i for i, item in enumerate(order)}
