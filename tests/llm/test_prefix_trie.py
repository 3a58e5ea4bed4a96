"""The trie of conversation beginnings against one built from whole conversations.

All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mdengine.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string"
BRANCHES = "conv_id long, base_id long, head long"


@pytest.fixture()
def many_tasks(spark):
    """Conversations that go on over several tasks and batches."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def built_whole(turns, branches) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if conv is not None:
            own[conv].append((role or "", text or ""))
    borrowed = {conv: (base, head) for conv, base, head in branches}
    whole = {}
    for conv, rest in own.items():
        base, head = borrowed.get(conv, (None, 0))
        whole[conv] = own.get(base, [])[:head] + rest[head:]
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[tuple(whole[conv][:depth])].append(conv)
    children = lambda node: [n for n in members if n and n[:-1] == node]
    below = lambda node: [n for n in members if n[:len(node)] == node]
    return {(
        convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children(node)),
        sum(not children(n) for n in below(node)), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
        hashlib.sha256(",".join(str(c) for c in convs if len(whole[c]) == len(node)).encode()).hexdigest(),
    ) for node, convs in members.items()}


def made_up(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    say = lambda: rng.choice(["yes", "no", "é", "", None])
    turns = [(conv, rng.choice([None, 1, 2, 3]), rng.choice(["user", None]), say())
             for conv in range(30) for _ in range(rng.randint(1, 5))]
    turns += [(40, i, "user", f"t{i}") for i in range(60)] + [(41, i, "user", f"t{i}") for i in range(45)]
    turns += [*turns[:3], (None, 1, "user", "lost")]
    branches = [(conv, rng.choice([conv - conv % 5, 40, 99]), rng.randint(0, 6)) for conv in range(0, 30, 2)]
    return turns, branches


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_trie_of_whole_conversations(spark, many_tasks, seed):
    turns, branches = made_up(seed)
    odd = spark.createDataFrame(turns, TURNS).withColumns({n: F.lit(1) for n in ("conv", "place", "hash0", "base", "head")})
    found = [tuple(r) for r in trie.prefix_trie(odd, spark.createDataFrame(branches, BRANCHES)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == built_whole(turns, branches)


def test_without_branches_or_turns(spark):
    turns, _ = made_up(3)
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()} == built_whole(turns, [])
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_with_equal_hashes_are_told_apart(spark, monkeypatch):
    refer, seeds = trie._refer, []

    def careless(turns, seed):
        seeds.append(seed)
        return refer(turns, seed) if seed else turns.withColumns({f"turn{i}": F.length("text").cast("long") for i in (0, 1)})
    monkeypatch.setattr(trie, "_refer", careless)
    turns = [(1, 1, "user", "yes"), (2, 1, "user", "yea"), (3, 1, "user", "yes")]
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()} == built_whole(turns, [])
    assert seeds == [0, 1]
