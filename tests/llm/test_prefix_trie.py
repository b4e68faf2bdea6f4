"""All chat turns here are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from marquee.llm import prefix_trie
from marquee.llm.prefix_trie import build_trie, gather_turns

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(chats):
    """Every node from the definition; ``chats`` are ``(id, [(role, text), ...])``."""
    members = defaultdict(list)
    for i, turns in chats:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    rows = set()
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        ends = ",".join(map(str, sorted(i for i, turns in chats if tuple(turns) == node)))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in subtree),
            sum(not any(deeper[:-1] == other for deeper in subtree if deeper) for other in subtree),
            sum((len(members[other]) - 1) * len(re.findall("[^ \t-\r]+", other[-1][1])) for other in subtree if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def trie(spark, chats):
    frame = spark.createDataFrame(
        [(i, turns, 1) for i, turns in chats], "conv_id long, turns array<struct<role:string,text:string>>, path int")
    rows = build_trie(frame)
    assert rows.columns == COLUMNS
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_nodes_match_the_definition(spark, seed, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 16)  # so that ids come in several pieces
    rng = random.Random(seed)
    texts = ["", "yes", "yes and  no", "a\tb\xa0c", "ä" * 300]
    chats = [(i, [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(5))]) for i in range(60)]
    chats += [(i, [("user", "yes")]) for i in range(100, 130)]  # one conversation many times
    assert trie(spark, chats) == sorted(brute_force(chats), key=str)


def test_role_and_text_are_told_apart(spark):
    nodes = trie(spark, [(1, [("ab", "c")]), (2, [("a", "bc")])])
    assert sum(depth == 1 for _, depth, *_ in nodes) == 2


def test_odd_conversations(spark):
    frame = spark.createDataFrame(
        [(None, [("user", "a")]), (5, None), (5, []), (7, [(None, None)]), (8, [("", "")])],
        "conv_id long, turns array<struct<role:string,text:string>>")
    rows = {(r["conv_id"], r["depth"]): r for r in build_trie(frame).collect()}
    assert set(rows) == {(5, 0), (7, 1)}
    assert rows[5, 0]["n_convs"] == 4 and rows[7, 1]["n_convs"] == 2
    assert rows[5, 0]["ends_sha256"] == hashlib.sha256(b"5,5").hexdigest()
    assert build_trie(frame.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame(
        [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, "a", "y"), (2, 0, None, "z")], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(rows).collect()}
    assert found == {1: [("a", ""), ("a", "y"), ("b", "x")], 2: [("", "z")]}


def test_jobs_do_not_grow_with_the_length(spark):
    def jobs(turns):
        group = f"trie-{turns}"
        spark.sparkContext.setJobGroup(group, "count the jobs")
        chats = [(i, [("user", str(at)) for at in range(turns)] + [("user", f"end {i % 2}")]) for i in range(3)]
        assert len(trie(spark, chats)) == turns + 3
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(60) == jobs(5)
