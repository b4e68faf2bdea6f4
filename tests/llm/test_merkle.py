"""All texts here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from marquee.llm import merkle
from marquee.llm.merkle import copied, layers, siblings, trace_versions

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, arrived string, place int, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, at):
    """The top of a list of nodes, and the siblings of the node at ``at`` on the way there."""
    found = []
    while len(nodes) > 1:
        begin = at // 8 * 8
        found.append((nodes[begin:at], nodes[at + 1 : begin + 8]))
        nodes, at = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], found


def expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r[:5]))):
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = [climb([leaf(r[:5]) for r in groups[lang]], 0)[0] for lang in order]
    found = []
    for k, lang in enumerate(order):
        leaves = [leaf(r[:5]) for r in groups[lang]]
        for i, row in enumerate(groups[lang]):
            path = climb(leaves, i)[1] + climb(tops, k)[1]
            folded = leaf((*row[:4], row[5]))
            for before, after in path:
                folded = h(*before, folded, *after)
            root = climb(tops, 0)[0]
            proof = h(*(d for before, after in path for d in before + after))
            found.append((row[0], leaves[i], tops[k], root, proof, folded, folded == root))
    return sorted(found, key=str)


def traced(spark, rows):
    frame = spark.createDataFrame([(*row, None, "x") for row in rows], SCHEMA)
    result = trace_versions(frame, COLUMNS, received={"text": "arrived"})
    changed = {r["doc_id"]: r["copies"] for r in result.collect() if not r["verified"]}
    assert all(copies for copies in changed.values()) or len(rows) == 1
    return sorted(map(tuple, result.drop("copies").collect()), key=str)


def made_up_rows(n, langs, seed=0):
    rng = random.Random(seed)
    return [
        (i, rng.choice(["a", None]), rng.choice(langs), rng.choice([1, None]), text, rng.choice([text, "changed"]))
        for i in rng.sample(range(n), n) for text in [rng.choice(["ä", "", None, "long " * 500])]
    ]


@pytest.mark.parametrize("n,langs", [(1, ["de"]), (9, ["de"]), (700, ["de", "en", None, "é", ""]), (300, list("abcdefghijklm"))])
def test_versions_match_the_definition(spark, n, langs):
    rows = made_up_rows(n, langs)
    assert traced(spark, rows) == expected(rows)


def test_more_than_one_block(spark):
    rows = [(i, None, "de", None, str(i), str(i // 3 * 3)) for i in range(merkle.BLOCK + 70)] + made_up_rows(20, ["en"])
    assert traced(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None)] * 2 + [(3, "a", "de", 1, "same", "same")] * 10 + [(3, "a", "de", 1, "other", "x")]
    found = traced(spark, rows)
    assert len(found) == len(rows) and sum(row[-1] for row in found) == 12
    frame = spark.createDataFrame([], SCHEMA)
    assert trace_versions(frame, COLUMNS).count() == 0


def test_a_version_shares_all_other_nodes():
    leaves = [h(str(i)) for i in range(100)]
    base = layers(leaves, len(leaves))
    changed = layers([*leaves[:42], "new", *leaves[43:]], len(leaves))
    copies = copied("new", siblings(base, 42))
    for level, (old, new) in enumerate(zip(base[1:], changed[1:])):
        assert [new[i] for i in range(len(new)) if new[i] != old[i]] == [copies[level]]
