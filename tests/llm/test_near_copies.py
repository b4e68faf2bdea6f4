import random

import pytest

from marquee.llm.components import components
from marquee.llm.near_copies import drop_near_copies, find_near_copies


def brute_force(rows, width, percent):
    """Smallest linked id of each row, comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {i: (len(s), smallest) for (i, _), s, smallest in zip(rows, sets, label)}


def families(seed):
    """Made-up texts and versions of them with more and more words replaced."""
    rng = random.Random(seed)
    rows, doc_id = [], 100
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 30, 200]))]
        for changes in range(8):
            words = list(base)
            for _ in range(changes * len(base) // 60):
                words[rng.randrange(len(words))] = f"v{rng.randrange(3000)}"
            rows.append((doc_id, " ".join(words).upper() if changes == 1 else " ".join(words)))
            doc_id -= 1
    return rows


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_matches_brute_force(docs_of, width, percent):
    rows = families(width) + [(200, None), (201, ""), (202, " \t"), (203, "one"), (204, "ONE"), (205, "one two")]
    found = find_near_copies(docs_of(rows), width=width, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_family_is_compared_in_blocks(docs_of, monkeypatch):
    monkeypatch.setattr("marquee.llm.near_copies.BLOCK_ROWS", 3)
    rows = families(1)
    found = find_near_copies(docs_of(rows), width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, 3, 85)


def test_one_of_each_group_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(50))
    docs = docs_of([(3, text), (1, text + " more"), (2, text), (None, "other words"), (7, None)])
    left = drop_near_copies(docs)
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} == {1, 7, None}
    assert drop_near_copies(docs_of([])).count() == 0


def test_rows_without_an_id_link_their_near_copies(docs_of):
    words = [f"w{i}" for i in range(100)]
    text = lambda changed: " ".join(f"v{i}" if i < changed else w for i, w in enumerate(words))
    docs = docs_of([(None, text(0)), (None, text(6)), (7, text(12)), (9, "other words")])
    found = find_near_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [
        (0, 7, False), (0, 7, False), (7, 7, True), (9, 9, True)
    ]
    assert sorted(r["doc_id"] for r in drop_near_copies(docs).collect()) == [7, 9]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
