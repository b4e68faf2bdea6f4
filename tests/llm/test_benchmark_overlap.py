import random

from marquee.llm.benchmark_overlap import drop_overlap, find_overlap


def test_finds_items_inside_long_documents(spark, docs_of):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([6, 15, 40])))) for i in range(30)]
    noise = lambda n: " ".join(word() for _ in range(n))
    rows = []
    for i, text in items:
        words = text.split()
        rows.append((i, noise(400) + ". " + ", ".join(words).upper() + "! " + noise(400)))
        changed = list(words)
        changed[len(words) // 2] = "changed"
        rows.append((100 + i, noise(50) + " " + " ".join(changed)))
        rows.append((200 + i, noise(20) + " " + " ".join(words[: len(words) // 2])))
    table = spark.createDataFrame([*items, (98, None), (99, "too short"), (0, items[0][1])], "item_id int, text string")
    docs = docs_of([*rows, (900, None), (901, ""), (None, "x " + items[1][1])])

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {
        (i, j) for i, text in [*rows, (None, "x " + items[1][1])] for j, item in items
        if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item))
    }
    found = find_overlap(docs, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    left = drop_overlap(docs, table)
    assert left.schema == docs.schema
    assert left.count() == docs.count() - len({i for i, _ in expected})
    assert find_overlap(docs_of([]), table).count() == 0
    assert find_overlap(docs, table.limit(0)).count() == 0


def test_finds_items_of_a_few_words(spark, docs_of):
    items = [(1, "Mind the gap"), (2, "gap"), (3, "one two three four"), (4, "?!"), (5, None), (6, "the mind gap")]
    docs = docs_of([(1, "Please mind -- the GAP here, mind the gap"), (2, "a gap"), (3, "one two three five four"), (4, "one two three four"), (5, "")])
    found = find_overlap(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (1, 2), (2, 2), (4, 3)]
    assert {r["containment"] for r in found} == {1.0}
