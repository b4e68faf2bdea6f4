"""All texts here are made up for the tests."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.quality_rules import Settings, binomial_tail, choose_cutoffs, judge_quality, text_counts

SCHEMA = "doc_id long, text string, lang string, label int, kept string"


def counted(text):
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    earlier = sum(line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), earlier, len(repeated))


@given(st.lists(st.sampled_from(["a", "B", "b", "ä#", "\xa0", " ", " ", " ", "\n", "\t", "\x0b", "|"]), max_size=80).map("".join))
def test_counts_match_the_definition(text):
    assert text_counts(text.encode()) == counted(text)


@pytest.mark.parametrize("seed", range(5))
def test_counts_of_repeated_runs(seed):
    rng = random.Random(seed)
    text = " ".join(rng.choice("ab") for _ in range(60)) + "\n" + " ".join("abcdefghijkl") * 2
    assert text_counts(text.encode()) == counted(text)


def test_binomial_tail():
    share, n, k = 0.05, 200, 3
    draws = np.random.default_rng(1).binomial(n, share, 400_000)
    assert binomial_tail(n, k, share) == pytest.approx((draws <= k).mean(), rel=0.1)
    assert binomial_tail(90, 0, share) == pytest.approx(0.95**90)
    assert binomial_tail(10**9, 4 * 10**7, share) == 0 and binomial_tail(0, 0, share) == 1


def test_cutoffs_keep_to_the_limit():
    # One rule with two cutoffs: the strict one would reject 40 of 1000 good documents, too near the limit of 5%.
    beyond, good, bad = np.array([[0], [1], [2]]), np.array([960, 38, 2]), np.array([0, 50, 50])
    assert choose_cutoffs(beyond, good, bad, [2], 0.05, 0.01) == ([1], 2, 50)
    assert choose_cutoffs(beyond, good, bad, [2], 0.08, 0.01) == ([2], 40, 100)
    assert choose_cutoffs(beyond, good // 100, bad, [2], 0.05, 0.01) == ([0], 0, 0)


def made_up_docs(spark, n=1000):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        good = i % 3 > 0
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.choice([4, 5, 6]))) + ("" if good else "#*") for _ in range(40)]
        rows.append((i, " ".join(words), "de" if i % 2 else None, int(good), "x"))
    return spark.createDataFrame(rows, SCHEMA)


def test_bad_documents_go_and_good_ones_stay(spark):
    docs = made_up_docs(spark)
    labels = docs.where("doc_id < 900").select("doc_id", "label")
    found = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    assert all(found[i]["kept"] == (i % 3 > 0) for i in range(1000))
    assert found[3]["failed"] == ["symbols"] and found[1]["failed"] == []


def test_odd_rows(spark):
    odd = [(1000, None, "de", None, "x"), (1001, "", "fr", None, "x"), (1002, "# " * 40, "fr", None, "x"), (None, "a " * 9, None, None, "x"),
           (1003, "#word " * 5 + " ".join(map(str, range(30))), "fr", None, "x")]
    docs = made_up_docs(spark, 30).unionByName(spark.createDataFrame(odd * 2, SCHEMA))
    rows = judge_quality(docs, docs.select("doc_id", "label")).collect()
    assert len(rows) == 40
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in rows}
    assert found[1000] == found[1001] == found[None] == found[1002] == (True, False)
    assert found[1003] == (False, True)  # no labelled document in its stratum
    assert found[0] == (False, True)  # too few labelled documents
    assert judge_quality(docs.limit(0), docs.select("doc_id", "label")).count() == 0
    assert judge_quality(docs, docs.select("doc_id", "label").limit(0), settings=Settings()).where("kept").count() == 32
