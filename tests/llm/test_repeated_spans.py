import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm.repeated_spans import remove_repeats
from marquee.llm.suffix_array import common_prefixes, suffix_array


def brute_force(texts, length):
    """Removed byte ranges and remaining bytes of every text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return result


@pytest.mark.parametrize("length, shard_bytes, crowd", [(100, 2_000_000, 1000), (100, 5_000, 5), (200, 5_000, 1)])
def test_matches_brute_force(docs_of, monkeypatch, length, shard_bytes, crowd):
    monkeypatch.setattr("marquee.llm.repeated_spans.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("marquee.llm.repeated_spans.CROWD", crowd)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared = [noise(n) for n in (60, 99, 100, 101, 250, 700)]
    texts = [noise(rng.randrange(300)) + rng.choice(shared) + noise(rng.randrange(300)) + rng.choice(shared) for _ in range(60)]
    texts += [None, "", "x" * 500, "ab" * 40, "abc " * 200, shared[3], shared[3], shared[4][:150], texts[0], texts[0], noise(20000)]
    found = {r["doc_id"]: r for r in remove_repeats(docs_of(enumerate(texts)), length=length).collect()}
    for i, expected in enumerate(brute_force(texts, length)):
        runs = found[i]["removed"]
        assert (found[i]["n_bytes"], sum(r["stop"] - r["start"] for r in runs), len(runs), bytes(found[i]["kept"])) == expected, i
    assert remove_repeats(docs_of([])).count() == 0


def test_suffix_array_of_random_bytes():
    rng = np.random.default_rng(0)
    for n in [*range(1, 40), 300, 1000]:
        text = rng.integers(97, 97 + rng.integers(1, 5), n).astype(np.uint8)
        data = text.tobytes()
        suffixes = suffix_array(text, n)
        assert suffixes.tolist() == sorted(range(n), key=lambda i: data[i:])
        previous, common = common_prefixes(text, suffixes)
        for a, b in zip(suffixes, suffixes[1:]):
            equal = next((k for k in range(n) if data[a + k : a + k + 1] != data[b + k : b + k + 1]), n)
            assert previous[b] == a and common[b] == equal
