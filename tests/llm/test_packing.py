import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.packing import Example, Limits, pack_documents, pack_examples, sequences
from marquee.llm.tokens import TOKENIZER_FILE, RecentValues, WordEncoder


def ids_of(values):
    return np.array(values, "<u4").tobytes()


def together(rows):
    """Every document's ids from its pieces, and every sequence's pieces."""
    docs, packed = defaultdict(list), defaultdict(list)
    for row in rows:
        docs[row["doc_id"]].append((row["start"], bytes(row["ids"])))
        packed[row["sequence_id"]].append((row["offset"], row["length"]))
    return {key: b"".join(part for _, part in sorted(parts)) for key, parts in docs.items()}, packed


def test_round_trip_of_documents(docs_of):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = ["It's HERE, isn't it?", None, "", "Σίσυφος ΟΔΟΣ İx é 'ét", "a\tb\x1cc\n\nd", "long words " * 3000,
             "<|endoftext|> inside", "don't <| stop"]
    tokenizer = Tokenizer.from_file(path)
    expected = {i: ids_of(tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for i, text in enumerate(texts)}
    rows = pack_documents(docs_of(enumerate(texts))).collect()
    docs, packed = together(rows)
    assert docs == expected
    for pieces in packed.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and (ends[-1] & (ends[-1] - 1)) == 0
    assert pack_documents(docs_of([])).count() == 0


def test_all_limits_hold_at_once():
    rng = np.random.default_rng(5)
    limits = Limits(tokens=64, segments=4, loss_tokens=24)
    examples = []
    for key in range(700):
        n = int(rng.choice([0, 1, 3, 20, 50, 300]))
        examples.append(Example(key, ids_of(rng.integers(0, 9, n)), n, 0, rng.random(n) < rng.random()))
    seen = defaultdict(list)
    for sequence in sequences(examples, limits):
        needs = np.sum([piece.needs() for piece in sequence], axis=0)
        assert (needs <= [64, 4, 24]).all() and needs[0] & (needs[0] - 1) == 0
        for piece in sequence:
            seen[piece.key].append((piece.start, piece.ids))
    for example in examples:
        assert b"".join(ids for _, ids in sorted(seen.get(example.key, []))) == example.ids


def test_packs_tokenised_examples(spark):
    rows = [(1, ids_of(range(10)), bytes([0] * 5 + [1] * 5)), (2, None, None), (3, ids_of(range(7)), None), (3, ids_of([1]), None)]
    examples = spark.createDataFrame(rows, "doc_id int, ids binary, loss binary")
    found = pack_examples(examples, loss_col="loss", limits=Limits(16, 8, 16)).collect()
    assert sum(r["length"] for r in found) == 18 and {r["doc_id"] for r in found} == {1, 3}


def test_recent_values_stay_bounded():
    made = []
    values = RecentValues(lambda key: made.append(key) or key.encode(), size=10)
    assert [values[str(i % 15)] for i in range(60)] == [str(i % 15).encode() for i in range(60)]
    assert len(values) <= 10


def test_word_by_word_ids_match_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole, fast = Tokenizer.from_file(path), WordEncoder(path)
    latin = [chr(i) for i in range(0x250)] + [chr(i) for i in range(0x2000, 0x2060)]
    odd = ["'s", "'LL", "<|endoftext|>", "l'\u00e9t\u00e9", "e\u0301", "\u03a3", "\u03c3", "\u4e2d", "\u0967", "\ufeff", "\U0001f44d"]
    rng = random.Random(1)
    texts = ["", *latin] + ["".join(rng.choices(latin + odd * 20, k=8)) for _ in range(5000)]
    for text in texts:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == expected, ascii(text)
