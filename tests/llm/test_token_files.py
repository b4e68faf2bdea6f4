import numpy as np

from marquee.llm.token_files import count_tokens


def test_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    files = {"a": rng.integers(0, 9, 5000), "b": np.full(40, 3), "c": np.array([7, 7, 1]), "d": np.zeros(0, int), "e": np.full(90, 7)}
    expected = set()
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(ids.astype("<u2").tobytes() + b"x")
        start = 0
        for document, end in enumerate(np.flatnonzero(ids == 7)):
            expected.add((name, document, start, end - start, True))
            start = end + 1
        if start < len(ids):
            expected.add((name, int((ids == 7).sum()), start, len(ids) - start, False))
    found = count_tokens(spark, str(tmp_path), end_id=7, id_bytes=2, block_bytes=63).collect()
    assert {(r["file"][-5], *r[1:]) for r in found} == expected and len(found) == len(expected)
