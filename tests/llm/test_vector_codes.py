"""Vector codes against exhaustive k-means in plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from widecol.llm import vector_codes

rng = np.random.default_rng(12)
SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string, row string"


def exhaustive(vectors: dict, positions: int, entries: int, rounds: int):
    parts = {
        i: [tuple(math.floor(256 * x) for x in v[p::1][:width]) for p in range(0, len(v), width)]
        for i, v in vectors.items()
        for width in [len(v) // positions]
    }
    book = [[parts[i][p] for i in sorted(parts)[:entries]] for p in range(positions)]

    def assign():
        found = {}
        for i, own in parts.items():
            near = [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book[p])) for p, x in enumerate(own)]
            found[i] = (bytes(k for _, k in near), sum(d for d, _ in near))
        return found

    for _ in range(rounds):
        codes = assign()
        for p in range(positions):
            for k in range(len(book[p])):
                held = [parts[i][p] for i in parts if codes[i][0][p] == k]
                if held:
                    book[p][k] = tuple(sum(c) // len(held) for c in zip(*held))
    return assign(), book


@pytest.mark.parametrize("positions, entries, rounds", [(4, 16, 2), (2, 64, 3), (8, 5, 1)])
def test_codes_match_exhaustive_search(spark, positions, entries, rounds):
    """Few different values make many ties; some vectors are equal."""
    vectors = {i: (rng.integers(-9, 9, 8) / 100).astype(np.float32).tolist() for i in range(400)}
    vectors |= {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(400, 700)}
    vectors |= {i: vectors[5] for i in range(700, 900)}
    frame = spark.createDataFrame([(i, v, i % 3, "", "", "") for i, v in vectors.items()], SCHEMA).repartition(3)
    coded, book = vector_codes.compress_vectors(frame, positions=positions, entries=entries, rounds=rounds)
    want, want_book = exhaustive(vectors, positions, entries, rounds)
    assert book.tolist() == [[list(e) for e in part] for part in want_book]
    assert {r["row"]["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == want


def test_unusable_and_other_vectors(spark):
    inf, nan = math.inf, math.nan
    rows = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [3e38, -3e38]), (7, [1.0]), (8, []), (None, [0.5, 1.0])]
    frame = spark.createDataFrame([(i, v, 0, "", "", "") for i, v in rows], SCHEMA)
    coded, book = vector_codes.compress_vectors(frame, positions=2, entries=64)
    got = {r["row"]["vec_id"]: r for r in vector_codes.restore_vectors(coded, book).collect()}
    assert set(got) == {1, 6, 7, None}
    assert got[1]["vector"] == got[None]["vector"] == [0.5, 1.0] and got[1]["error"] == 0
    assert got[6]["vector"] == [vector_codes.LARGEST / 256, -vector_codes.LARGEST / 256]
    assert got[7]["codes"] is None and got[7]["vector"] is None
    assert vector_codes.compress_vectors(frame.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(frame.where("vec_id = 1"), positions=3)


def test_job_adds_up_errors_by_label(spark, scratch_dir):
    rows = [(i, rng.normal(size=32).astype(np.float32).tolist(), None if i % 3 == 0 else i % 3) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = vector_codes.vector_codes_job(spark, scratch_dir).collect()
    want, _ = exhaustive({i: v for i, v, _ in rows}, 16, 64, 2)
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert (bytes.fromhex(r["code"]), r["error"]) == want[r["vec_id"]]
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if labels[i] == labels[r["vec_id"]])
    assert len(got) == 300 and len({r["codebooks_sha256"] for r in got}) == 1
