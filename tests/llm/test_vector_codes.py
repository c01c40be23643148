"""Codes of vectors against a search over all entries."""

from __future__ import annotations

import numpy as np
import pytest
from kassa.llm import vector_codes


def brute_force(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((vectors[:, None] - book[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


@pytest.mark.parametrize("spread", [2, 1000])
def test_nearest_entries_equal_brute_force(spread):
    pick = np.random.default_rng(spread)
    vectors, book = pick.integers(-spread, spread, (3000, 4)), pick.integers(-spread, spread, (16, 4))
    for found, want in zip(vector_codes.nearest(vectors, book), brute_force(vectors, book), strict=True):
        assert (found == want).all()


def test_codebooks_equal_rounds_over_all_vectors(spark):
    pick = np.random.default_rng(5)
    values = pick.normal(size=(200, 8)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(1000, None, "x"), (1001, [1.0, None] * 4, "x"), (1002, [float("nan")] * 8, "x"), (1003, [float("inf")] * 8, None), (1004, [1.0], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(5)
    books, coded = vector_codes.compress(table, parts=2, entries=4, rounds=3)
    found = {r.item.vec_id: (r.code, r.error) for r in coded.collect()}

    cut = np.floor(values.astype(np.float64) * 4096).astype(np.int64).reshape(200, 2, 4)
    want = cut[:4].transpose(1, 0, 2).copy()
    for _ in range(3):
        for part in range(2):
            code, _ = brute_force(cut[:, part], want[part])
            for entry in set(code):
                own = cut[code == entry, part]
                want[part, entry] = own.sum(0) // len(own)
    assert books == want.tolist()
    (first, near), (second, far) = (brute_force(cut[:, part], want[part]) for part in range(2))
    assert found.pop(1004) == (None, None)
    assert found == {i: (bytearray([first[i], second[i]]), near[i] + far[i]) for i in range(200)}


def test_an_empty_table_has_no_codes(spark):
    books, coded = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == []
