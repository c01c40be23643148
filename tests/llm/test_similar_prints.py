"""Groups of near fingerprints against all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest
from kassa.llm import similar_prints


def joined(prints: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest id that links lead to, by comparing all pairs."""
    first = {i: i for i in prints}

    def root(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                first[high] = low
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("part_rows", [16, 2048])
def test_links_join_the_same_prints_as_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(similar_prints, "PART_ROWS", part_rows)
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(6)]
    # One centre has most of the fingerprints, and only few bits vary there.
    found = {centres[0] ^ sum(1 << b for b in pick.sample(range(0, 64, 4), pick.randint(0, 7))) for _ in range(300)}
    found |= {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(20)}
    prints = dict(enumerate(sorted(found)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = similar_prints.links(spark.createDataFrame(signed, "id long, fingerprint long")).collect()
    reached = {i: i for i in prints}
    for _ in range(len(prints)):
        before = dict(reached)
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
        if before == reached:
            break
    assert reached == joined(prints, 3)


def test_odd_texts_and_ids(spark):
    rows = [(5, "A b c d e", "x"), (3, "a B\tc\nd  e", "x"), (9, None, "x"), (8, " ", "x"), (None, "", "x"), (7, "one", None), (7, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((str(r.doc_id), r.component_id, r.fingerprint == 0) for r in similar_prints.group_similar(docs).collect())
    assert found == [("3", 3, False), ("5", 3, False), ("7", 7, False), ("7", 7, False), ("8", 8, True), ("9", 8, True), ("None", 8, True)]
    assert similar_prints.group_similar(docs.limit(0)).collect() == []
