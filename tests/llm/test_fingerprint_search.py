"""Classes of similar fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from usagepulse.llm import near_duplicates
from usagepulse.llm.fingerprints import similar_fingerprints


def written(signatures) -> str:
    return "".join(f"{s:08x}" for s in sorted(signatures))


def by_hand(sets: list[frozenset], threshold: float) -> dict[str, str]:
    """Representatives by merging every two similar sets."""
    names = sorted({written(s): s for s in sets if s}.items())
    held = np.zeros((len(names), 1 + max(max(s) for _, s in names)), np.float32)
    for k, (_, s) in enumerate(names):
        held[k, list(s)] = 1
    shared, size = held @ held.T, held.sum(axis=1)
    alike = shared / (size[:, None] + size - shared) >= threshold - 1e-6
    least = np.arange(len(names))
    while True:
        nearer = np.where(alike, least, len(names)).min(axis=1)
        if (nearer == least).all():
            return {name: names[k][0] for (name, _), k in zip(names, least)}
        least = nearer


def test_classes_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(8)
    sizes = [1, 2, 4, 5, 9, 10, 30]
    sets = [frozenset(draw.sample(range(400), draw.choice(sizes))) for _ in range(150)]
    for source in list(sets):  # made-up edits on both sides of the threshold
        for change in (1, 2, 4):
            kept = draw.sample(sorted(source), max(len(source) - change, 0))
            sets.append(frozenset(kept + draw.sample(range(400, 800), draw.randrange(change + 1))))
    # a large group of near copies
    base = frozenset(range(900, 940))
    sets += [base - {draw.choice(sorted(base))} | {1000 + k} for k in range(400)]
    rows = [(written(s), k) for k, s in enumerate(sets)] + [(None, 0), ("", 1), (written(sets[0]), 2)]
    prints = spark.createDataFrame(rows, "fingerprint string, spot int").repartition(4)
    want = by_hand(sets, 0.8)
    assert 50 < len(set(want.values())) < len(want) - 400
    for block in (near_duplicates.BLOCK, 100):  # in one part, and in pairs of parts
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        got = similar_fingerprints(prints).collect()
        assert len(got) == len(want) and {r.fingerprint: r.representative for r in got} == want


def test_no_fingerprints(spark):
    prints = spark.createDataFrame([(None,), ("",)], "fingerprint string")
    assert similar_fingerprints(prints).count() == 0
