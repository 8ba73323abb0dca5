"""Hard negatives equal those of a full comparison; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, low string"


def plain_negatives(rows, every, positives=5, negatives=3):
    """Negatives of every ``every``-th id by comparing it with all rows."""
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = max(len(v) for _, v, _ in rows)
    rows = [(i, np.pad(v, (0, size - len(v))), label) for i, v, label in rows]
    out = []
    for a, vector, own in rows:
        if a % every:
            continue
        scored = sorted((-int(vector @ v), i, label) for i, v, label in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == own][:positives]:
            fits = [x for x in scored if x[2] != own and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            out += [(a, p, r + 1, i, -s, -n) for r, (n, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_matches_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 25)
    monkeypatch.setattr(hn, "GROUPS_AT_ONCE", 4)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 20))
    vectors = centres[rnd.integers(0, 12, 600)] + spread * rnd.normal(size=(600, 20))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), int(rnd.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [float("nan")] * 20, 1), (1002, [1.0] * 20, None), (1003, [1.0, None], 1), (1005, [0.5, 2.0], 1), (1010, [], 2)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=16)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)


def test_curve_passes_every_cell_by_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hn.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_tables_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, 1, "x"), (2, [1.0], 2, 1, "x")], SCHEMA)
    assert hn.hard_negatives(frame, F.col("vec_id") == 5).collect() == []
    assert hn.hard_negatives(frame, F.col("vec_id") == 1).collect() == []
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") == 1).collect() == []
