"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest

from pedalflow.llm import hard_negatives as H

SCHEMA = "ids long, labels long, x array<long>"


def every_pair(rows, anchors, positives, negatives):
    found = []
    for anchor, label, x in anchors:
        scored = sorted((-int(np.dot(x, v)), i, other == label) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("seed, most", [(0, 8192), (1, 50), (2, 7)])
def test_equals_every_pair(spark, monkeypatch, seed, most):
    monkeypatch.setattr(H, "BLOCK_ROWS", most)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", most // 3)
    rng = np.random.default_rng(seed)
    labels = rng.choice(4, 300, p=[0.6, 0.2, 0.15, 0.05])
    x = np.floor(rng.normal(size=(300, 19)) * 3 + labels[:, None]).astype(int)
    x[50:90] = x[50]  # many equal scores
    rows = [(int(i), int(label), [int(v) for v in r]) for i, (label, r) in enumerate(zip(labels, x))]
    anchors = rows[::10]
    got = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(anchors, SCHEMA), 3, 4)
    expected = every_pair(rows, anchors, 3, 4)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 100


def test_search_drops_candidates_before_all_dimensions_are_read():
    rng = np.random.default_rng(4)
    columns = rng.integers(-5, 6, (64, 2000)) * np.where(np.arange(64) < 8, 40, 1)[:, None]
    anchor = np.where(np.arange(64) < 8, 40, 1)
    left = []

    def watched(low, high):
        keep = H.best(5)(low, high)
        left.append(keep.sum())
        return keep

    at, scores = H.search(columns, columns.min(axis=1), columns.max(axis=1), anchor, np.ones(2000, bool), watched)
    assert left[0] < 100
    assert sorted(scores)[-5:] == sorted(anchor @ columns)[-5:]


def test_no_anchors_one_label_and_scores_of_zero(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    one, two, three = (0, 1, [1, 0]), (1, 1, [0, 1]), (2, 2, [0, 5])
    assert H.mine_hard_negatives(frame(one, two), frame(one)).count() == 0
    assert H.mine_hard_negatives(frame(one, two, three), frame(one).where("ids < 0")).count() == 0
    # The positive scores zero, so that only a negative of zero is in its window.
    assert [tuple(r) for r in H.mine_hard_negatives(frame(one, two, three), frame(one)).collect()] == [(0, 1, 1, 2, 0, 0)]


def test_odd_rows_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.5], 2), (1, [0.25, 0.0], 1), (2, [0.5, 0.0], 2), (3, None, 1), (4, [nan, 1.0], 1), (5, [0.5, None], 1),
            (6, [0.25, 0.0], None), (None, [0.25, 0.0], 1), (7, [0.25], 1)]
    found = H.embedding_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(r) for r in found] == [(0, 2, 1, 1, 32768, 16384)]
