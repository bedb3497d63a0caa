"""Hard negatives equal those found by comparing every anchor with every vector."""

from __future__ import annotations

import random

import numpy as np

from jobsift.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<long>, leaf string"


def _plain(rows, every, rules):
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind)
                        for i, kind, other in rows if i != anchor)
        for positive, one, _ in [s for s in scores if s[2] == label][:rules.positives]:
            fit = [s for s in scores if s[2] != label
                   and rules.low * -positive <= 100 * -s[0] <= rules.high * -positive]
            found += [(anchor, one, rank, i, -positive, -score)
                      for rank, (score, i, _) in enumerate(fit[:rules.negatives], 1)]
    return sorted(found)


def _vectors(number, labels, size=6):
    random.seed(number)
    centres = [[random.randint(-60, 60) for _ in range(size)] for _ in range(labels)]
    rows = []
    for i in range(number):
        label = random.randrange(labels)
        near = centres[label if random.random() < 0.7 else random.randrange(labels)]
        rows.append((i, label, [x + random.randint(-9, 9) for x in near]))
    return rows


def test_equals_comparing_all(spark):
    rows = _vectors(900, 4)
    # Many equal vectors: a large leaf, and ties in every score.
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(300)] + [(2000, 1, [0] * 6)]
    given = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)
    found = H.hard_negatives(given, every=10, sample=200, leaf_rows=50)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 10, H.Rules())


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 3]), (2, 2, [2, 2]), (3, 2, [1, 1])]
    odd = [(4, None, [9, 9]), (5, 1, None), (6, 1, [1, None]), (None, 1, [9, 9]), (7, 2, []), (8, 2, [5])]
    given = spark.createDataFrame([(*r, "x") for r in rows + rows[:2] + odd], SCHEMA)
    assert sorted(map(tuple, H.hard_negatives(given).collect())) == _plain(rows, 100, H.Rules())
    assert H.hard_negatives(given.limit(0)).count() == 0
    assert H.hard_negatives(given.where("vec_id = 1")).count() == 0


def test_leaves_left_out_hold_no_answer():
    random.seed(1)
    rows = np.array([r[2] for r in _vectors(2000, 9, 3)], np.float64)
    longest = np.sqrt((rows ** 2).sum(1).max())
    levelled = H._levelled(rows, longest)
    nodes = H.grow(levelled[:500])
    search = H._Search.__new__(H._Search)
    search.nodes = nodes
    search.measure(H._ranges(levelled, nodes))
    leaf = H.leaves_of(levelled, nodes)
    anchors = np.column_stack([rows[:40], np.zeros(40)])
    gaps = H._distances(anchors, levelled)
    near, far = np.full(40, gaps.min() * 1.1), np.full(40, gaps.min() * 1.5)
    who, where = H.meeting(anchors, near, far, nodes)
    visited = set(zip(who.tolist(), where.tolist()))
    inside = {(i, int(leaf[j])) for i, j in zip(*np.nonzero((gaps >= near[0]) & (gaps <= far[0])))}
    assert inside <= visited
    assert len(visited) < 40 * (leaf.max() + 1) / 2
