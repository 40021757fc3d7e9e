"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import random

import pytest

from postventa.llm.hard_negatives import hard_negatives

FIELDS = "vec_id long, embedding array<double>, label int, score string"


def all_hard_negatives(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 5) -> list[tuple]:
    whole = [(i, [int(256 * x // 1) for x in v], label) for i, v, label, _ in rows]
    result = []
    for own, v, label in {i: (i, v, label) for i, v, label in whole if i in anchors}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for i, w, other in whole if i != own)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            result += [(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize(("size", "spread"), [(3, 1.0), (20, 0.3), (20, 1e6)])
def test_hard_negatives_are_those_of_all_pairs(spark, size, spread):
    rng = random.Random(size)
    centres = [[rng.gauss(0, spread) for _ in range(size)] for _ in range(4)]
    rows = []
    for number in range(300):
        centre = rng.choice(centres)
        rows.append((number, [c + rng.gauss(0, spread / 4) for c in centre], rng.randrange(3), "x"))
    rows += [(300 + i, rows[i % 5][1], i % 3, "x") for i in range(40)]  # many equal vectors
    anchors = {0, 1, 2, 17, 44, 301}
    table = spark.createDataFrame(rows, FIELDS).repartition(3)
    found = hard_negatives(table, table.filter(table.vec_id.isin(anchors)))
    assert sorted(map(tuple, found.collect())) == all_hard_negatives(rows, anchors) != []


def test_scores_beyond_exact_floats_stay_exact(spark):
    rows = [(i, [1e5 + i / 300, 2e5 - i / 170, float(i)], i % 2, None) for i in range(40)]
    table = spark.createDataFrame(rows, FIELDS)
    assert sorted(map(tuple, hard_negatives(table, table.filter("vec_id = 0")).collect())) == all_hard_negatives(rows, {0})


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1, "a"), (1, [1.0, 0.1], 1, "a"), (2, [0.9, 0.0], 2, "a"), (3, [2.0, 0.0], 2, "a")]
    bad = [(4, None, 1), (5, [1.0, None], 1), (6, [nan, 1.0], 2), (7, [inf, 1.0], 2), (8, [0.9, 0.0], None), (None, [0.9, 0.0], 2)]
    other = [(9, [0.9], 2), (10, [], 2), (11, [0.9, 0.0, 0.0], 2)]
    table = spark.createDataFrame(good + [(*row, None) for row in bad + other], FIELDS)
    found = hard_negatives(table, table)
    assert [tuple(r) for r in found.filter("anchor_id = 0").collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert {r.anchor_id for r in found.collect()} <= {0, 1, 2, 3}
    assert hard_negatives(table, table.limit(0)).count() == hard_negatives(table.limit(0), table).count() == 0
