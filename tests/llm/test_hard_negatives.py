"""Hard negatives against plain inner products of all pairs."""

import math
import random

from fleetcost.llm import hard_negatives
from fleetcost.llm.hard_negatives import mine_hard_negatives

COLUMNS = "vec_id bigint, embedding array<double>, label int, part int, rank int"


def plain_negatives(rows, every, scale):
    usable = {}
    for i, x, label, *_ in rows:
        if i is not None and label is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            usable[i] = min(usable.get(i, (label, x)), (label, x))
    whole = {i: (label, [math.floor(scale * c) for c in x]) for i, (label, x) in usable.items()}
    result = set()
    for anchor, (label, x) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, (other, y) in whole.items())
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            for rank, (other_score, negative, _) in enumerate(fitting[:3], 1):
                result.add((anchor, positive, rank, negative, -score, -other_score))
    return result


def made_up_rows(seed, count, width=19, spread=0.3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, spread) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(-20, count - 20):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        rows.append((i, [c + rng.gauss(0, spread / 2) for c in centres[rng.choice([label, 0])]], label, 7, 7))
    return rows


def test_equals_plain_scoring_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 9)
    rows = made_up_rows(1, 300)
    rows += [(1000 + k, rows[k % 7][1], k % 2, None, None) for k in range(30)]  # ties
    rows += [rows[3], (rows[5][0], rows[9][1], 2, None, None)]  # repeated ids
    rows += [(None, rows[0][1], 1, 1, 1), (2000, None, 1, 1, 1), (2005, rows[0][1], None, 1, 1), (2010, [1.0, None], 1, 1, 1)]
    rows += [(2015, [float("nan")] * 19, 1, 1, 1), (2020, [float("-inf")], 1, 1, 1), (2025, [], 1, 1, 1), (2030, [0.5] * 11, 0, 1, 1)]
    rows += [(2035, [-900.0] + [0.0] * 18, 3, 1, 1), (2040, [0.0] * 19, 5, 1, 1)]
    result = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), every=5).collect()
    assert {tuple(r) for r in result} == plain_negatives(rows, 5, 256) and len(result) == len(set(result)) > 100


def test_empty_and_single(spark):
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1, 1, 1)], COLUMNS)).count() == 0
