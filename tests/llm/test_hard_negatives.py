"""Hard negatives against a search over all pairs of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardstar.llm.hard_negatives import mined, scores_in_reach, spanning_tree


def by_brute_force(rows, is_anchor):
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for a in rows:
        if is_anchor(a[0]):
            best = sorted((-score(a, b), b[0]) for b in rows if b[1] == a[1] and b[0] != a[0] and len(b[2]) == len(a[2]))[:5]
            others = sorted((-score(a, b), b[0]) for b in rows if b[1] != a[1] and len(b[2]) == len(a[2]))
            for p, positive in best:
                hard = [(n, i) for n, i in others if 80 * -p <= 100 * -n <= 100 * -p][:5]
                out += [(a[0], positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"part_rows": 60, "block_queries": 4}])
def test_equal_to_brute_force(spark, sizes):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 6)) * 40
    rows = [(i, int(i % 3), [int(x) for x in middles[i % 5] + rng.normal(size=6) * 9]) for i in range(500)]
    rows += [(500 + i, i % 2, rows[0][2]) for i in range(150)]  # equal vectors: ties, and a full cell
    rows += [(700, 1, [3, 4]), (701, 1, [4, 4]), (702, 2, [3, 5])]  # another length
    odd = [(800, None, [1] * 6), (810, 1, None), rows[20], rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, values array<long>")
    found = mined(table, F.col("vec_id") % 10 == 0, **sizes).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, lambda i: i % 10 == 0)


def test_empty_and_lonely(spark):
    table = spark.createDataFrame([(10, 1, [5, 5]), (20, 2, [5, 5])], "vec_id long, label int, values array<long>")
    assert mined(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert mined(table, F.col("vec_id") % 10 == 0).collect() == []  # no positives
    assert mined(table, F.lit(False)).collect() == []


def test_tree_spans_all_and_spares_scores():
    rng = np.random.default_rng(1)
    anchors = rng.integers(-50, 50, (30, 4)) + 1000
    tree = list(spanning_tree(anchors))
    assert sorted(node for node, *_ in tree) == list(range(30))
    assert all(np.isclose(edge, np.linalg.norm(anchors[node] - anchors[parent])) for node, parent, edge in tree[1:])
    vectors = rng.integers(-50, 50, (2000, 4))
    scored = 0
    for node, near, scores in scores_in_reach(anchors, vectors, lambda node, low: (True, 80_000, 90_000)):
        all_scores = vectors @ anchors[node]
        assert set(np.flatnonzero((all_scores >= 80_000) & (all_scores <= 90_000))) <= set(near)
        assert (scores == all_scores[near]).all()
        scored += len(near)
    assert scored < 0.5 * 30 * 2000
