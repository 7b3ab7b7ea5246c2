"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest

from libvault.llm.hard_negatives import Queries, build_tree, mine_hard_negatives, tile_order

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string"


def brute_force(rows, anchors):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows
             if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, vector, label in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, v, l in whole)
        for best, positive, l in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best][:5]
            out += [(a, positive, k + 1, i, -best, -score) for k, (score, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block_anchors", [8192, 30])
def test_equals_brute_force(spark, block_anchors):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(4, 6))
    rows = [(i, (centre[i % 4] + rng.normal(size=6)).tolist(), int(rng.integers(3))) for i in range(700)]
    rows += [(1000 + i, rows[10][1], i % 2) for i in range(90)]
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 6, 1),
             (2030, [float("inf")] + [0.0] * 5, 1), (2040, [1.0] * 6, None), (2050, [3.0], 2), (2060, [], 2),
             (2070, [4e5] * 6, 0), (2080, [5e5] * 6, 0), (2090, [3.9e5] * 6, 1)]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(5)
    anchors = table.filter("vec_id % 10 = 0").select("vec_id", "rank")
    got = mine_hard_negatives(table, anchors, block_anchors=block_anchors)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", "")], SCHEMA)
    assert mine_hard_negatives(one, one).count() == 0 == mine_hard_negatives(one, empty).count()


def test_repeated_anchor_is_searched_once(spark):
    rows = [(1, [1.0], 1), (1, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2)]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    got = mine_hard_negatives(table, table.filter("vec_id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 256 * 230)]


def test_search_opens_few_boxes_of_separate_groups():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(6400, 3)) + 100 * np.eye(3)[np.arange(6400) % 3]).round().astype(np.int64)
    labels = np.arange(6400) % 2
    order = tile_order(labels, vectors)
    leaves = [(order[i:i + 64], labels[order[i:i + 64]], vectors[order[i:i + 64]]) for i in range(0, 6400, 64)]
    queries, opened = Queries(np.array([0]), labels[:1], vectors[:1], True, 5), []
    look = queries._look_into
    queries._look_into = lambda leaf, active: (opened.append(leaf), look(leaf, active))
    queries.start()
    queries.search(build_tree(leaves))
    assert 0 < len(opened) < 25
