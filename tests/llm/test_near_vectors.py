from __future__ import annotations

import numpy as np
import pytest

from windward.llm.near_vectors import fit_cells, near_vector_groups
from windward.llm.vectors import unit

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(vectors, least):
    """Links and smallest reachable position of each vector, by comparing all pairs."""
    links = unit(vectors) @ unit(vectors).T >= least
    links &= np.any(vectors, axis=1)[:, None]
    np.fill_diagonal(links, False)
    group = [-1] * len(vectors)
    for i in range(len(vectors)):
        todo = [i] if group[i] < 0 else []
        while todo:
            a = todo.pop()
            group[a] = i
            todo += [b for b in np.flatnonzero(links[a]) if group[b] < 0]
    return links.sum(axis=1).tolist(), group


def scattered(seed, groups, size, spread, dims=64):
    """Random vectors, and groups of ``size`` vectors around some of them."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, dims))
    near = unit(np.repeat(centres, size, axis=0)) + spread * draw.normal(size=(groups * size, dims)) / np.sqrt(dims)
    return np.concatenate([draw.normal(size=(400, dims)), near]).astype(np.float32).astype(float)


def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(vectors)], SCHEMA)


def test_finds_all_links_with_the_full_reach(spark):
    vectors = scattered(1, 12, 25, 0.33)  # cosines around 0.9
    rows = sorted(near_vector_groups(table(spark, vectors), cells=9, reach=0.2237).collect())
    links, groups = by_hand(vectors, 0.9)
    assert sum(links) > 1000 and [r.n_links for r in rows] == links
    assert [r.component_id for r in rows] == groups
    assert [r.kept for r in rows] == [i == g for i, g in enumerate(groups)]


def test_default_reach_loses_few_links_and_adds_none(spark):
    vectors = scattered(2, 30, 20, 0.32)
    rows = sorted(near_vector_groups(table(spark, vectors), cells=20).collect())
    found, links = np.array([r.n_links for r in rows]), np.array(by_hand(vectors, 0.9)[0])
    assert np.all(found <= links) and found.sum() > 0.97 * links.sum()


def test_a_dense_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("windward.llm.near_vectors.vector_links.__defaults__", (40,))
    vectors = scattered(3, 1, 300, 0.1)
    rows = sorted(near_vector_groups(table(spark, vectors), cells=5).collect())
    assert [r.n_links for r in rows] == by_hand(vectors, 0.9)[0]
    assert {r.component_id for r in rows[400:]} == {400}


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (5, [1.0, 0.0], 1), (4, [2.0, 0.1], 1), (4, [2.0, 0.1], 1), (None, [3.0, 0.0, 0.0], 1), (7, [1e-30, 0.0], 2),
        (8, None, 1), (9, [], 1), (10, [0.0, 0.0], 1), (11, [1.0, None], 1), (12, [inf, 0.0], 1), (13, [nan, 1.0], 1), (None, None, None),
        (14, [-1.0, 0.0], 1),
    ]
    data = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "'x' as cell")
    found = {(r.vec_id, r.n_links, r.component_id) for r in near_vector_groups(data).collect()}
    alone = {(i, 0, i) for i in (8, 9, 10, 11, 12, 13, 14, None)}
    assert found == alone | {(5, 4, 4), (4, 4, 4), (None, 4, 4), (7, 4, 4)}
    assert near_vector_groups(data).where("kept").count() == 9
    assert near_vector_groups(data.limit(0)).count() == 0


@pytest.mark.parametrize("cells", [1, 30])
def test_a_dense_group_gets_one_cell(cells):
    sample = unit(scattered(4, 1, 800, 0.1))
    centres = fit_cells(sample, cells)
    assert len(set(np.argmax(sample[400:] @ centres.T, axis=1))) == 1
