"""Links and components compared with the full matrix of cosines."""

import numpy as np
import pytest

from wordtide.llm import near_vectors as nv

RNG = np.random.default_rng(11)


def families(count: int, size: int, length: int, noise: float) -> np.ndarray:
    centres = RNG.standard_normal((count, length))
    return (centres[:, None] + noise * RNG.standard_normal((count, size, length))).reshape(-1, length)


def brute_force(ids: list[int], x: np.ndarray, threshold: float) -> dict[int, tuple[int, int]]:
    y = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = y @ y.T >= threshold
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    while True:
        spread = np.where(linked, least, least.max()).min(axis=1)
        if (np.minimum(least, spread) == least).all():
            return dict(zip(ids, zip(linked.sum(axis=1).tolist(), least.tolist(), strict=True), strict=True))
        least = np.minimum(least, spread)


@pytest.mark.parametrize("length", [1, 2, 7, 64])
def test_pairs_of_a_tile_equal_all_cosines(length):
    x = nv.unit(np.vstack([families(40, 5, length, 0.15), families(1, 60, length, 0.05)]))
    for y in (x, x[::-1][:33]):
        i, j = nv.linked_pairs(x, y, 0.95, 4)
        assert sorted(zip(i, j, strict=True)) == sorted(zip(*np.nonzero(x @ y.T >= 0.95), strict=True))


def test_many_tiles_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(nv, "TILE_ENTRIES", 24 * 130)
    monkeypatch.setattr(nv, "BLOCK", 50)
    # Families near the threshold, a large group of near copies, and single vectors.
    x = np.vstack([families(60, 6, 24, 0.22), families(1, 400, 24, 0.1), RNG.standard_normal((300, 24))]).astype(np.float32)
    x[5], x[700], x[900] = x[4], x[4], 3 * x[4]
    x[100:160] = x[100]
    ids = RNG.permutation(len(x)).tolist()
    rows = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<float>, n_links int, place string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vectors(rows.repartition(6)).collect()}
    expected = brute_force(ids, x.astype(float), 0.95)
    assert found == expected and len({c for _, c in found.values()}) < len(x) - 600


def test_odd_rows(spark):
    a, b, far = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [-3.0, 1.0, 0.0]
    rows = [(5, a), (4, b), (4, b), (7, far), (8, None), (9, []), (10, [0.0] * 3), (11, [1.0, None, 1.0]), (12, [float("nan"), 1.0, 1.0]),
            (13, [float("inf"), 1.0, 1.0]), (14, [1.0, 2.0]), (None, a), (15, [x * 1e200 for x in a]), (16, [x * 1e-200 for x in a])]
    found = nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    linked = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found if r.n_links}
    assert linked == {(5, 4, 4, False), (4, 4, 4, True), (15, 4, 4, False), (16, 4, 4, False)}
    assert all(r.component_id == r.vec_id and r.kept for r in found if not r.n_links)


def test_nothing_to_compare(spark):
    schema = "vec_id long, embedding array<float>"
    assert nv.near_vectors(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in nv.near_vectors(spark.createDataFrame([(3, None)], schema)).collect()] == [(3, 0, 3, True)]
