"""Scaling, silhouettes and Ward's tree against plain computation in memory."""

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import clustering as K


def points(spark, x, **more):
    names = [f"x{j}" for j in range(x.shape[1])]
    rows = [(i, *map(float, r), *(int(v[i]) for v in more.values())) for i, r in enumerate(x)]
    schema = ", ".join(["id long", *[f"{c} double" for c in names], *[f"{c} int" for c in more]])
    return spark.createDataFrame(rows, schema), names


def test_partitioning_changes_no_scaled_value(spark):
    x = np.random.default_rng(3).lognormal(3, 2, (900, 2))
    df, cols = points(spark, np.column_stack([x, np.full(900, 7.3)]))
    few, many = (sorted(map(tuple, K.standardize(df.repartition(n), cols).collect())) for n in (3, 7))
    assert few == many
    scaled = np.array(few)[:, 4:]
    assert scaled[:, :2] == pytest.approx((x - x.mean(axis=0)) / x.std(axis=0), rel=1e-9, abs=1e-9)
    assert not scaled[:, 2].any()


def plain_silhouette(x, labels):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    scores = []
    for i, own in enumerate(labels):
        means = {k: distance[i, labels == k].sum() / ((labels == k).sum() - (k == own)) for k in set(labels) if k != own or (labels == k).sum() > 1}
        if own not in means or len(means) < 2:
            scores.append(0.0)
            continue
        a, b = means.pop(own), min(means.values())
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_all_silhouettes_of_one_pass_equal_plain_ones(spark):
    draw = np.random.default_rng(4)
    x = np.round(draw.normal(size=(150, 3)), 1)
    x[:20] = x[0]
    labels = {"a": draw.integers(0, 2, 150), "b": draw.integers(0, 5, 150), "one": np.zeros(150, int)}
    labels["b"][3] = 5  # a cluster of one point
    df, cols = points(spark, x, **labels)
    found = K.silhouettes(df, cols, "id", list(labels), block_rows=40)
    assert found == pytest.approx({name: plain_silhouette(x, own) for name, own in labels.items()})


def plain_ward_heights(x):
    clusters, heights = [(r, 1) for r in x], []
    while len(clusters) > 1:
        means, sizes = np.array([c for c, _ in clusters]), np.array([n for _, n in clusters], float)
        ward = np.sqrt(2 * sizes[:, None] * sizes / (sizes[:, None] + sizes) * ((means[:, None] - means[None]) ** 2).sum(axis=2))
        np.fill_diagonal(ward, np.inf)
        i, j = sorted(np.unravel_index(ward.argmin(), ward.shape))
        heights.append(ward[i, j])
        (b, nb), (a, na) = clusters.pop(j), clusters.pop(i)
        clusters.append(((a * na + b * nb) / (na + nb), na + nb))
    return heights


def test_ward_with_many_equal_points_and_small_blocks(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(60, 2)), np.tile([[0.5, 0.5]], (25, 1)), np.tile([[3.0, -1.0]], (10, 1)), [[40.0, 40.0]]])
    df, cols = points(spark, x)
    monkeypatch.setattr(K._nearest_neighbours, "__defaults__", (12,))
    merges = K.ward_merges(df, cols, "id", finish=20).collect()
    assert [m.height for m in merges] == pytest.approx(plain_ward_heights(x), abs=1e-9)
    assert merges[-1].size == len(x)
    assert sorted(c for m in merges for c in (m.left, m.right)) == list(range(2 * len(x) - 2))


def test_ward_in_cells_of_space_equals_plain_ward(spark, monkeypatch):
    draw = np.random.default_rng(6)
    x = np.concatenate([draw.normal(size=(90, 2)), draw.normal(5, 0.1, (60, 2)), [[300.0, -40.0]]])
    df, cols = points(spark, x)
    made = []
    chain = K._merge_in_cells
    monkeypatch.setattr(K, "_merge_in_cells", lambda *a: made.append(chain(*a)) or made[-1])
    merges = K.ward_merges(df, cols, "id", finish=60, cell_rows=40).collect()
    assert made[0].where("a is not null").count() > 0
    assert [m.height for m in merges] == pytest.approx(plain_ward_heights(x), abs=1e-9)
    assert sorted(c for m in merges for c in (m.left, m.right)) == list(range(2 * len(x) - 2))


def test_search_for_near_clusters_takes_many_visitors_in_slices(monkeypatch):
    x = np.random.default_rng(7).normal(size=(500, 2))
    clusters = pd.DataFrame({"cid": range(500), "size": 1 + np.arange(500) % 3, "a": x[:, 0], "b": x[:, 1]})
    whole = K._closest(clusters, clusters[:40], ["a", "b"])
    root, shapes = np.sqrt, []
    monkeypatch.setattr(K, "BLOCK_ROWS", 64)
    monkeypatch.setattr(K.np, "sqrt", lambda v: shapes.append(v.shape) or root(v))
    sliced = K._closest(clusters, clusters[:40], ["a", "b"])
    assert max(rows for rows, _ in shapes) <= 64
    assert all((p == q).all() for p, q in zip(whole, sliced, strict=True))


def test_silhouettes_copy_points_to_few_large_blocks(spark):
    assert K._blocks(500_000, K._large_block(500_000)) < 32
    draw = np.random.default_rng(8)
    x, labels = draw.normal(size=(700, 2)), draw.integers(0, 3, 700)
    df, cols = points(spark, x, a=labels)
    assert K.silhouettes(df, cols, "id", ["a"])["a"] == pytest.approx(plain_silhouette(x, labels))
