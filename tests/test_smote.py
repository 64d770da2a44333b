import numpy as np
import pytest

from credrisk.operators.smote import nearest_neighbours, search_boxes, smote
from tests.oracle import plan


def brute_neighbours(x, ids, k=5):
    out = []
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        order = np.lexsort((np.arange(len(x)), ids, d))[:k]
        out.append(set(order.tolist()))
    return out


def made_up(spark, n_neg, n_pos, dim=3, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, 1 if i < n_pos else 0, rng.normal(size=dim).round(3).tolist()) for i in range(n_neg + n_pos)]
    return spark.createDataFrame(rows, "id long, default_flg int, features array<double>")


def test_adds_majority_minus_minority_rows(spark):
    df = made_up(spark, 20, 6)
    out = smote(df, "default_flg", "features", seed=1).toPandas()
    assert len(out) == 40 and out["synthetic"].sum() == 14
    assert (out[out["synthetic"]]["default_flg"] == 1).all() and out[out["synthetic"]]["id"].isna().all()
    again = smote(df.repartition(3), "default_flg", "features", seed=1).toPandas()
    key = lambda p: sorted(tuple(np.round(v, 12)) for v in p[p["synthetic"]]["features"])
    assert key(out) == key(again)


def test_too_few_minority_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        smote(made_up(spark, 20, 5), "default_flg", "features").collect()


def test_synthetic_rows_lie_between_a_row_and_a_near_neighbour(spark):
    df = made_up(spark, 60, 12, seed=4)
    pdf = df.toPandas()
    pos = pdf[pdf["default_flg"] == 1].reset_index(drop=True)
    x = np.stack(pos["features"].to_numpy())
    nbs = brute_neighbours(x, pos["id"].to_numpy())
    out = smote(df, "default_flg", "features", seed=9).toPandas()
    for f in out[out["synthetic"]]["features"]:
        f = np.asarray(f)
        found = False
        for i in range(len(x)):
            for j in nbs[i]:
                d = x[j] - x[i]
                u = float(np.dot(f - x[i], d) / np.dot(d, d)) if np.dot(d, d) > 0 else 0.0
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x[i] + u * d, f, atol=1e-9):
                    found = True
        assert found


@pytest.mark.parametrize("per_box", [10_000, 15])
def test_neighbours_are_exact_across_boxes(spark, per_box):
    rng = np.random.default_rng(7)
    pts = np.hstack([rng.normal(size=(160, 3)).round(1), np.eye(3)[rng.integers(0, 3, 160)]])
    pts[10] = pts[11]
    pts[100:140] = pts[100]  # many equal rows
    rows = [(i, None if i == 5 else int(i // 3), pts[i].tolist()) for i in range(len(pts))]
    df = spark.createDataFrame(rows, "_idx long, id long, features array<double>")
    got = {r["_idx"]: r["nb"] for r in nearest_neighbours(df, 5, rows_per_box=per_box).collect()}
    ids = np.array([2 ** 63 - 1 if r[1] is None else r[1] for r in rows])
    assert len(got) == len(pts)
    for i in range(len(pts)):
        diff = pts - pts[i]
        d = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        d[i] = np.inf
        want = np.lexsort((np.arange(len(pts)), ids, d))[:5].tolist()
        assert got[i] == want, i


def test_a_larger_class_is_searched_to_a_smaller_share(spark):
    shares = []
    for n in (500, 8000):
        rng = np.random.default_rng(3)
        pts = np.hstack([rng.normal(size=(n, 2)), np.eye(4)[rng.integers(0, 4, n)]])
        df = spark.createDataFrame([(i, i, p.tolist()) for i, p in enumerate(pts)],
                                   "_idx long, id long, features array<double>")
        boxed, own = search_boxes(df, 6, 100, n)
        sizes = {r["_box"]: r["count"] for r in boxed.groupBy("_box").count().collect()}
        visited = sum(sizes[box] for r in own.select("others").collect() for box in r["others"])
        shares.append(visited / n ** 2)
    assert shares[1] < shares[0] / 4 and shares[1] < 0.05


def test_stored_new_rows_are_not_drawn_again(spark):
    df = made_up(spark, 30, 8)
    stored, drawn = (smote(df, "default_flg", "features", seed=3, store_new=store) for store in (True, False))
    assert "Join" in plan(drawn) and "Join" not in plan(stored)
    assert sorted(map(str, stored.collect())) == sorted(map(str, drawn.collect()))
