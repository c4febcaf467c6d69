import numpy as np

from quarry.functions.hashing import uniform_from_key
from quarry.models.boosting import GROUPS, boost_stumps, samples


def test_stumps_learn_a_step(spark):
    # Invented rows: the target jumps at x = 0.5, the other feature is noise.
    rng = np.random.default_rng(3)
    n = 400
    x = rng.uniform(size=n)
    z = rng.uniform(size=n)
    y = np.where(x > 0.5, 10.0, 0.0) + rng.normal(scale=0.1, size=n)
    rows = [(str(i), float(x[i]), float(z[i]), float(y[i]), 0 if i % 4 == 0 else 1) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, x double, z double, y double, fold int")
    res = boost_stumps(df, "k", ["x", "z"], ["y"], [1e-10, 0.5], n_trees=12, seed=1, min_leaf=10, n_bins=64)
    flat, fast = 0, 1
    assert res.models == [("y", 1e-10), ("y", 0.5)]
    assert res.test_mse[fast] < 0.1 * res.test_mse[flat]
    assert res.train_mse[fast] < res.train_mse[flat]
    # The step lives in x: all of the fast model's error reduction comes from it.
    assert res.influence[fast, 0] > 0 and res.influence[fast, 0] >= 100 * res.influence[fast, 1]


def test_sums_give_the_same_model_as_rows(spark):
    # Invented rows; the plain version boosts row by row on the same groups.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2)).round(2)
    y = np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(scale=0.2, size=300)
    fold = (np.arange(300) % 5 > 0).astype(int)
    df = spark.createDataFrame([(str(i), *x[i].tolist(), float(y[i]), int(fold[i])) for i in range(300)], "k string, a double, b double, y double, fold int")
    res = boost_stumps(df, "k", ["a", "b"], ["y"], [0.1, 1.2], n_trees=15, seed=2, n_bins=8)
    keys = {r.k: int(r.u * GROUPS) for r in df.select("k", uniform_from_key("k", 2, ":bag").alias("u")).collect()}
    group = np.array([keys[str(i)] for i in range(300)])
    train = fold > 0
    bins = np.column_stack([np.searchsorted(np.unique(np.percentile(c[train], np.arange(1, 8) * 12.5)), c, side="left") for c in x.T])
    for m, rate in enumerate([0.1, 1.2]):
        prediction = np.full(300, y[train].mean())
        for chosen in samples(15, 2, 0.5):
            rows = train & np.isin(group, chosen)
            rest, best = y - prediction, None
            for f in range(2):
                for cut in range(8):
                    left = bins[:, f] <= cut
                    if min((rows & left).sum(), (rows & ~left).sum()) >= 10:
                        low, high = rest[rows & left].mean(), rest[rows & ~left].mean()
                        gain = (rows & left).sum() * low ** 2 + (rows & ~left).sum() * high ** 2
                        if best is None or gain > best[0] + 1e-9:
                            best = gain, left, low, high
            prediction += rate * np.where(best[1], best[2], best[3])
        error = (y - prediction) ** 2
        assert np.isclose(res.train_mse[m], error[train].mean()) and np.isclose(res.test_mse[m], error[~train].mean())
