"""Boosted trees: planted signals, several tasks, and what is saved."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import boosting as B
from tillroll.operators import together


@pytest.fixture(scope="module")
def rows(spark):
    x = spark.range(4000, numPartitions=3).select("id", *[F.rand(i).alias(f"x{i}") for i in range(5)])
    odd = (F.col("x0") > 0.5) != (F.col("x1") > 0.3)
    return x.withColumns({"label": odd.cast("int"), "spend": 10 * F.col("x2") + F.when(odd, 5.0).otherwise(0.0)}).checkpoint()


def test_trees_learn_what_no_single_column_shows(rows):
    columns = [f"x{i}" for i in range(5)]
    model = B.fit(rows.filter("id % 4 > 0"), columns, "label", B.Settings(trees=30, rate=0.3, depth=3), binary=True)
    held = model.predict(rows.filter("id % 4 = 0"), ["id", "label"], "p").toPandas()
    assert held.p.between(0, 1).all() and ((held.p > 0.5) == (held.label == 1)).mean() > 0.97
    assert model.importances[:2].sum() > 0.9 and abs(model.importances.sum() - 1) < 1e-9
    spend = B.fit(rows, columns, "spend", B.Settings(trees=60, rate=0.3, depth=4), binary=False)
    both = spend.predict(rows, ["spend"]).toPandas()
    assert np.sqrt(((both.spend - both.prediction) ** 2).mean()) < 0.4


def test_several_tasks_grow_the_same_trees(rows, monkeypatch):
    settings, columns = B.Settings(trees=5, depth=3), ["x0", "x1", "x2"]
    alone = B.fit(rows, columns, "spend", settings, binary=False)
    monkeypatch.setattr(together, "TASK_ROWS", 1500)
    shared = B.fit(rows, columns, "spend", settings, binary=False)
    assert (alone.split == shared.split).all() and np.allclose(alone.value, shared.value)


def test_one_leaf_is_the_mean_and_first_trees_are_a_model(spark, rows):
    few = spark.createDataFrame([(None, 3.0), (1.0, 5.0), (2.0, None)], "x double, y double")
    model = B.fit(few, ["x"], "y", B.Settings(trees=3, child_weight=9), binary=False)
    assert model.margins(np.array([[0.0], [1.0]])).tolist() == [4.0, 4.0]
    longer = B.fit(rows, ["x0", "x2"], "spend", B.Settings(trees=8, depth=2), binary=False)
    shorter = B.fit(rows, ["x0", "x2"], "spend", B.Settings(trees=3, depth=2), binary=False)
    x = np.random.default_rng(1).random((50, 2))
    assert np.allclose(longer.first(3).margins(x), shorter.margins(x))


def test_a_saved_model_predicts_the_same(spark, rows, tmp_path):
    model = B.fit(rows, ["x0", "x1"], "label", B.Settings(trees=4, depth=2), binary=True)
    model.save(spark, str(tmp_path / "model"))
    x = np.random.default_rng(1).random((50, 2))
    assert (B.BoostedTrees.load(spark, str(tmp_path / "model")).margins(x) == model.margins(x)).all()


def test_forests_average_their_trees(rows):
    columns = [f"x{i}" for i in range(5)]
    forest = B.fit(rows.filter("id % 4 > 0"), columns, "label", B.Settings(trees=40, depth=6, columns=3, forest=True), binary=True)
    held = forest.predict(rows.filter("id % 4 = 0"), ["label"], "p").toPandas()
    assert held.p.between(0, 1).all() and ((held.p > 0.5) == (held.label == 1)).mean() > 0.95
    x = np.random.default_rng(1).random((20, 5))
    assert np.allclose(list(forest.steps(x))[10], forest.first(10).margins(x))


@pytest.mark.parametrize("binary", [True, False])
def test_trees_do_not_depend_on_the_order_of_rows(binary):
    r = np.random.default_rng(5)
    bins = r.integers(0, 40, (6000, 5)).astype(np.uint8)
    # Two equal columns: which one splits a node must not hang on rounding.
    bins[:, 3] = bins[:, 1]
    y = (bins[:, 1] * bins[:, 2] > 300).astype(float) if binary else bins[:, 1] / 7 + r.random(6000)
    grown = [B._grow(bins[order], y[order], [np.arange(39.0)] * 5, binary, B.Settings(trees=12, depth=6), lambda part: part) for order in (np.arange(6000), r.permutation(6000))]
    assert (grown[0][1] == grown[1][1]).all() and (grown[0][2] == grown[1][2]).all() and not (grown[0][1] == 3).any()


def test_equal_rows_are_gone_through_once(spark, monkeypatch):
    x = spark.range(3000).select((F.col("id") % 3).alias("a"), (F.col("id") % 5).alias("b"), (F.col("id") % 7 < 3).cast("int").alias("label"))
    # One row at a time, in any order, gives the same trees as all equal ones at once.
    seen, solve = [], B.solve
    monkeypatch.setattr(B, "solve", lambda rows, n, *rest, **more: seen.append(n) or solve(rows, n, *rest, **more))
    model = B.fit(x, ["a", "b"], "label", B.Settings(trees=5, depth=2), binary=True)
    assert seen == [15]
    rows = x.toPandas()
    bins = np.column_stack([rows.a, rows.b]).astype(np.uint8)
    base, _, threshold, value, _ = B._grow(bins, rows.label.to_numpy(float), [np.arange(3.0), np.arange(5.0)], True, B.Settings(trees=5, depth=2), lambda part: part)
    assert np.isclose(base, model.base) and np.allclose(value, model.value) and np.allclose(threshold, model.threshold)


def test_sums_per_node_column_and_bin():
    r = np.random.default_rng(6)
    own, slopes = r.integers(0, 2, 200_000), r.integers(-9, 9, (2, 200_000)).astype(float)
    slopes[1] = 1
    bins = r.integers(0, B.BINS, (3, 200_000)).astype(np.uint8)
    for n_nodes in (2, 9):
        found = B._sums(bins, own, n_nodes, slopes)
        for c, column in enumerate(bins):
            want = np.zeros((2, n_nodes, B.BINS))
            for i in (0, 1):
                np.add.at(want[i], (own, column), slopes[i])
            assert (found[:, :, c] == want).all()
