"""Properties of the fitted models, which have no exact expected output."""

import os

import pytest
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import models as M
from sylva.operators.tree_routing import route_through_tree
from sylva.operators.tuning import accuracy_of, expand_grid
from sylva.plans import modeling, profiles


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tree(spark, mid_dir):
    run = modeling.DefaultTree(spark, mid_dir, 42, "test_tree", None)
    yield run
    run.release()


def test_default_tree_size_and_accuracy(spark, tree, mid_dir):
    assert tree.tree.depth <= 5
    assert tree.tree.numNodes % 2 == 1 and tree.tree.numNodes <= 63
    baseline = profiles.random_baseline(spark, mid_dir).first()["baseline"]
    assert accuracy_of(tree.model, tree.tables["test"]) > baseline + 0.1


def test_probabilities_are_a_distribution_with_argmax_prediction(tree):
    scored = M.predict_proba(tree.model, tree.tables["test"], ["obs_id", P.LABEL]).collect()
    assert scored
    for r in scored:
        p = r["probability"]
        assert len(p) == 8 and p[0] == 0.0
        assert abs(sum(p) - 1) < 1e-9
        assert p[int(r["prediction"])] == max(p)
        assert 1 <= r["prediction"] <= 7


def test_scores_do_not_depend_on_label_or_row_order(tree):
    test = tree.tables["test"]
    with_label = M.predict_proba(tree.model, test, ["obs_id"])
    without = M.predict_proba(tree.model, test.drop(P.LABEL).orderBy(F.rand(5)).repartition(3), ["obs_id"])
    assert with_label.exceptAll(without).count() == 0 and without.exceptAll(with_label).count() == 0


def test_importances_rank_elevation_first(spark, tree):
    ranked = M.feature_importance(spark, tree.tree, P.WIDE_FEATURES).orderBy("rank").collect()
    assert len(ranked) == 54 and len({r["feature"] for r in ranked}) == 54
    assert ranked[0]["feature"] == "Elevation"
    assert abs(sum(r["importance"] for r in ranked) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in ranked)


def test_node_table_walk_reproduces_predictions(spark, tree, scratch):
    table = M.tree_nodes(spark, tree.tree, P.WIDE_FEATURES, os.path.join(scratch, "model"))
    nodes = table.collect()
    assert len(nodes) == tree.tree.numNodes
    by_id = {n["node_id"]: n for n in nodes}
    for n in nodes:
        if n["is_leaf"]:
            assert n["feature"] is None and n["left_id"] is None and n["right_id"] is None
        else:
            assert by_id[n["left_id"]]["depth"] == n["depth"] + 1
            assert by_id[n["right_id"]]["depth"] == n["depth"] + 1
    routed = route_through_tree(tree.tables["test"], table, P.WIDE_FEATURES)
    scored = M.predict_proba(tree.model, tree.tables["test"], ["obs_id"]).select("obs_id", "prediction")
    joined = routed.join(scored.withColumnRenamed("prediction", "model_prediction"), "obs_id")
    assert joined.count() == tree.tables["test"].count()
    assert joined.where(F.col("prediction") != F.col("model_prediction")).count() == 0
    leaves = {n["node_id"] for n in nodes if n["is_leaf"]}
    assert {r[0] for r in routed.select("leaf_id").distinct().collect()} <= leaves


def test_tree_grid_order_and_leaderboard(spark, small_dir):
    points = expand_grid(P.TREE_GRID)
    assert len(points) == 16
    assert points[0] == {"impurity": "gini", "maxDepth": 1, "maxBins": 40, "minInfoGain": 0.0}
    assert points[1]["minInfoGain"] == 0.05 and points[8]["impurity"] == "entropy"
    board = modeling.search_leaderboard(spark, small_dir).orderBy("rank").collect()
    assert len(board) == 16
    combos = {(r["impurity"], r["max_depth"], r["max_bins"], r["min_info_gain"]) for r in board}
    assert len(combos) == 16
    accs = [r["validation_accuracy"] for r in board]
    assert accs == sorted(accs, reverse=True) and all(0 <= a <= 1 for a in accs)


def test_forest_on_compact_cells(spark, small_dir):
    row = modeling.fit_forest(spark, small_dir).first()
    assert row["num_trees"] == 10 and 5 < row["max_tree_depth"] <= 20 and row["total_nodes"] > 1000
    assert row["test_accuracy"] > profiles.random_baseline(spark, small_dir).first()["baseline"] + 0.1


def test_search_jobs_agree_and_parts_match_split(spark, small_dir):
    winner = modeling.holdout_search(spark, small_dir).first()
    board = modeling.search_leaderboard(spark, small_dir).orderBy("rank").first()
    assert winner["grid_index"] == board["grid_index"]
    assert winner["validation_accuracy"] == board["validation_accuracy"]
    parts = {r["split"]: r for r in modeling.train_test_accuracy(spark, small_dir).collect()}
    split = {r["split"]: r["count"] for r in profiles.train_test_split(spark, small_dir).groupBy("split").count().collect()}
    assert {k: v["rows"] for k, v in parts.items()} == split
    assert all(0 <= v["accuracy"] <= 1 for v in parts.values())


@pytest.mark.parametrize("policy", ["error", "skip", "keep"])
def test_invalid_values_by_policy(spark, policy):
    rows = [(float(i % 3), float(i), float(i % 3)) for i in range(60)]
    model = M.build_pipeline(["kind", "x"], M.decision_tree(), 10, **({} if policy == "error" else {"handle_invalid": policy})).fit(
        spark.createDataFrame(rows, f"kind double, x double, {P.LABEL} double")
    )
    odd = spark.createDataFrame([(1.0, 1.0), (9.0, 1.0), (None, 1.0), (2.0, None)], "kind double, x double")
    assert [r[0] for r in odd.select(M.is_scorable(model)).collect()] == [True, False, False, False]
    if policy == "error":
        with pytest.raises(Exception):
            model.transform(odd).collect()
    else:
        scored = model.transform(odd).collect()
        assert len(scored) == {"skip": 1, "keep": 4}[policy] and scored[0]["prediction"] == 1.0
