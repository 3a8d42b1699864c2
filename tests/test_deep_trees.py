"""Deep trees, grown below the upper levels from each leaf's own rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sylva.operators import models as M
from sylva.operators.deep_trees import TreePipeline, load_trees
from sylva.operators.subtrees import Mass, best_cuts, category_cuts
from sylva.operators.tuning import accuracy_of, expand_grid, holdout_search


@pytest.fixture(scope="module")
def rows(spark):
    """Cells whose label changes along curves that differ by category: only deep trees follow them."""
    x, y, kind = F.col("id") % 32, F.floor(F.col("id") / 32) % 32, F.floor(F.col("id") / 1024) % 7
    label = (1 + F.floor((x * y + 20 * kind) / 60) % 7).cast("double")
    cells = spark.range(7 * 1024).select("id", x.alias("x"), y.alias("y"), kind.alias("kind"), label.alias("Cover_Type"))
    return M.with_class_slots(M.training_layout(cells, "id", 2)).persist()


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_deep_tree_follows_the_curves(spark, rows, scratch, impurity):
    pipeline = M.build_pipeline(["x", "y", "kind"], M.decision_tree(maxDepth=20, maxBins=40, impurity=impurity), 10)
    model = pipeline.fit(rows)
    tree = M.classifier_of(model)
    assert tree.getMaxDepth() == 20 and 5 < tree.depth <= 20
    scored = model.transform(rows)
    assert scored.where(F.col("prediction") == F.col("Cover_Type")).count() > 0.98 * 7 * 1024
    model.save(f"{scratch}/model")
    again = PipelineModel.load(f"{scratch}/model").transform(rows)
    assert again.select("id", "prediction").exceptAll(scored.select("id", "prediction")).isEmpty()


def test_no_statistics_of_deep_nodes_are_gathered_by_sparks_learner(rows, monkeypatch):
    depths = []
    plain = TreePipeline.__mro__[1]._fit
    monkeypatch.setattr(TreePipeline.__mro__[1], "_fit", lambda self, df: depths.append(self.getStages()[-1].getMaxDepth()) or plain(self, df))
    forest = M.build_pipeline(["x", "y", "kind"], M.random_forest(numTrees=3), 10).fit(rows).stages[-1]
    assert depths == [1]
    assert len(forest.trees) == 3 and max(t.depth for t in forest.trees) > 5
    assert forest.totalNumNodes == sum(t.numNodes for t in forest.trees)


@pytest.mark.parametrize("trees", [None, 4])
def test_accuracy_is_measured_without_loading_the_trees(rows, trees):
    learner = M.decision_tree(maxDepth=20, maxBins=40) if trees is None else M.random_forest(numTrees=trees)
    grown = M.build_pipeline(["x", "y", "kind"], learner, 10).grow(rows.where("id % 3 > 0"))
    held_out, model = rows.where("id % 3 = 0"), grown.to_model()
    assert grown.accuracies(held_out, [(20, 0.0)]) == pytest.approx([accuracy_of(model, held_out)])
    assert grown.accuracies(held_out.limit(0), [(20, 0.0)]) == [0.0]
    if trees:
        forest = model.stages[-1]
        sizes = {"num_trees": trees, "total_nodes": forest.totalNumNodes, "max_tree_depth": max(t.depth for t in forest.trees)}
        assert M.forest_summary(grown) == sizes


@pytest.mark.parametrize("trees", [None, 4])
def test_stored_trees_score_like_the_loaded_model(spark, rows, scratch, trees, monkeypatch):
    learner = M.decision_tree(maxDepth=20, maxBins=40) if trees is None else M.random_forest(numTrees=trees)
    pipeline = M.build_pipeline(["x", "y", "kind"], learner, 10, "keep")
    grown = pipeline.train(rows.where("id % 3 > 0 and kind < 6"))
    grown.save(f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    assert grown.importances() == pytest.approx(model.stages[-1].featureImportances.toArray().tolist())
    # Scoring loads no tree, and knows a missing value and a category that training had not.
    monkeypatch.setattr(type(grown), "to_model", None)
    asked = rows.drop("Cover_Type").withColumn("y", F.when(F.col("id") % 5 > 0, F.col("y")))
    wanted = {r["id"]: r for r in M.predict_proba(model, asked, ["id", "y"]).collect()}
    for stored in (grown, load_trees(spark, f"{scratch}/model")):
        found = {r["id"]: r for r in M.predict_proba(stored, asked, ["id", "y"]).collect()}
        assert len(found) == len(wanted) == 7 * 1024
        for i, r in found.items():
            assert (r["y"], r["prediction"]) == (wanted[i]["y"], wanted[i]["prediction"])
            assert r["probability"] == pytest.approx(wanted[i]["probability"])


def test_leaves_are_grown_in_several_tasks(rows):
    trees = M.build_pipeline(["x", "y", "kind"], M.random_forest(numTrees=4), 10).grow(rows)
    assert trees.grown.select(F.input_file_name()).distinct().count() > 1


def test_one_growth_serves_all_points_that_end_their_trees_earlier(rows, monkeypatch):
    fit, held_out = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    grid = {"maxDepth": [1, 20], "minInfoGain": [0.0, 0.05]}

    def make(point):
        return M.build_pipeline(["x", "y", "kind"], M.decision_tree(maxBins=40, **point), 10)

    alone = [accuracy_of(make(point).fit(fit), held_out) for point in expand_grid(grid)]
    growths, grow = [], TreePipeline.grow
    monkeypatch.setattr(TreePipeline, "grow", lambda self, df: growths.append(self.getStages()[-1].getMaxDepth()) or grow(self, df))
    result = holdout_search(make, grid, fit, held_out, fit)
    assert result.validation_accuracy == pytest.approx(alone)
    assert growths.count(20) == 2  # for all points, and for the winner


def test_cuts_match_trying_every_one():
    rng = np.random.default_rng(3)
    node, code, label = rng.integers(0, 4, 60), rng.integers(0, 9, 60), rng.integers(0, 3, 60)
    for impurity in ("gini", "entropy"):
        mass = Mass(impurity, 60)

        def left_over(rows, left):
            return sum(mass(np.bincount(label[rows & side], minlength=3)) for side in (left, ~left))

        for bins in (9, 90):  # 90: more places than rows
            least, cut = best_cuts(node, code, label, 4, bins, 3, mass)
            for n in range(4):
                rows = node == n
                tried = [left_over(rows, code <= b) for b in range(code[rows].max())]
                assert least[n] == pytest.approx(min(tried)) and left_over(rows, code <= cut[n]) == pytest.approx(min(tried))
        least, goes_left = category_cuts(node, code % 4, label, 4, 4, 3, mass)
        for n in range(4):
            tried = [left_over(node == n, np.isin(code % 4, [c for c in range(4) if m >> c & 1])) for m in range(1, 15)]
            assert least[n] == pytest.approx(min(tried))
            assert left_over(node == n, goes_left[n][code % 4]) == pytest.approx(min(tried))
