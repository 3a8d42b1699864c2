"""Results of the model jobs, each worked out again from what the job wrote or from a model fitted anew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import models as M
from sylva.operators.run_logs import scaling_report
from sylva.operators.tuning import accuracy_of
from sylva.plans import common, modeling, profiles


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    rows = profiles.train_test_split(spark, small_dir).select("obs_id", "split")
    labels = common.clean(spark, small_dir).select("obs_id", "survey_tile", P.LABEL)
    return {r["obs_id"]: r for r in rows.join(labels, "obs_id").collect()}


def refitted(spark, small_dir, scratch, pipeline, compact):
    tables = common.training_tables(spark, small_dir, f"{scratch}/again", compact=compact)
    labelled = {k: M.with_class_slots(v) for k, v in tables.items()}
    return pipeline.fit(labelled["train"]), labelled


@pytest.mark.parametrize("job,make,compact", [
    (modeling.tune_tree_onehot, modeling.wide_tree_pipeline, False),
    (modeling.tune_tree_categorical, modeling.compact_tree_pipeline, True),
    (modeling.tune_forest_categorical, modeling.compact_forest_pipeline, True),
])
def test_tuned_models(spark, small_dir, scratch, job, make, compact):
    row = job(spark, small_dir, out_dir=f"{scratch}/run").first()
    board = spark.read.parquet(f"{scratch}/run/leaderboard").orderBy(F.desc("validation_accuracy"), "grid_index").first()
    assert (row["grid_index"], row["validation_accuracy"]) == (board["grid_index"], board["validation_accuracy"])
    names = {"impurity": "impurity", "max_depth": "maxDepth", "max_bins": "maxBins", "min_info_gain": "minInfoGain", "num_trees": "numTrees"}
    model, tables = refitted(spark, small_dir, scratch, make(42, **{names[c]: row[c] for c in names if c in row}), compact)
    assert row["test_accuracy"] == pytest.approx(accuracy_of(model, tables["test"]))
    if "train_accuracy" in row:
        assert row["train_accuracy"] == pytest.approx(accuracy_of(model, tables["train"]))
    else:
        scored = {r["obs_id"]: r["prediction"] for r in spark.read.parquet(f"{scratch}/run/test_predictions").collect()}
        assert scored == {r["obs_id"]: r["prediction"] for r in model.transform(tables["test"]).collect()}


def test_simple_tree_report(spark, small_dir, scratch, clean):
    found = {r["metric"]: r["value"] for r in modeling.simple_tree_report(spark, small_dir, out_dir=scratch).collect()}
    scored = [(r[P.LABEL], r["prediction"]) for r in spark.read.parquet(f"{scratch}/train_predictions").collect()]
    assert len(scored) == sum(r["split"] == "train" for r in clean.values())
    support, predicted = Counter(a for a, _ in scored), Counter(b for _, b in scored)
    right = Counter(a for a, b in scored if a == b)
    assert found["accuracy"] == pytest.approx(right.total() / len(scored))
    assert found["weighted_f1"] == pytest.approx(sum(n * 2 * right[c] / (n + predicted[c]) for c, n in support.items()) / len(scored))
    rules = spark.read.parquet(f"{scratch}/tree_rules").collect()
    assert (found["nodes"], found["depth"]) == (len(rules), max(r["depth"] for r in rules))


def test_tree_rules_score_like_the_tree(spark, small_dir, clean):
    tests = {i for i, r in clean.items() if r["split"] == "test"}
    scored = {r["obs_id"]: r for r in modeling.predict_test_rows(spark, small_dir).collect()}
    assert set(scored) == tests and all(r[P.LABEL] == clean[i][P.LABEL] for i, r in scored.items())
    routed = {r["obs_id"]: r for r in modeling.score_with_tree_rules(spark, small_dir).collect()}
    rules = {r["node_id"]: r for r in modeling.tree_rules(spark, small_dir).collect()}
    assert {i: r["prediction"] for i, r in routed.items()} == {i: r["prediction"] for i, r in scored.items()}
    assert all(rules[r["leaf_id"]]["is_leaf"] and rules[r["leaf_id"]]["prediction"] == r["prediction"] for r in routed.values())
