"""Jobs that train, tune, explain and apply the tree models.

Training cells are the clean cells of the keyed 90% part (seed 42), the
test cells the other 10%.  The grid searches hold out a keyed 10% of the
training cells for validation.  The cells are written once per run, so
every fit restarts from that table rather than from the raw feed.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import presets as P
from sylva.operators import evaluation as ev
from sylva.operators import models as M
from sylva.operators.tree_routing import route_through_tree
from sylva.operators import tuning
from sylva.operators.deep_trees import GrownTrees, load_trees
from sylva.operators.tuning import accuracy_of, leaderboard
from sylva.plans.common import output_dir, release, training_tables
from sylva.workspace import path_exists, write_table

SEARCH_PARALLELISM = 4
TREE_GRID_COLUMNS = {
    "impurity": ("impurity", T.StringType()),
    "maxDepth": ("max_depth", T.IntegerType()),
    "maxBins": ("max_bins", T.IntegerType()),
    "minInfoGain": ("min_info_gain", T.DoubleType()),
}
FOREST_GRID_COLUMNS = {
    "minInfoGain": ("min_info_gain", T.DoubleType()),
    "numTrees": ("num_trees", T.IntegerType()),
}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def wide_tree_pipeline(seed: int, **params):
    """Assembler over the 54 wide features and a decision tree."""
    return M.build_pipeline(P.WIDE_FEATURES, M.decision_tree(seed=seed, **params))


def compact_tree_pipeline(seed: int, **params):
    """Compact features with categorical region and soil, and a decision tree.

    A soil too rare to be in the rows that a search fits on must not fail its validation.
    """
    return M.build_pipeline(
        P.COMPACT_FEATURES, M.decision_tree(seed=seed, **params), P.MAX_CATEGORIES, handle_invalid="keep"
    )


def compact_forest_pipeline(seed: int, **params):
    """Compact features with categorical region and soil, and a random forest."""
    return M.build_pipeline(
        P.COMPACT_FEATURES, M.random_forest(seed=seed, **params), P.MAX_CATEGORIES, handle_invalid="keep"
    )


def _labelled(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {k: M.with_class_slots(v) for k, v in tables.items()}


# ---------------------------------------------------------------- default tree


class DefaultTree:
    """The default tree on the wide training cells, with its run folder; ``cells`` are options of ``training_tables``."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int, job: str, out_dir: str | None, **cells):
        self.spark = spark
        self.run_dir = output_dir(spark, job, out_dir)
        self._tables = training_tables(spark, data_dir, self.run_dir, **cells)
        self.tables = _labelled(self._tables)
        try:
            self.model = wide_tree_pipeline(seed, **P.TREE_DEFAULTS).fit(self.tables["train"])
        except Exception:
            release(self._tables)
            raise
        self.tree = M.classifier_of(self.model)

    def release(self) -> None:
        release(self._tables)


def fit_tree(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Size and train/test accuracy of the default tree (gini, depth 5, 32 bins)."""
    run = DefaultTree(spark, data_dir, seed, "fit_tree", out_dir)
    try:
        row = (
            int(run.tree.depth),
            int(run.tree.numNodes),
            accuracy_of(run.model, run.tables["train"]),
            accuracy_of(run.model, run.tables["test"]),
        )
    finally:
        run.release()
    return _rows(spark, [row], "depth int, nodes int, train_accuracy double, test_accuracy double")


def predict_test_rows(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Label, prediction and class probabilities of every test cell, written and returned."""
    run = DefaultTree(spark, data_dir, seed, "predict_test_rows", out_dir)
    try:
        scored = M.predict_proba(run.model, run.tables["test"], ["obs_id", P.LABEL])
        return write_table(scored, f"{run.run_dir}/test_predictions")
    finally:
        run.release()


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The 54 wide features ranked by their importance in the default tree."""
    run = DefaultTree(spark, data_dir, seed, "feature_importance", out_dir)
    try:
        return M.feature_importance(spark, run.tree, P.WIDE_FEATURES).select(
            "feature", "importance", "rank"
        )
    finally:
        run.release()


def tree_rules(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The default tree's nodes as rows, written as a portable node table."""
    run = DefaultTree(spark, data_dir, seed, "tree_rules", out_dir)
    try:
        nodes = M.tree_nodes(spark, run.tree, P.WIDE_FEATURES, f"{run.run_dir}/tree_model").drop("left_categories")
        return write_table(nodes, f"{run.run_dir}/tree_rules", partitions=1)
    finally:
        run.release()


def score_with_tree_rules(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Score the test cells from the exported node table alone."""
    run = DefaultTree(spark, data_dir, seed, "score_with_tree_rules", out_dir)
    try:
        nodes = M.tree_nodes(spark, run.tree, P.WIDE_FEATURES, f"{run.run_dir}/tree_model").drop("left_categories")
        table = write_table(nodes, f"{run.run_dir}/tree_rules", partitions=1)
        routed = route_through_tree(run.tables["test"], table, P.WIDE_FEATURES)
        return write_table(routed, f"{run.run_dir}/routed_scores")
    finally:
        run.release()


def simple_tree_report(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Default tree measured on its own training cells, with rules, importances and scores.

    Writes the node table, ranked importances, scored training cells and
    their confusion pivot; returns accuracy, weighted F1, depth and nodes.
    """
    run = DefaultTree(spark, data_dir, seed, "simple_tree_report", out_dir)
    try:
        return simple_tree_metrics(spark, run)
    finally:
        run.release()


def simple_tree_metrics(spark: SparkSession, run: DefaultTree) -> DataFrame:
    """Write the default tree's rules, importances, training scores and pivot; return its metrics."""
    d = run.run_dir
    nodes = M.tree_nodes(spark, run.tree, P.WIDE_FEATURES, f"{d}/tree_model").drop("left_categories")
    write_table(nodes, f"{d}/tree_rules", 1)
    write_table(M.feature_importance(spark, run.tree, P.WIDE_FEATURES), f"{d}/feature_importance", 1)
    scored = write_table(
        M.predict_proba(run.model, run.tables["train"], ["obs_id", P.LABEL]), f"{d}/train_predictions"
    )
    pivot = ev.confusion_pivot(scored.withColumn("split", F.lit("train")), ["split"])
    write_table(pivot, f"{d}/confusion_pivot", 1)
    confusion = ev.confusion_counts(scored.withColumn("split", F.lit("train")), ["split"])
    per_class = ev.per_class_metrics(confusion, ["split"])
    f1 = ev.weighted_f1(per_class, ["split"]).first()["weighted_f1"]
    acc = scored.agg(F.avg((F.col(P.LABEL) == F.col("prediction")).cast("double"))).first()[0]
    rows = [
        ("train", "accuracy", float(acc)),
        ("train", "weighted_f1", float(f1)),
        ("train", "depth", float(run.tree.depth)),
        ("train", "nodes", float(run.tree.numNodes)),
    ]
    return write_table(_rows(spark, rows, "split string, metric string, value double"), f"{d}/metrics", 1)


# ---------------------------------------------------------------- forest


def fit_forest(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The forest (entropy, depth 20, 300 bins, 10 trees) on compact cells, categorical groups."""
    run_dir = output_dir(spark, "fit_forest", out_dir)
    raw = training_tables(spark, data_dir, run_dir, compact=True)
    try:
        tables = _labelled(raw)
        trees = compact_forest_pipeline(seed, numTrees=10, minInfoGain=0.0).grow(tables["train"])
        summary = M.forest_summary(trees)
        row = (
            summary["num_trees"],
            summary["total_nodes"],
            summary["max_tree_depth"],
            *trees.accuracies(tables["test"], [(trees.depth, 0.0)]),
        )
    finally:
        release(raw)
    return _rows(spark, [row], "num_trees int, total_nodes bigint, max_tree_depth int, test_accuracy double")


# ---------------------------------------------------------------- tree searches


class TreeSearch:
    """Hold-out search of the 16-point tree grid, wide or compact."""

    def __init__(self, spark, data_dir, seed, job, out_dir, compact: bool):
        self.spark = spark
        self.run_dir = output_dir(spark, job, out_dir)
        self._tables = training_tables(spark, data_dir, self.run_dir, compact=compact)
        self.tables = _labelled(self._tables)
        make = compact_tree_pipeline if compact else wide_tree_pipeline
        try:
            self.result = tuning.holdout_search(
                lambda point: make(seed, **point),
                P.TREE_GRID,
                self.tables["fit"],
                self.tables["validation"],
                self.tables["train"],
                parallelism=SEARCH_PARALLELISM,
            )
        except Exception:
            release(self._tables)
            raise

    def board(self) -> DataFrame:
        return leaderboard(self.spark, self.result, TREE_GRID_COLUMNS)

    def winner_row(self, *extra: float) -> tuple:
        p = self.result.best_point
        return (
            self.result.best_index,
            p["impurity"],
            int(p["maxDepth"]),
            int(p["maxBins"]),
            float(p["minInfoGain"]),
            float(self.result.best_accuracy),
            *extra,
        )

    def release(self) -> None:
        release(self._tables)


WINNER_SCHEMA = (
    "grid_index int, impurity string, max_depth int, max_bins int, min_info_gain double, "
    "validation_accuracy double"
)


def holdout_search(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Winner of the 16-point tree grid on wide cells, refit on all training cells."""
    s = TreeSearch(spark, data_dir, seed, "holdout_search", out_dir, compact=False)
    try:
        row = s.winner_row(accuracy_of(s.result.best_model, s.tables["test"]))
    finally:
        s.release()
    return _rows(spark, [row], WINNER_SCHEMA + ", test_accuracy double")


def search_leaderboard(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """All 16 tree grid points ranked by validation accuracy."""
    s = TreeSearch(spark, data_dir, seed, "search_leaderboard", out_dir, compact=False)
    try:
        return write_table(s.board(), f"{s.run_dir}/leaderboard", 1)
    finally:
        s.release()


def train_test_accuracy(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the tuned tree on training and on test cells."""
    s = TreeSearch(spark, data_dir, seed, "train_test_accuracy", out_dir, compact=False)
    try:
        parts = s.tables["all"].withColumn(
            "split", F.when(F.col("split") == "test", "test").otherwise("train")
        )
        scored = s.result.best_model.transform(M.with_class_slots(parts))
        return ev.accuracy(scored, ["split"]).select("split", "rows", "accuracy").orderBy(F.desc("split"))
    finally:
        s.release()


def _tune_tree(spark, data_dir, seed, out_dir, compact: bool, job: str) -> DataFrame:
    s = TreeSearch(spark, data_dir, seed, job, out_dir, compact=compact)
    try:
        write_table(s.board(), f"{s.run_dir}/leaderboard", 1)
        model = s.result.best_model
        row = s.winner_row(accuracy_of(model, s.tables["train"]), accuracy_of(model, s.tables["test"]))
    finally:
        s.release()
    out = _rows(spark, [row], WINNER_SCHEMA + ", train_accuracy double, test_accuracy double")
    return write_table(out, f"{s.run_dir}/winner", 1)


def tune_tree_onehot(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Tune a tree on the 54 one-hot wide features; report the winner on train and test."""
    return _tune_tree(spark, data_dir, seed, out_dir, False, "tune_tree_onehot")


def tune_tree_categorical(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Tune a tree on compact features with categorical region and soil."""
    return _tune_tree(spark, data_dir, seed, out_dir, True, "tune_tree_categorical")


# ---------------------------------------------------------------- forest search


def forest_params(spark: SparkSession, model: GrownTrees | PipelineModel) -> DataFrame:
    """Parameters of a fitted forest, with the number of trees it built."""
    forest = M.classifier_of(model)
    rows = [*M.model_params(forest), ("trees_built", str(len(forest.trees)))]
    return _rows(spark, rows, "param string, value string")


def forest_importance(spark: SparkSession, model: GrownTrees | PipelineModel) -> DataFrame:
    """The compact features ranked by importance in a fitted forest."""
    stored = isinstance(model, GrownTrees)
    weights = model.importances() if stored else M.classifier_of(model).featureImportances.toArray().tolist()
    ranked = M.rank_importances(spark, P.COMPACT_FEATURES, weights)
    return ranked.select("feature", "importance", "rank")


def tuned_forest(spark: SparkSession, data_dir: str, seed: int, model_dir: str) -> GrownTrees | PipelineModel:
    """The tuned forest kept in ``model_dir``, found and saved there by the first call.

    An attempt that was cut short is left alone: the forest counts as saved once
    ``model_dir/saved`` names its folder.
    """
    if path_exists(spark, f"{model_dir}/saved/_SUCCESS"):
        return load_trees(spark, spark.read.text(f"{model_dir}/saved").first()[0])
    search = ForestSearch(spark, data_dir, seed, "forest_search", None)
    try:
        path = f"{model_dir}/forest-{uuid.uuid4().hex[:12]}"
        search.model.save(path)
        _rows(spark, [(path,)], "path string").coalesce(1).write.text(f"{model_dir}/saved")
        return search.model
    finally:
        search.release()


class ForestSearch:
    """Hold-out search of the 4-point forest grid on compact cells; ``cells`` are options of ``training_tables``."""

    def __init__(self, spark, data_dir, seed, job, out_dir, **cells):
        self.spark = spark
        self.seed = seed
        self.run_dir = output_dir(spark, job, out_dir)
        self._tables = training_tables(spark, data_dir, self.run_dir, compact=True, **cells)
        self.tables = _labelled(self._tables)
        try:
            self.result = tuning.holdout_search(
                lambda point: compact_forest_pipeline(seed, **point),
                P.FOREST_GRID,
                self.tables["fit"],
                self.tables["validation"],
                self.tables["train"],
                parallelism=SEARCH_PARALLELISM,
            )
        except Exception:
            release(self._tables)
            raise
        self.model = self.result.best_model
        self.forest = M.classifier_of(self.model)

    def params(self) -> DataFrame:
        return forest_params(self.spark, self.model)

    def importance(self) -> DataFrame:
        return forest_importance(self.spark, self.model)

    def write_report(self) -> None:
        """The leaderboard, the best forest's parameters and importances, and test scores made without labels."""
        d = self.run_dir
        write_table(leaderboard(self.spark, self.result, FOREST_GRID_COLUMNS), f"{d}/leaderboard", 1)
        write_table(self.params(), f"{d}/model_params", 1)
        write_table(self.importance(), f"{d}/feature_importance", 1)
        unlabelled = self.tables["test"].drop(P.LABEL)
        write_table(M.predict_proba(self.model, unlabelled, ["obs_id"]), f"{d}/test_predictions")

    def release(self) -> None:
        release(self._tables)


def tune_forest_categorical(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The main model: tune the categorical forest, then report, explain and score.

    Writes the 4-point leaderboard, the best forest's parameters, its
    ranked importances and the test cells' predictions made without the
    label column.
    """
    s = ForestSearch(spark, data_dir, seed, "tune_forest_categorical", out_dir)
    try:
        s.write_report()
        p = s.result.best_point
        row = (
            s.result.best_index,
            float(p["minInfoGain"]),
            int(p["numTrees"]),
            float(s.result.best_accuracy),
            accuracy_of(s.model, s.tables["test"]),
        )
    finally:
        s.release()
    out = _rows(
        spark,
        [row],
        "grid_index int, min_info_gain double, num_trees int, validation_accuracy double, test_accuracy double",
    )
    return write_table(out, f"{s.run_dir}/winner", 1)


def model_params(spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Parameters of the best tuned forest, with the number of trees it built.

    The forest in ``model_dir`` is used if there is one, and kept there if not.
    """
    model_dir = output_dir(spark, "model_params", model_dir)
    return forest_params(spark, tuned_forest(spark, data_dir, seed, model_dir))


def forest_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None
) -> DataFrame:
    """The 12 compact features ranked by importance in the best tuned forest; for ``model_dir`` see ``model_params``."""
    model_dir = output_dir(spark, "forest_feature_importance", model_dir)
    return forest_importance(spark, tuned_forest(spark, data_dir, seed, model_dir))


def tree_test_confusion(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """How often the default tree confuses each pair of cover types on test cells.

    Splits the clean cells, trains the default tree on the training part,
    scores the held-out test cells and returns their confusion pivot.
    """
    run = DefaultTree(spark, data_dir, seed, "tree_test_confusion", out_dir)
    try:
        scored = M.predict_proba(run.model, run.tables["test"], ["obs_id", P.LABEL])
        pivot = ev.confusion_pivot(scored.withColumn("split", F.lit("test")), ["split"])
        return write_table(pivot, f"{run.run_dir}/confusion_pivot", 1).orderBy(P.LABEL)
    finally:
        run.release()
