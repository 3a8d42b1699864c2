"""Fit deep trees and forests on tables of any size.

Spark's tree learner gathers statistics of every node from every partition.  That
suits the upper levels, but a deep tree has about as many nodes as rows.  So Spark's
learner grows only the upper levels here.  The rows are then dealt out by the leaf
they fall into, and everything below a leaf is grown in one task.  The result scores
rows as it is stored, and can be loaded as an ordinary ``pyspark.ml`` model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from sylva.operators.subtrees import ended_at, ends, grow_subtree
from sylva.workspace import new_run_dir, path_exists, write_table

# Trees of at most this depth are left to Spark's learner.
SHALLOW = 10
# Rows that an upper leaf has on average; a task holds one leaf's rows at a time.
ROWS_PER_LEAF = 20_000
# Leaves, of all trees together, whose rows a task is dealt at most on average.
LEAVES_PER_TASK = 10
# How often a bootstrap draws a row follows a Poisson distribution with mean 1.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]).tolist()

NODE = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"
)
NODE_FIELDS = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild"]
SPLIT_FIELDS = ["featureIndex", "leftCategoriesOrThreshold", "numCategories"]


def upper_depth(rows: int) -> int:
    """Levels that Spark's learner grows, so that leaves have about ``ROWS_PER_LEAF`` rows."""
    return max(1, round(math.log2(max(1, rows) / ROWS_PER_LEAF)))


def _has_plain_settings(learner) -> bool:
    """Whether the settings are among those that ``grow_subtree`` knows."""
    values = {p.name: learner.getOrDefault(p) for p in learner.params if learner.isDefined(p)}
    usual = {"minInstancesPerNode": 1, "minWeightFractionPerNode": 0.0, "subsamplingRate": 1.0, "featureSubsetStrategy": "auto"}
    return not values.get("weightCol") and all(values.get(k, v) == v for k, v in usual.items())


class TreePipeline(Pipeline):
    """A pipeline that ends in a tree or forest classifier, of any depth.

    A fixed seed repeats the model if the rows keep their layout.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        trees = self.grow(dataset)
        return super()._fit(dataset) if trees is None else trees.to_model()

    def train(self, dataset: DataFrame) -> GrownTrees | PipelineModel:
        """A model to score rows with: deep trees stay a stored table, which no machine needs to hold."""
        return self.grow(dataset) or self.fit(dataset)

    def grow(self, dataset: DataFrame) -> GrownTrees | None:
        """The trees as a stored table of nodes; None if Spark's learner alone suits their depth and settings."""
        learner = self.getStages()[-1]
        depth = learner.getMaxDepth()
        if depth <= SHALLOW or not _has_plain_settings(learner):
            return None
        levels = upper_depth(dataset.count())
        if levels >= depth:
            return None
        upper = self.fit(dataset, {learner.maxDepth: levels})
        last = upper.stages[-1]
        stages = [*upper.stages[:-1], last.copy({last.maxDepth: depth})]
        path = new_run_dir(dataset.sparkSession, "deep_trees")
        PipelineModel(stages).save(f"{path}/upper")
        return GrownTrees(dataset.sparkSession, path, stages, dataset)


def _arities(df: DataFrame, features: str) -> dict[int, int]:
    """Number of categories of each categorical slot of the feature vector."""
    attributes = df.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    found = {a["idx"]: 2 for a in attributes.get("binary", [])}
    return found | {a["idx"]: len(a["vals"]) if "vals" in a else a["num_vals"] for a in attributes.get("nominal", [])}


class GrownTrees:
    """Deep trees in two parts: Spark's upper levels, and a stored table of the subtrees below their leaves.

    A large forest has more nodes than one machine should hold.  Here it scores
    rows as it is stored; only ``to_model`` loads it as a whole.  ``stages`` are
    those of a pipeline model, with the upper levels alone in the last one.
    """

    def __init__(self, spark: SparkSession, path: str, stages: list, dataset: DataFrame | None = None):
        """Grow the subtrees on ``dataset``, or take those that ``path`` holds."""
        self.spark, self.path, self.stages = spark, path, stages
        self.preparation, self.upper = PipelineModel(stages[:-1]), stages[-1]
        self.depth = self.upper.getMaxDepth()
        stored = spark.read.parquet(f"{_last_stage(f'{path}/upper', stages)}/data")
        self.is_forest = "treeID" in stored.columns
        if not self.is_forest:
            stored = stored.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
        self.stored = stored
        self.tops = _tops(stored)
        self.leaves = {
            (tree, number): int(node)
            for tree, top in self.tops.items()
            for number, node in enumerate(np.flatnonzero(top["left"] < 0))
        }
        self.router = self.upper.copy({self.upper.leafCol: "_leaf"})
        grown = f"{path}/grown"
        self.grown = spark.read.parquet(grown) if dataset is None else write_table(self._grow(dataset), grown)

    def _dealt(self, rows: DataFrame, *keep) -> DataFrame:
        """A row for each tree, with the number of the upper leaf that it falls into."""
        return self.router.transform(rows).select(
            *keep,
            vector_to_array(self.upper.getFeaturesCol()).alias("features"),
            F.posexplode(vector_to_array("_leaf") if self.is_forest else F.array("_leaf")).alias("treeID", "at"),
        ).withColumn("leaf", F.col("at").cast("int")).drop("at")

    def _by_leaf(self, table: DataFrame) -> GroupedData:
        """``table`` grouped by tree and leaf, in many tasks: leaves differ in size, and growing takes long."""
        slots = self.spark.sparkContext.defaultParallelism
        tasks = max(min(len(self.leaves), 8 * slots), math.ceil(len(self.leaves) / LEAVES_PER_TASK))
        return table.repartition(tasks, "treeID", "leaf").groupBy("treeID", "leaf")

    def _grow(self, dataset: DataFrame) -> DataFrame:
        rows, learner = self.preparation.transform(dataset), self.upper
        slots, seed = learner.numFeatures, learner.getSeed()
        settings = {
            "arity": _arities(rows, learner.getFeaturesCol()),
            "classes": learner.numClasses,
            "impurity": learner.getImpurity(),
            "max_bins": learner.getMaxBins(),
            "min_gain": learner.getMinInfoGain(),
            "features_per_node": math.ceil(math.sqrt(slots)) if len(self.tops) > 1 else slots,
        }
        below = {(t, k): self.depth - int(self.tops[t]["depth"][node]) for (t, k), node in self.leaves.items()}
        columns = f"treeID int, leaf int, {NODE}, depth int"
        schema = to_arrow_schema(StructType.fromDDL(columns))

        def grow(key: tuple, table: pa.Table) -> pa.Table:
            tree, leaf = (k.as_py() for k in key)
            draws, label = table["draws"].to_numpy(), table["label"].to_numpy()
            nodes = grow_subtree(
                np.repeat(_matrix(table), draws, axis=1), np.repeat(label, draws),
                max_depth=below[tree, leaf], seed=[seed % 2**63, tree, leaf], **settings
            )
            n = len(nodes["id"])
            return pa.table({"treeID": np.full(n, tree), "leaf": np.full(n, leaf), **nodes}).cast(schema)

        chance = F.rand(seed)
        bootstrap = self.is_forest and learner.getBootstrap()
        draws = sum((chance >= p).cast("int") for p in POISSON) if bootstrap else F.lit(1)
        label = F.col(learner.getLabelCol()).cast("int").alias("label")
        dealt = self._dealt(rows, label).withColumn("draws", draws).where("draws > 0")
        return self._by_leaf(dealt).applyInArrow(grow, columns)

    def _voted(self, rows: DataFrame, kept: Column, cuts: list[tuple[int, float]]) -> DataFrame:
        """For each row and cut: ``kept``, and the trees' votes for each class, added up in the trees' order.

        Each row meets only the subtrees on its way.  ``kept`` travels with the first tree's vote.
        """
        classes = self.upper.numClasses
        above = self._above(cuts)
        own = {k: self.tops[k[0]]["stats"][node] for k, node in self.leaves.items()}
        at_depth = {(t, k): int(self.tops[t]["depth"][node]) for (t, k), node in self.leaves.items()}
        numbered = self.preparation.transform(rows.withColumns({"_kept": kept, "_row": F.monotonically_increasing_id()}))
        dealt = self._dealt(numbered, "_row", "_kept").withColumn("_kept", F.when(F.col("treeID") == 0, F.col("_kept")))
        columns = StructType().add("cut", IntegerType()).add("_row", LongType()).add("treeID", IntegerType())
        columns = columns.add("_kept", dealt.schema["_kept"].dataType).add("votes", ArrayType(DoubleType()))

        def vote(key: tuple, table: pa.Table, nodes: pa.Table) -> pa.Table:
            key, n = tuple(k.as_py() for k in key), table.num_rows
            if not n:
                none = table.select(["_row", "treeID", "_kept"]).append_column("cut", pa.array([], pa.int32()))
                return none.append_column("votes", pa.array([], pa.list_(pa.float64())))
            if nodes.num_rows:
                found = ended_at(nodes, _matrix(table), [(d - at_depth[key], g) for d, g in cuts])
                stats = nodes.sort_by("id")["impurityStats"].combine_chunks().flatten().to_numpy().reshape(-1, classes)
            else:
                found, stats = np.zeros((len(cuts), n), int), own[key][None]
            counts = stats[found]
            for i, end in enumerate(above[key]):
                if end is not None:
                    counts[i] = end
            shares = (counts / counts.sum(axis=2, keepdims=True)).ravel()
            votes = pa.ListArray.from_arrays(np.arange(0, len(shares) + 1, classes, dtype=np.int32), shares)
            repeated = table.select(["_row", "treeID", "_kept"]).take(np.tile(np.arange(n), len(cuts)))
            cut = pa.array(np.repeat(np.arange(len(cuts), dtype=np.int32), n))
            return repeated.add_column(0, "cut", cut).append_column("votes", votes)

        voted = self._by_leaf(dealt).cogroup(self._by_leaf(self.grown)).applyInArrow(vote, columns)
        if len(self.tops) == 1:
            return voted.select("cut", "_kept", "votes")
        by_tree = F.sort_array(F.collect_list(F.struct("treeID", "votes")))
        return voted.groupBy("cut", "_row").agg(F.first("_kept", ignorenulls=True).alias("_kept"), by_tree.alias("trees")).select(
            "cut",
            "_kept",
            F.aggregate(
                "trees.votes", F.array_repeat(F.lit(0.0), classes), lambda total, one: F.zip_with(total, one, lambda a, b: a + b)
            ).alias("votes"),
        )

    def accuracies(self, rows: DataFrame, cuts: list[tuple[int, float]]) -> list[float]:
        """Share of ``rows`` predicted correctly, for each (depth, gain) at which the trees are cut short.

        A tree grown with a smaller maximum depth or a larger minimum gain is the
        same tree, ended earlier, so one growth serves all of them.
        """
        label = F.struct(F.col(self.upper.getLabelCol()).alias("label"))
        right = (_prediction() == F.col("_kept.label")).cast("double")
        shares = self._voted(rows, label, cuts).groupBy("cut").agg(F.avg(right).alias("share"))
        share = {r["cut"]: r["share"] for r in shares.collect()}
        return [share.get(i, 0.0) for i in range(len(cuts))]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction`` and the ``probability`` of each class, as the loaded model gives them."""
        voted = self._voted(rows, F.struct(*rows.columns), [(self.depth, self.upper.getMinInfoGain())])
        total = F.aggregate("votes", F.lit(0.0), lambda a, b: a + b)
        return voted.select(
            "_kept.*",
            array_to_vector(F.transform("votes", lambda v: v / total)).alias("probability"),
            _prediction().cast("double").alias("prediction"),
        )

    def importances(self) -> list[float]:
        """Each feature's share of the impurity that a tree's splits take away, averaged over the trees."""
        upper = self.stored.select("treeID", "nodeData.*").select("treeID", "gain", "impurityStats", "split.featureIndex")
        nodes = upper.unionByName(self.grown.select("treeID", "gain", "impurityStats", "featureIndex")).where("featureIndex >= 0")
        weight = F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)
        weights = np.zeros((len(self.tops), self.upper.numFeatures))
        for tree, feature, taken in nodes.groupBy("treeID", "featureIndex").agg(F.sum(F.col("gain") * weight)).collect():
            weights[tree, feature] = taken
        weights = weights[weights.sum(axis=1) > 0]
        weights = (weights / weights.sum(axis=1, keepdims=True)).sum(axis=0)
        return (weights / max(1, weights.sum())).tolist()

    def _above(self, cuts: list[tuple[int, float]]) -> dict[tuple[int, int], list[np.ndarray | None]]:
        """Per upper leaf and cut, the class counts of the node above or at the leaf where the tree ends, if it does."""
        found: dict = {k: [] for k in self.leaves}
        for depth, gain in cuts:
            for tree, top in self.tops.items():
                links = [top[k] for k in ("left", "right", "gain", "prediction", "depth")]
                end, inner = ends(*links, max_depth=depth, min_gain=gain, open_leaves=True), top["left"] >= 0
                first = np.where(end, np.arange(len(end)), -1)
                for node in np.flatnonzero(inner):  # parents come before their children
                    if first[node] >= 0:
                        first[top["left"][node]] = first[top["right"][node]] = first[node]
                for number, node in enumerate(np.flatnonzero(~inner)):
                    found[tree, number].append(top["stats"][first[node]] if first[node] >= 0 else None)
        return found

    def to_model(self) -> PipelineModel:
        """The trees as an ordinary ``pyspark.ml`` model."""
        self._write_model(f"{self.path}/model")
        return PipelineModel.load(f"{self.path}/model")

    def save(self, path: str) -> None:
        """Keep the trees at the new path ``path``, for ``load_trees`` and as an ordinary pipeline model."""
        self._write_model(path)
        PipelineModel(self.stages).save(f"{path}/parts/upper")
        write_table(self.grown, f"{path}/parts/grown")

    def _write_model(self, path: str) -> None:
        """Write the layout of a saved pipeline model, with all nodes in its last stage."""
        spark, grown, stored = self.spark, self.grown, self.stored
        places, free = [], {tree: len(top["left"]) for tree, top in self.tops.items()}
        for r in grown.groupBy("treeID", "leaf").count().orderBy("treeID", "leaf").collect():
            places.append((r["treeID"], r["leaf"], self.leaves[r["treeID"], r["leaf"]], free[r["treeID"]] - 1))
            free[r["treeID"]] += r["count"] - 1
        place = F.broadcast(spark.createDataFrame(places, "treeID int, leaf int, root int, shift int"))

        def moved(name: str):
            c = F.col(name)
            return F.when(c == 0, F.col("root")).when(c < 0, c).otherwise(c + F.col("shift")).alias(name)

        nodes = grown.join(place, ["treeID", "leaf"]).select(
            "treeID",
            F.struct(
                *[moved(c) if c in ("id", "leftChild", "rightChild") else c for c in NODE_FIELDS],
                F.struct(*SPLIT_FIELDS).alias("split"),
            ).alias("nodeData"),
        )
        kept = stored.join(place, (stored["treeID"] == place["treeID"]) & (F.col("nodeData.id") == F.col("root")), "left_anti")
        whole = kept.unionByName(nodes)
        PipelineModel(self.stages).save(path)
        # The stage was just written with its upper nodes alone.
        data = whole if self.is_forest else whole.select("nodeData.*")
        data.write.mode("overwrite").parquet(f"{_last_stage(path, self.stages)}/data")


def _last_stage(path: str, stages: list) -> str:
    """Where a pipeline model saved at ``path`` keeps its last stage."""
    return f"{path}/stages/{len(stages) - 1}_{stages[-1].uid}"


def load_trees(spark: SparkSession, path: str) -> GrownTrees | PipelineModel:
    """The model saved at ``path``; deep trees that ``GrownTrees.save`` kept there stay a stored table."""
    if not path_exists(spark, f"{path}/parts/grown"):
        return PipelineModel.load(path)
    return GrownTrees(spark, f"{path}/parts", PipelineModel.load(f"{path}/parts/upper").stages)


def _prediction() -> Column:
    """The class with most votes, the lowest if several have as many."""
    return F.array_position("votes", F.array_max("votes")) - 1


def _matrix(table: pa.Table) -> np.ndarray:
    """The feature vectors with a row for each feature."""
    return table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).T


def _tops(stored: DataFrame) -> dict[int, dict[str, np.ndarray]]:
    """Each tree's upper nodes as arrays by node id, with their depths; parents come before their children."""
    columns = ["id", "leftChild", "rightChild", "gain", "prediction", "impurityStats"]
    trees: dict = {}
    for tree, *node in sorted(map(tuple, stored.select("treeID", *[f"nodeData.{c}" for c in columns]).collect())):
        trees.setdefault(tree, []).append(node)
    out = {}
    for tree, nodes in trees.items():
        _, left, right, gain, prediction, stats = (np.array(column) for column in zip(*nodes))
        depth = np.zeros(len(nodes), int)
        for node in np.flatnonzero(left >= 0):
            depth[left[node]] = depth[right[node]] = depth[node] + 1
        out[tree] = {"left": left, "right": right, "gain": gain, "prediction": prediction, "stats": stats, "depth": depth}
    return out
