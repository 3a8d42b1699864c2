"""Training, scoring and explaining decision trees and random forests.

Models are standard ``pyspark.ml`` pipelines: a vector assembler, an
optional vector indexer that marks low-cardinality slots as categories,
and the classifier.  Labels 1..7 are used as they are, so probability
slot k is the probability of label k and slot 0 is always 0.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import presets as P
from sylva.operators.deep_trees import GrownTrees, TreePipeline

N_CLASS_SLOTS = len(P.SPECIES_NAMES) + 1


def with_class_slots(df: DataFrame, label: str = P.LABEL, slots: int = N_CLASS_SLOTS) -> DataFrame:
    """Declare the label nominal with ``slots`` values, so every model has 8 slots.

    Without this Spark counts the classes with an extra pass and a training
    part lacking label 7 would get a shorter probability vector.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": slots, "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def training_layout(df: DataFrame, key: str = "obs_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition by key and sort within partitions.

    Tree learners sample rows for split candidates and bootstraps per
    partition, so a fixed layout makes a fixed seed repeat its model.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, key).sortWithinPartitions(key)


# Node ids are cached between levels.  The statistics gathered per pass over the
# data are bounded by a fixed size, because a forest's feature draws follow it.
LEARNER_SETTINGS = {"maxMemoryInMB": 256, "cacheNodeIds": True}


def decision_tree(label: str = P.LABEL, seed: int = 42, **params) -> DecisionTreeClassifier:
    """A decision tree; Spark's defaults are gini, depth 5 and 32 bins."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol="features", seed=seed, **(LEARNER_SETTINGS | params)
    )


def random_forest(label: str = P.LABEL, seed: int = 42, **params) -> RandomForestClassifier:
    """A random forest; the tuned one uses entropy, depth 20 and 300 bins."""
    return RandomForestClassifier(
        labelCol=label, featuresCol="features", seed=seed, **(LEARNER_SETTINGS | P.FOREST_DEFAULTS | params)
    )


def build_pipeline(
    features: list[str], classifier, max_categories: int | None = None, handle_invalid: str = "error"
) -> TreePipeline:
    """Assembler, optional categorical indexer, classifier.

    With ``max_categories`` slots holding at most that many distinct values
    become categorical.  ``handle_invalid`` says what happens to rows with a NULL
    feature or a category not seen in training: ``error`` fails the job, ``skip``
    leaves the row out, and ``keep`` scores it, with a spare index for the category.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid=handle_invalid)
    if max_categories is None:
        return TreePipeline(stages=[assembler, classifier])
    return TreePipeline(
        stages=[
            assembler.setOutputCol("rawFeatures"),
            VectorIndexer(
                inputCol="rawFeatures",
                outputCol="features",
                maxCategories=max_categories,
                handleInvalid=handle_invalid,
            ),
            classifier,
        ]
    )


def classifier_of(model: PipelineModel):
    """The fitted classifier, the last stage of a pipeline model."""
    return model.stages[-1]


def is_scorable(model: PipelineModel) -> Column:
    """Whether a row has all features, and in categorical slots only values seen in training."""
    assembler, indexer = model.stages[0], model.stages[1]
    names = assembler.getInputCols()
    checks = [F.col(c).isNotNull() for c in names]
    for slot, values in dict(indexer.categoryMaps).items():
        checks.append(F.coalesce(F.col(names[slot]).cast("double").isin([float(v) for v in dict(values)]), F.lit(False)))
    return F.least(*checks)


def predict_proba(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows: kept columns, prediction and the probability array."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        F.col("prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
    )


def feature_importance(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Importances paired with feature names and ranked.

    Rank 1 is the largest importance; ties go to the name that sorts last.
    """
    return rank_importances(spark, names, model.featureImportances.toArray().tolist())


def rank_importances(spark: SparkSession, names: list[str], weights: list[float]) -> DataFrame:
    """Rank (feature, importance) pairs: largest first, ties by name descending."""
    rows = [(n, float(w)) for n, w in zip(names, weights)]
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
    )
    df = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").desc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def tree_nodes(spark: SparkSession, tree, names: list[str], path: str) -> DataFrame:
    """A tree's nodes as rows, numbered in pre-order from 0 at the root.

    The model is saved to ``path`` and its node data read back; depth is
    derived from the parent links level by level.  Internal nodes send a
    value <= ``threshold`` to ``left_id`` or, if they split a categorical slot,
    a value among ``left_categories``; the other of the two columns is NULL.
    """
    tree.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("split.featureIndex") + 1)
    leaf = F.col("leftChild") < 0
    categorical = F.col("split.numCategories") >= 0
    nodes = data.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, name_of).alias("feature"),
        F.when(~leaf & ~categorical, F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        F.when(~leaf & categorical, F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_id"),
        F.col("prediction"),
    )
    depth = _node_depths(spark, nodes, tree.depth)
    return nodes.join(depth, "node_id").select(
        "node_id", "depth", "is_leaf", "feature", "threshold", "left_id", "right_id", "prediction", "left_categories"
    )


def _node_depths(spark: SparkSession, nodes: DataFrame, max_depth: int) -> DataFrame:
    edges = nodes.where(~F.col("is_leaf")).select(
        "node_id", F.explode(F.array("left_id", "right_id")).alias("child")
    )
    level = spark.range(1).select(F.lit(0).cast("int").alias("node_id"), F.lit(0).alias("depth"))
    levels = [level]
    for d in range(1, max_depth + 1):
        level = level.join(edges, "node_id").select(
            F.col("child").cast("int").alias("node_id"), F.lit(d).alias("depth")
        )
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def model_params(model) -> list[tuple[str, str]]:
    """(name, value) of every parameter the fitted classifier carries."""
    pairs = []
    for param, value in model.extractParamMap().items():
        pairs.append((param.name, str(value)))
    return sorted(pairs)


def forest_summary(trees: GrownTrees) -> dict:
    """Tree count, total node count and largest tree depth of a grown forest, which is not loaded for it."""
    tops = trees.tops
    roots = [(tree, number, int(tops[tree]["depth"][node])) for (tree, number), node in trees.leaves.items()]
    root = F.broadcast(trees.spark.createDataFrame(roots, "treeID int, leaf int, top int"))
    row = trees.grown.join(root, ["treeID", "leaf"]).agg(
        F.count_if(F.col("depth") > 0).alias("below"), F.max(F.col("depth") + F.col("top")).alias("depth")
    ).first()
    return {
        "num_trees": len(tops),
        "total_nodes": sum(len(top["depth"]) for top in tops.values()) + row["below"],
        "max_tree_depth": max(row["depth"] or 0, *(int(top["depth"].max()) for top in tops.values())),
    }
