"""Model jobs on small tables: repeatable models, saved forests and the tables of a whole run."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import evaluation as ev
from sylva.operators import models as M
from sylva.operators.tree_routing import route_through_tree
from sylva.plans import modeling

FIT = """
import sys
from pyspark.sql import SparkSession
from sylva.plans import modeling
spark = SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false").getOrCreate()
run = modeling.DefaultTree(spark, sys.argv[2], 42, "fit", None)
print("TREE", hash(run.tree.toDebugString.partition("\\n")[2]))
"""


def test_a_seed_gives_the_same_tree_on_any_number_of_cores(small_dir):
    env = os.environ | {"PYTHONHASHSEED": "0", "PYTHONPATH": os.pathsep.join(sys.path)}
    trees = {
        subprocess.run([sys.executable, "-c", FIT, f"local[{n}]", small_dir], env=env, capture_output=True, text=True, check=True)
        .stdout.rpartition("TREE")[2]
        for n in (2, 8)
    }
    assert len(trees) == 1


def test_baseline_on_tables_of_a_hundred_billion_rows(spark):
    half = 50_000_000_000
    counts = spark.createDataFrame([(1.0, half, half), (2.0, half, half)], "label double, n_train long, n_test long")
    assert ev.baseline_from_counts(counts).first()["baseline"] == 0.5


def test_exported_categorical_tree_routes_like_the_model(spark, scratch):
    rows = spark.range(400).select(
        F.col("id").alias("obs_id"), (F.col("id") % 7).cast("double").alias("kind"), (F.col("id") % 50).cast("double").alias("x")
    ).withColumn(P.LABEL, F.when(F.col("kind").isin(1, 3, 6), 1.0).when(F.col("x") > 20, 2.0).otherwise(3.0))
    pipeline = M.build_pipeline(["kind", "x"], M.decision_tree(), max_categories=10)
    model = pipeline.fit(M.with_class_slots(rows))
    nodes = M.tree_nodes(spark, M.classifier_of(model), ["kind", "x"], f"{scratch}/tree")
    assert nodes.where("left_categories IS NOT NULL AND threshold IS NULL").count() > 0
    routed = route_through_tree(rows, nodes, ["kind", "x"]).select("obs_id", F.col("prediction").alias("routed"))
    scored = model.transform(rows).select("obs_id", "prediction").join(routed, "obs_id")
    assert scored.count() == 400 and scored.where("prediction <> routed").count() == 0
