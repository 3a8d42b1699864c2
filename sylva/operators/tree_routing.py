"""Scoring rows from an exported node table alone, without the model object.

Every row starts at the root and moves one level per step: to the left
child when its value of the node's feature is <= the threshold, or is among the
left categories, else to the right child.  Each step is an equi-join of the rows
with the node table, which Spark broadcasts while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_through_tree(
    rows: DataFrame, nodes: DataFrame, features: list[str], key: str = "obs_id"
) -> DataFrame:
    """(key, leaf_id, prediction) of every row, walking the node table level by level."""
    names = F.array(*[F.lit(n) for n in features])
    table = nodes.select(
        F.col("node_id"),
        F.col("is_leaf"),
        (F.array_position(names, F.col("feature")) - 1).cast("int").alias("_fi"),
        F.col("threshold"),
        F.col("left_categories") if "left_categories" in nodes.columns else F.lit(None).cast("array<double>").alias("left_categories"),
        F.col("left_id"),
        F.col("right_id"),
        F.col("prediction"),
    )
    depth = int(nodes.agg(F.max("depth")).first()[0] or 0)
    step_table = table.drop("prediction")
    walk = rows.select(
        F.col(key),
        F.array(*[F.col(c).cast("double") for c in features]).alias("_x"),
        F.lit(0).alias("node_id"),
    )
    for _ in range(depth):
        walk = walk.join(step_table, "node_id").select(
            key,
            "_x",
            F.when(F.col("is_leaf"), F.col("node_id"))
            .when(
                (F.get("_x", F.col("_fi")) <= F.col("threshold"))
                | F.array_contains("left_categories", F.get("_x", F.col("_fi"))),
                F.col("left_id"),
            )
            .otherwise(F.col("right_id"))
            .alias("node_id"),
        )
    leaves = table.where("is_leaf").select("node_id", "prediction")
    return walk.join(leaves, "node_id").select(key, F.col("node_id").alias("leaf_id"), "prediction")
