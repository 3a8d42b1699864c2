"""Class balance and column profiles of the training table.

Every profile is a grouped count with map-side partial aggregation, so a
hot key (a tile holding a third of all rows) is reduced before the
shuffle; ratios are computed on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P


def class_counts(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Rows per label present, in label order."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).orderBy(label)


def class_priors(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Rows and share of all rows per label, in label order."""
    counts = class_counts(df, label)
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("rows") / total).orderBy(label)


def class_imbalance(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Largest class count over smallest, with both classes; ties to the lower label."""
    counts = class_counts(df, label)
    return counts.agg(
        F.max_by(label, F.struct(F.col("rows"), -F.col(label))).alias("largest_class"),
        F.max("rows").alias("largest_rows"),
        F.min_by(label, F.struct(F.col("rows"), F.col(label))).alias("smallest_class"),
        F.min("rows").alias("smallest_rows"),
    ).withColumn("ratio", F.col("largest_rows") / F.col("smallest_rows"))


def class_weights(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Rows of each label, and the ``weight`` per row that gives all labels the same total."""
    everything = Window.partitionBy(F.lit(0))  # over one row per label
    weight = F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).withColumn("weight", weight)


def split_class_counts(df: DataFrame, label: str = P.LABEL, split: str = "split") -> DataFrame:
    """Rows per split part and label, with each label's share of its part."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    part = F.sum("rows").over(Window.partitionBy(split))
    return counts.withColumn("share", F.col("rows") / part)


def class_by_group(df: DataFrame, group: str, label: str = P.LABEL) -> DataFrame:
    """Rows per (group, label) pair that occurs; NULL is a group of its own."""
    return df.groupBy(group, label).agg(F.count(F.lit(1)).alias("rows"))


def group_dominance(
    counts: DataFrame, group: str, label: str, label_order: dict[str, int]
) -> DataFrame:
    """Per group: distinct labels, the top label and its share of the group.

    Ties on the count go to the label that comes first in ``label_order``.
    """
    order = F.coalesce(
        *[F.when(F.col(label) == k, F.lit(v)) for k, v in label_order.items()],
        F.lit(len(label_order) + 1),
    )
    named = counts.where(F.col(label).isNotNull()).withColumn("_ord", order)
    return named.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("species"),
        F.min_by(label, F.struct(-F.col("rows"), F.col("_ord"))).alias("top_species"),
        F.max("rows").alias("top_rows"),
        F.sum("rows").alias("soil_rows"),
    ).withColumn("top_share", F.col("top_rows") / F.col("soil_rows"))


def class_density_2d(
    df: DataFrame,
    x: str = "Slope",
    y: str = "Elevation",
    x_step: int = 2,
    y_step: int = 50,
    label: str = P.LABEL,
    x_out: str = "slope_bin",
    y_out: str = "elevation_bin",
) -> DataFrame:
    """Rows per grid cell of (x, y) and label: a scatter whose size is bounded."""
    xb = (F.floor(F.col(x) / x_step) * x_step).cast("int").alias(x_out)
    yb = (F.floor(F.col(y) / y_step) * y_step).cast("int").alias(y_out)
    return df.groupBy(xb, yb, label).agg(F.count(F.lit(1)).alias("rows"))


def class_by_tile(df: DataFrame, tile: str = "survey_tile", label: str = P.LABEL) -> DataFrame:
    """Rows per tile and label, with the tile's total and the label's share of it."""
    counts = class_by_group(df, tile, label)
    tile_rows = F.sum("rows").over(Window.partitionBy(tile))
    return counts.withColumn("tile_rows", tile_rows).withColumn(
        "share", F.col("rows") / F.col("tile_rows")
    )


def feature_quantile_bins(
    df: DataFrame, cols: list[str], bins: int = 32, accuracy: int = 1000
) -> DataFrame:
    """Approximate cut points at ``k / bins`` for k = 1..bins-1, per column.

    One pass of ``percentile_approx`` (rank error about 1 / ``accuracy`` of
    the rows) computes every column's cut points at once.
    """
    qs = [k / bins for k in range(1, bins)]
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"q{i}")
        for i, c in enumerate(cols)
    ]
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("values")) for i, c in enumerate(cols)]
    )
    return (
        df.agg(*aggs)
        .select(F.explode(entries).alias("e"))
        .select("e.feature", F.posexplode("e.values").alias("pos", "value"))
        .select(
            "feature",
            (F.col("pos") + 1).cast("int").alias("k"),
            ((F.col("pos") + 1) / F.lit(bins)).alias("q"),
            F.col("value").cast("double").alias("value"),
        )
    )


def approx_column_cardinality(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-NULL values.

    Columns are first turned into (column, value) pairs and grouped by
    column, so one sketch is kept per column and group rather than one
    sketch per column side by side in a single, very wide buffer.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    )
