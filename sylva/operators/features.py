"""Feature preparation: feature arrays and categorical slot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P


def assemble_array(
    df: DataFrame,
    cols: list[str],
    out: str = "features",
    keep: list[str] | None = None,
    label: str = P.LABEL,
) -> DataFrame:
    """Pack numeric columns into one ``array<double>`` in column order, label beside it."""
    packed = F.array(*[F.col(c).cast("double") for c in cols]).alias(out)
    return df.select(*(keep or []), packed, label)


def index_categorical_slots(
    df: DataFrame, cols: list[str], max_categories: int = P.MAX_CATEGORIES
) -> DataFrame:
    """Categorical slots (at most ``max_categories`` distinct values) and their indexes.

    The value 0.0 gets category 0 and the other values 1, 2, ... in
    ascending order, as a vector indexer numbers them.  Distinct values are
    found by one grouped pass over (slot, value) pairs with map-side
    combining; only slots that qualify reach the ranking window.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(cols)
        ]
    )
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    sizes = values.groupBy("slot").agg(F.count(F.lit(1)).alias("_n"))
    small = F.broadcast(sizes.where(F.col("_n") <= max_categories).select("slot"))
    kept = values.join(small, "slot")
    nonzero_rank = F.row_number().over(
        Window.partitionBy("slot").orderBy((F.col("value") == 0).cast("int").desc(), "value")
    )
    has_zero = F.max((F.col("value") == 0).cast("int")).over(Window.partitionBy("slot"))
    return kept.select(
        F.col("slot").cast("int").alias("slot"),
        "feature",
        "value",
        F.when(F.col("value") == 0, 0)
        .otherwise(nonzero_rank - has_zero)
        .cast("int")
        .alias("category"),
    )
