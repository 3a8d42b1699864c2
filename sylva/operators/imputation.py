"""Filling missing measurements with the typical value of similar cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import non_null_strings
from sylva.operators.distributions import medians, value_counts


def group_medians(cells: DataFrame, group: str, features: list[str]) -> DataFrame:
    """One row per ``group`` value with the array ``medians`` of all ``features``, and one for NULL over all cells."""
    counts = value_counts(cells, [group], features)
    overall = counts.groupBy("feature", "value").agg(F.sum("rows").alias("rows"))
    every = medians(counts, [group, "feature"]).unionByName(
        medians(overall, ["feature"]).withColumn(group, F.lit(None).cast(counts.schema[group].dataType))
    )
    each = [F.max(F.when(F.col("feature") == c, F.col("median"))) for c in features]
    return every.groupBy(group).agg(F.array(*each).alias("medians"))


def fill_missing(gaps: DataFrame, cells: DataFrame, group: str = P.SOIL_INDEX, features: list[str] = P.MEASUREMENTS) -> DataFrame:
    """``gaps`` with NULL ``features`` replaced by their median among ``cells`` of the same ``group``.

    Groups without cells take the median over all cells.  ``filled`` names the
    replaced columns in order; values that were present stay.  Where no cell has
    the measurement, it stays NULL and isn't named.
    """
    typical = group_medians(cells, group, features)
    # One row per group, so both are small whatever the number of cells.
    own = typical.where(F.col(group).isNotNull()).withColumnRenamed("medians", "_own")
    overall = typical.where(F.col(group).isNull()).agg(F.first("medians").alias("_all"))
    # Joined in the same job, so that Spark counts the cells' values once for both.
    joined = gaps.join(F.broadcast(own), group, "left").crossJoin(F.broadcast(overall))
    values = [
        F.coalesce(F.get("_own", F.lit(i)), F.get("_all", F.lit(i))).cast(gaps.schema[c].dataType)
        for i, c in enumerate(features)
    ]
    filled = non_null_strings(*[F.when(F.col(c).isNull() & x.isNotNull(), F.lit(c)) for c, x in zip(features, values, strict=True)])
    columns = [F.coalesce(F.col(c), x).alias(c) for c, x in zip(features, values, strict=True)]
    rest = [c for c in gaps.columns if c not in features]
    return joined.select(*rest, *columns, filled.alias("filled"))
