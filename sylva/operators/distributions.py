"""Medians and distances of distributions, from counts of their distinct values.

Rows are counted per value before the shuffle, so a group that holds most of
the rows costs no more than its distinct values do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the stretches of values that are summed up in one task.
BLOCK = 10_000


def value_counts(df: DataFrame, by: list[str], features: list[str]) -> DataFrame:
    """``by, feature, value, rows``: how often each non-NULL value occurs."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    long = df.select(*by, F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("rows"))


def rows_up_to(counts: DataFrame, by: list[str], rows: str = "rows", out: str = "up_to") -> DataFrame:
    """Add ``out``: the ``rows`` with this value or a smaller one, within each group.

    Values are summed within blocks first and blocks are summed after that, so
    no task sorts all values of a group.
    """
    blocks = counts.withColumn("_block", F.floor(F.col("value") / BLOCK))
    sums = blocks.groupBy(*by, "_block").agg(F.sum(rows).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*by, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = blocks.withColumn("_within", F.sum(rows).over(within)).join(sums, [*by, "_block"])
    return joined.withColumn(out, F.col("_before") + F.col("_within")).drop("_block", "_before", "_within")


def medians(counts: DataFrame, by: list[str]) -> DataFrame:
    """``by, median``: the value at place ceil(n / 2) of n values in order, from ``value_counts``."""
    totals = counts.groupBy(*by).agg(F.sum("rows").alias("_n"))
    placed = rows_up_to(counts, by).join(totals, by)
    return placed.where(F.col("up_to") * 2 >= F.col("_n")).groupBy(*by).agg(F.min("value").alias("median"))


def _shares(counts: DataFrame, by: list[str]) -> DataFrame:
    totals = counts.groupBy(*by).agg(F.sum("rows").alias("n"))
    return counts.join(totals, by)


def distribution_drift(sample: DataFrame, reference: DataFrame, by: list[str], numeric: Column) -> DataFrame:
    """How far each group's values lie from a reference: ``by, feature, n, drift``, with drift from 0 to 1.

    Both inputs come from ``value_counts``, and only ``sample`` is grouped by ``by``.
    Where ``numeric`` holds, drift is the largest gap between the shares of
    values up to any number (Kolmogorov-Smirnov).  Elsewhere it is half the sum of
    the gaps between the shares of each value.
    """
    # The reference at every value of either side, so that no pair of tables needs to be crossed.
    known = reference.select("feature", "value", F.col("rows").alias("_ref"))
    asked = sample.select("feature", "value", F.lit(0).cast("long").alias("_ref"))
    merged = known.unionByName(asked).groupBy("feature", "value").agg(F.sum("_ref").alias("_ref"))
    merged = rows_up_to(merged, ["feature"], "_ref", "_ref_up_to")
    sizes = reference.groupBy("feature").agg(F.sum("rows").alias("_ref_n"))
    merged = merged.join(sizes, "feature", "left")
    share = lambda c: F.coalesce(F.try_divide(c, F.col("_ref_n")), F.lit(0.0)).cast("double")
    merged = merged.select(
        "feature",
        "value",
        share(F.col("_ref")).alias("_here"),
        share(F.col("_ref_up_to")).alias("_to"),
        share(F.col("_ref_up_to") - F.col("_ref")).alias("_below"),
        F.when(F.col("_ref_n") > 0, 1.0).otherwise(0.0).alias("_whole"),
    )
    own = rows_up_to(_shares(sample, [*by, "feature"]), [*by, "feature"]).join(merged, ["feature", "value"])
    to, below = F.col("up_to") / F.col("n"), (F.col("up_to") - F.col("rows")) / F.col("n")
    # Between two values of the sample its share stands still, so the gap is largest next to one of them.
    gap = F.greatest(F.abs(to - F.col("_to")), F.abs(below - F.col("_below")))
    # Values that the sample lacks add the reference's share of them.
    changed = F.abs(F.col("rows") / F.col("n") - F.col("_here")) - F.col("_here")
    drift = F.when(numeric, F.max(gap)).otherwise((F.sum(changed) + F.max("_whole")) / 2)
    return own.groupBy(*by, "feature").agg(
        F.max("n").alias("n"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), drift)).alias("drift")
    )
