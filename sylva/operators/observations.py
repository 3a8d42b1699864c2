"""Cleaning the observation feed: copies, corrections, validation, audits.

The feed holds one row per loaded CSV line.  Lines loaded twice are exact
copies, and a correction reloads a cell later with new values; the newest
``loaded_at`` holds a cell's current values.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import has_invalid_indicator, non_null_strings, set_count

# Names of the validation checks, in the order they are reported.
OBSERVATION_CHECKS = ["measurement_null", "hillshade_range", "label", "wilderness", "soil"]


# Lines with all their columns that a task sorts or hashes at a time.
LINES_PER_TASK = 250_000


def dealt_by_cell(feed: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """The feed's lines, dealt out by cell to tasks that grow in number with the lines.

    Stored lines are small and grow many times over when they are read.  What follows
    works on a cell's lines in one task, so it needs the same memory for any feed.
    """
    tasks = max(feed.sparkSession.sparkContext.defaultParallelism, math.ceil(feed.count() / lines_per_task))
    return feed.repartition(tasks, "obs_id")


def dedupe_observations(feed: DataFrame) -> DataFrame:
    """Drop lines that repeat in every column (NULL equal to NULL)."""
    return dealt_by_cell(feed).distinct()


def newest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the row with the greatest ``order`` for each key.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so copies and older versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_observations(feed: DataFrame) -> DataFrame:
    """Each cell's newest loaded row; repeats and row order do not matter."""
    return newest_per_key(dealt_by_cell(feed), ["obs_id"], "loaded_at")


def _zero_filled(cols: list[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in cols])


def _group_ok(cols: list[str]) -> Column:
    """Whether a single 1 is left when zeros and NULLs are taken away."""
    return F.array_remove(_zero_filled(cols), F.lit(0)) == F.array(F.lit(1))


def observation_reasons(
    region_cols: list[str] = P.RAW_REGION_COLS,
    soil_cols: list[str] = P.RAW_SOIL_COLS,
) -> Column:
    """Names of the failed checks of a feed row, in check order, each once."""
    checks = [
        ("measurement_null", reduce(or_, [F.col(c).isNull() for c in P.MEASUREMENTS])),
        ("hillshade_range", F.greatest(*[~F.col(c).between(0, 255) for c in P.HILLSHADES])),
        ("label", F.coalesce(~F.col(P.LABEL).between(1, 7), F.lit(True))),
        ("wilderness", ~_group_ok(region_cols)),
        ("soil", ~_group_ok(soil_cols)),
    ]
    return non_null_strings(*[F.when(c, F.lit(n)) for n, c in checks])


def quarantine_observations(feed: DataFrame) -> DataFrame:
    """Distinct feed lines that training could not use, with their reasons.

    Lines equal in (obs_id, loaded_at) are copies, so the checks run on
    every line first and only the failing lines' narrow results are
    shuffled to remove the copies.
    """
    return (
        feed.select("obs_id", "loaded_at", "source_file", observation_reasons().alias("reasons"))
        .where(F.size("reasons") > 0)
        .distinct()
    )


def to_wide(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Model shape: indicators renamed from 0 with NULL as 0, label as double."""
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.col(c) for c in P.MEASUREMENTS]
    cols += [
        F.coalesce(F.col(r), F.lit(0)).alias(w)
        for r, w in zip(P.RAW_REGION_COLS + P.RAW_SOIL_COLS, P.REGION_COLS + P.SOIL_COLS)
    ]
    cols.append(F.col(P.LABEL).cast("double").alias(P.LABEL))
    return df.select(*cols)


def loaded_wide(feed: DataFrame) -> DataFrame:
    """The 55 wide columns of every line, as the CSV loader names them."""
    cols = [F.col(c) for c in P.MEASUREMENTS]
    cols += [
        F.col(r).alias(w)
        for r, w in zip(P.RAW_REGION_COLS + P.RAW_SOIL_COLS, P.REGION_COLS + P.SOIL_COLS)
    ]
    cols.append(F.col(P.LABEL).cast("double").alias(P.LABEL))
    return feed.select(*cols)


def observation_history(feed: DataFrame) -> DataFrame:
    """Every loaded version of each cell, with its period of validity and the columns that it changed.

    Output has ``obs_id``, ``version``, ``valid_from``, ``valid_to`` (NULL for
    the newest), ``changed`` and the version's 55 stored values.  Lines equal in
    (obs_id, loaded_at) are copies.  One shuffle by cell serves all windows.
    """
    values = [*P.MEASUREMENTS, *P.RAW_REGION_COLS, *P.RAW_SOIL_COLS, P.LABEL]
    versions = Window.partitionBy("obs_id").orderBy("loaded_at")
    before = F.lag(F.struct("loaded_at", *values)).over(versions)
    lines = feed.select("obs_id", "loaded_at", *values).withColumn("before", before)
    changed = non_null_strings(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values])
    return lines.where(~F.col("loaded_at").eqNullSafe(F.col("before.loaded_at"))).select(
        "obs_id",
        F.row_number().over(versions).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(versions).alias("valid_to"),
        F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"),
        *values,
    )


def clean_observations(feed: DataFrame) -> DataFrame:
    """Training table: each cell's current row if it passes every check.

    A cell whose current row fails is left out, even when an older row was
    valid.  Output is wide, keyed by ``obs_id`` with ``survey_tile`` kept.
    Each line is checked before the newest line per cell is chosen.  A valid
    line has a single 1 in each one-hot group, so the shuffle moves its position
    and not the 44 indicators.
    """
    groups = {"_region": (P.RAW_REGION_COLS, P.REGION_COLS), "_soil": (P.RAW_SOIL_COLS, P.SOIL_COLS)}
    checked = feed.select(
        "obs_id", "survey_tile", "loaded_at", *P.MEASUREMENTS, P.LABEL,
        *[F.array_position(_zero_filled(raw), 1).cast("int").alias(g) for g, (raw, _) in groups.items()],
        (F.size(observation_reasons()) == 0).alias("_valid"),
    )
    indicators = [(F.col(g) == i).cast("int").alias(c) for g, (_, cols) in groups.items() for i, c in enumerate(cols, 1)]
    return current_observations(checked).where("_valid").select(
        "obs_id", "survey_tile", *P.MEASUREMENTS, *indicators, F.col(P.LABEL).cast("double").alias(P.LABEL)
    )


def clean_cells(current: DataFrame) -> DataFrame:
    """The training table from rows that are each cell's newest already."""
    return to_wide(current.where(F.size(observation_reasons()) == 0), keep=["obs_id", "survey_tile"])


def duplicate_audit(feed: DataFrame) -> DataFrame:
    """Per source file: lines, distinct lines, repeats, cells and superseded lines.

    Lines equal in (obs_id, loaded_at) are copies, so one shuffle of three
    narrow columns groups the copies and counts them; a second finds each
    cell's newest load.
    """
    copies = feed.groupBy("source_file", "obs_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    newest = F.max("loaded_at").over(Window.partitionBy("obs_id"))
    marked = copies.select(
        "source_file",
        "obs_id",
        "copies",
        (F.col("loaded_at") < newest).cast("long").alias("superseded"),
    )
    return (
        marked.groupBy("source_file")
        .agg(
            F.sum("copies").alias("line_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("obs_id").alias("cells"),
            F.sum("superseded").alias("superseded_rows"),
        )
        .select(
            "source_file",
            "line_rows",
            "distinct_rows",
            (F.col("line_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "cells",
            "superseded_rows",
        )
    )


ONEHOT_STATUSES = ["one", "none", "several", "invalid"]


def _group_status(cols: list[str]) -> Column:
    n = set_count(cols)
    return (
        F.when(has_invalid_indicator(cols), "invalid")
        .when(n == 0, "none")
        .when(n == 1, "one")
        .otherwise("several")
    )


def onehot_group_audit(feed: DataFrame) -> DataFrame:
    """Counts of well formed, empty, multiply set and invalid one-hot groups.

    Statuses are computed per line and copies (lines equal in obs_id and
    loaded_at) removed on the narrow result; a single aggregation then
    yields all eight counts, turned into rows so absent statuses show 0.
    """
    groups = [("wilderness", P.RAW_REGION_COLS), ("soil", P.RAW_SOIL_COLS)]
    statuses = feed.select(
        "obs_id", "loaded_at", *[_group_status(cols).alias(g) for g, cols in groups]
    ).distinct()
    aggs = [
        F.count_if(F.col(g) == s).alias(f"{g}__{s}")
        for g, _ in groups
        for s in ONEHOT_STATUSES
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(g).alias("grp"), F.lit(s).alias("status"), F.col(f"{g}__{s}").alias("rows"))
            for g, _ in groups
            for s in ONEHOT_STATUSES
        ]
    )
    return statuses.agg(*aggs).select(F.inline(pairs))


def null_audit(df: DataFrame) -> DataFrame:
    """Per column, in stored order: how many values are missing (NULL or NaN)."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"m{len(aggs)}"))
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"m{i}").alias("missing_rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.inline(pairs))
        .select("column_name", "missing_rows", (F.col("missing_rows") > 0).alias("has_missing"), "position")
        .orderBy("position")
        .drop("position")
    )


def table_profile(wide: DataFrame) -> DataFrame:
    """Row count, column count and each column's position, name and type."""
    fields = wide.schema.fields
    meta = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        wide.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.inline(meta), "row_count", F.lit(len(fields)).alias("column_count"))
        .orderBy("position")
    )


def late_load_audit(feed: DataFrame, late_days: int = 8) -> DataFrame:
    """Per survey day: distinct lines, lines loaded late, correction lines, largest delay.

    A line is late when it was loaded more than ``late_days`` days after
    the cell was surveyed; correction lines come from ``corrections-`` files.
    This sizes how far back a streaming count must accept updates.
    """
    delay_days = F.expr("timestampdiff(MICROSECOND, surveyed_at, loaded_at)") / 86_400e6
    lines = feed.select("surveyed_at", "loaded_at", "obs_id", "source_file").distinct()
    return lines.groupBy(F.to_date("surveyed_at").alias("survey_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_days > late_days).alias("late_lines"),
        F.count_if(F.col("source_file").startswith("corrections-")).alias("correction_lines"),
        F.max(delay_days).alias("max_delay_days"),
    )
