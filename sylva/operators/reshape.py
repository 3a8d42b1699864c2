"""Reshaping the one-hot groups: compact indexes, long form and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import first_set_index, non_null_strings, recode


def onehot_to_index(
    df: DataFrame,
    groups: dict[str, list[str]],
    keep: list[str],
    label: str = P.LABEL,
) -> DataFrame:
    """Replace each one-hot group by the 0-based position of its first 1.

    A group with no 1 gives -1.0; NULL, 0 and 2 all count as not set.  The
    label becomes a double and keeps NULL and out-of-range values.
    """
    cols = [F.col(c) for c in keep] + [F.col(label).cast("double").alias(label)]
    cols += [first_set_index(members).alias(name) for name, members in groups.items()]
    return df.select(*cols)


def compact_observations(current: DataFrame) -> DataFrame:
    """Compact 13-column shape of raw current rows (plus ``obs_id``)."""
    return onehot_to_index(
        current,
        {P.REGION_INDEX: P.RAW_REGION_COLS, P.SOIL_INDEX: P.RAW_SOIL_COLS},
        keep=["obs_id"] + P.MEASUREMENTS,
    )


def compact_from_wide(wide: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Compact shape of wide rows whose indicators are numbered from 0."""
    return onehot_to_index(
        wide,
        {P.REGION_INDEX: P.REGION_COLS, P.SOIL_INDEX: P.SOIL_COLS},
        keep=(keep or []) + P.MEASUREMENTS,
    )


def _indicator_entries():
    """(group, model name, raw column) of all 44 indicators, in stored order."""
    return [("wilderness", w, r) for w, r in zip(P.REGION_COLS, P.RAW_REGION_COLS)] + [
        ("soil", w, r) for w, r in zip(P.SOIL_COLS, P.RAW_SOIL_COLS)
    ]


def unpivot_indicators(current: DataFrame) -> DataFrame:
    """One (obs_id, grp, indicator, value) row per indicator column; NULLs kept."""
    entries = F.array(
        *[
            F.struct(F.lit(g).alias("grp"), F.lit(w).alias("indicator"), F.col(r).alias("value"))
            for g, w, r in _indicator_entries()
        ]
    )
    return current.select("obs_id", F.inline(entries))


def indicator_names(current: DataFrame) -> DataFrame:
    """One row per set indicator (value 1): a group set twice gives two rows.

    Unset indicators explode to NULL entries, which the filter that
    follows in the same generated stage drops.
    """
    entries = F.array(
        *[
            F.when(F.col(r) == 1, F.struct(F.lit(g).alias("grp"), F.lit(w).alias("indicator")))
            for g, w, r in _indicator_entries()
        ]
    )
    return (
        current.select("obs_id", F.explode(entries).alias("_e"))
        .where(F.col("_e").isNotNull())
        .select("obs_id", "_e.grp", "_e.indicator")
    )


def species_name(label) -> "F.Column":
    """Species name of a label; other values fall to the last name, NULL stays NULL."""
    mapping = {i + 1: name for i, name in enumerate(P.SPECIES_NAMES)}
    return recode(label, mapping, default=P.SPECIES_NAMES[-1])


def _set_names(cols: list[str], names: list[str]):
    return non_null_strings(*[F.when(F.col(c) == 1, F.lit(n)) for c, n in zip(cols, names)])


def named_observations(current: DataFrame) -> DataFrame:
    """Readable region, soil and species names, one row per set region and soil.

    A cell with no region or no soil set has no row; one with two set
    regions has two, as the exploration shape keeps every set indicator.
    """
    return (
        current.select(
            "obs_id",
            *P.MEASUREMENTS,
            species_name(F.col(P.LABEL)).alias(P.LABEL),
            F.explode(_set_names(P.RAW_REGION_COLS, P.REGION_NAMES)).alias("Region"),
            _set_names(P.RAW_SOIL_COLS, P.SOIL_COLS).alias("_soils"),
        )
        .select("*", F.explode("_soils").alias("Soil"))
        .drop("_soils")
    )


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct non-NULL values of each text column, with 1-based codes.

    Values sort by code point (binary order), as a factor's levels.  Only
    the distinct values, a small set, reach the ranking window.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
        ).alias("e")
    ).select("e.*")
    levels = long.where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.withColumn("code", F.row_number().over(w).cast("int"))


def preview_rows(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order: a repeatable look at a table."""
    return df.orderBy(*order_by).limit(n)
