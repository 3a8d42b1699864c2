"""Inputs shared by the jobs: the feed, current cells, clean cells, splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import observations as obs
from sylva.operators.reshape import compact_from_wide
from sylva.operators.sampling import train_test_split
from sylva.sources import read_table
from sylva.workspace import new_run_dir, write_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation feed: one row per loaded line."""
    return read_table(spark, data_dir, "cover_observations")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's newest loaded line."""
    return obs.current_observations(feed(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean wide training table."""
    return obs.clean_observations(feed(spark, data_dir))


def clean_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean cells with their keyed train/test part."""
    return train_test_split(clean(spark, data_dir))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` if given, else a fresh run folder for ``job``."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def training_partitions(rows: int) -> int:
    """Partitions of a training table: a power of two that grows with the square root of ``rows``.

    Tree learners sample rows per partition, so the number follows the row count
    alone: a seed then gives the same model on any machine.  Every partition
    also gathers statistics of all tree nodes, so more of them cost more.
    """
    return 2 ** max(0, round(math.log2(max(1, rows) ** 0.5 / 40)))


def training_tables(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    compact: bool = False,
    cells: DataFrame | None = None,
    key: str = "obs_id",
    split_seed: int = P.SPLIT_SEED,
) -> dict[str, DataFrame]:
    """Write clean cells with their split once, and read back train and test.

    The written table cuts the lineage of cleaning, so the many model fits
    that follow restart from it.  It is then laid out by cell once, so that a
    fixed seed repeats its model.  ``cells`` are wide cells with the column
    ``key``, by default the clean cells of ``data_dir``.  ``compact`` decodes the
    one-hot groups into two indexes first.
    """
    from sylva.operators.models import training_layout
    from sylva.operators.sampling import train_validation_test_split

    cells = clean(spark, data_dir) if cells is None else cells
    if compact:
        cells = compact_from_wide(cells, keep=[key])
    table = write_table(train_validation_test_split(cells, key, split_seed), f"{run_dir}/cells")
    table = training_layout(table, key, training_partitions(table.count())).persist()
    train = table.where(F.col("split") != "test").drop("split")
    return {
        "all": table,
        "train": train,
        "fit": table.where(F.col("split") == "train").drop("split"),
        "validation": table.where(F.col("split") == "validation").drop("split"),
        "test": table.where(F.col("split") == "test").drop("split"),
    }


def release(tables: dict[str, DataFrame]) -> None:
    """Drop the cached training table."""
    tables["all"].unpersist()


# ---------------------------------------------------------------------------
# SQL fragments for checking the jobs against an independent engine (DuckDB)
# over the same tables, registered as views under their table names.

_W = P.RAW_REGION_COLS
_S = P.RAW_SOIL_COLS


def set_count_sql(cols: list[str]) -> str:
    """SQL count of indicators equal to 1."""
    return " + ".join(f"CAST(coalesce({c} = 1, false) AS INTEGER)" for c in cols)


def invalid_sql(cols: list[str]) -> str:
    """SQL test for an indicator value other than 0, 1 or NULL."""
    return " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (0, 1))" for c in cols)


def group_bad_sql(cols: list[str]) -> str:
    """SQL test for a one-hot group that is not exactly one valid 1."""
    return f"(({set_count_sql(cols)}) <> 1 OR coalesce({invalid_sql(cols)}, false))"


MEASUREMENT_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in P.MEASUREMENTS)
HILLSHADE_RANGE_SQL = " OR ".join(f"coalesce({c} NOT BETWEEN 0 AND 255, false)" for c in P.HILLSHADES)
LABEL_BAD_SQL = f"({P.LABEL} IS NULL OR {P.LABEL} NOT BETWEEN 1 AND 7)"

OBSERVATION_REASONS_SQL = f"""list_filter([
    CASE WHEN {MEASUREMENT_NULL_SQL} THEN 'measurement_null' END,
    CASE WHEN {HILLSHADE_RANGE_SQL} THEN 'hillshade_range' END,
    CASE WHEN {LABEL_BAD_SQL} THEN 'label' END,
    CASE WHEN {group_bad_sql(_W)} THEN 'wilderness' END,
    CASE WHEN {group_bad_sql(_S)} THEN 'soil' END
  ], lambda x: x IS NOT NULL)"""

CURRENT_CTE_SQL = """current_rows AS (
  SELECT * FROM cover_observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
)"""

_WIDE_SELECT_SQL = ",\n    ".join(
    list(P.MEASUREMENTS)
    + [f"coalesce({r}, 0) AS {w}" for r, w in zip(_W + _S, P.REGION_COLS + P.SOIL_COLS)]
    + [f"CAST({P.LABEL} AS DOUBLE) AS {P.LABEL}"]
)

CLEAN_CTE_SQL = f"""{CURRENT_CTE_SQL},
clean AS (
  SELECT obs_id, survey_tile,
    {_WIDE_SELECT_SQL}
  FROM current_rows
  WHERE len({OBSERVATION_REASONS_SQL}) = 0
)"""

SPLIT_SQL = (
    "CASE WHEN substr(md5(concat('42:', CAST(obs_id AS VARCHAR))), 1, 8) < 'e6666666' "
    "THEN 'train' ELSE 'test' END"
)

SPECIES_SQL = (
    f"CASE WHEN {P.LABEL} IS NULL THEN NULL "
    + " ".join(f"WHEN {P.LABEL} = {i + 1} THEN '{n}'" for i, n in enumerate(P.SPECIES_NAMES))
    + f" ELSE '{P.SPECIES_NAMES[-1]}' END"
)

_REGION_LIST_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {c} = 1 THEN '{n}' END" for c, n in zip(_W, P.REGION_NAMES)
) + "], lambda x: x IS NOT NULL)"
_SOIL_LIST_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {c} = 1 THEN '{n}' END" for c, n in zip(_S, P.SOIL_COLS)
) + "], lambda x: x IS NOT NULL)"

NAMED_CTE_SQL = f"""{CURRENT_CTE_SQL},
named_regions AS (
  SELECT obs_id, {", ".join(P.MEASUREMENTS)}, {SPECIES_SQL} AS {P.LABEL},
         unnest({_REGION_LIST_SQL}) AS Region, {_SOIL_LIST_SQL} AS soils
  FROM current_rows
),
named AS (
  SELECT obs_id, {", ".join(P.MEASUREMENTS)}, {P.LABEL}, Region, unnest(soils) AS Soil
  FROM named_regions
)"""
