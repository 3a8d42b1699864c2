"""Jobs that reshape, split, sample and profile the clean cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import features as feat
from sylva.operators import profiling as prof
from sylva.operators import reshape
from sylva.operators import sampling
from sylva.operators.evaluation import random_baseline as baseline_of
from sylva.plans.common import (
    CLEAN_CTE_SQL,
    CURRENT_CTE_SQL,
    NAMED_CTE_SQL,
    SPLIT_SQL,
    clean,
    clean_with_split,
    current,
)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells per cover type, in label order."""
    return prof.class_counts(clean(spark, data_dir))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cover type's share of the clean cells: the random-guess priors."""
    return prof.class_priors(clean(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest class count over smallest, with both classes named."""
    return prof.class_imbalance(clean(spark, data_dir))


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells per split part and cover type, with shares within each part."""
    return prof.split_class_counts(clean_with_split(spark, data_dir))


def named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named shape of the current cells, one row per set region and soil."""
    return reshape.named_observations(current(spark, data_dir))


def class_by_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named rows per soil and species: the cover-versus-soil chart data."""
    return prof.class_by_group(named(spark, data_dir), "Soil")


def class_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named rows per region and species: the cover-versus-region chart data."""
    return prof.class_by_group(named(spark, data_dir), "Region")


def species_order() -> dict[str, int]:
    """Label number of each species name, used to break ties."""
    return {name: i + 1 for i, name in enumerate(P.SPECIES_NAMES)}


def soil_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per soil: species count, the dominant species and its share."""
    counts = prof.class_by_group(named(spark, data_dir), "Soil")
    return prof.group_dominance(counts, "Soil", P.LABEL, species_order())


def slope_elevation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells per 2-degree slope band, 50 m elevation band and label."""
    return prof.class_density_2d(clean(spark, data_dir))


def class_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells per survey tile and label, with each label's share of its tile."""
    return prof.class_by_tile(clean(spark, data_dir))


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells with region and soil decoded into two indexes."""
    return reshape.compact_observations(current(spark, data_dir))


def unpivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells' 44 indicators as one key/value row each."""
    return reshape.unpivot_indicators(current(spark, data_dir))


def indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the set indicators of each current cell."""
    return reshape.indicator_names(current(spark, data_dir))


def named_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells with region, soil and species names."""
    return named(spark, data_dir)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels and 1-based codes of the named shape's text columns."""
    return reshape.category_levels(named(spark, data_dir), [P.LABEL, "Region", "Soil"])


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cut points of the ten measurements at 32 equal-frequency bins."""
    return prof.feature_quantile_bins(clean(spark, data_dir), P.MEASUREMENTS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every wide column of the clean cells."""
    return prof.approx_column_cardinality(clean(spark, data_dir), P.WIDE_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell's 54 features as one array, with its label."""
    return feat.assemble_array(clean(spark, data_dir), P.WIDE_FEATURES, keep=["obs_id"])


def index_categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical compact slots (at most 40 values) and their category indexes."""
    compact = reshape.compact_from_wide(clean(spark, data_dir))
    return feat.index_categorical_slots(compact, P.COMPACT_FEATURES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell's keyed 90/10 part."""
    return clean_with_split(spark, data_dir).select("obs_id", "split")


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell's keyed 81/9/10 part."""
    return sampling.train_validation_test_split(clean(spark, data_dir)).select("obs_id", "split")


def sample_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 250,000 clean cells (or all), ranked by their keyed hash."""
    cells = clean(spark, data_dir).drop("survey_tile")
    return sampling.sample_exact(cells, n=P.SAMPLE_SIZE, seed=P.SAMPLE_SEED)


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected accuracy of guessing by training priors on the test part."""
    return baseline_of(clean_with_split(spark, data_dir))


# SQL statements computing the same results, for checks against DuckDB.

CLEAN_CLASS_COUNTS_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1 ORDER BY 1
"""

CLEAN_CLASS_SHARES_SQL = f"""
WITH {CLEAN_CTE_SQL},
c AS (SELECT {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1)
SELECT {P.LABEL}, rows, rows / sum(rows) OVER () AS share FROM c ORDER BY 1
"""

LARGEST_OVER_SMALLEST_CLASS_SQL = f"""
WITH {CLEAN_CTE_SQL},
c AS (SELECT {P.LABEL} AS k, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1),
hi AS (SELECT k, rows FROM c ORDER BY rows DESC, k LIMIT 1),
lo AS (SELECT k, rows FROM c ORDER BY rows, k LIMIT 1)
SELECT hi.k AS largest_class, hi.rows AS largest_rows, lo.k AS smallest_class,
       lo.rows AS smallest_rows, hi.rows / lo.rows AS ratio
FROM hi, lo
"""

SPLIT_CLASS_SHARES_SQL = f"""
WITH {CLEAN_CTE_SQL},
c AS (SELECT {SPLIT_SQL} AS split, {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1, 2)
SELECT split, {P.LABEL}, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM c
"""

NAMED_ROWS_PER_SOIL_SQL = f"""
WITH {NAMED_CTE_SQL}
SELECT Soil, {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM named GROUP BY 1, 2
"""

NAMED_ROWS_PER_REGION_SQL = f"""
WITH {NAMED_CTE_SQL}
SELECT Region, {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM named GROUP BY 1, 2
"""

_SPECIES_ORDER_SQL = "CASE " + " ".join(
    f"WHEN {P.LABEL} = '{n}' THEN {i + 1}" for i, n in enumerate(P.SPECIES_NAMES)
) + " ELSE 99 END"

TOP_SPECIES_PER_SOIL_SQL = f"""
WITH {NAMED_CTE_SQL},
c AS (
  SELECT Soil, {P.LABEL}, count(*) AS rows FROM named WHERE {P.LABEL} IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Soil ORDER BY rows DESC, {_SPECIES_ORDER_SQL}) AS rn,
         count(*) OVER (PARTITION BY Soil) AS species, sum(rows) OVER (PARTITION BY Soil) AS soil_rows
  FROM c
)
SELECT Soil, CAST(species AS INTEGER) AS species, {P.LABEL} AS top_species, CAST(rows AS BIGINT) AS top_rows,
       CAST(soil_rows AS BIGINT) AS soil_rows, rows / soil_rows AS top_share
FROM r WHERE rn = 1
"""

SLOPE_ELEVATION_GRID_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT CAST(floor(Slope / 2.0) * 2 AS INTEGER) AS slope_bin,
       CAST(floor(Elevation / 50.0) * 50 AS INTEGER) AS elevation_bin,
       {P.LABEL}, CAST(count(*) AS BIGINT) AS rows
FROM clean GROUP BY 1, 2, 3
"""

TILE_CLASS_SHARES_SQL = f"""
WITH {CLEAN_CTE_SQL},
c AS (SELECT survey_tile, {P.LABEL}, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1, 2)
SELECT survey_tile, {P.LABEL}, rows, CAST(sum(rows) OVER (PARTITION BY survey_tile) AS BIGINT) AS tile_rows,
       rows / sum(rows) OVER (PARTITION BY survey_tile) AS share
FROM c
"""


def _first_set_sql(cols: list[str]) -> str:
    return "CAST(CASE " + " ".join(f"WHEN {c} = 1 THEN {i}" for i, c in enumerate(cols)) + " ELSE -1 END AS DOUBLE)"


COMPACT_CELLS_SQL = f"""
WITH {CURRENT_CTE_SQL}
SELECT obs_id, {", ".join(P.MEASUREMENTS)}, CAST({P.LABEL} AS DOUBLE) AS {P.LABEL},
       {_first_set_sql(P.RAW_REGION_COLS)} AS wilderness, {_first_set_sql(P.RAW_SOIL_COLS)} AS soil
FROM current_rows
"""

_INDICATOR_STRUCTS_SQL = "[" + ", ".join(
    [f"{{'grp': 'wilderness', 'indicator': '{w}', 'value': {r}}}" for r, w in zip(P.RAW_REGION_COLS, P.REGION_COLS)]
    + [f"{{'grp': 'soil', 'indicator': '{w}', 'value': {r}}}" for r, w in zip(P.RAW_SOIL_COLS, P.SOIL_COLS)]
) + "]"

INDICATOR_ROWS_SQL = f"""
WITH {CURRENT_CTE_SQL},
u AS (SELECT obs_id, unnest({_INDICATOR_STRUCTS_SQL}) AS e FROM current_rows)
SELECT obs_id, e.grp AS grp, e.indicator AS indicator, CAST(e.value AS INTEGER) AS value FROM u
"""

SET_INDICATOR_ROWS_SQL = f"""
WITH {CURRENT_CTE_SQL},
u AS (SELECT obs_id, unnest({_INDICATOR_STRUCTS_SQL}) AS e FROM current_rows)
SELECT obs_id, e.grp AS grp, e.indicator AS indicator FROM u WHERE e.value = 1
"""

NAMED_CELLS_SQL = f"WITH {NAMED_CTE_SQL} SELECT * FROM named"

FACTOR_LEVELS_SQL = f"""
WITH {NAMED_CTE_SQL},
v AS (
  SELECT DISTINCT '{P.LABEL}' AS column_name, {P.LABEL} AS level FROM named WHERE {P.LABEL} IS NOT NULL
  UNION SELECT DISTINCT 'Region', Region FROM named WHERE Region IS NOT NULL
  UNION SELECT DISTINCT 'Soil', Soil FROM named WHERE Soil IS NOT NULL
)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS code
FROM v
"""

FEATURE_ARRAYS_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT obs_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in P.WIDE_FEATURES)}] AS features, {P.LABEL}
FROM clean
"""

_COMPACT_SLOTS_SQL = "[" + ", ".join(
    [f"{{'slot': {i}, 'feature': '{c}', 'value': CAST({c} AS DOUBLE)}}" for i, c in enumerate(P.MEASUREMENTS)]
    + [
        f"{{'slot': {len(P.MEASUREMENTS)}, 'feature': 'wilderness', 'value': {_first_set_sql(P.REGION_COLS)}}}",
        f"{{'slot': {len(P.MEASUREMENTS) + 1}, 'feature': 'soil', 'value': {_first_set_sql(P.SOIL_COLS)}}}",
    ]
) + "]"

CATEGORY_INDEXES_SQL = f"""
WITH {CLEAN_CTE_SQL},
u AS (SELECT unnest({_COMPACT_SLOTS_SQL}) AS e FROM clean),
d AS (SELECT DISTINCT e.slot AS slot, e.feature AS feature, e.value AS value FROM u WHERE e.value IS NOT NULL),
k AS (SELECT slot FROM d GROUP BY slot HAVING count(*) <= {P.MAX_CATEGORIES}),
r AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.slot ORDER BY value = 0 DESC, value) AS rn,
         max(CAST(value = 0 AS INTEGER)) OVER (PARTITION BY d.slot) AS has_zero
  FROM d JOIN k ON d.slot = k.slot
)
SELECT CAST(slot AS INTEGER) AS slot, feature, value,
       CAST(CASE WHEN value = 0 THEN 0 ELSE rn - has_zero END AS INTEGER) AS category
FROM r
"""

TRAIN_TEST_PARTS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT obs_id, {SPLIT_SQL} AS split FROM clean"

FIRST_CELLS_BY_HASH_SQL = f"""
WITH {CLEAN_CTE_SQL},
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY md5(concat('42:', CAST(obs_id AS VARCHAR))), obs_id) AS BIGINT)
         AS sample_rank
  FROM clean
)
SELECT obs_id, sample_rank, {", ".join(P.WIDE_COLUMNS)} FROM r WHERE sample_rank <= {P.SAMPLE_SIZE}
"""

PRIOR_GUESS_ACCURACY_SQL = f"""
WITH {CLEAN_CTE_SQL},
s AS (SELECT {SPLIT_SQL} AS split, {P.LABEL} FROM clean),
c AS (
  SELECT {P.LABEL},
         count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM s GROUP BY 1
)
SELECT coalesce(sum(n_train * n_test) / (sum(n_train) * sum(n_test)), 0.0) AS baseline,
       CAST(sum(n_train) AS BIGINT) AS train_rows, CAST(sum(n_test) AS BIGINT) AS test_rows
FROM c
"""


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 clean cells by cell id, the table preview a run prints."""
    return reshape.preview_rows(clean(spark, data_dir), ["obs_id"], 20)


FIRST_CLEAN_CELLS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean ORDER BY obs_id LIMIT 20"
