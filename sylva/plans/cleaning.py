"""Jobs that clean and audit the observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators import observations as obs
from sylva.plans.common import (
    CLEAN_CTE_SQL,
    CURRENT_CTE_SQL,
    OBSERVATION_REASONS_SQL,
    invalid_sql,
    set_count_sql,
)
from sylva.plans.common import current as current_cells
from sylva.plans.common import feed, output_dir
from sylva.operators.imputation import fill_missing
from sylva.operators.reshape import compact_observations
from sylva.workspace import write_table


def observation_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versions of every cell; the written history also holds each version's values."""
    path = output_dir(spark, "observation_history", out_dir)
    history = write_table(obs.observation_history(feed(spark, data_dir)), f"{path}/history")
    return history.select("obs_id", "version", "valid_from", "valid_to", "changed")


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without lines loaded twice."""
    return obs.dedupe_observations(feed(spark, data_dir))


def current_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-cell table (newest load per cell) and return it."""
    path = output_dir(spark, "current_observations", out_dir)
    return write_table(current_cells(spark, data_dir), f"{path}/current_observations")


def quarantine_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines training could not use, with reasons, and return them."""
    path = output_dir(spark, "quarantine_observations", out_dir)
    bad = obs.quarantine_observations(feed(spark, data_dir))
    return write_table(bad, f"{path}/quarantine")


def clean_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean wide training table and return it."""
    path = output_dir(spark, "clean_observations", out_dir)
    return write_table(obs.clean_observations(feed(spark, data_dir)), f"{path}/clean_observations")


def fill_missing_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells that only lack measurements, with each gap filled by its soil's median over the clean cells."""
    path = output_dir(spark, "fill_missing_measurements", out_dir)
    current = write_table(current_cells(spark, data_dir), f"{path}/current_observations")
    reasons = obs.observation_reasons()
    gaps = compact_observations(current.where(reasons == F.array(F.lit("measurement_null"))))
    clean = compact_observations(current.where(F.size(reasons) == 0))
    filled = fill_missing(gaps, clean).select("obs_id", *P.COMPACT_FEATURES, P.LABEL, "filled")
    return write_table(filled, f"{path}/filled_observations")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines, distinct lines, repeats, cells and lines later superseded."""
    return obs.duplicate_audit(feed(spark, data_dir))


def onehot_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each one-hot group is well formed, empty, multiply set or invalid."""
    return obs.onehot_group_audit(feed(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per feed column, in stored order."""
    return obs.null_audit(feed(spark, data_dir))


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and correction loads per survey day."""
    return obs.late_load_audit(feed(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the wide table as the CSV loader produces it, every line kept."""
    return obs.table_profile(obs.loaded_wide(feed(spark, data_dir)))


# SQL statements computing the same results, for checks against DuckDB.

DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM cover_observations"

CURRENT_CELLS_SQL = f"WITH {CURRENT_CTE_SQL} SELECT * FROM current_rows"

QUARANTINED_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cover_observations),
r AS (SELECT obs_id, loaded_at, source_file, {OBSERVATION_REASONS_SQL} AS reasons FROM d)
SELECT * FROM r WHERE len(reasons) > 0
"""

CLEAN_CELLS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"

LINES_PER_FILE_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM cover_observations GROUP BY ALL),
m AS (
  SELECT source_file, obs_id, copies,
         CASE WHEN loaded_at < max(loaded_at) OVER (PARTITION BY obs_id) THEN 1 ELSE 0 END AS superseded
  FROM g
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS line_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT obs_id) AS BIGINT) AS cells,
       CAST(sum(superseded) AS BIGINT) AS superseded_rows
FROM m GROUP BY source_file
"""


def _status_sql(cols: list[str]) -> str:
    n = set_count_sql(cols)
    return (
        f"CASE WHEN coalesce({invalid_sql(cols)}, false) THEN 'invalid' "
        f"WHEN ({n}) = 0 THEN 'none' WHEN ({n}) = 1 THEN 'one' ELSE 'several' END"
    )


ONEHOT_STATUS_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cover_observations),
s AS (SELECT {_status_sql(P.RAW_REGION_COLS)} AS w, {_status_sql(P.RAW_SOIL_COLS)} AS s FROM d),
c AS (
  SELECT 'wilderness' AS grp, w AS status, count(*) AS n FROM s GROUP BY w
  UNION ALL
  SELECT 'soil' AS grp, s AS status, count(*) AS n FROM s GROUP BY s
),
grid AS (
  SELECT * FROM (VALUES {", ".join(f"('{g}', '{st}')" for g in ("wilderness", "soil") for st in obs.ONEHOT_STATUSES)})
  AS t(grp, status)
)
SELECT grid.grp, grid.status, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN c ON grid.grp = c.grp AND grid.status = c.status
"""

MISSING_PER_COLUMN_SQL = (
    "WITH a AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS m{i}" for i, c in enumerate(P.FEED_COLUMNS))
    + " FROM cover_observations)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(m{i} AS BIGINT) AS missing_rows, m{i} > 0 AS has_missing FROM a"
        for i, c in enumerate(P.FEED_COLUMNS)
    )
)

WIDE_TABLE_PROFILE_SQL = (
    "SELECT position, column_name, data_type, "
    "(SELECT CAST(count(*) AS BIGINT) FROM cover_observations) AS row_count, "
    f"CAST({len(P.WIDE_COLUMNS)} AS INTEGER) AS column_count FROM (VALUES "
    + ", ".join(
        f"({i}, '{c}', '{'double' if c == P.LABEL else 'int'}')" for i, c in enumerate(P.WIDE_COLUMNS)
    )
    + ") AS t(position, column_name, data_type)"
)

LATE_LOADS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT surveyed_at, loaded_at, obs_id, source_file FROM cover_observations),
x AS (SELECT *, datediff('microsecond', surveyed_at, loaded_at) / 86400e6 AS delay FROM d)
SELECT CAST(surveyed_at AS DATE) AS survey_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay > 8) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE starts_with(source_file, 'corrections-')) AS BIGINT) AS correction_lines,
       max(delay) AS max_delay_days
FROM x GROUP BY 1
"""

_VALUES = [*P.MEASUREMENTS, *P.RAW_REGION_COLS, *P.RAW_SOIL_COLS, P.LABEL]
CELL_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cover_observations),
v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
         {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _VALUES)}
  FROM d WINDOW w AS (PARTITION BY obs_id ORDER BY loaded_at)
)
SELECT obs_id, CAST(version AS INTEGER) AS version, loaded_at AS valid_from, valid_to,
       list_filter([{", ".join(f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _VALUES)}],
                   lambda x: x IS NOT NULL) AS changed
FROM v
"""

FILLED_CELLS_SQL = f"""
WITH {CURRENT_CTE_SQL},
checked AS (
  SELECT obs_id, {", ".join(P.MEASUREMENTS)}, {OBSERVATION_REASONS_SQL} AS reasons,
    CAST(list_position([{", ".join(P.RAW_REGION_COLS)}], 1) - 1 AS DOUBLE) AS {P.REGION_INDEX},
    CAST(list_position([{", ".join(P.RAW_SOIL_COLS)}], 1) - 1 AS DOUBLE) AS {P.SOIL_INDEX},
    CAST({P.LABEL} AS DOUBLE) AS {P.LABEL}
  FROM current_rows
),
long AS (
  UNPIVOT (SELECT {P.SOIL_INDEX}, {", ".join(P.MEASUREMENTS)} FROM checked WHERE len(reasons) = 0)
  ON {", ".join(P.MEASUREMENTS)} INTO NAME feature VALUE v
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY {P.SOIL_INDEX}, feature ORDER BY v) AS i,
    count(*) OVER (PARTITION BY {P.SOIL_INDEX}, feature) AS n,
    row_number() OVER (PARTITION BY feature ORDER BY v) AS i_all, count(*) OVER (PARTITION BY feature) AS n_all
  FROM long
),
own AS (SELECT {P.SOIL_INDEX}, feature, v FROM places WHERE i = (n + 1) // 2),
overall AS (SELECT feature, v FROM places WHERE i_all = (n_all + 1) // 2)
SELECT obs_id,
  {", ".join(f"coalesce({c}, (SELECT v FROM own WHERE own.soil = g.soil AND feature = '{c}'), (SELECT v FROM overall WHERE feature = '{c}')) AS {c}" for c in P.MEASUREMENTS)},
  {P.REGION_INDEX}, {P.SOIL_INDEX}, {P.LABEL},
  list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in P.MEASUREMENTS)}], lambda x: x IS NOT NULL) AS filled
FROM checked g WHERE reasons = ['measurement_null']
"""
