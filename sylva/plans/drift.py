"""How the cells that are asked about differ from the cells that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.operators.distributions import distribution_drift, value_counts
from sylva.operators.reshape import compact_from_wide
from sylva.plans.common import CLEAN_CTE_SQL, clean
from sylva.sources import read_table


def utc_month(df: DataFrame, col: str) -> Column:
    """Calendar month of a time, such as 2026-03, in UTC whatever the session's time zone."""
    zoned = df.schema[col].dataType.typeName() == "timestamp"
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()) if zoned else F.col(col), "yyyy-MM")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's scoring requests from the clean cells, per feature."""
    requests = read_table(spark, data_dir, "score_requests").distinct()
    monthly = value_counts(requests.withColumn("month", utc_month(requests, "requested_at")), ["month"], P.COMPACT_FEATURES)
    cells = value_counts(compact_from_wide(clean(spark, data_dir)), [], P.COMPACT_FEATURES)
    drift = distribution_drift(monthly, cells, ["month"], F.col("feature").isin(P.MEASUREMENTS))
    return drift.withColumnRenamed("n", "requests")


_FEATURES_SQL = ", ".join(P.COMPACT_FEATURES)
_INDEX_SQL = ", ".join(
    f"CAST(list_position([{', '.join(cols)}], 1) - 1 AS INTEGER) AS {name}"
    for name, cols in ((P.REGION_INDEX, P.REGION_COLS), (P.SOIL_INDEX, P.SOIL_COLS))
)

MONTHLY_DRIFT_SQL = f"""
WITH {CLEAN_CTE_SQL},
asked AS (
  UNPIVOT (SELECT strftime(requested_at, '%Y-%m') AS month, {_FEATURES_SQL} FROM (SELECT DISTINCT * FROM score_requests))
  ON {_FEATURES_SQL} INTO NAME feature VALUE v
),
cells AS (
  UNPIVOT (SELECT {", ".join(P.MEASUREMENTS)}, {_INDEX_SQL} FROM clean)
  ON {_FEATURES_SQL} INTO NAME feature VALUE v
),
counts AS (
  SELECT m.month, x.feature, x.v,
    (SELECT count(*) FROM asked a WHERE a.month = m.month AND a.feature = x.feature AND a.v = x.v) AS p,
    (SELECT count(*) FROM cells c WHERE c.feature = x.feature AND c.v = x.v) AS q
  FROM (SELECT DISTINCT month, feature FROM asked) m
  JOIN (SELECT feature, v FROM asked UNION SELECT feature, v FROM cells) x ON m.feature = x.feature
),
shares AS (
  SELECT *, sum(p) OVER g AS n, p / sum(p) OVER g AS ps, q / sum(q) OVER g AS qs,
    sum(p) OVER up / sum(p) OVER g - sum(q) OVER up / sum(q) OVER g AS gap
  FROM counts
  WINDOW g AS (PARTITION BY month, feature), up AS (PARTITION BY month, feature ORDER BY v)
)
SELECT month, feature, CAST(max(n) AS BIGINT) AS requests,
  CASE WHEN feature IN ('{P.REGION_INDEX}', '{P.SOIL_INDEX}') THEN sum(abs(ps - qs)) / 2 ELSE max(abs(gap)) END AS drift
FROM shares GROUP BY month, feature
"""
