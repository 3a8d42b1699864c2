"""Jobs that evaluate earlier model runs from their scored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import comparison, evaluation as ev
from sylva import presets as P
from sylva.plans.common import CLEAN_CTE_SQL, CURRENT_CTE_SQL, clean, current, output_dir
from sylva.sources import read_table
from sylva.workspace import write_table

BY_MODEL = ["model_name"]


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored cells of earlier model runs."""
    return read_table(spark, data_dir, "cover_predictions")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest score per cell and model, with a known label."""
    return ev.newest_labelled(predictions(spark, data_dir))


def valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest score per cell and model, if it passes every output check."""
    return ev.checked_newest(predictions(spark, data_dir)).where("size(reasons) = 0")


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two models' right and wrong predictions on common cells, to tell a real difference from chance."""
    return comparison.compare_model_pairs(scored(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model's probabilities separate every cover type from the rest."""
    return comparison.class_auc(valid_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated confidence against the share of right predictions, per model and confidence band."""
    return comparison.probability_calibration(valid_scores(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells whose label every model's newest score contradicts, for crews to survey again."""
    return comparison.suspect_labels(ev.latest_predictions(predictions(spark, data_dir)), clean(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest score per cell and model."""
    return ev.latest_predictions(predictions(spark, data_dir))


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored rows that break a property of classifier output."""
    return ev.validate_predictions(predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cells each model predicted correctly, on its newest scores."""
    return ev.accuracy(scored(spark, data_dir), BY_MODEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model in long form."""
    return ev.confusion_counts(scored(spark, data_dir), BY_MODEL)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predictions, hits, precision, recall and F1 per model and class."""
    return ev.per_class_metrics(confusion_counts(spark, data_dir), BY_MODEL)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per model."""
    return ev.weighted_f1(per_class_metrics(spark, data_dir), BY_MODEL)


def confusion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide confusion table per model, predicted labels 1 to 7 as columns."""
    return ev.confusion_pivot(scored(spark, data_dir), BY_MODEL)


def evaluate_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every model; write invalid rows, confusion counts and per-class metrics.

    The checked newest scores are written once, and every side table and
    the summary are computed from that table.
    """
    path = output_dir(spark, "evaluate_predictions", out_dir)
    newest = write_table(ev.checked_newest(predictions(spark, data_dir)), f"{path}/newest_scores")
    parts = ev.evaluate_scores(newest, BY_MODEL)
    write_table(parts["invalid"], f"{path}/invalid_scores")
    write_table(parts["confusion"], f"{path}/confusion_counts", partitions=1)
    write_table(parts["per_class"], f"{path}/per_class_metrics", partitions=1)
    return write_table(parts["summary"], f"{path}/summary", partitions=1)


def accuracy_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model and survey tile of the scored cell."""
    return ev.accuracy_by_tile(scored(spark, data_dir), current(spark, data_dir))


# SQL statements computing the same results, for checks against DuckDB.

NEWEST_SCORES_SQL = """
SELECT * FROM cover_predictions
QUALIFY row_number() OVER (PARTITION BY obs_id, model_name ORDER BY scored_at DESC) = 1
"""

_SCORED_CTE_SQL = f"""newest AS ({NEWEST_SCORES_SQL}),
scored AS (SELECT * FROM newest WHERE {P.LABEL} IS NOT NULL)"""


def _is_class_sql(c: str) -> str:
    return f"coalesce({c} BETWEEN 1 AND 7 AND {c} = floor({c}), false)"


_MISSING_SQL = (
    "coalesce(probability IS NULL OR len(probability) <> 8 "
    "OR list_count(probability) <> len(probability), true)"
)
_AT_PRED_SQL = (
    f"CASE WHEN {_is_class_sql('prediction')} THEN probability[CAST(prediction AS INTEGER) + 1] END"
)
PREDICTION_REASONS_SQL = f"""list_filter([
    CASE WHEN NOT {_is_class_sql(P.LABEL)} THEN 'label' END,
    CASE WHEN NOT {_is_class_sql('prediction')} THEN 'prediction' END,
    CASE WHEN {_MISSING_SQL} THEN 'probability_missing' END,
    CASE WHEN NOT {_MISSING_SQL} AND probability[1] <> 0 THEN 'slot0' END,
    CASE WHEN NOT {_MISSING_SQL} AND abs(list_sum(probability) - 1) > 0.001 THEN 'sum' END,
    CASE WHEN NOT {_MISSING_SQL} AND coalesce({_AT_PRED_SQL} < list_max(probability), true) THEN 'argmax' END
  ], lambda x: x IS NOT NULL)"""

INVALID_SCORES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cover_predictions),
r AS (SELECT obs_id, model_name, scored_at, {PREDICTION_REASONS_SQL} AS reasons FROM d)
SELECT * FROM r WHERE len(reasons) > 0
"""

MODEL_ACCURACY_SQL = f"""
WITH {_SCORED_CTE_SQL}
SELECT model_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {P.LABEL} = prediction) AS BIGINT) AS correct,
       count(*) FILTER (WHERE {P.LABEL} = prediction) / count(*) AS accuracy
FROM scored GROUP BY model_name
"""

MODEL_CONFUSION_SQL = f"""
WITH {_SCORED_CTE_SQL}
SELECT model_name, {P.LABEL}, prediction, CAST(count(*) AS BIGINT) AS rows
FROM scored GROUP BY 1, 2, 3
"""

_PER_CLASS_CTE_SQL = f"""{_SCORED_CTE_SQL},
parts AS (
  SELECT model_name, {P.LABEL} AS class_label, 1 AS s, 0 AS p,
         CAST({P.LABEL} = prediction AS INTEGER) AS t FROM scored
  UNION ALL
  SELECT model_name, prediction AS class_label, 0, 1, 0 FROM scored
),
per_class AS (
  SELECT model_name, class_label, CAST(sum(s) AS BIGINT) AS support,
         CAST(sum(p) AS BIGINT) AS predicted, CAST(sum(t) AS BIGINT) AS tp
  FROM parts GROUP BY 1, 2
)"""

MODEL_CLASS_METRICS_SQL = f"""
WITH {_PER_CLASS_CTE_SQL}
SELECT model_name, class_label, support, predicted, tp,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
       CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END AS f1
FROM per_class
"""

MODEL_WEIGHTED_F1_SQL = f"""
WITH {_PER_CLASS_CTE_SQL}
SELECT model_name,
       sum(support * (CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END))
       / sum(support) AS weighted_f1
FROM per_class GROUP BY model_name
"""

MODEL_CONFUSION_WIDE_SQL = f"""
WITH {_SCORED_CTE_SQL}
SELECT model_name, {P.LABEL},
       {", ".join(f"CAST(count(*) FILTER (WHERE prediction = {k}) AS BIGINT) AS \"{k}\"" for k in range(1, 8))}
FROM scored GROUP BY 1, 2 ORDER BY 1, 2
"""

MODEL_EVALUATION_SQL = f"""
WITH newest AS ({NEWEST_SCORES_SQL}),
k AS (
  SELECT *, {PREDICTION_REASONS_SQL} AS reasons,
         {_is_class_sql(P.LABEL)} AND {_is_class_sql('prediction')} AS ok
  FROM newest
),
scored AS (SELECT * FROM k WHERE ok),
parts AS (
  SELECT model_name, {P.LABEL} AS c, 1 AS s, 0 AS p, CAST({P.LABEL} = prediction AS INTEGER) AS t FROM scored
  UNION ALL
  SELECT model_name, prediction, 0, 1, 0 FROM scored
),
pc AS (SELECT model_name, c, sum(s) AS s, sum(p) AS p, sum(t) AS t FROM parts GROUP BY 1, 2),
f AS (SELECT model_name, sum(s * 2 * t / (s + p)) / sum(s) AS weighted_f1 FROM pc GROUP BY 1),
n AS (
  SELECT model_name, CAST(count(*) AS BIGINT) AS scored_rows,
         CAST(count(*) FILTER (WHERE len(reasons) > 0) AS BIGINT) AS invalid_rows,
         CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS evaluated_rows,
         count(*) FILTER (WHERE ok AND {P.LABEL} = prediction) AS correct
  FROM k GROUP BY 1
)
SELECT n.model_name, scored_rows, invalid_rows, evaluated_rows,
       CASE WHEN evaluated_rows = 0 THEN NULL ELSE correct / evaluated_rows END AS accuracy,
       f.weighted_f1
FROM n LEFT JOIN f ON n.model_name = f.model_name
"""

TILE_ACCURACY_SQL = f"""
WITH {_SCORED_CTE_SQL}, {CURRENT_CTE_SQL},
j AS (SELECT s.model_name, c.survey_tile, s.{P.LABEL}, s.prediction FROM scored s JOIN current_rows c ON s.obs_id = c.obs_id)
SELECT model_name, survey_tile, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {P.LABEL} = prediction) AS BIGINT) AS correct,
       count(*) FILTER (WHERE {P.LABEL} = prediction) / count(*) AS accuracy
FROM j GROUP BY 1, 2
"""

PAIRED_OUTCOMES_SQL = f"""
WITH {_SCORED_CTE_SQL},
r AS (SELECT obs_id, model_name, prediction = {P.LABEL} AS ok FROM scored),
c AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS cells,
         count(*) FILTER (WHERE a.ok AND b.ok) AS both_right,
         count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
         count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_right,
         count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
  FROM r a JOIN r b ON a.obs_id = b.obs_id AND a.model_name < b.model_name
  GROUP BY ALL
)
SELECT *, CASE WHEN only_a_right + only_b_right > 0
  THEN CAST((only_a_right - only_b_right) ** 2 AS DOUBLE) / (only_a_right + only_b_right) END AS mcnemar
FROM c
"""

_VALID_CTE_SQL = f"""newest AS ({NEWEST_SCORES_SQL}),
valid AS (SELECT * FROM newest WHERE len({PREDICTION_REASONS_SQL}) = 0)"""

RANK_SUM_AUC_SQL = f"""
WITH {_VALID_CTE_SQL},
s AS (SELECT model_name, l.label, probability[l.label + 1] AS score, {P.LABEL} = l.label AS own
      FROM valid CROSS JOIN (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS label) l),
r AS (SELECT *, rank() OVER (PARTITION BY model_name, label ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, label, score) - 1) / 2 AS rank FROM s),
t AS (SELECT model_name, label, count(*) FILTER (WHERE own) AS positives, count(*) FILTER (WHERE NOT own) AS negatives,
             sum(rank) FILTER (WHERE own) AS ranks FROM r GROUP BY ALL)
SELECT model_name, label, positives, negatives, CASE WHEN positives > 0 AND negatives > 0
  THEN (ranks - positives * (positives + 1) / 2) / positives / negatives END AS auc
FROM t
"""

CONFIDENCE_BANDS_SQL = f"""
WITH {_VALID_CTE_SQL},
c AS (SELECT model_name, probability[CAST(prediction AS INTEGER) + 1] AS confidence, prediction = {P.LABEL} AS ok FROM valid)
SELECT model_name, CAST(len(list_filter(range(1, 10), lambda k: confidence >= k / 10)) AS INTEGER) AS band, count(*) AS rows,
       CAST(sum(CAST(confidence AS DECIMAL(18, 12))) AS DOUBLE) / count(*) AS mean_confidence, avg(CAST(ok AS INTEGER)) AS accuracy
FROM c GROUP BY ALL
"""

CONTRADICTED_LABELS_SQL = f"""
WITH {CLEAN_CTE_SQL},
newest AS ({NEWEST_SCORES_SQL})
SELECT obs_id, any_value(c.survey_tile) AS survey_tile, any_value(c.{P.LABEL}) AS {P.LABEL},
       any_value(n.prediction) AS prediction, count(*) AS models
FROM newest n JOIN clean c USING (obs_id)
GROUP BY obs_id
HAVING count(*) >= 2 AND count(DISTINCT n.prediction) = 1
   AND any_value(n.prediction) IN (1, 2, 3, 4, 5, 6, 7) AND any_value(n.prediction) <> any_value(c.{P.LABEL})
"""
