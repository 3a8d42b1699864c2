"""Jobs that mine the benchmark runs' output lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva import presets as P
from sylva.operators import run_logs
from sylva.sources import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark runs' raw output lines."""
    return read_table(spark, data_dir, "report_lines")


def run_log_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cores, stage, elapsed ms) of every bench record."""
    return run_logs.run_log_timings(lines(spark, data_dir))


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time, speed-up and efficiency per data set, stage and core count."""
    return run_logs.scaling_report(run_log_timings(spark, data_dir))


def run_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed accuracies and completion of every run."""
    return run_logs.run_accuracy_report(lines(spark, data_dir))


def run_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of every printed tree summary."""
    return run_logs.run_tree_sizes(lines(spark, data_dir))


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed importance rankings per run and model."""
    return run_logs.run_feature_importance(lines(spark, data_dir))


def run_forest_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, elapsed and end time of every timed stage."""
    return run_logs.run_forest_elapsed(lines(spark, data_dir))


def run_confusion_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed confusion tables as (true, predicted, count) rows."""
    return run_logs.run_confusion_tables(lines(spark, data_dir))


# SQL statements computing the same results, for checks against DuckDB.

_M = P.REPORT_MARK
_TEXT_CTE_SQL = """t AS (
  SELECT DISTINCT run_file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM report_lines
)"""


def _digits_sql(x: str, to: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS {to}) END"


_NAME_SQL = "string_split(run_file, '/')[-1]"

BENCH_RECORDS_SQL = f"""
WITH {_TEXT_CTE_SQL},
b AS (SELECT run_file, line_no, string_split(text, '|') AS f FROM t WHERE starts_with(text, '{_M}bench|'))
SELECT run_file, line_no,
       CASE WHEN len(f) = 5 THEN {_digits_sql('f[3]', 'INTEGER')} END AS cores,
       CASE WHEN len(f) = 5 THEN f[4] ELSE f[3] END AS stage,
       {_digits_sql('CASE WHEN len(f) = 5 THEN f[5] ELSE f[4] END', 'BIGINT')} AS elapsed_ms
FROM b WHERE len(f) IN (4, 5)
"""

SPEEDUP_EFFICIENCY_SQL = f"""
WITH r AS ({BENCH_RECORDS_SQL}),
g AS (
  SELECT string_split({_NAME_SQL}, '-')[1] AS dataset, stage, cores,
         CAST(count(*) AS BIGINT) AS runs, avg(elapsed_ms) AS avg_ms
  FROM r WHERE cores IS NOT NULL AND elapsed_ms IS NOT NULL GROUP BY 1, 2, 3
),
s AS (
  SELECT *, max(CASE WHEN cores = 1 THEN avg_ms END) OVER (PARTITION BY dataset, stage) AS t1 FROM g
)
SELECT dataset, stage, cores, runs, avg_ms,
       CASE WHEN avg_ms = 0 THEN NULL ELSE t1 / avg_ms END AS speedup,
       CASE WHEN avg_ms = 0 THEN NULL ELSE t1 / avg_ms / cores END AS efficiency
FROM s
"""


def _marker_sql(name: str) -> str:
    prefix = f"{_M}{name}|"
    return (
        f"TRY_CAST(arg_max(substr(text, {len(prefix) + 1}), line_no) "
        f"FILTER (WHERE starts_with(text, '{prefix}')) AS DOUBLE)"
    )


RUN_SUMMARY_SQL = f"""
WITH t AS (
  SELECT run_file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM report_lines
)
SELECT run_file, string_split({_NAME_SQL}, '-')[1] AS dataset,
       {_digits_sql(f"regexp_extract({_NAME_SQL}, '-c([^-]*)', 1)", 'INTEGER')} AS cores,
       {_marker_sql('accuracy')} AS train_accuracy,
       {_marker_sql('evaluate(predictions)')} AS train_f1,
       {_marker_sql('testAccuracy')} AS test_accuracy,
       bool_or(ends_with(text, '|forestSearch end')) AS completed
FROM t GROUP BY run_file
"""

_DEPTH_PATTERN = "of depth ([0-9]+) with ([0-9]+) nodes"
PRINTED_TREE_SIZES_SQL = f"""
WITH {_TEXT_CTE_SQL}
SELECT run_file, line_no,
       TRY_CAST(regexp_extract(text, '{_DEPTH_PATTERN}', 1) AS INTEGER) AS depth,
       TRY_CAST(regexp_extract(text, '{_DEPTH_PATTERN}', 2) AS INTEGER) AS nodes
FROM t
WHERE starts_with(text, '{_M}model.toDebugString|') AND regexp_matches(text, '{_DEPTH_PATTERN}')
"""

_IMPORTANCE = r"••• \|\(([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?),([^,()]+)\)"
PRINTED_IMPORTANCES_SQL = f"""
WITH {_TEXT_CTE_SQL},
p AS (
  SELECT run_file, line_no,
         TRY_CAST(regexp_extract(text, '{_IMPORTANCE}', 1) AS DOUBLE) AS importance,
         regexp_extract(text, '{_IMPORTANCE}', 2) AS feature
  FROM t WHERE regexp_full_match(text, '{_IMPORTANCE}')
),
s AS (SELECT run_file, min(line_no) AS start FROM t WHERE text = '{_M}forestSearch start|forestSearch' GROUP BY 1),
m AS (
  SELECT p.*, CASE WHEN s.start IS NOT NULL AND p.line_no > s.start THEN 'forest' ELSE 'tree' END AS model
  FROM p LEFT JOIN s ON p.run_file = s.run_file
)
SELECT run_file, model,
       CAST(row_number() OVER (PARTITION BY run_file, model ORDER BY line_no) AS INTEGER) AS rank,
       feature, importance
FROM m
"""

STAGE_TIMES_SQL = f"""
WITH {_TEXT_CTE_SQL},
f AS (SELECT run_file, line_no, string_split(text, '|') AS f FROM t WHERE starts_with(text, '{_M}timestamp|')),
b AS (
  SELECT run_file, left(f[4], length(f[4]) - 6) AS stage, arg_min(f[3], line_no) AS a
  FROM f WHERE len(f) = 4 AND ends_with(f[4], ' begin') GROUP BY 1, 2
),
e AS (
  SELECT run_file, left(f[5], length(f[5]) - 4) AS stage, arg_min(f[4], line_no) AS b
  FROM f WHERE len(f) = 5 AND ends_with(f[5], ' end') GROUP BY 1, 2
),
j AS (
  SELECT b.run_file, b.stage, {_digits_sql('b.a', 'BIGINT')} AS a_ms, {_digits_sql('e.b', 'BIGINT')} AS elapsed_ms
  FROM b LEFT JOIN e ON b.run_file = e.run_file AND b.stage = e.stage
)
SELECT run_file, stage, epoch_ms(a_ms) AS started_at, elapsed_ms,
       epoch_ms(a_ms) + elapsed_ms * INTERVAL 1 MILLISECOND AS ended_at
FROM j
"""

PRINTED_CONFUSION_CELLS_SQL = f"""
WITH {_TEXT_CTE_SQL},
mk AS (SELECT run_file, line_no AS table_line FROM t WHERE text = '{_M}confusionMatrix.show()|See below'),
bars AS (
  SELECT run_file, line_no, text,
         line_no - row_number() OVER (PARTITION BY run_file ORDER BY line_no) AS grp
  FROM t WHERE starts_with(text, '|')
),
runs AS (SELECT *, min(line_no) OVER (PARTITION BY run_file, grp) AS run_start FROM bars),
cells AS (
  SELECT run_file, line_no, run_start,
         list_transform(
           CASE WHEN ends_with(text, '|') THEN string_split(text, '|')[2:len(string_split(text, '|')) - 1]
                ELSE string_split(text, '|')[2:] END,
           lambda x: trim(x)) AS c
  FROM runs
),
hdr AS (
  SELECT mk.run_file, mk.table_line, cells.c AS h
  FROM mk JOIN cells ON cells.run_file = mk.run_file AND cells.line_no = mk.table_line + 2
),
data AS (
  SELECT hdr.run_file, hdr.table_line, hdr.h, cells.c
  FROM hdr JOIN cells ON cells.run_file = hdr.run_file AND cells.run_start = hdr.table_line + 4
),
x AS (SELECT run_file, table_line, h, c, unnest(range(2, len(c) + 1)) AS pos FROM data)
SELECT run_file, CAST(table_line AS INTEGER) AS table_line,
       TRY_CAST(c[1] AS DOUBLE) AS {P.LABEL}, TRY_CAST(h[pos] AS DOUBLE) AS prediction,
       TRY_CAST(c[pos] AS BIGINT) AS rows
FROM x
WHERE TRY_CAST(c[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(h[pos] AS DOUBLE) IS NOT NULL
"""
