"""Keeping the current-cell table and the per-day class counts up to date.

The target table is partitioned into hash buckets of ``obs_id``.  For each
micro-batch the newest row per cell wins within the batch; it is merged
with the target rows of the buckets it touches (newest ``loaded_at`` wins,
so an older load never overwrites a newer one), and only those buckets are
replaced.  The merged buckets and the new class counts are first staged
under the batch id; a replayed batch reuses a complete stage, so a restart
after any failure publishes exactly the same result.  A stage is deleted
once the next batch has begun.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sylva import presets as P
from sylva.operators.observations import current_observations
from sylva.workspace import delete_path, path_exists, write_table

DEFAULT_BUCKETS = 64
# Rows of the target table that one task writes; larger buckets get several tasks.
ROWS_PER_TASK = 500_000


def bucket_column(buckets: int) -> str:
    """Name of the partition column; it tells tables with other bucket counts apart."""
    return f"bucket_of_{buckets}"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("obs_id"), F.lit(buckets)).cast("int").alias(bucket_column(buckets))


def dealt_by_bucket(cells: DataFrame, buckets: int, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``cells`` (``rows`` of them) with each bucket in as few tasks as ``rows_per_task`` allows."""
    each = max(1, math.ceil(rows / buckets / rows_per_task))
    return cells.repartition(
        buckets * each, bucket_column(buckets), F.pmod(F.xxhash64("obs_id", F.lit(buckets)), F.lit(each))
    )


def _latest_counts(spark: SparkSession, counts_path: str, before: int) -> DataFrame | None:
    if not path_exists(spark, counts_path):
        return None
    versions = spark.read.parquet(counts_path).where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).drop("batch_id")


class CellUpsert:
    """foreachBatch handler that merges micro-batches into the current-cell table."""

    def __init__(
        self,
        target: str,
        stage: str,
        counts: str | None,
        buckets: int = DEFAULT_BUCKETS,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self.target = target
        self.stage = stage
        self.counts = counts
        self.buckets = buckets
        self.rows_per_task = rows_per_task
        self.own_stages: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{self.stage}/batch={batch_id}"
        # This batch begins only after the ones before it were committed.
        while self.own_stages:
            delete_path(spark, self.own_stages.pop())
        if not path_exists(spark, stage):
            self.own_stages.append(stage)
        if not path_exists(spark, f"{stage}/_COMMITTED"):
            self._stage_batch(spark, batch, batch_id, stage)
        merged = spark.read.parquet(f"{stage}/merged")
        (
            dealt_by_bucket(merged, self.buckets, merged.count(), self.rows_per_task)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(bucket_column(self.buckets))
            .parquet(self.target)
        )
        if self.counts:
            counts = spark.read.parquet(f"{stage}/counts").withColumn("batch_id", F.lit(batch_id))
            (
                counts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.counts)
            )

    def _stage_batch(self, spark: SparkSession, batch: DataFrame, batch_id: int, stage: str) -> None:
        winners = current_observations(batch).select("*", _bucket(self.buckets))
        winners = winners.persist()
        try:
            if path_exists(spark, self.target):
                bucket = bucket_column(self.buckets)
                existing = spark.read.parquet(self.target)
                if bucket not in existing.columns:
                    raise ValueError(f"{self.target} has another bucket count than {self.buckets}; see copy_cells")
                touched = [r[0] for r in winners.select(bucket).distinct().collect()]
                existing = existing.where(F.col(bucket).isin(touched))
                existing = existing.select(*winners.columns)
                merged = current_observations(existing.unionByName(winners))
            else:
                existing = winners.limit(0)
                merged = winners
            merged.write.mode("overwrite").parquet(f"{stage}/merged")
            if self.counts:
                self._stage_counts(spark, winners, existing, batch_id, stage)
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
                f"{stage}/_COMMITTED"
            )
        finally:
            winners.unpersist()

    def _stage_counts(self, spark, winners: DataFrame, existing: DataFrame, batch_id: int, stage: str) -> None:
        day = F.to_date("surveyed_at")
        old = existing.select("obs_id", F.col("loaded_at").alias("_old_at"), day.alias("_old_day"), F.col(P.LABEL).alias("_old_label"))
        change = winners.select("obs_id", "loaded_at", day.alias("survey_day"), P.LABEL).join(old, "obs_id", "left")
        change = change.where(F.col("_old_at").isNull() | (F.col("loaded_at") > F.col("_old_at")))
        plus = change.select("survey_day", P.LABEL, F.lit(1).cast("long").alias("cells"))
        minus = change.where(F.col("_old_at").isNotNull()).select(
            F.col("_old_day").alias("survey_day"),
            F.col("_old_label").alias(P.LABEL),
            F.lit(-1).cast("long").alias("cells"),
        )
        deltas = plus.unionByName(minus)
        previous = _latest_counts(spark, self.counts, batch_id)
        if previous is not None:
            deltas = deltas.unionByName(previous.select("survey_day", P.LABEL, "cells"))
        totals = deltas.groupBy("survey_day", P.LABEL).agg(F.sum("cells").alias("cells"))
        totals.where(F.col("cells") != 0).coalesce(1).write.mode("overwrite").parquet(f"{stage}/counts")


def start_observation_upsert(
    source: DataFrame,
    target: str,
    checkpoint: str,
    counts: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> StreamingQuery:
    """Start the upsert of a streaming observation feed into ``target``.

    ``counts``, when given, also keeps cells per survey day and label
    current, with a correction moving a cell from its old count to its new.
    A batch rewrites the buckets that it touches, each in as many tasks as
    ``rows_per_task`` asks for.  Later starts must give the same ``buckets``;
    for another count, go on with a copy of the table made by ``copy_cells``.
    """
    handler = CellUpsert(target, f"{checkpoint}/stage", counts, buckets, rows_per_task)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_cells(spark: SparkSession, target: str) -> DataFrame:
    """The current-cell table, with the stored 60 columns in their order."""
    return spark.read.parquet(target).select(*P.FEED_COLUMNS)


def copy_cells(spark: SparkSession, source: str, target: str, buckets: int) -> DataFrame:
    """Copy a current-cell table to the new path ``target`` with another bucket count.

    An upsert stopped before the copy goes on with ``target``, ``buckets`` and its old checkpoint.
    """
    cells = read_current_cells(spark, source).select("*", _bucket(buckets))
    return write_table(dealt_by_bucket(cells, buckets, cells.count()), target, by=[bucket_column(buckets)])


def read_class_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The newest committed cells per (survey_day, Cover_Type)."""
    latest = _latest_counts(spark, counts, before=1 << 62)
    if latest is None:
        return spark.createDataFrame([], f"survey_day date, {P.LABEL} int, cells bigint")
    return latest.select("survey_day", P.LABEL, "cells")
