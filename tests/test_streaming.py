"""Streaming jobs drained over several files, with a stop and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from sylva.operators import observations as obs
from sylva.operators.run_logs import run_log_timings
from sylva.streaming.run_log import start_run_log_timings
from sylva.streaming.upsert import copy_cells, read_class_counts, read_current_cells, start_observation_upsert


def _split_into_files(df, folder, parts, key_cols):
    """Write ``df`` as ``parts`` files, assigned by a hash so loads arrive out of order."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return [os.path.join(folder, f"part-{i}") for i in range(parts)]


def _feed_stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*/*.parquet")


@pytest.mark.parametrize("buckets", [8, 64])
def test_upsert_and_counts_survive_restart(spark, odd_dir, scratch, buckets):
    feed = spark.read.parquet(f"{odd_dir}/cover_observations.parquet")
    staged = os.path.join(scratch, "staged")
    parts = _split_into_files(feed, staged, 5, ["obs_id", "loaded_at"])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    run = os.path.join(scratch, "run")
    for upto in (2, 5):
        for p in parts[:upto]:
            target = os.path.join(landing, os.path.basename(p))
            if not os.path.exists(target):
                os.rename(p, target)
        q = start_observation_upsert(
            _feed_stream(spark, feed.schema, landing), f"{run}/current", f"{run}/checkpoint",
            counts=f"{run}/counts", buckets=buckets,
        )
        q.awaitTermination()
    current = read_current_cells(spark, f"{run}/current")
    expected = obs.current_observations(feed)
    assert current.count() == expected.count()
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    counts = read_class_counts(spark, f"{run}/counts")
    want = expected.groupBy(F.to_date("surveyed_at").alias("survey_day"), "Cover_Type").agg(
        F.count(F.lit(1)).alias("cells")
    )
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0


def test_upsert_of_a_growing_table(spark, odd_dir, scratch):
    """A tiny first batch, then a large one: large buckets are written by several tasks, and stages don't pile up."""
    feed = spark.read.parquet(f"{odd_dir}/cover_observations.parquet")
    first = F.col("obs_id") == feed.agg(F.min("obs_id")).first()[0]
    landing, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    current, buckets = f"{run}/current", 2
    for i, part in enumerate([feed.where(first), feed.where(~first), feed.limit(5)]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        if i == 2:  # go on with more buckets
            copy_cells(spark, current, f"{run}/copied", 4)
            with pytest.raises(Exception, match="bucket count"):
                start_observation_upsert(
                    _feed_stream(spark, feed.schema, landing), current, f"{run}/checkpoint", buckets=4
                ).awaitTermination()
            current, buckets = f"{run}/copied", 4
        start_observation_upsert(
            _feed_stream(spark, feed.schema, landing), current, f"{run}/checkpoint",
            buckets=buckets, rows_per_task=feed.count() // 40,
        ).awaitTermination()
        if i == 1:
            files = [f for _, _, names in os.walk(current) for f in names if f.endswith(".parquet")]
            assert len(files) > 8
    expected = obs.current_observations(feed)
    got = read_current_cells(spark, current)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stages_are_deleted(spark, odd_dir, scratch):
    feed = spark.read.parquet(f"{odd_dir}/cover_observations.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_into_files(feed, landing, 4, ["obs_id"])
    start_observation_upsert(
        _feed_stream(spark, feed.schema, landing), f"{scratch}/current", f"{scratch}/checkpoint", buckets=2
    ).awaitTermination()
    assert os.listdir(f"{scratch}/checkpoint/stage") == ["batch=3"]


def test_run_log_stream_counts_recollected_files_once(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/report_lines.parquet")
    staged = os.path.join(scratch, "staged")
    parts = _split_into_files(lines, staged, 4, ["run_file"])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    run = os.path.join(scratch, "run")
    for upto in (1, 4):
        for p in parts[:upto]:
            target = os.path.join(landing, os.path.basename(p))
            if not os.path.exists(target):
                os.rename(p, target)
        q = start_run_log_timings(
            _feed_stream(spark, lines.schema, landing), f"{run}/timings", f"{run}/checkpoint"
        )
        q.awaitTermination()
    got = spark.read.parquet(f"{run}/timings")
    want = run_log_timings(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
