"""Splits, samples and training on tables without a key, where equal rows are separate rows."""

from collections import Counter

import pytest

from sylva import presets as P
from sylva.operators import sampling
from sylva.plans import profiles


@pytest.fixture()
def repeated(spark):
    """Five thousand equal rows, some pairs and some single rows, with NULLs."""
    rows = [(1, "a")] * 5000 + [(None, "b"), (None, "b"), (2, None), (None, None)] + [(i, "c") for i in range(10, 110)]
    return spark.createDataFrame(rows, "x int, y string")


@pytest.mark.parametrize("per_task", [100_000, 300])
def test_every_row_gets_its_own_key(repeated, monkeypatch, per_task):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", per_task)
    keyed = sampling.with_row_keys(repeated).collect()
    assert Counter((r["x"], r["y"]) for r in keyed) == Counter(map(tuple, repeated.collect()))
    assert len({r["row_key"] for r in keyed}) == len(keyed)
    again = sampling.with_row_keys(repeated.repartition(7)).collect()
    assert set(map(tuple, keyed)) == set(map(tuple, again))


def test_equal_rows_are_split_independently(repeated):
    parts = sampling.train_test_split(sampling.with_row_keys(repeated), "row_key")
    train = parts.where("x = 1 AND split = 'train'").count()
    assert abs(train - 4500) < 1.5 * 5000**0.5 * 2


@pytest.mark.parametrize("n", [0, 1, 700, 5104, 9000])
def test_sample_of_a_multiset(repeated, n):
    whole = Counter(map(tuple, repeated.collect()))
    drawn = Counter(map(tuple, sampling.sample_rows(repeated, n).collect()))
    assert drawn.total() == min(n, whole.total()) and drawn <= whole
    assert drawn == Counter(map(tuple, sampling.sample_rows(repeated.repartition(3), n).collect()))
    if n == 700:
        assert 650 < drawn[1, "a"] < 700
        assert drawn != Counter(map(tuple, sampling.sample_rows(repeated, n, seed=1).collect()))


@pytest.fixture()
def field_files(spark, small_dir, scratch):
    """Clean cells as field files, each tenth line twice."""
    clean = profiles.train_test_split(spark, small_dir).select("obs_id")
    wide = spark.read.parquet(f"{small_dir}/cover_observations.parquet").join(clean, "obs_id").dropDuplicates(["obs_id"])
    wide = wide.select(*P.RAW_WIDE_COLUMNS, "obs_id").dropna()
    lines = wide.unionByName(wide.where("obs_id % 10 = 0")).drop("obs_id")
    lines.repartition(3).write.option("header", True).csv(f"{scratch}/files")
    return f"{scratch}/files"
