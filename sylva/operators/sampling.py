"""Repeatable splits and samples keyed on a row id.

A row's part depends only on an MD5 hash of the seed and its key, so the
result does not change with partitioning or row order, and a row keeps its
part when other rows are added.  (``randomSplit`` changes with partitioning.)
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import keyed_hash, keyed_part
from sylva.functions.columns import hash_threshold


def train_test_split(
    df: DataFrame,
    key: str = "obs_id",
    seed: int = P.SPLIT_SEED,
    train_fraction: float = P.TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``: 'train' for about ``train_fraction`` of keys, else 'test'."""
    return df.withColumn(
        "split", F.when(keyed_part(key, seed, train_fraction), "train").otherwise("test")
    )


def train_validation_test_split(
    df: DataFrame,
    key: str = "obs_id",
    seed: int = P.SPLIT_SEED,
    train_fraction: float = P.TRAIN_FRACTION,
    validation_seed: int = P.VALIDATION_SEED,
    validation_fraction: float = P.VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split`` with 'train', 'validation' or 'test' (81/9/10 by default).

    'test' is exactly the test part of :func:`train_test_split`; the rest is
    split again by a second keyed hash with its own seed.
    """
    in_train = keyed_part(key, seed, train_fraction)
    in_validation = keyed_part(key, validation_seed, validation_fraction)
    return df.withColumn(
        "split",
        F.when(~in_train, "test").when(in_validation, "validation").otherwise("train"),
    )


def sample_exact(
    df: DataFrame,
    n: int = P.SAMPLE_SIZE,
    seed: int = P.SAMPLE_SEED,
    key: str = "obs_id",
    rank_col: str = "sample_rank",
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, with a 1-based rank.

    Rows rank by the keyed hash, ties broken by the key.  Hashes are uniform,
    so a bound that about ``1.1 n`` rows fall below is found from the row count
    and raised in the rare case that fewer than ``n`` do.  The filter uses the
    key alone, so it runs ahead of whatever ``df`` computes per key, and only
    the candidates are ranked.  ``df`` must have unique keys.
    """
    total = df.count()
    share = min(1.0, (1.1 * n + 6 * math.sqrt(n) + 100) / max(1, total))
    digits = F.substring(keyed_hash(key, seed), 1, 8)
    while share < 1.0 and df.where(digits < F.lit(hash_threshold(share))).count() < n:
        share = min(1.0, share * 1.5)
    candidates = df.where(digits < F.lit(hash_threshold(share))) if share < 1.0 else df
    rank = F.row_number().over(Window.orderBy(keyed_hash(key, seed), key)).cast("long")
    rest = [c for c in df.columns if c != key]
    return candidates.withColumn(rank_col, rank).where(F.col(rank_col) <= n).select(key, rank_col, *rest)


#: Equal rows beyond this many are numbered in several tasks.
COPIES_PER_TASK = 100_000


def row_hash(df: DataFrame) -> Column:
    """MD5 of all values of a row, told apart by column."""
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)])))


def number_copies(counted: DataFrame, copies: str, number: str) -> DataFrame:
    """``copies`` rows for each row of ``counted``, told apart by ``number`` from 0.

    Rows with very many copies are dealt out in blocks first, so that no task
    writes all of them.
    """

    def numbers(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last)).alias(number)

    rest = [c for c in counted.columns if c != copies]
    few = counted.where(F.col(copies) <= COPIES_PER_TASK).select(*rest, numbers(F.lit(0).cast("long"), F.col(copies) - 1))
    starts = F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(COPIES_PER_TASK).cast("long"))
    blocks = counted.where(F.col(copies) > COPIES_PER_TASK).withColumn("_from", F.explode(starts)).repartition("_from", *rest)
    many = blocks.select(*rest, numbers(F.col("_from"), F.least(F.col("_from") + COPIES_PER_TASK, F.col(copies)) - 1))
    return few.unionByName(many)


def with_row_keys(df: DataFrame, key: str = "row_key") -> DataFrame:
    """Rows of a table without a key, each with a ``key`` of its own.

    The key joins a hash of the row's values and its number among equal rows, so
    the same rows get the same keys however they are stored, and a keyed split or
    sample treats equal rows independently.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = number_copies(counted.withColumn(key, row_hash(df)), "_copies", "_number")
    return numbered.withColumn(key, F.concat_ws("-", key, "_number")).select(key, *df.columns)


def sample_rows(df: DataFrame, n: int, seed: int = P.SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of a table without a key, drawn without replacement.

    Every row has the same chance, equal rows too.  Only hashes and counts are
    shuffled: each task keeps its ``n`` least draws, and the rows behind the draws
    that win are then looked up.
    """
    hashed = df.withColumn("_row", row_hash(df))
    counted = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
    keyed = number_copies(counted, "_copies", "_number")
    draw = keyed_hash(F.concat_ws("-", "_row", "_number"), seed)
    drawn = keyed.select("_row", "_number", draw.alias("_draw")).orderBy("_draw", "_row", "_number").limit(n)
    wanted = drawn.groupBy("_row").agg(F.count(F.lit(1)).alias("_wanted"))
    found = hashed.join(wanted, "_row").dropDuplicates(["_row"])
    return number_copies(found, "_wanted", "_number").select(df.columns)
