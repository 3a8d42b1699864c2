"""Draw documents that resemble a target text collection, by hashed word features.

Features are runs of words, found by one overlapping regular expression, and
counted by checksum in a fixed number of buckets.  A document weighs more, the more
its buckets are over-represented in the target.  Random noise on the log weights
turns taking the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.common import map_texts, plain_words, read, stage

BUCKETS = 10_000
DRAW_PERCENT = 10
MIN_WORDS = 20
SEED = 2024
#: Bits of a row's place that number it within its partition.
PLACE_BITS = 33


def feature_pattern(most_words: int) -> list[regex.Pattern]:
    """A pattern for each run length; overlapping matches give every run of whole words."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1)) for n in range(1, most_words + 1)]


def with_features(docs: DataFrame, text_col: str, most_words: int, buckets: int) -> DataFrame:
    """``docs`` without the texts, but with ``n_words`` and ``features``, the packed bucket of every feature."""
    kind = np.min_scalar_type(buckets - 1)

    def describe() -> Callable[[list[str | None]], list[pa.Array]]:
        patterns = feature_pattern(most_words)

        def columns(texts: list[str | None]) -> list[pa.Array]:
            words = [plain_words(x) for x in texts]
            found = []
            for own in words:
                text = b" ".join(own)
                sums = [crc32(m[0]) for p in patterns for m in p.finditer(text, overlapped=True)]
                found.append((np.array(sums, np.uint32) % np.uint32(buckets)).astype(kind).tobytes())
            return [pa.array([len(x) for x in words], pa.int64()), pa.array(found, pa.binary())]

        return columns

    return map_texts(docs, text_col, describe, {"n_words": "long", "features": "binary"}, keep_text=False)


def unpack(features: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features in turn, and where those of each row start and the last ones end."""
    kind = np.min_scalar_type(buckets - 1)
    sizes = pc.binary_length(features).to_numpy(zero_copy_only=False) // kind.itemsize
    return np.frombuffer(b"".join(features.to_pylist()), kind), np.append(0, np.cumsum(sizes)).astype(np.int64)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs.  Tasks send one row per bucket, and the driver gets ``buckets`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(unpack(batch.column(0), buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Log of how much more common each bucket is in the target, in thousandths, with one feature added to each bucket."""
    n = len(target)
    all_target, all_source = int(target.sum()) + n, int(source.sum()) + n
    pairs = zip(target.tolist(), source.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for t, s in pairs], np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id, n_words, n_features, weight``, where the weight sums the gains of all features."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, cuts = unpack(batch.column(2), len(gains))
            sums = np.append(0, np.cumsum(gains[found]))
            added = [pa.array(np.diff(cuts)), pa.array(np.diff(sums[cuts]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *added], ["id", "n_words", "n_features", "weight"])

    kind = features.schema["id"].dataType.simpleString()
    return features.select("id", "n_words", "features").mapInArrow(rows, f"id {kind}, n_words long, n_features long, weight long")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    most_words: int = 1,
    buckets: int = BUCKETS,
    percent: int = DRAW_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``id, n_features, weight, score, rank`` of every document; drawn ones have a rank, from 1.

    Features are runs of up to ``most_words`` lower-cased words.  Of the documents
    with ``min_words`` words or more, ``percent`` percent are drawn, rounded down:
    those with the highest scores, ties to the smaller id.  The noise depends on
    ``seed`` and the id alone, so repeated rows score alike.  NULL and empty texts
    have no features and weigh 0.  Rows without an id have no score and are never
    drawn.  An empty target weighs rare features higher.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = stage(with_features(source, "text", most_words, buckets), "document-features")
    wanted = with_features(target.select(F.col(target_text_col).alias("text")), "text", most_words, buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))
    eligible = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    order = [F.desc("eligible"), F.desc("score"), F.asc("id")]
    # All rows in order over many partitions, each numbered by its partition and its place there.
    placed = stage(
        with_weights(features, gains)
        .withColumn("score", score)
        .withColumn("eligible", eligible)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "scored-documents",
    )
    part = F.shiftright("place", PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*"), F.count_if("eligible")).orderBy("part").collect()
    before = np.cumsum([0, *[r[1] for r in sizes]]).tolist()
    drawn = sum(r[2] for r in sizes) * percent // 100
    offsets = placed.sparkSession.createDataFrame(
        [(r[0], n) for r, n in zip(sizes, before, strict=False)], "part long, before long"
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(offsets), "part")  # one row per partition
        .select("id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts; every document's weight and score."""
    found = draw_like_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
