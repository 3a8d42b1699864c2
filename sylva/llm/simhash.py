"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree in some pair of bit groups, so only
those that share such a pair are compared.  There, each fingerprint's Hamming
distances to fixed reference fingerprints (pivots) discard most pairs: by the
triangle inequality, two fingerprints within r bits of each other differ by at
most r in their distance to any pivot.  The rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.llm.common import read, stage
from sylva.llm.graph import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
#: Reference fingerprints: hashes of the numbers 0 to 15.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], np.uint64)
#: Cells with more fingerprints are cut into parts, and every two parts meet in a task.
CELL_ROWS = 50_000
#: Hashes whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: each bit is 1 if over half the shingles' hashes set it; 0 without words."""
    words = (text or "").encode().lower().split()  # for bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED):
        part = hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc, fp``: the fingerprint of every document, as a signed 64-bit number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc", "fp"])

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string"))
    return source.mapInArrow(rows, f"doc {source.schema[0].dataType.simpleString()}, fp long")


def near(x: int, others: np.ndarray, table: np.ndarray, max_bits: int) -> np.ndarray:
    """Those of ``others`` within ``max_bits`` bits of ``x``; the pivot table spares most comparisons."""
    to_pivots = np.bitwise_count(np.uint64(x) ^ PIVOTS).astype(np.int8)
    left = np.flatnonzero(np.abs(table - to_pivots).max(1) <= max_bits)
    return left[np.bitwise_count(others[left] ^ np.uint64(x)) <= max_bits]


def link_cell(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one cell, one fewer than each group has members.

    A fingerprint that has been reached isn't compared again, so large groups of
    near copies take few steps and no pair is listed twice.
    """
    links = []
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    while len(fps):
        root = int(fps[0])
        reached, fps, table = [root], fps[1:], table[1:]
        while reached and len(fps):
            found = near(reached.pop(), fps, table, max_bits)
            if len(found):
                new = fps[found].tolist()
                links += [(root, x) for x in new]
                reached += new
                keep = np.ones(len(fps), bool)
                keep[found] = False
                fps, table = fps[keep], table[keep]
    return links


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``fp`` that join all within ``max_bits`` bits.

    With ``max_bits + 2`` groups of bits, two such fingerprints agree in at
    least two groups.  They meet in the cell of each such pair of groups.
    """
    groups = max_bits + 2
    edges = [BITS * i // groups for i in range(groups + 1)]
    part = lambda i: f"(shiftrightunsigned(fp, {edges[i]}) & {(1 << (edges[i + 1] - edges[i])) - 1}L)"
    keys = [
        f"xxhash64({k}, {part(i)}, {part(j)})" for k, (i, j) in enumerate(combinations(range(groups), 2))
    ]
    cells = fps.select("fp", F.explode(F.expr(f"array({', '.join(keys)})")).alias("cell"))
    shared = cells.groupBy("cell").count().where("count > 1")
    parts = F.expr(f"cast(ceil(count / {CELL_ROWS}) as int)")
    dealt = (
        cells.join(shared, "cell")
        .select("cell", "fp", parts.alias("parts"), F.pmod(F.xxhash64("fp"), parts).alias("own"))
        .select("cell", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of whole cells; rows come sorted by cell."""
        held: list[np.ndarray] = []

        def of(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            found = [x for fp in np.split(rows[1].view(np.uint64), cuts) for x in link_cell(fp, max_bits)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            if held[0][0, 0] != held[-1][0, -1]:
                rows = np.concatenate(held, 1)
                last = np.searchsorted(rows[0], rows[0, -1])
                held = [rows[:, last:]]
                yield of(rows[:, :last])
        if held:
            yield of(np.concatenate(held, 1))

    return (
        dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(links, "a long, b long").distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc, fp, component`` of every row: documents linked by up to ``max_bits`` differing bits, and on through others.

    ``component`` is the smallest document id that can be reached.  NULL and
    blank texts have fingerprint 0 and are linked like any other.  Texts shorter
    than a shingle are one shingle.  Equal fingerprints count once in the
    search, however many documents share them.  Ids that are NULL are never a
    component's name.
    """
    own = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stage(own.groupBy("fp").agg(F.min("doc").alias("least")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits))
    groups = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = groups.groupBy("root").agg(F.min("least").alias("component"))
    return own.join(groups.join(names, "root").select("fp", "component"), "fp").select("doc", "fp", "component")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
