"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block in a task of its own.  A task goes through the terms
(components) one at a time: each query that holds the term scatters its weight
times the term's postings into a dense array of scores.  The best of each block
are selected there and merged by an ordinary ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from sylva.llm.common import read

#: Candidates are dealt into this many blocks, if that gives no fewer and no more rows a block than stated.
#: Every row is sent to all blocks of the other side, so larger blocks send less.
CANDIDATE_BLOCKS = 64
LEAST_ROWS, MOST_ROWS = 1024, 65_536
#: Scores that a task holds at a time; few enough to stay in a core's cache.
BATCH_SCORES = 65_536
SCALE = 256


def score_terms(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all query rows with all candidate rows, term by term.

    Rows hold whole numbers.  Sums that may pass 64 bits are added up as Python
    integers, which are slower and have no limit.
    """
    most = queries.shape[1] * int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    kind = np.int32 if most < 2**31 else np.int64 if most < 2**63 else object
    if kind is object:
        queries, candidates = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, candidates))
    else:
        queries, candidates = queries.astype(kind), np.asfortranarray(candidates, kind)
    scores = np.zeros((len(queries), len(candidates)), kind)
    for term in range(queries.shape[1]):
        holders, postings = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        if not len(holders) or not len(postings):
            continue
        added = np.multiply.outer(queries[holders, term], candidates[postings, term])
        if added.shape == scores.shape:
            scores += added
        else:
            scores[np.ix_(holders, postings)] += added
    return scores


def select_top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    found = np.arange(len(scores))
    if len(scores) > k:
        found = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return found[np.lexsort((ids[found], -scores[found]))][:k]


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """The scaled components, rounded down; shorter rows are filled up with zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: int = SCALE,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best other rows.

    Components x count as ``floor(scale * x)``.  Rows without an id, and vectors
    that are NULL or hold a NULL or non-finite component, take no part.  A
    shorter vector counts as filled up with zeros.  A row never matches rows
    with its own id; other repeated vectors are candidates of their own.  A score
    among the best that doesn't fit a long fails the job.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = vectors.where(
        F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, finite)
    ).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks = n // min(MOST_ROWS, max(LEAST_ROWS, n // CANDIDATE_BLOCKS)) + 1
    n_query_blocks = n_queries // MOST_ROWS + 1

    def block(column: str, of: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(of)).cast("int")

    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    cells = (
        rows.where("is_query")
        .select("id", "v", "is_query", block("id", n_query_blocks).alias("q"), every(n_blocks).alias("c"))
        .unionByName(
            rows.select(
                "id", "v", F.lit(False).alias("is_query"), block("id", n_blocks).alias("c"), every(n_query_blocks).alias("q")
            )
        )
    )

    def best_of_cell(cell: pa.Table) -> pa.Table:
        width = int(max(1, pc.max(pc.list_value_length(cell["v"])).as_py()))
        asked = cell["is_query"].to_numpy()
        ids, v = cell["id"].to_numpy(), _matrix(cell["v"], width, scale)
        queries, candidates = ids[asked], ids[~asked]
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(candidates):
            present, weights, others_v = set(candidates.tolist()), v[asked], v[~asked]
            step = max(1, BATCH_SCORES // len(candidates))
            for start in range(0, len(queries), step):
                part = slice(start, start + step)
                for query, scores in zip(queries[part], score_terms(weights[part], others_v), strict=True):
                    others = candidates != query if query in present else slice(None)
                    scores, other_ids = scores[others], candidates[others]
                    top = select_top(scores, other_ids, k)
                    found.append((np.full(len(top), query), other_ids[top], scores[top].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = cells.groupBy("q", "c").applyInArrow(best_of_cell, "query_id long, vec_id long, score long")
    ranked = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
