"""Hold-out grid search over pipeline parameters.

Each grid point is fitted on the fitting rows and scored by accuracy on
the validation rows; the best point (ties to the lower grid index) is
refitted on all training rows.  Points that differ only in how early their
trees end share one growth.  Growths run ``parallelism`` at a time, each
one a distributed Spark job of its own.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import presets as P
from sylva.operators.deep_trees import GrownTrees


def expand_grid(grid: dict[str, list]) -> list[dict]:
    """All combinations, the first parameter varying slowest, the last fastest."""
    keys = list(grid)
    return [dict(zip(keys, combo)) for combo in itertools.product(*grid.values())]


def accuracy_of(model: GrownTrees | PipelineModel, df: DataFrame, label: str = P.LABEL) -> float:
    """Share of rows of ``df`` that ``model`` predicts correctly (one aggregation)."""
    row = (
        model.transform(df)
        .agg(F.avg((F.col(label) == F.col("prediction")).cast("double")).alias("a"))
        .first()
    )
    return float(row["a"]) if row and row["a"] is not None else 0.0


@dataclass
class SearchResult:
    """Grid points, their validation accuracies, the winner and its refitted model."""

    points: list[dict]
    validation_accuracy: list[float]
    best_index: int
    best_model: GrownTrees | PipelineModel

    @property
    def best_point(self) -> dict:
        return self.points[self.best_index]

    @property
    def best_accuracy(self) -> float:
        return self.validation_accuracy[self.best_index]


def holdout_search(
    make_pipeline,
    grid: dict[str, list],
    fit_rows: DataFrame,
    validation_rows: DataFrame,
    train_rows: DataFrame,
    label: str = P.LABEL,
    parallelism: int = 4,
) -> SearchResult:
    """Fit every grid point on ``fit_rows``, pick by validation accuracy, refit.

    ``make_pipeline(point)`` builds the ``TreePipeline`` of one grid point.
    Only the winner is fitted again, on ``train_rows``.
    """
    points = expand_grid(grid)

    def validate(members: list[int]) -> list[float]:
        """Accuracies of points whose trees are one fullest tree, cut short."""
        pipelines = [make_pipeline(points[i]) for i in members]
        cuts = [(p.getStages()[-1].getMaxDepth(), p.getStages()[-1].getMinInfoGain()) for p in pipelines]
        fullest = points[members[0]] | {"maxDepth": max(d for d, _ in cuts), "minInfoGain": min(g for _, g in cuts)}
        trees = make_pipeline(fullest).grow(fit_rows)
        if trees is None:
            return [accuracy_of(p.fit(fit_rows), validation_rows, label) for p in pipelines]
        return trees.accuracies(validation_rows, cuts)

    alike: dict[tuple, list[int]] = {}
    for i, point in enumerate(points):
        alike.setdefault(tuple(v for k, v in point.items() if k not in ("maxDepth", "minInfoGain")), []).append(i)
    session = fit_rows.sparkSession
    scores = [0.0] * len(points)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for members, found in zip(alike.values(), pool.map(inheritable_thread_target(session)(validate), alike.values())):
            for i, score in zip(members, found):
                scores[i] = score
    best = max(range(len(points)), key=lambda i: (scores[i], -i))
    model = make_pipeline(points[best]).train(train_rows)
    return SearchResult(points, scores, best, model)


def leaderboard(spark: SparkSession, result: SearchResult, columns: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """Grid points ranked by validation accuracy, ties in grid order.

    ``columns`` maps a grid parameter to its output name and type.
    """
    fields = [T.StructField("grid_index", T.IntegerType())]
    fields += [T.StructField(name, dtype) for name, dtype in columns.values()]
    fields += [T.StructField("validation_accuracy", T.DoubleType()), T.StructField("rank", T.IntegerType())]
    order = sorted(range(len(result.points)), key=lambda i: (-result.validation_accuracy[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = []
    for i, point in enumerate(result.points):
        values = [point[p] for p in columns]
        rows.append((i, *values, float(result.validation_accuracy[i]), rank[i]))
    return spark.createDataFrame(rows, T.StructType(fields))
