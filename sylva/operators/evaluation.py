"""Evaluating scored cells: newest scores, validity checks and metrics.

All metrics derive from one confusion-count aggregation, which is small
(models x labels x labels), so accuracy, per-class figures and weighted F1
never rescan the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import non_null_strings
from sylva.operators.observations import newest_per_key

PREDICTION_CHECKS = ["label", "prediction", "probability_missing", "slot0", "sum", "argmax"]


def latest_predictions(preds: DataFrame) -> DataFrame:
    """Newest score per (cell, model): re-runs replace earlier scores."""
    return newest_per_key(preds, ["obs_id", "model_name"], "scored_at")


def newest_labelled(preds: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Newest scores whose label is known; an older row never stands in."""
    return latest_predictions(preds).where(F.col(label).isNotNull())


def _is_class(c: Column) -> Column:
    return F.coalesce(c.between(1, 7) & (c == F.floor(c)), F.lit(False))


def prediction_reasons(
    label: str = P.LABEL, prediction: str = "prediction", probability: str = "probability"
) -> Column:
    """Failed output checks of a scored row, in check order.

    A well-formed vector has exactly 8 slots, so its checks are written
    over the 8 fixed positions and stay on the generated code path.
    """
    p = F.col(probability)
    slots = [F.get(p, i) for i in range(8)]
    missing = F.coalesce(
        p.isNull() | (F.size(p) != 8) | F.greatest(*[x.isNull() for x in slots]), F.lit(True)
    )
    total = sum(slots[1:], slots[0])
    pred = F.col(prediction)
    at_pred = F.when(_is_class(pred), F.get(p, pred.cast("int")))
    checks = [
        ("label", ~_is_class(F.col(label))),
        ("prediction", ~_is_class(pred)),
        ("probability_missing", missing),
        ("slot0", ~missing & (slots[0] != 0)),
        ("sum", ~missing & (F.abs(total - 1) > 0.001)),
        ("argmax", ~missing & F.coalesce(at_pred < F.array_max(p), F.lit(True))),
    ]
    return non_null_strings(*[F.when(c, F.lit(n)) for n, c in checks])


def validate_predictions(preds: DataFrame) -> DataFrame:
    """Distinct scored rows that break a property of classifier output.

    Rows equal in (obs_id, model_name, scored_at) are copies, so only the
    failing rows' narrow results are shuffled to remove them.
    """
    return (
        preds.select("obs_id", "model_name", "scored_at", prediction_reasons().alias("reasons"))
        .where(F.size("reasons") > 0)
        .distinct()
    )


def accuracy(
    scored: DataFrame, by: list[str], label: str = P.LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Rows, correct rows and their share, per group."""
    return (
        scored.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
    )


def confusion_counts(
    scored: DataFrame, by: list[str], label: str = P.LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Rows per (true, predicted) pair that occurs, per group."""
    return scored.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def per_class_metrics(
    confusion: DataFrame, by: list[str], label: str = P.LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Support, predicted count, hits, precision, recall and F1 per group and class.

    Each confusion cell adds its count to the support of its true class and
    to the predicted count of its predicted class.
    """
    parts = F.array(
        F.struct(
            F.col(label).alias("class_label"),
            F.col("rows").alias("support"),
            F.lit(0).cast("long").alias("predicted"),
            F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0).cast("long").alias("tp"),
        ),
        F.struct(
            F.col(prediction).alias("class_label"),
            F.lit(0).cast("long").alias("support"),
            F.col("rows").alias("predicted"),
            F.lit(0).cast("long").alias("tp"),
        ),
    )
    sums = (
        confusion.select(*by, F.inline(parts))
        .groupBy(*by, "class_label")
        .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )
    return sums.select(
        *by,
        "class_label",
        "support",
        "predicted",
        "tp",
        F.coalesce(F.try_divide("tp", "predicted"), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide("tp", "support"), F.lit(0.0)).cast("double").alias("recall"),
        F.coalesce(
            F.try_divide(2 * F.col("tp"), F.col("support") + F.col("predicted")), F.lit(0.0)
        ).cast("double").alias("f1"),
    )


def weighted_f1(per_class: DataFrame, by: list[str]) -> DataFrame:
    """Support-weighted mean F1 over the true classes, per group."""
    return per_class.groupBy(*by).agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1")
    )


def confusion_pivot(
    scored: DataFrame,
    by: list[str],
    label: str = P.LABEL,
    prediction: str = "prediction",
    classes: list[float] = P.LABELS,
) -> DataFrame:
    """Wide confusion table: one column per predicted class, zeros in empty cells.

    The class list is fixed, so the pivot is one conditional aggregation
    and needs no pass to find the distinct predictions.
    """
    cells = [
        F.count_if(F.col(prediction) == F.lit(c)).alias(f"{int(c)}") for c in classes
    ]
    return scored.groupBy(*by, label).agg(*cells).orderBy(label, *by)


def checked_newest(preds: DataFrame) -> DataFrame:
    """Newest score per (cell, model) with the names of its failed checks."""
    return latest_predictions(preds).withColumn("reasons", prediction_reasons())


def evaluate_scores(newest: DataFrame, by: list[str] = ["model_name"]) -> dict[str, DataFrame]:
    """Evaluate checked newest scores (from :func:`checked_newest`) end to end.

    Returns ``summary`` (one row per model), ``invalid`` (rows failing a
    check, with reasons), ``confusion`` and ``per_class``.  Rows with a
    valid label and prediction are evaluated even when their probability
    vector fails a check.
    """
    evaluated = newest.where(_is_class(F.col(P.LABEL)) & _is_class(F.col("prediction")))
    confusion = confusion_counts(evaluated, by)
    per_class = per_class_metrics(confusion, by)
    counts = newest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.size("reasons") > 0).alias("invalid_rows"),
        F.count_if(_is_class(F.col(P.LABEL)) & _is_class(F.col("prediction"))).alias("evaluated_rows"),
        F.count_if(
            _is_class(F.col(P.LABEL)) & _is_class(F.col("prediction")) & (F.col(P.LABEL) == F.col("prediction"))
        ).alias("_correct"),
    )
    summary = (
        counts.join(weighted_f1(per_class, by), by, "left")
        .select(
            *by,
            "scored_rows",
            "invalid_rows",
            "evaluated_rows",
            F.try_divide(F.col("_correct"), F.col("evaluated_rows")).cast("double").alias("accuracy"),
            "weighted_f1",
        )
    )
    invalid = newest.where(F.size("reasons") > 0).select(
        "obs_id", "model_name", "scored_at", "reasons"
    )
    return {"summary": summary, "invalid": invalid, "confusion": confusion, "per_class": per_class}


def accuracy_by_tile(scored: DataFrame, tiles: DataFrame) -> DataFrame:
    """Accuracy per model and tile, joining scores to each cell's current tile.

    The join is on the cell id, which is near-unique, so the skew of the
    tile key only reaches the final partial-aggregated count.
    """
    joined = scored.join(tiles.select("obs_id", "survey_tile"), "obs_id")
    return accuracy(joined, ["model_name", "survey_tile"])


def random_baseline(split_df: DataFrame, label: str = P.LABEL, split: str = "split") -> DataFrame:
    """Expected accuracy of guessing by training priors, scored on the test part.

    Sum over labels of p_train * p_test, pairing classes by label, so a
    class missing from one part adds nothing.
    """
    counts = split_df.groupBy(label).agg(
        F.count_if(F.col(split) == "train").alias("n_train"),
        F.count_if(F.col(split) == "test").alias("n_test"),
    )
    return baseline_from_counts(counts)


def baseline_from_counts(counts: DataFrame) -> DataFrame:
    """The same from rows per class (``n_train``, ``n_test``); products are taken as doubles, so none overflows."""
    totals = counts.agg(
        F.sum(F.col("n_train").cast("double") * F.col("n_test")).alias("_pairs"),
        F.sum("n_train").alias("train_rows"),
        F.sum("n_test").alias("test_rows"),
    )
    return totals.select(
        F.coalesce(
            F.try_divide(F.col("_pairs"), F.col("train_rows").cast("double") * F.col("test_rows")),
            F.lit(0.0),
        ).alias("baseline"),
        F.col("train_rows").cast("long").alias("train_rows"),
        F.col("test_rows").cast("long").alias("test_rows"),
    )
