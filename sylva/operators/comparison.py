"""Comparing models by their scored cells: paired outcomes, ranking quality and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P

#: Score ranges whose totals are added up first, so that no task sorts all scores of a model.
SCORE_RANGES = 1000
CONFIDENCE_BANDS = 10


def compare_model_pairs(scored: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Right and wrong predictions of each two models on the cells that both have scored.

    ``scored`` has one row per cell and model.  ``mcnemar`` is large when one
    model is right more often where they disagree than chance explains, and
    NULL if they never disagree.
    """
    right = scored.select("obs_id", "model_name", (F.col("prediction") == F.col(label)).alias("right"))
    a, b = (right.select("obs_id", F.col("model_name").alias(f"model_{x}"), F.col("right").alias(x)) for x in "ab")
    count = lambda condition: F.count_if(F.expr(condition))
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    return (
        a.join(b, "obs_id")
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("cells"),
            count("a and b").alias("both_right"),
            count("a and not b").alias("only_a_right"),
            count("b and not a").alias("only_b_right"),
            count("not a and not b").alias("both_wrong"),
        )
        .withColumn("mcnemar", F.try_divide(F.pow(only_a - only_b, F.lit(2)), (only_a + only_b).cast("double")))
    )


def class_auc(valid: DataFrame, label: str = P.LABEL) -> DataFrame:
    """How often a cell of a class has a higher probability for it than a cell of another, per model and class.

    Equal probabilities count half.  Cells are counted per distinct
    probability first; running totals then go over those counts alone.
    """
    slots = [
        F.struct(F.lit(c).alias("label"), F.get("probability", F.lit(c)).alias("score"), (F.col(label) == c).alias("own"))
        for c in range(1, 8)
    ]
    by = ["model_name", "label"]
    counts = (
        valid.select("model_name", F.inline(F.array(*slots)))
        .groupBy(*by, "score")
        .agg(F.count_if("own").cast("double").alias("p"), F.count_if(~F.col("own")).cast("double").alias("n"))
        .withColumn("range", F.floor(F.col("score") * SCORE_RANGES))
    )
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranges = (
        counts.groupBy(*by, "range")
        .agg(F.sum("n").alias("n"))
        .select(*by, "range", before(Window.partitionBy(*by).orderBy("range")).alias("below"))
    )
    within = before(Window.partitionBy(*by, "range").orderBy("score"))
    won = F.sum(F.col("p") * (F.col("below") + F.col("within") + F.col("n") / 2))
    return (
        counts.withColumn("within", within)
        .join(ranges, [*by, "range"])
        .groupBy(*by)
        .agg(F.sum("p").alias("p"), F.sum("n").alias("n"), won.alias("won"))
        .select(
            *by,
            F.col("p").cast("long").alias("positives"),
            F.col("n").cast("long").alias("negatives"),
            F.try_divide("won", F.col("p") * F.col("n")).alias("auc"),
        )
    )


def probability_calibration(valid: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Mean confidence and share of right predictions, per model and tenth of confidence.

    Confidences are added up as decimals, so the mean doesn't depend on partitioning.
    """
    confidence = F.get("probability", F.col("prediction").cast("int"))
    reached = [(F.col("confidence") >= k / CONFIDENCE_BANDS).cast("int") for k in range(1, CONFIDENCE_BANDS)]
    return (
        valid.select("model_name", confidence.alias("confidence"), (F.col("prediction") == F.col(label)).alias("right"))
        .groupBy("model_name", sum(reached[1:], reached[0]).alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(F.col("confidence").cast("decimal(18,12)")).cast("double").alias("mean_confidence"),
            F.avg(F.col("right").cast("double")).alias("accuracy"),
        )
    )


def suspect_labels(newest: DataFrame, cells: DataFrame, label: str = P.LABEL, least_models: int = 2) -> DataFrame:
    """Cells whose surveyed label all models contradict with one voice.

    ``newest`` has one score per cell and model, ``cells`` one row per cell.  At
    least ``least_models`` models must have scored a cell, and all must predict
    the same label, one that exists.
    """
    votes = newest.groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("models"), F.min("prediction").alias("prediction"), F.max("prediction").alias("_last")
    )
    agreed = votes.where((F.col("models") >= least_models) & (F.col("prediction") == F.col("_last")) & F.col("prediction").isin(P.LABELS))
    return (
        cells.select("obs_id", "survey_tile", label)
        .join(agreed, "obs_id")
        .where(F.col("prediction") != F.col(label))
        .select("obs_id", "survey_tile", label, "prediction", "models")
    )
