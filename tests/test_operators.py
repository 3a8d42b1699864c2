"""Edge cases of the operators on small tables built here, odd rows included."""

import datetime
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import presets as P
from sylva.functions import first_set_index, keyed_part
from sylva.operators import evaluation as ev
from sylva.operators import features as feat
from sylva.operators import observations as obs
from sylva.operators import profiling as prof
from sylva.operators import reshape
from sylva.operators import run_logs
from sylva.operators import sampling
from sylva.operators.models import rank_importances
from sylva.sources import read_table


def test_first_set_index_and_set_names(spark):
    rows = [(1, 0, 1, 0), (2, 0, 0, 0), (3, 2, 0, 0), (4, 0, 1, 1), (5, 0, None, 1)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c int")
    idx = {r["id"]: r["i"] for r in df.select("id", first_set_index(["a", "b", "c"]).alias("i")).collect()}
    assert idx == {1: 1.0, 2: -1.0, 3: -1.0, 4: 1.0, 5: 2.0}
    names = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in "abc"]))
    sets = {r["id"]: sorted(r["n"]) for r in df.select("id", names.alias("n")).collect()}
    assert sets == {1: ["b"], 2: [], 3: [], 4: ["b", "c"], 5: ["c"]}


def test_species_names_fall_back_and_keep_null(spark):
    df = spark.createDataFrame([(5,), (9,), (None,)], "k int")
    got = [r[0] for r in df.select(reshape.species_name(F.col("k"))).collect()]
    assert got == ["Aspen", "Krummholz", None]


def test_random_baseline_pairs_classes_by_label(spark):
    rows = [("train", 1.0), ("train", 2.0), ("train", 2.0), ("train", 3.0)]
    rows += [("test", 1.0), ("test", 3.0), ("test", 3.0), ("test", 3.0)]
    df = spark.createDataFrame(rows, f"split string, {P.LABEL} double")
    row = ev.random_baseline(df).first()
    assert row["baseline"] == pytest.approx(0.25)
    assert (row["train_rows"], row["test_rows"]) == (4, 4)


def test_metrics_on_three_rows(spark):
    df = spark.createDataFrame(
        [("m", 1.0, 1.0), ("m", 1.0, 3.0), ("m", 2.0, 2.0)], f"model_name string, {P.LABEL} double, prediction double"
    )
    assert ev.accuracy(df, ["model_name"]).first()["accuracy"] == pytest.approx(2 / 3)
    confusion = ev.confusion_counts(df, ["model_name"])
    assert confusion.count() == 3
    assert confusion.where((F.col(P.LABEL) == 1) & (F.col("prediction") == 3)).count() == 1
    f1 = ev.weighted_f1(ev.per_class_metrics(confusion, ["model_name"]), ["model_name"]).first()[1]
    assert f1 == pytest.approx(7 / 9)


def test_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(float(i % 7 + 1), float((i * 3) % 7 + 1) if i % 4 else float(i % 7 + 1)) for i in range(200)]
    df = spark.createDataFrame(rows, f"{P.LABEL} double, prediction double").withColumn("m", F.lit("x"))
    confusion = ev.confusion_counts(df, ["m"])
    ours = ev.weighted_f1(ev.per_class_metrics(confusion, ["m"]), ["m"]).first()["weighted_f1"]
    theirs = MulticlassClassificationEvaluator(labelCol=P.LABEL, metricName="f1").evaluate(df)
    assert ours == pytest.approx(theirs)
    acc = MulticlassClassificationEvaluator(labelCol=P.LABEL, metricName="accuracy").evaluate(df)
    assert ev.accuracy(df, ["m"]).first()["accuracy"] == pytest.approx(acc)


def test_importance_ties_rank_by_name_descending(spark):
    ranked = rank_importances(spark, ["a", "b", "c"], [0.0, 0.0, 1.0]).orderBy("rank").collect()
    assert [r["feature"] for r in ranked] == ["c", "b", "a"]


def test_categorical_slots_put_zero_first(spark):
    df = spark.createDataFrame([(-1,), (0,), (2,), (5,), (5,), (None,)], "x int")
    got = {r["value"]: r["category"] for r in feat.index_categorical_slots(df, ["x"]).collect()}
    assert got == {-1.0: 1, 0.0: 0, 2.0: 2, 5.0: 3}
    many = spark.range(50).select(F.col("id").cast("int").alias("y"))
    assert feat.index_categorical_slots(many, ["y"]).count() == 0


def test_null_audit_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (3.0, None)], "d double, i int")
    got = {r["column_name"]: (r["missing_rows"], r["has_missing"]) for r in obs.null_audit(df).collect()}
    assert got == {"d": (1, True), "i": (1, True)}


def test_exact_sample_larger_than_table_returns_every_row_once(spark):
    df = spark.range(1, 101).select(F.col("id").alias("obs_id"), (F.col("id") * 2).alias("v"))
    sample = sampling.sample_exact(df, n=1000, seed=42)
    assert sample.count() == 100
    assert sample.select("obs_id").distinct().count() == 100
    assert sorted(r[0] for r in sample.select("sample_rank").collect()) == list(range(1, 101))


def test_exact_sample_is_the_first_hashes(spark):
    df = spark.range(1, 2001).select(F.col("id").alias("obs_id"))
    sample = {r[0] for r in sampling.sample_exact(df, n=10, seed=42).select("obs_id").collect()}
    import hashlib

    brute = sorted(range(1, 2001), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))[:10]
    assert sample == set(brute)


def test_keyed_split_matches_hex_rule(spark):
    import hashlib

    df = spark.range(0, 3000).select(F.col("id").alias("obs_id"))
    got = {r[0]: r[1] for r in df.select("obs_id", keyed_part("obs_id", 42, 0.9)).collect()}
    for k, v in got.items():
        assert v == (hashlib.md5(f"42:{k}".encode()).hexdigest()[:8] < "e6666666")


def test_validation_share_is_about_ten_percent(spark):
    df = spark.range(0, 40000).select(F.col("id").alias("obs_id"))
    parts = sampling.train_validation_test_split(df).groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in parts}
    assert abs(n["validation"] / (n["validation"] + n["train"]) - 0.10) < 0.01


def test_scaling_report_speedup_and_missing_single_core(spark):
    rows = [
        ("runs/n/full-c1-x.out", 1, 1, "fit", 1000),
        ("runs/n/full-c4-x.out", 1, 4, "fit", 400),
        ("runs/n/full-c4-x.out", 2, 4, "score", 100),
        ("runs/n/full-c2-x.out", 1, 2, "zero", 0),
        ("runs/n/full-c1-x.out", 2, 1, "zero", 10),
    ]
    df = spark.createDataFrame(rows, "run_file string, line_no int, cores int, stage string, elapsed_ms bigint")
    got = {(r["stage"], r["cores"]): (r["speedup"], r["efficiency"]) for r in run_logs.scaling_report(df).collect()}
    assert got[("fit", 4)][0] == pytest.approx(2.5) and got[("fit", 4)][1] == pytest.approx(0.625)
    assert got[("score", 4)] == (None, None)
    assert got[("zero", 2)] == (None, None)


def test_bench_lines_both_forms_carriage_return_and_copies(spark):
    # Made-up report lines for the test.
    lines = [
        ("f", 1, "••• |bench|4|fit (a, b.c)|1200\r"),
        ("f", 1, "••• |bench|4|fit (a, b.c)|1200\r"),
        ("f", 2, "••• |bench|score|77"),
        ("f", 3, "••• |bench|x|score|"),
        ("f", 4, "••• |timestamp|1|stage begin"),
        ("f", 5, "••• |bench|1|2|3|4|5"),
        ("f", 6, "plain text"),
    ]
    df = spark.createDataFrame(lines, "run_file string, line_no int, line string")
    got = sorted(run_logs.run_log_timings(df).collect(), key=lambda r: r["line_no"])
    assert [tuple(r) for r in got] == [
        ("f", 1, 4, "fit (a, b.c)", 1200),
        ("f", 2, None, "score", 77),
        ("f", 3, None, "score", None),
    ]


def test_forest_elapsed_pairs_begin_and_end(spark):
    # Made-up report lines for the test.
    lines = [
        ("f", 1, "••• |timestamp|1000|forestSearch begin"),
        ("f", 2, "••• |timestamp|1000|2500|forestSearch end"),
        ("f", 3, "••• |timestamp|5000|forestSearch begin"),
        ("f", 4, "••• |timestamp|7000|other begin"),
    ]
    df = spark.createDataFrame(lines, "run_file string, line_no int, line string")
    got = {r["stage"]: r for r in run_logs.run_forest_elapsed(df).collect()}
    start = datetime.datetime(1970, 1, 1, 0, 0, 1)
    assert got["forestSearch"]["started_at"] == start
    assert got["forestSearch"]["elapsed_ms"] == 2500
    assert got["forestSearch"]["ended_at"] == start + datetime.timedelta(milliseconds=2500)
    assert got["other"]["elapsed_ms"] is None and got["other"]["ended_at"] is None


def test_confusion_tables_are_read_back(spark):
    # Made-up report lines for the test.
    text = [
        "••• |confusionMatrix.show()|See below",
        "+----------+---+---+",
        "|Cover_Type|  1|  2|",
        "+----------+---+---+",
        "|       1.0|  5|  1|",
        "|       2.0|  0|  7|",
        "+----------+---+---+",
        "|prediction|",
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "run_file string, line_no int, line string")
    got = sorted(tuple(r) for r in run_logs.run_confusion_tables(df).collect())
    assert got == [
        ("f", 1, 1.0, 1.0, 5),
        ("f", 1, 1.0, 2.0, 1),
        ("f", 1, 2.0, 1.0, 0),
        ("f", 1, 2.0, 2.0, 7),
    ]


def test_current_rows_ignore_order_and_copies(spark):
    t = datetime.datetime(2026, 1, 1)
    rows = [(1, t, "a"), (1, t + datetime.timedelta(days=1), "b"), (1, t + datetime.timedelta(days=1), "b"), (2, t, "c")]
    df = spark.createDataFrame(rows, "obs_id bigint, loaded_at timestamp, v string")
    got = {r["obs_id"]: r["v"] for r in obs.current_observations(df).collect()}
    assert got == {1: "b", 2: "c"}
    shuffled = df.orderBy(F.rand(3)).repartition(3)
    assert {r["obs_id"]: r["v"] for r in obs.current_observations(shuffled).collect()} == got


def test_class_imbalance_ties_go_to_lower_label(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (3.0,), (4.0,), (4.0,)], f"{P.LABEL} double")
    row = prof.class_imbalance(df).first()
    assert (row["largest_class"], row["largest_rows"]) == (3.0, 2)
    assert (row["smallest_class"], row["smallest_rows"]) == (1.0, 1)
    assert row["ratio"] == 2.0


def test_plans_stay_in_the_jvm(spark, small_dir):
    from sylva.plans import cleaning, evaluations, profiles, run_reports

    for job in [cleaning.clean_observations, profiles.class_by_tile, evaluations.evaluate_predictions,
                run_reports.run_confusion_tables, profiles.sample_observations]:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_starts_stitch_runs_across_blocks(spark):
    from sylva.operators.run_logs import run_starts

    numbers = [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 20, 21, 30, 31, 32, 33, 34]
    rows = [("f", n) for n in numbers] + [("g", n) for n in [4, 5, 6, 7, 9]]
    df = spark.createDataFrame(rows, "run_file string, line_no int")
    brute = {}
    for f in ("f", "g"):
        ns = sorted(n for k, n in rows if k == f)
        for n in ns:
            start = n
            while start - 1 in ns:
                start -= 1
            brute[(f, n)] = start
    for block in (1, 2, 3, 4, 7, 100):
        got = {(r["run_file"], r["line_no"]): r["_run_start"] for r in run_starts(df, block=block).collect()}
        assert got == brute, block


def test_tasks_grow_in_number_with_the_feed(spark):
    lines = spark.range(4000).select(F.col("id").alias("obs_id"), F.lit(1).alias("loaded_at")).unionAll(
        spark.range(4000).select(F.col("id").alias("obs_id"), F.lit(2).alias("loaded_at"))
    )
    dealt = obs.dealt_by_cell(lines, lines_per_task=200)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 40 and sum(sizes) == 8000 and max(sizes) < 400
    # Neither job deals the lines out again, nor sorts them before they are dealt out.
    for job in (obs.current_observations, obs.dedupe_observations):
        plan = job(lines)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_cleaning_shuffles_positions_instead_of_indicators(spark, small_dir, capsys):
    obs.clean_observations(read_table(spark, small_dir, "cover_observations")).explain("formatted")
    widths = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert widths and max(map(int, widths)) < 20
