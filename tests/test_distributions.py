"""Medians, drift and filling against brute force on small made-up tables."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sylva.operators import distributions as D
from sylva.operators.imputation import fill_missing
from sylva.operators.profiling import class_weights


@pytest.fixture(autouse=True, params=[10_000, 3])
def block(request, monkeypatch):
    monkeypatch.setattr(D, "BLOCK", request.param)


def test_medians(spark):
    draw = random.Random(1)
    groups = {g: [draw.choice([None, -7, 0, 2, 2, 5, 9, 40]) for _ in range(n)] for g, n in [("a", 1), ("b", 40), ("c", 7), ("d", 200)]}
    groups["e"] = [5, 1, 9, 2]
    groups["f"] = [None]
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x int")
    found = dict(D.medians(D.value_counts(rows, ["g"], ["x"]).drop("feature"), ["g"]).collect())
    present = {g: sorted(x for x in xs if x is not None) for g, xs in groups.items()}
    assert found == {g: xs[math.ceil(len(xs) / 2) - 1] for g, xs in present.items() if xs}
    assert found["e"] == 2


def test_drift(spark):
    draw = random.Random(2)
    pick = lambda values, n: [draw.choice(values) for _ in range(n)]
    cells = {"size": pick([None, 1, 2, 3, 4, 4, 10], 60), "kind": pick([0, 1, 2, None], 60)}
    months = {m: {"size": pick(own, 30), "kind": pick(kinds, 30)} for m, own, kinds in [("1", [3, 4], [0]), ("2", [None, -5, 20, 4], [1, 7]), ("3", [None], [2, 2, None])]}
    table = lambda rows: spark.createDataFrame(rows, "m string, size int, kind int")
    found = D.distribution_drift(
        D.value_counts(table([(m, a, b) for m, x in months.items() for a, b in zip(x["size"], x["kind"])]), ["m"], ["size", "kind"]),
        D.value_counts(table([(None, a, b) for a, b in zip(cells["size"], cells["kind"])]), [], ["size", "kind"]),
        ["m"],
        F.col("feature") == "size",
    )
    wanted = {}
    for m, own in months.items():
        for feature in ("size", "kind"):
            p, q = (Counter(x for x in side[feature] if x is not None) for side in (own, cells))
            if p:
                upto = lambda c, x: sum(n for v, n in c.items() if v <= x) / c.total()
                gap = max(abs(upto(p, x) - upto(q, x)) for x in {*p, *q})
                moved = sum(abs(p[x] / p.total() - q[x] / q.total()) for x in {*p, *q}) / 2
                wanted[m, feature] = (p.total(), round(gap if feature == "size" else moved, 9))
    assert {(r["m"], r["feature"]): (r["n"], round(r["drift"], 9)) for r in found.collect()} == wanted
    assert ("3", "size") not in wanted


def test_gaps_are_filled_by_group(spark):
    schema = "id int, soil double, a int, b int"
    cells = spark.createDataFrame([(1, 0.0, 1, 5), (2, 0.0, 3, 5), (3, 1.0, 10, None), (4, 1.0, 20, None), (5, 1.0, 30, 9)], schema)
    gaps = spark.createDataFrame([(6, 0.0, None, 1), (7, 1.0, None, None), (8, 4.0, None, 2), (9, None, 2, None)], schema)
    found = {r["id"]: (r["a"], r["b"], r["filled"]) for r in fill_missing(gaps, cells, "soil", ["a", "b"]).collect()}
    assert found == {6: (1, 1, ["a"]), 7: (20, 9, ["a", "b"]), 8: (10, 2, ["a"]), 9: (2, 5, ["b"])}
    alone = fill_missing(gaps, cells.limit(0), "soil", ["a", "b"]).where("id = 7").first()
    assert (alone["a"], alone["b"], alone["filled"]) == (None, None, [])


def test_filling_counts_values_in_the_job_that_uses_them(spark):
    cells = spark.createDataFrame([(1, 0.0, 1), (2, 0.0, 3)], "id int, soil double, a int")
    gaps = spark.createDataFrame([(3, 0.0, None)], "id int, soil double, a int")
    context = spark.sparkContext
    context.setJobGroup("filling", "no job may start before the result is asked for")
    try:
        fill_missing(gaps, cells, "soil", ["a"])
        assert not context.statusTracker().getJobIdsForGroup("filling")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_balanced_weights(spark):
    rows = spark.createDataFrame([(x,) for x in [1.0, 1.0, 1.0, 1.0, 2.0, 2.0]], "Cover_Type double")
    assert {tuple(r) for r in class_weights(rows).collect()} == {(1.0, 4, 0.75), (2.0, 2, 1.5)}
