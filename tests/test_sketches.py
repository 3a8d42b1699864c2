"""Approximate profiles stay within their stated error of exact counts."""

from pyspark.sql import functions as F

from sylva import presets as P
from sylva.plans import profiles
from sylva.plans.common import clean


def test_quantile_cut_points_within_one_percent_rank(spark, odd_dir):
    cells = clean(spark, odd_dir).cache()
    n = cells.count()
    bins = profiles.feature_quantile_bins(spark, odd_dir).collect()
    assert len(bins) == 310
    for feature in P.MEASUREMENTS:
        rows = sorted((r for r in bins if r["feature"] == feature), key=lambda r: r["k"])
        values = [r["value"] for r in rows]
        assert values == sorted(values)
        aggs = []
        for r in rows:
            aggs.append(F.count_if(F.col(feature) < r["value"]).alias(f"b{r['k']}"))
            aggs.append(F.count_if(F.col(feature) <= r["value"]).alias(f"u{r['k']}"))
        counts = cells.agg(*aggs).first()
        for r in rows:
            assert counts[f"b{r['k']}"] <= (r["q"] + 0.01) * n
            assert counts[f"u{r['k']}"] >= (r["q"] - 0.01) * n
    cells.unpersist()


def test_cardinality_within_five_percent(spark, odd_dir):
    cells = clean(spark, odd_dir)
    exact = cells.agg(*[F.countDistinct(c).alias(c) for c in P.WIDE_COLUMNS]).first().asDict()
    got = {r["column_name"]: r["approx_distinct"] for r in profiles.approx_column_cardinality(spark, odd_dir).collect()}
    assert set(got) == set(P.WIDE_COLUMNS)
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e, (c, got[c], e)
