"""Column expressions checked exhaustively against plain Python rules."""

import itertools
import re

from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import first_set_index, has_invalid_indicator, non_null_strings, recode, set_count
from sylva.functions.columns import digits_to, hash_threshold, strip_one_cr
from sylva.operators.observations import _group_ok, observation_reasons
from sylva.operators.reshape import compact_observations

VALUES = [None, 0, 1, 2]


def test_indicator_group_expressions_over_every_combination(spark):
    rows = list(itertools.product(VALUES, repeat=4))
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    cols = ["a", "b", "c", "d"]
    got = df.select(
        *cols,
        first_set_index(cols).alias("i"),
        set_count(cols).alias("n"),
        has_invalid_indicator(cols).alias("bad"),
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        vals = [r[c] for c in cols]
        ones = [k for k, v in enumerate(vals) if v == 1]
        assert r["i"] == (float(ones[0]) if ones else -1.0)
        assert r["n"] == len(ones)
        assert r["bad"] == any(v is not None and v not in (0, 1) for v in vals)


def test_non_null_strings_keep_order(spark):
    rows = list(itertools.product([None, "x"], [None, "y"], [None, "z"]))
    df = spark.createDataFrame(rows, "p string, q string, r string")
    got = df.select("p", "q", "r", non_null_strings(F.col("p"), F.col("q"), F.col("r")).alias("s")).collect()
    for r in got:
        assert r["s"] == [v for v in (r["p"], r["q"], r["r"]) if v is not None]


def test_recode_keeps_null_and_falls_back(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    got = [r[0] for r in df.select(recode("k", {1: "one", 2: "two"}, default="other")).collect()]
    assert got == ["one", "two", "other", None]


def test_text_helpers(spark):
    # Made-up text fields for the test.
    rows = [("12",), ("0012",), ("1a",), ("",), (" 3",), ("99999999999",), ("7\r",), ("8\r\r",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", digits_to("t", "int").alias("i"), strip_one_cr("t").alias("s")).collect()
    want_int = {"12": 12, "0012": 12, "1a": None, "": None, " 3": None, "99999999999": None,
                "7\r": None, "8\r\r": None, None: None}
    want_strip = {"7\r": "7", "8\r\r": "8\r"}
    for r in got:
        assert r["i"] == want_int[r["t"]]
        if r["t"] is not None:
            assert r["s"] == want_strip.get(r["t"], r["t"])


def test_hash_threshold_values():
    assert hash_threshold(0.9) == "e6666666"
    assert hash_threshold(0.1) == "19999999"
    assert hash_threshold(0.5) == "80000000"


def test_checks_of_all_columns_fit_a_method_that_the_jvm_compiles(spark, capsys):
    columns = ", ".join(f"{c} int" for c in ["obs_id", *P.MEASUREMENTS, *P.RAW_REGION_COLS, *P.RAW_SOIL_COLS, P.LABEL])
    feed, reasons = spark.createDataFrame([], columns), observation_reasons()
    feed.select("*", reasons.alias("reasons")).explain("codegen")
    compact_observations(feed.where(reasons == F.array(F.lit("measurement_null")))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes, however often they run.
    assert len(sizes) >= 2 and max(sizes) <= 8_000


def test_a_group_is_well_formed_with_a_single_one(spark):
    rows = list(itertools.product(VALUES, repeat=4))
    got = spark.createDataFrame(rows, "a int, b int, c int, d int").select("*", _group_ok(["a", "b", "c", "d"])).collect()
    assert all(r[4] == (sorted(v for v in r[:4] if v) == [1]) for r in got) and len(got) == len(rows)
