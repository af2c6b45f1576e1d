"""Single-operator checks, including brute-force comparisons on generated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from caresight.functions import ascii_like, int_div, safe_ratio
from caresight.operators import distribution_stats, number_within, top1_per_group


def test_int_div_truncates_and_nulls_zero_divisor(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, 0), (None, 3), (5, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, None, None, None]


def test_safe_ratio_is_double_and_null_safe(spark):
    df = spark.createDataFrame([(16777217, 1), (1, 0), (None, 2), (3, 4)], "a bigint, b bigint")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got == [16777217.0, None, None, 0.75]


@pytest.mark.parametrize(
    "value, pattern, expected",
    [
        ("a\\b", "A\\B", True),
        ("Pneumonia grave", "PNEUMONIA%", True),
        ("FÉMUR", "%fémur%", False),
        ("fémur", "%FéMUR%", True),
        ("Évora", "_vora", True),
        ("Hospital X ", "hospital x", False),
        (None, "%", None),
        ("100% certo", "100\\%%", False),
    ],
)
def test_ascii_like(spark, value, pattern, expected):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(ascii_like("s", pattern)).first()[0] is expected


def _lower_median(values):
    ordered = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    return ordered[(len(ordered) + 1) // 2 - 1]


@pytest.mark.parametrize(
    "values, expected",
    [([1, 2, 3, 10], 2), ([None, 1, 2, 3], 1), ([None, 5], None), ([4], 4), ([None], None)],
)
def test_lower_median_cases(spark, values, expected):
    df = spark.createDataFrame([("g", v) for v in values], "g string, x bigint")
    assert distribution_stats(df, ["g"], "x").first()["lower_median"] == expected


def test_distribution_stats_match_brute_force(spark):
    rng = random.Random(7)
    data = []
    for g in ["a", "b", "c", None]:
        for _ in range(rng.randint(1, 60)):
            data.append((g, None if rng.random() < 0.15 else rng.randint(0, 40)))
    df = spark.createDataFrame(data, "g string, x bigint").repartition(4)
    got = {r["g"]: r for r in distribution_stats(df, ["g"], "x").collect()}
    for g in {d[0] for d in data}:
        values = [x for k, x in data if k == g]
        present = [v for v in values if v is not None]
        n = len(values)
        row = got[g]
        assert row["n"] == n
        assert row["lower_median"] == _lower_median(values)
        if present:
            mean = sum(present) / len(present)
            dev = (sum((v - mean) ** 2 for v in present) / n) ** 0.5
            assert row["mean"] == pytest.approx(mean)
            assert row["stddev_over_n"] == pytest.approx(dev)
        else:
            assert row["mean"] is None and row["stddev_over_n"] is None


def test_top1_per_group_keeps_null_group_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("x", 5, "b"), ("x", 5, "a"), ("x", None, "0"), (None, 1, "z"), ("y", None, "q")],
        "k string, v bigint, t string",
    )
    got = {r.k: (r.v, r.t) for r in top1_per_group(df, ["k"], [F.col("v").desc_nulls_last(), F.col("t")]).collect()}
    assert got == {"x": (5, "a"), None: (1, "z"), "y": (None, "q")}


def test_number_within_has_no_gaps_on_ties(spark):
    df = spark.createDataFrame([("r", "h2", 3), ("r", "h1", 3), ("r", "h3", None)], "k string, h string, v bigint")
    got = number_within(df, ["k"], [F.col("v").desc_nulls_last(), F.col("h")], "rank").collect()
    assert {(r.h, r.rank) for r in got} == {("h1", 1), ("h2", 2), ("h3", 3)}


@pytest.mark.parametrize("q", [0.01, 0.5, 0.9, 0.99, 1.0])
def test_lower_quantile_matches_brute_force(spark, q):
    import math

    from caresight.operators import lower_quantile, value_counts

    rng = random.Random(11)
    data = [(g, None if rng.random() < 0.2 else rng.randint(0, 25)) for g in "abc" for _ in range(rng.randint(1, 80))]
    data += [("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(data, "g string, x bigint")
    got = {r.g: r.quantile for r in lower_quantile(value_counts(df, ["g"], "x"), ["g"], "x", q).collect()}
    for g in {d[0] for d in data}:
        values = sorted(x for k, x in data if k == g and x is not None)
        if not values:
            assert got[g] is None
            continue
        expected = values[max(math.ceil(q * len(values)), 1) - 1]
        assert got[g] == expected


def test_approx_median_by_age_on_edge(edge):
    from caresight.plans import approximate

    got = {r.age_band: r.approx_median for r in approximate.approx_median_stay_by_age(edge).collect()}
    assert got == {"0-17": 9, "18-64": 0, "65+": 2}


def test_named_median_and_deviation(spark):
    from caresight.operators import lower_median, population_stddev

    df = spark.createDataFrame([("g", v) for v in [1, 2, 3, 10, None]], "g string, x bigint")
    assert lower_median(df, ["g"], "x").first()["lower_median"] == 2
    # deviations from the mean 4 of the four values, over all five rows
    assert population_stddev(df, ["g"], "x").first()["stddev_over_n"] == pytest.approx((50 / 5) ** 0.5)
