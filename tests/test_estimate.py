"""The estimator's control flow: exact when small, rate grows until the bound holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoheat.operators.estimate import estimate_total, sample_fraction


def _matches(spark, rows: int, m: int):
    table = spark.range(rows).select(F.lit(m).cast("bigint").alias("m"))
    seen = []

    def matches(f: float):
        seen.append(f)
        return table.sample(fraction=f, seed=11)

    return matches, seen


def test_small_totals_are_exact(spark):
    matches, seen = _matches(spark, 1_000, 3)
    assert estimate_total(matches, lambda: 3_000, 0.5) == 3_000.0
    assert seen == [0.5]


def test_full_rate_is_exact_without_sampling(spark):
    matches, seen = _matches(spark, 10, 1)
    assert estimate_total(matches, lambda: 10, 1.0) == 10.0
    assert seen == []


def test_rate_grows_until_the_error_bound_holds(spark):
    # 200,000 rows with 1 match each: a 0.1% sample is too noisy for 5%.
    matches, seen = _matches(spark, 200_000, 1)
    value = estimate_total(matches, lambda: 200_000, 0.001, rel_error=0.05, exact_below=10)
    assert len(seen) >= 2 and seen[1] > seen[0]
    assert abs(value - 200_000) <= 0.05 * 200_000


def test_sample_fraction():
    assert sample_fraction(0, 10) == 1.0
    assert sample_fraction(100, 1_000) == 1.0
    assert sample_fraction(1_000_000, 1_000) == 0.001
