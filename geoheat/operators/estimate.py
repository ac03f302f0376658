"""Sample-based estimates of join sizes and per-zone counts, with a stated error.

One side of the join is Bernoulli-sampled at rate ``f`` (each row kept
independently). With ``m_i`` the matches of row ``i``, the Horvitz-Thompson
estimate ``T = sum(m_i over kept rows) / f`` is unbiased, and
``sum(m_i^2 over kept rows) * (1 - f) / f^2`` estimates its variance. The
estimate is accepted when ``z`` standard errors stay within the allowed
relative error; otherwise the rate grows (up to 1, which is exact). Small
answers are always computed exactly.

Only a few aggregated numbers per round reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_total(matches_per_row: Callable[[float], DataFrame], exact: Callable[[], int],
                   start_fraction: float, rel_error: float = 0.05, z: float = 2.5,
                   exact_below: int = 10_000, max_rounds: int = 6) -> float:
    """Estimate a total that is a sum of per-row match counts.

    ``matches_per_row(f)`` returns a DataFrame with a column ``m`` holding the
    match count of each row kept by a Bernoulli sample at rate ``f`` (rows
    without matches may be absent). ``exact()`` computes the total exactly.
    """
    f = min(1.0, max(start_fraction, 1e-9))
    for _ in range(max_rounds):
        if f >= 1.0:
            return float(exact())
        row = matches_per_row(f).agg(
            F.coalesce(F.sum("m"), F.lit(0)).cast("double").alias("s1"),
            F.coalesce(F.sum(F.col("m").cast("double") * F.col("m")), F.lit(0.0)).alias("s2"),
        ).first()
        total = row["s1"] / f
        se = math.sqrt(row["s2"] * (1.0 - f)) / f
        if total - z * se < exact_below:
            # The answer may be small; small answers must be exact.
            return float(exact())
        if z * se <= rel_error * total:
            return total
        # Grow the rate so that the next round should meet the bound.
        f = min(1.0, f * max(2.0, 1.2 * (z * se / (rel_error * total)) ** 2))
    return float(exact())


def sample_fraction(row_count: int, target_rows: int) -> float:
    """Rate that keeps about ``target_rows`` of ``row_count`` rows (1 for small inputs)."""
    if row_count <= 0:
        return 1.0
    return min(1.0, target_rows / row_count)


def scaled_group_counts(sampled_pairs: DataFrame, keys: list[str], fraction: float,
                        weight: str | None = None, out: str = "estimate") -> DataFrame:
    """Per-group counts of sampled rows scaled back up by ``1 / fraction``."""
    w = F.col(weight) if weight else F.lit(1)
    return sampled_pairs.groupBy(*keys).agg((F.sum(w).cast("double") / F.lit(fraction)).alias(out))
