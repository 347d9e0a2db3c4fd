"""How far the values of a feature have moved from a baseline: exact quantile bins and the stability index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges in which the values of one feature are counted side by side.
RANGES = 256
# A bin that is empty on one side counts as this share.
LEAST_SHARE = 1e-4


def quantile_boundaries(values: DataFrame, parts: int = 10) -> DataFrame:
    """For each ``feature`` its ``parts`` - 1 boundaries: boundary ``i`` is the smallest value with at least
    ``i / parts`` of the feature's rows at or below it.

    ``values`` has the columns feature, value and n, the rows with that value.  Approximate quantiles only
    cut the values into ranges, so that no task sorts them all; the counts themselves are exact.
    """
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = values.groupBy("feature").agg(F.percentile_approx("value", steps, 10_000).alias("cuts"))
    placed = values.join(F.broadcast(cuts), "feature").select(
        "feature", "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("feature", "range").agg(F.sum("n").alias("held")).select(
        "feature", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("feature")).alias("total"))
    inside = Window.partitionBy("feature", "range").orderBy("value")
    counted = (placed.join(F.broadcast(ranges), ["feature", "range"])
               .select("feature", "value", "total", (F.col("before") + F.sum("n").over(inside)).alias("at_most")))
    return (counted.groupBy("feature").agg(*(
                F.min(F.when(F.col("at_most") * parts >= i * F.col("total"), F.col("value"))).alias(f"b{i}")
                for i in range(1, parts)))
            .select("feature", F.array(*(f"b{i}" for i in range(1, parts))).alias("boundaries")))


def stability_index(baseline: DataFrame, later: DataFrame, period: str) -> DataFrame:
    """For each feature and ``period``, its rows and the population stability index against the baseline.

    Both frames have the columns feature, bin (null is a bin of its own) and n; ``later`` also has ``period``.
    The index is the sum of (q - p) ln(q / p) over the bins that occur on either side.
    """
    every = Window.partitionBy("feature")
    old = baseline.select("feature", "bin", (F.col("n") / F.sum("n").over(every)).alias("p"))
    new = later.select("feature", period, "bin", "n", F.sum("n").over(Window.partitionBy("feature", period)).alias("n_rows"))
    periods = new.select("feature", period, "n_rows").distinct()
    sides = (periods.join(old, "feature").select("feature", period, "n_rows", "bin", "p", F.lit(0.0).alias("q"))
             .unionByName(new.select("feature", period, "n_rows", "bin", F.lit(0.0).alias("p"), (F.col("n") / F.col("n_rows")).alias("q"))))
    p, q = (F.greatest(F.sum(c), F.lit(LEAST_SHARE)) for c in ("p", "q"))
    return (sides.groupBy("feature", period, "n_rows", "bin").agg(((q - p) * F.log(q / p)).alias("part"))
            .groupBy("feature", period, "n_rows").agg(F.sum("part").alias("psi")))
