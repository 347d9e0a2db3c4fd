"""Ranking and classification metrics over scored rows, grouped or as one list.

* Per-list metrics (precision / recall / NDCG @k, reciprocal rank) use a window
  per list, so they parallelise across slates.
* ROC AUC and average precision are exact and scale to one huge list: rows are
  first collapsed to distinct scores, distinct scores are cut into quantile
  buckets, running totals are taken inside each bucket in parallel, and the
  small per-bucket totals supply the offsets.  No step sorts the whole list in
  one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_to

# Quantile buckets per list for the exact AUC / AP: the running sums are taken
# inside each bucket in parallel, so a list of N distinct scores costs tasks of
# about N / BUCKETS rows.  Buckets are found by binary search (log2 steps).
BUCKETS = 256


def _order(score: str, tie: str) -> list[Column]:
    return [F.desc(score), F.asc(tie)]


def slate_metrics(rows: DataFrame, group: list[str], score: str = "score", label: str = "label",
                  tie: str = "interaction_id", k: int = 10) -> DataFrame:
    """Per list: precision@k, recall@k, ndcg@k and reciprocal rank (no cutoff)."""
    w = Window.partitionBy(*group).orderBy(*_order(score, tie))
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    lab = F.col(label).cast("double")
    disc = lab / F.log2(F.col("_rank") + F.lit(1.0))
    agg = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(lab).alias("_pos"),
        F.sum(F.when(F.col("_rank") <= k, lab).otherwise(0.0)).alias("_hits"),
        F.sum(F.when(F.col("_rank") <= k, disc).otherwise(0.0)).alias("_dcg"),
        F.min(F.when(lab > 0, F.col("_rank"))).alias("_first"),
    )
    ideal = ideal_dcg(F.least(F.col("_pos"), F.lit(float(k))))
    return agg.select(
        *group,
        (F.col("_hits") / F.least(F.col("_n"), F.lit(k))).alias("precision"),
        F.when(F.col("_pos") > 0, F.col("_hits") / F.col("_pos")).otherwise(0.0).alias("recall"),
        F.when(F.col("_pos") > 0, F.col("_dcg") / (ideal + F.lit(1e-9))).otherwise(0.0).alias("ndcg"),
        F.when(F.col("_first").isNotNull(), F.lit(1.0) / F.col("_first")).otherwise(0.0).alias("rr"),
        F.col("_n").alias("n_rows"), F.col("_pos").alias("positives"),
    )


def ideal_dcg(n_pos: Column) -> Column:
    """sum_{i=1..n} 1/log2(i+1): the DCG of n positives placed first (0 for n = 0)."""
    n = n_pos.cast("int")
    return F.when(n > 0, F.aggregate(
        F.sequence(F.lit(1), n), F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / F.log2(i + F.lit(1.0)),
    )).otherwise(F.lit(0.0))


def count_at_most(bounds: Column, x: Column, size: int) -> Column:
    """Number of elements of the ascending array ``bounds`` that are <= ``x``, by
    binary search in a fixed number of steps (no per-element scan)."""
    steps = max(1, int(math.ceil(math.log2(size + 1))))

    def step(state, _):
        lo, hi = state["lo"], state["hi"]
        mid = F.floor((lo + hi + F.lit(1)) / F.lit(2)).cast("int")
        go_up = (lo < hi) & (F.element_at(bounds, F.greatest(mid, F.lit(1))) <= x)
        go_down = (lo < hi) & ~go_up
        return F.struct(
            F.when(go_up, mid).otherwise(lo).alias("lo"),
            F.when(go_down, mid - F.lit(1)).otherwise(hi).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def auc_ap(rows: DataFrame, group: list[str] | None = None, score: str = "score", label: str = "label",
           buckets: int = BUCKETS) -> DataFrame:
    """Exact ROC AUC (ties count one half) and average precision per group.

    AUC = sum_s n_s (tp_above_s + p_s / 2) / (P N), AP = sum_s (p_s / P) * tp_incl_s / (tp_incl_s + fp_incl_s)
    over distinct scores s from high to low.  Null AUC when a class is absent,
    null AP without positives.  Returns group columns, auc, ap, positives, negatives.
    """
    g = list(group or [])
    lab = F.col(label).cast("long")
    distinct = rows.groupBy(*g, F.col(score).alias("_s")).agg(
        F.sum(lab).alias("_p"), F.sum(F.lit(1) - lab).alias("_n"))
    return auc_from_counts(distinct, g, buckets)


def auc_from_counts(distinct: DataFrame, group: list[str] | None = None, buckets: int = BUCKETS) -> DataFrame:
    """``auc_ap`` from one row per group and distinct score ``_s`` with its positives ``_p`` and negatives ``_n``.

    Products are taken as doubles: positives times negatives outgrow 64-bit integers.
    """
    g = list(group or [])
    # quantile bucket boundaries of the distinct scores, per group (small)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(*g).agg(F.percentile_approx("_s", probs, 10000).alias("_b"))
    bounds = bounds if g else bounds.withColumn("_one", F.lit(1))
    d = distinct if g else distinct.withColumn("_one", F.lit(1))
    keys = g if g else ["_one"]
    d = d.join(F.broadcast(bounds), keys)
    d = d.withColumn("_bucket", F.size("_b") - count_at_most(F.col("_b"), F.col("_s"), buckets))
    per_bucket = d.groupBy(*keys, "_bucket").agg(F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
        F.sum("_bp").over(wall).alias("_tot_p"), F.sum("_bn").over(wall).alias("_tot_n"),
    )
    d = d.join(F.broadcast(offsets), keys + ["_bucket"])
    wi = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_tp_above", F.col("_op") + F.coalesce(F.sum("_p").over(wi), F.lit(0))).withColumn(
        "_fp_above", F.col("_on") + F.coalesce(F.sum("_n").over(wi), F.lit(0)))
    tp_incl = F.col("_tp_above") + F.col("_p")
    fp_incl = F.col("_fp_above") + F.col("_n")
    out = d.groupBy(*keys).agg(
        F.sum(F.col("_n").cast("double") * (F.col("_tp_above") + F.col("_p") / F.lit(2.0))).alias("_auc_num"),
        F.sum(F.col("_p").cast("double") * tp_incl / (tp_incl + fp_incl)).alias("_ap_num"),
        F.first("_tot_p").alias("positives"), F.first("_tot_n").alias("negatives"),
    )
    res = out.select(
        *keys,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_auc_num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives")).alias("ap"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )
    return res if g else res.drop("_one")


def global_topk_metrics(rows: DataFrame, score: str = "score", label: str = "label",
                        tie: str = "interaction_id", group: list[str] | None = None) -> DataFrame:
    """P@5, P@10, R@10, NDCG@10 and MRR of each group's rows taken as ONE list.

    The top ten per group come from a group-limited window (Spark plans it as a
    per-partition limit before the exchange); MRR counts the rows ranked ahead
    of the group's best positive, which needs no global sort.
    """
    g = list(group or [])
    keys = g if g else ["_one"]
    r = rows if g else rows.withColumn("_one", F.lit(1))
    lab = F.col(label).cast("double")
    w = Window.partitionBy(*keys).orderBy(*_order(score, tie))
    top = r.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 10)
    top_agg = top.groupBy(*keys).agg(
        F.sum(F.when(F.col("_rank") <= 5, lab).otherwise(0.0)).alias("_h5"),
        F.sum(lab).alias("_h10"),
        F.count(F.lit(1)).alias("_n10"),
        F.sum(lab / F.log2(F.col("_rank") + F.lit(1.0))).alias("_dcg"),
    )
    totals = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(lab).alias("_pos"))
    best = (
        r.filter(lab > 0).groupBy(*keys)
        .agg(F.max_by(F.struct(F.col(score).alias("s"), (-F.col(tie)).alias("t")),
                      F.struct(F.col(score), -F.col(tie))).alias("_best"))
    )
    ahead = r.join(F.broadcast(best), keys).filter(
        (F.col(score) > F.col("_best.s"))
        | ((F.col(score) == F.col("_best.s")) & (-F.col(tie) > F.col("_best.t")))
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("_ahead"))
    j = totals.join(top_agg, keys, "left").join(best, keys, "left").join(ahead, keys, "left")
    ideal = ideal_dcg(F.least(F.col("_pos"), F.lit(10.0)))
    res = j.select(
        *keys,
        F.coalesce(F.col("_h5") / F.least(F.col("_n"), F.lit(5)), F.lit(0.0)).alias("p_at_5"),
        F.coalesce(F.col("_h10") / F.least(F.col("_n"), F.lit(10)), F.lit(0.0)).alias("p_at_10"),
        F.when(F.col("_pos") > 0, F.col("_h10") / F.col("_pos")).otherwise(0.0).alias("r_at_10"),
        (F.coalesce(F.col("_dcg"), F.lit(0.0)) / (ideal + F.lit(1e-9))).alias("ndcg_at_10"),
        F.when(F.col("_best").isNotNull(), F.lit(1.0) / (F.coalesce("_ahead", F.lit(0)) + F.lit(1)))
        .otherwise(0.0).alias("mrr"),
        F.col("_n").alias("n_rows"), (F.col("_pos") / F.col("_n")).alias("positive_rate"),
    )
    return res if g else res.drop("_one")


METRIC_COLUMNS = ["auc", "ap", "p_at_5", "p_at_10", "r_at_10", "ndcg_at_10", "mrr"]


def evaluate(rows: DataFrame, group: list[str] | None = None, score: str = "score", label: str = "label",
             tie: str = "interaction_id", digits: int | None = 4) -> DataFrame:
    """The standard metric set per group (or for all rows as one list)."""
    g = list(group or [])
    a = auc_ap(rows, g, score, label)
    t = global_topk_metrics(rows, score, label, tie, g)
    j = t.crossJoin(a) if not g else t.join(a, g)
    rnd = (lambda c: round_to(c, digits)) if digits is not None else (lambda c: c)
    return j.select(*g, *[rnd(F.col(c)).alias(c) for c in METRIC_COLUMNS], "n_rows", "positive_rate")


def binned_auc(rows: DataFrame, score: str = "score", label: str = "label", bins: int = 100_000) -> DataFrame:
    """Approximate AUC from a fixed-width score histogram (one small aggregate).

    Scores are mapped to ``bins`` equal-width bins between the observed min and
    max; ties within a bin count one half.  The error is bounded by the share of
    positive/negative pairs that fall in the same bin.
    """
    lab = F.col(label).cast("long")
    rng = rows.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    b = F.least(F.floor((F.col(score) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-12))
                        * F.lit(bins)), F.lit(bins - 1))
    hist = rows.crossJoin(F.broadcast(rng)).groupBy(b.alias("_bin")).agg(
        F.sum(lab).alias("_p"), F.sum(F.lit(1) - lab).alias("_n"))
    w = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("_tp_above", F.coalesce(F.sum("_p").over(w), F.lit(0)))
    out = cum.agg(
        F.sum(F.col("_n").cast("double") * (F.col("_tp_above") + F.col("_p") / F.lit(2.0))).alias("_num"),
        F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
    )
    return out.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.col("positives").cast("bigint").alias("positives"), F.col("negatives").cast("bigint").alias("negatives"),
    )

