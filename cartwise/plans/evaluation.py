"""Offline evaluation of logged slates: per-slate and whole-list ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import carts, complements, metrics, ranking
from cartwise.sources.tables import RawTables

SLATE = ["order_id", "snapshot_seq"]


def popularity_rows(t: RawTables) -> DataFrame:
    """Distinct impressions scored by the shown item's popularity (0 if null or unknown)."""
    imp = t.clean_impressions().select("interaction_id", "order_id", "snapshot_seq", "recommended_item_id",
                                       F.coalesce(F.col("item_added").cast("int"), F.lit(0)).alias("label"))
    pop = broadcast_if_small(t.menu_items.select(F.col("item_id").alias("recommended_item_id"),
                                                 F.col("popularity_score").alias("_pop")))
    return imp.join(pop, "recommended_item_id", "left").withColumn(
        "score", F.coalesce("_pop", F.lit(0.0))).drop("_pop")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.slate_metrics(popularity_rows(RawTables(spark, data_dir)), SLATE)
    return m.select(*SLATE, "precision")


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.slate_metrics(popularity_rows(RawTables(spark, data_dir)), SLATE)
    return m.select(*SLATE, "recall")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.slate_metrics(popularity_rows(RawTables(spark, data_dir)), SLATE)
    return m.select(*SLATE, "ndcg")


def reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.slate_metrics(popularity_rows(RawTables(spark, data_dir)), SLATE)
    return m.select(*SLATE, "rr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_ap(popularity_rows(RawTables(spark, data_dir))).select("auc", "positives", "negatives")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_auc(popularity_rows(RawTables(spark, data_dir)))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_ap(popularity_rows(RawTables(spark, data_dir))).select("ap")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(popularity_rows(RawTables(spark, data_dir))).select(*metrics.METRIC_COLUMNS)


def mean_slate_metrics(m: DataFrame) -> DataFrame:
    return m.agg(
        F.count(F.lit(1)).alias("slates"),
        F.count_if(F.col("positives") > 0).alias("slates_with_positive"),
        F.avg("precision").alias("mean_precision_at_10"),
        F.avg("recall").alias("mean_recall_at_10"),
        F.avg("ndcg").alias("mean_ndcg_at_10"),
        F.avg("rr").alias("mrr"),
    )


def per_cart_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_slate_metrics(metrics.slate_metrics(popularity_rows(RawTables(spark, data_dir)), SLATE))


def fallback_replay_rows(t: RawTables, spark: SparkSession) -> DataFrame:
    """Logged impressions re-scored with the model-free fallback score.

    The boost is the best top-10 complement edge from any item already in the
    snapshot's cart (lines before ``snapshot_seq``) to the shown item.
    """
    menu = t.menu_items
    edges = complements.complement_pairs(menu, complements.priors_table(spark))
    index = complements.complement_index(edges, config.BOOST_EDGE_K)
    seq = carts.sequence_lines(t.order_lines).select("order_id", "sequence_in_cart",
                                                      F.col("item_id").alias("cart_item"))
    imp = t.clean_impressions().select("interaction_id", "order_id", "snapshot_seq", "recommended_item_id",
                                       F.coalesce(F.col("item_added").cast("int"), F.lit(0)).alias("label"))
    hits = (
        imp.join(seq, "order_id").filter(F.col("sequence_in_cart") < F.col("snapshot_seq"))
        .join(broadcast_if_small(index.select(F.col("item_id_1").alias("cart_item"),
                                              F.col("item_id_2").alias("recommended_item_id"),
                                              "complementarity_score")),
              ["cart_item", "recommended_item_id"])
        .groupBy("interaction_id").agg(F.max("complementarity_score").alias("boost"))
    )
    info = broadcast_if_small(menu.select(F.col("item_id").alias("recommended_item_id"), "popularity_score",
                                          "is_bestseller"))
    j = imp.join(hits, "interaction_id", "left").join(info, "recommended_item_id", "left")
    return j.withColumn("score", ranking.fallback_score(F.col("boost"), F.col("popularity_score"),
                                                        F.col("is_bestseller")))


def fallback_replay_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    rows = fallback_replay_rows(t, spark)
    auc = metrics.auc_ap(rows).select("auc")
    per = mean_slate_metrics(metrics.slate_metrics(rows, SLATE)).select(
        "mean_precision_at_10", "mean_ndcg_at_10", "mrr")
    return auc.crossJoin(per)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

POPULARITY_ROWS_SQL = """
  (SELECT i.interaction_id, i.order_id, i.snapshot_seq, CAST(coalesce(i.item_added, false) AS INTEGER) AS label,
          coalesce(m.popularity_score, 0.0) AS score
   FROM (SELECT DISTINCT * FROM impressions) i LEFT JOIN menu_items m ON m.item_id = i.recommended_item_id)
"""

SLATE_METRICS_SQL = f"""
  (SELECT order_id, snapshot_seq,
          sum(label) FILTER (WHERE rk <= 10) / least(count(*), 10) AS precision,
          CASE WHEN sum(label) > 0 THEN coalesce(sum(label) FILTER (WHERE rk <= 10), 0) / sum(label) ELSE 0.0 END
            AS recall,
          CASE WHEN sum(label) > 0 THEN
            coalesce(sum(label / log2(rk + 1)) FILTER (WHERE rk <= 10), 0) /
            ((SELECT sum(1 / log2(g + 1)) FROM range(1, CAST(least(sum(label), 10) AS BIGINT) + 1) t(g)) + 1e-9)
          ELSE 0.0 END AS ndcg,
          coalesce(1.0 / min(rk) FILTER (WHERE label = 1), 0.0) AS rr
   FROM (SELECT *, row_number() OVER (PARTITION BY order_id, snapshot_seq ORDER BY score DESC, interaction_id) AS rk
         FROM {POPULARITY_ROWS_SQL})
   GROUP BY order_id, snapshot_seq)
"""

PRECISION_AT_K_SQL = f"SELECT order_id, snapshot_seq, precision FROM {SLATE_METRICS_SQL}"
RECALL_AT_K_SQL = f"SELECT order_id, snapshot_seq, recall FROM {SLATE_METRICS_SQL}"
NDCG_AT_K_SQL = f"SELECT order_id, snapshot_seq, ndcg FROM {SLATE_METRICS_SQL}"
RECIPROCAL_RANK_SQL = f"SELECT order_id, snapshot_seq, rr FROM {SLATE_METRICS_SQL}"

PER_CART_RANKING_METRICS_SQL = f"""
SELECT count(*) AS slates, count(*) FILTER (WHERE recall > 0 OR rr > 0) AS slates_with_positive,
       avg(precision) AS mean_precision_at_10, avg(recall) AS mean_recall_at_10, avg(ndcg) AS mean_ndcg_at_10,
       avg(rr) AS mrr
FROM {SLATE_METRICS_SQL}
"""

ROC_AUC_SQL = f"""
WITH r AS {POPULARITY_ROWS_SQL},
s AS (SELECT score, sum(label) AS p, count(*) - sum(label) AS n FROM r GROUP BY score),
c AS (SELECT *, coalesce(sum(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS tp_above FROM s)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (tp_above + p / 2.0)) / (sum(p) * sum(n)) END AS auc,
       CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives
FROM c
"""

AVERAGE_PRECISION_SQL = f"""
WITH r AS {POPULARITY_ROWS_SQL},
s AS (SELECT score, sum(label) AS p, count(*) AS t FROM r GROUP BY score),
c AS (SELECT *, sum(p) OVER (ORDER BY score DESC) AS tp, sum(t) OVER (ORDER BY score DESC) AS tt FROM s)
SELECT CASE WHEN sum(p) > 0 THEN sum(p * tp / tt) / sum(p) END AS ap FROM c
"""

EVALUATE_MODEL_SQL = f"""
WITH r AS {POPULARITY_ROWS_SQL},
k AS (SELECT *, row_number() OVER (ORDER BY score DESC, interaction_id) AS rk FROM r),
t AS (SELECT count(*) AS n, sum(label) AS pos,
             sum(label) FILTER (WHERE rk <= 5) AS h5, sum(label) FILTER (WHERE rk <= 10) AS h10,
             sum(label / log2(rk + 1)) FILTER (WHERE rk <= 10) AS dcg, min(rk) FILTER (WHERE label = 1) AS first
      FROM k),
a AS ({ROC_AUC_SQL}), p AS ({AVERAGE_PRECISION_SQL})
SELECT round(a.auc, 4) AS auc, round(p.ap, 4) AS ap, round(h5 / least(n, 5), 4) AS p_at_5,
       round(h10 / least(n, 10), 4) AS p_at_10, round(CASE WHEN pos > 0 THEN h10 / pos ELSE 0 END, 4) AS r_at_10,
       round(dcg / ((SELECT sum(1 / log2(g + 1)) FROM range(1, CAST(least(pos, 10) AS BIGINT) + 1) x(g)) + 1e-9), 4)
         AS ndcg_at_10,
       round(coalesce(1.0 / first, 0.0), 4) AS mrr
FROM t, a, p
"""
