"""Training data: join every logged impression to its features, split by time,
write the splits (partitioned by split) with a manifest, and fit the scaler.

The written splits are the lineage cut between feature building and model
fitting: models read them back from the shared folder, so a lost executor
during fitting never re-runs the feature joins.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.sizing import broadcast_if_small, planned_size
from cartwise.operators import carts, complements, features
from cartwise.plans.features import FeatureInputs
from cartwise.session import checkpoint_dir, partitioned_once
from cartwise.sources.storage import exists, fingerprint
from cartwise.sources.tables import TABLES, table_path

ID_COLUMNS = ["interaction_id", "order_id", "snapshot_seq", "user_id", "restaurant_id", "recommended_item_id"]
SPLITS = ["train", "validation", "test"]


# Bumped whenever derived-table logic changes, so earlier outputs are never reused.
WORKSPACE_VERSION = "6"


def workspace(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for this data set's derived tables under the shared checkpoint folder.

    The folder name digests the input tables' sizes and modification times and
    the logic version, so changed inputs or code never pick up stale outputs.
    """
    tag = fingerprint(spark, [table_path(data_dir, t) for t in TABLES])
    key = hashlib.sha1(f"{data_dir}|{tag}|{WORKSPACE_VERSION}".encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "cartwise", key, name)


def build_master(f: FeatureInputs, spark: SparkSession, user_features: DataFrame, restaurant_features: DataFrame,
                 item_features: DataFrame) -> DataFrame:
    """One row per distinct impression with identity columns, label, split and the 54 features.

    Impressions whose order is missing or has no time get split ``excluded``.
    Fact-to-fact joins (impressions, snapshots, interactions) all hold the order
    in their keys, so each fact is partitioned by order once; those that need an order of their own
    come first, while rows are narrow.  The feature tables of users, restaurants
    and items are lookups, broadcast when small; they are read from storage, where their size is known,
    so that the wide rows are not shuffled for them.
    """
    t = f.t
    imp = t.clean_impressions()
    seq = f.seq_lines()
    snaps = carts.cart_snapshots(seq)
    split = features.temporal_split(t.food_orders)
    ctx = features.context_features(t.food_orders).drop("city_tier_enc")
    edges = complements.complement_pairs(t.menu_items, complements.priors_table(spark))
    inter = complements.item_cart_interaction(imp, seq, edges, t.menu_items).select(
        "order_id", "interaction_id", "avg_complementarity")

    uf = broadcast_if_small(user_features.select("user_id", *config.USER_FEATURES))
    rf = broadcast_if_small(restaurant_features.select("restaurant_id", *config.RESTAURANT_FEATURES))
    itf = broadcast_if_small(item_features.select(F.col("item_id").alias("recommended_item_id"), *config.ITEM_FEATURES))

    s = snaps.select(
        "order_id", F.col("sequence").alias("snapshot_seq"), "cart_item_count",
        F.log1p("cart_total_value").alias("cart_value_log"), "meal_completeness_score",
        *[F.col(c).cast("int").alias(c) for c in ["has_main_course", "has_beverage", "has_dessert",
                                                  "has_starter", "has_bread"]],
        *[(~F.col(f"has_{c}")).cast("int").alias(f"missing_{c}") for c in ["beverage", "dessert", "starter", "bread"]],
        (F.col("cart_item_count") == 1).cast("int").alias("is_single_item_cart"),
    )
    m = (
        imp.select(*ID_COLUMNS, *features.position_columns())
        .join(inter, ["order_id", "interaction_id"], "left")
        .join(s, ["order_id", "snapshot_seq"], "left")
        .join(split, "order_id", "left")
        .join(ctx, "order_id", "left")
        .join(uf, "user_id", "left")
        .join(rf, "restaurant_id", "left")
        .join(itf, "recommended_item_id", "left")
    )
    return m.select(
        *ID_COLUMNS,
        F.coalesce("label", F.lit(0)).cast("int").alias("label"),
        "order_date",
        F.coalesce("split", F.lit("excluded")).alias("split"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in config.MODEL_FEATURES],
    )


class TrainingSet:
    """Builds (once) and reads the written training splits of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or workspace(spark, data_dir, "training")

    @property
    def splits_path(self) -> str:
        return os.path.join(self.out_dir, "splits")

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.out_dir, "manifest")

    def _done(self) -> bool:
        return exists(self.spark, os.path.join(self.manifest_path, "_SUCCESS"))

    def build(self, force: bool = False) -> "TrainingSet":
        """Write feature tables, the splits partitioned by split, and the manifest (rerunnable)."""
        if self._done() and not force:
            return self
        f = FeatureInputs(self.spark, self.data_dir, materialize=True)
        tables = []
        for name in ("user_features", "restaurant_features", "item_features"):
            path = os.path.join(self.out_dir, name)
            getattr(f, name)().write.mode("overwrite").parquet(path)
            tables.append(self.spark.read.parquet(path))
        f.cuisine_codes().write.mode("overwrite").parquet(os.path.join(self.out_dir, "cuisine_codes"))
        with partitioned_once(self.spark, planned_size(f.t.impressions) or 0):
            build_master(f, self.spark, *tables).write.mode("overwrite").partitionBy("split").parquet(self.splits_path)
        self.manifest_frame().coalesce(1).write.mode("overwrite").json(self.manifest_path)
        return self

    def all_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.splits_path)

    def split(self, name: str) -> DataFrame:
        """One split, read back with partition pruning on ``split``."""
        return self.all_rows().filter(F.col("split") == name)

    def manifest_frame(self) -> DataFrame:
        stats = self.all_rows().groupBy("split").agg(
            F.count(F.lit(1)).alias("row_count"), F.avg("label").alias("positive_rate"))
        names = self.spark.createDataFrame([(s,) for s in SPLITS + ["excluded"]], "split string")
        return names.join(stats, "split", "left").select(
            "split", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "positive_rate",
            F.lit(len(config.MODEL_FEATURES)).alias("feature_count"), F.lit(config.LABEL).alias("label_name"),
            F.lit(json.dumps(config.MODEL_FEATURES)).alias("feature_order"),
        )

    def manifest(self) -> DataFrame:
        return self.spark.read.json(self.manifest_path)

    def feature_order(self) -> list[str]:
        """The ordered feature list, read back from the written manifest (one small row)."""
        row = self.manifest().select("feature_order").first()
        return json.loads(row["feature_order"])

    def identity(self) -> DataFrame:
        return self.all_rows().filter(F.col("split") != "excluded").select(
            *ID_COLUMNS, "label", "order_date", "split")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return TrainingSet(spark, data_dir).build().identity()


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = TrainingSet(spark, data_dir).build()
    return ts.manifest().select(
        "split", F.col("row_count").cast("bigint").alias("row_count"), "positive_rate",
        F.col("feature_count").cast("int").alias("feature_count"), "label_name")


def fit_scaler(train: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Per feature: mean and population deviation (1 when 0), in manifest order.

    One aggregate over the training rows; the result has one row per feature.
    """
    aggs = []
    for c in feature_cols:
        aggs += [F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    wide = train.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"m__{c}").alias("mean"),
                 F.col(f"s__{c}").alias("sd"))
        for i, c in enumerate(feature_cols)
    ]))
    return wide.select(stacked.alias("s")).select(
        "s.feature", F.col("s.position").cast("int").alias("position"), "s.mean",
        F.when(F.coalesce(F.col("s.sd"), F.lit(0.0)) == 0, 1.0).otherwise(F.col("s.sd")).alias("scale"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = TrainingSet(spark, data_dir).build()
    return fit_scaler(ts.split("train"), ts.feature_order())


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

SPLIT_ROWS_SQL = """
  (WITH d AS (SELECT order_id, CAST(ordered_at AS DATE) AS order_date FROM food_orders WHERE ordered_at IS NOT NULL),
   b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM d),
   s AS (SELECT order_id, order_date,
                CASE WHEN order_date < lo + CAST(floor((hi - lo) * 0.8) AS INTEGER) THEN 'train'
                     WHEN order_date >= lo + CAST(floor((hi - lo) * 0.9) AS INTEGER) THEN 'test'
                     ELSE 'validation' END AS split FROM d, b)
   SELECT i.interaction_id, i.order_id, i.snapshot_seq, i.user_id, i.restaurant_id, i.recommended_item_id,
          CAST(coalesce(i.item_added, false) AS INTEGER) AS label, s.order_date, coalesce(s.split, 'excluded') AS split
   FROM (SELECT DISTINCT * FROM impressions) i LEFT JOIN s USING (order_id))
"""

BUILD_TRAINING_SET_SQL = f"""
SELECT interaction_id, order_id, snapshot_seq, user_id, restaurant_id, recommended_item_id, label, order_date, split
FROM {SPLIT_ROWS_SQL} WHERE split <> 'excluded'
"""

SPLIT_MANIFEST_SQL = f"""
SELECT n.split, count(r.interaction_id) AS row_count, avg(r.label) AS positive_rate, 54 AS feature_count,
       'label' AS label_name
FROM (VALUES ('train'), ('validation'), ('test'), ('excluded')) n(split)
LEFT JOIN {SPLIT_ROWS_SQL} r USING (split) GROUP BY n.split
"""


def _master_features_sql() -> str:
    from cartwise.plans.features import (
        CART_SNAPSHOTS_SQL,
        CONTEXT_FEATURES_SQL,
        ITEM_CART_INTERACTION_SQL,
        ITEM_FEATURES_SQL,
        LABEL_ENCODE_SQL,
        ORDINAL_ENCODE_SQL,
        RESTAURANT_FEATURES_SQL,
    )

    cols = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in config.MODEL_FEATURES)
    return f"""
WITH r AS {SPLIT_ROWS_SQL},
uf AS (SELECT u.user_id, e.segment_enc, e.budget_enc, e.zone_enc, ln(1 + u.total_orders) AS user_log_orders,
              coalesce(CAST(u.total_orders <= 2 AS INTEGER), 0) AS is_cold_start,
              coalesce(CAST(u.total_orders BETWEEN 3 AND 10 AS INTEGER), 0) AS is_sparse_user,
              u.beverage_order_rate, u.dessert_order_rate, u.starter_order_rate, u.offer_redemption_rate,
              u.price_sensitivity, coalesce(u.avg_order_value, 0.0) AS avg_order_value
       FROM users u JOIN ({ORDINAL_ENCODE_SQL}) e USING (user_id)),
rf AS (SELECT f.restaurant_id, f.rtype_enc, coalesce(c.code, 0) AS cuisine_enc, f.rest_price_norm, f.rest_rating_norm,
              f.rest_log_orders, coalesce(CAST(x.chain_indicator AS INTEGER), 0) AS chain_indicator,
              coalesce(CAST(x.cloud_kitchen AS INTEGER), 0) AS cloud_kitchen,
              coalesce(CAST(x.age_days < 90 AS INTEGER), 0) AS is_new_restaurant
       FROM ({RESTAURANT_FEATURES_SQL}) f JOIN restaurants x USING (restaurant_id)
       LEFT JOIN ({LABEL_ENCODE_SQL}) c ON c.cuisine_type = coalesce(x.cuisine_type, 'Other')),
itf AS (SELECT f.item_id, f.category_enc, f.log_price, f.rating_norm, f.pop_score,
               coalesce(CAST(m.is_bestseller AS INTEGER), 0) AS is_bestseller,
               coalesce(CAST(m.is_veg AS INTEGER), 0) AS is_veg, coalesce(CAST(m.is_new_item AS INTEGER), 0) AS is_new_item,
               coalesce(CAST(m.is_spicy AS INTEGER), 0) AS is_spicy, f.addon_ratio
        FROM ({ITEM_FEATURES_SQL}) f JOIN menu_items m USING (item_id)),
sn AS (SELECT order_id, sequence AS snapshot_seq, cart_item_count, ln(1 + cart_total_value) AS cart_value_log,
              meal_completeness_score, CAST(has_main_course AS INTEGER) AS has_main_course,
              CAST(has_beverage AS INTEGER) AS has_beverage, CAST(has_dessert AS INTEGER) AS has_dessert,
              CAST(has_starter AS INTEGER) AS has_starter, CAST(has_bread AS INTEGER) AS has_bread,
              CAST(NOT has_beverage AS INTEGER) AS missing_beverage, CAST(NOT has_dessert AS INTEGER) AS missing_dessert,
              CAST(NOT has_starter AS INTEGER) AS missing_starter, CAST(NOT has_bread AS INTEGER) AS missing_bread,
              CAST(cart_item_count = 1 AS INTEGER) AS is_single_item_cart
       FROM ({CART_SNAPSHOTS_SQL})),
ctx AS (SELECT * EXCLUDE (city_tier_enc) FROM ({CONTEXT_FEATURES_SQL})),
ic AS (SELECT interaction_id, avg_complementarity FROM ({ITEM_CART_INTERACTION_SQL})),
pb AS (SELECT DISTINCT interaction_id, 1.0 / ln(1 + CAST(coalesce(recommendation_position, 5) AS DOUBLE)) AS position_bias
       FROM impressions)
SELECT r.interaction_id, r.split, {cols}
FROM r LEFT JOIN sn USING (order_id, snapshot_seq) LEFT JOIN ctx USING (order_id) LEFT JOIN ic USING (interaction_id)
LEFT JOIN pb USING (interaction_id) LEFT JOIN uf USING (user_id) LEFT JOIN rf USING (restaurant_id)
LEFT JOIN itf ON itf.item_id = r.recommended_item_id
"""


MASTER_FEATURES_SQL = _master_features_sql()

STANDARDIZE_SQL = f"""
WITH m AS (SELECT * FROM ({MASTER_FEATURES_SQL}) WHERE split = 'train'),
l AS (UNPIVOT (SELECT * EXCLUDE (interaction_id, split) FROM m) ON COLUMNS(*) INTO NAME feature VALUE x),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(config.MODEL_FEATURES))})
        p(feature, position))
SELECT feature, CAST(position AS INTEGER) AS position, avg(x) AS mean,
       CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM l JOIN pos USING (feature) GROUP BY ALL
"""
