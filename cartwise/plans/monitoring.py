"""Jobs that watch the running recommender: conversion of carts, fatigue, drift of inputs and ranks, and
differences between training and serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import calendar_columns, meal_time, wall_micros
from cartwise.functions.columns import round_to
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import carts, features, ranking
from cartwise.operators.drift import quantile_boundaries, stability_index
from cartwise.plans.features import CALENDAR_CONTEXT_SQL, CART_SNAPSHOTS_SQL, FeatureInputs
from cartwise.plans.serving import RANKING_CTES, REQUEST_CTES, ServingInputs
from cartwise.plans.training import SPLIT_ROWS_SQL
from cartwise.session import stored
from cartwise.sources.tables import RawTables

MINUTE = 60 * 1_000_000
ORDER_WITHIN = 30 * MINUTE
WEEK = 7 * 24 * 60 * MINUTE
C2O_TOLERANCE = 0.02
MOST_CTR_DROP = 0.20


# ----------------------------------------------------------------------------- carts and orders


def converted_carts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each cart with its last event's user, restaurant and time, and whether it became an order.

    It did if that user ordered at that restaurant within 30 minutes.  Carts and orders of one user and
    restaurant are merged by time, latest first, so a busy restaurant is never compared as a whole.
    """
    own = events.repartition("cart_id").groupBy("cart_id", "event_id").agg(
        F.min_by(F.struct("event_time", "event_id", "user_id", "restaurant_id"), "ingested_at").alias("e"))
    last = own.groupBy("cart_id").agg(F.max("e").alias("e")).select(
        "cart_id", "e.user_id", "e.restaurant_id", F.col("e.event_time").alias("at"), F.lit(0).alias("is_order"))
    placed = orders.where("ordered_at is not null").select(
        "user_id", "restaurant_id", F.col("ordered_at").alias("at"), F.lit(1).alias("is_order"))
    merged = last.unionByName(placed, allowMissingColumns=True).withColumn("moment", wall_micros("at"))
    later = Window.partitionBy("user_id", "restaurant_id").orderBy(F.desc("at"), F.desc("is_order"))
    next_order = F.last(F.when(F.col("is_order") == 1, F.col("moment")), ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return merged.withColumn("next_order", next_order).where("is_order = 0").select(
        "cart_id", "user_id", "restaurant_id", "at",
        F.coalesce(F.col("next_order") - F.col("moment") <= ORDER_WITHIN, F.lit(False)).alias("ordered"))


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of live carts that become orders, by user segment and meal time, beside the planned ratio."""
    t = RawTables(spark, data_dir)
    users = t.users.select("user_id", "user_segment")
    planned = t.segment_baselines.dropDuplicates(["user_segment", "meal_time"]).select(
        "user_segment", "meal_time", "baseline_c2o_ratio")
    counts = (converted_carts(t.cart_events, t.food_orders).join(users, "user_id", "left")
              .groupBy(F.coalesce("user_segment", F.lit("unknown")).alias("user_segment"),
                       meal_time(F.hour("at")).alias("meal_time"))
              .agg(F.count(F.lit(1)).alias("carts"), F.count_if("ordered").alias("ordered_carts")))
    ratio = F.col("ordered_carts") / F.col("carts")
    return counts.join(F.broadcast(planned), ["user_segment", "meal_time"], "left").select(
        "user_segment", "meal_time", "carts", "ordered_carts", ratio.alias("c2o_ratio"), "baseline_c2o_ratio",
        (ratio >= F.col("baseline_c2o_ratio") - C2O_TOLERANCE).alias("within_guardrail"))


# ----------------------------------------------------------------------------- impressions


def earlier_slates(impressions: DataFrame) -> DataFrame:
    """Slates with their impressions and clicks, and how many other slates the user saw in the 168 hours before.

    Slates of the same moment do not count for each other.
    """
    slates = impressions.groupBy("user_id", "order_id", "snapshot_seq").agg(
        F.min("shown_at").alias("shown_at"), F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce("item_clicked", F.lit(False))).alias("clicks"))
    week = Window.partitionBy("user_id").orderBy("moment").rangeBetween(-WEEK, -1)
    return slates.withColumn("moment", wall_micros("shown_at")).withColumn(
        "earlier_slates", F.count(F.lit(1)).over(week)).drop("moment")


def exposure_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through by the number of slates a diner saw in the week before."""
    slates = earlier_slates(RawTables(spark, data_dir).clean_impressions())
    found = slates.groupBy("earlier_slates").agg(
        F.count(F.lit(1)).alias("slates"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    ctr = F.col("clicks") / F.col("impressions")
    rested = found.agg(F.max(F.when(F.col("earlier_slates") == 0, ctr)).alias("rested_ctr"))
    drop = 1 - F.try_divide(ctr, F.col("rested_ctr"))
    return found.crossJoin(F.broadcast(rested)).select(
        "earlier_slates", "slates", "impressions", "clicks", ctr.alias("ctr"), drop.alias("ctr_drop"),
        (drop < MOST_CTR_DROP).alias("within_guardrail"))


def slate_position_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through by restaurant type and shown position, beside the position-bias feature, both
    relative to the first position."""
    t = RawTables(spark, data_dir)
    types = broadcast_if_small(t.restaurants.select("restaurant_id", "restaurant_type"))
    found = (t.clean_impressions().join(types, "restaurant_id", "left")
             .groupBy(F.coalesce("restaurant_type", F.lit("unknown")).alias("restaurant_type"), "recommendation_position")
             .agg(F.count(F.lit(1)).alias("impressions"),
                  F.count_if(F.coalesce("item_clicked", F.lit(False))).alias("clicks")))
    ctr, position = F.col("clicks") / F.col("impressions"), F.col("recommendation_position")
    first = F.max(F.when(position == 1, ctr)).over(Window.partitionBy("restaurant_type"))
    return found.select(
        "restaurant_type", "recommendation_position", "impressions", "clicks", ctr.alias("ctr"),
        F.try_divide(ctr, first).alias("relative_ctr"),
        F.when(position >= 1, F.log(F.lit(2.0)) / F.log1p(position.cast("double"))).alias("relative_bias"))


# ----------------------------------------------------------------------------- drift of inputs

TEXT_INPUTS = ["item_category", "user_segment", "restaurant_type", "meal_time", "weather"]
NUMBER_INPUTS = ["item_price", "item_popularity", "user_total_orders"]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of ranking inputs for each month after the training period."""
    t = RawTables(spark, data_dir)
    orders = features.temporal_split(t.food_orders).join(
        t.food_orders.select("order_id", meal_time(F.hour("ordered_at")).alias("meal_time"), "weather"), "order_id")
    rows = (
        t.clean_impressions().select("order_id", "user_id", "restaurant_id", F.col("recommended_item_id").alias("item_id"))
        .join(orders, "order_id")
        .join(t.users.select("user_id", "user_segment", F.col("total_orders").alias("user_total_orders")), "user_id", "left")
        .join(broadcast_if_small(t.restaurants.select("restaurant_id", "restaurant_type")), "restaurant_id", "left")
        .join(broadcast_if_small(t.menu_items.select(
            "item_id", F.col("category").alias("item_category"), F.col("price").alias("item_price"),
            F.col("popularity_score").alias("item_popularity"))), "item_id", "left"))
    values = F.explode(F.array(
        *(F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), F.lit(None).cast("double").alias("value")) for c in TEXT_INPUTS),
        *(F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("value"))
          for c in NUMBER_INPUTS)))
    # The rows come down to one for each month and distinct value before anything else happens.
    month = F.when(F.col("split") != "train", F.trunc("order_date", "month"))
    counts = stored(rows.select(month.alias("month"), values.alias("v"))
                    .groupBy("month", "v.feature", "v.text", "v.value").agg(F.count(F.lit(1)).alias("n")))
    boundaries = quantile_boundaries(counts.where("month is null and value is not null").select("feature", "value", "n"))
    below = F.size(F.filter("boundaries", lambda b: b < F.col("value"))).cast("string")
    bins = (counts.join(F.broadcast(boundaries), "feature", "left")
            .groupBy("month", "feature", F.when(F.col("value").isNotNull(), F.coalesce(below, F.lit("0")))
                     .otherwise(F.col("text")).alias("bin")).agg(F.sum("n").alias("n")))
    return stability_index(bins.where("month is null"), bins.where("month is not null"), "month").select(
        "feature", "month", "n_rows", "psi")


def item_rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each menu item's mean fallback rank by week of requests, and its change from the week before.

    A rank depends only on the restaurant and the set of dishes in the cart, so each such pair is ranked
    once and counts as often as it was requested.
    """
    s = ServingInputs(spark, data_dir)
    asked = (s.valid().select(
        "restaurant_id", F.array_sort(F.array_distinct(F.transform("cart", lambda e: e["item_id"]))).alias("items"),
        F.to_date(F.date_trunc("week", "received_at")).alias("week_start"))
        .groupBy("restaurant_id", "items", "week_start").agg(F.count(F.lit(1)).alias("requests")))
    key = F.concat_ws(":", "restaurant_id", F.concat_ws(",", F.transform("items", lambda i: i.cast("string")))).alias("request_id")
    asked = stored(asked.select(key, "*"))
    distinct = asked.select("request_id", "restaurant_id", "items").dropDuplicates(["request_id"])
    edges = s.index(config.BOOST_EDGE_K).select(F.col("item_id_1").alias("cart_item"), F.col("item_id_2").alias("item_id"),
                                                "complementarity_score")
    boost = (distinct.select("request_id", F.explode("items").alias("cart_item"))
             .join(broadcast_if_small(edges), "cart_item")
             .groupBy("request_id", "item_id").agg(F.max("complementarity_score").alias("boost")))
    menu = s.menu.select("restaurant_id", "item_id", "popularity_score", "is_bestseller")
    score = ranking.fallback_score(F.coalesce("boost", F.lit(0.0)), F.col("popularity_score"), F.col("is_bestseller"))
    ranked = (distinct.join(broadcast_if_small(menu), "restaurant_id").where(~F.array_contains("items", F.col("item_id")))
              .join(boost, ["request_id", "item_id"], "left")
              .select("request_id", "item_id", F.row_number().over(
                  Window.partitionBy("request_id").orderBy(round_to(score, 9).desc(), "item_id")).alias("rank")))
    weeks = (ranked.join(asked.select("request_id", "week_start", "requests"), "request_id")
             .groupBy("item_id", "week_start").agg(F.sum("requests").alias("requests"),
                                                   F.sum(F.col("rank") * F.col("requests")).alias("ranks"))
             .select("item_id", "week_start", "requests", (F.col("ranks") / F.col("requests")).alias("mean_rank")))
    by_item = Window.partitionBy("item_id").orderBy("week_start")
    is_next = F.date_sub("week_start", 7) == F.lag("week_start").over(by_item)
    return (weeks.withColumn("previous_mean_rank", F.when(is_next, F.lag("mean_rank").over(by_item)))
            .withColumn("rank_change", F.col("mean_rank") - F.col("previous_mean_rank")))


# ----------------------------------------------------------------------------- training against serving

CART_CHECKS = ["has_main_course", "has_beverage", "has_dessert", "has_starter", "has_bread", "meal_completeness"]
TIME_CHECKS = ["hour", "weekday", "meal_time", "is_peak_hour", "season", "festival"]


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged slates through the serving code and count, for each feature, where training saw another value."""
    f = FeatureInputs(spark, data_dir, materialize=True)
    seq = f.seq_lines()
    trained = carts.cart_snapshots(seq).withColumnsRenamed(
        {"cart_total_value": "cart_value", "meal_completeness_score": "meal_completeness"})
    slates = stored(
        f.t.clean_impressions().groupBy("order_id", "snapshot_seq", "shown_at").agg(F.count(F.lit(1)).alias("n"))
        .join(f.t.food_orders.where("ordered_at is not null").select("order_id", "ordered_at"), "order_id")
        .join(trained.withColumnRenamed("sequence", "snapshot_seq"), ["order_id", "snapshot_seq"])
        .withColumn("request_id", F.concat_ws(":", "order_id", "snapshot_seq")))
    entry = F.struct(F.col("sequence_in_cart").alias("position"), "item_id", F.lit(1).alias("quantity"))
    so_far = Window.partitionBy("order_id").orderBy("sequence_in_cart").rowsBetween(Window.unboundedPreceding, -1)
    requests = (seq.select(F.concat_ws(":", "order_id", "sequence_in_cart").alias("request_id"),
                           F.collect_list(entry).over(so_far).alias("cart"))
                .join(slates.select("request_id").distinct(), "request_id", "left_semi"))
    served = carts.cart_state(requests, broadcast_if_small(f.t.menu_items.select("item_id", "price", "category")))
    both = slates.join(served.select("request_id", *(F.col(c).alias(f"served_{c}") for c in served.columns[1:])), "request_id")

    def differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col(f"served_{name}"))

    then, now = (calendar_columns(F.col(c)) for c in ("ordered_at", "shown_at"))
    tests = {"cart_item_count": differs("cart_item_count"),
             "cart_value": F.abs(F.col("cart_value") - F.col("served_cart_value")) > 0.005,
             **{c: differs(c) for c in CART_CHECKS}, **{c: ~then[c].eqNullSafe(now[c]) for c in TIME_CHECKS}}
    totals = both.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("compared"),
                      *(F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(c) for c, test in tests.items()))
    return totals.select("compared", F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("differing")) for c in tests))).alias("d")).select(
        "d.feature", "compared", "d.differing", F.try_divide("d.differing", "compared").alias("differing_share"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_MEAL_TIME_SQL = """CASE WHEN hour({0}) BETWEEN 6 AND 10 THEN 'breakfast' WHEN hour({0}) BETWEEN 11 AND 14 THEN 'lunch'
            WHEN hour({0}) BETWEEN 15 AND 17 THEN 'snack' WHEN hour({0}) BETWEEN 18 AND 22 THEN 'dinner' ELSE 'late_night' END"""

CART_CONVERSION_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM cart_events ORDER BY event_id, ingested_at),
c AS (SELECT DISTINCT ON (cart_id) cart_id, user_id, restaurant_id, event_time FROM e
      ORDER BY cart_id, event_time DESC, event_id DESC),
g AS (SELECT coalesce(u.user_segment, 'unknown') AS user_segment, {_MEAL_TIME_SQL.format('c.event_time')} AS meal_time,
             EXISTS (SELECT 1 FROM food_orders o WHERE o.user_id = c.user_id AND o.restaurant_id = c.restaurant_id
                     AND o.ordered_at BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE) AS ordered
      FROM c LEFT JOIN users u ON u.user_id = c.user_id),
n AS (SELECT user_segment, meal_time, count(*) AS carts, count(*) FILTER (ordered) AS ordered_carts FROM g GROUP BY ALL)
SELECT n.*, ordered_carts / carts AS c2o_ratio, b.baseline_c2o_ratio,
       ordered_carts / carts >= b.baseline_c2o_ratio - CAST(0.02 AS DOUBLE) AS within_guardrail
FROM n LEFT JOIN (SELECT DISTINCT user_segment, meal_time, baseline_c2o_ratio FROM segment_baselines) b
  USING (user_segment, meal_time)
"""

EXPOSURE_FATIGUE_SQL = """
WITH s AS (SELECT user_id, order_id, snapshot_seq, min(shown_at) AS t, count(*) AS impressions,
                  count(*) FILTER (item_clicked) AS clicks
           FROM (SELECT DISTINCT * FROM impressions) GROUP BY ALL),
e AS (SELECT s.*, (SELECT count(*) FROM s o WHERE o.user_id = s.user_id AND o.t < s.t
                   AND o.t >= s.t - INTERVAL 168 HOUR) AS earlier_slates FROM s),
g AS (SELECT earlier_slates, count(*) AS slates, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks FROM e GROUP BY 1),
z AS (SELECT *, clicks / impressions AS ctr,
             1 - clicks / impressions / nullif((SELECT clicks / impressions FROM g WHERE earlier_slates = 0), 0) AS ctr_drop FROM g)
SELECT *, ctr_drop < 0.20 AS within_guardrail FROM z
"""

SLATE_POSITION_CTR_SQL = """
WITH g AS (SELECT coalesce(r.restaurant_type, 'unknown') AS restaurant_type, recommendation_position, count(*) AS impressions,
                  count(*) FILTER (item_clicked) AS clicks
           FROM (SELECT DISTINCT * FROM impressions) i LEFT JOIN restaurants r USING (restaurant_id) GROUP BY ALL)
SELECT g.*, g.clicks / g.impressions AS ctr, g.clicks / g.impressions / nullif(f.clicks / f.impressions, 0) AS relative_ctr,
       CASE WHEN g.recommendation_position >= 1 THEN ln(2) / ln(1 + g.recommendation_position) END AS relative_bias
FROM g LEFT JOIN g f ON f.restaurant_type = g.restaurant_type AND f.recommendation_position = 1
"""

FEATURE_DRIFT_SQL = f"""
WITH r AS (SELECT s.split, s.order_date, m.category AS item_category, u.user_segment, x.restaurant_type,
                  {_MEAL_TIME_SQL.format('o.ordered_at')} AS meal_time, o.weather, m.price AS item_price,
                  m.popularity_score AS item_popularity, CAST(u.total_orders AS DOUBLE) AS user_total_orders
           FROM {SPLIT_ROWS_SQL} s JOIN food_orders o USING (order_id) LEFT JOIN users u ON u.user_id = s.user_id
           LEFT JOIN restaurants x ON x.restaurant_id = s.restaurant_id LEFT JOIN menu_items m ON m.item_id = s.recommended_item_id
           WHERE s.split <> 'excluded'),
v AS ({" UNION ALL ".join(
    [f"SELECT split, order_date, '{c}' AS feature, {c} AS text, CAST(NULL AS DOUBLE) AS value FROM r" for c in TEXT_INPUTS]
    + [f"SELECT split, order_date, '{c}', NULL, {c} FROM r" for c in NUMBER_INPUTS])}),
q AS (SELECT feature, quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
      FROM v WHERE split = 'train' AND value IS NOT NULL GROUP BY 1),
b AS (SELECT feature, CASE WHEN split <> 'train' THEN CAST(date_trunc('month', order_date) AS DATE) END AS month,
             coalesce(CASE WHEN value IS NOT NULL THEN CAST(len(list_filter(cuts, lambda c: c < value)) AS VARCHAR) ELSE text END,
                      '(null)') AS bin, count(*) AS n
      FROM v LEFT JOIN q USING (feature) GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY feature, month) AS n_rows FROM b),
m AS (SELECT DISTINCT feature, month, n_rows FROM s WHERE month IS NOT NULL),
k AS (SELECT m.*, bin FROM m JOIN (SELECT DISTINCT feature, month AS own, bin FROM b) d
        ON d.feature = m.feature AND (d.own IS NULL OR d.own = m.month) GROUP BY ALL),
p AS (SELECT k.*, greatest(coalesce(o.n / o.n_rows, 0), 0.0001) AS p, greatest(coalesce(w.n / w.n_rows, 0), 0.0001) AS q
      FROM k LEFT JOIN s o ON o.feature = k.feature AND o.bin = k.bin AND o.month IS NULL
      LEFT JOIN s w ON w.feature = k.feature AND w.bin = k.bin AND w.month = k.month)
SELECT feature, month, CAST(n_rows AS BIGINT) AS n_rows, sum((q - p) * ln(q / p)) AS psi FROM p GROUP BY ALL
"""

ITEM_RANK_DRIFT_SQL = f"""
WITH {REQUEST_CTES} {RANKING_CTES},
every AS (SELECT v.request_id, CAST(date_trunc('week', v.received_at) AS DATE) AS week_start, m.item_id,
                 row_number() OVER (PARTITION BY v.request_id ORDER BY
                     round(CAST(0.5 AS DOUBLE) * coalesce(b.boost, 0.0) + CAST(0.3 AS DOUBLE) * coalesce(m.popularity_score, 0.3)
                           + CAST(0.2 AS DOUBLE) * CAST(coalesce(m.is_bestseller, false) AS INTEGER), 9) DESC, m.item_id) AS place
          FROM valid v JOIN menu_items m ON m.restaurant_id = v.restaurant_id LEFT JOIN boost b USING (request_id, item_id)
          WHERE NOT EXISTS (SELECT 1 FROM in_cart c WHERE c.request_id = v.request_id AND c.item_id = m.item_id)),
w AS (SELECT item_id, week_start, count(*) AS requests, avg(place) AS mean_rank FROM every GROUP BY ALL)
SELECT w.*, p.mean_rank AS previous_mean_rank, w.mean_rank - p.mean_rank AS rank_change
FROM w LEFT JOIN w p ON p.item_id = w.item_id AND p.week_start = w.week_start - 7
"""

SERVING_SKEW_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM impressions), s AS ({CART_SNAPSHOTS_SQL}), cal AS ({CALENDAR_CONTEXT_SQL}),
live AS ({CALENDAR_CONTEXT_SQL.replace('ordered_at', 'shown_at').replace('order_id', 'interaction_id').replace('food_orders', 'i')}),
l AS (SELECT DISTINCT ON (order_item_id) order_id, item_id, row_number() OVER (PARTITION BY order_id ORDER BY added_at, order_item_id) AS seq
      FROM (SELECT DISTINCT * FROM order_lines)),
c AS (SELECT k.order_id, k.snapshot_seq, count(l.item_id) AS n, coalesce(CAST(sum(CAST(m.price AS DECIMAL(18,2))) AS DOUBLE), 0) AS v,
             {", ".join(f"coalesce(bool_or(m.category = '{p}'), false) AS {p}" for p in carts.MEAL_PARTS)}
      FROM (SELECT DISTINCT order_id, snapshot_seq FROM i) k LEFT JOIN l ON l.order_id = k.order_id AND l.seq < k.snapshot_seq
      LEFT JOIN menu_items m ON m.item_id = l.item_id GROUP BY ALL),
d AS (SELECT s.cart_item_count <> c.n AS cart_item_count, abs(s.cart_total_value - c.v) > 0.005 AS cart_value,
             {", ".join(f"s.has_{p} <> c.{p} AS has_{p}" for p in carts.MEAL_PARTS)},
             abs(s.meal_completeness_score - (0.4 * CAST(main_course AS INT) + 0.2 * CAST(beverage AS INT)
                 + 0.15 * CAST(dessert AS INT) + 0.15 * CAST(starter AS INT) + 0.1 * CAST(bread AS INT))) > 0.00001 AS meal_completeness,
             {", ".join(f"cal.{x} IS DISTINCT FROM live.{x} AS {x}" for x in TIME_CHECKS)}
      FROM i JOIN cal ON cal.order_id = i.order_id AND cal.order_date IS NOT NULL
      JOIN s ON s.order_id = i.order_id AND s.sequence = i.snapshot_seq JOIN live ON live.interaction_id = i.interaction_id
      JOIN c ON c.order_id = i.order_id AND c.snapshot_seq = i.snapshot_seq)
{" UNION ALL ".join(f"SELECT '{x}' AS feature, count(*) AS compared, count(*) FILTER ({x}) AS differing, "
                    f"count(*) FILTER ({x}) / nullif(count(*), 0) AS differing_share FROM d"
                    for x in ["cart_item_count", "cart_value", *CART_CHECKS, *TIME_CHECKS])}
"""
