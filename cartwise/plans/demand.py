"""Jobs that learn from what diners really put into their carts: chains of dishes, income from accepted
recommendations, festival demand, and carts that suit a dish nobody has ordered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import festival, meal_time
from cartwise.functions.columns import round_to
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import complements, text
from cartwise.plans.business import segment_of_orders
from cartwise.plans.features import (
    CALENDAR_CONTEXT_SQL,
    COOCCURRENCE_COMPLEMENTS_SQL,
    ORDER_ROLLUP_SQL,
    SEQUENCED_LINES_SQL,
    FeatureInputs,
)
from cartwise.plans.semantic import ITEM_TFIDF_SQL
from cartwise.session import stored

COMMISSION_RATE = 0.20


# ----------------------------------------------------------------------------- chains of dishes


def dish_chains(seq_lines: DataFrame, min_support: int = 2, longest: int = 4) -> DataFrame:
    """Sequences of three to ``longest`` different dishes that at least ``min_support`` orders of a restaurant
    hold in that order, with or without others in between.

    An order carries what follows the chain in its cart, so a longer chain needs no join.  No chain is more
    frequent than its beginning, so only frequent chains are made longer.
    """
    first = seq_lines.groupBy("order_id", "restaurant_id", "item_id").agg(F.min("sequence_in_cart").alias("place"))
    entries = F.array_sort(F.collect_list(F.struct("place", "item_id")))
    held = first.groupBy("order_id", "restaurant_id").agg(entries.alias("path")).where(F.size("path") >= 2).select(
        "restaurant_id", F.lit(None).cast("string").alias("chain"), F.col("path.item_id").alias("rest"))
    shorter, found = None, []
    for length in range(1, longest + 1):
        longer = held.select("restaurant_id", F.col("chain").alias("start"), "rest", F.posexplode("rest").alias("at", "item_id"))
        held = longer.select("restaurant_id", "start", F.concat_ws(">", "start", "item_id").alias("chain"),
                             F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
        if length == 1:
            continue
        held = stored(held)
        counts = held.groupBy("restaurant_id", "chain", "start").agg(F.count(F.lit(1)).alias("support")).where(
            F.col("support") >= min_support)
        if length > 2:
            found.append(counts.join(shorter, ["restaurant_id", "start"]).select(
                "restaurant_id", "chain", F.lit(length).alias("length"), "support",
                (F.col("support") / F.col("start_support")).alias("confidence")))
        shorter = counts.select("restaurant_id", F.col("chain").alias("start"), F.col("support").alias("start_support"))
        held = held.where(F.size("rest") > 0).join(
            broadcast_if_small(counts.select("restaurant_id", "chain")), ["restaurant_id", "chain"], "left_semi")
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def addon_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains such as rice dish, side, dessert, drink that diners of a restaurant build again and again."""
    return dish_chains(FeatureInputs(spark, data_dir).seq_lines())


# ----------------------------------------------------------------------------- income from recommendations


def credited_lines(impressions: DataFrame, seq_lines: DataFrame) -> DataFrame:
    """One row per order and dish accepted from a slate, with the ``price`` of the first line of that dish that
    entered the cart at the slate or later; null if there is none."""
    accepted = impressions.where("item_added").groupBy("order_id", F.col("recommended_item_id").alias("item_id")).agg(
        F.min("snapshot_seq").alias("slate"))
    later = F.when(F.col("sequence_in_cart") >= F.col("slate"), F.col("sequence_in_cart"))
    return accepted.join(seq_lines.select("order_id", "item_id", "sequence_in_cart", "item_price"), ["order_id", "item_id"], "left").groupBy(
        "order_id", "item_id").agg(F.min_by(F.col("item_price").cast("decimal(18,2)"), later).alias("price"),
                                   F.min(later).alias("sequence_in_cart"))


def addon_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accepted recommendations earned in completed orders, by user segment and meal time."""
    f = FeatureInputs(spark, data_dir)
    completed = f.t.food_orders.where("ordered_at is not null and order_status = 'completed'").select("order_id")
    orders = segment_of_orders(f.t).join(completed, "order_id").select(
        "order_id", "user_segment", meal_time(F.hour("ordered_at")).alias("meal_time"))
    earned = credited_lines(f.t.clean_impressions(), f.seq_lines()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.count("sequence_in_cart").alias("realised"), F.sum("price").alias("revenue"))
    whole = f.rollup().select("order_id", F.col("total_value").cast("decimal(18,2)").alias("total_value"))
    groups = (orders.join(whole, "order_id").join(earned, "order_id", "left").groupBy("user_segment", "meal_time").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"),
        F.coalesce(F.sum("realised"), F.lit(0)).alias("realised"), F.count_if(F.col("realised") > 0).alias("addon_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("addon_revenue"),
        F.sum("total_value").cast("double").alias("total_value")))
    return groups.select(
        "user_segment", "meal_time", "orders", "accepted", "realised", "addon_orders",
        (F.col("addon_orders") / F.col("orders")).alias("attach_rate"), "addon_revenue",
        F.try_divide("addon_revenue", "realised").alias("mean_addon_price"),
        F.try_divide("addon_revenue", "total_value").alias("value_share"),
        (COMMISSION_RATE * F.col("addon_revenue")).alias("commission"))


# ----------------------------------------------------------------------------- festivals


def festival_demand(orders: DataFrame, lines: DataFrame, k: int = 10, min_orders: int = 2) -> DataFrame:
    """Per restaurant and festival, the ``k`` dishes whose share of orders rises most over ordinary days."""
    dated = orders.where("ordered_at is not null").select("order_id", "restaurant_id", festival("ordered_at").alias("festival"))
    usual = F.col("festival") == "none"
    totals = dated.groupBy("restaurant_id", "festival").agg(F.count(F.lit(1)).alias("all_orders")).withColumn(
        "usual_orders", F.max(F.when(usual, F.col("all_orders"))).over(Window.partitionBy("restaurant_id")))
    sold = (lines.select("order_id", "item_id").repartition("order_id").distinct().join(dated, "order_id")
            .groupBy("restaurant_id", "item_id", "festival").agg(F.count(F.lit(1)).alias("festival_orders"))
            .withColumn("usual_sold", F.max(F.when(usual, F.col("festival_orders"))).over(
                Window.partitionBy("restaurant_id", "item_id")))
            .where(~usual & (F.col("festival_orders") >= min_orders)))
    shares = sold.join(totals, ["restaurant_id", "festival"]).select(
        "restaurant_id", "festival", "item_id", "festival_orders",
        (F.col("festival_orders") / F.col("all_orders")).alias("festival_share"),
        F.coalesce(F.col("usual_sold") / F.col("usual_orders"), F.lit(0.0)).alias("usual_share"))
    best = Window.partitionBy("restaurant_id", "festival").orderBy(F.desc("rise"), "item_id")
    return (shares.withColumn("rise", round_to(F.col("festival_share") - F.col("usual_share"), 9)).where("rise > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("restaurant_id", "festival", "rank", "item_id", "festival_orders", "festival_share", "usual_share", "rise"))


def festival_preload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes to recommend at each restaurant when a festival comes round."""
    f = FeatureInputs(spark, data_dir)
    return festival_demand(f.t.food_orders, f.t.order_lines)


# ----------------------------------------------------------------------------- dishes without history


def carts_for_new_dishes(menu: DataFrame, edges: DataFrame, weights: DataFrame, priors: DataFrame, k: int = 10) -> DataFrame:
    """For each new dish, the ``k`` established dishes of its menu whose carts it should be suggested for.

    A new dish suits a cart dish as well as it resembles what diners add after that dish: the best product of the
    mined edge's ``confidence`` and the likeness of the texts.  A dish that resembles no such addition is
    placed by the category priors instead.
    """
    dishes = menu.select("restaurant_id", "item_id", "category", F.coalesce("is_new_item", F.lit(False)).alias("is_new"))
    new, old = (dishes.where(c).drop("is_new") for c in ("is_new", "not is_new"))
    terms = weights.join(dishes, "item_id")
    likeness = (
        terms.where("is_new").select("restaurant_id", "item_id", "term", "weight")
        .join(terms.where("not is_new").select("restaurant_id", "term", F.col("item_id").alias("via"), F.col("weight").alias("other")),
              ["restaurant_id", "term"])
        .groupBy("restaurant_id", "item_id", "via").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity")))
    known = edges.select("restaurant_id", F.col("item_a").alias("cart_item_id"), F.col("item_b").alias("via"), "confidence").join(
        old.select("restaurant_id", F.col("item_id").alias("cart_item_id")), ["restaurant_id", "cart_item_id"], "left_semi")
    semantic = stored(
        likeness.join(known, ["restaurant_id", "via"])
        .select("item_id", "cart_item_id", round_to(F.col("confidence") * F.col("similarity"), 9).alias("score"), "via")
        .where("score > 0").groupBy("item_id", "cart_item_id")
        .agg(F.max(F.struct("score", (-F.col("via")).alias("via"))).alias("best"))
        .select("item_id", "cart_item_id", "best.score", F.lit("semantic").alias("strategy"), (-F.col("best.via")).alias("via_item_id")))
    category = (
        new.join(semantic.select("item_id").distinct(), "item_id", "left_anti")
        .join(F.broadcast(priors), F.col("category") == F.col("target_category"))
        .join(old.select("restaurant_id", F.col("item_id").alias("cart_item_id"), F.col("category").alias("source_category")),
              ["restaurant_id", "source_category"])
        .select("item_id", "cart_item_id", round_to("prior", 9).alias("score"), F.lit("category").alias("strategy"),
                F.lit(None).cast("bigint").alias("via_item_id")).where("score > 0"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "cart_item_id")
    return (semantic.unionByName(category).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "cart_item_id", "score", "strategy", "via_item_id"))


def new_item_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts to suggest a dish for before anyone has ordered it."""
    f = FeatureInputs(spark, data_dir)
    return carts_for_new_dishes(f.t.menu_items, complements.cooccurrence_complements(f.seq_lines()),
                                text.tfidf(text.item_text(f.t.menu_items)), complements.priors_table(spark))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

ADDON_CHAINS_SQL = f"""
WITH f AS (SELECT order_id, restaurant_id, item_id, min(sequence_in_cart) AS s FROM {SEQUENCED_LINES_SQL} GROUP BY ALL),
c2 AS (SELECT a.order_id, a.restaurant_id, a.item_id || '>' || b.item_id AS chain, b.s
       FROM f a JOIN f b ON b.order_id = a.order_id AND b.restaurant_id = a.restaurant_id AND b.s > a.s),
c3 AS (SELECT a.order_id, a.restaurant_id, a.chain AS start, a.chain || '>' || b.item_id AS chain, b.s
       FROM c2 a JOIN f b ON b.order_id = a.order_id AND b.restaurant_id = a.restaurant_id AND b.s > a.s),
c4 AS (SELECT a.order_id, a.restaurant_id, a.chain AS start, a.chain || '>' || b.item_id AS chain
       FROM c3 a JOIN f b ON b.order_id = a.order_id AND b.restaurant_id = a.restaurant_id AND b.s > a.s),
n AS (SELECT restaurant_id, chain, NULL AS start, 2 AS length, count(*) AS support FROM c2 GROUP BY ALL
      UNION ALL SELECT restaurant_id, chain, start, 3, count(*) FROM c3 GROUP BY ALL
      UNION ALL SELECT restaurant_id, chain, start, 4, count(*) FROM c4 GROUP BY ALL)
SELECT n.restaurant_id, n.chain, n.length, n.support, n.support / p.support AS confidence
FROM n JOIN n p ON p.restaurant_id = n.restaurant_id AND p.chain = n.start WHERE n.support >= 2
"""

ADDON_REVENUE_SQL = f"""
WITH o AS (SELECT f.order_id, coalesce(u.user_segment, 'unknown') AS user_segment, c.meal_time, r.total_value
           FROM food_orders f JOIN ({CALENDAR_CONTEXT_SQL}) c USING (order_id) JOIN ({ORDER_ROLLUP_SQL}) r USING (order_id)
           LEFT JOIN users u ON u.user_id = f.user_id WHERE f.ordered_at IS NOT NULL AND f.order_status = 'completed'),
a AS (SELECT order_id, recommended_item_id AS item_id, min(snapshot_seq) AS slate FROM impressions WHERE item_added GROUP BY ALL),
l AS (SELECT a.order_id, (SELECT arg_min(CAST(s.item_price AS DECIMAL(18,2)), s.sequence_in_cart) FROM {SEQUENCED_LINES_SQL} s
                          WHERE s.order_id = a.order_id AND s.item_id = a.item_id AND s.sequence_in_cart >= a.slate) AS price FROM a),
e AS (SELECT order_id, count(*) AS accepted, count(price) AS realised, sum(price) AS revenue FROM l GROUP BY 1),
g AS (SELECT user_segment, meal_time, count(*) AS orders, CAST(coalesce(sum(accepted), 0) AS BIGINT) AS accepted,
             CAST(coalesce(sum(realised), 0) AS BIGINT) AS realised, count(*) FILTER (realised > 0) AS addon_orders,
             CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS addon_revenue, sum(total_value) AS total_value
      FROM o LEFT JOIN e USING (order_id) GROUP BY ALL)
SELECT user_segment, meal_time, orders, accepted, realised, addon_orders, addon_orders / orders AS attach_rate, addon_revenue,
       addon_revenue / nullif(realised, 0) AS mean_addon_price, addon_revenue / nullif(total_value, 0) AS value_share,
       CAST(0.2 AS DOUBLE) * addon_revenue AS commission
FROM g
"""

FESTIVAL_PRELOAD_SQL = f"""
WITH o AS (SELECT f.order_id, f.restaurant_id, c.festival FROM food_orders f JOIN ({CALENDAR_CONTEXT_SQL}) c USING (order_id)
           WHERE f.ordered_at IS NOT NULL),
t AS (SELECT restaurant_id, festival, count(*) AS n FROM o GROUP BY ALL),
i AS (SELECT restaurant_id, festival, item_id, count(DISTINCT order_id) AS n FROM o JOIN order_lines l USING (order_id, restaurant_id)
      GROUP BY ALL),
s AS (SELECT i.restaurant_id, i.festival, i.item_id, i.n AS festival_orders, i.n / t.n AS festival_share,
             coalesce(ui.n / ut.n, 0) AS usual_share
      FROM i JOIN t USING (restaurant_id, festival)
      LEFT JOIN i ui ON ui.restaurant_id = i.restaurant_id AND ui.item_id = i.item_id AND ui.festival = 'none'
      LEFT JOIN t ut ON ut.restaurant_id = i.restaurant_id AND ut.festival = 'none' WHERE i.festival <> 'none'),
r AS (SELECT *, round(festival_share - usual_share, 9) AS rise FROM s)
SELECT restaurant_id, festival, CAST(row_number() OVER (PARTITION BY restaurant_id, festival ORDER BY rise DESC, item_id) AS INTEGER) AS rank,
       item_id, festival_orders, festival_share, usual_share, rise
FROM r WHERE festival_orders >= 2 AND rise > 0 QUALIFY rank <= 10
"""

_PRIORS_SQL = ", ".join(f"('{a}', '{b}', CAST({p} AS DOUBLE))" for a, targets in config.COMPLEMENT_PRIORS.items() for b, p in targets.items())

NEW_ITEM_RECOMMEND_SQL = f"""
WITH w AS ({ITEM_TFIDF_SQL}), e AS ({COOCCURRENCE_COMPLEMENTS_SQL}), p(source, target, prior) AS (VALUES {_PRIORS_SQL}),
pairs AS (SELECT n.item_id, n.category, b.item_id AS other, b.category AS other_category, n.restaurant_id
          FROM menu_items n JOIN menu_items b USING (restaurant_id) WHERE n.is_new_item AND NOT b.is_new_item),
sim AS (SELECT pairs.restaurant_id, pairs.item_id, other, sum(x.weight * y.weight) AS s FROM pairs
        JOIN w x ON x.item_id = pairs.item_id JOIN w y ON y.item_id = other AND y.term = x.term GROUP BY ALL),
m AS (SELECT sim.item_id, e.item_a AS cart_item_id, round(e.confidence * sim.s, 9) AS score, sim.other
      FROM sim JOIN e ON e.restaurant_id = sim.restaurant_id AND e.item_b = sim.other
      JOIN pairs a ON a.item_id = sim.item_id AND a.other = e.item_a),
s AS (SELECT DISTINCT ON (item_id, cart_item_id) item_id, cart_item_id, score, 'semantic' AS strategy, other AS via_item_id
      FROM m WHERE score > 0 ORDER BY item_id, cart_item_id, score DESC, other),
c AS (SELECT * FROM s UNION ALL
      SELECT item_id, other, prior, 'category', NULL FROM pairs JOIN p ON p.source = other_category AND p.target = category
      WHERE prior > 0 AND item_id NOT IN (SELECT item_id FROM s))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, cart_item_id) AS INTEGER) AS rank, cart_item_id,
       score, strategy, via_item_id
FROM c QUALIFY rank <= 10
"""
