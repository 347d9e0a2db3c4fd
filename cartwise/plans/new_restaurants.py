"""Add-ons for restaurants without a history of their own, borrowed from established ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import round_to
from cartwise.functions.sizing import broadcast_if_small
from cartwise.plans.features import CART_SEQUENCE_SQL, FeatureInputs

NEW_DAYS = 90
EVERYWHERE = "everywhere"


def category_transitions(seq_lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    """How often a line of one category is followed by one of another, as a share of all that follow.

    One row per scope (each cuisine, marked as such, and all ``restaurants``), category added and next
    category.  Pairs with an unknown category are left out.
    """
    after = F.lead("item_category").over(Window.partitionBy("order_id").orderBy("sequence_in_cart"))
    pairs = (seq_lines.select("restaurant_id", F.col("item_category").alias("cart_category"), after.alias("next_category"))
             .where("cart_category is not null and next_category is not null")
             .join(broadcast_if_small(restaurants.select("restaurant_id", "cuisine_type")), "restaurant_id")
             .groupBy("cuisine_type", "cart_category", "next_category").agg(F.count(F.lit(1)).alias("n")))
    scopes = F.explode(F.array(F.struct(F.lit(EVERYWHERE).alias("kind"), F.lit("").alias("cuisine")),
                               F.struct(F.lit("cuisine").alias("kind"), F.col("cuisine_type").alias("cuisine"))))
    counts = (pairs.select(scopes.alias("scope"), "cart_category", "next_category", "n").where("scope.cuisine is not null")
              .groupBy("scope", "cart_category", "next_category").agg(F.sum("n").alias("n")))
    every = F.sum("n").over(Window.partitionBy("scope", "cart_category"))
    return counts.select("scope", "cart_category", "next_category", (F.col("n") / every).alias("share"))


def borrowed_recommendations(restaurants: DataFrame, menu: DataFrame, transitions: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``restaurants`` and category on its menu, the ``k`` dishes to offer after a dish of that category.

    A dish scores its category's share times its popularity.  The shares are those of the restaurant's
    cuisine, or of all restaurants if the cuisine is unknown or never had a dish of that category followed.
    """
    items = menu.select("restaurant_id", "item_id", "category", "popularity_score").join(
        broadcast_if_small(restaurants.select("restaurant_id", "cuisine_type")), "restaurant_id")
    carts = items.select("restaurant_id", "cuisine_type", F.col("category").alias("cart_category")).distinct()
    shares = transitions.groupBy("scope", "cart_category").agg(F.collect_list(F.struct("next_category", "share")).alias("shares"))
    own = shares.where(F.col("scope.kind") != EVERYWHERE).select(F.col("scope.cuisine").alias("cuisine_type"), "cart_category", "shares")
    all_of_them = shares.where(F.col("scope.kind") == EVERYWHERE).select("cart_category", F.col("shares").alias("usual"))
    chosen = (carts.join(F.broadcast(own), ["cuisine_type", "cart_category"], "left")
              .join(F.broadcast(all_of_them), "cart_category", "left")
              .select("restaurant_id", "cart_category", F.explode(F.coalesce("shares", "usual")).alias("s"))
              .select("restaurant_id", "cart_category", F.col("s.next_category").alias("category"), "s.share"))
    scored = chosen.join(items, ["restaurant_id", "category"]).select(
        "restaurant_id", "cart_category", "item_id",
        round_to(F.col("share") * F.coalesce("popularity_score", F.lit(0.0)), 9).alias("score")).where("score > 0")
    place = F.row_number().over(Window.partitionBy("restaurant_id", "cart_category").orderBy(F.desc("score"), "item_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select(
        "restaurant_id", "cart_category", "rank", "item_id", "score")


def new_restaurant_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten add-ons per category for every restaurant of less than 90 days."""
    f = FeatureInputs(spark, data_dir)
    is_new = F.coalesce(F.col("age_days") < NEW_DAYS, F.lit(False))
    transitions = category_transitions(f.seq_lines(), f.t.restaurants.where(~is_new))
    return borrowed_recommendations(f.t.restaurants.where(is_new), f.t.menu_items, transitions)


# DuckDB statement over the raw tables with the same result.
NEW_RESTAURANT_RECOMMEND_SQL = f"""
WITH s AS (SELECT DISTINCT q.order_id, q.sequence_in_cart, l.restaurant_id, l.item_category
           FROM ({CART_SEQUENCE_SQL}) q JOIN order_lines l USING (order_item_id)),
n AS (SELECT restaurant_id, item_category AS a, lead(item_category) OVER (PARTITION BY order_id ORDER BY sequence_in_cart) AS b FROM s),
p AS (SELECT r.cuisine_type, a, b FROM n JOIN restaurants r USING (restaurant_id)
      WHERE coalesce(r.age_days >= 90, true) AND a IS NOT NULL AND b IS NOT NULL),
t AS (SELECT cuisine_type, a, b, count(*) AS n FROM p GROUP BY ALL),
u AS (SELECT a, b, sum(n) AS n FROM t GROUP BY ALL),
c AS (SELECT cuisine_type, a, b, n / sum(n) OVER (PARTITION BY cuisine_type, a) AS share FROM t WHERE cuisine_type IS NOT NULL),
w AS (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS share FROM u),
m AS (SELECT r.restaurant_id, r.cuisine_type, i.item_id, i.category, coalesce(i.popularity_score, 0.0) AS pop
      FROM restaurants r JOIN menu_items i USING (restaurant_id) WHERE r.age_days < 90),
k AS (SELECT DISTINCT restaurant_id, cuisine_type, category AS a FROM m),
o AS (SELECT k.restaurant_id, k.a, m.item_id,
             round(m.pop * CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.cuisine_type = k.cuisine_type AND c.a = k.a)
                                THEN (SELECT share FROM c WHERE c.cuisine_type = k.cuisine_type AND c.a = k.a AND c.b = m.category)
                                ELSE (SELECT share FROM w WHERE w.a = k.a AND w.b = m.category) END, 9) AS score
      FROM k JOIN m USING (restaurant_id))
SELECT restaurant_id, a AS cart_category,
       CAST(row_number() OVER (PARTITION BY restaurant_id, a ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM o WHERE score > 0 QUALIFY rank <= 10
"""
