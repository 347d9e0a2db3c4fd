"""Feature-table jobs over the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import calendar_columns
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import carts, complements, features
from cartwise.plans.serving import ServingInputs
from cartwise.session import checkpoint_dir
from cartwise.sources.tables import RawTables


class FeatureInputs:
    """Shared derived frames (distinct sequenced lines, order totals) of one folder.

    With ``materialize`` the shared frames are checkpointed to the shared
    folder the first time they are used, for jobs that read them many times
    (the training-set build): they are computed once, and a lost executor
    re-reads the checkpoint instead of recomputing the de-duplication.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = False):
        self.spark = spark
        self.t = RawTables(spark, data_dir)
        self.materialize = materialize
        self._memo: dict[str, DataFrame] = {}

    def _shared(self, name: str, build) -> DataFrame:
        if not self.materialize:
            return build()
        if name not in self._memo:
            checkpoint_dir(self.spark)
            self._memo[name] = build().checkpoint(eager=True)
        return self._memo[name]

    def seq_lines(self) -> DataFrame:
        return self._shared("seq_lines", lambda: carts.sequence_lines(self.t.order_lines))

    def rollup(self) -> DataFrame:
        return self._shared("rollup", lambda: carts.order_rollup(self.t.food_orders, self.seq_lines()))

    def cuisine_codes(self) -> DataFrame:
        return features.label_encode(self.t.restaurants, "cuisine_type")

    def user_features(self) -> DataFrame:
        stats = features.user_order_stats(self.t.food_orders, self.rollup())
        mix = features.user_category_mix(self.seq_lines())
        return features.user_features(self.t.users, stats, mix)

    def restaurant_features(self) -> DataFrame:
        return features.restaurant_features(self.t.restaurants, self.t.food_orders, self.rollup(),
                                            self.cuisine_codes())

    def item_features(self) -> DataFrame:
        flags = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c)
                 for c in ["is_bestseller", "is_veg", "is_new_item", "is_spicy"]]
        return features.item_features(self.t.menu_items, self.seq_lines(), ["category", "price", "restaurant_id", *flags])


def cart_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    s = FeatureInputs(spark, data_dir).seq_lines()
    return s.select("order_item_id", "order_id", "item_id", "sequence_in_cart", "is_add_on")


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureInputs(spark, data_dir).rollup()


def cart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_snapshots(FeatureInputs(spark, data_dir).seq_lines())


def calendar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_context(RawTables(spark, data_dir).food_orders)


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.context_features(RawTables(spark, data_dir).food_orders)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ordinal_encode(RawTables(spark, data_dir).users)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureInputs(spark, data_dir).cuisine_codes()


def cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return features.cold_start_flags(t.users, t.restaurants)


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.position_bias(RawTables(spark, data_dir).clean_impressions())


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.temporal_split(RawTables(spark, data_dir).food_orders)


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeatureInputs(spark, data_dir)
    return features.user_order_stats(f.t.food_orders, f.rollup())


def user_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_category_mix(FeatureInputs(spark, data_dir).seq_lines())


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureInputs(spark, data_dir).user_features()


def restaurant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeatureInputs(spark, data_dir)
    return features.restaurant_features(f.t.restaurants, f.t.food_orders, f.rollup())


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeatureInputs(spark, data_dir)
    return features.item_features(f.t.menu_items, f.seq_lines())


def menu_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return features.menu_index(t.restaurants, t.menu_items)


def diet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return features.diet_filter(t.food_orders, t.users, broadcast_if_small(t.menu_items))


def availability_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    rules = spark.createDataFrame(
        [(m, a) for m, avs in config.AVAILABILITY_BY_MEAL_TIME.items() for a in avs],
        "meal_time string, availability string",
    )
    return features.availability_filter(t.menu_items, rules)


def complement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).edges()


def complement_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).index(20)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return complements.top_pairs(ServingInputs(spark, data_dir).edges())


def cooccurrence_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    return complements.cooccurrence_complements(FeatureInputs(spark, data_dir).seq_lines())


def item_cart_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeatureInputs(spark, data_dir)
    edges = ServingInputs(spark, data_dir).edges()
    return complements.item_cart_interaction(f.t.clean_impressions(), f.seq_lines(), edges, f.t.menu_items).drop("order_id")


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form profile of the data: counts by segment and category, distinct
    cuisines, and the cold-start, vegetarian, single-item, peak and acceptance rates."""
    f = FeatureInputs(spark, data_dir)
    t = f.t

    def row(metric: str, label, value) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), label.alias("value_label"), value.cast("double").alias("value"))

    seg = t.users.groupBy(F.coalesce("user_segment", F.lit("null")).alias("l")).count().select(
        row("users_by_segment", F.col("l"), F.col("count")).alias("r"))
    cat = t.menu_items.groupBy(F.coalesce("category", F.lit("null")).alias("l")).count().select(
        row("items_by_category", F.col("l"), F.col("count")).alias("r"))
    users = t.users.agg(
        F.avg(F.coalesce(F.col("total_orders") <= 2, F.lit(False)).cast("double")).alias("cold"),
        F.avg(F.coalesce("veg_preference", F.lit(False)).cast("double")).alias("veg"),
    ).select(F.explode(F.array(row("cold_start_user_rate", F.lit("all"), F.col("cold")),
                               row("veg_user_rate", F.lit("all"), F.col("veg")))).alias("r"))
    cuis = t.restaurants.agg(F.countDistinct("cuisine_type").alias("n")).select(
        row("distinct_cuisines", F.lit("all"), F.col("n")).alias("r"))
    per_order = f.rollup().select("order_id", "total_items")
    cal = calendar_columns(F.col("ordered_at"))
    orders = t.food_orders.select("order_id", F.coalesce(cal["is_peak_hour"], F.lit(False)).alias("_pk")).join(
        per_order, "order_id").agg(
        F.avg((F.col("total_items") == 1).cast("double")).alias("single"),
        F.avg(F.col("_pk").cast("double")).alias("peak"),
    ).select(F.explode(F.array(row("single_item_order_rate", F.lit("all"), F.col("single")),
                               row("peak_order_rate", F.lit("all"), F.col("peak")))).alias("r"))
    acc = t.clean_impressions().agg(F.avg(F.coalesce("item_added", F.lit(False)).cast("double")).alias("a")).select(
        row("acceptance_rate", F.lit("all"), F.col("a")).alias("r"))
    u = seg.unionByName(cat).unionByName(users).unionByName(cuis).unionByName(orders).unionByName(acc)
    return u.select("r.metric", "r.value_label", "r.value")


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names)
# that state what the jobs above return; the tests compare both engines.

DISTINCT_LINES_SQL = """
  (SELECT DISTINCT * FROM order_lines)
"""

SEQUENCED_LINES_SQL = f"""
  (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY added_at, order_item_id) AS INTEGER)
          AS sequence_in_cart
   FROM {DISTINCT_LINES_SQL})
"""

CART_SEQUENCE_SQL = f"""
SELECT order_item_id, order_id, item_id, sequence_in_cart, sequence_in_cart > 1 AS is_add_on
FROM {SEQUENCED_LINES_SQL}
"""

ORDER_ROLLUP_SQL = f"""
SELECT o.order_id,
       CAST(coalesce(l.n, 0) AS INTEGER) AS total_items,
       round(coalesce(l.v, 0), 2) AS total_value,
       round(greatest(50.0, coalesce(l.v, 0) - coalesce(o.discount_amount, 0.0)), 2) AS final_value
FROM food_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, CAST(sum(CAST(item_price AS DECIMAL(18,2))) AS DOUBLE) AS v
           FROM {DISTINCT_LINES_SQL} GROUP BY order_id) l USING (order_id)
"""

CART_SNAPSHOTS_SQL = f"""
WITH s AS (
  SELECT order_id, sequence_in_cart AS sequence,
         CAST(count(*) OVER w AS INTEGER) AS cart_item_count,
         round(coalesce(CAST(sum(CAST(item_price AS DECIMAL(18,2))) OVER w AS DOUBLE), 0), 2) AS cart_total_value,
         coalesce(bool_or(item_category = 'main_course') OVER w, false) AS has_main_course,
         coalesce(bool_or(item_category = 'beverage') OVER w, false) AS has_beverage,
         coalesce(bool_or(item_category = 'dessert') OVER w, false) AS has_dessert,
         coalesce(bool_or(item_category = 'starter') OVER w, false) AS has_starter,
         coalesce(bool_or(item_category = 'bread') OVER w, false) AS has_bread,
         item_id AS next_item_added, item_category AS next_item_category
  FROM {SEQUENCED_LINES_SQL}
  WINDOW w AS (PARTITION BY order_id ORDER BY sequence_in_cart ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT order_id, sequence, cart_item_count, cart_total_value, has_main_course, has_beverage, has_dessert,
       has_starter, has_bread,
       round(0.4 * CAST(has_main_course AS INT) + 0.2 * CAST(has_beverage AS INT)
             + 0.15 * CAST(has_dessert AS INT) + 0.15 * CAST(has_starter AS INT)
             + 0.10 * CAST(has_bread AS INT), 4) AS meal_completeness_score,
       next_item_added, next_item_category
FROM s
"""

CALENDAR_CONTEXT_SQL = """
SELECT order_id, CAST(ordered_at AS DATE) AS order_date, CAST(hour(ordered_at) AS INTEGER) AS hour,
       CAST(isodow(ordered_at) - 1 AS INTEGER) AS weekday, isodow(ordered_at) - 1 >= 5 AS is_weekend,
       CASE WHEN ordered_at IS NULL THEN NULL
            WHEN hour(ordered_at) BETWEEN 6 AND 10 THEN 'breakfast'
            WHEN hour(ordered_at) BETWEEN 11 AND 14 THEN 'lunch'
            WHEN hour(ordered_at) BETWEEN 15 AND 17 THEN 'snack'
            WHEN hour(ordered_at) BETWEEN 18 AND 22 THEN 'dinner' ELSE 'late_night' END AS meal_time,
       hour(ordered_at) BETWEEN 12 AND 14 OR hour(ordered_at) BETWEEN 19 AND 21 AS is_peak_hour,
       CASE WHEN ordered_at IS NULL THEN NULL
            WHEN month(ordered_at) BETWEEN 4 AND 6 THEN 'summer'
            WHEN month(ordered_at) BETWEEN 7 AND 9 THEN 'monsoon'
            WHEN month(ordered_at) BETWEEN 10 AND 11 THEN 'festival' ELSE 'winter' END AS season,
       CASE WHEN ordered_at IS NULL THEN NULL
            WHEN month(ordered_at) = 10 AND day(ordered_at) BETWEEN 20 AND 25 THEN 'diwali'
            WHEN month(ordered_at) = 3 AND day(ordered_at) BETWEEN 20 AND 25 THEN 'holi'
            WHEN month(ordered_at) = 4 AND day(ordered_at) BETWEEN 10 AND 15 THEN 'eid'
            WHEN month(ordered_at) = 12 AND day(ordered_at) BETWEEN 24 AND 31 THEN 'christmas'
            WHEN month(ordered_at) = 1 AND day(ordered_at) BETWEEN 1 AND 3 THEN 'new_year'
            ELSE 'none' END AS festival
FROM food_orders
"""

ORDINAL_ENCODE_SQL = """
SELECT user_id,
       CAST(CASE user_segment WHEN 'new' THEN 0 WHEN 'occasional' THEN 1 WHEN 'regular' THEN 2
            WHEN 'frequent' THEN 3 WHEN 'power' THEN 4 ELSE 1 END AS INTEGER) AS segment_enc,
       CAST(CASE budget_tier WHEN 'budget' THEN 0 WHEN 'midrange' THEN 1 WHEN 'premium' THEN 2 ELSE 1 END
            AS INTEGER) AS budget_enc,
       CAST(CASE zone_type WHEN 'student' THEN 0 WHEN 'business' THEN 1 WHEN 'residential' THEN 2
            WHEN 'ithub' THEN 3 ELSE 0 END AS INTEGER) AS zone_enc,
       CAST(CASE meal_time_pattern WHEN 'all' THEN 0 WHEN 'lunch_dinner' THEN 1 WHEN 'dinner_only' THEN 2
            WHEN 'lunch_only' THEN 3 WHEN 'random' THEN 4 ELSE 0 END AS INTEGER) AS meal_pattern_enc,
       CAST(CASE WHEN city IN ('Jaipur', 'Lucknow', 'Chandigarh', 'Indore', 'Bhopal', 'Surat') THEN 0
            WHEN city IN ('Pune', 'Kolkata', 'Chennai', 'Ahmedabad') THEN 1
            WHEN city IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 2 ELSE 0 END AS INTEGER)
            AS city_tier_enc
FROM users
"""

LABEL_ENCODE_SQL = """
SELECT cuisine_type, CAST(row_number() OVER (ORDER BY encode(cuisine_type)) - 1 AS INTEGER) AS code,
       restaurant_count
FROM (SELECT coalesce(cuisine_type, 'Other') AS cuisine_type, count(*) AS restaurant_count
      FROM restaurants GROUP BY 1)
"""

COLD_START_FLAGS_SQL = """
SELECT 'user' AS entity, user_id AS entity_id, coalesce(total_orders <= 2, false) AS is_cold,
       coalesce(total_orders BETWEEN 3 AND 10, false) AS is_warming FROM users
UNION ALL
SELECT 'restaurant', restaurant_id, coalesce(age_days < 30, false), coalesce(age_days < 90, false) FROM restaurants
"""

POSITION_BIAS_SQL = """
SELECT DISTINCT interaction_id, 1.0 / ln(1 + CAST(coalesce(recommendation_position, 5) AS DOUBLE)) AS position_bias,
       CAST(coalesce(item_added, false) AS INTEGER) AS label
FROM impressions
"""

TEMPORAL_SPLIT_SQL = """
WITH d AS (SELECT order_id, CAST(ordered_at AS DATE) AS order_date FROM food_orders WHERE ordered_at IS NOT NULL),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM d)
SELECT order_id, order_date,
       CASE WHEN order_date < lo + CAST(floor((hi - lo) * 0.8) AS INTEGER) THEN 'train'
            WHEN order_date >= lo + CAST(floor((hi - lo) * 0.9) AS INTEGER) THEN 'test'
            ELSE 'validation' END AS split
FROM d, b
"""

USER_ORDER_STATS_SQL = f"""
WITH o AS (
  SELECT f.order_id, f.user_id, f.has_offer, r.final_value,
         coalesce(isodow(f.ordered_at) - 1 >= 5, false) AS wk,
         coalesce(hour(f.ordered_at) BETWEEN 12 AND 14 OR hour(f.ordered_at) BETWEEN 19 AND 21, false) AS pk
  FROM food_orders f JOIN ({ORDER_ROLLUP_SQL}) r USING (order_id))
SELECT user_id, count(*) AS order_count, avg(final_value) AS avg_final_value,
       coalesce(stddev_samp(final_value), 0.0) AS std_final_value,
       CAST(sum(CAST(final_value AS DECIMAL(18,2))) AS DOUBLE) AS sum_final_value,
       count(*) FILTER (WHERE wk) AS weekend_orders, count(*) FILTER (WHERE pk) AS peak_orders,
       count(*) FILTER (WHERE coalesce(has_offer, false)) AS offer_orders,
       count(*) FILTER (WHERE wk) / count(*) AS weekend_rate,
       count(*) FILTER (WHERE pk) / count(*) AS peak_rate,
       count(*) FILTER (WHERE coalesce(has_offer, false)) / count(*) AS offer_rate
FROM o GROUP BY user_id
"""

USER_CATEGORY_MIX_SQL = f"""
WITH l AS (SELECT user_id, item_category FROM {DISTINCT_LINES_SQL}),
t AS (SELECT user_id, count(*) AS total_lines FROM l GROUP BY user_id),
c AS (SELECT unnest(['main_course', 'starter', 'side', 'bread', 'beverage', 'dessert', 'combo']) AS category)
SELECT t.user_id, c.category,
       (SELECT count(*) FROM l WHERE l.user_id = t.user_id AND l.item_category = c.category) AS line_count,
       t.total_lines,
       (SELECT count(*) FROM l WHERE l.user_id = t.user_id AND l.item_category = c.category) / t.total_lines AS rate
FROM t CROSS JOIN c
"""

MENU_INDEX_SQL = """
SELECT r.restaurant_id, coalesce(list_sort(m.ids), []) AS item_ids, CAST(coalesce(len(m.ids), 0) AS INTEGER) AS menu_size
FROM restaurants r LEFT JOIN (SELECT restaurant_id, list(item_id) AS ids FROM menu_items GROUP BY 1) m USING (restaurant_id)
"""

ITEM_FEATURES_SQL = f"""
WITH l AS (SELECT item_id, count(*) AS n, count(*) FILTER (WHERE sequence_in_cart > 1) AS a
           FROM {SEQUENCED_LINES_SQL} GROUP BY item_id)
SELECT m.item_id, coalesce(l.n, 0) AS item_line_count, ln(1 + coalesce(l.n, 0)) AS item_log_count,
       coalesce(l.a, 0) AS addon_count, CASE WHEN coalesce(l.n, 0) > 0 THEN l.a / l.n ELSE 0.0 END AS addon_ratio,
       ln(1 + m.price) AS log_price, m.item_rating / 5.0 AS rating_norm, m.popularity_score AS pop_score,
       CAST(CASE m.category WHEN 'main_course' THEN 0 WHEN 'starter' THEN 1 WHEN 'side' THEN 2 WHEN 'bread' THEN 3
            WHEN 'beverage' THEN 4 WHEN 'dessert' THEN 5 WHEN 'combo' THEN 6 ELSE 0 END AS INTEGER) AS category_enc,
       CAST(CASE m.availability WHEN 'all_day' THEN 0 WHEN 'morning_only' THEN 1 WHEN 'evening_only' THEN 2
            WHEN 'lunch_dinner' THEN 3 ELSE 0 END AS INTEGER) AS avail_enc
FROM menu_items m LEFT JOIN l USING (item_id)
"""

RESTAURANT_FEATURES_SQL = f"""
WITH o AS (
  SELECT f.restaurant_id, r.final_value,
         coalesce(isodow(f.ordered_at) - 1 >= 5, false) AS wk,
         coalesce(hour(f.ordered_at) BETWEEN 12 AND 14 OR hour(f.ordered_at) BETWEEN 19 AND 21, false) AS pk
  FROM food_orders f JOIN ({ORDER_ROLLUP_SQL}) r USING (order_id)),
a AS (SELECT restaurant_id, count(*) AS n, avg(final_value) AS aov, avg(CAST(wk AS DOUBLE)) AS wr,
             avg(CAST(pk AS DOUBLE)) AS pr FROM o GROUP BY restaurant_id)
SELECT r.restaurant_id, coalesce(a.n, 0) AS rest_order_count, ln(1 + coalesce(a.n, 0)) AS rest_log_orders,
       coalesce(a.aov, r.avg_order_value) AS rest_avg_order_value, coalesce(a.wr, 0.28) AS rest_weekend_rate,
       coalesce(a.pr, 0.35) AS rest_peak_rate, r.price_range / 4.0 AS rest_price_norm,
       r.restaurant_rating / 5.0 AS rest_rating_norm,
       CAST(CASE r.restaurant_type WHEN 'chain' THEN 0 WHEN 'independent_premium' THEN 1 WHEN 'local_favorite' THEN 2
            WHEN 'cloud_kitchen' THEN 3 WHEN 'street_food' THEN 4 ELSE 2 END AS INTEGER) AS rtype_enc
FROM restaurants r LEFT JOIN a USING (restaurant_id)
"""

DIET_FILTER_SQL = """
WITH vo AS (SELECT o.order_id, o.restaurant_id FROM food_orders o JOIN users u USING (user_id)
            WHERE u.veg_preference),
rv AS (SELECT restaurant_id, bool_or(coalesce(is_veg, false)) AS any_veg FROM menu_items GROUP BY 1)
SELECT vo.order_id, m.item_id
FROM vo JOIN menu_items m USING (restaurant_id) JOIN rv USING (restaurant_id)
WHERE coalesce(m.is_veg, false) OR NOT rv.any_veg
"""

AVAILABILITY_FILTER_SQL = """
SELECT m.restaurant_id, t.meal_time, m.item_id
FROM menu_items m JOIN (VALUES ('breakfast', 'all_day'), ('breakfast', 'morning_only'), ('lunch', 'all_day'),
     ('lunch', 'lunch_dinner'), ('snack', 'all_day'), ('snack', 'evening_only'), ('dinner', 'all_day'),
     ('dinner', 'lunch_dinner'), ('late_night', 'all_day')) t(meal_time, availability)
  ON m.availability = t.availability
"""

COMPLEMENT_PAIRS_SQL = """
WITH priors(sc, tc, p) AS (VALUES
  ('main_course', 'side', 0.65), ('main_course', 'bread', 0.55), ('main_course', 'beverage', 0.60),
  ('main_course', 'dessert', 0.50), ('main_course', 'starter', 0.30), ('starter', 'main_course', 0.80),
  ('starter', 'beverage', 0.55), ('side', 'main_course', 0.70), ('side', 'bread', 0.45), ('side', 'beverage', 0.40),
  ('bread', 'main_course', 0.75), ('bread', 'side', 0.50), ('beverage', 'dessert', 0.35),
  ('combo', 'beverage', 0.65), ('combo', 'dessert', 0.40)),
t AS (SELECT item_id, restaurant_id, category, coalesce(popularity_score, 0.0) AS pop,
             row_number() OVER (PARTITION BY restaurant_id, category ORDER BY coalesce(popularity_score, 0.0) DESC,
                                item_id) AS r
      FROM menu_items),
e AS (SELECT s.item_id AS item_id_1, t.item_id AS item_id_2, s.restaurant_id,
             round(least(greatest(CAST(p.p AS DOUBLE) * t.pop, 0.0), 1.0), 4) AS complementarity_score
      FROM menu_items s JOIN priors p ON s.category = p.sc
      JOIN t ON t.restaurant_id = s.restaurant_id AND t.category = p.tc AND t.r <= 3
      WHERE s.item_id <> t.item_id)
SELECT item_id_1, item_id_2, restaurant_id, complementarity_score,
       round(0.9 * complementarity_score, 4) AS co_occurrence_score
FROM e
"""

COMPLEMENT_INDEX_SQL = f"""
SELECT item_id_1, CAST(rank AS INTEGER) AS rank, item_id_2, complementarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id_1 ORDER BY complementarity_score DESC, item_id_2) AS rank
  FROM ({COMPLEMENT_PAIRS_SQL})) WHERE rank <= 20
"""

TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY complementarity_score DESC, item_id_1, item_id_2) AS BIGINT) AS rank,
       item_id_1, item_id_2, complementarity_score
FROM ({COMPLEMENT_PAIRS_SQL}) QUALIFY rank <= 500000
"""

COOCCURRENCE_COMPLEMENTS_SQL = f"""
WITH f AS (SELECT order_id, restaurant_id, item_id, min(sequence_in_cart) AS s
           FROM {SEQUENCED_LINES_SQL} GROUP BY ALL),
sup AS (SELECT a.restaurant_id, a.item_id AS item_a, b.item_id AS item_b, count(DISTINCT a.order_id) AS support
        FROM f a JOIN f b ON a.order_id = b.order_id AND a.s < b.s AND a.item_id <> b.item_id GROUP BY ALL
        HAVING count(DISTINCT a.order_id) >= 2),
io AS (SELECT restaurant_id, item_id, count(DISTINCT order_id) AS n FROM f GROUP BY ALL),
ro AS (SELECT restaurant_id, count(DISTINCT order_id) AS n FROM f GROUP BY ALL)
SELECT s.restaurant_id, s.item_a, s.item_b, s.support, s.support / a.n AS confidence,
       (s.support / a.n) / (b.n / ro.n) AS lift
FROM sup s JOIN io a ON a.restaurant_id = s.restaurant_id AND a.item_id = s.item_a
JOIN io b ON b.restaurant_id = s.restaurant_id AND b.item_id = s.item_b JOIN ro ON ro.restaurant_id = s.restaurant_id
"""

CONTEXT_FEATURES_SQL = f"""
WITH c AS ({CALENDAR_CONTEXT_SQL})
SELECT c.order_id,
       CAST(CASE meal_time WHEN 'breakfast' THEN 0 WHEN 'lunch' THEN 1 WHEN 'snack' THEN 2 WHEN 'dinner' THEN 3
            WHEN 'late_night' THEN 4 ELSE 1 END AS INTEGER) AS meal_time_enc,
       CAST(CASE season WHEN 'summer' THEN 0 WHEN 'monsoon' THEN 1 WHEN 'festival' THEN 2 WHEN 'winter' THEN 3
            ELSE 3 END AS INTEGER) AS season_enc,
       CAST(CASE o.weather WHEN 'clear' THEN 0 WHEN 'cloudy' THEN 1 WHEN 'rainy' THEN 2 WHEN 'stormy' THEN 3
            ELSE 0 END AS INTEGER) AS weather_enc,
       coalesce(sin(2 * pi() * hour / 24.0), 0.0) AS hour_sin, coalesce(cos(2 * pi() * hour / 24.0), 0.0) AS hour_cos,
       coalesce(sin(2 * pi() * weekday / 7.0), 0.0) AS dow_sin, coalesce(cos(2 * pi() * weekday / 7.0), 0.0) AS dow_cos,
       CASE WHEN festival IS NOT NULL AND festival <> 'none' THEN 1 ELSE 0 END AS is_festival,
       coalesce(CAST(is_weekend AS INTEGER), 0) AS is_weekend, coalesce(CAST(is_peak_hour AS INTEGER), 0) AS is_peak_hour,
       CAST(CASE WHEN o.city IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 2
            WHEN o.city IN ('Pune', 'Kolkata', 'Chennai', 'Ahmedabad') THEN 1
            WHEN o.city IN ('Jaipur', 'Lucknow', 'Chandigarh', 'Indore', 'Bhopal', 'Surat') THEN 0 ELSE 1 END AS INTEGER)
            AS city_tier_enc
FROM c JOIN food_orders o USING (order_id)
"""

DATA_PROFILE_SQL = f"""
SELECT 'users_by_segment' AS metric, coalesce(user_segment, 'null') AS value_label, CAST(count(*) AS DOUBLE) AS value
FROM users GROUP BY 2
UNION ALL SELECT 'items_by_category', coalesce(category, 'null'), count(*) FROM menu_items GROUP BY 2
UNION ALL SELECT 'distinct_cuisines', 'all', count(DISTINCT cuisine_type) FROM restaurants
UNION ALL SELECT 'cold_start_user_rate', 'all', avg(CAST(coalesce(total_orders <= 2, false) AS DOUBLE)) FROM users
UNION ALL SELECT 'veg_user_rate', 'all', avg(CAST(coalesce(veg_preference, false) AS DOUBLE)) FROM users
UNION ALL SELECT 'single_item_order_rate', 'all', avg(CAST(total_items = 1 AS DOUBLE)) FROM ({ORDER_ROLLUP_SQL})
UNION ALL SELECT 'peak_order_rate', 'all',
  avg(CAST(coalesce(hour(ordered_at) BETWEEN 12 AND 14 OR hour(ordered_at) BETWEEN 19 AND 21, false) AS DOUBLE))
  FROM food_orders
UNION ALL SELECT 'acceptance_rate', 'all', avg(CAST(coalesce(item_added, false) AS DOUBLE))
  FROM (SELECT DISTINCT * FROM impressions)
"""

ITEM_CART_INTERACTION_SQL = f"""
WITH imp AS (SELECT DISTINCT interaction_id, order_id, snapshot_seq, recommended_item_id AS cand FROM impressions),
lines AS (SELECT order_id, sequence_in_cart, item_id AS cart_item, item_category AS cart_category
          FROM {SEQUENCED_LINES_SQL}),
edges AS (SELECT item_id_1, item_id_2, complementarity_score FROM ({COMPLEMENT_PAIRS_SQL})),
pairs AS (SELECT i.interaction_id, i.cand, l.cart_item, l.cart_category, e.complementarity_score,
                 mc.price AS cart_price
          FROM imp i JOIN lines l ON l.order_id = i.order_id AND l.sequence_in_cart < i.snapshot_seq
          LEFT JOIN edges e ON e.item_id_1 = l.cart_item AND e.item_id_2 = i.cand
          LEFT JOIN menu_items mc ON mc.item_id = l.cart_item),
agg AS (SELECT interaction_id, avg(complementarity_score) AS a, max(complementarity_score) AS mx,
               count(complementarity_score) AS n, max(CAST(cart_item = cand AS INTEGER)) AS in_cart,
               list(cart_category) AS cats, count(*) AS lines_n FROM pairs GROUP BY 1),
prices AS (SELECT interaction_id, avg(cart_price) AS mean_price
           FROM (SELECT DISTINCT interaction_id, cart_item, cart_price FROM pairs WHERE cart_price IS NOT NULL)
           GROUP BY 1)
SELECT i.interaction_id, coalesce(a.a, 0.0) AS avg_complementarity, coalesce(a.mx, 0.0) AS max_complementarity,
       CAST(coalesce(a.n, 0) AS INTEGER) AS n_complement_matches,
       CAST(CASE WHEN m.price IS NULL THEN 0 ELSE coalesce(a.in_cart, 0) END AS INTEGER) AS is_in_cart,
       CAST(CASE WHEN m.category IS NULL THEN 0 WHEN list_contains(a.cats, m.category) THEN 1 ELSE 0 END AS INTEGER)
            AS same_category_in_cart,
       CASE WHEN m.price IS NULL OR a.lines_n IS NULL THEN 1.0
            ELSE least(5.0, m.price / (coalesce(p.mean_price, m.price) + 1e-6)) END AS price_ratio
FROM imp i LEFT JOIN menu_items m ON m.item_id = i.cand LEFT JOIN agg a USING (interaction_id)
LEFT JOIN prices p USING (interaction_id)
"""
