"""Feature builders: calendar and context, encodings, user / restaurant / item
aggregates, cold-start flags, position bias and the temporal split.

Aggregates are written "aggregate first, then join": each fact table is reduced
to one row per entity (map-side partial aggregation does most of the work)
before it meets its dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import calendar_columns, context_codes
from cartwise.functions.columns import city_tier, exact_mean, lookup


def calendar_context(orders: DataFrame) -> DataFrame:
    """Hour, weekday, weekend, meal time, peak, season and festival of every order."""
    cols = calendar_columns(F.col("ordered_at"))
    return orders.select(
        "order_id", cols["order_date"].alias("order_date"), cols["hour"].cast("int").alias("hour"),
        cols["weekday"].cast("int").alias("weekday"), cols["is_weekend"].alias("is_weekend"),
        cols["meal_time"].alias("meal_time"), cols["is_peak_hour"].alias("is_peak_hour"),
        cols["season"].alias("season"), cols["festival"].alias("festival"),
    )


def tier_code(city) -> F.Column:
    return lookup(city_tier(city), config.CITY_TIER_CODES, None)


def context_features(orders: DataFrame) -> DataFrame:
    """The ten numeric context features plus the order's city tier code."""
    cal = calendar_columns(F.col("ordered_at"))
    codes = context_codes(cal["hour"], cal["weekday"], cal["meal_time"], cal["season"],
                          cal["festival"], cal["is_weekend"], cal["is_peak_hour"])
    return orders.select(
        "order_id",
        codes["meal_time_enc"].alias("meal_time_enc"), codes["season_enc"].alias("season_enc"),
        lookup("weather", config.WEATHER_CODES, config.WEATHER_DEFAULT).cast("int").alias("weather_enc"),
        codes["hour_sin"].alias("hour_sin"), codes["hour_cos"].alias("hour_cos"),
        codes["dow_sin"].alias("dow_sin"), codes["dow_cos"].alias("dow_cos"),
        codes["is_festival"].alias("is_festival"), codes["is_weekend"].alias("is_weekend"),
        codes["is_peak_hour"].alias("is_peak_hour"),
        F.coalesce(tier_code(F.col("city")), F.lit(1)).cast("int").alias("city_tier_enc"),
    )


def user_codes() -> list[F.Column]:
    """Fixed integer codes of a user's segment, budget, zone, meal pattern and city tier."""
    return [
        lookup("user_segment", config.SEGMENT_CODES, config.SEGMENT_DEFAULT).cast("int").alias("segment_enc"),
        lookup("budget_tier", config.BUDGET_CODES, config.BUDGET_DEFAULT).cast("int").alias("budget_enc"),
        lookup("zone_type", config.ZONE_CODES, config.ZONE_DEFAULT).cast("int").alias("zone_enc"),
        lookup("meal_time_pattern", config.MEAL_PATTERN_CODES, config.MEAL_PATTERN_DEFAULT).cast("int")
        .alias("meal_pattern_enc"),
        F.coalesce(tier_code(F.col("city")), F.lit(0)).cast("int").alias("city_tier_enc"),
    ]


def ordinal_encode(users: DataFrame) -> DataFrame:
    return users.select("user_id", *user_codes())


def label_encode(values: DataFrame, column: str, null_as: str = "Other") -> DataFrame:
    """Learned code: 0-based position of each distinct value in binary sort order.

    The vocabulary is tiny (distinct values), so the global rank runs over the
    already-aggregated rows; returns (value, code, count) to keep for scoring.
    """
    v = values.select(F.coalesce(F.col(column), F.lit(null_as)).alias(column))
    counts = v.groupBy(column).agg(F.count(F.lit(1)).alias("restaurant_count"))
    w = Window.orderBy(F.col(column).cast("binary"))
    return counts.select(column, (F.row_number().over(w) - 1).cast("int").alias("code"), "restaurant_count")


def cold_start_flags(users: DataFrame, restaurants: DataFrame) -> DataFrame:
    u = users.select(
        F.lit("user").alias("entity"), F.col("user_id").alias("entity_id"),
        F.coalesce(F.col("total_orders") <= 2, F.lit(False)).alias("is_cold"),
        F.coalesce(F.col("total_orders").between(3, 10), F.lit(False)).alias("is_warming"),
    )
    r = restaurants.select(
        F.lit("restaurant").alias("entity"), F.col("restaurant_id").alias("entity_id"),
        F.coalesce(F.col("age_days") < 30, F.lit(False)).alias("is_cold"),
        F.coalesce(F.col("age_days") < 90, F.lit(False)).alias("is_warming"),
    )
    return u.unionByName(r)


def position_columns() -> list[F.Column]:
    """``position_bias`` = 1 / ln(1 + position), null position as 5; ``label`` = item_added as 0/1."""
    pos = F.coalesce(F.col("recommendation_position"), F.lit(5)).cast("double")
    return [F.try_divide(F.lit(1.0), F.log1p(pos)).alias("position_bias"),
            F.coalesce(F.col("item_added").cast("int"), F.lit(0)).alias("label")]


def position_bias(impressions: DataFrame) -> DataFrame:
    """How much an impression's position explains of its label."""
    return impressions.select("interaction_id", *position_columns())


def temporal_split(orders: DataFrame, val_frac: float = 0.8, test_frac: float = 0.9) -> DataFrame:
    """Train / validation / test by date cutoffs at 80% and 90% of the order date span.

    The cutoffs come from a one-row global aggregate that is cross-joined back
    (broadcast of a single row), so no order data reaches the driver.
    """
    dated = orders.select("order_id", F.to_date("ordered_at").alias("order_date")).filter(
        F.col("order_date").isNotNull())
    bounds = dated.agg(F.min("order_date").alias("_min"), F.max("order_date").alias("_max")).select(
        "_min",
        F.date_add("_min", F.floor(F.datediff("_max", "_min") * F.lit(val_frac)).cast("int")).alias("_val"),
        F.date_add("_min", F.floor(F.datediff("_max", "_min") * F.lit(test_frac)).cast("int")).alias("_test"),
    )
    j = dated.crossJoin(F.broadcast(bounds))
    split = (
        F.when(F.col("order_date") < F.col("_val"), "train")
        .when(F.col("order_date") >= F.col("_test"), "test")
        .otherwise("validation")
    )
    return j.select("order_id", "order_date", split.alias("split"))


def user_order_stats(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per user: order count, final-value mean / sample deviation / sum, and
    weekend, peak and offer counts with their shares."""
    cal = calendar_columns(F.col("ordered_at"))
    o = orders.select(
        "order_id", "user_id", "has_offer",
        F.coalesce(cal["is_weekend"], F.lit(False)).alias("_wk"),
        F.coalesce(cal["is_peak_hour"], F.lit(False)).alias("_pk"),
    ).join(rollup.select("order_id", "final_value"), "order_id")
    agg = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_mean("final_value").alias("avg_final_value"),
        F.coalesce(F.stddev_samp("final_value"), F.lit(0.0)).alias("std_final_value"),
        F.sum(F.col("final_value").cast("decimal(18,2)")).cast("double").alias("sum_final_value"),
        F.count_if("_wk").alias("weekend_orders"),
        F.count_if("_pk").alias("peak_orders"),
        F.count_if(F.coalesce("has_offer", F.lit(False))).alias("offer_orders"),
    )
    return agg.select(
        "user_id", "order_count", "avg_final_value", "std_final_value", "sum_final_value",
        "weekend_orders", "peak_orders", "offer_orders",
        (F.col("weekend_orders") / F.col("order_count")).alias("weekend_rate"),
        (F.col("peak_orders") / F.col("order_count")).alias("peak_rate"),
        (F.col("offer_orders") / F.col("order_count")).alias("offer_rate"),
    )


def user_category_mix(seq_lines: DataFrame) -> DataFrame:
    """Long form per user and category: line count, all lines, share (one aggregation)."""
    cats = config.CATEGORIES
    wide = seq_lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(F.col("item_category") == c).alias(c) for c in cats],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("line_count"))
                                  for c in cats]))
    return wide.select("user_id", "total_lines", stacked.alias("s")).select(
        "user_id", F.col("s.category").alias("category"), F.col("s.line_count").cast("bigint").alias("line_count"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
        (F.col("s.line_count") / F.col("total_lines")).alias("rate"),
    )


def user_features(users: DataFrame, stats: DataFrame, mix: DataFrame) -> DataFrame:
    """The user feature table: profile, encodings, cold-start flags, order statistics.

    Users without orders take the profile's mean value and offer ratio, weekend
    .28, peak .35 and zeros elsewhere.
    """
    rates = mix.groupBy("user_id").pivot("category", config.CATEGORIES).agg(F.first("rate"))
    rates = rates.select("user_id", *[F.col(c).alias(f"user_cat_{c}_rate") for c in config.CATEGORIES])
    u = users.join(stats, "user_id", "left").join(rates, "user_id", "left")
    return u.select(
        "user_id", "user_segment", "budget_tier", "city", "zone_type", *user_codes(),
        F.log1p(F.col("total_orders").cast("double")).alias("user_log_orders"),
        F.coalesce((F.col("total_orders") <= 2).cast("int"), F.lit(0)).alias("is_cold_start"),
        F.coalesce(F.col("total_orders").between(3, 10).cast("int"), F.lit(0)).alias("is_sparse_user"),
        "beverage_order_rate", "dessert_order_rate", "starter_order_rate", "offer_redemption_rate",
        "price_sensitivity",
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("veg_preference", F.lit(False)).cast("int").alias("veg_preference"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("avg_final_value", "avg_order_value", F.lit(0.0)).alias("avg_final_value"),
        F.coalesce("std_final_value", F.lit(0.0)).alias("std_final_value"),
        F.coalesce("weekend_rate", F.lit(0.28)).alias("weekend_rate"),
        F.coalesce("peak_rate", F.lit(0.35)).alias("peak_rate"),
        F.coalesce("offer_rate", "offer_redemption_rate", F.lit(0.0)).alias("offer_rate"),
        *[F.coalesce(f"user_cat_{c}_rate", F.lit(0.0)).alias(f"user_cat_{c}_rate") for c in config.CATEGORIES],
    )


def restaurant_features(restaurants: DataFrame, orders: DataFrame, rollup: DataFrame,
                        cuisine_codes: DataFrame | None = None) -> DataFrame:
    """Per restaurant: order volume and its log, mean final value, weekend and peak
    shares (profile or .28 / .35 without orders), normalised price and rating, type code."""
    cal = calendar_columns(F.col("ordered_at"))
    o = orders.select(
        "order_id", "restaurant_id",
        F.coalesce(cal["is_weekend"], F.lit(False)).alias("_wk"),
        F.coalesce(cal["is_peak_hour"], F.lit(False)).alias("_pk"),
    ).join(rollup.select("order_id", "final_value"), "order_id")
    agg = o.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_mean("final_value").alias("_aov"),
        F.avg(F.col("_wk").cast("double")).alias("_wr"), F.avg(F.col("_pk").cast("double")).alias("_pr"),
    )
    r = restaurants.join(agg, "restaurant_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    cols = [
        "restaurant_id",
        n.alias("rest_order_count"),
        F.log1p(n.cast("double")).alias("rest_log_orders"),
        F.coalesce("_aov", "avg_order_value").alias("rest_avg_order_value"),
        F.coalesce("_wr", F.lit(0.28)).alias("rest_weekend_rate"),
        F.coalesce("_pr", F.lit(0.35)).alias("rest_peak_rate"),
        (F.col("price_range") / F.lit(4.0)).alias("rest_price_norm"),
        (F.col("restaurant_rating") / F.lit(5.0)).alias("rest_rating_norm"),
        lookup("restaurant_type", config.RESTAURANT_TYPE_CODES, config.RESTAURANT_TYPE_DEFAULT).cast("int")
        .alias("rtype_enc"),
    ]
    if cuisine_codes is None:
        return r.select(*cols)
    extra = [
        F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("cuisine_enc"),
        F.coalesce(F.col("chain_indicator").cast("int"), F.lit(0)).alias("chain_indicator"),
        F.coalesce(F.col("cloud_kitchen").cast("int"), F.lit(0)).alias("cloud_kitchen"),
        F.coalesce((F.col("age_days") < 90).cast("int"), F.lit(0)).alias("is_new_restaurant"),
        F.col("restaurant_type"),
    ]
    r = r.withColumn("_cuisine", F.coalesce("cuisine_type", F.lit("Other"))).join(
        F.broadcast(cuisine_codes.select(F.col("cuisine_type").alias("_cuisine"), "code")), "_cuisine", "left")
    return r.select(*cols, *extra)


def item_features(menu: DataFrame, seq_lines: DataFrame, extra: list[str | F.Column] = ()) -> DataFrame:
    """Per menu item: line volume and log, add-on count and ratio, log price,
    normalised rating, popularity, category and availability codes, then ``extra`` menu columns."""
    agg = seq_lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("sequence_in_cart") > 1).alias("_a"),
    )
    m = menu.join(agg, "item_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("_a"), F.lit(0)).cast("bigint")
    return m.select(
        "item_id",
        n.alias("item_line_count"), F.log1p(n.cast("double")).alias("item_log_count"),
        a.alias("addon_count"),
        F.when(n > 0, a / n).otherwise(F.lit(0.0)).alias("addon_ratio"),
        F.log1p("price").alias("log_price"),
        (F.col("item_rating") / F.lit(5.0)).alias("rating_norm"),
        F.col("popularity_score").alias("pop_score"),
        lookup("category", config.CATEGORY_CODES, config.CATEGORY_DEFAULT).cast("int").alias("category_enc"),
        lookup("availability", config.AVAILABILITY_CODES, config.AVAILABILITY_DEFAULT).cast("int")
        .alias("avail_enc"),
        *extra,
    )


def menu_index(restaurants: DataFrame, menu: DataFrame) -> DataFrame:
    """Each restaurant's ascending item-id list (empty when it has no items)."""
    lists = menu.groupBy("restaurant_id").agg(F.sort_array(F.collect_list("item_id")).alias("_ids"))
    r = restaurants.select("restaurant_id").join(lists, "restaurant_id", "left")
    ids = F.coalesce("_ids", F.array().cast("array<bigint>"))
    return r.select("restaurant_id", ids.alias("item_ids"), F.size(ids).cast("int").alias("menu_size"))


def diet_filter(orders: DataFrame, users: DataFrame, menu: DataFrame) -> DataFrame:
    """Items a vegetarian diner may be offered for each of their orders: the
    restaurant's vegetarian items, or its whole menu when it has none."""
    veg_orders = orders.select("order_id", "user_id", "restaurant_id").join(
        users.filter(F.col("veg_preference")).select("user_id"), "user_id", "left_semi")
    w = Window.partitionBy("restaurant_id")
    eligible = (
        menu.select("item_id", "restaurant_id", "is_veg")
        .withColumn("_any_veg", F.max(F.coalesce("is_veg", F.lit(False)).cast("int")).over(w))
        .filter((F.col("_any_veg") == 0) | F.coalesce("is_veg", F.lit(False)))
        .select("restaurant_id", "item_id")
    )
    return veg_orders.join(eligible, "restaurant_id").select("order_id", "item_id")


def availability_filter(menu: DataFrame, rules: DataFrame) -> DataFrame:
    """(restaurant, meal time, item) for items servable at that meal time.

    ``rules`` is the small (meal_time, availability) table, broadcast.
    """
    return menu.select("restaurant_id", "item_id", "availability").join(
        F.broadcast(rules), "availability").select("restaurant_id", "meal_time", "item_id")
