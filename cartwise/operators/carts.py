"""Cart reconstruction: line order, order totals, cart snapshots and live cart state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import completeness

MEAL_PARTS = ["main_course", "beverage", "dessert", "starter", "bread"]


def sequence_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines numbered in cart order.

    Lines are ordered within their order by ``added_at`` then ``order_item_id``;
    repeated rows (same ``order_item_id``, exact copies) count once.  One hash
    exchange on ``order_id`` serves both the de-duplication and the numbering,
    and leaves the result clustered by order for the per-order steps after it.
    Adds ``sequence_in_cart`` (1-based, gap-free) and ``is_add_on``.
    """
    w = Window.partitionBy("order_id").orderBy("added_at", "order_item_id")
    numbered = (
        lines.repartition("order_id")
        .withColumn("_prev", F.lag("order_item_id").over(w))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("order_item_id")))
        .drop("_prev")
    )
    w2 = Window.partitionBy("order_id").orderBy("added_at", "order_item_id")
    return numbered.withColumn("sequence_in_cart", F.row_number().over(w2).cast("int")).withColumn(
        "is_add_on", F.col("sequence_in_cart") > 1
    )


def order_rollup(orders: DataFrame, seq_lines: DataFrame) -> DataFrame:
    """Order header totals from distinct lines: line count, value and discounted final value."""
    totals = seq_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("item_price").cast("decimal(18,2)")).alias("_v"),
    )
    o = orders.select("order_id", "discount_amount").join(totals, "order_id", "left")
    total_value = F.coalesce(F.col("_v"), F.lit(0)).cast("double")
    return o.select(
        "order_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("total_items"),
        F.round(total_value, 2).alias("total_value"),
        F.round(F.greatest(F.lit(50.0), total_value - F.coalesce(F.col("discount_amount"), F.lit(0.0))), 2)
        .alias("final_value"),
    )


def cart_snapshots(seq_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """For each line, the state of its cart just before the line was added.

    Running counts and flags over ``rowsBetween(unboundedPreceding, -1)`` of the
    order's cart sequence; the first snapshot is the empty cart.
    """
    w = (
        Window.partitionBy("order_id").orderBy("sequence_in_cart")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cat = F.col("item_category")
    flags = {f"has_{p}": F.coalesce(F.max((cat == p).cast("int")).over(w), F.lit(0)) == 1 for p in MEAL_PARTS}
    keep = list(keep or [])
    out = seq_lines.select(
        "order_id", *keep,
        F.col("sequence_in_cart").alias("sequence"),
        F.count(F.lit(1)).over(w).cast("int").alias("cart_item_count"),
        F.round(F.coalesce(F.sum(F.col("item_price").cast("decimal(18,2)")).over(w), F.lit(0)).cast("double"), 2)
        .alias("cart_total_value"),
        *[v.alias(k) for k, v in flags.items()],
        F.col("item_id").alias("next_item_added"),
        F.col("item_category").alias("next_item_category"),
    )
    return out.select(
        "order_id", *keep, "sequence", "cart_item_count", "cart_total_value",
        "has_main_course", "has_beverage", "has_dessert", "has_starter", "has_bread",
        completeness(F.col("has_main_course"), F.col("has_beverage"), F.col("has_dessert"),
                     F.col("has_starter"), F.col("has_bread")).alias("meal_completeness_score"),
        "next_item_added", "next_item_category",
    )


def cart_state(valid_requests: DataFrame, menu: DataFrame) -> DataFrame:
    """Per request: size, value, sorted distinct categories, meal-part flags, completeness.

    Every entry counts toward the size (repeats too, quantity ignored, unknown
    items too); only entries found in the menu add price and category.
    """
    lines = valid_requests.select("request_id", F.explode("cart").alias("e")).select(
        "request_id", F.col("e.item_id").alias("item_id")
    )
    known = lines.join(menu.select("item_id", "price", "category"), "item_id", "left")
    agg = known.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("price").cast("decimal(18,2)")).alias("_v"),
        F.array_sort(F.collect_set("category")).alias("_cats"),
    )
    r = valid_requests.select("request_id").join(agg, "request_id", "left")
    cats = F.coalesce(F.col("_cats"), F.array().cast("array<string>"))
    flags = {f"has_{p}": F.array_contains(cats, p) for p in MEAL_PARTS}
    return r.select(
        "request_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("cart_item_count"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("double").alias("cart_value"),
        cats.alias("cart_categories"),
        *[v.alias(k) for k, v in flags.items()],
        completeness(*flags.values()).alias("meal_completeness"),
    ).select(
        "request_id", "cart_item_count", "cart_value", "cart_categories",
        "has_main_course", "has_beverage", "has_dessert", "has_starter", "has_bread", "meal_completeness",
    )
