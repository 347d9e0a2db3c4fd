"""Sampling operators: negative slates over real orders (repeatable hash order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import portable_hash_order


def negative_slates(snapshots: DataFrame, menu: DataFrame, min_size: int = 8, max_size: int = 10) -> DataFrame:
    """For every non-empty snapshot of a restaurant with 2+ menu items: the true next
    item plus ``min(s - 1, menu size - 1)`` other menu items, s drawn in [8, 10],
    with positions shuffled.  Every choice is an md5-based hash of the snapshot's
    keys, so reruns (and other SQL engines) give the same slates.  Windows partition by snapshot (bounded groups).

    ``snapshots``: order_id, restaurant_id, sequence, cart_item_count, next_item_added.
    """
    sizes = menu.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("menu_size"))
    snaps = (
        snapshots.filter(F.col("cart_item_count") >= 1)
        .join(sizes.filter(F.col("menu_size") >= 2), "restaurant_id")
        .withColumn("slate_size",
                    F.lit(min_size) + F.pmod(portable_hash_order("order_id", "sequence", F.lit("size")),
                                             F.lit(max_size - min_size + 1)))
    )
    key = ["order_id", "sequence"]
    others = (
        snaps.join(menu.select("restaurant_id", "item_id"), "restaurant_id")
        .filter(F.col("item_id") != F.col("next_item_added"))
    )
    w = Window.partitionBy(*key).orderBy(portable_hash_order("order_id", "sequence", "item_id"), "item_id")
    negatives = others.withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= F.least("slate_size", "menu_size") - 1).select(*key, "item_id", F.lit(False).alias("is_positive_label"))
    positives = snaps.select(*key, F.col("next_item_added").alias("item_id"), F.lit(True).alias("is_positive_label"))
    slate = positives.unionByName(negatives)
    wp = Window.partitionBy(*key).orderBy(portable_hash_order("order_id", "sequence", "item_id", F.lit("pos")),
                                          "item_id")
    return slate.withColumn("position", F.row_number().over(wp).cast("int")).select(
        "order_id", "sequence", "item_id", "position", "is_positive_label")
