"""Order features of diners, restaurants and dishes, kept current while orders and their lines arrive.

The state of an order holds its header and its lines, since they come in any sequence and any time apart, each with
the time of the micro-batch that brought it.  When something new comes, the order's share of every feature is worked
out with and without it, and the difference is written.  The differences add up to the features, so a late line
corrects what was counted before it came, and no batch reads the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.plans.features import ORDER_ROLLUP_SQL, SEQUENCED_LINES_SQL
from cartwise.plans.training import workspace
from cartwise.sources.storage import exists
from cartwise.streaming.jobs import run_to_end, stream_table

COUNTS = ["order_count", "line_count", "addon_count", "cents"]
CHANGES = ("entity string, entity_id bigint, order_count bigint, line_count bigint, addon_count bigint, cents bigint, "
           "last_time timestamp_ntz")
LEAST_VALUE = 50.0


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines as one stream of rows of one shape."""
    cents = (F.coalesce(F.col("item_price").cast("decimal(18,2)"), F.lit(0)) * 100).cast("bigint")
    placed = F.struct(F.current_timestamp().alias("arrived"), "user_id", "restaurant_id",
                      F.coalesce("discount_amount", F.lit(0.0)).alias("discount"), F.col("ordered_at").alias("at"))
    added = F.struct(F.current_timestamp().alias("arrived"), F.col("order_item_id").alias("line_id"), "item_id",
                     cents.alias("cents"), F.col("added_at").alias("at"))
    return (orders.select("order_id", placed.alias("header"))
            .unionByName(lines.select("order_id", added.alias("line")), allowMissingColumns=True))


def touched_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The stream of orders that a micro-batch adds to, whole, with the time of that batch as ``now``."""
    return (arrivals(orders, lines).groupBy("order_id")
            .agg(F.min("header").alias("header"), F.collect_set("line").alias("lines"))
            .withColumn("now", F.current_timestamp()))


def order_shares(orders: DataFrame) -> DataFrame:
    """What orders add to each entity: orders, lines, add-ons, value in cents, last time.

    ``orders``: order_id, version, header, lines.  Versions of an order are worked out apart.
    """
    order = ["order_id", "version"]
    line = (orders.select(*order, "header", F.explode_outer("lines").alias("line")).repartition("order_id")
            .withColumn("line_id", F.col("line.line_id")).dropDuplicates([*order, "line_id"]))
    place = Window.partitionBy(*order).orderBy("line.at", "line_id")
    of_item = Window.partitionBy(*order, "line.item_id").orderBy("line.at", "line_id")
    whole = Window.partitionBy(*order)
    placed = (line.withColumn("first_of_item", F.row_number().over(of_item) == 1)
              .withColumn("place", F.row_number().over(place))
              .withColumn("n", F.count("line").over(whole)).withColumn("total", F.sum("line.cents").over(whole)))
    value = F.round(F.greatest(F.lit(LEAST_VALUE), F.coalesce("total", F.lit(0)) / 100 - F.col("header.discount")), 2)

    def share(entity: str, entity_id: str, *counts, at: str):
        values = (c.cast("bigint").alias(name) for c, name in zip(counts, COUNTS))
        return F.struct(F.lit(entity).alias("entity"), F.col(entity_id).alias("entity_id"), *values, F.col(at).alias("last_time"))

    of_order = (F.lit(1), F.col("n"), F.greatest(F.col("n") - 1, F.lit(0)), F.round(value * 100))
    shares = F.array(
        F.when(F.col("line").isNotNull(), share("item", "line.item_id", F.col("first_of_item"), F.lit(1), F.col("place") > 1,
                                                F.col("line.cents"), at="line.at")),
        *(F.when(F.col("header").isNotNull() & (F.col("place") == 1), share(e, f"header.{e}_id", *of_order, at="header.at"))
          for e in ("user", "restaurant")))
    return placed.select("version", F.explode(shares).alias("share")).where("share is not null").select("version", "share.*")


def feature_changes(touched: DataFrame) -> DataFrame:
    """The differences that a micro-batch makes to the features, from the orders it adds to."""
    def known(part):
        return part["arrived"] != F.col("now")

    after = F.struct(F.lit(1).alias("version"), "header", "lines")
    before = F.struct(F.lit(-1).alias("version"), F.when(known(F.col("header")), F.col("header")).alias("header"),
                      F.filter("lines", known).alias("lines"))
    versions = touched.select("order_id", F.explode(F.array(after, before)).alias("v")).select("order_id", "v.*")
    return order_shares(versions.where("header is not null or size(lines) > 0")).groupBy("entity", "entity_id").agg(
        *(F.sum(F.col(c) * F.col("version")).alias(c) for c in COUNTS), F.max("last_time").alias("last_time"))


def current_features(changes: DataFrame) -> DataFrame:
    """The features as of the last batch written."""
    return changes.groupBy("entity", "entity_id").agg(
        *(F.sum(c).alias(c) for c in ("order_count", "line_count", "addon_count")),
        (F.sum("cents") / 100).alias("value"), F.max("last_time").alias("last_time"))


def stream_feature_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Bring the stored features up to date with the orders and lines that came since the last run.

    Each micro-batch replaces the folder of its own number, so a restart neither loses nor repeats an order.
    """
    base = out_dir or workspace(spark, data_dir, "stream_order_features")
    path = os.path.join(base, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        feature_changes(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    touched = touched_orders(*(stream_table(spark, data_dir, t, max_files) for t in ("food_orders", "order_lines")))
    run_to_end(touched.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", os.path.join(base, "_checkpoint")).trigger(availableNow=True).start())
    stored = spark.read.schema(CHANGES).parquet(path) if exists(spark, path) else spark.createDataFrame([], CHANGES)
    return current_features(stored)


# DuckDB statement over the raw tables that states the final result.
STREAM_FEATURE_REFRESH_SQL = f"""
WITH s AS (SELECT * FROM {SEQUENCED_LINES_SQL}),
n AS (SELECT order_id, count(*) AS n FROM s GROUP BY 1),
o AS (SELECT f.user_id, f.restaurant_id, f.ordered_at, coalesce(n.n, 0) AS n, r.final_value
      FROM food_orders f JOIN ({ORDER_ROLLUP_SQL}) r USING (order_id) LEFT JOIN n USING (order_id)),
e AS (SELECT 'user' AS entity, user_id AS entity_id, * FROM o UNION ALL SELECT 'restaurant', restaurant_id, * FROM o)
SELECT entity, entity_id, count(*) AS order_count, CAST(sum(n) AS BIGINT) AS line_count,
       CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS addon_count, CAST(sum(CAST(final_value AS DECIMAL(18,2))) AS DOUBLE) AS value,
       max(ordered_at) AS last_time
FROM e GROUP BY ALL
UNION ALL
SELECT 'item', item_id, count(DISTINCT order_id), count(*), count(*) FILTER (sequence_in_cart > 1),
       CAST(sum(CAST(item_price AS DECIMAL(18,2))) AS DOUBLE), max(added_at) FROM s GROUP BY item_id
"""
