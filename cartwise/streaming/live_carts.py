"""Add-ons for live carts: a new list each time a dish enters a cart.

Every micro-batch stores its events, finds the carts they belong to, and works out
which of those carts' requests (one per line) are new or have changed.  Only these are
answered, with the batch ``recommend`` plan.  A late line therefore completes its cart
however late it comes, and a replayed micro-batch replaces its own folders.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.plans.serving import RANKING_CTES, ServingInputs, recommend_frame
from cartwise.plans.training import workspace
from cartwise.session import checkpoint_dir
from cartwise.sources.storage import exists
from cartwise.sources.tables import SCHEMAS
from cartwise.streaming.jobs import earlier_rows, run_to_end, stored_index, stream_table

# The lines of one cart are added within so many days, however late they arrive.
CART_DAYS = 3

EVENT_COLUMNS = ["event_id", "cart_id", "user_id", "restaurant_id", "item_id", "quantity", "seq", "event_time", "ingested_at"]
LIST_SCHEMA = ("cart_id bigint, cart_size int, user_id bigint, restaurant_id bigint, rank int, item_id bigint, "
               "item_name string, category string, price double, score double, strategy string")


def cart_requests(events: DataFrame) -> DataFrame:
    """One parsed request for each line of a cart, up to the first missing line.

    A repeated event counts once, as it first arrived; of several events for one line the one with the
    smallest id counts.  ``request_id`` is the cart's id and its size, as text.  One exchange on
    ``cart_id`` serves all steps.
    """
    copies = Window.partitionBy("cart_id", "event_id").orderBy("ingested_at", "seq")
    line = Window.partitionBy("cart_id", "seq").orderBy("event_id")
    cart = Window.partitionBy("cart_id").orderBy("seq")
    entry = F.struct(F.col("seq").alias("position"), "item_id", F.coalesce("quantity", F.lit(1)).alias("quantity"))
    return (
        events.where("seq is not null").repartition("cart_id")
        .withColumn("copy", F.row_number().over(copies)).where("copy = 1")
        .withColumn("choice", F.row_number().over(line)).where("choice = 1")
        .withColumn("place", F.row_number().over(cart)).where("seq = place")
        .select(F.concat_ws(":", "cart_id", "seq").alias("request_id"), F.col("event_time").alias("received_at"),
                "user_id", "restaurant_id", F.collect_list(entry).over(cart).alias("cart"), F.col("seq").alias("cart_size"),
                *(F.lit(None).cast("string").alias(c) for c in ("ctx_timestamp", "ctx_city", "ctx_zone", "reason")), "cart_id")
    )


def cart_batch_writer(spark: SparkSession, data_dir: str, base: str):
    """foreachBatch body: answer the requests that the batch's events add or change."""
    index = stored_index(ServingInputs(spark, data_dir))
    events_path = os.path.join(base, "events")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["cart_events"] if f.name in EVENT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_COLUMNS, F.to_date("event_time").alias("event_date"))
        dates = [r[0] for r in rows.select("event_date").distinct().collect()]
        near = {d + timedelta(days=k) for d in dates if d for k in range(-CART_DAYS, CART_DAYS + 1)}
        earlier = (earlier_rows(spark, events_path, f"{schema}, event_date date", batch_id)
                   .where(F.col("event_date").isin(sorted(near)) | F.col("event_date").isNull())
                   .join(rows.select("cart_id").distinct(), "cart_id", "left_semi").select(*rows.columns))
        answered = cart_requests(earlier).select("request_id", "user_id", "restaurant_id", "cart")
        fresh = (cart_requests(earlier.unionByName(rows))
                 .join(answered, ["request_id", "user_id", "restaurant_id", "cart"], "left_anti").checkpoint())
        s = ServingInputs(spark, data_dir, static_index=index, parsed=fresh.drop("cart_id"))
        asked = fresh.select("request_id", "cart_id", "cart_size", "user_id", "restaurant_id")

        def store(df: DataFrame, name: str, by: str | None = None) -> None:
            writer = df.write.mode("overwrite")
            (writer.partitionBy(by) if by else writer).parquet(os.path.join(base, name, f"batch={batch_id}"))

        store(recommend_frame(s, s.scored()).join(asked, "request_id").drop("request_id"), "lists")
        store(asked.select("cart_id", "cart_size"), "answered")
        store(rows, "events", "event_date")

    return write


def live_cart_recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Work off the waiting cart events and return the latest list for every cart and size.

    Stopping and starting again on the same ``out_dir`` continues where the stream ended.
    """
    checkpoint_dir(spark)
    base = out_dir or workspace(spark, data_dir, "live_carts")
    run_to_end(stream_table(spark, data_dir, "cart_events", max_files).writeStream
               .foreachBatch(cart_batch_writer(spark, data_dir, base))
               .option("checkpointLocation", os.path.join(base, "_checkpoint")).trigger(availableNow=True).start())
    if not exists(spark, os.path.join(base, "lists")):
        return spark.createDataFrame([], LIST_SCHEMA)
    key = ["cart_id", "cart_size"]
    lists, answered = (
        spark.read.schema(f"{columns}, batch bigint").parquet(os.path.join(base, name))
        for columns, name in ((LIST_SCHEMA, "lists"), ("cart_id bigint, cart_size int", "answered")))
    latest = answered.groupBy(*key).agg(F.max("batch").alias("batch"))
    return lists.join(latest, [*key, "batch"]).select(*(c.split()[0] for c in LIST_SCHEMA.split(", ")))


# What the stream has answered when all events of the table cart_events are worked off.
LIVE_CART_RECOMMEND_SQL = f"""
WITH once AS (SELECT DISTINCT ON (event_id) * FROM cart_events ORDER BY event_id, ingested_at),
line AS (SELECT DISTINCT ON (cart_id, seq) * FROM once ORDER BY cart_id, seq, event_id),
prefix AS (SELECT * FROM line QUALIFY seq = row_number() OVER (PARTITION BY cart_id ORDER BY seq)),
valid AS (SELECT cart_id || ':' || seq AS request_id, cart_id, seq AS cart_size, user_id, restaurant_id FROM prefix),
lines AS (SELECT v.request_id, p.seq AS position, p.item_id
          FROM valid v JOIN prefix p ON p.cart_id = v.cart_id AND p.seq <= v.cart_size),
{RANKING_CTES}
SELECT v.cart_id, v.cart_size, v.user_id, v.restaurant_id, r.final_rank AS rank, r.item_id, m.item_name, m.category,
       m.price, r.score, CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = v.user_id) THEN 'personalized'
                              ELSE 'cold_start' END AS strategy
FROM reranked r JOIN menu_items m USING (item_id) JOIN valid v USING (request_id)
"""
