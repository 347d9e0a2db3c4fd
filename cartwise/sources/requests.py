"""Parse raw JSON recommendation requests into typed carts, quarantining bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed view of a request body: integer ids come out null when the JSON value
# is a string, a fraction or out of range, which marks the request invalid.
REQUEST_BODY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("cart_items", T.ArrayType(T.StringType())),
    T.StructField("context", T.StructType([
        T.StructField("timestamp", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.StringType()),
    ])),
])

# Each cart entry is read on its own, so that a bad one spoils no other.
CART_ENTRY = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("quantity", T.IntegerType())])

STRICT_JSON = {"allowSingleQuotes": "false"}

# Untyped view, used only to tell "absent" from "present but not an integer".
_RAW_IDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
])


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request with its typed fields and a rejection ``reason`` (null if valid).

    Output: request_id, received_at, user_id, restaurant_id,
    cart array<struct<position int, item_id bigint, quantity int>> (entries with an
    integer item_id, 1-based array positions kept), cart_size (entries in the body),
    ctx_timestamp, ctx_city, ctx_zone, reason.
    """
    body = F.from_json(F.col("body"), REQUEST_BODY, STRICT_JSON)
    raw = F.from_json(F.col("body"), _RAW_IDS, STRICT_JSON)
    # Inside brackets, text after the object makes the whole invalid or a second element.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_RAW_IDS), STRICT_JSON)
    parsed = requests.select(
        "request_id", "received_at", body.alias("b"), raw.alias("r"),
        F.coalesce(F.json_object_keys(F.col("body")).isNotNull() & (F.size(alone) == 1), F.lit(False)).alias("_is_obj"),
    )
    entries = F.transform(F.coalesce(F.col("b.cart_items"), F.array()),
                          lambda e: F.from_json(e, CART_ENTRY, STRICT_JSON))
    cart = F.filter(
        F.transform(
            entries,
            lambda e, i: F.struct(
                (i + 1).cast("int").alias("position"),
                e["item_id"].alias("item_id"),
                F.coalesce(e["quantity"], F.lit(1)).alias("quantity"),
            ),
        ),
        lambda e: e["item_id"].isNotNull(),
    )
    reason = (
        F.when(~F.col("_is_obj"), "malformed_json")
        .when(F.col("r.user_id").isNull(), "missing_user_id")
        .when(F.col("b.user_id").isNull(), "non_integer_user_id")
        .when(F.col("r.restaurant_id").isNull(), "missing_restaurant_id")
        .when(F.col("b.restaurant_id").isNull(), "non_integer_restaurant_id")
    )
    return parsed.select(
        "request_id",
        "received_at",
        F.col("b.user_id").alias("user_id"),
        F.col("b.restaurant_id").alias("restaurant_id"),
        cart.alias("cart"),
        F.size(entries).alias("cart_size"),
        F.col("b.context.timestamp").alias("ctx_timestamp"),
        F.col("b.context.city").alias("ctx_city"),
        F.col("b.context.zone").alias("ctx_zone"),
        reason.alias("reason"),
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def quarantined_requests(parsed: DataFrame) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def request_rows(valid: DataFrame) -> DataFrame:
    """One row per cart entry of each valid request (position 0 and nulls for an empty cart)."""
    entries = F.when(F.col("cart_size") == 0, F.array(F.struct(
        F.lit(0).alias("position"), F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("int").alias("quantity"),
    ))).otherwise(F.col("cart"))
    return valid.select(
        "request_id", "user_id", "restaurant_id", F.explode(entries).alias("e"),
        "ctx_timestamp", "ctx_city", "ctx_zone",
    ).select(
        "request_id", F.col("e.position").alias("position"), "user_id", "restaurant_id",
        F.col("e.item_id").alias("item_id"), F.col("e.quantity").alias("quantity"),
        "ctx_timestamp", "ctx_city", "ctx_zone",
    )


def cart_lines(valid: DataFrame, with_cart_ids: bool = False) -> DataFrame:
    """(request_id, position, item_id) for every cart entry that names an item.

    With ``with_cart_ids`` each row also carries the request's cart item ids, so
    later "not in the cart" tests are array lookups instead of anti-joins.
    """
    ids = [F.transform("cart", lambda e: e["item_id"]).alias("cart_ids")] if with_cart_ids else []
    out = valid.select("request_id", F.explode("cart").alias("e"), *ids)
    return out.select(
        "request_id", F.col("e.position").alias("position"), F.col("e.item_id").alias("item_id"),
        *(["cart_ids"] if with_cart_ids else []),
    )
