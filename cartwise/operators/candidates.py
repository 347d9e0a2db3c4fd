"""Candidate generation for every request at once: complements, meal gaps,
bestsellers and exploration, merged in source order and cut to n.

All sources are generated from two bounded joins -- request x its restaurant's
menu (on ``restaurant_id``) and cart line x its top complement edges (on
``item_id``) -- and then merged with ONE exchange on ``request_id``: the
per-request windows and the per-(request, item) de-duplication all reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.columns import portable_hash_order

SOURCES = ["complement", "meal_gap", "bestseller", "explore"]
GAP_ORDER = ["beverage", "dessert", "side", "bread"]

# Only the columns scoring and re-ranking need ride through the shuffles; names
# and prices are attached to the few kept rows at the end.
_ITEM_COLS = ["category", "popularity_score", "is_bestseller"]

# Requests whose proposals one task sorts; a request has up to a few hundred.
REQUESTS_PER_TASK = 4000


def needed_categories(cats: Column) -> Column:
    """Categories a cart lacks: beverage, dessert, side; bread only with a main course."""
    return F.filter(
        F.array(
            F.when(~F.array_contains(cats, "beverage"), F.lit("beverage")),
            F.when(~F.array_contains(cats, "dessert"), F.lit("dessert")),
            F.when(~F.array_contains(cats, "side"), F.lit("side")),
            F.when(F.array_contains(cats, "main_course") & ~F.array_contains(cats, "bread"), F.lit("bread")),
        ),
        lambda c: c.isNotNull(),
    )


def request_menu(requests: DataFrame, state: DataFrame, menu: DataFrame) -> DataFrame:
    """Each request joined to its restaurant's menu items that are not in its cart.

    Adds ``gap_pos`` (position of the item's category among the needed ones, or null).
    Fan-out per request is the menu size; a hot restaurant is handled by the
    broadcast of a size-checked menu or by adaptive skew-join splitting.
    """
    r = requests.select(
        "request_id", "restaurant_id",
        F.transform("cart", lambda e: e["item_id"]).alias("cart_ids"),
    ).join(state.select("request_id", "cart_categories"), "request_id")
    m = menu.select("item_id", "restaurant_id", *_ITEM_COLS)
    joined = r.join(m, "restaurant_id").filter(~F.array_contains("cart_ids", F.col("item_id")))
    needed = needed_categories(F.col("cart_categories"))
    gap_rank = F.array_position(F.array(*[F.lit(c) for c in GAP_ORDER]), F.col("category"))
    return joined.withColumn(
        "gap_pos", F.when(F.array_contains(needed, F.col("category")), gap_rank)
    ).drop("cart_ids", "cart_categories")


def complement_rows(cart_lines: DataFrame, index_with_items: DataFrame, k: int) -> DataFrame:
    """Targets of each cart item's top-k edges that are not themselves in the cart.

    When the cart lines carry ``cart_ids`` the exclusion is an array lookup on
    the row (no shuffle); otherwise it is an anti-join on (request, item).
    """
    edges = index_with_items.filter(F.col("rank") <= k)
    has_ids = "cart_ids" in cart_lines.columns
    hits = cart_lines.join(edges, cart_lines["item_id"] == edges["item_id_1"]).select(
        "request_id", F.col("position").alias("cart_position"), F.col("rank").alias("edge_rank"),
        F.col("item_id_2").alias("item_id"), "complementarity_score", *_ITEM_COLS,
        *(["cart_ids"] if has_ids else []),
    )
    if has_ids:
        return hits.filter(~F.array_contains("cart_ids", F.col("item_id"))).drop("cart_ids")
    in_cart = cart_lines.select("request_id", "item_id").distinct()
    return hits.join(in_cart, ["request_id", "item_id"], "left_anti")


def candidate_union(req_menu: DataFrame, comp_rows: DataFrame, cand_k: int, boost_k: int,
                    bestseller_k: int, n_requests: int = 0) -> DataFrame:
    """All proposals of every source, one exchange on request_id, each with its source key.

    With many requests (``n_requests``) there are more tasks, not larger ones.

    ``key`` orders proposals within a request: source, then the source's own order.
    ``boost`` (complement signal for scoring) rides along from the edge rows.
    """
    comp = comp_rows.select(
        "request_id", "item_id", *_ITEM_COLS,
        F.lit(0).alias("kind"),
        (F.col("edge_rank") <= cand_k).alias("proposes"),
        F.col("cart_position").cast("long").alias("k1"),
        F.col("edge_rank").cast("long").alias("k2"),
        F.when(F.col("edge_rank") <= boost_k, F.col("complementarity_score")).alias("boost"),
    )
    menu_rows = req_menu.select(
        "request_id", "item_id", *_ITEM_COLS,
        F.lit(1).alias("kind"),
        F.lit(True).alias("proposes"),
        F.col("gap_pos").cast("long").alias("k1"),
        F.lit(None).cast("long").alias("k2"),
        F.lit(None).cast("double").alias("boost"),
    )
    tasks = n_requests // REQUESTS_PER_TASK
    more = [tasks] if tasks > int(comp.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    u = comp.unionByName(menu_rows).repartition(*more, "request_id")
    # bestseller rank among the request's menu rows (item id order), within the same partitioning
    is_menu = F.col("kind") == 1
    is_bs_row = is_menu & F.coalesce(F.col("is_bestseller"), F.lit(False))
    wbs = Window.partitionBy("request_id", is_bs_row.alias("_b")).orderBy("item_id")
    u = u.withColumn("_bs_rank", F.when(is_bs_row, F.row_number().over(wbs)))
    src = (
        F.when(~F.col("proposes"), F.lit(None).cast("int"))
        .when(~is_menu, 0)
        .when(F.col("k1").isNotNull(), 1)
        .when(F.col("_bs_rank") <= bestseller_k, 2)
        .otherwise(3)
    )
    k1 = (
        F.when(src == 0, F.col("k1")).when(src == 1, F.col("k1")).when(src == 2, F.col("_bs_rank"))
        .when(src == 3, portable_hash_order("request_id", "item_id"))
    )
    k2 = F.when(src == 0, F.col("k2")).otherwise(F.lit(0))
    return u.select("request_id", "item_id", *_ITEM_COLS, src.alias("src"), k1.alias("k1"),
                    k2.alias("k2"), "boost")


def merge_candidates(union: DataFrame, n: int) -> DataFrame:
    """Keep each item's first proposal in source order, then the first n per request.

    Output: request_id, item_id, source, source_rank (1-based order), boost
    (max edge score over the cart's top edges, 0 if none), plus item columns.
    Both windows cluster on request_id, so they reuse the union's exchange.
    """
    w_item = Window.partitionBy("request_id", "item_id")
    w_first = w_item.orderBy("src", "k1", "k2")
    best = (
        union.withColumn("_boost", F.max("boost").over(w_item))
        .filter(F.col("src").isNotNull())
        .withColumn("_r", F.row_number().over(w_first))
        .filter(F.col("_r") == 1)
    )
    w_req = Window.partitionBy("request_id").orderBy("src", "k1", "k2", "item_id")
    ranked = best.withColumn("source_rank", F.row_number().over(w_req)).filter(F.col("source_rank") <= n)
    return ranked.select(
        "request_id", "item_id",
        F.element_at(F.array(*[F.lit(s) for s in SOURCES]), F.col("src") + 1).alias("source"),
        F.col("source_rank").cast("int").alias("source_rank"),
        F.coalesce("_boost", F.lit(0.0)).alias("boost"),
        *_ITEM_COLS,
    )


def generate_candidates(requests: DataFrame, state: DataFrame, cart_lines: DataFrame, menu: DataFrame,
                        index_with_items: DataFrame, n: int = config.N_CANDIDATES,
                        complement_k: int = config.COMPLEMENT_CANDIDATE_K,
                        bestseller_k: int = config.BESTSELLER_CANDIDATE_K,
                        boost_k: int = config.BOOST_EDGE_K) -> DataFrame:
    """The candidate set of every request (distinct union of the four sources, cut to n)."""
    rm = request_menu(requests, state, menu)
    comp = complement_rows(cart_lines, index_with_items, max(complement_k, boost_k))
    u = candidate_union(rm, comp, complement_k, boost_k, bestseller_k, requests.count())
    return merge_candidates(u, n)


def index_with_items(index: DataFrame, menu: DataFrame) -> DataFrame:
    """Complement index with the target item's menu columns attached (static, built once)."""
    return index.join(
        menu.select(F.col("item_id").alias("item_id_2"), *_ITEM_COLS), "item_id_2"
    )
