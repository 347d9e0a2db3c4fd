"""Complement graph: prior-based edges, ranked adjacency, top pairs, co-occurrence edges.

The graph is one hop, so it is an edge table plus windows; joins to carts go
through ``item_id`` (edge source), which bounds fan-out by the per-item cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.columns import clamp, exact_mean, round_to
from cartwise.functions.sizing import broadcast_if_small


def priors_table(spark: SparkSession, priors: dict | None = None) -> DataFrame:
    """(source_category, target_category, prior) as a small literal table."""
    priors = priors or config.COMPLEMENT_PRIORS
    rows = [(s, t, float(p)) for s, ts in priors.items() for t, p in ts.items()]
    return spark.createDataFrame(rows, "source_category string, target_category string, prior double")


def complement_pairs(menu: DataFrame, priors: DataFrame,
                     per_category: int = config.COMPLEMENT_TARGETS_PER_CATEGORY) -> DataFrame:
    """Directed item edges within a restaurant from category priors and target popularity.

    For every source item and target category with a prior, the ``per_category``
    most popular items of that category on the same menu (ties by item id) become
    targets.  ``complementarity_score = round(clamp(prior * popularity, 0, 1), 4)``.

    Fan-out is bounded: targets are cut to ``per_category`` per (restaurant,
    category) *before* the self-join, so a large menu never forms menu x menu.
    """
    items = menu.select("item_id", "restaurant_id", "category",
                        F.coalesce("popularity_score", F.lit(0.0)).alias("pop"))
    w = Window.partitionBy("restaurant_id", "category").orderBy(F.desc("pop"), "item_id")
    top_targets = (
        items.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= per_category)
        .select(F.col("item_id").alias("item_id_2"), "restaurant_id",
                F.col("category").alias("target_category"), F.col("pop").alias("target_pop"))
    )
    sources = items.select(F.col("item_id").alias("item_id_1"), "restaurant_id",
                           F.col("category").alias("source_category"))
    edges = (
        sources.join(F.broadcast(priors), "source_category")
        .join(top_targets, ["restaurant_id", "target_category"])
        .filter(F.col("item_id_1") != F.col("item_id_2"))
    )
    score = round_to(clamp(F.col("prior") * F.col("target_pop"), 0.0, 1.0), 4)
    return edges.select(
        "item_id_1", "item_id_2", "restaurant_id",
        score.alias("complementarity_score"),
    ).withColumn("co_occurrence_score", round_to(F.lit(0.9) * F.col("complementarity_score"), 4))


def complement_index(edges: DataFrame, k: int = 20) -> DataFrame:
    """Each item's outgoing edges ranked by score desc, then target id; cut at k."""
    w = Window.partitionBy("item_id_1").orderBy(F.desc("complementarity_score"), "item_id_2")
    return (
        edges.select("item_id_1", "item_id_2", "complementarity_score")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("item_id_1", "rank", "item_id_2", "complementarity_score")
    )


def top_pairs(edges: DataFrame, n: int = 500_000) -> DataFrame:
    """The n strongest edges overall, ranked (score desc, item_id_1, item_id_2).

    Scores have four decimals, so counts per score are few and tell the lowest
    score that can be among the n; only edges from there on are sorted.
    """
    score = F.coalesce("complementarity_score", F.lit(float("-inf")))
    counts = edges.groupBy(score.alias("score")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    lowest = counts.withColumn("above", above).where(F.col("above") < n).agg(F.min("score").alias("lowest"))
    top = edges.join(F.broadcast(lowest), score >= F.col("lowest")).drop("lowest").orderBy(F.desc("complementarity_score"), "item_id_1", "item_id_2").limit(n)
    w = Window.orderBy(F.desc("complementarity_score"), "item_id_1", "item_id_2")
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "item_id_1", "item_id_2", "complementarity_score",
    )


def complement_boost(cart_lines: DataFrame, index: DataFrame, k: int = config.BOOST_EDGE_K) -> DataFrame:
    """Per request and target item, the strongest of the cart items' top-k edges."""
    edges = index.filter(F.col("rank") <= k)
    return (
        cart_lines.select("request_id", "item_id").distinct()
        .join(edges, F.col("item_id") == F.col("item_id_1"))
        .groupBy("request_id", F.col("item_id_2").alias("item_id"))
        .agg(F.max("complementarity_score").alias("boost"))
    )


def item_cart_interaction(impressions: DataFrame, seq_lines: DataFrame, edges: DataFrame,
                          menu: DataFrame) -> DataFrame:
    """How well each shown item complements the cart it was shown for.

    The cart of an impression is its order's lines with ``sequence_in_cart <
    snapshot_seq``.  Each line first gets its item's price and edges, so that
    what is many times larger, the lines seen by every impression, is never
    shuffled: impressions and lines are both clustered by ``order_id``, and the
    cart join and the per-impression aggregation (grouped by order and
    interaction) run inside that one partitioning.  Work per order is bounded by
    the order's lines times its shown items.
    """
    imp = impressions.select("interaction_id", "order_id", "snapshot_seq",
                             F.col("recommended_item_id").alias("cand"))
    lines = seq_lines.select(F.col("order_id").alias("_lo"), "sequence_in_cart",
                             F.col("item_id").alias("cart_item"), F.col("item_category").alias("cart_category"))
    m = menu.select("item_id", "price", "category")
    targets = edges.groupBy(F.col("item_id_1").alias("cart_item")).agg(
        F.collect_list(F.struct("item_id_2", "complementarity_score")).alias("_targets"))
    cart_price = broadcast_if_small(m.select(F.col("item_id").alias("cart_item"), F.col("price").alias("cart_price")))
    lines = lines.join(targets, "cart_item", "left").join(cart_price, "cart_item", "left")
    pairs = imp.join(
        lines, (imp["order_id"] == lines["_lo"]) & (lines["sequence_in_cart"] < imp["snapshot_seq"]), "left"
    ).drop("_lo")
    cand_info = broadcast_if_small(m.select(F.col("item_id").alias("cand"), F.col("price").alias("cand_price"),
                                            F.col("category").alias("cand_category")))
    edge = F.explode_outer(F.filter("_targets", lambda e: e["item_id_2"] == F.col("cand")))
    enriched = (
        pairs.withColumn("_edge", edge).withColumn("complementarity_score", F.col("_edge.complementarity_score"))
        .drop("_targets", "_edge").join(cand_info, "cand", "left")
    )
    agg = enriched.groupBy("order_id", "interaction_id").agg(
        exact_mean("complementarity_score", 4).alias("_avg"),
        F.max("complementarity_score").alias("_max"),
        F.count("complementarity_score").alias("_n"),
        F.max((F.col("cart_item") == F.col("cand")).cast("int")).alias("_in_cart"),
        F.max((F.col("cart_category") == F.col("cand_category")).cast("int")).alias("_same_cat"),
        F.count("cart_item").alias("_lines"),
        F.first("cand_price", ignorenulls=True).alias("cand_price"),
        F.first("cand_category", ignorenulls=True).alias("cand_category"),
        # mean menu price over *distinct* known cart items
        F.collect_set(F.when(F.col("cart_price").isNotNull(), F.struct("cart_item", "cart_price")))
        .alias("_cart_prices"),
    )
    known = F.col("_cart_prices")
    mean_price = F.aggregate(known, F.lit(0).cast("decimal(38,2)"),
                             lambda acc, x: acc + x["cart_price"].cast("decimal(38,2)")).cast("double") / F.size(known)
    denom = F.when(F.size(known) > 0, mean_price).otherwise(F.col("cand_price"))
    ratio = (
        F.when(F.col("cand_price").isNull(), F.lit(1.0))
        .when(F.col("_lines") == 0, F.lit(1.0))
        .otherwise(F.least(F.lit(5.0), F.col("cand_price") / (denom + F.lit(1e-6))))
    )
    return agg.select(
        "order_id", "interaction_id",
        F.coalesce("_avg", F.lit(0.0)).alias("avg_complementarity"),
        F.coalesce("_max", F.lit(0.0)).alias("max_complementarity"),
        F.col("_n").cast("int").alias("n_complement_matches"),
        F.when(F.col("cand_price").isNull(), 0).otherwise(F.coalesce("_in_cart", F.lit(0)))
        .cast("int").alias("is_in_cart"),
        F.when(F.col("cand_category").isNull(), 0).otherwise(F.coalesce("_same_cat", F.lit(0)))
        .cast("int").alias("same_category_in_cart"),
        ratio.alias("price_ratio"),
    )


def cooccurrence_complements(seq_lines: DataFrame, min_support: int = 2) -> DataFrame:
    """Edges mined from real orders: support, confidence and lift of "a added before b".

    Pairs are formed inside one order (bounded by its line count), then
    aggregated per (restaurant, a, b) with map-side partial aggregation, so a
    busy restaurant only adds rows, never a hot single task.
    """
    # one row per (order, item): counting rows below is counting distinct orders
    first = seq_lines.groupBy("order_id", "restaurant_id", "item_id").agg(
        F.min("sequence_in_cart").alias("first_seq")
    )
    a = first.select("order_id", "restaurant_id", F.col("item_id").alias("item_a"),
                     F.col("first_seq").alias("seq_a"))
    b = first.select("order_id", F.col("item_id").alias("item_b"), F.col("first_seq").alias("seq_b"))
    support = (
        a.join(b, "order_id")
        .filter((F.col("seq_a") < F.col("seq_b")) & (F.col("item_a") != F.col("item_b")))
        .groupBy("restaurant_id", "item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= min_support)
    )
    item_orders = first.groupBy("restaurant_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    rest_orders = first.select("restaurant_id", "order_id").distinct().groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders_r"))
    oa = item_orders.select("restaurant_id", F.col("item_id").alias("item_a"), F.col("n").alias("orders_a"))
    ob = item_orders.select("restaurant_id", F.col("item_id").alias("item_b"), F.col("n").alias("orders_b"))
    j = support.join(oa, ["restaurant_id", "item_a"]).join(ob, ["restaurant_id", "item_b"]).join(
        rest_orders, "restaurant_id")
    conf = F.col("support") / F.col("orders_a")
    return j.select(
        "restaurant_id", "item_a", "item_b", F.col("support").cast("bigint").alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("orders_b") / F.col("orders_r"))).alias("lift"),
    )
