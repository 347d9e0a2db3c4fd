"""Scoring and ordering of candidates: fallback score, ranking, category re-rank,
cold-start popularity top-k, the rule score and the ensemble blend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.columns import clamp, lookup


def fallback_score(boost: Column, popularity: Column, bestseller: Column) -> Column:
    """Model-free score: 0.5 boost + 0.3 popularity (0.3 if null) + 0.2 bestseller."""
    return (
        F.lit(0.5) * F.coalesce(boost, F.lit(0.0))
        + F.lit(0.3) * F.coalesce(popularity, F.lit(0.3))
        + F.lit(0.2) * F.coalesce(bestseller.cast("int"), F.lit(0))
    )


def rank_candidates(scored: DataFrame, score: str = "score") -> DataFrame:
    """Adds ``rank``: 1-based position per request by score desc, then item id."""
    w = Window.partitionBy("request_id").orderBy(F.desc(score), "item_id")
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def rerank_category(ranked: DataFrame, lam: float = config.RERANK_LAMBDA, k: int = config.RERANK_K,
                    score: str = "score") -> DataFrame:
    """Greedy category diversification, computed without a loop.

    The new-category bonus only ever goes to the best item of each category
    (within a category the greedy always takes items in score order), so every
    item's greedy key is fixed in advance: ``lam*score + (1-lam)*0.5`` for the
    head of its category, ``lam*score`` otherwise.  The greedy order is then a
    sort by (key desc, score desc, item_id).  Lists of k or fewer keep their
    ranked order.  Adds ``final_rank`` and keeps at most k rows per request.
    All windows cluster on request_id (one exchange).
    """
    w_cat = Window.partitionBy("request_id", "category").orderBy(F.desc(score), "item_id")
    w_req = Window.partitionBy("request_id")
    s = F.col(score)
    with_head = ranked.withColumn("_head", F.row_number().over(w_cat) == 1).withColumn(
        "_n", F.count(F.lit(1)).over(w_req)
    )
    bonus = F.when(F.col("_head"), F.lit(config.NEW_CATEGORY_BONUS)).otherwise(F.lit(0.0))
    key = F.when(F.col("_n") > k, F.lit(lam) * s + F.lit(1.0 - lam) * bonus).otherwise(-F.col("rank").cast("double"))
    w_key = Window.partitionBy("request_id").orderBy(F.desc("_key"), F.desc(score), "item_id")
    return (
        with_head.withColumn("_key", key)
        .withColumn("final_rank", F.row_number().over(w_key).cast("int"))
        .filter(F.col("final_rank") <= k)
        .drop("_head", "_n", "_key")
    )


def available_at(availability: Column, meal_time: Column) -> Column:
    """Availability rule: all_day always; morning_only at breakfast; lunch_dinner at
    lunch and dinner; evening_only at snack only.  Null or other values never."""
    return (
        (availability == "all_day")
        | ((availability == "morning_only") & (meal_time == "breakfast"))
        | ((availability == "lunch_dinner") & meal_time.isin("lunch", "dinner"))
        | ((availability == "evening_only") & (meal_time == "snack"))
    )


def cold_start_score(popularity: Column, bestseller: Column, category: Column, cart_categories: Column) -> Column:
    """Popularity + 0.5 bestseller + meal-gap boosts (beverage .6, dessert .4, side .5)."""
    gap = (
        F.when((category == "beverage") & ~F.array_contains(cart_categories, "beverage"), 0.6)
        .when((category == "dessert") & ~F.array_contains(cart_categories, "dessert"), 0.4)
        .when((category == "side") & ~F.array_contains(cart_categories, "side"), 0.5)
        .otherwise(0.0)
    )
    return (
        F.coalesce(popularity, F.lit(0.0))
        + F.when(F.coalesce(bestseller, F.lit(False)), 0.5).otherwise(0.0)
        + gap
    )


def top_k(df: DataFrame, k: int, order: list[Column], partition: str = "request_id") -> DataFrame:
    """1-based ``rank`` per partition by ``order``, keeping the first k (planned as a group limit)."""
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def rule_score(candidates: DataFrame, state: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Rule-based add-on score per (request, item).

    ``candidates``: request_id, user_id, item_id, category, price, is_bestseller, is_veg.
    ``state``: cart_state rows plus ``cart_entry_categories`` (one element per cart
    entry found in the menu, repeats kept) for the per-entry completion boosts.
    A known vegetarian user and a non-vegetarian item score -1; otherwise the
    sum is clamped to [0, 1].
    """
    boosts = config.COMPLETION_BOOSTS
    boost_map = F.create_map(*[x for src, tg in boosts.items() for t, v in tg.items()
                               for x in (F.lit(f"{src}>{t}"), F.lit(v))])
    c = candidates.join(state, "request_id")
    if users is not None:
        c = c.join(users.select("user_id", F.col("veg_preference").alias("_veg")), "user_id", "left")
    else:
        c = c.withColumn("_veg", F.lit(None).cast("boolean"))
    cats = F.col("cart_categories")
    cat = F.col("category")
    entry_boost = F.aggregate(
        F.col("cart_entry_categories"), F.lit(0.0),
        lambda acc, e: acc + F.lit(0.5) * F.coalesce(
            F.try_element_at(boost_map, F.concat(e, F.lit(">"), cat)), F.lit(0.0)),
    )
    total = (
        F.when((cat == "beverage") & ~F.array_contains(cats, "beverage"), 0.6).otherwise(0.0)
        + F.when((cat == "dessert") & ~F.array_contains(cats, "dessert"),
                 F.lit(0.4) + F.when(F.col("meal_completeness") > 0.6, 0.2).otherwise(0.0)).otherwise(0.0)
        + F.when((cat == "side") & F.array_contains(cats, "main_course") & ~F.array_contains(cats, "side"),
                 0.55).otherwise(0.0)
        + F.coalesce(entry_boost, F.lit(0.0))
        + F.when(F.coalesce(F.col("is_bestseller"), F.lit(False)), 0.1).otherwise(0.0)
        - F.when((F.col("cart_value") > 0)
                 & (F.col("price") > F.lit(2.0) * F.col("cart_value") / F.col("cart_item_count")), 0.2)
        .otherwise(0.0)
    )
    veto = F.coalesce(F.col("_veg"), F.lit(False)) & ~F.coalesce(F.col("is_veg"), F.lit(True))
    return c.select("request_id", "item_id",
                    F.when(veto, F.lit(-1.0)).otherwise(clamp(total, 0.0, 1.0)).alias("rule_score"))


ENSEMBLE_WEIGHTS = {"neural": 0.60, "attention": 0.20, "semantic": 0.15, "rule": 0.05}


def ensemble_score(neural: Column, attention: Column, semantic: Column, rule: Column,
                   weights: dict[str, float] | None = None) -> Column:
    """clip(.60 neural + .20 attention + .15 semantic + .05 rule, 0, 1); missing parts count 0."""
    w = weights or ENSEMBLE_WEIGHTS
    total = (
        F.lit(w["neural"]) * F.coalesce(neural, F.lit(0.0))
        + F.lit(w["attention"]) * F.coalesce(attention, F.lit(0.0))
        + F.lit(w["semantic"]) * F.coalesce(semantic, F.lit(0.0))
        + F.lit(w["rule"]) * F.coalesce(rule, F.lit(0.0))
    )
    return clamp(total, 0.0, 1.0)


def category_code(c: Column) -> Column:
    return lookup(c, config.CATEGORY_CODES, config.CATEGORY_DEFAULT)
