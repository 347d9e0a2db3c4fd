"""Hand-worked cases of the jobs on diners' demand (all rows made up for the tests)."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from cartwise.operators.carts import sequence_lines
from cartwise.operators.complements import priors_table
from cartwise.plans import demand
from cartwise.streaming.order_features import stream_feature_refresh
from fixtures import frame

NOON = datetime(2026, 2, 2, 12)


def order_lines(spark, carts, restaurant_id=7, repeat=True):
    """``carts`` maps order ids to item ids in cart order; every line is given twice if ``repeat``."""
    rows = [dict(order_item_id=100 * order + k, order_id=order, item_id=item, restaurant_id=restaurant_id, user_id=order,
                 quantity=3, item_price=10.0 * item, added_at=NOON + timedelta(minutes=k))
            for order, items in carts.items() for k, item in enumerate(items)]
    return frame(spark, "order_lines", rows * (1 + repeat))


def test_chains_skip_other_dishes_and_count_an_order_once(spark):
    carts = {1: [1, 2, 3, 4], 2: [1, 9, 2, 1, 3, 4], 3: [1, 2], 4: [3, 2, 1], 5: [1, 2, 3]}
    found = {r.chain: (r.length, r.support, r.confidence) for r in demand.dish_chains(sequence_lines(order_lines(spark, carts))).collect()}
    assert found == {"1>2>3": (3, 3, 3 / 4), "1>2>4": (3, 2, 2 / 4), "1>3>4": (3, 2, 2 / 3), "2>3>4": (3, 2, 2 / 3),
                     "1>2>3>4": (4, 2, 2 / 3)}


def test_only_the_first_line_from_the_slate_on_is_credited(spark):
    lines = sequence_lines(order_lines(spark, {1: [5, 6, 5, 5], 2: [5, 6]}))
    shown = [(1, 5, 3, True), (1, 5, 2, True), (1, 6, 3, True), (2, 6, 2, True), (2, 5, 2, False), (3, 5, 2, True)]
    impressions = frame(spark, "impressions", [
        dict(interaction_id=i, order_id=o, recommended_item_id=item, snapshot_seq=seq, item_added=added)
        for i, (o, item, seq, added) in enumerate(shown)])
    found = {(r.order_id, r.item_id): (r.sequence_in_cart, r.price and float(r.price))
             for r in demand.credited_lines(impressions, lines).collect()}
    assert found == {(1, 5): (3, 50.0), (1, 6): (None, None), (2, 6): (2, 60.0), (3, 5): (None, None)}


def test_festival_dishes_rise_over_ordinary_days(spark):
    christmas = datetime(2025, 12, 25, 12)
    days = {1: christmas, 2: christmas.replace(day=31), 3: christmas, 4: NOON, 5: NOON, 6: None}
    orders = frame(spark, "food_orders", [dict(order_id=o, restaurant_id=7, ordered_at=t) for o, t in days.items()])
    lines = order_lines(spark, {1: [1, 2, 2], 2: [1, 2], 4: [1], 5: [1], 6: [2]})
    found = demand.festival_demand(orders, lines).collect()
    # Dish 1 is ordered less at Christmas than on ordinary days; the third order has no lines but counts.
    assert [tuple(r) for r in found] == [(7, "christmas", 1, 2, 2, pytest.approx(2 / 3), 0.0, 0.666666667)]


def test_carts_for_new_dishes(spark):
    menu = frame(spark, "menu_items", [
        dict(item_id=i, restaurant_id=7, category=c, is_new_item=new)
        for i, c, new in [(1, "main_course", False), (2, "beverage", False), (3, "beverage", False), (8, "beverage", True),
                          (9, "dessert", True)]])
    edges = spark.createDataFrame([(7, 1, 2, 0.5), (7, 1, 3, 0.5), (7, 3, 2, 0.2), (7, 8, 2, 1.0), (6, 2, 3, 1.0)],
                                  "restaurant_id long, item_a long, item_b long, confidence double")
    weights = spark.createDataFrame([(8, "cola", 1.0), (2, "cola", 0.6), (3, "cola", 0.6), (9, "cake", 1.0)],
                                    "item_id long, term string, weight double")
    priors = priors_table(spark, {"main_course": {"dessert": 0.4, "beverage": 0.9}, "beverage": {"dessert": 0.4}})
    found = [tuple(r) for r in demand.carts_for_new_dishes(menu, edges, weights, priors).orderBy("item_id", "rank").collect()]
    assert found == [(8, 1, 1, 0.3, "semantic", 2), (8, 2, 3, 0.12, "semantic", 2),
                     (9, 1, 1, 0.4, "category", None), (9, 2, 2, 0.4, "category", None), (9, 3, 3, 0.4, "category", None)]


@pytest.mark.parametrize("arrival", [["orders", "late", "early"], ["early", "late", "orders"], ["late", "orders", "early"]])
def test_features_do_not_depend_on_arrival(spark, arrival):
    """The line that entered the cart first comes last, between restarts, and turns the other one into an add-on."""
    lines = order_lines(spark, {1: [3, 4]})
    files = {"orders": ("food_orders", frame(spark, "food_orders", [
                 dict(order_id=1, user_id=5, restaurant_id=7, ordered_at=NOON, discount_amount=12.5),
                 dict(order_id=2, user_id=5, restaurant_id=7)])),
             "early": ("order_lines", lines.where("item_id = 3")), "late": ("order_lines", lines.where("item_id = 4"))}
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="features-")
    for table in ("food_orders", "order_lines"):
        os.makedirs(os.path.join(folder, f"{table}.parquet"))
    for name in arrival:
        table, rows = files[name]
        rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        found = stream_feature_refresh(spark, folder, out)
    # Order 1 is worth 30 + 40 - 12.5; order 2 has no lines and the least value of 50.
    assert {tuple(r) for r in found.collect()} == {
        ("user", 5, 2, 2, 1, 107.5, NOON), ("restaurant", 7, 2, 2, 1, 107.5, NOON),
        ("item", 3, 1, 1, 0, 30.0, NOON), ("item", 4, 1, 1, 1, 40.0, NOON + timedelta(minutes=1))}
