"""Hand-worked cases of the monitoring jobs and of new restaurants' recommendations (all rows made up for the tests)."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartwise.operators.carts import sequence_lines
from cartwise.operators.drift import quantile_boundaries, stability_index
from cartwise.plans import monitoring, new_restaurants
from cartwise.plans.features import FeatureInputs
from fixtures import frame

NOON = datetime(2026, 3, 1, 12)


def test_carts_become_orders_within_thirty_minutes(spark):
    half = timedelta(minutes=30)
    cases = [  # cart, order's delay after the last event, ordered
        (1, timedelta(0), True), (2, half, True), (3, half + timedelta(microseconds=1), False),
        (4, timedelta(microseconds=-1), False), (5, None, False)]
    events, orders = [], []
    for cart, delay, _ in cases:
        base = dict(cart_id=cart, user_id=cart, restaurant_id=7, item_id=1, quantity=1)
        events += [dict(base, event_id=10 * cart + k, seq=k + 1, event_time=NOON - timedelta(minutes=5 * (1 - k)), ingested_at=NOON)
                   for k in (0, 1)]
        events.append(dict(events[-1], ingested_at=NOON + half))
        if delay is not None:
            orders.append(dict(order_id=cart, user_id=cart, restaurant_id=7, ordered_at=NOON + delay))
    orders += [dict(order_id=90, user_id=5, restaurant_id=8, ordered_at=NOON), dict(order_id=91, user_id=5, restaurant_id=7)]
    found = monitoring.converted_carts(frame(spark, "cart_events", events), frame(spark, "food_orders", orders)).collect()
    assert {r.cart_id: r.ordered for r in found} == {cart: ordered for cart, _, ordered in cases}
    assert {r["at"] for r in found} == {NOON}


def test_slates_of_the_week_before(spark):
    week = timedelta(hours=168)
    times = [NOON, NOON, NOON + week, NOON + week + timedelta(microseconds=1), NOON + timedelta(hours=1)]
    rows = [dict(interaction_id=i, order_id=i, snapshot_seq=2, user_id=1, restaurant_id=1, shown_at=t, item_clicked=i == 0)
            for i, t in enumerate(times)]
    rows += [dict(rows[0], interaction_id=9, shown_at=NOON + timedelta(minutes=1)), dict(rows[0], interaction_id=10, user_id=2)]
    found = {(r.user_id, r.order_id): (r.earlier_slates, r.impressions, r.clicks)
             for r in monitoring.earlier_slates(frame(spark, "impressions", rows)).collect()}
    # The third slate still sees the first two, which are exactly a week old; the fourth no longer does.
    assert found == {(1, 0): (0, 2, 2), (1, 1): (0, 1, 0), (1, 4): (2, 1, 0), (1, 2): (3, 1, 0), (1, 3): (2, 1, 0), (2, 0): (0, 1, 1)}


def test_quantile_boundaries_are_exact(spark):
    counts = {"a": Counter(x * x % 977 for x in range(3000)), "b": Counter({5.0: 3}), "c": Counter({1.0: 9, 2.0: 1})}
    rows = [(f, float(v), n) for f, c in counts.items() for v, n in c.items()]
    found = dict(quantile_boundaries(spark.createDataFrame(rows, "feature string, value double, n long")).collect())
    for feature, counted in counts.items():
        every = sorted(counted.elements())
        assert found[feature] == [every[-(-i * len(every) // 10) - 1] for i in range(1, 10)], feature


def test_stability_index_by_hand(spark):
    old = spark.createDataFrame([("x", "a", 3), ("x", None, 1)], "feature string, bin string, n long")
    new = spark.createDataFrame([("x", 1, "a", 1), ("x", 1, "b", 1), ("x", 2, "a", 30), ("x", 2, None, 10)],
                                "feature string, month int, bin string, n long")
    found = {r.month: (r.n_rows, r.psi) for r in stability_index(old, new, "month").collect()}
    shares = [(0.75, 0.5), (0.25, 1e-4), (1e-4, 0.5)]
    assert found[1] == (2, pytest.approx(sum((q - p) * math.log(q / p) for p, q in shares)))
    assert found[2] == (40, pytest.approx(0))


def test_a_planted_difference_is_counted(spark, sf001, monkeypatch):
    before = {r.feature: r for r in monitoring.serving_skew(spark, sf001).collect()}
    assert before["cart_item_count"].differing == 0 and before["cart_item_count"].compared > 1000

    class Inputs(FeatureInputs):
        """The folder's tables, with slates logged half a day later and drinks called desserts on the menu."""

        def __init__(self, *args, **options):
            super().__init__(*args, **options)
            self.t._cache["impressions"] = self.t.impressions.withColumn("shown_at", F.expr("shown_at + interval 12 hours"))
            self.t._cache["menu_items"] = self.t.menu_items.replace({"beverage": "dessert"}, subset=["category"])

    monkeypatch.setattr(monitoring, "FeatureInputs", Inputs)
    after = {r.feature: r for r in monitoring.serving_skew(spark, sf001).collect()}
    assert after["hour"].differing == after["hour"].compared == before["hour"].compared
    assert after["has_beverage"].differing > before["has_beverage"].differing
    assert after["cart_value"].differing == before["cart_value"].differing


def test_new_restaurants_borrow_from_their_cuisine(spark):
    restaurants = frame(spark, "restaurants", [
        dict(restaurant_id=1, cuisine_type="Thai", age_days=900), dict(restaurant_id=2, cuisine_type=None, age_days=None),
        dict(restaurant_id=11, cuisine_type="Thai", age_days=5), dict(restaurant_id=12, cuisine_type="Greek", age_days=5),
        dict(restaurant_id=13, cuisine_type=None, age_days=89)])
    orders = {1: [("main", "side"), ("main", "side"), ("main", "drink"), ("main", None, "drink")], 2: [("main", "drink", "drink")] * 2}
    lines = [dict(order_item_id=1000 * r + 10 * o + k, order_id=100 * r + o, item_id=1, restaurant_id=r, item_category=c,
                  added_at=NOON + timedelta(minutes=k))
             for r, own in orders.items() for o, cart in enumerate(own) for k, c in enumerate(cart)]
    menu = frame(spark, "menu_items", [
        dict(item_id=10 * r + k, restaurant_id=r, category=c, popularity_score=p)
        for r in (11, 12, 13) for k, (c, p) in enumerate([("main", 0.5), ("side", 0.9), ("drink", 0.9), ("drink", 0.9), ("side", None)])])
    established = restaurants.where("restaurant_id < 10")
    transitions = new_restaurants.category_transitions(sequence_lines(frame(spark, "order_lines", lines)), established)
    found = new_restaurants.borrowed_recommendations(restaurants.where("restaurant_id > 10"), menu, transitions).collect()
    lists = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault((r.restaurant_id, r.cart_category), []).append((r.item_id, r.score))
    # Thai: after a main two sides and one drink.  Elsewhere: two sides and three drinks, and drinks after drinks.
    assert lists == {
        (11, "main"): [(111, 0.6), (112, 0.3), (113, 0.3)], (11, "drink"): [(112, 0.9), (113, 0.9)],
        (12, "main"): [(122, 0.54), (123, 0.54), (121, 0.36)], (12, "drink"): [(122, 0.9), (123, 0.9)],
        (13, "main"): [(132, 0.54), (133, 0.54), (131, 0.36)], (13, "drink"): [(132, 0.9), (133, 0.9)]}
