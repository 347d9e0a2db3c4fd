"""Hand-worked cases: expected values worked by hand from the published rules."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartwise.operators import carts, complements, metrics, ranking
from cartwise.plans import serving
from cartwise.sources import requests as req
from tests.fixtures import R1, frame, menu, requests


def edges_of(spark):
    return complements.complement_pairs(menu(spark), complements.priors_table(spark))


def test_complement_pairs_priors(spark):
    got = {(r.item_id_1, r.item_id_2): r.complementarity_score for r in edges_of(spark).collect()}
    expected = {
        (1, 2): 0.325, (1, 3): 0.24, (1, 4): 0.15, (1, 5): 0.11,
        (2, 1): 0.56, (2, 3): 0.16, (2, 5): 0.09,
        (3, 4): 0.105,
        (5, 1): 0.6, (5, 2): 0.25,
        (6, 3): 0.26, (6, 4): 0.12,
    }
    assert got == pytest.approx(expected)


def test_complement_pairs_keep_at_most_three_targets_per_category(spark):
    rows = [dict(item_id=1, restaurant_id=7, item_name="m", category="main_course", price=1.0,
                 popularity_score=0.5)]
    rows += [dict(item_id=10 + i, restaurant_id=7, item_name="s", category="side", price=1.0,
                  popularity_score=0.1 * i) for i in range(5)]
    m = frame(spark, "menu_items", rows)
    e = complements.complement_pairs(m, complements.priors_table(spark)).filter(F.col("item_id_1") == 1)
    assert sorted(r.item_id_2 for r in e.collect()) == [12, 13, 14]


def test_cart_snapshots(spark):
    lines = frame(spark, "order_lines", [
        dict(order_item_id=11, order_id=1, item_id=1, item_price=300.0, item_category="main_course",
             added_at=__import__("datetime").datetime(2025, 1, 1, 12, 0)),
        dict(order_item_id=12, order_id=1, item_id=3, item_price=80.0, item_category="beverage",
             added_at=__import__("datetime").datetime(2025, 1, 1, 12, 1)),
        dict(order_item_id=12, order_id=1, item_id=3, item_price=80.0, item_category="beverage",
             added_at=__import__("datetime").datetime(2025, 1, 1, 12, 1)),
        dict(order_item_id=13, order_id=1, item_id=4, item_price=90.0, item_category="dessert",
             added_at=__import__("datetime").datetime(2025, 1, 1, 12, 2)),
    ])
    snaps = carts.cart_snapshots(carts.sequence_lines(lines)).orderBy("sequence").collect()
    assert [(s.cart_item_count, s.cart_total_value, s.meal_completeness_score, s.next_item_added)
            for s in snaps] == [(0, 0.0, 0.0, 1), (1, 300.0, 0.4, 3), (2, 380.0, 0.6, 4)]


def _valid(spark, bodies):
    return req.valid_requests(req.parse_requests(requests(spark, bodies)))


def test_cart_state_counts_unknown_items_and_ignores_quantity(spark):
    v = _valid(spark, [(1, '{"user_id": 5, "restaurant_id": %d, "cart_items": '
                           '[{"item_id": 1, "quantity": 2}, {"item_id": 999}]}' % R1)])
    s = carts.cart_state(v, menu(spark)).first()
    assert (s.cart_item_count, s.cart_value, s.meal_completeness) == (2, 300.0, 0.4)
    assert s.cart_categories == ["main_course"]


def test_request_parse_reasons(spark):
    # made-up request bodies for the test, including broken ones
    bodies = [
        (1, '{"user_id": 5, "restaurant_id": 7, "cart_items": [{"item_id": 3}, {"item_id": "x"}, {"item_id": 4}]}'),
        (2, '{"user_id": "guest-1", "restaurant_id": 7}'),
        (3, '{"restaurant_id": 7}'),
        (4, '{"user_id": 5, "restaurant_id": 7, "cart_items": '),
        (5, '{"user_id": 5, "restaurant_id": 7}'),
    ]
    parsed = req.parse_requests(requests(spark, bodies))
    reasons = {r.request_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "non_integer_user_id", 3: "missing_user_id", 4: "malformed_json", 5: None}
    rows = req.request_rows(req.valid_requests(parsed)).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.position, r.item_id, r.quantity) for r in rows] == [
        (1, 1, 3, 1), (1, 3, 4, 1), (5, 0, None, None)]


def test_recommend_fallback_scores(spark):
    v = _valid(spark, [(1, '{"user_id": 5, "restaurant_id": %d, "cart_items": [{"item_id": 1}]}' % R1)])
    m = menu(spark)
    from cartwise.operators import candidates as cand

    index = complements.complement_index(edges_of(spark), 30)
    c = cand.generate_candidates(v, carts.cart_state(v, m), req.cart_lines(v), m, cand.index_with_items(index, m))
    scored = c.withColumn("score", ranking.fallback_score(F.col("boost"), F.col("popularity_score"),
                                                          F.col("is_bestseller")))
    got = {r.item_id: r.score for r in scored.collect()}
    assert got == pytest.approx({2: 0.3125, 3: 0.24, 4: 0.165, 5: 0.115, 6: 0.03})


def test_rerank_category_examples(spark):
    rows = [(1, 10, "side", 0.9), (1, 11, "side", 0.8), (1, 12, "beverage", 0.6), (1, 13, "dessert", 0.5)]
    df = spark.createDataFrame(rows, "request_id bigint, item_id bigint, category string, score double")
    ranked = ranking.rank_candidates(df)
    k3 = ranking.rerank_category(ranked, k=3).orderBy("final_rank").collect()
    k4 = ranking.rerank_category(ranked, k=4).orderBy("final_rank").collect()
    assert [r.item_id for r in k3] == [10, 12, 11]
    assert [r.item_id for r in k4] == [10, 11, 12, 13]


def greedy_category(items, lam, k):
    """Plain greedy loop used as the reference for the windowed re-rank."""
    items = sorted(items, key=lambda x: (-x[2], x[0]))
    if len(items) <= k:
        return [i[0] for i in items]
    picked, seen = [items[0]], {items[0][1]}
    rest = items[1:]
    while rest and len(picked) < k:
        best = max(rest, key=lambda x: (lam * x[2] + (1 - lam) * (0.5 if x[1] not in seen else 0.0), x[2], -x[0]))
        picked.append(best)
        seen.add(best[1])
        rest.remove(best)
    return [p[0] for p in picked]


def test_rerank_category_equals_greedy_loop(spark):
    import random

    rnd = random.Random(7)
    rows, expected = [], {}
    for rid in range(60):
        n = rnd.randint(1, 25)
        items = [(rid * 100 + i, rnd.choice(["a", "b", "c", "d", None]), rnd.choice([0.1, 0.2, 0.5, rnd.random()]))
                 for i in range(n)]
        rows += [(rid, i, c, s) for i, c, s in items]
        expected[rid] = greedy_category(items, 0.7, 10)
    df = spark.createDataFrame(rows, "request_id bigint, item_id bigint, category string, score double")
    out = ranking.rerank_category(ranking.rank_candidates(df)).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.request_id, r.final_rank)):
        got.setdefault(r.request_id, []).append(r.item_id)
    assert got == expected


def test_rule_score_cart_of_one_main_course(spark):
    v = _valid(spark, [(1, '{"user_id": 5, "restaurant_id": %d, "cart_items": [{"item_id": 1}]}' % R1)])
    m = menu(spark)
    state = carts.cart_state(v, m).withColumn("cart_entry_categories", F.array(F.lit("main_course")))
    c = v.select("request_id", "user_id", "restaurant_id").join(
        m.select("item_id", "restaurant_id", "category", "price", "is_bestseller", "is_veg"), "restaurant_id")
    got = {r.item_id: r.rule_score for r in ranking.rule_score(c, state).collect()}
    assert got[2] == pytest.approx(0.85)
    assert got[3] == pytest.approx(0.85)
    assert got[4] == pytest.approx(0.6)
    assert got[5] == pytest.approx(0.25)
    assert got[6] == pytest.approx(0.0)


def test_request_context_example(spark):
    v = _valid(spark, [(1, '{"user_id": 5, "restaurant_id": 7, "context": '
                           '{"timestamp": "2025-12-01T13:30:00+05:30", "city": "Mumbai"}}')])
    r = serving.request_context_frame(v).first()
    assert (r.weekday, r.meal_time_enc, r.is_peak_hour, r.is_weekend, r.city_tier_enc) == (0, 1, 1, 0, 2)
    assert r.hour_sin == pytest.approx(-0.2588, abs=1e-4)
    assert r.hour_cos == pytest.approx(-0.9659, abs=1e-4)
    assert r.used_fallback_time is False


def test_position_bias_values(spark):
    from cartwise.operators import features

    imp = frame(spark, "impressions", [dict(interaction_id=i, recommendation_position=p, item_added=a)
                                       for i, p, a in [(1, 1, True), (2, 10, False), (3, None, None)]])
    got = {r.interaction_id: (round(r.position_bias, 4), r.label) for r in features.position_bias(imp).collect()}
    assert got == {1: (1.4427, 1), 2: (0.4170, 0), 3: (0.5581, 0)}


def test_temporal_split_cutoffs(spark):
    import datetime as dt

    from cartwise.operators import features

    orders = frame(spark, "food_orders", [
        dict(order_id=i, ordered_at=t) for i, t in [
            (1, dt.datetime(2024, 1, 1, 10)), (2, dt.datetime(2025, 12, 31, 10)),
            (3, dt.datetime(2025, 8, 6, 10)), (4, dt.datetime(2025, 8, 7, 10)),
            (5, dt.datetime(2025, 10, 18, 10)), (6, dt.datetime(2025, 10, 19, 10)), (7, None)]])
    got = {r.order_id: r.split for r in features.temporal_split(orders).collect()}
    assert got == {1: "train", 2: "test", 3: "train", 4: "validation", 5: "validation", 6: "test"}


SIX = [(1, 0.9, 1), (2, 0.8, 0), (3, 0.8, 1), (4, 0.4, 0), (5, 0.3, 1), (6, 0.1, 0)]


def test_evaluate_model_example(spark):
    df = spark.createDataFrame(SIX, "interaction_id bigint, score double, label int")
    r = metrics.evaluate(df).first()
    assert (r.auc, r.ap, r.p_at_5, r.p_at_10, r.r_at_10, r.mrr, r.ndcg_at_10) == (
        0.7222, 0.7556, 0.6, 0.5, 1.0, 1.0, 0.8855)


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    tot = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_bucketed_auc_equals_pair_counting(spark):
    import random

    rnd = random.Random(3)
    rows = [(i, round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "interaction_id bigint, score double, label int")
    got = metrics.auc_ap(df, buckets=16).first().auc
    assert got == pytest.approx(brute_auc([(s, y) for _, s, y in rows]), abs=1e-12)
    binned = metrics.binned_auc(df).first().auc
    assert abs(binned - got) < 1e-3


def test_slate_metrics_small(spark):
    rows = [(1, 1, 0.9, 0), (2, 1, 0.5, 1), (3, 2, 0.4, 0)]
    df = spark.createDataFrame(rows, "interaction_id bigint, slate int, score double, label int")
    m = {r.slate: r for r in metrics.slate_metrics(df, ["slate"]).collect()}
    assert m[1].precision == 0.5 and m[1].recall == 1.0 and m[1].rr == 0.5
    assert m[1].ndcg == pytest.approx((1 / math.log2(3)) / (1.0 + 1e-9))
    assert m[2].precision == 0.0 and m[2].ndcg == 0.0 and m[2].rr == 0.0


def test_request_bodies_are_read_strictly(spark):
    """Made-up bodies: a bad cart entry keeps its place, and only one plain JSON object is valid."""
    from cartwise.sources.requests import parse_requests

    ids = '"user_id": 1, "restaurant_id": 2'
    bodies = ["{%s, \"cart_items\": [5, {\"item_id\": 7}, null, {\"item_id\": \"x\"}, {\"item_id\": 8, \"quantity\": 3}]}" % ids,
              "{'user_id': 1, 'restaurant_id': 2}", "{%s} tail" % ids, "{%s}, {}" % ids, "[1]", "{%s, \"cart_items\": null}" % ids,
              "{%s" % ids, None]
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp_ntz, body string")
    got = {r.request_id: r for r in parse_requests(rows).collect()}
    assert [(e.position, e.item_id, e.quantity) for e in got[0].cart] == [(2, 7, 1), (5, 8, 3)]
    assert [i for i in got if got[i].reason is None] == [0, 5]


def test_a_time_needs_a_full_date_and_time(spark):
    from cartwise.functions.calendar import parse_local_time

    texts = ["2025", "2025-03-04", "2025-03-04T05:06", "2025-03-04T05:06:07+05:30", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_local_time("t").alias("t")).collect()
    assert [r.t is not None for r in rows] == [False, False, True, True, False, False]


def test_auc_of_billions_of_rows_does_not_overflow(spark):
    from cartwise.operators.metrics import auc_from_counts

    counts = spark.createDataFrame([(0.9, 6_000_000_000, 1_000_000_000), (0.1, 1_000_000_000, 6_000_000_000)], "_s double, _p long, _n long")
    r = auc_from_counts(counts).first()
    assert abs(r.auc - (36 + 6 / 2 + 6 / 2) / 49) < 1e-9


def test_small_menus_give_short_slates(spark):
    """The next item may be missing from the menu; the slate then still has no more items than the menu."""
    from cartwise.operators.sampling import negative_slates

    menu = spark.createDataFrame([(1, i) for i in range(5)], "restaurant_id long, item_id long")
    snapshots = spark.createDataFrame([(10, 1, 2, 1, 99), (11, 1, 2, 1, 3)],
                                      "order_id long, restaurant_id long, sequence int, cart_item_count int, next_item_added long")
    counts = negative_slates(snapshots, menu).groupBy("order_id").count().collect()
    assert {r.order_id: r["count"] for r in counts} == {10: 5, 11: 5}


def test_lines_seen_by_an_impression_are_not_shuffled(spark):
    lines = frame(spark, "order_lines", [
        dict(order_item_id=i, order_id=1, item_id=i, restaurant_id=R1, user_id=1, item_price=10.0, item_category=c,
             added_at=datetime(2025, 12, 1, 12, i)) for i, c in ((1, "main_course"), (2, "side"), (6, "combo"))])
    shown = frame(spark, "impressions", [
        dict(interaction_id=n, order_id=1, snapshot_seq=seq, recommended_item_id=item)
        for n, seq, item in ((1, 1, 3), (2, 3, 3), (3, 4, 6))])
    got = complements.item_cart_interaction(shown, carts.sequence_lines(lines), edges_of(spark), menu(spark))
    assert {r.interaction_id: (r.n_complement_matches, r.avg_complementarity, r.max_complementarity, r.is_in_cart)
            for r in got.collect()} == {1: (0, 0.0, 0.0, 0), 2: (2, 0.2, 0.24, 0), 3: (0, 0.0, 0.0, 1)}
    plan = got._jdf.queryExecution().sparkPlan().toString()
    keys = re.findall(r"Join \[([^]]*)\]", plan)
    assert keys and not [k for k in keys if "cart_item" in k and "cand" in k]
