"""Streams equal their batch counterparts across a stop and restart, in order of arrival and in reverse."""

import json
import os
import tempfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.plans import serving
from cartwise.sources.tables import TABLES
from cartwise.streaming import live_carts
from tests.fixtures import menu


def staged_folder(spark, src, split_table, parts):
    """A copy of ``src`` where ``split_table`` is a folder of ``parts`` files in arrival order."""
    d = tempfile.mkdtemp(prefix="stream-")
    for t in TABLES:
        if t != split_table:
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    df = spark.read.parquet(os.path.join(src, f"{split_table}.parquet"))
    order_col = {"rec_requests": "received_at", "cart_events": "ingested_at", "impressions": "logged_at"}[split_table]
    staged = os.path.join(tempfile.mkdtemp(prefix="staged-"), "all")
    df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, df.columns[0]))).write.partitionBy(
        "_part").parquet(staged)
    target = os.path.join(d, f"{split_table}.parquet")
    os.makedirs(target)
    return d, staged, target


def move_parts(staged, target, parts):
    for p in parts:
        src_dir = os.path.join(staged, f"_part={p}")
        for f in sorted(os.listdir(src_dir)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_dir, f), os.path.join(target, f"p{p:03d}-{f}"))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def brute_cart_state(events, menu):
    """Final cart state from events, in plain Python."""
    seen = defaultdict(dict)
    for e in sorted(events, key=lambda e: (e.ingested_at, e.event_id)):
        seen[e.cart_id].setdefault(e.seq, e)
    out = {}
    for cart, by_seq in seen.items():
        n = 0
        while n + 1 in by_seq:
            n += 1
        if n == 0:
            continue
        prefix = [by_seq[s] for s in range(1, n + 1)]
        cats = {menu[e.item_id][1] for e in prefix if e.item_id in menu}
        value = sum((Decimal(repr(menu[e.item_id][0])) for e in prefix if e.item_id in menu), Decimal(0))
        w = {"main_course": 0.4, "beverage": 0.2, "dessert": 0.15, "starter": 0.15, "bread": 0.10}
        out[cart] = (n, float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)),
                     round(sum(v for k, v in w.items() if k in cats), 4), prefix[-1].event_time)
    return out


def cart_prefixes(events):
    """(cart, size, user, restaurant, items) for every line up to a cart's first gap, in plain Python."""
    once, by_cart = {}, defaultdict(dict)
    for e in sorted(events, key=lambda e: e.ingested_at):
        once.setdefault(e.event_id, e)
    for e in sorted(once.values(), key=lambda e: e.event_id):
        by_cart[e.cart_id].setdefault(e.seq, e)
    for cart, lines in by_cart.items():
        items = []
        while len(items) + 1 in lines:
            e = lines[len(items) + 1]
            items.append(e.item_id)
            yield cart, len(items), e.user_id, e.restaurant_id, list(items)


@pytest.mark.parametrize("first, second", [([1, 2], [3]), ([3], [2, 1])])
def test_live_carts_get_the_lists_of_the_batch_job(spark, sf001, first, second):
    d, staged, target = staged_folder(spark, sf001, "cart_events", 3)
    out = tempfile.mkdtemp(prefix="slive-")
    move_parts(staged, target, first)
    live_carts.live_cart_recommend(spark, d, out_dir=out, max_files=1)
    move_parts(staged, target, second)
    got = live_carts.live_cart_recommend(spark, d, out_dir=out, max_files=1)
    carts = list(cart_prefixes(spark.read.parquet(os.path.join(sf001, "cart_events.parquet")).collect()))
    bodies = [(f"{cart}:{size}", json.dumps({"user_id": user, "restaurant_id": restaurant,
                                             "cart_items": [{"item_id": i} for i in items]}))
              for cart, size, user, restaurant, items in carts]
    requests = spark.createDataFrame(bodies, "request_id string, body string").withColumn(
        "received_at", F.lit("2026-01-01 12:00:00").cast("timestamp_ntz"))
    s = serving.ServingInputs(spark, sf001, requests=requests)
    want = serving.recommend_frame(s, s.scored())
    cols = [c for c in want.columns if c != "request_id"]
    assert rows(got.withColumn("request_id", F.concat_ws(":", "cart_id", "cart_size")), ["request_id", *cols]) == rows(
        want, ["request_id", *cols])
    owners = {(cart, size): (user, restaurant) for cart, size, user, restaurant, _ in carts}
    assert all(owners[r.cart_id, r.cart_size] == (r.user_id, r.restaurant_id) for r in got.collect())
