"""Law and brute-force checks for jobs whose output is not fixed row by row."""

import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cartwise.plans import maintenance, serving
from cartwise.sources.tables import TABLES


def brute_tfidf(rows, size=500):
    """TF-IDF by its definition (tokens, bigrams, 500-term vocabulary, smoothed idf, L2 norm), in plain Python."""
    pat = re.compile(r"[^\W]{2,}", re.UNICODE)
    docs = {}
    for r in rows:
        toks = [t for t in pat.findall(r.text.lower())]
        toks = [t for t in toks if re.fullmatch(r"[\w]{2,}", t)]
        docs[r.item_id] = Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])])
    total, df = Counter(), Counter()
    for c in docs.values():
        total.update(c)
        df.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t.encode()))[:size]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    out = {}
    for i, c in docs.items():
        w = {t: c[t] * idf[t] for t in vocab if t in c}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[i] = {t: v / norm for t, v in w.items()} if norm else {}
    return out


def greedy_mmr(rows, vecs, lam=0.7, k=10):
    """Plain MMR loop used as the reference."""
    rows = sorted(rows, key=lambda r: r[1])

    def cos(a, b):
        va, vb = vecs.get(a), vecs.get(b)
        na = math.sqrt(sum(v * v for v in va.values())) if va else 0
        nb = math.sqrt(sum(v * v for v in vb.values())) if vb else 0
        if na < 1e-8 or nb < 1e-8:
            return 0.0
        return sum(v * vb.get(t, 0.0) for t, v in va.items()) / (na * nb)

    picked = [rows[0]]
    rest = rows[1:]
    while rest and len(picked) < k:
        def val(r):
            if r[0] in vecs:
                s = max(cos(r[0], p[0]) for p in picked if p[0] in vecs) if any(p[0] in vecs for p in picked) else 0.0
            else:
                s = 0.7 if r[2] == picked[-1][2] else 0.2
            return lam * r[3] - (1 - lam) * s
        best = max(rest, key=lambda r: (val(r), -r[1]))
        picked.append(best)
        rest.remove(best)
    return [p[0] for p in picked]


def test_explore_tops_up_to_n(spark, sf001):
    s, n = serving.ServingInputs(spark, sf001), 150
    menus, proposed, explored = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in s.menu.select("restaurant_id", "item_id").collect():
        menus[r.restaurant_id].add(r.item_id)
    for r in s.candidates(n=n).collect():
        (explored if r.source == "explore" else proposed)[r.request_id].add(r.item_id)
    for r in s.valid().collect():
        rest = menus[r.restaurant_id] - {x.item_id for x in r.cart} - proposed[r.request_id]
        assert explored[r.request_id] <= rest
        assert len(explored[r.request_id]) == min(max(n - len(proposed[r.request_id]), 0), len(rest))


def test_negative_slates_laws(spark, sf001):
    rows = maintenance.negative_slates(spark, sf001).collect()
    slates = defaultdict(list)
    for r in rows:
        slates[(r.order_id, r.sequence)].append(r)
    for key, rs in slates.items():
        assert sum(r.is_positive_label for r in rs) == 1
        assert len({r.item_id for r in rs}) == len(rs)
        assert sorted(r.position for r in rs) == list(range(1, len(rs) + 1))
        assert len(rs) <= 10


def test_load_raw_tables_laws(spark, sf001):
    out = {r.table_name: r for r in maintenance.load_raw_tables(spark, sf001, tempfile.mkdtemp()).collect()}
    assert set(out) == set(TABLES)
    for name, r in out.items():
        assert r.rows_written <= r.rows_read
        if name in ("users", "restaurants", "menu_items", "food_orders", "segment_baselines"):
            assert r.rows_written == r.rows_read


def test_load_raw_tables_rejects_mistyped_column(spark, sf001):
    from cartwise.sources.tables import SchemaMismatch, read_table

    bad = tempfile.mkdtemp()
    spark.read.parquet(os.path.join(sf001, "users.parquet")).withColumn(
        "total_orders", F.col("total_orders").cast("string")).write.parquet(os.path.join(bad, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "users")


def test_normal_cdf_accuracy(spark):
    from statistics import NormalDist

    from cartwise.functions.columns import norm_cdf

    xs = [x / 10 for x in range(-60, 61)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", norm_cdf(F.col("x")).alias("p")).collect():
        assert r.p == pytest.approx(NormalDist().cdf(r.x), abs=1e-7)


def test_csv_tables_read_like_parquet(spark, sf001):
    from cartwise.sources.tables import read_table

    d = tempfile.mkdtemp(prefix="csv-")
    src = read_table(spark, sf001, "food_orders")
    (src.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(d, "food_orders.csv")))
    back = read_table(spark, d, "food_orders", fmt="csv")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_recommend_falls_back_without_saved_model(spark, sf001):
    plain = serving.recommend(spark, sf001, out_dir=tempfile.mkdtemp())
    missing = serving.recommend(spark, sf001, model_path=tempfile.mkdtemp(), out_dir=tempfile.mkdtemp())
    cols = plain.columns
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, missing.select(*cols).collect()))


def test_training_set_keeps_every_impression_once(spark, sf001):
    from cartwise.plans.training import TrainingSet

    rows = TrainingSet(spark, sf001).build().all_rows()
    imps = spark.read.parquet(os.path.join(sf001, "impressions.parquet")).select("interaction_id").distinct()
    assert rows.count() == rows.select("interaction_id").distinct().count() == imps.count()
    splits = {r.split for r in rows.select("split").distinct().collect()}
    assert splits <= {"train", "validation", "test", "excluded"}


def test_strict_filters_only_remove_rows(spark, sf001):
    base = serving.ServingInputs(spark, sf001).scored()
    strict = serving.ServingInputs(spark, sf001, strict_diet=True, strict_availability=True).scored()
    keys = lambda df: {(r.request_id, r.item_id) for r in df.select("request_id", "item_id").collect()}
    kept = keys(strict)
    assert kept <= keys(base) and len(kept) < len(keys(base))
    menu = {r.item_id: r for r in spark.read.parquet(os.path.join(sf001, "menu_items.parquet")).collect()}
    assert all(menu[i].availability is not None for _, i in kept)


def test_recommend_laws(spark, sf01):
    recs = serving.recommend(spark, sf01, out_dir=tempfile.mkdtemp()).collect()
    carts = {r.request_id: {e.item_id for e in r.cart} for r in serving.ServingInputs(spark, sf01).valid().collect()}
    by_req = defaultdict(list)
    for r in recs:
        by_req[r.request_id].append(r)
    for rid, rows in by_req.items():
        items = [r.item_id for r in rows]
        assert len(items) == len(set(items)) <= 10
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        assert not set(items) & carts[rid]
        assert len({r.strategy for r in rows}) == 1


@pytest.mark.parametrize("job", ["cart_snapshots", "candidates", "item_cart_interaction"])
def test_partitioning_does_not_change_results(spark, sf001, job):
    from cartwise.plans import features as fp

    fn = {"cart_snapshots": fp.cart_snapshots, "item_cart_interaction": fp.item_cart_interaction,
          "candidates": serving.candidates}[job]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = fn(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = fn(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_size_shuffles_scales_with_input(spark):
    from cartwise.session import size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = size_shuffles(spark, 10)
        big = size_shuffles(spark, 100 * 1024 ** 4)
        assert small == spark.sparkContext.defaultParallelism
        assert big == 3 * 100 * 1024 ** 4 // (128 * 1024 ** 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
