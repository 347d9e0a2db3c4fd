"""Quality scores, ranked search and vector codes against plain versions of their results.

All texts and vectors built here are made up for the tests.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cartwise.llm import jobs, lexical_search, preference, vector_codes


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, queries, k):
    """(query, rank, document, score) by the definition of the score, every document for every query."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, length = len(counted), sum(size for _, _, size in counted)
    holders = Counter(term for _, c, _ in counted for term in c)
    found = []
    for query, text in queries:
        wanted, scores = Counter(terms(text)), []
        for i, c, size in counted:
            m = 75 + 25 * size * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in wanted.items() if c[t])
            if score:
                scores.append((-score, i is None, i))
        found += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, x) for x in r])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_of_the_benchmark_equals_a_plain_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    want = plain_search(table(spark, folder, "documents").select("doc_id", "text").collect(),
                        table(spark, folder, "benchmark").select("item_id", "text").collect(), 20)
    found = jobs.rank_for_benchmark(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(found.collect()) == in_order(want)


def test_search_of_odd_rows(spark):
    texts = ["red fox", "Red red hen", "red fox", "", None, "ÉTÉ été", "the " * 3000 + "fox", "12 red-fox", "?!", "the hen"]
    docs = [(i, text, 0) for i, text in enumerate(texts)] + [(None, "red fox", 1), (3, "fox the", 2), (0, "red fox", 0)]
    queries = [(1, "fox RED fox"), (2, None), (3, "absent"), (4, "été"), (None, "the hen"), (1, "12")]
    rows = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (2, 20):
        found = lexical_search.search_documents(rows, asked, k).collect()
        assert in_order(found) == in_order(plain_search([d[:2] for d in docs], queries, k))
    assert lexical_search.search_documents(rows.limit(0), asked).count() == 0
    assert lexical_search.search_documents(rows, asked.limit(0)).count() == 0


def test_few_accumulators_give_the_same_best_documents():
    rng = np.random.default_rng(2)
    skipped = 0
    for _ in range(200):
        size, held = 300, rng.random((12, 300)) < np.linspace(0.01, 0.9, 12)[:, None]
        term, document = np.nonzero(held)
        gain = rng.integers(1, 5, len(term)) * np.linspace(90, 1, 12).astype(int)[term]
        times = rng.integers(1, 3, 12)
        exact = np.zeros(size, np.int64)
        np.add.at(exact, document, gain * times[term])
        found, scores = lexical_search.BlockIndex(document, term, gain, size).search(np.arange(12), times, 5, 1)
        assert (exact[found] == scores).all()
        assert set(np.flatnonzero(exact >= np.sort(exact)[-5])) <= set(found)
        skipped += np.count_nonzero(exact) - len(found)
    assert skipped > 0


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks in Python's integers, every entry compared with every part."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else entry
                        for k, entry in enumerate(book)]
    found = [[nearest(part, book) for part, book in zip(v, books)] for v in cut]
    errors = Counter()
    for (_, _, label), each in zip(kept, found):
        errors[label] += sum(d for d, _ in each)
    return {i: ("".join(f"{k:02x}" for _, k in each), sum(d for d, _ in each), errors[label])
            for (i, _, label), each in zip(kept, found)}, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_equal_plain_ones(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()
    want, books = plain_codes(rows, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = jobs.compress_embeddings(spark, folder).collect()
    assert len(found) == len(want)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_nearest_entries_of_ties_and_far_parts():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5):
        parts, entries = rng.integers(-6, 7, (400, size)), rng.integers(-6, 7, (30, size))
        entries[20:] = entries[:10]
        parts[0] = 10**6
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        index, best = vector_codes.nearest_entries(parts, entries)
        assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0, 2.0], "a"), (2, [0.5, None, 2.0], "a"), (3, [nan, 1.0, 2.0], "a"), (4, [inf, 1.0, 2.0], None), (5, None, "a"),
            (6, [], "b"), (7, [1.0, 2.0], "b"), (8, [1e30, -1e30, 0.0], None), (8, [1e30, -1e30, 0.0], None), (None, [0.0, 0.0, 0.0], None)]
    vectors = vector_codes.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    found = vector_codes.encode_vectors(vectors, vector_codes.train_codebooks(vectors, parts=2, entries=4)).collect()
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in found) == [
        ("1", "0000", 0, 0), ("8", "0101", 0, 0), ("8", "0101", 0, 0), ("None", "0301", 0, 0)]
    none = vector_codes.usable_vectors(vectors.limit(0))
    assert vector_codes.encode_vectors(none, vector_codes.train_codebooks(none)).count() == 0


def test_quality_of_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in table(spark, sf01, "labels").collect()}
    found = jobs.score_documents(spark, sf01).collect()
    assert len(found) == table(spark, sf01, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    judged = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(judged) > 0.97


def test_quality_without_texts_or_labels(spark):
    docs = spark.createDataFrame([(1, "Good words, well set.", 1), (2, "!!! *** !!!", 2), (3, None, 3), (4, "", 4), (4, "", 4), (None, "x", 5),
                                  (5, "More good words " * 20_000, 6)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (5, 1), (9, 0)], "doc_id long, quality int")
    model = preference.fit_preferences(docs, labels, "quality")
    found = preference.score_quality(docs, model)
    scores = {r.doc_id: r for r in found.collect()}
    assert found.count() == 7 and scores[1].good and scores[5].good and not scores[2].good
    assert scores[3].score == scores[4].score
    for none in (preference.fit_preferences(docs, labels.where("quality = 1"), "quality"),
                 preference.fit_preferences(docs.limit(0), labels, "quality")):
        assert {round(r.score, 9) for r in preference.score_quality(docs, none).collect()} == {0.5}
    assert preference.score_quality(docs.limit(0), model).count() == 0


def test_every_label_teaches_quality(spark):
    # Made-up texts: each kind of bad text has a symbol of its own, known from few labels.
    bad = [f"word {symbol} word {symbol}" for symbol in "#*$%&|<>~^" for _ in range(10)]
    texts = [(i, text, int(i < 300)) for i, text in enumerate(["Good words, well set."] * 300 + bad)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    in_groups = preference.fit_preferences(docs, docs, "quality", group_size=200)
    at_once = preference.fit_preferences(docs, docs, "quality")
    assert np.corrcoef(in_groups.weights, at_once.weights)[0, 1] > 0.99
    found = preference.score_quality(docs, in_groups).collect()
    assert {r.doc_id for r in found if r.good} == set(range(300))
