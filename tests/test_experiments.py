"""Experiment comparison worked by hand, and the strongest pairs against a plain sort."""

import pytest

from cartwise.operators.complements import top_pairs

USERS = "metric string, arm string, user_id bigint, y double, n bigint"


@pytest.mark.parametrize("n", [1, 3, 4, 6, 50])
def test_strongest_pairs_equal_a_plain_sort(spark, n):
    edges = [(3, 1, 0.5), (1, 2, 0.5), (2, 9, 0.9), (1, 1, 0.5), (5, 5, 0.1), (4, 4, None)]
    got = top_pairs(spark.createDataFrame(edges, "item_id_1 bigint, item_id_2 bigint, complementarity_score double"), n)
    want = sorted(edges, key=lambda e: (e[2] is None, -(e[2] or 0), e[0], e[1]))[:n]
    assert [tuple(r)[1:] for r in got.orderBy("rank").collect()] == want
