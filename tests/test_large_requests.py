"""The tasks that many requests get."""

from cartwise.operators import candidates
from cartwise.plans.serving import ServingInputs


def test_many_requests_get_more_tasks(spark, sf001, monkeypatch):
    s = ServingInputs(spark, sf001)
    few = s.candidates()
    monkeypatch.setattr(candidates, "REQUESTS_PER_TASK", 2)
    many = s.candidates()
    assert many.rdd.getNumPartitions() == s.valid().count() // 2 > few.rdd.getNumPartitions()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
