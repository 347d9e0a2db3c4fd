"""Rankers learn a planted signal, score near chance on shuffled labels, and
predict identically after a save and load."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwise.operators import metrics
from cartwise.plans.models import fit_ranker, probability

FEATURES = ["f1", "f2", "f3", "f4"]


@pytest.fixture(scope="module")
def planted(spark):
    # made-up rows for the test: the label follows f1 (plus noise); f2..f4 are noise
    r = F.rand(seed=11)
    df = spark.range(4000).select(
        F.col("id").alias("interaction_id"),
        F.rand(seed=1).alias("f1"), F.rand(seed=2).alias("f2"), F.rand(seed=3).alias("f3"), F.rand(seed=4).alias("f4"),
    )
    return df.withColumn("label", ((F.col("f1") + 0.3 * r) > 0.65).cast("int")).cache()


def auc_of(model, df):
    scored = model.transform(df).select("interaction_id", "label", probability().alias("score"))
    return metrics.auc_ap(scored).first().auc


@pytest.mark.parametrize("name", ["logistic", "gbt", "neural"])
def test_learns_planted_signal(spark, planted, name, monkeypatch):
    import cartwise.plans.models as m

    monkeypatch.setitem(m.GBT_PARAMS, "maxIter", 20)
    model = fit_ranker(name, planted, FEATURES)
    assert auc_of(model, planted) > 0.85


def test_shuffled_labels_near_chance(spark, planted):
    shuffled = planted.withColumn("label", (F.rand(seed=99) > 0.5).cast("int"))
    model = fit_ranker("logistic", shuffled, FEATURES)
    assert abs(auc_of(model, shuffled) - 0.5) < 0.05


def test_round_trip_scores_identically(spark, planted, monkeypatch):
    import cartwise.plans.models as m

    monkeypatch.setitem(m.GBT_PARAMS, "maxIter", 10)
    model = fit_ranker("gbt", planted, FEATURES)
    path = tempfile.mkdtemp(prefix="model-")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(planted).select("interaction_id", probability().alias("a"))
    b = loaded.transform(planted).select("interaction_id", probability().alias("b"))
    assert a.join(b, "interaction_id").filter(F.col("a") != F.col("b")).count() == 0


def test_evaluation_scores_each_row_once_per_model(spark, sf001, monkeypatch):
    import cartwise.plans.models as m

    monkeypatch.setitem(m.GBT_PARAMS, "maxIter", 5)
    rankers = m.Rankers(spark, sf001)
    for name in ("logistic", "gbt", "neural"):
        rankers.model(name)
    scored, transform = [], PipelineModel._transform
    monkeypatch.setattr(PipelineModel, "_transform", lambda self, rows: scored.append(self.uid) or transform(self, rows))
    found = {(r.model, r.split): r for r in m.train_and_evaluate(spark, sf001).collect()}
    assert len(scored) == len(set(scored)) == 3
    assert len(found) == 10 and len({r.model for r in found.values() if r.chosen}) == 1
    for baseline in (m.popularity_baseline, m.rule_baseline):
        row = baseline(spark, sf001).first()
        assert all(found[row.model, "test"][c] == row[c] for c in metrics.METRIC_COLUMNS)
