"""Rankers: baselines, logistic regression, a feed-forward network trained with
MLlib, and boosted trees, all on the written training splits, plus their
evaluation slices, persistence round trip and comparison.

Models are fitted on executors; only the fitted model (a few MB) returns to the
driver.  Each fitted pipeline holds its scaler and feature order, and is saved
under the data set's workspace so later jobs load it instead of refitting.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import calendar_columns
from cartwise.functions.columns import city_tier, clamp, portable_hash_order
from cartwise.operators import metrics
from cartwise.operators.boosting import fit_boosted_trees
from cartwise.operators.logistic import fit_logistic
from cartwise.plans.features import CART_SNAPSHOTS_SQL, ITEM_CART_INTERACTION_SQL
from cartwise.plans.training import ID_COLUMNS, SPLIT_ROWS_SQL, TrainingSet, fit_scaler
from cartwise.session import stored
from cartwise.sources.storage import exists, read_text, write_text
from cartwise.sources.tables import RawTables

GBT_PARAMS = dict(maxIter=200, maxDepth=5, stepSize=0.08, subsamplingRate=0.8, minInstancesPerNode=20, seed=42)
LOGISTIC_C = 0.1
LOGISTIC_MAX_ITER = 300
BALANCED_CAP = 15000
LEARNED = ["logistic", "gbt", "neural"]
MLP_HIDDEN = [64, 32]


def scaler_stage(scaler_rows: list, feature_cols: list[str]) -> SQLTransformer:
    """A persistable stage applying (x - mean) / scale to every feature, in order."""
    by_name = {r["feature"]: r for r in scaler_rows}
    exprs = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - ({float(by_name[c]['mean'])!r})) / ({float(by_name[c]['scale'])!r}) AS `z__{c}`"
        for c in feature_cols
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def probability() -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def fit_ranker(name: str, train: DataFrame, features: list[str], scale_on: DataFrame | None = None) -> PipelineModel:
    """Fit one ranker pipeline (scaler where needed, assembler, estimator) on ``train``.

    ``train`` holds the feature columns and a 0/1 ``label``.  The scaler is
    fitted with one aggregate over ``scale_on``, or else the training rows
    (54 numbers come back).
    """
    z = [f"z__{c}" for c in features]
    train = train.withColumn("label", F.col("label").cast("double"))
    if name in ("logistic", "neural"):
        fitted = fit_scaler(scale_on or train, features).collect()
        scaler = scaler_stage(fitted, features)
    if name == "logistic":
        scaling = {r["feature"]: (r["mean"], r["scale"]) for r in fitted}
        return PipelineModel([scaler, fit_logistic(train, scaling, LOGISTIC_C, LOGISTIC_MAX_ITER, z)])
    elif name == "gbt":
        return PipelineModel([fit_boosted_trees(train, features, **GBT_PARAMS)])
    elif name == "neural":
        est = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", seed=42, maxIter=200,
                                             layers=[len(features), *MLP_HIDDEN, 2])
        stages = [scaler, assembler(z), est]
    else:
        raise ValueError(name)
    return Pipeline(stages=stages).fit(train)


class Rankers:
    """Fits (or loads) every ranker of one training set, and scores splits."""

    def __init__(self, spark: SparkSession, data_dir: str, refit: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.ts = TrainingSet(spark, data_dir).build()
        self.features = self.ts.feature_order()
        self.refit = refit
        self._models: dict[str, PipelineModel] = {}

    def model_path(self, name: str) -> str:
        return os.path.join(self.ts.out_dir, "models", name)

    def fit(self, name: str) -> PipelineModel:
        train = self.ts.split("train")
        rows = self.balanced_rows().join(train, ["interaction_id", "label"]) if name == "neural" else train
        return fit_ranker(name, rows, self.features, scale_on=train)

    def model(self, name: str) -> PipelineModel:
        """The fitted ranker, saved with its scaler and feature list; loaded when present."""
        if name in self._models:
            return self._models[name]
        path = self.model_path(name)
        done = os.path.join(path, "features.json")
        if exists(self.spark, done) and not self.refit:
            m = PipelineModel.load(path)
        else:
            m = self.fit(name)
            self.save(m, path)
        self._models[name] = m
        return m

    def save(self, model: PipelineModel, path: str) -> None:
        """Save a ranker with its scaler, and beside it the feature list and its AUC on the validation split."""
        model.write().overwrite().save(path)
        val = model.transform(self.ts.split("validation")).select("interaction_id", "label", probability().alias("score"))
        auc = metrics.auc_ap(val).select("auc").first()["auc"]  # one number
        write_text(self.spark, os.path.join(path, "features.json"), json.dumps(
            {"features": self.features, "label": config.LABEL, "validation_auc": auc}))

    def score(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the model's P(label = 1) as ``probability``."""
        return self.model(name).transform(rows).select(*rows.columns, probability().alias("probability"))

    def balanced_rows(self) -> DataFrame:
        """n = min(15000, positives, negatives) train rows of each label, in hash order.

        Counts per range of hashes tell how far the sample reaches, so that little
        more than the sample itself is sorted, whatever the size of a class.
        """
        train = self.ts.split("train").select("interaction_id", "label", portable_hash_order("interaction_id").alias("h"))
        slot = F.shiftright("h", 16)
        counts = train.groupBy("label", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
        sizes = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        n = min(BALANCED_CAP, sizes.get(1, 0), sizes.get(0, 0))
        before = F.sum("n").over(Window.partitionBy("label").orderBy("slot")) - F.col("n")
        reach = {r["label"]: r["slot"] for r in counts.withColumn("before", before).where(F.col("before") < n)
                 .groupBy("label").agg(F.max("slot").alias("slot")).collect()}
        parts = [train.where((F.col("label") == label) & (slot <= reach.get(label, -1)))
                 .orderBy("h", "interaction_id").limit(n).drop("h") for label in (1, 0)]
        return parts[0].unionByName(parts[1])


# ----------------------------------------------------------------------------- scores


def popularity_scores(rows: DataFrame, menu: DataFrame) -> DataFrame:
    pop = menu.select(F.col("item_id").alias("recommended_item_id"), F.col("popularity_score").alias("_p"))
    return rows.join(pop, "recommended_item_id", "left").withColumn(
        "score", F.coalesce("_p", F.lit(0.0))).drop("_p")


def rule_baseline_score() -> F.Column:
    s = (F.lit(0.40) * F.col("missing_beverage") + F.lit(0.25) * F.col("missing_dessert")
         + F.lit(0.15) * F.col("missing_starter") + F.lit(0.40) * F.col("avg_complementarity")
         + F.lit(0.10) * F.col("is_bestseller"))
    return clamp(s, 0.0, 1.0)


def baseline_metrics(rows: DataFrame, model: str, group: list[str] | None = None) -> DataFrame:
    ev = metrics.evaluate(rows, group)
    return ev.select(F.lit(model).alias("model"), *(group or []), *metrics.METRIC_COLUMNS)


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = TrainingSet(spark, data_dir).build()
    rows = popularity_scores(ts.split("test"), RawTables(spark, data_dir).menu_items)
    return baseline_metrics(rows, "popularity")


def rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = TrainingSet(spark, data_dir).build()
    rows = ts.split("test").withColumn("score", rule_baseline_score())
    return baseline_metrics(rows, "rules")


def _learned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    r = Rankers(spark, data_dir)
    test = r.ts.split("test")
    return r.model(name).transform(test).select("interaction_id", probability().alias("probability"))


def logistic_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _learned(spark, data_dir, "logistic")


def gbt_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _learned(spark, data_dir, "gbt")


def neural_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _learned(spark, data_dir, "neural")


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rankers(spark, data_dir).balanced_rows()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree model's normalised importances, one row per manifest feature."""
    r = Rankers(spark, data_dir)
    gbt = r.model("gbt").stages[-1]
    rows = list(zip(r.features, gbt.getOrDefault(gbt.importances)))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return df.select(w.cast("int").alias("rank"), "feature", "importance")


def evaluation_path(ts: TrainingSet) -> str:
    """Where ``train_and_evaluate`` writes its metrics as JSON."""
    return os.path.join(ts.out_dir, "reports", "evaluation")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per model and split (validation, test); the learned model with the
    higher validation AUC (ties to gbt) is marked chosen.  Slices, importances and
    a JSON report for the chosen model are written beside the models."""
    r = Rankers(spark, data_dir)
    t = RawTables(spark, data_dir)
    rows = r.ts.all_rows().filter(F.col("split").isin("validation", "test"))
    rows = popularity_scores(rows, t.menu_items).withColumnRenamed("score", "popularity").withColumn(
        "rules", rule_baseline_score())
    for name in LEARNED:
        rows = r.score(name, rows).withColumnRenamed("probability", name)
    names = ["popularity", "rules", *LEARNED]
    # Metrics and slices read the scores many times; the models score each row once.
    scores = stored(rows.select(*ID_COLUMNS, "label", "split", *names))
    long = scores.select("interaction_id", "label", "split", F.explode(F.array(*[
        F.struct(F.lit(n).alias("model"), F.col(n).cast("double").alias("score")) for n in names])).alias("s"))
    allm = metrics.evaluate(long.select("interaction_id", "label", "split", "s.*"), ["model", "split"]).select(
        "model", "split", *metrics.METRIC_COLUMNS)
    allm = allm.cache()
    val = {row["model"]: row["auc"] for row in allm.filter(
        (F.col("split") == "validation") & F.col("model").isin("gbt", "neural")).collect()}
    chosen = "neural" if (val.get("neural") or 0) > (val.get("gbt") or 0) else "gbt"
    out = allm.withColumn("chosen", F.col("model") == chosen)
    report_dir = os.path.join(r.ts.out_dir, "reports")
    out.coalesce(1).write.mode("overwrite").json(evaluation_path(r.ts))
    test_scored = scores.filter(F.col("split") == "test").withColumn("score", F.col(chosen))
    segment_slices(test_scored, t).write.mode("overwrite").parquet(os.path.join(report_dir, "segments"))
    cohort_slices(test_scored, t).write.mode("overwrite").parquet(os.path.join(report_dir, "cold_start"))
    feature_importance(spark, data_dir).write.mode("overwrite").parquet(os.path.join(report_dir, "importance"))
    return out.select("model", "split", *metrics.METRIC_COLUMNS, "chosen")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = train_and_evaluate(spark, data_dir).filter(F.col("split") == "test")
    rules = ev.filter(F.col("model") == "rules").select(F.col("auc").alias("_ra"), F.col("ndcg_at_10").alias("_rn"))
    learned = ev.filter(F.col("model").isin(LEARNED))
    j = learned.crossJoin(rules)
    aucs = learned.select(
        F.max(F.when(F.col("model") == "neural", F.col("auc"))).alias("_na"),
        F.max(F.when(F.col("model") == "gbt", F.col("auc"))).alias("_ga"),
    )
    best = F.when(F.coalesce("_na", F.lit(-1.0)) > F.coalesce("_ga", F.lit(-1.0)), "neural").otherwise("gbt")
    return j.crossJoin(aucs).select(
        "model", (F.col("auc") - F.col("_ra")).alias("auc_lift"), (F.col("ndcg_at_10") - F.col("_rn")).alias("ndcg_lift"),
        (F.col("model") == best).alias("is_best"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree ranker, save it with its feature list, load both in a new session, and score
    the test split with the fitted and the loaded one."""
    r = Rankers(spark, data_dir)
    fitted, path = r.fit("gbt"), r.model_path("roundtrip")
    r.save(fitted, path)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    test = r.ts.split("test")
    before = fitted.transform(test).select("interaction_id", probability().alias("score_before"))
    columns = json.loads(read_text(fresh, os.path.join(path, "features.json")))["features"]
    test2 = fresh.read.parquet(r.ts.splits_path).filter(F.col("split") == "test").select("interaction_id", *columns)
    after = loaded.transform(test2).select("interaction_id", probability().alias("score_after"))
    return before.join(after, "interaction_id")


# ----------------------------------------------------------------------------- slices


def slice_dimensions(test: DataFrame, t: RawTables) -> DataFrame:
    """Test rows with the user, order and restaurant attributes used for slicing."""
    users = t.users.select("user_id", "user_segment", "budget_tier", "total_orders")
    cal = calendar_columns(F.col("ordered_at"))
    orders = t.food_orders.select("order_id", cal["meal_time"].alias("meal_time"),
                                  city_tier(F.col("city")).alias("city_tier"))
    rests = t.restaurants.select("restaurant_id", "restaurant_type", "age_days")
    items = t.menu_items.select(F.col("item_id").alias("recommended_item_id"),
                                F.col("is_new_item").alias("_item_is_new"))
    return (test.join(users, "user_id", "left").join(orders, "order_id", "left")
            .join(rests, "restaurant_id", "left").join(items, "recommended_item_id", "left"))


def segment_slices(scored: DataFrame, t: RawTables, min_rows: int = 10) -> DataFrame:
    d = slice_dimensions(scored, t)
    unk = F.lit("unknown")
    dims = F.array(
        F.struct(F.lit("user_segment").alias("dimension"), F.coalesce("user_segment", unk).alias("value")),
        F.struct(F.lit("meal_time").alias("dimension"), F.coalesce("meal_time", unk).alias("value")),
        F.struct(F.lit("restaurant_type").alias("dimension"), F.coalesce("restaurant_type", unk).alias("value")),
        F.struct(F.lit("city_tier").alias("dimension"), F.coalesce("city_tier", unk).alias("value")),
        F.struct(F.lit("cold_start").alias("dimension"),
                 F.when(F.col("total_orders") <= 2, "1").otherwise("0").alias("value")),
        F.struct(F.lit("budget_tier").alias("dimension"), F.coalesce("budget_tier", unk).alias("value")),
    )
    long = d.select("interaction_id", "label", "score", F.explode(dims).alias("d")).select(
        "interaction_id", "label", "score", "d.dimension", "d.value")
    sizes = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_p"))
    keep = sizes.filter((F.col("_n") >= min_rows) & (F.col("_p") >= 1)).select("dimension", "value")
    long = long.join(F.broadcast(keep), ["dimension", "value"])
    ev = metrics.evaluate(long, ["dimension", "value"])
    return ev.select("dimension", "value", F.col("n_rows").cast("bigint").alias("n_rows"), "positive_rate",
                     "auc", "ap", "p_at_10", "ndcg_at_10", "mrr")


def cohort_slices(scored: DataFrame, t: RawTables, min_rows: int = 10) -> DataFrame:
    d = slice_dimensions(scored, t)
    tags = F.filter(F.array(
        F.when(F.col("total_orders") <= 2, F.lit("cold_users")),
        F.when(F.col("age_days") < 90, F.lit("new_restaurants")),
        F.when(F.coalesce("_item_is_new", F.lit(False)), F.lit("new_items")),
    ), lambda x: x.isNotNull())
    long = d.select("interaction_id", "label", "score", F.explode(tags).alias("cohort"))
    sizes = long.groupBy("cohort").agg(F.count(F.lit(1)).alias("_n"))
    long = long.join(F.broadcast(sizes.filter(F.col("_n") > min_rows).select("cohort")), "cohort")
    ev = metrics.evaluate(long, ["cohort"])
    return ev.select("cohort", F.col("n_rows").cast("bigint").alias("n_rows"), "positive_rate", "auc", "ap",
                     "p_at_10", "ndcg_at_10")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    ts = TrainingSet(spark, data_dir).build()
    return segment_slices(popularity_scores(ts.split("test"), t.menu_items), t)


def cold_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    ts = TrainingSet(spark, data_dir).build()
    return cohort_slices(popularity_scores(ts.split("test"), t.menu_items), t)


def error_analysis(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts at a threshold and profiles of false positives and negatives (long form)."""
    t = RawTables(spark, data_dir)
    ts = TrainingSet(spark, data_dir).build()
    rows = slice_dimensions(ts.split("test").withColumn("score", rule_baseline_score()), t)
    menu = t.menu_items.select(F.col("item_id").alias("recommended_item_id"), F.col("price").alias("_price"),
                               F.col("category").alias("_category"))
    rows = rows.join(menu, "recommended_item_id", "left")
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    fp = pred & ~pos
    fn = ~pred & pos
    overall = rows.agg(
        F.count_if(pos).cast("double").alias("positives"),
        F.count_if(~pos).cast("double").alias("negatives"),
        F.count_if(pred & pos).cast("double").alias("tp"),
        F.count_if(fp).cast("double").alias("fp"),
        F.count_if(fn).cast("double").alias("fn"),
        F.avg(F.when(fp, F.log1p("_price"))).alias("fp_avg_log_price"),
        F.avg(F.when(fp, F.coalesce(F.col("total_orders") <= 2, F.lit(False)).cast("double"))).alias("fp_cold_start_share"),
        F.avg(F.when(fn, F.col("avg_complementarity"))).alias("fn_avg_complementarity"),
        F.count_if(fn & (F.col("avg_complementarity") > 0.5)).cast("double").alias("fn_high_complementarity"),
    )
    names = ["positives", "negatives", "tp", "fp", "fn", "fp_avg_log_price", "fp_cold_start_share",
             "fn_avg_complementarity", "fn_high_complementarity"]
    o = overall.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.lit("all").alias("group"), F.col(n).alias("value")) for n in names
    ])).alias("r")).select("r.*")
    by_cat = rows.filter(fp).groupBy(F.coalesce("_category", F.lit("unknown")).alias("group")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("fp_by_category").alias("metric"), "group", "value")
    by_meal = rows.filter(fp).groupBy(F.coalesce("meal_time", F.lit("unknown")).alias("group")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("fp_by_meal_time").alias("metric"), "group", "value")
    return o.unionByName(by_cat).unionByName(by_meal)


# ----------------------------------------------------------------------------- reference SQL

def grouped_metrics_sql(rows_sql: str, group: list[str]) -> str:
    """DuckDB text computing the standard metrics of ``rows_sql`` (interaction_id,
    label, score and the ``group`` columns), one list per group."""
    g = ", ".join(group)
    gk = (g + ", ") if group else ""
    part = f"PARTITION BY {g} " if group else ""
    on = " AND ".join(f"t.{c} IS NOT DISTINCT FROM a.{c}" for c in group) or "true"
    return f"""
WITH r AS ({rows_sql}),
k AS (SELECT *, row_number() OVER ({part}ORDER BY score DESC, interaction_id) AS rk FROM r),
t AS (SELECT {gk}count(*) AS n, sum(label) AS pos, sum(label) FILTER (WHERE rk <= 5) AS h5,
             sum(label) FILTER (WHERE rk <= 10) AS h10,
             sum(label / log2(rk + 1)) FILTER (WHERE rk <= 10) AS dcg, min(rk) FILTER (WHERE label = 1) AS first
      FROM k {"GROUP BY " + g if group else ""}),
s AS (SELECT {gk}score, sum(label) AS p, count(*) - sum(label) AS ng, count(*) AS tt FROM r GROUP BY {gk}score),
c AS (SELECT *, coalesce(sum(p) OVER ({part}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS tp_above, sum(p) OVER ({part}ORDER BY score DESC) AS tp,
                sum(tt) OVER ({part}ORDER BY score DESC) AS ta FROM s),
a AS (SELECT {gk}CASE WHEN sum(p) > 0 AND sum(ng) > 0 THEN sum(ng * (tp_above + p / 2.0)) / (sum(p) * sum(ng)) END
                AS auc, CASE WHEN sum(p) > 0 THEN sum(p * tp / ta) / sum(p) END AS ap FROM c
      {"GROUP BY " + g if group else ""})
SELECT {", ".join("t." + c for c in group) + ", " if group else ""}t.n AS n_rows, t.pos / t.n AS positive_rate,
       round(a.auc, 4) AS auc, round(a.ap, 4) AS ap, round(h5 / least(n, 5), 4) AS p_at_5,
       round(h10 / least(n, 10), 4) AS p_at_10, round(CASE WHEN pos > 0 THEN h10 / pos ELSE 0 END, 4) AS r_at_10,
       round(dcg / ((SELECT sum(1 / log2(x.g + 1)) FROM range(1, CAST(least(pos, 10) AS BIGINT) + 1) x(g)) + 1e-9), 4)
         AS ndcg_at_10,
       round(coalesce(1.0 / first, 0.0), 4) AS mrr
FROM t JOIN a ON {on}
"""


TEST_SLICE_ROWS_SQL = f"""
SELECT t.interaction_id, t.label, coalesce(m.popularity_score, 0.0) AS score,
       coalesce(u.user_segment, 'unknown') AS user_segment, coalesce(u.budget_tier, 'unknown') AS budget_tier,
       coalesce(CASE WHEN hour(o.ordered_at) BETWEEN 6 AND 10 THEN 'breakfast'
                     WHEN hour(o.ordered_at) BETWEEN 11 AND 14 THEN 'lunch'
                     WHEN hour(o.ordered_at) BETWEEN 15 AND 17 THEN 'snack'
                     WHEN hour(o.ordered_at) BETWEEN 18 AND 22 THEN 'dinner'
                     WHEN o.ordered_at IS NOT NULL THEN 'late_night' END, 'unknown') AS meal_time,
       coalesce(r.restaurant_type, 'unknown') AS restaurant_type,
       CASE WHEN o.city IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 'metro'
            WHEN o.city IN ('Pune', 'Kolkata', 'Chennai', 'Ahmedabad') THEN 'tier1'
            WHEN o.city IN ('Jaipur', 'Lucknow', 'Chandigarh', 'Indore', 'Bhopal', 'Surat') THEN 'tier2'
            ELSE 'unknown' END AS city_tier,
       CASE WHEN u.total_orders <= 2 THEN '1' ELSE '0' END AS cold_start,
       u.total_orders, r.age_days, mi.is_new_item
FROM (SELECT * FROM {SPLIT_ROWS_SQL} WHERE split = 'test') t
LEFT JOIN menu_items m ON m.item_id = t.recommended_item_id
LEFT JOIN users u ON u.user_id = t.user_id
LEFT JOIN food_orders o ON o.order_id = t.order_id
LEFT JOIN restaurants r ON r.restaurant_id = t.restaurant_id
LEFT JOIN menu_items mi ON mi.item_id = t.recommended_item_id
"""

SEGMENT_METRICS_SQL = f"""
WITH x AS ({TEST_SLICE_ROWS_SQL}),
l AS (SELECT interaction_id, label, score, d.dimension, d.value FROM x,
      unnest([{{'dimension': 'user_segment', 'value': user_segment}}, {{'dimension': 'meal_time', 'value': meal_time}},
              {{'dimension': 'restaurant_type', 'value': restaurant_type}},
              {{'dimension': 'city_tier', 'value': city_tier}}, {{'dimension': 'cold_start', 'value': cold_start}},
              {{'dimension': 'budget_tier', 'value': budget_tier}}]) AS u(d)),
keep AS (SELECT dimension, value FROM l GROUP BY ALL HAVING count(*) >= 10 AND sum(label) >= 1),
m AS ({grouped_metrics_sql("SELECT l.* FROM l JOIN keep USING (dimension, value)", ["dimension", "value"])})
SELECT dimension, value, n_rows, positive_rate, auc, ap, p_at_10, ndcg_at_10, mrr FROM m
"""

COLD_START_METRICS_SQL = f"""
WITH x AS ({TEST_SLICE_ROWS_SQL}),
l AS (SELECT interaction_id, label, score, 'cold_users' AS cohort FROM x WHERE total_orders <= 2
      UNION ALL SELECT interaction_id, label, score, 'new_restaurants' FROM x WHERE age_days < 90
      UNION ALL SELECT interaction_id, label, score, 'new_items' FROM x WHERE coalesce(is_new_item, false)),
keep AS (SELECT cohort FROM l GROUP BY cohort HAVING count(*) > 10),
m AS ({grouped_metrics_sql("SELECT l.* FROM l JOIN keep USING (cohort)", ["cohort"])})
SELECT cohort, n_rows, positive_rate, auc, ap, p_at_10, ndcg_at_10 FROM m
"""


RULE_ROWS_SQL = f"""
SELECT t.interaction_id, t.label, t.user_id, t.order_id, t.recommended_item_id,
       coalesce(ic.avg_complementarity, 0.0) AS avg_complementarity,
       least(greatest(
         CAST(0.40 AS DOUBLE) * coalesce(CAST(NOT sn.has_beverage AS DOUBLE), 0.0)
         + CAST(0.25 AS DOUBLE) * coalesce(CAST(NOT sn.has_dessert AS DOUBLE), 0.0)
         + CAST(0.15 AS DOUBLE) * coalesce(CAST(NOT sn.has_starter AS DOUBLE), 0.0)
         + CAST(0.40 AS DOUBLE) * coalesce(ic.avg_complementarity, 0.0)
         + CAST(0.10 AS DOUBLE) * coalesce(CAST(m.is_bestseller AS DOUBLE), 0.0), 0.0), 1.0) AS score
FROM (SELECT * FROM {SPLIT_ROWS_SQL} WHERE split = 'test') t
LEFT JOIN ({CART_SNAPSHOTS_SQL}) sn ON sn.order_id = t.order_id AND sn.sequence = t.snapshot_seq
LEFT JOIN ({ITEM_CART_INTERACTION_SQL}) ic ON ic.interaction_id = t.interaction_id
LEFT JOIN menu_items m ON m.item_id = t.recommended_item_id
"""

RULE_BASELINE_SQL = f"""
SELECT 'rules' AS model, auc, ap, p_at_5, p_at_10, r_at_10, ndcg_at_10, mrr
FROM ({grouped_metrics_sql(RULE_ROWS_SQL, [])})
"""

ERROR_ANALYSIS_SQL = f"""
WITH r AS (SELECT x.*, m.price, m.category,
                  coalesce(CASE WHEN hour(o.ordered_at) BETWEEN 6 AND 10 THEN 'breakfast'
                                WHEN hour(o.ordered_at) BETWEEN 11 AND 14 THEN 'lunch'
                                WHEN hour(o.ordered_at) BETWEEN 15 AND 17 THEN 'snack'
                                WHEN hour(o.ordered_at) BETWEEN 18 AND 22 THEN 'dinner'
                                WHEN o.ordered_at IS NOT NULL THEN 'late_night' END, 'unknown') AS meal_time,
                  coalesce(u.total_orders <= 2, false) AS cold,
                  x.score >= 0.5 AS pred, x.label = 1 AS pos
           FROM ({RULE_ROWS_SQL}) x LEFT JOIN menu_items m ON m.item_id = x.recommended_item_id
           LEFT JOIN food_orders o ON o.order_id = x.order_id LEFT JOIN users u ON u.user_id = x.user_id),
a AS (SELECT CAST(count(*) FILTER (WHERE pos) AS DOUBLE) AS positives,
             CAST(count(*) FILTER (WHERE NOT pos) AS DOUBLE) AS negatives,
             CAST(count(*) FILTER (WHERE pred AND pos) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE pred AND NOT pos) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE NOT pred AND pos) AS DOUBLE) AS fn,
             avg(ln(1 + price)) FILTER (WHERE pred AND NOT pos) AS fp_avg_log_price,
             avg(CAST(cold AS DOUBLE)) FILTER (WHERE pred AND NOT pos) AS fp_cold_start_share,
             avg(avg_complementarity) FILTER (WHERE NOT pred AND pos) AS fn_avg_complementarity,
             CAST(count(*) FILTER (WHERE NOT pred AND pos AND avg_complementarity > 0.5) AS DOUBLE)
               AS fn_high_complementarity
      FROM r)
SELECT metric, 'all' AS "group", value FROM a
UNPIVOT INCLUDE NULLS (value FOR metric IN (positives, negatives, tp, fp, fn, fp_avg_log_price, fp_cold_start_share,
                                            fn_avg_complementarity, fn_high_complementarity))
UNION ALL SELECT 'fp_by_category', coalesce(category, 'unknown'), count(*) FROM r WHERE pred AND NOT pos GROUP BY 2
UNION ALL SELECT 'fp_by_meal_time', meal_time, count(*) FROM r WHERE pred AND NOT pos GROUP BY 2
"""


BALANCED_SAMPLE_SQL = f"""
WITH t AS (SELECT interaction_id, label FROM {SPLIT_ROWS_SQL} WHERE split = 'train'),
n AS (SELECT least(15000, sum(label), count(*) - sum(label)) AS n FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY
        ('0x' || substr(md5('42:' || interaction_id), 1, 8))::BIGINT, interaction_id) AS k FROM t)
SELECT interaction_id, label FROM r, n WHERE k <= n.n
"""


POPULARITY_BASELINE_SQL = f"""
WITH r AS (SELECT t.interaction_id, t.label, coalesce(m.popularity_score, 0.0) AS score
           FROM (SELECT * FROM {SPLIT_ROWS_SQL} WHERE split = 'test') t
           LEFT JOIN menu_items m ON m.item_id = t.recommended_item_id),
k AS (SELECT *, row_number() OVER (ORDER BY score DESC, interaction_id) AS rk FROM r),
t AS (SELECT count(*) AS n, sum(label) AS pos, sum(label) FILTER (WHERE rk <= 5) AS h5,
             sum(label) FILTER (WHERE rk <= 10) AS h10,
             sum(label / log2(rk + 1)) FILTER (WHERE rk <= 10) AS dcg, min(rk) FILTER (WHERE label = 1) AS first FROM k),
s AS (SELECT score, sum(label) AS p, count(*) - sum(label) AS ng, count(*) AS tt FROM r GROUP BY score),
c AS (SELECT *, coalesce(sum(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS tp_above, sum(p) OVER (ORDER BY score DESC) AS tp, sum(tt) OVER (ORDER BY score DESC) AS ta FROM s),
a AS (SELECT CASE WHEN sum(p) > 0 AND sum(ng) > 0 THEN sum(ng * (tp_above + p / 2.0)) / (sum(p) * sum(ng)) END AS auc,
             CASE WHEN sum(p) > 0 THEN sum(p * tp / ta) / sum(p) END AS ap FROM c)
SELECT 'popularity' AS model, round(a.auc, 4) AS auc, round(a.ap, 4) AS ap, round(h5 / least(n, 5), 4) AS p_at_5,
       round(h10 / least(n, 10), 4) AS p_at_10, round(CASE WHEN pos > 0 THEN h10 / pos ELSE 0 END, 4) AS r_at_10,
       round(dcg / ((SELECT sum(1 / log2(g + 1)) FROM range(1, CAST(least(pos, 10) AS BIGINT) + 1) x(g)) + 1e-9), 4)
         AS ndcg_at_10,
       round(coalesce(1.0 / first, 0.0), 4) AS mrr
FROM t, a
"""
