"""Serving jobs: parse requests, build carts, generate, score and diversify add-ons.

The flagship ``recommend`` runs the no-model path over every request at once:
requests -> cart state -> candidates (complements, meal gaps, bestsellers,
exploration) -> fallback score -> rank -> category re-rank -> top 10.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.calendar import context_codes, festival, is_peak_hour, meal_time, parse_local_time, season
from cartwise.functions.columns import city_tier, lookup, round_to
from cartwise.functions.sizing import broadcast_if_small
from cartwise.operators import candidates as cand
from cartwise.session import checkpoint_dir, stored
from cartwise.operators import carts, complements, ranking
from cartwise.sources import requests as req
from cartwise.sources.tables import RawTables


class ServingInputs:
    """Shared, lazily built inputs of the serving jobs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                 strict_diet: bool = False, strict_availability: bool = False,
                 static_index: DataFrame | None = None, parsed: DataFrame | None = None):
        """``requests`` replaces the folder's raw requests, ``parsed`` (see ``parse_requests``; read
        many times, so stored) parsed ones; ``static_index`` is a stored ``index_items`` table."""
        self.spark = spark
        self._static_index = static_index
        self.tables = RawTables(spark, data_dir)
        self._requests = requests
        self._parsed = parsed
        self._candidates: DataFrame | None = None
        self.strict_diet = strict_diet
        self.strict_availability = strict_availability

    @property
    def menu(self) -> DataFrame:
        return self.tables.menu_items

    def parsed(self) -> DataFrame:
        """Requests de-duplicated and parsed once, then checkpointed to the shared folder.

        Every branch of the serving plan (cart lines, cart state, menu join,
        strategy) starts from this frame; the reliable checkpoint keeps the
        JSON parsing from running once per branch and cuts the lineage, so a
        lost executor re-reads the checkpoint instead of re-parsing.
        """
        if self._parsed is None:
            raw = self._requests if self._requests is not None else self.tables.clean_requests()
            checkpoint_dir(self.spark)
            self._parsed = req.parse_requests(raw).checkpoint(eager=True)
        return self._parsed

    def valid(self) -> DataFrame:
        return req.valid_requests(self.parsed())

    def cart_lines(self) -> DataFrame:
        return req.cart_lines(self.valid())

    def state(self) -> DataFrame:
        return carts.cart_state(self.valid(), broadcast_if_small(self.menu.select("item_id", "price", "category")))

    def edges(self) -> DataFrame:
        return complements.complement_pairs(self.menu, complements.priors_table(self.spark))

    def index(self, k: int = 20) -> DataFrame:
        return complements.complement_index(self.edges(), k)

    def index_items(self, k: int) -> DataFrame:
        """Top-k complement edges with target item columns (a static table; reused when given)."""
        if self._static_index is not None:
            return broadcast_if_small(self._static_index.filter(F.col("rank") <= k))
        return broadcast_if_small(cand.index_with_items(self.index(k), self.menu))

    def candidates(self, n: int = config.N_CANDIDATES) -> DataFrame:
        k = max(config.COMPLEMENT_CANDIDATE_K, config.BOOST_EDGE_K)
        return cand.generate_candidates(
            self.valid(), self.state(), req.cart_lines(self.valid(), with_cart_ids=True),
            broadcast_if_small(self.menu),
            self.index_items(k), n=n,
        )

    def stored_candidates(self) -> DataFrame:
        """The candidates, built once for jobs that read them several times."""
        if self._candidates is None:
            self._candidates = stored(self.candidates())
        return self._candidates

    def scored(self, n: int = config.N_CANDIDATES) -> DataFrame:
        c = self.strict(self.candidates(n))
        return c.withColumn("score", ranking.fallback_score(F.col("boost"), F.col("popularity_score"),
                                                             F.col("is_bestseller")))

    def strict(self, cands: DataFrame) -> DataFrame:
        """Optional hard filters (off by default): a known vegetarian is offered only
        vegetarian items (any item when the menu has none), and items must be
        servable at the request's meal time."""
        if not (self.strict_diet or self.strict_availability):
            return cands
        info = broadcast_if_small(self.menu.select("item_id", "is_veg", "availability"))
        out = cands.join(info, "item_id", "left")
        if self.strict_diet:
            veg_users = self.tables.users.filter(F.col("veg_preference")).select("user_id", F.lit(True).alias("_veg"))
            menu_veg = self.menu.groupBy("restaurant_id").agg(
                F.max(F.coalesce("is_veg", F.lit(False)).cast("int")).alias("_any_veg"))
            req_rows = self.valid().select("request_id", "user_id", "restaurant_id").join(
                veg_users, "user_id", "left").join(broadcast_if_small(menu_veg), "restaurant_id", "left")
            out = out.join(req_rows.select("request_id", "_veg", "_any_veg"), "request_id").filter(
                ~F.coalesce("_veg", F.lit(False)) | (F.coalesce("_any_veg", F.lit(0)) == 0)
                | F.coalesce("is_veg", F.lit(False))
            ).drop("_veg", "_any_veg")
        if self.strict_availability:
            meal = request_context_frame(self.valid()).select(
                "request_id",
                F.element_at(F.array(*[F.lit(m) for m in config.MEAL_TIMES]), F.col("meal_time_enc") + 1)
                .alias("_meal"))
            out = out.join(meal, "request_id").filter(
                ranking.available_at(F.col("availability"), F.col("_meal"))).drop("_meal")
        return out.drop("is_veg", "availability")

    def strategy(self) -> DataFrame:
        users = self.tables.users.select("user_id").withColumn("_known", F.lit(True))
        return self.valid().select("request_id", "user_id", "restaurant_id").join(
            users, "user_id", "left"
        ).select(
            "request_id", "user_id", "restaurant_id",
            F.when(F.col("_known"), "personalized").otherwise("cold_start").alias("strategy"),
        )


def request_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per cart entry of every valid request; invalid bodies go to a
    quarantine table with the request id and the reason."""
    from cartwise.plans.training import workspace

    s = ServingInputs(spark, data_dir)
    base = out_dir or workspace(spark, data_dir, "requests")
    publish(req.quarantined_requests(s.parsed()), os.path.join(base, "quarantine"), order=())
    return req.request_rows(s.valid())


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    return req.quarantined_requests(ServingInputs(spark, data_dir).parsed())


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).state()


def candidates_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    k = config.COMPLEMENT_CANDIDATE_K
    rows = cand.complement_rows(req.cart_lines(s.valid(), with_cart_ids=True), s.index_items(k), k)
    w = Window.partitionBy("request_id", "item_id").orderBy("cart_position", "edge_rank")
    return (
        rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        .select("request_id", "item_id", F.col("cart_position").alias("first_cart_position"), "edge_rank")
    )


def candidates_meal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    rm = cand.request_menu(s.valid(), s.state(), s.menu)
    return rm.filter(F.col("gap_pos").isNotNull()).select("request_id", "item_id", "category")


def candidates_bestseller(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    rm = cand.request_menu(s.valid(), s.state(), s.menu).filter(F.coalesce("is_bestseller", F.lit(False)))
    return ranking.top_k(rm, config.BESTSELLER_CANDIDATE_K, [F.col("item_id")]).select(
        "request_id", "rank", "item_id")


def candidates_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ServingInputs(spark, data_dir).candidates()
    return c.filter(F.col("source") == "explore").select("request_id", "item_id")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ServingInputs(spark, data_dir).candidates()
    return c.select("request_id", "item_id", "source")


def complement_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    return complements.complement_boost(s.cart_lines(), s.index(config.BOOST_EDGE_K))


def fallback_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).scored().select("request_id", "item_id", "score")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ranking.rank_candidates(ServingInputs(spark, data_dir).scored())
    return ranked.select("request_id", "rank", "item_id", "category", "score")


def rerank_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ranking.rank_candidates(ServingInputs(spark, data_dir).scored())
    return ranking.rerank_category(ranked).select("request_id", "final_rank", "item_id", "score")


def recommend_frame(s: ServingInputs, scored: DataFrame) -> DataFrame:
    ranked = ranking.rank_candidates(scored)
    top = ranking.rerank_category(ranked)
    details = broadcast_if_small(s.menu.select("item_id", "item_name", "price"))
    top = top.join(details, "item_id")
    return top.join(s.strategy().select("request_id", "strategy"), "request_id").select(
        "request_id", F.col("final_rank").alias("rank"), "item_id", "item_name", "category", "price",
        "score", "strategy",
    )


def publish(df: DataFrame, path: str, key: str = "request_id", order: tuple[str, ...] = ("rank",),
            fmt: str = "parquet") -> DataFrame:
    """Write a result keyed by ``key`` (files hash-partitioned and sorted by it) and read it back.

    Overwrite makes a rerun replace, never duplicate, its output; reading the
    written files back cuts the lineage for whatever consumes the result.
    """
    spark = df.sparkSession
    out = df.repartition(key).sortWithinPartitions(key, *[c for c in order if c in df.columns])
    out.write.mode("overwrite").format(fmt).save(path)
    reader = spark.read.schema(df.schema)
    return reader.parquet(path) if fmt == "parquet" else reader.format(fmt).load(path)


def recommend(spark: SparkSession, data_dir: str, model_path: str | None = None,
              out_dir: str | None = None, strict_diet: bool = False,
              strict_availability: bool = False) -> DataFrame:
    """The ten add-ons to show for every valid request, written keyed by request_id.

    Without a model the score is the model-free fallback; with ``model_path``
    the saved ranker's probability replaces it (the model is loaded once).  A
    path with no saved model falls back to the fallback score.  Requests that
    cannot be served are written to a quarantine table with the reason.
    ``strict_diet`` and ``strict_availability`` turn on the optional hard filters.
    """
    from cartwise.plans.training import workspace

    base = out_dir or workspace(spark, data_dir, "recommend")
    s = ServingInputs(spark, data_dir, strict_diet=strict_diet, strict_availability=strict_availability)
    publish(req.quarantined_requests(s.parsed()), os.path.join(base, "quarantine"), order=())
    model = load_saved_ranker(spark, model_path) if model_path else None
    if model is None:
        scored = s.scored()
    else:
        from cartwise.plans.scoring import scored_with_model
        scored = scored_with_model(s, model)
    return publish(recommend_frame(s, scored), os.path.join(base, "results"))


def load_saved_ranker(spark: SparkSession, path: str):
    """A saved ranker pipeline, or None (with a warning) when none is saved at ``path``."""
    from pyspark.ml import PipelineModel

    from cartwise.sources.storage import exists

    if not exists(spark, os.path.join(path, "metadata")):
        warnings.warn(f"no saved ranker at {path}; using the fallback score", stacklevel=2)
        return None
    return PipelineModel.load(path)


def nest_responses(valid: DataFrame, strategy: DataFrame, recs: DataFrame) -> DataFrame:
    """One response row per request: ordered add-ons (score to 4 places) and the strategy used."""
    item = F.struct(
        F.col("rank"), F.col("item_id"), F.col("item_name"), F.col("category"), F.col("price"),
        round_to("score", 4).alias("score"), F.col("strategy"),
    )
    nested = recs.groupBy("request_id").agg(F.array_sort(F.collect_list(item)).alias("_recs"))
    out = strategy.join(nested, "request_id", "left")
    recs_col = F.coalesce(
        F.transform("_recs", lambda r: r.dropFields("rank")),
        F.array().cast("array<struct<item_id:bigint,item_name:string,category:string,price:double,"
                       "score:double,strategy:string>>"),
    )
    return out.select(
        "request_id", "user_id", "restaurant_id", recs_col.alias("recommendations"),
        F.when(F.col("_recs").isNull(), "no_candidates").otherwise(F.col("strategy")).alias("strategy_used"),
    )


def recommend_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One response per valid request, also written as JSON lines."""
    from cartwise.plans.training import workspace

    s = ServingInputs(spark, data_dir)
    responses = nest_responses(s.valid(), s.strategy(), recommend_frame(s, s.scored()))
    base = out_dir or workspace(spark, data_dir, "responses")
    return publish(responses, base, order=(), fmt="json")


def request_context_frame(valid: DataFrame, with_season: bool = False) -> DataFrame:
    """Serving-time context features of each request.

    Weather is fixed; so are season and festival, unless ``with_season`` derives
    them from the request's time, as trained models expect.
    """
    parsed = parse_local_time(F.col("ctx_timestamp"))
    ts = F.coalesce(parsed, F.col("received_at"))
    base = valid.select("request_id", ts.alias("_ts"), parsed.isNull().alias("used_fallback_time"),
                        F.coalesce("ctx_city", F.lit("Mumbai")).alias("_city"))
    hour = F.hour("_ts")
    wd = F.weekday("_ts")
    codes = context_codes(hour, wd, meal_time(hour), season("_ts"), festival("_ts"), wd >= 5,
                          is_peak_hour(hour))
    season_code, is_festival = ((codes["season_enc"], codes["is_festival"]) if with_season
                                else (F.lit(config.SEASON_DEFAULT), F.lit(0)))
    return base.select(
        "request_id", hour.cast("int").alias("hour"), wd.cast("int").alias("weekday"),
        codes["meal_time_enc"].alias("meal_time_enc"), codes["is_peak_hour"].alias("is_peak_hour"),
        codes["is_weekend"].alias("is_weekend"),
        codes["hour_sin"].alias("hour_sin"), codes["hour_cos"].alias("hour_cos"),
        codes["dow_sin"].alias("dow_sin"), codes["dow_cos"].alias("dow_cos"),
        season_code.alias("season_enc"), F.lit(config.WEATHER_DEFAULT).alias("weather_enc"),
        is_festival.alias("is_festival"),
        F.when(F.col("_city").isin(config.METRO_CITIES), 2).otherwise(1).alias("city_tier_enc"),
        "used_fallback_time",
    )


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_context_frame(ServingInputs(spark, data_dir).valid())


def user_lookup_frame(valid: DataFrame, users: DataFrame) -> DataFrame:
    """User features per request, or the unknown-user profile, and the strategy."""
    p = config.UNKNOWN_USER_PROFILE
    u = users.select(
        "user_id", F.lit(True).alias("_known"),
        lookup("user_segment", config.SEGMENT_CODES, config.SEGMENT_DEFAULT).alias("_seg"),
        lookup("budget_tier", config.BUDGET_CODES, config.BUDGET_DEFAULT).alias("_bud"),
        F.log1p(F.col("total_orders").cast("double")).alias("_logo"),
        (F.col("total_orders") <= 2).cast("int").alias("_cold"),
        F.col("beverage_order_rate").alias("_bev"), F.col("dessert_order_rate").alias("_des"),
        F.col("starter_order_rate").alias("_sta"),
        lookup(city_tier(F.col("city")), config.CITY_TIER_CODES, 0).alias("_tier"),
    )
    r = valid.select("request_id", "user_id", F.coalesce("ctx_city", F.lit("Mumbai")).alias("_city")).join(
        u, "user_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))

    def pick(known_col: str, default):
        return F.when(known, F.col(known_col)).otherwise(F.lit(default))

    return r.select(
        "request_id", "user_id",
        F.when(known, "personalized").otherwise("cold_start").alias("strategy"),
        pick("_seg", p["segment_enc"]).cast("int").alias("segment_enc"),
        pick("_bud", p["budget_enc"]).cast("int").alias("budget_enc"),
        pick("_logo", p["user_log_orders"]).cast("double").alias("user_log_orders"),
        F.when(known, F.coalesce(F.col("_cold"), F.lit(0))).otherwise(F.lit(p["is_cold_start"])).cast("int")
        .alias("is_cold_start"),
        pick("_bev", p["beverage_order_rate"]).alias("beverage_order_rate"),
        pick("_des", p["dessert_order_rate"]).alias("dessert_order_rate"),
        pick("_sta", p["starter_order_rate"]).alias("starter_order_rate"),
        F.when(known, F.col("_tier")).otherwise(
            F.when(F.col("_city").isin(config.METRO_CITIES), 2).otherwise(1)).cast("int").alias("city_tier_enc"),
    )


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    return user_lookup_frame(s.valid(), s.tables.users)


def cold_start_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Popularity top-k of the requested restaurant's menu available at the request's meal time."""
    s = ServingInputs(spark, data_dir)
    ctx = request_context_frame(s.valid()).select(
        "request_id",
        F.element_at(F.array(*[F.lit(m) for m in config.MEAL_TIMES]), F.col("meal_time_enc") + 1).alias("_meal"),
    )
    r = s.valid().select("request_id", "restaurant_id").join(ctx, "request_id").join(
        s.state().select("request_id", "cart_categories"), "request_id")
    m = broadcast_if_small(s.menu.select("item_id", "restaurant_id", "category", "popularity_score",
                                         "is_bestseller", "availability"))
    j = r.join(m, "restaurant_id").filter(ranking.available_at(F.col("availability"), F.col("_meal")))
    scored = j.withColumn("score", ranking.cold_start_score(
        F.col("popularity_score"), F.col("is_bestseller"), F.col("category"), F.col("cart_categories")))
    top = ranking.top_k(scored, k, [F.desc("score"), F.col("item_id")])
    return top.select("request_id", "rank", "item_id", "score",
                      F.lit("cold_start_popularity").alias("strategy"))


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score of every menu item of the requested restaurant, per request."""
    return rule_scores(ServingInputs(spark, data_dir))


def rule_scores(s: ServingInputs) -> DataFrame:
    menu = s.menu
    entry_cats = (
        s.cart_lines().join(broadcast_if_small(menu.select("item_id", "category")), "item_id")
        .groupBy("request_id").agg(F.collect_list("category").alias("cart_entry_categories"))
    )
    state = s.state().join(entry_cats, "request_id", "left").withColumn(
        "cart_entry_categories", F.coalesce("cart_entry_categories", F.array().cast("array<string>")))
    c = s.valid().select("request_id", "user_id", "restaurant_id").join(
        broadcast_if_small(menu.select("item_id", "restaurant_id", "category", "price", "is_bestseller", "is_veg")),
        "restaurant_id",
    )
    return ranking.rule_score(c, state, s.tables.users)


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (views rec_requests, menu_items, users)
# stating what the serving jobs return, composed from shared common tables.

REQUEST_CTES = """
req AS (SELECT request_id, any_value(received_at) AS received_at,
               CASE WHEN json_valid(any_value(body)) THEN any_value(body) END AS body
        FROM rec_requests GROUP BY request_id),
valid AS (SELECT request_id, received_at, body,
                 CAST(json_extract(body, '$.user_id') AS BIGINT) AS user_id,
                 CAST(json_extract(body, '$.restaurant_id') AS BIGINT) AS restaurant_id,
                 CAST(coalesce(json_array_length(body, '$.cart_items'), 0) AS BIGINT) AS cart_size
          FROM req
          WHERE json_type(body) = 'OBJECT'
            AND json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(body, '$.restaurant_id') IN ('BIGINT', 'UBIGINT')),
slots AS (SELECT request_id, body, unnest(range(1, cart_size + 1)) AS position FROM valid WHERE cart_size > 0),
entries AS (SELECT request_id, CAST(position AS INTEGER) AS position,
                   json_extract(body, '$.cart_items[' || (position - 1) || ']') AS entry FROM slots),
lines AS (SELECT request_id, position, CAST(json_extract(entry, '$.item_id') AS BIGINT) AS item_id,
                 CASE WHEN json_type(entry, '$.quantity') IN ('BIGINT', 'UBIGINT')
                      THEN CAST(json_extract(entry, '$.quantity') AS INTEGER) ELSE 1 END AS quantity
          FROM entries WHERE json_type(entry, '$.item_id') IN ('BIGINT', 'UBIGINT')),
"""

# From valid (request_id, user_id, restaurant_id) and lines (request_id, position, item_id) to reranked.
RANKING_CTES = """
state AS (SELECT v.request_id, CAST(count(l.item_id) AS INTEGER) AS cart_item_count,
                 coalesce(CAST(sum(CAST(m.price AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS cart_value,
                 list_sort(list_distinct(list(m.category))) AS cart_categories
          FROM valid v LEFT JOIN lines l USING (request_id) LEFT JOIN menu_items m ON m.item_id = l.item_id
          GROUP BY v.request_id),
priors(sc, tc, p) AS (VALUES
  ('main_course', 'side', 0.65), ('main_course', 'bread', 0.55), ('main_course', 'beverage', 0.60),
  ('main_course', 'dessert', 0.50), ('main_course', 'starter', 0.30), ('starter', 'main_course', 0.80),
  ('starter', 'beverage', 0.55), ('side', 'main_course', 0.70), ('side', 'bread', 0.45), ('side', 'beverage', 0.40),
  ('bread', 'main_course', 0.75), ('bread', 'side', 0.50), ('beverage', 'dessert', 0.35),
  ('combo', 'beverage', 0.65), ('combo', 'dessert', 0.40)),
targets AS (SELECT item_id, restaurant_id, category, coalesce(popularity_score, 0.0) AS pop,
                   row_number() OVER (PARTITION BY restaurant_id, category
                                      ORDER BY coalesce(popularity_score, 0.0) DESC, item_id) AS r
            FROM menu_items),
edges AS (SELECT s.item_id AS item_id_1, t.item_id AS item_id_2,
                 sign(least(greatest(CAST(p.p AS DOUBLE) * t.pop, 0.0), 1.0))
                 * floor(abs(least(greatest(CAST(p.p AS DOUBLE) * t.pop, 0.0), 1.0)) * 10000.0 + 0.5) / 10000.0
                   AS score
          FROM menu_items s JOIN priors p ON s.category = p.sc
          JOIN targets t ON t.restaurant_id = s.restaurant_id AND t.category = p.tc AND t.r <= 3
          WHERE s.item_id <> t.item_id),
idx AS (SELECT *, row_number() OVER (PARTITION BY item_id_1 ORDER BY score DESC, item_id_2) AS edge_rank FROM edges),
in_cart AS (SELECT DISTINCT request_id, item_id FROM lines),
comp_hits AS (SELECT l.request_id, i.item_id_2 AS item_id, l.position, i.edge_rank, i.score
              FROM lines l JOIN idx i ON i.item_id_1 = l.item_id AND i.edge_rank <= 30
              WHERE NOT EXISTS (SELECT 1 FROM in_cart c WHERE c.request_id = l.request_id AND c.item_id = i.item_id_2)),
comp AS (SELECT request_id, item_id, CAST(min(position) AS INTEGER) AS first_cart_position,
                CAST(arg_min(edge_rank, position * 1000000 + edge_rank) AS INTEGER) AS edge_rank
         FROM comp_hits GROUP BY ALL),
boost AS (SELECT request_id, item_id, max(score) AS boost FROM comp_hits WHERE edge_rank <= 10 GROUP BY ALL),
menu_side AS (SELECT v.request_id, m.item_id, m.category, m.is_bestseller,
                     CASE WHEN m.category = 'beverage' AND NOT list_contains(s.cart_categories, 'beverage') THEN 1
                          WHEN m.category = 'dessert' AND NOT list_contains(s.cart_categories, 'dessert') THEN 2
                          WHEN m.category = 'side' AND NOT list_contains(s.cart_categories, 'side') THEN 3
                          WHEN m.category = 'bread' AND list_contains(s.cart_categories, 'main_course')
                               AND NOT list_contains(s.cart_categories, 'bread') THEN 4 END AS gap_pos
              FROM valid v JOIN state s USING (request_id) JOIN menu_items m ON m.restaurant_id = v.restaurant_id
              WHERE NOT EXISTS (SELECT 1 FROM in_cart c WHERE c.request_id = v.request_id AND c.item_id = m.item_id)),
bestsellers AS (SELECT request_id, item_id, row_number() OVER (PARTITION BY request_id ORDER BY item_id) AS bs_rank
                FROM menu_side WHERE coalesce(is_bestseller, false)),
proposals AS (
  SELECT request_id, item_id, 0 AS src, first_cart_position AS k1, edge_rank AS k2 FROM comp
  UNION ALL SELECT request_id, item_id, 1, gap_pos, 0 FROM menu_side WHERE gap_pos IS NOT NULL
  UNION ALL SELECT request_id, item_id, 2, bs_rank, 0 FROM bestsellers WHERE bs_rank <= 50
  UNION ALL SELECT request_id, item_id, 3,
                   ('0x' || substr(md5('42:' || request_id || ':' || item_id), 1, 8))::BIGINT, 0 FROM menu_side),
firsts AS (SELECT request_id, item_id, arg_min(src, [src, k1, k2]) AS src, min([src, k1, k2]) AS k
           FROM proposals GROUP BY ALL),
cands AS (SELECT request_id, item_id, src, row_number() OVER (PARTITION BY request_id ORDER BY k, item_id) AS source_rank
          FROM firsts QUALIFY source_rank <= 150),
scored AS (SELECT c.request_id, c.item_id, c.src, m.category,
                  CAST(0.5 AS DOUBLE) * coalesce(b.boost, 0.0) + CAST(0.3 AS DOUBLE) * coalesce(m.popularity_score, 0.3)
                  + CAST(0.2 AS DOUBLE) * CAST(coalesce(m.is_bestseller, false) AS INTEGER) AS score
           FROM cands c JOIN menu_items m USING (item_id) LEFT JOIN boost b USING (request_id, item_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
                  row_number() OVER (PARTITION BY request_id, category ORDER BY score DESC, item_id) = 1 AS head,
                  count(*) OVER (PARTITION BY request_id) AS n
           FROM scored),
reranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY
                  CASE WHEN n > 10 THEN CAST(0.7 AS DOUBLE) * score
                       + (CAST(1.0 AS DOUBLE) - CAST(0.7 AS DOUBLE)) * CASE WHEN head THEN 0.5 ELSE 0.0 END
                       ELSE -CAST(rank AS DOUBLE) END DESC, score DESC, item_id) AS INTEGER) AS final_rank
             FROM ranked QUALIFY final_rank <= 10)
"""

SERVING_CTES = REQUEST_CTES + RANKING_CTES

REQUEST_PARSE_SQL = f"""
WITH {SERVING_CTES}
SELECT l.request_id, l.position, v.user_id, v.restaurant_id, l.item_id, l.quantity,
       json_extract_string(v.body, '$.context.timestamp') AS ctx_timestamp,
       json_extract_string(v.body, '$.context.city') AS ctx_city,
       json_extract_string(v.body, '$.context.zone') AS ctx_zone
FROM lines l JOIN valid v USING (request_id)
UNION ALL
SELECT request_id, 0, user_id, restaurant_id, NULL, NULL,
       json_extract_string(body, '$.context.timestamp'), json_extract_string(body, '$.context.city'),
       json_extract_string(body, '$.context.zone')
FROM valid WHERE cart_size = 0
"""

CART_STATE_SQL = f"""
WITH {SERVING_CTES},
f AS (SELECT *, list_contains(cart_categories, 'main_course') AS has_main_course,
             list_contains(cart_categories, 'beverage') AS has_beverage,
             list_contains(cart_categories, 'dessert') AS has_dessert,
             list_contains(cart_categories, 'starter') AS has_starter,
             list_contains(cart_categories, 'bread') AS has_bread FROM state)
SELECT request_id, cart_item_count, cart_value, cart_categories, has_main_course, has_beverage, has_dessert,
       has_starter, has_bread,
       round(0.4 * CAST(has_main_course AS INT) + 0.2 * CAST(has_beverage AS INT) + 0.15 * CAST(has_dessert AS INT)
             + 0.15 * CAST(has_starter AS INT) + 0.10 * CAST(has_bread AS INT), 4) AS meal_completeness
FROM f
"""

CANDIDATES_COMPLEMENT_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, item_id, first_cart_position, edge_rank FROM comp
"""

CANDIDATES_MEAL_GAP_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, item_id, category FROM menu_side WHERE gap_pos IS NOT NULL
"""

CANDIDATES_BESTSELLER_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, CAST(bs_rank AS INTEGER) AS rank, item_id FROM bestsellers WHERE bs_rank <= 50
"""

CANDIDATES_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, item_id, ['complement', 'meal_gap', 'bestseller', 'explore'][src + 1] AS source FROM cands
"""

CANDIDATES_EXPLORE_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, item_id FROM cands WHERE src = 3
"""

COMPLEMENT_BOOST_SQL = f"""
WITH {SERVING_CTES},
hits AS (SELECT l.request_id, i.item_id_2 AS item_id, i.score
         FROM (SELECT DISTINCT request_id, item_id FROM lines) l
         JOIN idx i ON i.item_id_1 = l.item_id AND i.edge_rank <= 10)
SELECT request_id, item_id, max(score) AS boost FROM hits GROUP BY ALL
"""

FALLBACK_SCORE_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, item_id, score FROM scored
"""

RANK_CANDIDATES_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, rank, item_id, category, score FROM ranked
"""

RERANK_CATEGORY_SQL = f"""
WITH {SERVING_CTES}
SELECT request_id, final_rank, item_id, score FROM reranked
"""

RECOMMEND_SQL = f"""
WITH {SERVING_CTES}
SELECT r.request_id, r.final_rank AS rank, r.item_id, m.item_name, m.category, m.price, r.score,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = v.user_id) THEN 'personalized'
            ELSE 'cold_start' END AS strategy
FROM reranked r JOIN menu_items m USING (item_id) JOIN valid v USING (request_id)
"""

REQUEST_TIME_CTES = r"""
ctx AS (SELECT v.request_id, v.received_at,
               try_cast(regexp_replace(trim(json_extract_string(v.body, '$.context.timestamp')),
                        '^(.*[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)(Z|[+-]\d{2}(:?\d{2})?)$', '\1') AS TIMESTAMP) AS parsed,
               coalesce(json_extract_string(v.body, '$.context.city'), 'Mumbai') AS city
        FROM valid v),
tm AS (SELECT request_id, coalesce(parsed, received_at) AS ts, parsed IS NULL AS used_fallback_time, city FROM ctx),
cal AS (SELECT *, hour(ts) AS hour, isodow(ts) - 1 AS weekday,
               CASE WHEN hour(ts) BETWEEN 6 AND 10 THEN 'breakfast' WHEN hour(ts) BETWEEN 11 AND 14 THEN 'lunch'
                    WHEN hour(ts) BETWEEN 15 AND 17 THEN 'snack' WHEN hour(ts) BETWEEN 18 AND 22 THEN 'dinner'
                    ELSE 'late_night' END AS meal_time
        FROM tm)
"""

REQUEST_CONTEXT_SQL = f"""
WITH {SERVING_CTES}, {REQUEST_TIME_CTES}
SELECT request_id, CAST(hour AS INTEGER) AS hour, CAST(weekday AS INTEGER) AS weekday,
       CAST(CASE meal_time WHEN 'breakfast' THEN 0 WHEN 'lunch' THEN 1 WHEN 'snack' THEN 2 WHEN 'dinner' THEN 3
            ELSE 4 END AS INTEGER) AS meal_time_enc,
       CAST(hour BETWEEN 12 AND 14 OR hour BETWEEN 19 AND 21 AS INTEGER) AS is_peak_hour,
       CAST(weekday >= 5 AS INTEGER) AS is_weekend,
       sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
       sin(2 * pi() * weekday / 7.0) AS dow_sin, cos(2 * pi() * weekday / 7.0) AS dow_cos,
       3 AS season_enc, 0 AS weather_enc, 0 AS is_festival,
       CASE WHEN city IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 2 ELSE 1 END AS city_tier_enc,
       used_fallback_time
FROM cal
"""

USER_LOOKUP_SQL = f"""
WITH {SERVING_CTES}
SELECT v.request_id, v.user_id,
       CASE WHEN u.user_id IS NOT NULL THEN 'personalized' ELSE 'cold_start' END AS strategy,
       CAST(CASE WHEN u.user_id IS NULL THEN 0 ELSE CASE u.user_segment WHEN 'new' THEN 0 WHEN 'occasional' THEN 1
            WHEN 'regular' THEN 2 WHEN 'frequent' THEN 3 WHEN 'power' THEN 4 ELSE 1 END END AS INTEGER) AS segment_enc,
       CAST(CASE WHEN u.user_id IS NULL THEN 1 ELSE CASE u.budget_tier WHEN 'budget' THEN 0 WHEN 'midrange' THEN 1
            WHEN 'premium' THEN 2 ELSE 1 END END AS INTEGER) AS budget_enc,
       CASE WHEN u.user_id IS NULL THEN 0.0 ELSE ln(1 + u.total_orders) END AS user_log_orders,
       CAST(CASE WHEN u.user_id IS NULL THEN 1 ELSE coalesce(CAST(u.total_orders <= 2 AS INTEGER), 0) END AS INTEGER)
            AS is_cold_start,
       CASE WHEN u.user_id IS NULL THEN 0.35 ELSE u.beverage_order_rate END AS beverage_order_rate,
       CASE WHEN u.user_id IS NULL THEN 0.15 ELSE u.dessert_order_rate END AS dessert_order_rate,
       CASE WHEN u.user_id IS NULL THEN 0.20 ELSE u.starter_order_rate END AS starter_order_rate,
       CAST(CASE WHEN u.user_id IS NULL THEN
                 CASE WHEN coalesce(json_extract_string(v.body, '$.context.city'), 'Mumbai')
                           IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 2 ELSE 1 END
            WHEN u.city IN ('Jaipur', 'Lucknow', 'Chandigarh', 'Indore', 'Bhopal', 'Surat') THEN 0
            WHEN u.city IN ('Pune', 'Kolkata', 'Chennai', 'Ahmedabad') THEN 1
            WHEN u.city IN ('Mumbai', 'Delhi', 'Bangalore', 'Hyderabad') THEN 2 ELSE 0 END AS INTEGER) AS city_tier_enc
FROM valid v LEFT JOIN users u USING (user_id)
"""

COLD_START_TOPK_SQL = f"""
WITH {SERVING_CTES}, {REQUEST_TIME_CTES},
s AS (SELECT v.request_id, m.item_id,
             coalesce(m.popularity_score, 0.0) + CASE WHEN coalesce(m.is_bestseller, false) THEN 0.5 ELSE 0.0 END
             + CASE WHEN m.category = 'beverage' AND NOT list_contains(st.cart_categories, 'beverage') THEN 0.6
                    WHEN m.category = 'dessert' AND NOT list_contains(st.cart_categories, 'dessert') THEN 0.4
                    WHEN m.category = 'side' AND NOT list_contains(st.cart_categories, 'side') THEN 0.5
                    ELSE 0.0 END AS score
      FROM valid v JOIN cal USING (request_id) JOIN state st USING (request_id)
      JOIN menu_items m ON m.restaurant_id = v.restaurant_id
      WHERE m.availability = 'all_day' OR (m.availability = 'morning_only' AND cal.meal_time = 'breakfast')
         OR (m.availability = 'lunch_dinner' AND cal.meal_time IN ('lunch', 'dinner'))
         OR (m.availability = 'evening_only' AND cal.meal_time = 'snack'))
SELECT request_id, CAST(rank AS INTEGER) AS rank, item_id, score, 'cold_start_popularity' AS strategy FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id) AS rank FROM s) WHERE rank <= 10
"""

RULE_SCORE_SQL = f"""
WITH {SERVING_CTES},
boosts(sc, tc, b) AS (VALUES ('main_course', 'beverage', 0.5), ('main_course', 'dessert', 0.4),
  ('main_course', 'side', 0.6), ('main_course', 'bread', 0.5), ('starter', 'main_course', 0.8),
  ('starter', 'beverage', 0.5), ('combo', 'beverage', 0.6), ('combo', 'dessert', 0.4)),
ent AS (SELECT l.request_id, m.category FROM lines l JOIN menu_items m USING (item_id)),
st AS (SELECT *, round(0.4 * CAST(list_contains(cart_categories, 'main_course') AS INT)
                      + 0.2 * CAST(list_contains(cart_categories, 'beverage') AS INT)
                      + 0.15 * CAST(list_contains(cart_categories, 'dessert') AS INT)
                      + 0.15 * CAST(list_contains(cart_categories, 'starter') AS INT)
                      + 0.10 * CAST(list_contains(cart_categories, 'bread') AS INT), 4) AS completeness FROM state),
c AS (SELECT v.request_id, v.user_id, m.item_id, m.category, m.price, m.is_bestseller, m.is_veg
      FROM valid v JOIN menu_items m ON m.restaurant_id = v.restaurant_id),
eb AS (SELECT c.request_id, c.item_id, sum(0.5 * CAST(b.b AS DOUBLE)) AS eb
       FROM c JOIN ent e USING (request_id) JOIN boosts b ON b.sc = e.category AND b.tc = c.category GROUP BY ALL),
t AS (SELECT c.*, st.cart_categories AS cats, st.completeness, st.cart_value, st.cart_item_count,
             coalesce(eb.eb, 0.0) AS eb, u.veg_preference
      FROM c JOIN st USING (request_id) LEFT JOIN eb USING (request_id, item_id) LEFT JOIN users u USING (user_id))
SELECT request_id, item_id,
       CASE WHEN coalesce(veg_preference, false) AND NOT coalesce(is_veg, true) THEN -1.0 ELSE
         least(greatest(
           CASE WHEN category = 'beverage' AND NOT list_contains(cats, 'beverage') THEN 0.6 ELSE 0.0 END
           + CASE WHEN category = 'dessert' AND NOT list_contains(cats, 'dessert')
                  THEN 0.4 + CASE WHEN completeness > 0.6 THEN 0.2 ELSE 0.0 END ELSE 0.0 END
           + CASE WHEN category = 'side' AND list_contains(cats, 'main_course') AND NOT list_contains(cats, 'side')
                  THEN 0.55 ELSE 0.0 END
           + eb
           + CASE WHEN coalesce(is_bestseller, false) THEN 0.1 ELSE 0.0 END
           - CASE WHEN cart_value > 0 AND price > 2.0 * cart_value / cart_item_count THEN 0.2 ELSE 0.0 END,
         0.0), 1.0) END AS rule_score
FROM t
"""

REQUEST_QUARANTINE_SQL = """
WITH req AS (SELECT request_id, any_value(received_at) AS received_at,
                    CASE WHEN json_valid(any_value(body)) THEN any_value(body) END AS body
             FROM rec_requests GROUP BY request_id),
t AS (SELECT request_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS is_obj,
             json_type(body, '$.user_id') AS ut, json_type(body, '$.restaurant_id') AS rt FROM req)
SELECT request_id, received_at,
       CASE WHEN NOT is_obj THEN 'malformed_json'
            WHEN ut IS NULL OR ut = 'NULL' THEN 'missing_user_id'
            WHEN ut NOT IN ('BIGINT', 'UBIGINT') THEN 'non_integer_user_id'
            WHEN rt IS NULL OR rt = 'NULL' THEN 'missing_restaurant_id'
            WHEN rt NOT IN ('BIGINT', 'UBIGINT') THEN 'non_integer_restaurant_id' END AS reason
FROM t
WHERE NOT is_obj OR ut IS NULL OR ut NOT IN ('BIGINT', 'UBIGINT') OR rt IS NULL OR rt NOT IN ('BIGINT', 'UBIGINT')
"""

RECOMMEND_RESPONSES_SQL = f"""
WITH {SERVING_CTES},
strat AS (SELECT v.request_id, v.user_id, v.restaurant_id,
                 CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = v.user_id) THEN 'personalized'
                      ELSE 'cold_start' END AS strategy FROM valid v),
recs AS (SELECT r.request_id, r.final_rank, r.item_id, m.item_name, m.category, m.price, round(r.score, 4) AS score
         FROM reranked r JOIN menu_items m USING (item_id))
SELECT s.request_id, s.user_id, s.restaurant_id,
       coalesce(list({{'item_id': x.item_id, 'item_name': x.item_name, 'category': x.category, 'price': x.price,
                      'score': x.score, 'strategy': s.strategy}} ORDER BY x.final_rank)
                FILTER (WHERE x.item_id IS NOT NULL), []) AS recommendations,
       CASE WHEN count(x.item_id) = 0 THEN 'no_candidates' ELSE any_value(s.strategy) END AS strategy_used
FROM strat s LEFT JOIN recs x USING (request_id)
GROUP BY s.request_id, s.user_id, s.restaurant_id
"""
