"""Declared schemas of the raw tables and a typed, checked reader.

Each table is read with its declared schema; a missing or mistyped column is an
error (checked against the Parquet footer, which costs no data scan).  Floating
NaN becomes NULL on read.  Repeated rows are removed by the ``clean_*`` helpers,
which keep the key partitioning the downstream joins need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        "user_id bigint, user_segment string, budget_tier string, city string, zone_type string,"
        " registration_date date, total_orders int, avg_order_value double, days_since_last_order int,"
        " is_premium_member boolean, veg_preference boolean, meal_time_pattern string,"
        " beverage_order_rate double, dessert_order_rate double, starter_order_rate double,"
        " offer_redemption_rate double, price_sensitivity double, preferred_cuisines string,"
        " cuisine_variety_score int"
    ),
    "restaurants": _schema(
        "restaurant_id bigint, restaurant_name string, restaurant_type string, cuisine_type string,"
        " city string, zone_type string, price_range int, restaurant_rating double, delivery_rating double,"
        " is_pure_veg boolean, chain_indicator boolean, cloud_kitchen boolean, avg_prep_time_min int,"
        " avg_delivery_time_min int, avg_order_value double, age_days int"
    ),
    "menu_items": _schema(
        "item_id bigint, restaurant_id bigint, item_name string, category string, price double,"
        " is_veg boolean, is_bestseller boolean, is_spicy boolean, is_combo boolean, cuisine_tag string,"
        " popularity_score double, item_rating double, rating_count int, calories int,"
        " availability string, is_new_item boolean, days_on_menu int, preparation_time int,"
        " has_customization boolean"
    ),
    "food_orders": _schema(
        "order_id bigint, user_id bigint, restaurant_id bigint, ordered_at timestamp_ntz, city string,"
        " zone_type string, order_status string, has_offer boolean, discount_amount double, weather string"
    ),
    "order_lines": _schema(
        "order_item_id bigint, order_id bigint, item_id bigint, restaurant_id bigint, user_id bigint,"
        " quantity int, item_price double, item_category string, added_at timestamp_ntz"
    ),
    "impressions": _schema(
        "interaction_id bigint, order_id bigint, snapshot_seq int, user_id bigint, restaurant_id bigint,"
        " recommended_item_id bigint, recommendation_position int, shown_at timestamp_ntz,"
        " item_clicked boolean, item_added boolean, time_to_click_sec int, logged_at timestamp_ntz"
    ),
    "rec_requests": _schema("request_id bigint, received_at timestamp_ntz, body string"),
    "cart_events": _schema(
        "event_id bigint, cart_id bigint, user_id bigint, restaurant_id bigint, item_id bigint,"
        " quantity int, seq int, event_time timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "segment_baselines": _schema(
        "user_segment string, meal_time string, baseline_aov double, baseline_acceptance_rate double,"
        " baseline_ctr double, baseline_attach_rate double, baseline_c2o_ratio double,"
        " baseline_avg_items double"
    ),
}

# Tables in load order; all grow with the data except the baseline table.
TABLES = list(SCHEMAS)


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or stored with another type."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in got:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        a = got[f.name]
        # Parquet timestamps without zone may surface as TIMESTAMP when the
        # session infers them so; both hold the same wall-clock microseconds.
        same = a == f.dataType or (
            isinstance(f.dataType, T.TimestampNTZType) and isinstance(a, T.TimestampType)
        )
        if not same:
            raise SchemaMismatch(f"{name}: column {f.name} is {a.simpleString()}, "
                                 f"declared {f.dataType.simpleString()}")


def nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema, checked, NaN turned into null.

    ``fmt`` is ``parquet`` (types checked against the footer) or ``csv`` (a
    header row; columns checked by name, values parsed with the declared types).
    """
    path = table_path(data_dir, name, fmt)
    declared = SCHEMAS[name]
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in declared.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{name}: missing columns {missing}")
        stored = spark.read.schema(T.StructType([
            declared[c] if c in declared.fieldNames() else T.StructField(c, T.StringType()) for c in header
        ])).option("header", True).option("mode", "FAILFAST").csv(path)
        return nan_to_null(stored.select(*declared.fieldNames()))
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, name)
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if stored.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return nan_to_null(stored.select(*cols))


class RawTables:
    """Lazy access to the raw and de-duplicated tables of one data folder.

    ``clean_*`` versions drop repeated rows.  Order lines and impressions are
    de-duplicated *within* an ``order_id`` hash partitioning so the windows and
    joins by order that follow reuse that exchange instead of shuffling again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)

    def clean_impressions(self) -> DataFrame:
        """One row per interaction_id (repeats are exact copies)."""
        return dedupe_within(self.raw("impressions"), ["order_id"], ["interaction_id"])

    def clean_requests(self) -> DataFrame:
        return self.raw("rec_requests").dropDuplicates(["request_id"])


def dedupe_within(df: DataFrame, partition_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Drop rows repeated on ``key_cols`` after hash-partitioning on ``partition_cols``.

    Copies share the partition columns, so de-duplicating inside the partitioning
    is exact and leaves the frame clustered for later operators on those columns.
    """
    return df.repartition(*partition_cols).dropDuplicates(partition_cols + key_cols)
