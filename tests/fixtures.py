"""Small hand-built tables shared by the tests (all values invented for the tests)."""

from pyspark.sql import functions as F

from cartwise.sources.tables import SCHEMAS

R1 = 2000000000001
MENU = [
    # item, category, price, veg, bestseller, popularity, availability
    (1, "main_course", 300.0, False, True, 0.8, "all_day"),
    (2, "side", 60.0, True, False, 0.5, "all_day"),
    (3, "beverage", 80.0, True, False, 0.4, "all_day"),
    (4, "dessert", 90.0, True, False, 0.3, "lunch_dinner"),
    (5, "bread", 40.0, True, False, 0.2, "morning_only"),
    (6, "combo", 700.0, False, False, 0.1, "all_day"),
]


def frame(spark, name, rows):
    """Rows given as dicts; missing columns are null; types follow the declared schema."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def menu(spark, restaurant_id=R1):
    return frame(spark, "menu_items", [
        dict(item_id=i, restaurant_id=restaurant_id, item_name=f"Dish {i}", category=c, price=p, is_veg=v,
             is_bestseller=b, is_spicy=False, is_combo=c == "combo", cuisine_tag="Test", popularity_score=pop,
             availability=a, is_new_item=False, days_on_menu=10, preparation_time=10, rating_count=1,
             has_customization=False)
        for i, c, p, v, b, pop, a in MENU
    ])


def requests(spark, bodies):
    """(request_id, body) pairs with a fixed receipt time."""
    return spark.createDataFrame(
        [(rid, body) for rid, body in bodies], "request_id bigint, body string"
    ).select("request_id", F.lit("2025-12-01 13:30:00").cast("timestamp_ntz").alias("received_at"), "body")
