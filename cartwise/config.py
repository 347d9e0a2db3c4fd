"""Fixed business constants: encodings, calendar rules, priors and defaults.

The values below are the product's published rules; they are kept together so
a caller can read (and, through function arguments, override) them in one place.
"""

from __future__ import annotations

# Ordinal encodings: value -> code, with the code used for null/unknown values.
SEGMENT_CODES = {"new": 0, "occasional": 1, "regular": 2, "frequent": 3, "power": 4}
SEGMENT_DEFAULT = 1
BUDGET_CODES = {"budget": 0, "midrange": 1, "premium": 2}
BUDGET_DEFAULT = 1
ZONE_CODES = {"student": 0, "business": 1, "residential": 2, "ithub": 3}
ZONE_DEFAULT = 0
MEAL_PATTERN_CODES = {"all": 0, "lunch_dinner": 1, "dinner_only": 2, "lunch_only": 3, "random": 4}
MEAL_PATTERN_DEFAULT = 0
CITY_TIER_CODES = {"tier2": 0, "tier1": 1, "metro": 2}
RESTAURANT_TYPE_CODES = {
    "chain": 0,
    "independent_premium": 1,
    "local_favorite": 2,
    "cloud_kitchen": 3,
    "street_food": 4,
}
RESTAURANT_TYPE_DEFAULT = 2
CATEGORY_CODES = {
    "main_course": 0,
    "starter": 1,
    "side": 2,
    "bread": 3,
    "beverage": 4,
    "dessert": 5,
    "combo": 6,
}
CATEGORY_DEFAULT = 0
AVAILABILITY_CODES = {"all_day": 0, "morning_only": 1, "evening_only": 2, "lunch_dinner": 3}
AVAILABILITY_DEFAULT = 0
MEAL_TIME_CODES = {"breakfast": 0, "lunch": 1, "snack": 2, "dinner": 3, "late_night": 4}
MEAL_TIME_DEFAULT = 1
SEASON_CODES = {"summer": 0, "monsoon": 1, "festival": 2, "winter": 3}
SEASON_DEFAULT = 3
WEATHER_CODES = {"clear": 0, "cloudy": 1, "rainy": 2, "stormy": 3}
WEATHER_DEFAULT = 0

CATEGORIES = ["main_course", "starter", "side", "bread", "beverage", "dessert", "combo"]
MEAL_TIMES = ["breakfast", "lunch", "snack", "dinner", "late_night"]
SEGMENTS = ["new", "occasional", "regular", "frequent", "power"]

# City tiers, by exact city name.
METRO_CITIES = ["Mumbai", "Delhi", "Bangalore", "Hyderabad"]
TIER1_CITIES = ["Pune", "Kolkata", "Chennai", "Ahmedabad"]
TIER2_CITIES = ["Jaipur", "Lucknow", "Chandigarh", "Indore", "Bhopal", "Surat"]

# Meal-part weights of the completeness score (sides and combos add nothing).
COMPLETENESS_WEIGHTS = {
    "main_course": 0.4,
    "beverage": 0.2,
    "dessert": 0.15,
    "starter": 0.15,
    "bread": 0.10,
}

# Complement priors p(source category -> target category).
COMPLEMENT_PRIORS = {
    "main_course": {"side": 0.65, "bread": 0.55, "beverage": 0.60, "dessert": 0.50, "starter": 0.30},
    "starter": {"main_course": 0.80, "beverage": 0.55},
    "side": {"main_course": 0.70, "bread": 0.45, "beverage": 0.40},
    "bread": {"main_course": 0.75, "side": 0.50},
    "beverage": {"dessert": 0.35},
    "combo": {"beverage": 0.65, "dessert": 0.40},
    "dessert": {},
}
COMPLEMENT_TARGETS_PER_CATEGORY = 3

# Meal-completion boosts used by the rule score (cart category -> item category).
COMPLETION_BOOSTS = {
    "main_course": {"beverage": 0.5, "dessert": 0.4, "side": 0.6, "bread": 0.5},
    "starter": {"main_course": 0.8, "beverage": 0.5},
    "combo": {"beverage": 0.6, "dessert": 0.4},
}

# Availability rule: which availability values may be served at each meal time.
AVAILABILITY_BY_MEAL_TIME = {
    "breakfast": ["all_day", "morning_only"],
    "lunch": ["all_day", "lunch_dinner"],
    "snack": ["all_day", "evening_only"],
    "dinner": ["all_day", "lunch_dinner"],
    "late_night": ["all_day"],
}

# Fixed uplift in acceptance by user segment, and the default for others.
SEGMENT_UPLIFT = {"new": 0.08, "occasional": 0.10, "regular": 0.14, "frequent": 0.18, "power": 0.22}
SEGMENT_UPLIFT_DEFAULT = 0.12
PRIORITY_SEGMENTS = ["frequent", "power"]

# Profile used for a user id that is not in the user table.
UNKNOWN_USER_PROFILE = {
    "segment_enc": 0,
    "budget_enc": 1,
    "zone_enc": 1,
    "user_log_orders": 0.0,
    "is_cold_start": 1,
    "is_sparse_user": 0,
    "beverage_order_rate": 0.35,
    "dessert_order_rate": 0.15,
    "starter_order_rate": 0.20,
    "offer_redemption_rate": 0.40,
    "price_sensitivity": 0.50,
    "avg_order_value": 350.0,
}

# Serving defaults for restaurants and items missing from the feature tables.
RESTAURANT_SERVING_DEFAULTS = {
    "rtype_enc": 2,
    "cuisine_enc": 0,
    "rest_price_norm": 0.5,
    "rest_rating_norm": 0.8,
    "rest_log_orders": 3.0,
    "chain_indicator": 0,
    "cloud_kitchen": 0,
    "is_new_restaurant": 0,
}
ITEM_SERVING_DEFAULTS = {
    "category_enc": 0,
    "log_price": 5.0,
    "rating_norm": 0.8,
    "pop_score": 0.3,
    "is_bestseller": 0,
    "is_veg": 1,
    "is_new_item": 0,
    "is_spicy": 0,
    "addon_ratio": 0.3,
}

# Candidate generation and re-ranking defaults.
N_CANDIDATES = 150
COMPLEMENT_CANDIDATE_K = 30
BESTSELLER_CANDIDATE_K = 50
BOOST_EDGE_K = 10
RERANK_LAMBDA = 0.7
RERANK_K = 10
NEW_CATEGORY_BONUS = 0.5

# Ordered model features (54).
USER_FEATURES = [
    "segment_enc", "budget_enc", "zone_enc", "user_log_orders", "is_cold_start", "is_sparse_user",
    "beverage_order_rate", "dessert_order_rate", "starter_order_rate", "offer_redemption_rate",
    "price_sensitivity", "avg_order_value",
]
RESTAURANT_FEATURES = [
    "rtype_enc", "cuisine_enc", "rest_price_norm", "rest_rating_norm", "rest_log_orders",
    "chain_indicator", "cloud_kitchen", "is_new_restaurant",
]
ITEM_FEATURES = [
    "category_enc", "log_price", "rating_norm", "pop_score", "is_bestseller", "is_veg",
    "is_new_item", "is_spicy", "addon_ratio",
]
CART_FEATURES = [
    "cart_item_count", "cart_value_log", "meal_completeness_score", "has_main_course", "has_beverage",
    "has_dessert", "has_starter", "has_bread", "missing_beverage", "missing_dessert", "missing_starter",
    "missing_bread", "is_single_item_cart",
]
CONTEXT_FEATURES = [
    "meal_time_enc", "season_enc", "weather_enc", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "is_festival", "is_weekend", "is_peak_hour",
]
INTERACTION_FEATURES = ["avg_complementarity", "position_bias"]
MODEL_FEATURES = (
    USER_FEATURES + RESTAURANT_FEATURES + ITEM_FEATURES + CART_FEATURES + CONTEXT_FEATURES
    + INTERACTION_FEATURES
)
LABEL = "label"

# Seed of every repeatable pseudo-random choice (hash order).
HASH_SEED = 42
