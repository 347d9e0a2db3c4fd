"""Small column-expression helpers: lookups, clamps, flags and hash order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise import config


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: Mapping[str, object], default: object) -> Column:
    """Exact-match lookup of a string column in a literal map, with a default.

    Folds into a literal map at plan time; null or unknown keys give the default.
    """
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col_of(c)), F.lit(default))


def round_to(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero the way C's ``round(x * 10^d) / 10^d`` does.

    Unlike Spark's ``round`` (which rounds the shortest decimal text of the
    double), this follows IEEE arithmetic, so results agree with other SQL
    engines, e.g. 0.02405 -> 0.024.  ``y - floor(y)`` is exact, so the half
    test is exact too.
    """
    x = col_of(c).cast("double")
    p = F.lit(float(10 ** digits))
    y = F.abs(x) * p
    f = F.floor(y)
    r = f + F.when(y - f >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(x) * r / p


def round_nearest(c: str | Column, digits: int) -> Column:
    """Round a double to the nearest decimal by its exact binary value, as Python's ``round`` does.

    410.165 is stored as a little more and gives 410.17; 410.16499999999996 gives 410.16.
    """
    return F.call_function("format_number", col_of(c).cast("double"), F.lit("0." + "0" * digits)).cast("double")


def exact_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of a column of values with at most ``scale`` decimals, summed exactly.

    The decimal sum does not depend on the order rows arrive in, so the result
    is the same however the data is partitioned (a double sum is not).
    """
    x = col_of(c)
    return F.sum(x.cast(f"decimal(38,{scale})")).cast("double") / F.count(x)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_of(c), F.lit(lo)), F.lit(hi))


def flag(c: str | Column) -> Column:
    """Boolean to 0/1 integer, null as 0."""
    return F.coalesce(col_of(c).cast("int"), F.lit(0))


def city_tier(city: str | Column) -> Column:
    """metro / tier1 / tier2 by exact city name, else null."""
    c = col_of(city)
    return (
        F.when(c.isin(config.METRO_CITIES), "metro")
        .when(c.isin(config.TIER1_CITIES), "tier1")
        .when(c.isin(config.TIER2_CITIES), "tier2")
    )


def completeness(main: Column, beverage: Column, dessert: Column, starter: Column, bread: Column) -> Column:
    """Meal completeness from the five presence flags, rounded to 4 places."""
    w = config.COMPLETENESS_WEIGHTS
    total = (
        F.lit(w["main_course"]) * flag(main)
        + F.lit(w["beverage"]) * flag(beverage)
        + F.lit(w["dessert"]) * flag(dessert)
        + F.lit(w["starter"]) * flag(starter)
        + F.lit(w["bread"]) * flag(bread)
    )
    return round_to(total, 4)


def hash_order(*cols: str | Column, seed: int = config.HASH_SEED) -> Column:
    """A repeatable pseudo-random sort key (never ``rand()``, which changes on retry)."""
    return F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])


def portable_hash_order(*cols: str | Column, seed: int = config.HASH_SEED) -> Column:
    """A repeatable sort key that SQL engines can reproduce: the first 32 bits of
    ``md5('seed:col1:col2...')`` as an integer.  Used where an arbitrary but
    checkable order is wanted (exploration candidates)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


# Chebyshev fit of erfc (Numerical Recipes form), lowest power first.
ERFC_COEFFS = [
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
]


def norm_cdf_sql(x: str) -> str:
    """The same standard normal distribution function as SQL text over expression ``x``."""
    z = f"(({x}) / {2.0 ** 0.5!r})"
    t = f"(1.0 / (1.0 + 0.5 * abs({z})))"
    poly = f"{ERFC_COEFFS[-1]!r}"
    for cf in reversed(ERFC_COEFFS[:-1]):
        poly = f"({cf!r} + {t} * {poly})"
    erfc_abs = f"({t} * exp(-abs({z}) * abs({z}) + {poly}))"
    return f"(1.0 - 0.5 * CASE WHEN {z} >= 0 THEN {erfc_abs} ELSE 2.0 - {erfc_abs} END)"


def norm_cdf(x: str | Column) -> Column:
    """Standard normal distribution function as a pure expression.

    Uses the complementary error function's Chebyshev fit (fractional error
    below 1.2e-7), so it stays inside whole-stage code generation.
    """
    z = col_of(x) / F.lit(2.0**0.5)
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * a)
    coeffs = ERFC_COEFFS
    poly = F.lit(coeffs[-1])
    for cf in reversed(coeffs[:-1]):
        poly = F.lit(cf) + t * poly
    erfc_abs = t * F.exp(-a * a + poly)
    erfc = F.when(z >= 0, erfc_abs).otherwise(F.lit(2.0) - erfc_abs)
    return F.lit(1.0) - F.lit(0.5) * erfc
