"""Quality rules: a table of thresholds compiled into Spark column expressions.

No user functions: word, symbol, stop-word, line and repetition measures are
built-in array and string functions evaluated in one pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Very frequent words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and Polish prose.
STOP_WORDS = (
    "the of and to in that is was for it with as on be at by this are from or "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les et des en un une du dans est que pour qui sur par pas au avec "
    "el los las y del se por con una su para al lo como más o sus "
    "il di che non per sono della gli anche alla è "
    "os não uma mais dos das ao são também "
    "het een van niet zijn voor met ook maar aan "
    "och att det som på är av inte till den "
    "nie się na jest że jak od przez dla tego"
).split()

# Above this many bytes for each character a text is mostly in another script than Latin, and no stop word is expected.
LATIN_BYTES = 1.4

# A text is kept if each measure lies within its bounds (None: open); a measure that is null judges nothing.
RULES: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 20.0),
    "symbols_per_word": (None, 0.3),
    "stop_words": (1, None),
    "dup_line_share": (None, 0.5),
}


def _shifted(xs: Column, by: int) -> Column:
    return F.slice(xs, by + 1, F.greatest(F.size(xs) - by, F.lit(0)))


def run_hashes(words: Column, window: int = WINDOW) -> Column:
    """A hash for each run of ``window`` words, in order."""
    runs = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))))
    return F.slice(runs, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def words_in_repeated_runs(runs: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs whose hash occurs more than once.

    Only arrays with an equal pair are sorted to find where repeated runs start.
    """
    at = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(at, _shifted(at, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    gaps = F.zip_with(starts, _shifted(starts, 1), lambda a, b: F.least(b - a, F.lit(window)))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered).cast("long")


def _measure(rows: DataFrame) -> DataFrame:
    """From columns ``row`` and ``text`` to ``row`` and ``measures``, all counts and ratios of the text.

    A null text counts as empty: no words, all ratios 0.  ``stop_words`` counts different ones in lower case, with a
    capital or all in capitals; it is null for texts that are not in Latin script.
    """
    text, spaces = F.col("text"), "[" + SPACE + "]+"
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(SPACE))) > 0)
    n = F.size("words").cast("long")
    spellings = sorted({spelt for w in STOP_WORDS for spelt in (w, w.capitalize(), w.upper())})
    return (
        rows.select("row", F.coalesce("text", F.lit("")).alias("text"))
        .select("row",
                F.array_remove(F.split(text, spaces), "").alias("words"), lines.alias("lines"),
                F.regexp_count(text, F.lit("[" + SYMBOLS + "]")).cast("long").alias("n_symbols"),
                F.length(F.regexp_replace(text, spaces, "")).cast("long").alias("word_chars"),
                (F.octet_length(text) <= LATIN_BYTES * F.length(text)).alias("latin"))
        .select("row", "n_symbols", "word_chars", n.alias("n_words"), F.size("lines").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.col("latin"), F.size(F.array_intersect("words", F.array(*map(F.lit, spellings))))).alias("stop_words"),
                run_hashes(F.col("words")).alias("runs"))
        .select("row", F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines",
            words_in_repeated_runs(F.col("runs")).alias("n_repeat_words"),
            F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0.0)).alias("mean_word_chars"),
            F.coalesce(F.try_divide("n_symbols", "n_words"), F.lit(0.0)).alias("symbols_per_word"),
            "stop_words",
            F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("dup_line_share"),
        ).alias("measures"))
    )


def passes(measures: Column, rules: dict[str, tuple[float | None, float | None]] = RULES) -> Column:
    """Compile a threshold table into one condition over the measures."""
    tests = [F.lit(True)]
    for name, (low, high) in rules.items():
        if low is not None:
            tests.append(F.coalesce(measures[name] >= low, F.lit(True)))
        if high is not None:
            tests.append(F.coalesce(measures[name] <= high, F.lit(True)))
    return reduce(lambda a, b: a & b, tests)


def base_failure(measures: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated 8-word runs."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def assess_quality(docs: DataFrame, rules: dict[str, tuple[float | None, float | None]] = RULES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every text: ``base_failed`` (see ``base_failure``) and
    ``kept``, true if that is false and every measure is within ``rules``.

    Null and empty texts have no words and fail; repeated rows are judged alike.
    """
    m = F.col("measures")
    return (_measure(docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text")))
            .select(F.col("row").alias(id_col), "measures.*", base_failure(m).alias("base_failed"),
                    (~base_failure(m) & passes(m, rules)).alias("kept")))


def keep_quality(docs: DataFrame, rules: dict[str, tuple[float | None, float | None]] = RULES,
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text ``assess_quality`` would keep."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    m = F.col("measures")
    judged = _measure(docs.select(row.alias("row"), F.col(text_col).alias("text")))
    # The row number keeps Spark from moving the condition below the measures and computing them again for each test.
    return (judged.select("row", "measures", F.monotonically_increasing_id().alias("place"))
            .where((F.col("place") >= 0) & ~base_failure(m) & passes(m, rules)).select("row.*"))
