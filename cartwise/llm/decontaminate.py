"""Benchmark decontamination with a distributed positional inverted index.

The index stores the positions of test terms in the training texts.  For every
window of a test item its two rarest terms are looked up; a posting at position p
of a term at place i of the item puts the item at p - i, and places where the lists
of both terms meet are candidates.  There the item's other words are compared,
which gives exact phrase matches.  Terms that lie near the places they should have
give proximity matches.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import broadcast_counted, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Anything in ASCII but digits and letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Proximity matches: this share of an item's looked-up terms, displaced by at most so many words.
NEAR_SHARE = 0.6
NEAR_WORDS = 5
# Test terms and matches are broadcast up to these numbers of rows.
MAX_BROADCAST_TERMS = 1_000_000
MAX_BROADCAST_MATCHES = 1_000_000


def words(text: Column) -> Column:
    """Words of a text; A to Z are still in their own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _terms(items: DataFrame, text_col: str) -> DataFrame:
    """One row per word of an item: ``item``, ``place``, exact ``word``, folded ``term`` and the item's length ``n``."""
    return (items.select("item", words(F.translate(text_col, UPPER, LOWER)).alias("words"))
            .select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
            .withColumn("term", F.xxhash64(F.lower("word"))))


def _lookups(terms: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """The places of each item to look up: the two rarest terms of every window."""
    rated = terms.join(frequency, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    starts = F.sequence(F.greatest(F.col("place") - window + 1, F.lit(0)),
                        F.least("place", F.greatest(F.col("n") - window, F.lit(0))))
    rarest = Window.partitionBy("item", "start").orderBy("count", "place")
    return (rated.withColumn("start", F.explode(starts))
            .withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
            .select("item", "place", "term", "n").distinct())


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where items occur in documents: the id, ``item``, ``kind``, ``start`` and ``length``.

    ``exact``: a maximal stretch of ``length`` words from word ``start`` that equals words of
    the item and holds at least one window of ``window`` words (all words of a shorter item).
    ``near``: ``NEAR_SHARE`` of the looked-up terms stand within ``NEAR_WORDS`` of their places.

    Null or empty texts have no words and match nothing; neither do documents with a null id.
    Each text of ``items`` is matched once, for all its ids; ids may repeat or be null.
    """
    # Texts are told apart by their hash, as different ones may have one id.
    items = items.select(F.xxhash64(item_text_col).alias("item"), F.col(item_text_col).alias("text"), F.col(item_col).alias("name"))
    names = saved(items.select("item", "name").distinct())
    terms = saved(_terms(items, "text").distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # Words are folded one by one, as the items' are: some letters have another lower case at the end of a word.
    tokens = (texts.select("id", F.posexplode(words(F.col("text"))).alias("at", "word"))
              .select("id", "at", F.xxhash64(F.lower("word")).alias("term")))

    vocabulary = saved(terms.select("term").distinct())
    frequency = saved(tokens.join(broadcast_counted(vocabulary, MAX_BROADCAST_TERMS), "term").groupBy("term").count())
    lookups = saved(_lookups(terms, frequency, window))
    asked = saved(lookups.select("term").distinct())
    postings = saved(tokens.join(broadcast_counted(asked, MAX_BROADCAST_TERMS), "term"))

    aligned = (postings.join(broadcast_counted(lookups, MAX_BROADCAST_TERMS), "term")
               .select("id", "item", (F.col("at") - F.col("place")).alias("shift"), "place", "n").distinct()
               .groupBy("id", "item", "shift", "n").agg(F.count("*").alias("met")))
    aligned = saved(aligned)
    places = aligned.where(F.col("met") >= F.least(F.lit(2), "n")).select("id", "item", "shift")

    exact = _exact(texts, saved(places), terms, window)
    near = _near(aligned, lookups)
    return (exact.union(near).join(broadcast_counted(names, MAX_BROADCAST_TERMS), "item")
            .select(F.col("id").alias(id_col), F.col("name").alias("item"), "kind", "start", "length"))


def _exact(texts: DataFrame, places: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Compare the items' words with the documents' words at the candidate places."""
    expected = (places.join(broadcast_counted(terms, MAX_BROADCAST_TERMS), "item")
                .select("id", (F.col("shift") + F.col("place")).alias("at"), "word", "item", "shift", "n"))
    suspects = broadcast_counted(saved(places.select("id").distinct()), MAX_BROADCAST_MATCHES)
    there = (texts.join(suspects, "id", "left_semi")
             .select("id", F.posexplode(words(F.translate("text", UPPER, LOWER))).alias("at", "word")))
    # Matching words without a gap share the difference between position and rank.
    inside = Window.partitionBy("id", "item", "shift").orderBy("at")
    return (there.join(expected, ["id", "at", "word"]).distinct()
            .withColumn("stretch", F.col("at") - F.row_number().over(inside))
            .groupBy("id", "item", "shift", "n", "stretch").agg(F.min("at").alias("start"), F.count("*").alias("length"))
            .where(F.col("length") >= F.least(F.lit(window), "n"))
            .select("id", "item", F.lit("exact").alias("kind"), "start", "length"))


def _near(aligned: DataFrame, lookups: DataFrame) -> DataFrame:
    """Items whose looked-up terms meet within a few words of each other's shifts.

    Shifts fall into two grids of cells, one displaced by half a cell, so that any
    spread of ``NEAR_WORDS`` lies in one cell.
    """
    cell = 2 * NEAR_WORDS
    grids = F.array(*(F.struct(F.lit(g).alias("grid"), F.floor((F.col("shift") + g * NEAR_WORDS) / cell).alias("cell"))
                      for g in (0, 1)))
    wanted = lookups.groupBy("item").agg(F.count("*").alias("wanted"))
    return (aligned.select("id", "item", "shift", "met", F.explode(grids).alias("g"))
            .groupBy("id", "item", "g").agg(F.sum("met").alias("met"), F.min("shift").alias("start"))
            .join(wanted, "item")
            .where((F.col("wanted") > 2) & (F.col("met") >= NEAR_SHARE * F.col("wanted")))
            .groupBy("id", "item").agg(F.min("start").alias("start"))
            .select("id", "item", F.lit("near").alias("kind"), "start", F.lit(None).cast("long").alias("length")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit`` (words inside exact matches), ``items``
    (sorted array of the matched items) and ``near_items``, items with proximity matches only.
    Items with a null id count in ``n_hit`` and have no entry in the arrays."""
    matches = saved(benchmark_matches(docs, items, window, id_col, text_col, item_col, item_text_col))
    exact = F.col("kind") == "exact"
    spans = F.array_sort(F.collect_set(F.when(exact, F.struct("start", (F.col("start") + F.col("length")).alias("end")))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["at"], x["end"]).alias("at"),
                              (s["n"] + F.greatest(x["end"] - F.greatest(s["at"], x["start"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    found = (matches.groupBy(F.col(id_col).alias("match_id"))
             .agg(spans.alias("spans"), F.collect_set(F.when(exact, F.col("item"))).alias("items"),
                  F.collect_set(F.when(~exact, F.col("item"))).alias("near"))
             .select("match_id", covered.alias("n_hit"), F.array_sort("items").alias("items"),
                     F.array_sort(F.array_except("near", "items")).alias("near_items")))
    found = broadcast_counted(saved(found), MAX_BROADCAST_MATCHES)
    none = F.array().cast(f"array<{dict(items.dtypes)[item_col]}>")
    return (docs.select(F.col(id_col), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
            .join(found, F.col(id_col) == F.col("match_id"), "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, without those that hold a window of an item word for word."""
    matches = benchmark_matches(docs, items, window, id_col, text_col).where("kind = 'exact'")
    found = broadcast_counted(saved(matches.select(F.col(id_col).alias("match_id")).distinct()), MAX_BROADCAST_MATCHES)
    return docs.join(found, F.col(id_col) == F.col("match_id"), "left_anti")
