"""Rendezvous sharding: stable record keys over weighted shards.

Each (key, shard) pair gets a hash-derived score and the record goes to the shard
with the best score.  A shard's scores do not depend on the other shards, so one
more shard only takes records over from the others, and a removed shard only
hands its own records out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows that one numbering step sorts together.
ROWS_PER_RUN = 200_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to n - 1) of ``key``; shard i receives a share of records
    proportional to ``weights[i]``.  Null keys count as one key."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = F.coalesce(key.cast("string"), F.lit("\0null"))

    def score(shard: int, weight: float) -> Column:
        # A uniform number in (0, 1) from the top 52 hash bits; -weight / ln(u) is
        # largest for a shard with probability weight / sum of weights.
        u = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 12).cast("double") + 0.5) / F.lit(float(1 << 52))
        return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within(df: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A group is cut into hash runs of about ``ROWS_PER_RUN`` rows; runs are
    numbered separately and shifted by the sizes of the runs before them, so no
    task sorts a whole group.  The order is fixed by the ``order`` columns, not sorted by them.
    """
    runs = max(32, -(-df.count() // ROWS_PER_RUN))
    run = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (run.groupBy(group, "_run").count()
              .select(group, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_run").orderBy(*order)
    return (run.withColumn("_row", F.row_number().over(inside) - 1)
            .join(shifts, [group, "_run"])
            .withColumn(slot, (F.col("_row") + F.col("_shift")).cast("long"))
            .drop("_run", "_row", "_shift"))


def shard_documents(docs: DataFrame, weights: list[float], grown_weights: list[float] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard documents by id and number them inside their shard.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard under ``grown_weights``
    (default: one more shard of the first one's weight).  A null or empty text
    has no bytes and checksum 0.  Rows that repeat an id share its shard and get
    slots of their own; an empty table gives no rows.
    """
    grown = grown_weights or [*weights, weights[0]]
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), grown).alias("grown_shard"),
    )
    return (number_within(rows, "shard", [id_col, "text_crc32", "size"])
            .select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard"))
