"""Table maintenance and derived training inputs: clean raw tables, negative slates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import carts, sampling
from cartwise.sources.tables import TABLES, read_table


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the nine raw tables with their declared schemas (failing on a missing or
    mistyped column), turn NaN into null, drop exact repeated rows and write each
    table once as Parquet (overwrite, so reruns never duplicate).  Returns the
    per-table read and written row counts."""
    from cartwise.plans.training import workspace

    base = out_dir or workspace(spark, data_dir, "clean")
    rows = []
    for name in TABLES:
        df = read_table(spark, data_dir, name)
        target = os.path.join(base, name)
        df.dropDuplicates().write.mode("overwrite").parquet(target)
        rows.append((name, df.count(), spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def negative_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartwise.plans.features import FeatureInputs

    f = FeatureInputs(spark, data_dir)
    snaps = carts.cart_snapshots(f.seq_lines(), keep=["restaurant_id"])
    return sampling.negative_slates(snaps, f.t.menu_items)


# ----------------------------------------------------------------------------- reference SQL

NEGATIVE_SLATES_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY added_at, order_item_id) AS seq
           FROM (SELECT DISTINCT * FROM order_lines)),
s AS (SELECT order_id, restaurant_id, seq AS sequence, item_id AS next_item_added,
             count(*) OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS cart_item_count FROM l),
sz AS (SELECT restaurant_id, count(*) AS menu_size FROM menu_items GROUP BY 1),
snap AS (SELECT s.*, 8 + ('0x' || substr(md5('42:' || s.order_id || ':' || s.sequence || ':size'), 1, 8))::BIGINT % 3
                 AS slate_size, sz.menu_size
         FROM s JOIN sz USING (restaurant_id) WHERE s.cart_item_count >= 1 AND sz.menu_size >= 2),
neg AS (SELECT order_id, sequence, item_id, false AS is_positive_label FROM (
          SELECT sn.order_id, sn.sequence, m.item_id, sn.slate_size, sn.menu_size,
                 row_number() OVER (PARTITION BY sn.order_id, sn.sequence ORDER BY
                   ('0x' || substr(md5('42:' || sn.order_id || ':' || sn.sequence || ':' || m.item_id), 1, 8))::BIGINT,
                   m.item_id) AS r
          FROM snap sn JOIN menu_items m ON m.restaurant_id = sn.restaurant_id AND m.item_id <> sn.next_item_added)
        WHERE r <= least(slate_size, menu_size) - 1),
slate AS (SELECT order_id, sequence, next_item_added AS item_id, true AS is_positive_label FROM snap
          UNION ALL SELECT * FROM neg)
SELECT order_id, sequence, item_id,
       CAST(row_number() OVER (PARTITION BY order_id, sequence ORDER BY
         ('0x' || substr(md5('42:' || order_id || ':' || sequence || ':' || item_id || ':pos'), 1, 8))::BIGINT,
         item_id) AS INTEGER) AS position,
       is_positive_label
FROM slate
"""

LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written"
    for t in TABLES
)
