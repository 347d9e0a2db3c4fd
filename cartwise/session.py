"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting for hot restaurants), wall-clock UTC session time, and
# ANSI semantics (errors instead of silent overflow).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cartwise",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered.  On a cluster the
    setting is required: a machine-local folder would not survive executor loss.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not conf:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="cartwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf)
    return conf


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def partitioned_once(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Settings for jobs that join large tables by one key, alone or with other columns.

    Joins by several columns reuse a partitioning by one of them, so rows must be spread evenly over that
    column.  Such a task then does the work of many, so partitions are kept small: one for 4 MB of stored input.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                "spark.sql.shuffle.partitions": str(max(partitions, input_bytes // (4 * 1024 * 1024)))}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def size_shuffles(spark: SparkSession, input_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size (about three shuffle
    partitions per ``target_bytes`` of input, never below the cluster's default
    parallelism).  Adaptive execution coalesces partitions that turn out small,
    so erring high keeps each task's sort and hash state inside executor memory
    without leaving small jobs over-split."""
    parallelism = spark.sparkContext.defaultParallelism
    n = max(parallelism, -(-3 * input_bytes // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
