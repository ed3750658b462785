"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that keep results and plans stable: UTC for every time value,
# adaptive execution for shuffle sizing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tiendalake") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", "8g")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of landing on ``cores``
    executor cores.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    enough partitions for each to hold about that much (at least three per
    core) and adaptive execution coalesces the small ones and splits skewed
    ones, so partitions stay within executor memory as the data grows.
    """
    shuffle = max(3 * cores, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def apply_recommended(spark: SparkSession) -> None:
    """Pins the session time zone to UTC and enables adaptive execution."""
    for k, v in RECOMMENDED_CONF.items():
        if k == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(k, v)


# Before a shuffled join with few of a table's rows, the other side drops most rows
# without a match by a Bloom filter of the keys (8 MB, for some millions of them).
FILTERED_JOIN_CONF = {
    f"spark.sql.optimizer.runtime.bloomFilter.{k}": v
    for k, v in {
        "enabled": "true",
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1TB",
        "expectedNumItems": "4000000",
        "numBits": "67108864",
    }.items()
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Applies session settings to the queries run inside, then restores them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as it is.  When
    it is unset, work files go under the warehouse folder, which driver and
    executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files: they neither repeat the work nor depend
    on an executor that may be lost.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
