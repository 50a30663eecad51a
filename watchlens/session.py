"""Session settings and shared scratch folders.

Local wall-clock values are computed without the session time zone, but ``date_format`` and the
conversion of instants for display still use it, so sessions built here pin it to UTC.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "watchlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and stage intermediate tables there, never in a machine-local folder.
    The session's setting wins; ``spark.checkpoint.dir`` is used when only the configuration
    names it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/watchlens-{label}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage: later actions read the staged table instead of recomputing the
    plan, and a lost executor costs a re-read, not a recomputation. Parquet is columnar and
    compressed, so the staged copy is smaller than serialized rows and is read with pruning.
    """
    path = scratch_path(spark, label)
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_large(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """As ``stage``, for tables that grow with the input: joins sort them and never broadcast them.

    Spark judges a stored table by the size of its files. Repeated values take almost no room there, so a table
    of a few megabytes can fill the driver's memory when it is broadcast.
    """
    return stage(spark, df, label).hint("merge")


@contextmanager
def staging(spark: SparkSession, keep_after_failure: bool = False
            ) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stage(df, label)`` whose tables are removed when the block ends.

    A DataFrame that reads them is of no use afterwards, so a job returns what it stored instead. Jobs that
    replace stored rows set ``keep_after_failure``: if one fails, the staged copy may be the only one.
    """
    paths = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        paths.append(path)
        df.write.mode("error").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def remove() -> None:
        sc = spark.sparkContext
        for path in paths:
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

    try:
        yield keep
    except BaseException:
        if not keep_after_failure:
            remove()
        raise
    remove()
