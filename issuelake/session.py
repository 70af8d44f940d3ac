"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def build_session(master: str | None = None, app: str = "issuelake", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as session zone.

    Results never depend on the session zone; UTC only keeps logs readable.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Loads write their tables under it.  Only when the setting is unset (a
    local run) is a fresh local folder made and set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        # The setting is static: an unset one can only be filled in on the context.
        d = tempfile.mkdtemp(prefix="issuelake-")
        spark.sparkContext.setCheckpointDir(d)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table without rows, which Spark knows to be empty, so that joins with it cost nothing."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of independent steps, whose Spark jobs run side by side, so that small ones don't leave cores idle."""
    if not steps:
        return []
    with ThreadPoolExecutor(len(steps)) as pool:
        return [x.result() for x in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared work folder.

    Used for tables several later steps read (validated documents, current
    versions, the loaded tables), so they are computed once and a lost
    executor is recovered from the checkpoint instead of the whole lineage.
    """
    spark = df.sparkSession
    work_dir(spark)
    return df.checkpoint(eager=True)
