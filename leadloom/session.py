"""Session settings and lineage cuts.

Jobs never write to a machine-local folder on a cluster: stage tables go to
the shared folder named by `spark.checkpoint.dir`. Only a local-mode session
without that setting (tests, laptops) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a shared folder before running cluster jobs")
    folder = tempfile.mkdtemp(prefix="leadloom-ckpt-")
    spark.conf.set(_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise `df` as a Parquet table in the shared checkpoint folder and
    read it back.

    One job writes it (an eager RDD checkpoint would compute it twice). The
    table survives executor loss (unlike a local checkpoint), fixes results
    that depend on sampling such as range-partition bounds, and gives the
    planner real sizes, so small stage tables are broadcast automatically
    while large ones keep shuffle joins.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "leadloom-stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for (AQE on, UTC, Spark UI off)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # One pipeline run generates several hundred distinct classes; the
        # default cache (100) would evict and recompile them on every run.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "leadloom") -> SparkSession:
    """A local session with the recommended settings (for tests and benchmarks)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in recommended_conf(shuffle_partitions or cores).items():
        b = b.config(k, v)
    b = b.config("spark.driver.memory", "16g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
