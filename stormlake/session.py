"""Session settings and the shared work folder for written tables.

Jobs that write (ingest, refresh, versioned tables) put their output under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so lost executors can re-read what was written.
A session without that setting gets a fresh local folder only when it runs
in local mode (tests, single-machine use); on a cluster the setting is
required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: adaptive execution, compiled expressions and micro-second Parquet timestamps.

    Java runs methods of over 8,000 bytes uncompiled, several times slower.
    Spark then compiles the expressions of a stage in smaller pieces.

    ``TIMESTAMP_MICROS`` is written instead of the INT96 default so that
    Parquet row-group statistics can serve time filters.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by the cluster; "
            "written tables and checkpoints go there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stormlake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, inside the work folder."""
    return f"{work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or must not be recomputed
    (for example ingest outcomes decided before an append).
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(scan: DataFrame) -> DataFrame:
    """Spread the rows of a scan over the cluster's cores before CPU-heavy per-row work.

    For tables of fewer files than cores, whose few row groups would
    otherwise be parsed in as many tasks. Only the file list is looked at;
    nothing runs.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 0 < len(scan.inputFiles()) < cores else scan


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its path doesn't exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
