"""Session construction and shared storage locations.

Outputs and lineage cuts go to shared storage named by the session:
``spark.shopflow.outputDir`` if set, else the folder in ``spark.checkpoint.dir``,
else the session's warehouse folder. Nothing here picks a machine-local
temporary folder on its own.
"""

from __future__ import annotations

import hashlib
import uuid
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import __version__

OUTPUT_DIR_CONF = "spark.shopflow.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints written by the jobs.

    The package version is part of the path: a stream checkpoint belongs to
    one version of its query, so changed job logic starts from a fresh one.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        base = value.rstrip("/")
    else:
        chk = checkpoint_dir(spark)
        base = (chk or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/shopflow-output"
    return f"{base}/v{__version__}"


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never collide."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def job_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for one job's output table over one input folder."""
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in shared storage and continue from the stored copy.

    Used before iterative work so a lost executor recomputes from stored data,
    not from the whole plan. Uses the session's checkpoint folder; without one,
    the rows are written as a table under the output root.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return stored_copy(df)


def stored_copy(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` for many rows: always as Parquet, which takes a fraction of a checkpoint's disk."""
    spark = df.sparkSession
    path = f"{output_root(spark)}/_lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Store ``df`` and hint its broadcast if it has at most ``rows`` rows; beyond, joins shuffle it.

    For tables of one row per group: a join that shuffles on a few groups would send
    all rows of a frequent one to a single task.
    """
    kept = cut_lineage(df)
    return F.broadcast(kept) if kept.count() <= rows else kept


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow-batched UDFs)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    work = tempfile.mkdtemp(prefix="shopflow-zip-")
    archive = os.path.join(work, "shopflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread_groups(df: DataFrame, cols: list[str], n_groups: int, per_core: int = 4) -> DataFrame:
    """Range-partition by the group columns so CPU-heavy grouped Python work runs in parallel.

    Adaptive execution would otherwise coalesce a small shuffle (a few
    aggregated series) into one task and run every group serially. The
    partition count is the number of groups, capped at ``per_core`` per core.
    """
    cap = max(1, per_core * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionByRange(max(1, min(n_groups, cap)), *cols)


def spread_rows(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin ``df`` over at least ``per_core`` partitions per core before CPU-heavy work.

    An explicit partition count is kept by adaptive execution, which would
    otherwise merge a small input (one file, or an aggregated table) into a
    few tasks and leave most cores idle. An input of enough files stays as it is scanned.
    """
    target = max(1, per_core * df.sparkSession.sparkContext.defaultParallelism)
    return df if len(df.inputFiles()) >= target else df.repartition(target)
