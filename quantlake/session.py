"""Session settings and shared working folders.

The library never picks a machine-local scratch folder on a cluster: tables it
writes and lineage cuts go under the shared folder named by
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh folder of its own (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, AQE for runtime re-planning
# (partition coalescing and skew-join splitting), and ANSI arithmetic.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quantlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def cluster_settings(total_cores: int, executor_memory_gb: int = 16) -> dict:
    """Settings for a large cluster, sized from its total executor cores.

    Shuffle partitions start at three per core so that a stage's tasks stay
    small enough to sort and aggregate without spilling much; AQE then merges
    partitions towards the advisory size and splits skewed ones.  File splits
    of 256 MB keep scan task counts manageable on very large tables.
    """
    return {
        **SESSION_DEFAULTS,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.executor.memory": f"{executor_memory_gb}g",
        "spark.ui.enabled": "false",
    }


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Rows that one task sorts or aggregates where a job sizes its own shuffles.
ROWS_PER_TASK = 500_000


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside shuffle ``rows`` rows to enough tasks, so that more rows make more tasks and not larger ones.

    Only where the session's own number of shuffle partitions is too small is it raised; Spark then
    doesn't merge partitions into larger ones.  The session's settings hold again afterwards.
    """
    partitions, merging = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before, needed = {name: spark.conf.get(name) for name in (partitions, merging)}, -(-rows // ROWS_PER_TASK)
    if needed <= int(before[partitions]):
        yield
        return
    try:
        spark.conf.set(partitions, str(needed))
        spark.conf.set(merging, "false")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a new folder, which is also installed
    as its checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return str(configured)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="quantlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named (not yet existing) folder under the shared folder for one run.

    Writers create it; because the name is new, a write never replaces data
    that this run did not make.
    """
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
