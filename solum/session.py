"""Session settings and the shared folder used to cut lineage and stage outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe parsing is done with try_* functions,
# timestamps are UTC, and AQE re-plans joins, coalesces partitions and splits
# skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "solum",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so
    that one partition of the largest shuffle fits in executor memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). When it is unset, a local session gets a fresh private folder; a
    cluster session must name a shared folder, since executors can be lost and
    a machine-local folder would be lost with them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every "
            "executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="solum-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "solum-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new run folder and read it back.

    Later steps read only the columns they need and are planned by the table's
    true size; a lost executor re-runs tasks of one step only.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from driver threads and return their results.

    Spark accepts jobs from several threads of one session; independent small
    jobs then share the cluster instead of waiting for each other. Each task is
    a no-argument callable; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
