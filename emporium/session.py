"""Spark session settings and the shared work folder.

Jobs that write tables or keep streaming state put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, ABFS, ...). Only a local-mode session without that
setting gets a fresh temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions at run time, including skewed
# join partitions; UTC makes dates and hours calendar dates and hours in UTC.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (de-duplication keys, running aggregates) on local disk
    # with RocksDB rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch then uploads its own changes, not whole files of state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sizing_conf(input_bytes: int, shuffle_partition_bytes: int = 512 << 20, scan_split_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for jobs reading about ``input_bytes`` of Parquet.

    Shuffles start with roughly one partition per ``shuffle_partition_bytes``
    of input (clamped to 200..50,000, since map-by-reduce shuffle blocks grow
    with the square) and adaptive execution coalesces them towards half
    that size; scans split files into ``scan_split_bytes`` tasks. Skewed
    join partitions over the partition size are split. Broadcasts stay
    limited to sides measured under 64 MB at run time.
    """
    partitions = min(50_000, max(200, -(-input_bytes // shuffle_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(shuffle_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(master: str | None = None, app_name: str = "emporium", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder). A local-mode session without one gets a new
    temporary folder; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            # DataFrame.checkpoint() writes under the context's folder.
            spark.sparkContext.setCheckpointDir(f"{root}/rdd")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep state and write tables there"
        )
    root = tempfile.mkdtemp(prefix="emporium-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"
