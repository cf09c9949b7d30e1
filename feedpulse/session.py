"""Session settings and the shared folder jobs write to.

Jobs write their tables and streaming checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``; that folder must be shared storage (HDFS,
an object store, a shared mount) so that a lost executor or a restarted driver
finds the same files.  The library never invents a local folder of its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI SQL, adaptive execution that
# sizes shuffle partitions at run time (about 4 MB each), splits skewed join
# and rebalance partitions, and the RocksDB state store for streaming state
# that outgrows executor heaps.  Files and shuffled rows are compressed: sorting and
# aggregating them takes 10 to 100 times their size in a task's memory.  Scans
# therefore read at most 16 MB a task, however large the input.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedpulse",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: writing job state to a machine-local
    folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for job tables and stream checkpoints."""
    return "/".join([checkpoint_root(spark), "feedpulse", *parts])


def source_tag(path: str) -> str:
    """A short stable tag of an input location, so jobs over different inputs
    keep their outputs and stream state apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def reliable_checkpoint(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    If the SparkContext has no checkpoint folder yet but the session names one
    in ``spark.checkpoint.dir``, that folder is used; otherwise this raises, as
    :func:`checkpoint_root` does.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
