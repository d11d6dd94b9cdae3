"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on. Adaptive execution re-plans joins from
# runtime sizes (sort-merge to broadcast when a side turns out small), splits skewed
# shuffle partitions, and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Skew handling the extracts rely on, with Spark's own defaults. A patient with a third
# of all events must not land in one task: adaptive execution splits skewed join
# partitions, and "force" lets it do so even when the deduplication that follows a join
# then needs its own shuffle (the join's person partitioning is not reused).
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": ("true", "true"),
    "spark.sql.adaptive.skewJoin.enabled": ("true", "true"),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": ("false", "true"),
    # Cohorts too large to broadcast still thin out event tables through a Bloom filter of
    # at most a few megabytes, however many keys it is made from.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": ("10MB", "10GB"),
}


def ensure_skew_handling(spark: SparkSession) -> None:
    """Turn on the skew settings the session still has at Spark's default.

    A value the user changed from the default is left alone.
    """
    for key, (spark_default, wanted) in SKEW_SETTINGS.items():
        current = spark.conf.get(key, spark_default)
        if current != wanted and current == spark_default:
            spark.conf.set(key, wanted)


# Streaming state kept in RocksDB: off the JVM heap, spilled to local disk, and
# checkpointed as a changelog of each batch. The cohort stream must remember every
# distinct cohort tuple it has seen (late rows of any date still need deduplicating),
# so its state grows with the cohort and must not live on the heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ROCKSDB_STATE_STORE),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": ("false", "true"),
}


def ensure_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB when the session still has Spark's default store.

    A store the user chose is left alone. A query restarted from a checkpoint keeps the
    store it was started with, since Spark restores that setting from the checkpoint.
    """
    for key, (spark_default, wanted) in STATE_STORE_SETTINGS.items():
        if spark.conf.get(key, spark_default) == spark_default:
            spark.conf.set(key, wanted)


# Adaptive execution starts each shuffle from this many partitions and coalesces them
# to its advisory size. Spark's default of 200 suits small inputs only: at tens of
# terabytes every partition would hold hundreds of gigabytes, and adaptive execution
# splits only skewed partitions, not uniformly large ones.
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
DEFAULT_SHUFFLE_PARTITIONS = "200"
OWN_PARTITIONS_KEY = "cohortlens.initialPartitionNum"     # what this module last set


def ensure_shuffle_partitions(spark: SparkSession, inputs: list[DataFrame]) -> int | None:
    """Start shuffles from as many partitions as the inputs have file splits.

    Each split is at most ``spark.sql.files.maxPartitionBytes`` of input, and a shuffle
    carries at most what its inputs hold, so starting from one partition per split keeps
    every shuffle partition within a split's size; adaptive execution then coalesces
    them. Counting splits plans the scans without running a job. Applies while the session
    has Spark's default partition settings or those of an earlier call; returns the number set, or None.
    """
    current = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    if current is not None and current != spark.conf.get(OWN_PARTITIONS_KEY, None):
        return None
    if spark.conf.get("spark.sql.shuffle.partitions") != DEFAULT_SHUFFLE_PARTITIONS:
        return None
    splits = sum(df.rdd.getNumPartitions() for df in inputs)
    if splits <= int(DEFAULT_SHUFFLE_PARTITIONS):
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
        return None
    for key in (INITIAL_PARTITIONS_KEY, OWN_PARTITIONS_KEY):
        spark.conf.set(key, str(splits))
    return splits


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings.

    On a cluster, leave ``master`` as None and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediates, from ``spark.checkpoint.dir``.

    Stage tables, stream checkpoints and lineage cuts go here, so they survive the loss
    of an executor. On a local session with no setting, a fresh folder is made and
    registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    local = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared work folder that no earlier run has used."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


__all__ = ["RECOMMENDED_CONF", "build_session", "ensure_shuffle_partitions",
           "ensure_skew_handling", "ensure_state_store", "shared_work_dir", "new_run_dir"]
