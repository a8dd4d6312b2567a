"""Session construction and shared settings."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast conversion) and
# Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, state_store_rocksdb: bool = True) -> dict[str, str]:
    """Starting settings for a large cluster: shuffle partitions at a few per
    core (adaptive execution coalesces small ones and splits skewed ones),
    256 MB file splits and target shuffle partitions, and the RocksDB state
    store so streaming state can exceed executor memory."""
    conf = {
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
    if state_store_rocksdb:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return conf


def build_session(master: str | None = None, app_name: str = "lathe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    ``master`` is only set when given, so cluster submissions keep the master
    chosen by ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage; it is only read here,
    and a missing setting is an error. For a local master (development and
    tests) a fresh folder is created when the setting is unset, and the setting
    is filled in so later calls agree."""
    current = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="lathe-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root
