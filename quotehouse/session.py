"""Spark session settings and the shared work folder.

The warehouse jobs write stored tables (archives, facts, marts, stream
checkpoints). On a cluster those must live in shared storage, so every job
asks :func:`work_dir` for a folder below ``spark.checkpoint.dir``, the
shared folder the cluster names for reliable checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on. AQE re-plans joins and coalesces
# shuffle partitions from runtime statistics and splits skewed join
# partitions (one listing or account can hold a large share of all rows).
RUNTIME_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Quote bodies are provider JSON; a repeated date key keeps the last one
    # instead of failing the whole batch.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Partition values such as ticker '0700123' or a day stay text/date as
    # declared, never inferred as numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = "local[*]", app: str = "quotehouse",
                  shuffle_partitions: int | None = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs.

    ``master=None`` and ``shuffle_partitions=None`` keep what the launcher
    (for example spark-submit on a cluster) configured.
    """
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    return None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; when unset, one below the SQL warehouse folder.

    ``spark.sql.warehouse.dir`` is where the session keeps managed tables, so
    on a cluster it is shared storage, never a machine-local temporary folder.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_quotehouse_checkpoints")
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    root = ensure_checkpoint_root(spark)
    return f"{root.rstrip('/')}/quotehouse/{job}/{uuid.uuid4().hex}"
