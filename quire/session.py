"""Session settings the engine relies on, and where its jobs keep written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; ``local_session`` applies them for local use.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "quire.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quire") -> SparkSession:
    """A local session with the engine's recommended settings (for tests and laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def output_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``quire.output.dir`` when set, else a ``quire`` folder inside the cluster's
    checkpoint directory (``spark.checkpoint.dir``). Both must name storage every
    executor can reach; there is no machine-local fallback.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = ensure_local_checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir on the session"
        )
    return ckpt.rstrip("/") + "/quire"


def ensure_local_checkpoint_dir(spark: SparkSession) -> str | None:
    """In local mode only, give a session without a checkpoint directory a fresh one.

    A local-mode session is one machine, so a new temporary folder is storage all its
    executor threads share. On a cluster nothing is set here: the cluster must name
    a shared ``spark.checkpoint.dir``.
    """
    import tempfile

    current = checkpoint_dir(spark)
    master = spark.sparkContext.master
    if current or not (master == "local" or master.startswith("local[")):
        return current
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-ckpt-"))
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory set on the context, or the spark.checkpoint.dir setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's reliable checkpoint folder.

    Later reads come from shared storage, so losing an executor costs no recomputation,
    and Spark removes the files when the DataFrame is no longer referenced.
    """
    ensure_local_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
