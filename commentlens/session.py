"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Spark's setting that frees a job's shuffle files at its end instead of when the driver collects garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "commentlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the engine.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    ``checkpoint_dir`` is applied only when the cluster does not name one already.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every job that writes intermediate tables, streaming checkpoints or exports
    without an explicit path writes below it, so executors on any host see them.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        # A single-machine session without a configured folder gets its own
        # scratch folder, made for this session.
        root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.conf.set(CHECKPOINT_CONF, root)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/commentlens/{job}/{uuid.uuid4().hex}"


#: Rows of a narrow table that one task writes, at least once every core has one.
ROWS_PER_FILE = 100_000


def few_files(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` short rows, in as many partitions as that is worth.

    This saves small intermediate results from being written as hundreds of tiny files.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh run folder and read back.

    What follows reads the result instead of computing it again, and a lost
    executor costs no more than a read. The shuffle files behind it are freed at once.
    """
    path, conf = f"{run_dir(df.sparkSession, job)}/rows", df.sparkSession.conf
    before = conf.get(CLEANUP_CONF, "false")
    conf.set(CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEANUP_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
