"""Session helpers: a local session for development and the shared work folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session.  Only a local session without that setting gets
a fresh private folder, so that development and tests run anywhere.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS_CONF = "tessera.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 200_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, ANSI, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """This session's folder inside the shared checkpoint folder.

    Reads ``spark.checkpoint.dir``.  A local session without it gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path in the session's shared folder; ``fresh`` appends a unique leaf."""
    pieces = [shared_dir(spark).rstrip("/"), "tessera", *parts]
    if fresh:
        pieces.append(new_name())
    return "/".join(pieces)


def stored_path(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its tables for the source folder ``source``: the same in every session of a cluster.

    A local session without ``spark.checkpoint.dir`` has a folder of its own,
    so there the tables last as long as the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/tessera/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def new_name() -> str:
    """A name that no other run uses."""
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Later reads see exactly the same partitions, in the same order, even if
    executors are lost, which the distributed numbering relies on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count of a dimension that may be broadcast to every executor."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
