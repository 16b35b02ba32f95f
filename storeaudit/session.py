"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs regardless of cluster sizing.
REQUIRED_CONF = {
    # JSON payloads may repeat a key; the stores keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Sensible defaults for a session built by this package (not forced on a given session).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "storeaudit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with this package's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf.update(REQUIRED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given, since every executor has to reach the
    folder.  Only a local session without the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="storeaudit-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_root(spark)
    path = base.rstrip("/") + f"/storeaudit-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a fresh work folder and read back, so that every later use sees the same rows."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_none(rows: DataFrame, name: str, error: type[Exception], message: str) -> None:
    """Raise ``error`` if ``rows`` has any; all of them are written to a work folder that the message names."""
    path = f"{work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    count = rows.sparkSession.read.schema(rows.schema).parquet(path).count()
    if count:
        raise error(f"{message}: {count} listed in {path}")
