"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridstats", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution turned on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, a fresh temporary folder is created and
    registered; on a cluster that is an error, as machines don't share disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gridstats-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Folders that this process named with work_dir.
_made: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    folder = f"{checkpoint_root(spark)}/gridstats/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: it is worked out once, and a lost executor costs no earlier step."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a work folder, or a folder within one, that no result reads any more.

    Only folders that came from :func:`work_dir` in this process are accepted.
    """
    if ".." in folder.split("/") or not any(f"{folder}/".startswith(f"{made}/") for made in _made):
        raise ValueError(f"not a work folder of this process: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
