"""Reliable storage locations taken from the Spark session.

Lineage is cut with `DataFrame.checkpoint()` into the shared folder the cluster names in
`spark.checkpoint.dir`; the library never invents a machine-local folder. Callers that run
without that setting (a laptop test) must set it on the session first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, registering the configured one with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        return None
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; jobs that write durable outputs need one."""
    found = configured_checkpoint_dir(spark)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return found


def durable_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which later sessions find again.

    Spark's own checkpoint folder inside it is a new one in each session; it serves where the
    setting is absent.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return named or checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage with a reliable checkpoint (survives executor loss).

    Without a configured shared folder the rows are persisted instead: still computed once,
    with lineage kept so lost blocks are recomputed.
    """
    if configured_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under a path (a file or a folder)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none when it doesn't exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
