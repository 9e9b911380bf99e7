"""Path checks through Spark's Hadoop file system, so they work on shared storage too."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Folders that this process wrote and that did not exist before; nothing else may be removed.
_made: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def new_folder(spark: SparkSession, path: str) -> str:
    """``path``, noted as made by this process unless something is there already."""
    if not exists(spark, path):
        _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made; leave any other and return False."""
    if path not in _made:
        return False
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
    _made.discard(path)
    return True


def data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet files anywhere below ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    files, count = fs.listFiles(p, True), 0
    while files.hasNext():
        count += files.next().getPath().getName().endswith(".parquet")
    return count
