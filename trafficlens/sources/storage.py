"""Output tables in a shared folder: one new folder per write.

A write never overwrites: it goes to a folder that did not exist before, and
Spark's own ``_SUCCESS`` file marks it as complete.  Readers take the newest
complete folder, or all of them for tables that arrive in batches.  So a
rerun replaces what readers see, a job that dies half-way leaves nothing
visible, and a retried batch can find out whether it is already there.

The default root is ``<spark.checkpoint.dir>/trafficlens``: the folder the
cluster names for checkpoints is shared by all executors, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and stream state.

    Read from the session's ``spark.checkpoint.dir``; set that (or pass an
    explicit root to the jobs) when it is unset.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = conf_dir or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster "
            "or pass output_root explicitly"
        )
    return root.rstrip("/") + "/trafficlens"


def table_root(spark: SparkSession, name: str, output_root: str | None = None) -> str:
    return f"{(output_root or shared_root(spark)).rstrip('/')}/{name}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file rather than a folder."""
    file_system, hadoop_path = _file_system(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _file_system(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def bytes_of(spark: SparkSession, size: str) -> int:
    """Bytes that a setting such as ``64MB`` stands for."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def new_version() -> str:
    """A unique folder name that sorts by time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    version: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to a new folder of the table at ``root`` and return the folder."""
    path = f"{root.rstrip('/')}/{version or new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _complete(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Complete folders that match a pattern under ``root``, by name; one listing, whatever the number of files."""
    file_system, marks = _file_system(spark, f"{root.rstrip('/')}/{pattern}/_SUCCESS")
    return sorted(str(status.getPath().getParent()) for status in file_system.globStatus(marks) or [])


def latest_path(spark: SparkSession, root: str) -> str | None:
    """The newest complete version of a table, or None."""
    found = _complete(spark, root, "*")
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a table, or None."""
    path = latest_path(spark, root)
    return None if path is None else spark.read.parquet(path)


def batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Label and folder of every complete batch of a table that arrives in batches.

    A batch is written as a version of ``<root>/<label>``; of two attempts
    that both ended, the first one counts.
    """
    found = _complete(spark, root, "*/*")
    return {path.rsplit("/", 2)[1]: path for path in reversed(found)}


class OwnFolders:
    """Folders that one run writes, so that it can remove those it no longer needs.

    It knows no others, so what other runs or programs wrote is safe.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: list[str] = []

    def write(self, df: DataFrame, root: str, version: str) -> str:
        self.written.append(write_version(df, root, version))
        return self.written[-1]

    def remove(self, path: str) -> bool:
        """Remove a folder of this run; False, and nothing happens, if it isn't one."""
        if path not in self.written:
            return False
        file_system, folder = _file_system(self.spark, path)
        if not file_system.delete(folder, True):
            raise OSError(f"could not remove {path}")
        self.written.remove(path)
        return True
