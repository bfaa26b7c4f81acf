"""Where jobs keep their outputs and intermediate tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can read what another wrote, and so long plans can cut their
lineage by writing a table there. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OPEN_DAYS = 32


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared folder."""
    return f"{shared_dir(spark)}/adlens/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used where a result is both published and returned, so it is computed once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # a known schema saves a job that infers it


def write_by_day(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as a Parquet folder partitioned by ``day``.

    A task keeps a file open for each of its days. Without that it would sort all its rows by day first, which
    takes memory for the whole split. Rows of further days than ``OPEN_DAYS`` are still sorted.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_DAYS)
    try:
        df.write.mode(mode).options(**options).partitionBy("day").parquet(path)
    finally:
        conf.set(name, before)


def cut_lineage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``folder`` and return it read back.

    The result depends only on files in shared storage, so a lost executor's work
    is re-read rather than recomputed from the start of a long plan.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def finished_parts(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """Folders ``<path>/<name>=<n>`` by ``n``, without those that are still being written."""
    fs, marks = _hadoop_path(spark, f"{path.rstrip('/')}/{name}=*/_SUCCESS")
    folders = [status.getPath().getParent() for status in fs.globStatus(marks) or []]
    return {int(f.getName().partition("=")[2]): f.toString() for f in folders}


def partition_folder(spark: SparkSession, name: str, value: str | None) -> str:
    """The name of the folder in which Spark stores the rows whose column ``name`` is ``value``."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(name, value)


def partition_folders(spark: SparkSession, path: str, name: str) -> list[str]:
    """The names of the folders ``<path>/<name>=<value>``, as Spark wrote them."""
    fs, folders = _hadoop_path(spark, f"{path.rstrip('/')}/{name}=*")
    return [status.getPath().getName() for status in fs.globStatus(folders) or []]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move every file of the folder ``source`` into the folder ``target`` of the same file system."""
    fs, folder = _hadoop_path(spark, source)
    _, into = _hadoop_path(spark, target)
    for status in fs.listStatus(folder):
        if not fs.rename(status.getPath(), into):
            raise OSError(f"could not move {status.getPath()} to {target}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging areas only)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
