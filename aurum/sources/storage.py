"""Writing tables: fresh run folders, resumable steps and versioned tables.

Nothing here overwrites a folder it did not create in the same run. Published
tables go to new folders; a versioned table is a folder of numbered versions
where the newest one with Spark's ``_SUCCESS`` marker is current, so a reader
switches to a new version only once it is completely written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when Spark finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: the session's checkpoint dir.

    When it is unset (local runs and tests) a fresh local folder is set; on a
    cluster an unset checkpoint dir is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aurum-checkpoints-"))
    else:
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/aurum/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, name: str = "rows",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the number of rows written, counted during the write."""
    obs = Observation(name)
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("n")), path, partition_by)
    return int(obs.get["n"])


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def committed_versions(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the versions in which ``marker`` exists, lowest first."""
    versions = []
    for name in list_children(spark, table_dir):
        if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
            if path_exists(spark, f"{table_dir.rstrip('/')}/{name}/{marker}"):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    """Path of a new version, after all that exist: one left half-written by a stopped run stays as it is."""
    numbers = [int(name[len(_VERSION_PREFIX):]) for name in list_children(spark, table_dir)
               if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit()]
    return version_path(table_dir, max(numbers, default=0) + 1)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_VERSION_PREFIX}{version:06d}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    versions = committed_versions(spark, table_dir)
    return version_path(table_dir, versions[-1]) if versions else None


def write_new_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    The new version becomes current only when its ``_SUCCESS`` marker appears,
    which makes the replacement atomic for readers. A version left half-written
    by a stopped run has no marker and never becomes current.
    """
    target = next_version_path(spark, table_dir)
    write_parquet(df, target)
    return target


def read_current(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
