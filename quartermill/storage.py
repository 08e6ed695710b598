"""Shared storage helpers for listing files and materialising results that survive executor loss.

All temporary data is written under ``spark.checkpoint.dir``. On a cluster, this must point to a
directory shared by all nodes.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop filesystem and path, using the cluster's schemes and credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, keeping the file listing in the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(listing)
    ).rdd()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


class OwnedFolderRegistry:
    """Tracks the directories written by this run, so that cleanup never deletes any others."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def write(self, writer: DataFrameWriter, folder: str) -> None:
        """Write Parquet files to a new directory, failing if it already exists."""
        writer.parquet(folder, mode="errorifexists")
        self._made.add(folder)

    def delete_except(self, spark: SparkSession, in_use: Iterable[str]) -> None:
        """Delete the tracked directories that are no longer in use."""
        for folder in self._made.difference(in_use):
            filesystem, path = _resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)
            self._made.remove(folder)


def _shared_root(spark: SparkSession) -> str:
    """Return the shared storage root, ensuring that the context has a checkpoint directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quartermill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage, deleted when the application exits."""
    folder = f"{_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, so that several steps can reuse it."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors within a ``with`` block, without using shared storage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stage(rows: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `checkpoint_df`, but as Parquet, for pruning and accurate planner size statistics."""
    return write_parquet(
        rows, f"{scratch_folder(rows.sparkSession, label)}/rows", partition_by
    )


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return a DataFrame that reads it back."""
    rows.write.parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
