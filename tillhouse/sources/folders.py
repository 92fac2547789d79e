"""Helpers for the cluster's shared file system, and scratch storage for jobs that truncate their lineage."""

from __future__ import annotations

import tempfile
from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Folder:
    """Directory listing and small-file I/O on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._root).isFile()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that matches a glob pattern, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return self._relative(statuses[-1], pattern) if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def parquet_columns(self) -> list[str]:
        """Return the footer columns of one Parquet file at or directly under the path, or ``[]`` if there is none."""
        statuses = self._files.listStatusIterator(self._root)
        while statuses.hasNext():
            status = statuses.next()
            if (
                status.isFile()
                and status.getLen()
                and not status.getPath().getName().startswith(("_", "."))
            ):
                reader_class = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                with closing(
                    reader_class.open(self._files.getConf(), status.getPath())
                ) as reader:
                    schema = reader.getFileMetaData().getSchema()
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        return []

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse-{purpose}-{uuid4().hex}"


class Scratch:
    """Shared storage for materializing intermediate results so they survive executor loss.

    Unlike an RDD checkpoint, a Parquet table has accurate size statistics, which help Spark choose a join strategy.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._root = new_shared_folder(spark, purpose)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back to truncate its lineage."""
        path = f"{self._root}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_count(
        self, df: DataFrame, condition: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Materialize a DataFrame with ``keep``, counting the rows that match ``condition`` during the write."""
        observation = Observation()
        materialized_df = self.keep(
            df.observe(observation, F.count_if(F.lit(condition)).alias("rows"))
        )
        return materialized_df, observation.get["rows"]
