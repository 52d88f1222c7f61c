"""Folders that tasks open themselves, by the same path as Spark."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme and host, so that a bare path means Spark's default file system in tasks too."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full address and the folder's path in it."""
    # Hadoop's name for S3 differs from Arrow's.
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
