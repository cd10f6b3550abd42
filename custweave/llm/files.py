"""Direct file access from tasks through Arrow file systems: local or mounted, HDFS, S3 and GCS."""

import re
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from custweave.sinks.folders import resolve_hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, so tasks don't depend on Spark's default file system or working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop-style URI."""
    if uri.startswith("file:"):
        return LocalFileSystem(), unquote(urlsplit(uri).path)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
