"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme of ``path``, such as ``file``, ``hdfs`` or ``s3a``."""
    fs, _ = _locate(spark, path)
    return fs.getUri().getScheme()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it doesn't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that the caller created earlier in this run for deletion on application exit."""
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
