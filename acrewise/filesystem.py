"""Hadoop FileSystem operations that the DataFrame API lacks, for any storage Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that force Spark to write the _SUCCESS marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` exists, so that a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists.")


@contextmanager
def drafting(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a sibling staging path and rename it to `path` if the `with` block succeeds.

    An interrupted run leaves no partial output to block the next one. `path` must not exist
    unless `replace` is set, in which case it is backed up as `<path>.replaced-<id>`. Object
    stores rename by copying, so use this only for small outputs.
    """
    if not replace:
        require_path_absent(spark, path)
    staging_path, backup_path = (
        f"{path.rstrip('/')}.{suffix}-{uuid4().hex}" for suffix in ("draft", "replaced")
    )
    yield staging_path
    if replace and exists(spark, path):
        _rename(spark, path, backup_path)
    try:
        _rename(spark, staging_path, path)
    except Exception:
        if exists(spark, backup_path):
            _rename(spark, backup_path, path)
        raise


def _rename(spark: SparkSession, source: str, target: str) -> None:
    require_path_absent(spark, target)
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_until_exit(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is removed when the application ends."""
    folder = f"{parent.rstrip('/')}/acrewise-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is removed when the `with` block ends."""
    folder = folder_until_exit(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
