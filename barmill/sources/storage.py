"""Path, glob and file access utilities for Hadoop-compatible file systems."""

import re
from collections.abc import Iterable
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem, S3FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop bucket settings under fs.s3a to the equivalent Arrow S3FileSystem arguments.
_BUCKET_SETTINGS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def join(folder: str, name: str) -> str:
    """Join a folder location and a relative path."""
    return f"{str(folder).rstrip('/')}/{name}"


def literal(text: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def build_name_glob(names: Iterable[str]) -> str:
    """Build a glob matching any of ``names`` in one listing. Names must not contain slashes."""
    return "{" + ",".join(literal(name).replace(",", r"\,") for name in names) + "}"


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    # A bucket root needs a trailing slash to be a valid path. Hadoop strips it everywhere else.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(join(location, ""))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def for_tasks(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    """Resolve a location to an Arrow file system and path for use in Python tasks.

    S3 buckets use the endpoint and credentials configured in the Spark session.
    """
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    uri = hadoop_fs.makeQualified(path).toUri()
    scheme = uri.getScheme()
    host = uri.getAuthority() or ""
    folder = uri.getPath().rstrip("/")
    if scheme == "file":
        return LocalFileSystem(), folder
    if scheme in ("s3", "s3a"):
        return S3FileSystem(**get_arrow_bucket_options(spark, host)), host + folder
    return FileSystem.from_uri(f"{scheme}://{host}{quote(folder)}")


def get_arrow_bucket_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A settings to Arrow options. Per-bucket settings take precedence."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = {
        option: conf.get(f"fs.s3a.bucket.{bucket}.{key}") or conf.get(f"fs.s3a.{key}")
        for key, option in _BUCKET_SETTINGS.items()
    }
    return {option: value for option, value in options.items() if value}


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory, even if Spark's readers would skip or reject its name."""
    file_system, path = for_tasks(spark, location)
    with file_system.open_input_file(path) as file:
        return file.read()


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists. Other errors, such as access denied, propagate."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether a location is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def glob_paths(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the full paths of files and folders under ``folder`` that match ``glob``."""
    file_system, path = _resolve_hadoop_path(spark, join(literal(folder), glob))
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]
