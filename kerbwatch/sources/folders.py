"""File operations missing from Spark's API, for any file system the session can access."""

import re
import uuid
from contextlib import closing

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILE_AGE_SETTING = "spark.kerbwatch.deliveredFileAge"

_SEPARATOR = "\0"
_UNLIMITED_FILE_AGE = "1000000d"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up newly delivered files regardless of modification time.

    By default Spark silently skips files more than a week older than the newest, which can affect
    moved or restored files. The trade-off is that the stream tracks every file name indefinitely.
    If modification times reflect arrival, set ``FILE_AGE_SETTING`` to an age like ``30d``: older
    names are then evicted, and older files skipped.
    """
    return spark.readStream.option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, _UNLIMITED_FILE_AGE)
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _fetch_java_array(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in bulk, avoiding one Py4J call per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString(_SEPARATOR)
    )
    return joined.split(_SEPARATOR) if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` doesn't exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob ``pattern``, relative to ``base_dir``."""
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", base_dir)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    statuses = file_system.globStatus(hadoop_path)
    if statuses is None:
        return []
    paths = _fetch_java_array(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme, in the form Spark's readers accept."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_task_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``to_absolute_uri`` to a PyArrow file system and path for use in tasks."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the input files Spark has listed for ``df``, including empty files."""
    return _fetch_java_array(df.sparkSession, df._jdf.inputFiles())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, unless it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return
    temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )[1]
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path) and not file_system.exists(
        hadoop_path
    ):
        raise OSError(f"{path} can't be written")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} can't be renamed to {new_path}")
