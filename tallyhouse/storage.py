"""Hadoop FileSystem utilities and management of the shared folder for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ParameterError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches writer metadata, and partition folders, which Spark reads even if their names start with an underscore.
_WRITER_METADATA_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc|_[^/]*=[^/]*)$"
)

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise ParameterError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyhouse-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder under the shared folder and mark it for deletion on application exit."""
    path = new_scratch_path(spark, "transient")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_hidden_entries(spark: SparkSession, pattern: str) -> list[str]:
    """List the hidden files and folders at or under ``pattern`` that Spark skips, excluding writer metadata."""
    hidden_paths = [
        path
        for path in glob_paths(spark, pattern)
        if path.rpartition("/")[2].startswith(("_", "."))
    ]
    while True:
        file_system, children_glob = _resolve_hadoop_path(spark, f"{pattern}/*")
        if not file_system.globStatus(children_glob):
            return [
                path
                for path in hidden_paths
                if not _WRITER_METADATA_PATTERN.search(path)
            ]
        hidden_paths += glob_paths(spark, f"{pattern}/[_.]*")
        pattern += "/[!_.]*"


def iter_entries_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder`` in descending order. The folder is listed once; names are fetched lazily."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/*")
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to ``path``, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched as a single string to avoid one JVM round trip per file."""
    urls = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return urls.split("\n") if urls else []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
