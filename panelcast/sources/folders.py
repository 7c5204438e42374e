"""Directory and small-file utilities for the cluster's shared storage.

Nothing is overwritten. Every write goes to a new directory and is valid only once complete, so an
interrupted job can safely be rerun. Only ``FileTracker`` deletes, and only paths that it
created.
"""

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_session_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not root_dir:
        if not LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
        root_dir = sc.getCheckpointDir()
    return f"{root_dir.rstrip('/')}/panelcast-{sc.applicationId}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory if missing, e.g. when only the session config defines it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_session_folder(spark))


def generate_unique_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def new_job_folder(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> str:
    """Return a unique path for one job execution, under ``work_dir`` or else the session directory."""
    return (
        f"{work_dir or get_session_folder(spark)}/{job_name}/{generate_unique_name()}"
    )


def get_resumable_folder(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> str:
    """Return a stable path under ``work_dir`` for the job to resume from, or a new path if it is unset."""
    return f"{work_dir}/{job_name}" if work_dir else new_job_folder(spark, job_name)


def write_and_reload(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class FileTracker:
    """Creates directories and files and tracks them for later cleanup."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory under ``parent_dir`` and return its path."""
        path = f"{parent_dir}/{generate_unique_name()}"
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        self._made.add(path)
        return path

    def write_parts(self, df: DataFrame, path: str, partition_col: str) -> list[str]:
        """Write a new partitioned Parquet table and return the names of its partition directories."""
        df.write.partitionBy(partition_col).parquet(path)
        partitions = [
            name
            for name in list_names(self._spark, path)
            if name.startswith(f"{partition_col}=")
        ]
        self._made.update([path, *(f"{path}/{partition}" for partition in partitions)])
        return partitions

    def write_json(self, path: str, content: Any) -> None:
        """Create and track a small JSON file."""
        write_json(self._spark, path, content)
        self._made.add(path)

    def release(self, keep: Collection[str] = ()) -> None:
        """Delete all tracked paths except those in ``keep`` and their immediate parent directories."""
        paths_to_delete = self._made.difference(
            keep, (path.rpartition("/")[0] for path in keep)
        )
        for path in paths_to_delete:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._made -= paths_to_delete


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return write_and_reload(df, _new_scratch_path(df.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it materialized."""
    path = _new_scratch_path(spark)
    with releasing_scratch(spark):
        return write_and_reload(build_df(), path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory that also holds this thread's materialized tables; delete it on exit."""
    tracker = FileTracker(spark)
    scratch_dir = tracker.new_folder(
        _scratch_folder.get() or f"{get_session_folder(spark)}/scratch"
    )
    token = _scratch_folder.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scratch_folder.reset(token)
        tracker.release()


def _new_scratch_path(spark: SparkSession) -> str:
    return new_job_folder(spark, "scratch", _scratch_folder.get())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local filesystem path for ``path``, or None on remote storage such as HDFS or S3."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_latest_complete_attempt(
    spark: SparkSession, parent_dir: str, marker_file: str
) -> str | None:
    """Return the latest attempt in ``parent_dir`` containing ``marker_file``, which is written last, or None."""
    attempt_dirs = (
        f"{parent_dir}/{name}" for name in reversed(list_names(spark, parent_dir))
    )
    return next(
        (path for path in attempt_dirs if exists(spark, f"{path}/{marker_file}")), None
    )


def fingerprint_table(spark: SparkSession, path: str) -> str:
    """Return a short hash of the path, size and modification time of every data file in a table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, True)
    file_stats = []
    while file_iter.hasNext():
        status = file_iter.next()
        file_path = status.getPath().toString()
        if not file_path.rpartition("/")[2].startswith(("_", ".")):
            file_stats.append(
                (file_path, status.getLen(), status.getModificationTime())
            )
    return short_digest(sorted(file_stats))


def change_file_extension(
    spark: SparkSession, output_dir: str, old_ext: str, new_ext: str
) -> None:
    """Rename Spark's output files from ``old_ext`` to ``new_ext`` so the extension matches their content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, output_dir)
    for name in list_names(spark, output_dir):
        target_path = hadoop_path.suffix(f"/{name.removesuffix(old_ext)}{new_ext}")
        if name.endswith(old_ext) and not fs.rename(
            hadoop_path.suffix(f"/{name}"), target_path
        ):
            raise OSError(f"can't rename {output_dir}/{name}")


def short_digest(content: Any) -> str:
    """Return the first 12 hex digits of the SHA-256 hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:12]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file."""
    write_text(spark, path, json.dumps(content))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
