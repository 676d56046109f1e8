"""Shared storage for checkpoints and job output, and file system helpers.

All paths use the Hadoop FileSystem API, so they can be on local disk, HDFS or an object store.
"""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Transfer files to and from the JVM in chunks of this size, because each chunk is copied several times in transit.
_PIECE_BYTES = 1 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory, deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_job_folder(spark: SparkSession, job: str, chosen: str | None = None) -> str:
    """Return the job's output directory: ``chosen`` if given, otherwise a unique path under the shared directory."""
    return (
        chosen or f"{get_shared_folder(spark)}/tillcast/{job}-{uuid.uuid4().hex[:12]}"
    )


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputation on reuse or executor loss."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` with :func:`materialize` and collect small aggregate metrics in the same pass."""
    metrics = F.struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    observed_df = rows.observe(
        "figures", F.to_json(metrics, {"ignoreNullFields": "false"})
    )
    materialized_df = materialize(observed_df)
    # Read metrics from the query execution: an Observation would wait for a listener event, which may be dropped.
    return materialized_df, json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("figures")
        .getString(0)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint built from the path's file count, size and modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, such as a marker or model weights."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for offset in range(0, len(content), _PIECE_BYTES):
            stream.write(content[offset : offset + _PIECE_BYTES])
    finally:
        stream.close()


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path``. Its leading underscore makes Spark readers skip it."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/_draft-{name}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or directory to ``path``, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, draft), _get_fs_and_path(
        spark, path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Could not publish {draft} as {path}")


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new small file atomically."""
    staging_path = make_staging_path(path)
    write_file(spark, staging_path, content)
    publish(spark, staging_path, path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file written by :func:`write_file`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_PIECE_BYTES), b""))
    finally:
        stream.close()


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a single file that the caller wrote during this run and has since superseded."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, False)
