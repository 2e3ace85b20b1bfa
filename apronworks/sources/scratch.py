"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PREVIOUS = "_previous"

_log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder set by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    In that case a temporary folder is created, and removed when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="apronworks-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, purpose)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path that replaces ``path`` if the ``with`` block succeeds.

    Existing data stays readable until then. It is moved to the sibling ``_previous`` folder rather
    than deleted, for rollback or later cleanup by a retention job.
    """
    fs, target = resolve_hadoop_path(spark, path)
    # Spark's readers skip a name that starts with an underscore, unless it looks like a partition.
    parent = target.getParent().toString()
    name = f"{target.getName().replace('=', '-')}-{uuid.uuid4().hex}"
    staging_path, backup_path = (
        resolve_hadoop_path(spark, f"{parent}/{prefix}{name}")[1]
        for prefix in (".new-", f"{PREVIOUS}/")
    )

    def move(source, destination) -> None:
        if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
            raise OSError(
                f"cannot move {source.toString()} to {destination.toString()}"
            )

    try:
        yield staging_path.toString()
        if fs.exists(target):
            move(target, backup_path)
        move(staging_path, target)
    finally:
        fs.delete(staging_path, True)
    spark.catalog.refreshByPath(path)


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return ``output_folder``, falling back to a new scratch path for trial runs."""
    folder = output_folder or new_scratch_path(spark, purpose)
    _log.info("writing %s to %s", purpose, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that multiple passes do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
