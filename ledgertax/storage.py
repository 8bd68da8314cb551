"""Where jobs keep the tables they write and the state they checkpoint.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session, never a machine-local
temporary folder), unless the caller passes an explicit location.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class NoSharedFolderError(RuntimeError):
    """The session names no checkpoint folder and no output folder was given."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", **options) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing is there yet.

    Spark's own file listing decides, so the answer holds on any file system
    the cluster reads (HDFS, object stores), not only on a local disk.
    """
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def job_folder(spark: SparkSession, source: str, job: str) -> str:
    """A stable folder for one job's tables over one input folder, under the shared folder.

    Reruns of the same job over the same input land in the same place, so a
    rerun replaces what the previous run wrote.
    """
    root = shared_folder(spark).rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(os.path.normpath(source)) or "input")
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    return os.path.join(root, "ledgertax", f"{tag}-{digest}", job)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI (``hdfs://``, ``s3://``, ``file:``), and the path within it."""
    if "://" not in path:
        # A plain path, or Hadoop's "file:/..." form of one.
        path = posixpath.abspath(path.removeprefix("file:"))
    return pafs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """A file to write from within a task; it gets its name once it is complete, so a lost task leaves no half file there."""
    filesystem, place = file_system(path)
    filesystem.create_dir(posixpath.dirname(place), recursive=True)
    staging = f"{place}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(staging, compression=None) as out:
        yield out
    filesystem.move(staging, place)
