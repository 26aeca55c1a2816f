"""Where jobs keep their outputs.

Staged tables, graph exports, quarantine and streaming progress live under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. On a cluster nothing is written to a machine-local folder; only a
session in local mode with no folder named gets a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "mentionlake"


def ensure_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, also set as the checkpoint folder.

    A cluster must name one. A session in local mode, where one machine is the
    whole cluster, gets a fresh scratch folder when none is named.
    """
    named, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not context.getCheckpointDir():
        if not named and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="mentionlake-"))
    return named or context.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this package's outputs."""
    return f"{ensure_shared_root(spark).rstrip('/')}/{PACKAGE_FOLDER}"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *parts])


def input_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """An output folder of its own for each input folder, so that jobs over several inputs don't mix."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_path(spark, *parts, key)


# Files, on whatever file system or store a path names ------------------------------


def _on_file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its form."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _on_file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _on_file_system(spark, path)
    return fs.exists(hadoop_path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, hadoop_path = _on_file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _on_file_system(spark, path)
    fs.create(hadoop_path, False).close()
