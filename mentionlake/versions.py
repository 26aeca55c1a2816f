"""Tables that are replaced without ever being missing.

Each run writes a new version of a table into a folder of its own. When all rows are
written, one empty file named after the version publishes it: creating a file either
happens or doesn't, on every file system and object store. Readers take
the latest published version. So a run that stops at any point leaves the table as it
was, and a DataFrame read earlier keeps the version it was read from.

Old versions are kept, for readers and to go back to. Expire them by the
storage's own rules for old files; nothing here deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mentionlake.storage import create_empty_file, file_names

PUBLISHED = "_published"


def published_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of all published versions, oldest first."""
    return sorted(file_names(spark, f"{table_dir}/{PUBLISHED}"))


def version_dir(table_dir: str, version: str) -> str:
    return f"{table_dir}/version={version}"


def current_dir(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the latest published version; None before the first."""
    versions = published_versions(spark, table_dir)
    return version_dir(table_dir, versions[-1]) if versions else None


@contextmanager
def new_version(spark: SparkSession, table_dir: str) -> Iterator[str]:
    """A folder for the next version, published when the block ends without an error."""
    versions = published_versions(spark, table_dir)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    version = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    yield version_dir(table_dir, version)
    create_empty_file(spark, f"{table_dir}/{PUBLISHED}/{version}")


def replace_table(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new version of a Parquet table and return it as written."""
    with new_version(df.sparkSession, table_dir) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest published version of a Parquet table; None before the first."""
    folder = current_dir(spark, table_dir)
    return spark.read.parquet(folder) if folder else None
