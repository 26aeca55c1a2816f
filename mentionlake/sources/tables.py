"""Readers for the raw tables of the workload.

Every table is a Parquet dataset under one data folder; callers pass the
folder, never a fixed location. Column pruning and filter pushdown reach the
scan because nothing here forces a projection of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables and the columns the jobs rely on.
TABLE_COLUMNS = {
    "drug_terms": ("atccode", "drug"),
    "articles": ("id", "title", "date", "journal", "file_name", "arrived_at"),
    "trials": ("id", "title", "date", "journal", "file_name", "arrived_at"),
    "landing_lines": ("file_path", "line_no", "line"),
    "landing_manifest": ("file_path", "line_count"),
    "graph_exports": ("run_date", "file_path", "line_no", "line"),
    "purchases": ("date", "client_id", "prod_id", "prod_price", "prod_qty"),
    "product_nomenclature": ("product_id", "product_type"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of ``data_dir`` with its documented columns."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow scan one partition per core before CPU-heavy text work.

    Large inputs are read in many splits and pass through untouched; only an
    input with fewer partitions than the cluster has cores (a small file, or a
    file stored as one row group) is redistributed, which costs one small shuffle.
    How a stream's batches will be split is not known in advance, so they are
    always redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
