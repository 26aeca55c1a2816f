"""Sharding by extendible hashing: shards of limited bytes that split only where they must.

A document's hash decides its shard. The directory starts with one shard for
all; a shard above the limit splits on the next bit of the hash, until every
shard fits. Growing data splits single shards further and leaves the others
where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.storage import ensure_shared_root

SHARD_BYTES = 64 << 20
STEP = 12  # bits that one round looks ahead


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, shard, n_bytes, shard_bytes) for every row of ``docs``.

    ``shard`` is the hash prefix that all its rows share, in bits; it is empty if
    everything fits one shard. ``n_bytes`` is the text's size in UTF-8 (null: 0).
    A single text above the limit gets a shard of its own. Rows with the same key
    stay together as long as they fit, then split like any others.
    """
    ensure_shared_root(docs.sparkSession)
    waiting = docs.select(
        F.col(key_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(key_col).alias("hash"),
        F.xxhash64(F.monotonically_increasing_id()).alias("more"),  # further bits, for rows that share a key
    ).checkpoint()
    placed, depth = [], 0
    while True:
        cell = F.substring(F.concat(_bits(F.col("hash")), _bits(F.col("more"))), 1, depth + STEP)
        rows = waiting.withColumn("cell", cell)
        cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_docs"))
        prefixes = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("bits"))
        prefixes = prefixes.withColumn("shard", F.expr("substring(cell, 1, bits)"))
        fitting = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("n_docs"))
        fitting = fitting.where((F.col("shard_bytes") <= max_bytes) | (F.col("n_docs") == 1)).drop("n_docs")
        shortest = prefixes.select("cell", "bits", "shard").join(fitting, "shard").groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), "bits").alias("s"))
        directory = cells.select("cell").join(shortest, "cell", "left").select("cell", "s.shard", "s.shard_bytes").checkpoint()
        dealt = rows.join(directory, "cell")
        placed.append(dealt.where("shard IS NOT NULL").select(key_col, "shard", "n_bytes", "shard_bytes"))
        if directory.where("shard IS NULL").isEmpty():
            return reduce(DataFrame.unionByName, placed)
        waiting = dealt.where("shard IS NULL").select(key_col, "n_bytes", "hash", "more").checkpoint()
        depth += STEP


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MiB of text."""
    return assign_shards(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
