"""Near-duplicate embeddings by cosine.

The signs of a vector's products with a few random hyperplanes are its address
in a table, and similar vectors often share an address; several tables make it
very likely that they share one. Vectors at one address are compared exactly.

Equal vectors are compared once, whatever their number. A crowded address is cut
into blocks, and each task compares two blocks. Tasks return each vector's
number of links and one link into its group, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches
from mentionlake.operators.components import connected_components
from mentionlake.storage import ensure_shared_root

RECALL = 0.995  # for pairs just at the threshold; closer pairs are found more surely
PER_ADDRESS = 32  # vectors at an address, on average
BLOCK = 2_048  # vectors of one block at a crowded address
SEED = 7


def table_plan(n_vectors: int, threshold: float) -> tuple[int, int]:
    """(tables, bits) such that addresses stay small and a pair at the threshold is found with RECALL."""
    bits = max(4, math.ceil(math.log2(max(2, n_vectors / PER_ADDRESS))))
    same_side = 1 - math.acos(threshold) / math.pi
    return math.ceil(math.log(1 - RECALL) / math.log(1 - same_side**bits)), bits


def addresses(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The address of every vector in every table."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long packed vectors as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, side: np.ndarray, table: int, threshold: float, plan: tuple[int, int]):
    """(ids, group ids, links) of the vectors at one address that have links not found in an earlier table.

    ``side`` tells the block of each vector; with two blocks, only pairs across them count.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked = linked[np.ix_(some, some)]
    if table:
        places = addresses(vectors[some], *plan)[:, :table]
        for t in range(table):
            linked &= places[:, None, t] != places[None, :, t]
    group = ids[some]
    while True:  # each vector takes the smallest id that reaches it
        nearest = np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        following = np.minimum(group, nearest)
        if (following == group).all():
            break
        group = following
    links = linked @ copies[some]
    found = links > 0
    return ids[some][found], group[found], links[found]


def _compare_sorted(batches: Iterator[pa.RecordBatch], threshold: float, plan: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each address; rows come sorted by address, which may span batches."""
    names = ["table", "address", "one", "other"]
    held = None

    def results(rows: pa.Table, last: bool):
        keys = np.stack([rows[c].to_numpy() for c in names])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [rows.num_rows]])
        ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        vectors = _rows(rows["vector"])
        found = [
            got
            for a, b in zip(starts[:-1], starts[1:] if last else starts[1:-1])
            if b - a > 1 and (got := compare(ids[a:b], copies[a:b], vectors[a:b], side[a:b], int(keys[0, a]), threshold, plan))
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "near", "links"])
        return rows.slice(starts[-2])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = yield from results(pa.concat_tables([held, rows]) if held else rows, last=False)
    if held:
        yield from results(held, last=True)


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``; keys are integers.

    Vectors link if their cosine is ``threshold`` or more. ``n_links`` counts the
    other rows a vector links with, ``component_id`` is the smallest key that
    links reach, and ``kept`` marks that row. Vectors that are null or zero, or
    have null or non-finite components, link with nothing; nor do vectors of
    different lengths. Rows with the same key count as one in components.
    """
    spark = vectors.sparkSession
    ensure_shared_root(spark)
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    marked = vectors.select(F.col(key_col).cast("long").alias("key"), F.when(F.coalesce(sound, F.lit(False)), F.col(vector_col)).alias("vector"))
    marked = marked.withColumns({"h1": F.when(F.col("vector").isNotNull(), F.xxhash64("vector", F.lit(1))), "h2": F.xxhash64("vector", F.lit(2))})
    distinct = marked.where("vector IS NOT NULL AND key IS NOT NULL").groupBy("h1", "h2").agg(
        F.min("key").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    ).checkpoint()

    found = None
    for size, n in distinct.groupBy(F.size("vector")).count().collect():  # one pass for each length of vectors
        links = _links(distinct.where(F.size("vector") == size), table_plan(n, threshold), threshold)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return vectors.select(key_col, F.lit(0).cast("long").alias("n_links"), F.col(key_col).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    parts = connected_components(distinct.select(F.col("id").alias("node")), found.select(F.col("id").alias("src"), F.col("near").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        distinct.select("h1", "h2", "id", "copies")
        .join(counts, "id", "left")
        .join(parts.withColumnRenamed("node", "id"), "id")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    )
    component = F.coalesce("component", "key")
    return marked.join(labels, ["h1", "h2"], "left").select(
        F.col("key").alias(key_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("key") == component).alias("kept")
    )


def _links(distinct: DataFrame, plan: tuple[int, int], threshold: float) -> DataFrame:
    """(id, near, links): each vector's links, counted once each, and a vector it is connected with."""

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(batch.num_rows, -1)
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                places = pa.array(list(addresses(vectors, *plan)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed, places], ["id", "copies", "vector", "places"])

    placed = map_batches(distinct.select("id", "copies", "vector"), address, "id long, copies long, vector binary, places array<long>").checkpoint()
    rows = placed.select("id", "copies", "vector", F.posexplode("places").alias("table", "address"))
    crowded = placed.select(F.posexplode("places").alias("table", "address")).groupBy("table", "address").count()
    crowded = crowded.where(F.col("count") > BLOCK).select("table", "address", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # At a crowded address, each vector goes to every pair of blocks that has its own.
    rows = rows.join(crowded, ["table", "address"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
    rows = rows.select("id", "copies", "vector", "block", "table", "address", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"))
    at = ["table", "address", "one", "other"]
    return map_batches(rows.repartition(*at).sortWithinPartitions(*at), lambda b: _compare_sorted(b, threshold, plan), "id long, near long, links long")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.9 or more: vec_id, n_links, component_id, kept."""
    return near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
