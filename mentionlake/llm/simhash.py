"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints that differ in at most ``r`` bits have a value in between that
is within ``r / 2`` bits of both. So every fingerprint emits all values within
half the radius, and fingerprints that meet at a value are linked. Whatever
meets there is within ``r`` bits of each other, so each value links its
fingerprints to the smallest of them: a large group of near copies costs one
link per member and value, never a pair per two members.

A ball of radius 2 has 2,081 values, too many to emit for every document of a
corpus in which few have a near copy. A first pass finds the fingerprints that
can have one: split into three blocks, two fingerprints within 4 bits differ in
at most 2 bits over some two of the blocks, so they meet within half of *that*
radius there, among about 44 values for each of the three choices. Only
fingerprints that meet another one go on, and none that has a neighbour is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches
from mentionlake.operators.components import connected_components
from mentionlake.storage import ensure_shared_root

SEED = 42
BITS = 64


def signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed long; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both touch only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, fingerprint) for every row of ``docs``; a text that is null or has no words gives 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], [key_col, "fingerprint"])

    key_type = docs.schema[key_col].dataType.simpleString()
    return map_batches(docs.select(key_col, text_col), run, f"`{key_col}` {key_type}, fingerprint long")


def ball(bits: list[int], radius: int) -> list[int]:
    """Every change of at most ``radius`` of the given bits."""
    return [sum(1 << b for b in chosen) for size in range(radius + 1) for chosen in combinations(bits, size)]


def _block_changes(max_bits: int) -> list[tuple[int, int]]:
    """(mask, change) pairs that turn a fingerprint into the values at which it meets its neighbours.

    Each leaves out one of three blocks. Of ``max_bits`` differing bits, some two
    blocks hold two thirds at most. The block left out then tells the choice.
    """
    radius = (max_bits * 2 // 3 + 1) // 2
    edges = [0, 21, 42, BITS]
    changes = []
    for choice, (low, high) in enumerate(zip(edges, edges[1:]), start=1):
        bits = [b for b in range(BITS) if not low <= b < high]
        mask = sum(1 << b for b in bits)
        changes += [(signed(mask), signed(change | choice << low)) for change in ball(bits, radius)]
    return changes


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``max_bits`` (an even number) of each other.

    ``distinct`` has one row per fingerprint. Every link is between fingerprints
    within ``max_bits``, and two such fingerprints are linked, directly or
    through others that are as close.
    """
    spark = distinct.sparkSession
    ensure_shared_root(spark)
    met = Window.partitionBy("value")
    changes = spark.createDataFrame([(_block_changes(max_bits),)], "changes array<struct<mask:bigint,change:bigint>>")
    blocks = distinct.select("fingerprint", F.explode(changes.scalar()).alias("c"))
    blocks = blocks.select("fingerprint", F.col("fingerprint").bitwiseAND(F.col("c.mask")).bitwiseXOR(F.col("c.change")).alias("value"))
    close = blocks.withColumn("n", F.count(F.lit(1)).over(met)).where("n > 1").select("fingerprint").distinct().checkpoint()
    changes = spark.createDataFrame([([signed(c) for c in ball(list(range(BITS)), max_bits // 2)],)], "changes array<bigint>")
    balls = close.select("fingerprint", F.explode(changes.scalar()).alias("change"))
    balls = balls.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("value"))
    # A value has at most as many distinct fingerprints around it as a ball has values.
    smallest = balls.withColumn("smallest", F.min("fingerprint").over(met))
    return smallest.where("fingerprint != smallest").select(F.col("fingerprint").alias("src"), F.col("smallest").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row: the smallest key reachable over links.

    Documents link if their fingerprints differ in at most ``max_bits`` bits.
    Texts without words have fingerprint 0 and link like any other. Repeated keys
    keep their rows; null keys keep theirs, and never name a component.
    """
    ensure_shared_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, key_col, text_col).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    nodes = firsts.select("fingerprint")
    parts = connected_components(nodes.select(F.col("fingerprint").alias("node")), links(nodes, max_bits))
    joined = firsts.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(key_col, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles are linked at 4 or fewer differing bits.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id of the group).
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    found = near_duplicates(docs, shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
