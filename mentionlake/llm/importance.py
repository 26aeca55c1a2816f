"""Importance resampling: draw the documents that look most like a target corpus.

The features of a text are its runs of consecutive words. Each falls into a bucket
by its CRC-32, and a bucket's gain says how much commoner it is in the target than
in the documents. A document's weight is the sum of its features' gains. Drawing the
highest weights, each with Gumbel noise added, is drawing without replacement in
proportion to importance.

A text is scanned once, for the CRC of everything up to the start and the end of
each word. Checksums are linear over GF(2): shifting the CRC up to a run's start by
the run's length and adding (XOR) it to the CRC up to the run's end cancels
all before the run, whatever its length, and leaves the CRC of the run alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches
from mentionlake.storage import ensure_shared_root

BUCKETS = 10_000
# Letters A to Z become small; other ASCII characters than letters and digits separate words.
NORMALISED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
PLACE_BITS = 33  # of the numbers Spark gives rows: partition above, place in it below


@cache
def _shift_tables(power: int) -> np.ndarray:
    """Tables that append 2**power zero bytes to what a CRC was taken of, for each of the CRC's 4 bytes."""
    if power == 0:
        values = np.arange(256, dtype=np.uint32)
        lowest = np.array([crc32(bytes([value])) ^ crc32(b"\0") for value in range(256)], np.uint32)
        return np.stack([lowest, values, values << 8, values << 16])
    half = _shift_tables(power - 1)
    return np.stack([_apply(half, table) for table in half])


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The share that a text with each CRC has in the CRC of itself followed by so many more bytes."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        out[longer] = _apply(_shift_tables(power), out[longer])
    return out


def run_crcs(words: list[bytes], most_words: int, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(CRC-32, text number) of every run of 1 to ``most_words`` words of one text, joined by single spaces."""
    starts, ends, crc = [], [], 0
    for word in words:
        starts.append(crc := crc32(b" ", crc))
        ends.append(crc := crc32(word, crc))
    before, through = np.array(starts, np.uint32), np.array(ends, np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    end_at = np.cumsum(lengths + 1)
    start_at = end_at - lengths
    crcs, texts = [], []
    for extra in range(min(most_words, len(words))):
        first = np.flatnonzero(text_of[: len(words) - extra] == text_of[extra:])
        last = first + extra
        crcs.append(through[last] ^ shifted(before[first], end_at[last] - start_at[first]))
        texts.append(text_of[first])
    return np.concatenate([np.zeros(0, np.uint32), *crcs]), np.concatenate([np.zeros(0, np.int64), *texts])


def text_buckets(texts: list[str | None], most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, features of each text, bucket of every feature, text after text)."""
    split = [(text or "").encode().translate(NORMALISED).split() for text in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    text_of = np.repeat(np.arange(len(split)), n_words)
    crcs, owner = run_crcs([word for words in split for word in words], most_words, text_of)
    if most_words > 1:
        crcs = crcs[np.argsort(owner, kind="stable")]
    return n_words, np.bincount(owner, minlength=len(split)), crcs % np.uint32(buckets)


def with_features(docs: DataFrame, key_col: str, text_col: str, most_words: int, buckets: int) -> DataFrame:
    """(key, n_words, n_features, features): the bucket of each feature as 4 bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, found = text_buckets(batch.column(1).to_pylist(), most_words, buckets)
            ends = np.concatenate([[0], np.cumsum(n_features)]).astype(np.int32) * 4
            features = pa.Array.from_buffers(pa.binary(), len(n_words), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_features), features], [key_col, "n_words", "n_features", "features"])

    key_type = docs.schema[key_col].dataType.simpleString()
    return map_batches(docs.select(key_col, text_col), run, f"`{key_col}` {key_type}, n_words long, n_features long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket. Each task sends at most one row for a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    for bucket, n in map_batches(features.select("features"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target; one feature is added to each bucket."""
    buckets = len(source)
    ratio = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` with the column weight, the sum of its features' gains, in place of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u4")
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            ends = np.cumsum(batch.column(2).to_numpy())
            weights = sums[ends] - sums[np.concatenate([[0], ends[:-1]])] if len(ends) else ends
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], names)

    names = [*features.columns[:3], "weight"]
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in features.schema[:3])
    return map_batches(features, run, f"{fields}, weight long")


def ranked(scored: DataFrame, key_col: str, percent: int) -> DataFrame:
    """``scored`` with rank, 1 for the highest score, for ``percent`` of the rows that are ``eligible``; null for others.

    Ties go to the smaller key. All rows are sorted over the cluster; the rows before
    each task's own are known from the tasks' row counts, one number for each task.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc(key_col)]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", PLACE_BITS)
    counts = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible")).orderBy("task").collect()
    drawn = sum(row.eligible for row in counts) * percent // 100
    before, rows = {}, 0
    for row in counts:
        before[row.task] = rows
        rows += row.n
    spark = scored.sparkSession
    starts = spark.createDataFrame([*before.items()], "_task long, _before long")
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    joined = placed.join(F.broadcast(starts), task == F.col("_task"))
    return joined.withColumn("rank", F.when(place <= drawn, place)).drop("_at", "_task", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    most_words: int = 2,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    buckets: int = BUCKETS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, in proportion to their likeness to ``target``.

    Returns one row for each row of ``docs``: its key, n_features, weight, score
    (weight and noise, in thousandths) and rank, which is null for documents that are
    not drawn. The noise depends on seed and key only, so reruns agree. A null text
    has no words; a null key counts as an empty one. Without documents there are no rows;
    without target texts all buckets count as equally common there.
    """
    ensure_shared_root(docs.sparkSession)
    features = with_features(docs, key_col, text_col, most_words, buckets).checkpoint()
    wanted = with_features(target.select(F.lit(0).alias("item"), text_col), "item", text_col, most_words, buckets)
    weighted = with_weights(features, bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weighted.select(key_col, "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    return ranked(scored, key_col, percent).drop("eligible")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words are like those of the benchmark's texts."""
    folder = data_dir.rstrip("/")
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), most_words=1)
