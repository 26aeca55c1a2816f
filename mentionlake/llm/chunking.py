"""Document fingerprints from content-defined chunks.

A text is cut where a rolling hash of the last 32 bytes has a certain pattern,
so an insertion moves the chunks near it and leaves all others as they were. A
pattern that is rare before the usual chunk length and common after it keeps
lengths even. A fingerprint is the set of chunk digests with their lengths; how
much two texts have in common is the length of the chunks they share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.llm.batches import map_batches

SHORTEST, USUAL, LONGEST = 16, 48, 255  # bytes in a chunk
RARE, COMMON = np.uint32(0x7F << 25), np.uint32(0x0F << 28)  # hash bits that are zero at a cut, before and after the usual length
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
COMPARED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)
DIGEST, ENTRY = 8, 10  # hexadecimal digits of a chunk's digest, and of that and its length


def chunks(data: bytes) -> Iterator[bytes]:
    """The chunks of ``data``, in order; together they are ``data``."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling = wider
    rare = (np.flatnonzero((rolling & RARE) == 0) + 1).tolist()
    common = (np.flatnonzero((rolling & COMMON) == 0) + 1).tolist()
    start, size = 0, len(data)
    while start < size:
        at = bisect_left(rare, start + SHORTEST)
        end = rare[at] if at < len(rare) else size
        if end > start + USUAL:
            at = bisect_left(common, start + USUAL)
            end = min(common[at] if at < len(common) else size, start + LONGEST)
        yield data[start:end]
        start = end


def fingerprint(text: str) -> str:
    """The text's distinct chunks as sorted entries of ten hexadecimal digits: digest and length."""
    return "".join(sorted({f"{xxhash.xxh32_hexdigest(c)}{len(c):02x}" for c in chunks(text.encode())}))


def likeness(a: str, b: str) -> float:
    """The share of the smaller text's chunks, by length, that the other has too.

    1 for two empty texts, 0 if only one is empty.
    """
    if not a or not b:
        return float(a == b)
    one, other = ({f[i : i + ENTRY] for i in range(0, len(f), ENTRY)} for f in (a, b))
    weigh = lambda entries: sum(int(e[DIGEST:], 16) for e in entries)
    return weigh(one & other) / min(weigh(one), weigh(other))


def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: fingerprint(text or ""))


def with_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint; a null text counts as empty."""
    return docs.withColumn(out_col, F.pandas_udf(_fingerprints, "string")(text_col))


def _order_key(key: str):
    """Keys in order, null first."""
    return F.coalesce(F.col(key), F.lit(-(1 << 63)))


def with_successors(docs: DataFrame, key_col: str, run, schema: str) -> DataFrame:
    """Apply ``run`` to the rows in key order, each part followed by the next part's first row.

    Rows are dealt once, by ranges of the key; only the first row of each range
    is sent twice. ``run`` gets batches whose first column tells that extra row.
    The last part is followed by the first row of all. Null keys come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(_order_key(key_col).alias("key"))
    cuts = sorted({int(x) for x in keys.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)})

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts, dtype=np.int64), key, side="right"))

    firsts = sorted((row.part, row.first) for row in keys.groupBy(part_of("key").alias("part")).agg(F.min("key").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # the part that needs this row as well

    @F.pandas_udf("array<int>")
    def parts_of(key: pd.Series) -> pd.Series:
        own = np.searchsorted(np.array(cuts, dtype=np.int64), key, side="right")
        return pd.Series([[p, before[k]] if k in before else [p] for k, p in zip(key.tolist(), own.tolist())])

    rows = docs.select("*", F.posexplode(parts_of(_order_key(key_col))).alias("extra", "part"))
    dealt = rows.repartitionById(parts, F.col("part"))
    return map_batches(dealt.sortWithinPartitions("extra", *docs.columns).select("extra", *docs.columns), run, schema)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy that ends in the beginning of the next document.

    ``docs`` has columns doc_id and text. The edited text has its last quarter
    (rounded down) replaced by as many characters of the next document's
    beginning. Rows with equal ids follow each other in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for extra, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = text or ""
                if held is None or not held[0]:
                    mark = fingerprint(text)
                    if held:
                        _, held_id, held_text, held_mark = held
                        quarter = len(held_text) // 4
                        edited = held_text[: len(held_text) - quarter] + text[:quarter]
                        edited_mark = fingerprint(edited)
                        digest = sha256(edited.encode()).hexdigest()
                        rows.append((held_id, len(held_text), digest, held_mark, edited_mark, likeness(held_mark, edited_mark), likeness(held_mark, mark)))
                    held = (extra, doc_id, text, mark)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(COMPARED.names, row)) for row in rows], COMPARED)

    return with_successors(docs.select("doc_id", "text"), "doc_id", run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they tell an edited copy from another document.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and the next document).
    """
    return compare_with_next(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
