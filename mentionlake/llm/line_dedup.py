"""Removing lines that repeat, word for word or nearly, within and across documents.

Lines are compared without regard to letter case and white space. Equal lines
form one class each. Each class draws words at random, the same ones for lines
that have them in common (MinHash), so near copies are likely to draw equal words
in one of many tries. Where lines do, each is first paired with two of those there,
which connects most crowds of near copies at a few pairs a line. Lines that met but
are still in different groups are then all compared. Pairs are confirmed by edit
similarity. Of every group of lines that such links connect, the first occurrence
stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from mentionlake.llm.batches import map_batches
from mentionlake.operators.components import connected_components
from mentionlake.storage import ensure_shared_root, output_path

BANDS = 20  # tries to draw the same words as a near copy
DRAWS = 5  # words drawn in each; fewer bring more unrelated lines together
SHORT = 60  # letters of lines that also draw letter trigrams, since one typo changes much of their words
SIMILARITY = 0.8
FILTER_BITS = 1 << 26  # of the filter that tells tasks which texts are wanted: 8 MB, however many there are
LINES_AT_ONCE = 200  # that draw together
KNOWN_LINES = 100_000  # that a task remembers between batches
CROWD = 1000  # lines of one value that are compared with as many others in one piece of work
LOTS = 7  # drawn for each place of a try, a prime of at least DRAWS; tries share them, but no two share more than one
TRIES = np.array([[place * LOTS + (band + place * (band // LOTS)) % LOTS for place in range(DRAWS)] for band in range(BANDS)])
_random = np.random.default_rng(0)
FACTORS, MASKS = (_random.integers(0, 1 << 63, LOTS * DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def normalised(line: str) -> str:
    return " ".join(line.lower().split())


def _drawn(features: list[set[str]]) -> np.ndarray:
    """One key for each set and band, equal for two sets that draw the same features there.

    A feature's chance to be drawn grows with its length, so the short words that
    most lines of a language share do not bring unrelated lines together. It
    stops growing at 8 letters, so no single word decides for its line.
    """
    numbers: dict[str, int] = {}
    at = [numbers.setdefault(feature, len(numbers)) for one in features for feature in one]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, numbers)), ">u8").astype(np.uint64)
    lots = (((hashes[:, None] ^ MASKS) * FACTORS) >> np.uint64(32)) / 2.0**32
    lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
    for least in (2, 4, 8):  # the root of a lot is distributed like the higher one of two, and is the same on every machine
        lots[lengths >= least] = np.sqrt(lots[lengths >= least])
    lots = (lots * 2.0**32).astype(np.uint32)
    starts = np.cumsum([0, *map(len, features[:-1])])
    highest = np.maximum.reduceat(lots[at], starts, axis=0).astype(np.uint64)[:, TRIES]
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), highest.shape[:2])
    for draw in range(DRAWS):
        keys = (keys ^ highest[:, :, draw]) * np.uint64(0x9E3779B97F4A7C15)
        keys = keys ^ (keys >> np.uint64(32))
    return keys.view(np.int64)


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of lines, keys): the keys at which each line, none of them blank, meets its near copies."""
    short = [i for i, line in enumerate(lines) if len(line) <= SHORT]
    keys = [_drawn([set(line.split()) for line in lines])]
    if short:
        keys.append(_drawn([{f" {lines[i]} "[at : at + 3] for at in range(len(lines[i]))} for i in short]))
    return np.repeat([*range(len(lines)), *short], BANDS), np.concatenate(keys).ravel()


def _line_id(line: str) -> int:
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def lines_of(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """(key, line_no, line_id) for every line that is not blank; equal lines have equal ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, numbers, ids = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if line := normalised(line):
                        at.append(row), numbers.append(number), ids.append(_line_id(line))
            keys = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.int64()) for c in (numbers, ids))], [key_col, "line_no", "line_id"])

    key_type = docs.schema[key_col].dataType.simpleString()
    return map_batches(docs.select(key_col, text_col), run, f"`{key_col}` {key_type}, line_no long, line_id long")


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """(line_id, value): the values at which each line meets its near copies; rows may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            if len(known) > KNOWN_LINES:
                known.clear()
            lines = {_line_id(line): line for text in batch.column(0).to_pylist() for raw in (text or "").split("\n") if (line := normalised(raw))}
            new = [line_id for line_id in lines if line_id not in known]
            known.update(new)
            for part in batched(new, LINES_AT_ONCE):
                at, keys = line_keys([lines[line_id] for line_id in part])
                yield pa.RecordBatch.from_arrays([pa.array(np.array(part)[at]), pa.array(keys)], ["line_id", "value"])

    return map_batches(docs.select(text_col), run, "line_id long, value long")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, which cuts its lineage like a checkpoint and takes less room."""
    path = output_path(df.sparkSession, "lines", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _wanted_filter(wanted: DataFrame) -> np.ndarray:
    """A bit for each place that some line id of ``wanted`` falls on. Spark puts them together in words of 64 bits."""
    word = F.shiftright(F.pmod("line_id", F.lit(FILTER_BITS)), 6).alias("word")
    words = wanted.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(line_id, 64)))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    found = words.toArrow()
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table


def _texts(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """(line_id, line): the normalised text of each line in ``wanted``. A filter keeps most others from being shuffled."""
    bits = docs.sparkSession.sparkContext.broadcast(_wanted_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {_line_id(line): line for text in batch.column(0).to_pylist() for raw in (text or "").split("\n") if (line := normalised(raw))}
            ids = np.fromiter(lines, np.int64, len(lines))
            places = ids % FILTER_BITS
            likely = (bits.value[places >> 6] >> (places & 63) & 1).astype(bool)
            texts = pa.array(list(lines.values()), pa.string()).filter(pa.array(likely))
            yield pa.RecordBatch.from_arrays([pa.array(ids[likely]), texts], ["line_id", "line"])

    lines = map_batches(docs.select(text_col), run, "line_id long, line string")
    return lines.join(wanted, "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line"))


def _same_letters(a: str, b: str) -> int:
    """How many letters two lines have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """How many letters to insert, delete or replace to turn one line into the other.

    If that is more than ``most``, the result is only some number above it. Holds a
    column of the distance table in the bits of two integers (Hyyrö's form of Myers'
    algorithm): ``up`` and ``down`` say where it rises and falls.
    """
    same = _same_letters(a, b)
    a, b = a[same:], b[same:]
    if same := _same_letters(a[::-1], b[::-1]):
        a, b = a[:-same], b[:-same]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for at, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << at
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    # Each letter still to come can lower the distance by one.
    lowest = distance - len(b)
    for letter in b:
        same = places.get(letter, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | every & ~(level | up), up & level
        change = bool(rise & last) - bool(fall & last)
        distance += change
        lowest += change + 1
        if most is not None and lowest > most:
            return lowest
        rise = rise << 1 | 1
        up = every & (fall << 1 | ~(level | rise))
        down = every & rise & level
    return distance


def alike(a: str, b: str) -> bool:
    """Whether two lines need edits of at most a fifth of the longer one's letters."""
    allowed = int((1 - SIMILARITY) * max(len(a), len(b)) + 1e-9)
    return abs(len(a) - len(b)) <= allowed and edit_distance(a, b, allowed) <= allowed


@F.pandas_udf(BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([alike(*pair) for pair in zip(a, b)], dtype=bool)


def _unmatched(met: DataFrame, parts: DataFrame, texts: DataFrame, compared: DataFrame) -> DataFrame:
    """(src, dst): all pairs of lines that met, are in different groups, have like lengths and are not in ``compared``.

    The lines at a value are dealt into parts, and every two parts are a cell of
    their own, so a crowd is spread over many tasks.
    """
    there = Window.partitionBy("value")
    lines = met.select("value", "line_id").distinct().join(parts, "line_id")
    mixed = lines.withColumns({"least": F.min("group").over(there), "most": F.max("group").over(there), "n": F.count(F.lit(1)).over(there)}).where("least != most")
    n_parts = F.ceil(F.col("n") / CROWD)
    dealt = mixed.join(texts.select("line_id", F.length("line").alias("length")), "line_id").select(
        "value", "line_id", "group", "length", F.pmod(F.xxhash64("line_id"), n_parts).alias("part"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("with")
    )
    cells = dealt.select("value", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), F.struct("line_id", "group", "length", "part").alias("a"))
    both = cells.join(cells.withColumnRenamed("a", "b"), ["value", "low", "high"])
    near = F.abs(F.col("a.length") - F.col("b.length")) <= (1 - SIMILARITY) * F.greatest("a.length", "b.length") + 1e-9
    # Two lines of the same part are in all of its cells, but paired in one.
    once = (F.col("a.line_id") < F.col("b.line_id")) & ((F.col("a.part") != F.col("b.part")) | (F.col("low") == F.col("high")))
    pairs = both.where(once & near & (F.col("a.group") != F.col("b.group"))).select(F.col("a.line_id").alias("src"), F.col("b.line_id").alias("dst"))
    known = compared.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return pairs.distinct().join(known, ["src", "dst"], "left_anti")


def line_groups(docs: DataFrame, text_col: str) -> DataFrame:
    """(line_id, group) for the lines that may be linked with a different line.

    At each value, every line is paired with the smallest line there, and with one
    that is the smallest in an order of the value's own. Each line is first compared
    with the partner it met at most values; this alone connects most near copies. Other
    pairs are compared only if they are in different groups by then: first those with
    these partners, then all others that met.
    """
    there = Window.partitionBy("value")
    own_order = F.col("line_id").bitwiseXOR(F.col("value"))
    partners = {"low": F.min("line_id").over(there), "other": F.min(own_order).over(there).bitwiseXOR(F.col("value")), "high": F.max("line_id").over(there)}
    met = _stored(_keyed(docs, text_col).withColumns(partners).where("low != high").drop("high"))
    pairs = met.select(F.col("line_id").alias("src"), F.explode(F.array_distinct(F.array("low", "other"))).alias("dst")).where("src != dst")
    pairs = _stored(pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("met")))
    close = _stored(pairs.select(F.explode(F.array("src", "dst")).alias("line_id")).distinct())
    texts = _stored(_texts(docs, text_col, close))

    def linked(pairs: DataFrame) -> DataFrame:
        for end in ("src", "dst"):
            pairs = pairs.join(texts.select(F.col("line_id").alias(end), F.col("line").alias(f"{end}_line")), end)
        return _stored(pairs.where(similar(F.col("src_line"), F.col("dst_line"))).select("src", "dst"))

    def sides(parts: DataFrame) -> list[DataFrame]:
        return [parts.toDF(end, f"{end}_group") for end in ("src", "dst")]

    def joined(parts: DataFrame, links: DataFrame) -> DataFrame:
        """``parts`` with the groups merged that ``links`` connect."""
        src, dst = sides(parts)
        bridges = links.join(src, "src").join(dst, "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
        merged = connected_components(parts.select(F.col("group").alias("node")), bridges)
        return _stored(parts.join(merged.withColumnRenamed("node", "group"), "group").select("line_id", F.col("component").alias("group")))

    likeliest = pairs.groupBy("src").agg(F.max(F.struct("met", (-F.col("dst")).alias("dst"))).alias("best"))
    links = linked(likeliest.select("src", (-F.col("best.dst")).alias("dst")))
    parts = _stored(connected_components(close.withColumnRenamed("line_id", "node"), links).toDF("line_id", "group"))
    src, dst = sides(parts)
    parts = joined(parts, linked(pairs.join(src, "src").join(dst, "dst").where("src_group != dst_group").select("src", "dst")))
    return joined(parts, linked(_unmatched(met, parts, texts, pairs)))


def _unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def drop_repeated_lines(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, exactly or nearly.

    The first occurrence, by key and line number, stays; blank lines stay too.
    Every row stays, with an empty text if all its lines are repeats, and a null
    text stays null. Columns are as before, followed by ``n_lines`` and
    ``n_removed``, which replace columns of these names. Rows with the same key
    lose the same lines, so repeated rows stay equal.
    """
    ensure_shared_root(docs.sparkSession)
    key_name, removed_name = (_unused(name, docs.columns) for name in ("removed_from", "removed_lines"))
    lines = _stored(lines_of(docs, key_col, text_col))
    place = F.struct(F.col(key_col).alias("key"), F.col("line_no"))
    classes = lines.groupBy("line_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = line_groups(docs, text_col)
    grouped = classes.join(groups, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.select("line_id", "group").join(firsts, "group").select("line_id", "kept")
    removed = lines.join(repeated, "line_id").where(~place.eqNullSafe(F.col("kept"))).groupBy(key_col).agg(F.collect_set("line_no").alias(removed_name))

    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    all_lines = F.split(text_col, "\n", -1)
    gone = F.coalesce(removed_name, F.array().cast("array<bigint>"))
    joined = docs.select(*kept_columns).join(removed.withColumnRenamed(key_col, key_name), F.col(key_col).eqNullSafe(F.col(key_name)), "left")
    rest = F.filter(all_lines, lambda _, i: ~F.array_contains(gone, i.cast("long")))
    text = F.when(F.size(gone) > 0, F.array_join(rest, "\n")).otherwise(F.col(text_col))
    counts = [F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"), F.size(gone).alias("n_removed")]
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in kept_columns], *counts)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated lines: the columns of documents, n_lines and n_removed.

    ``n_chars`` is the length of the remaining text.
    """
    docs = drop_repeated_lines(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))
