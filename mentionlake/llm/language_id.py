"""Language identification of documents that may mix several languages.

A document's character trigrams are taken as drawn from a mixture of
languages. Expectation-maximisation estimates how much of the text each
language accounts for, and a language joins the mixture only if it raises the
likelihood by more than a penalty. The result is the set of languages with
their proportions, not just one label.

Training counts trigrams in a bounded sample of labelled documents; prediction
reads whole texts and nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mentionlake.llm.batches import map_batches

BUCKETS = 1 << 16  # trigrams are hashed into this many buckets
SAMPLE_PER_LANGUAGE = 1_000  # labelled documents read per language for training
LOTS = 64  # parts of a language that are ranked apart before they are ranked together
SMOOTHING = 0.05
PENALTY = 4.0  # times the logarithm of the number of trigrams, for every language after the first
EM_STEPS = 60
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray  # (BUCKETS, languages): chance of each trigram bucket in each language


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams of a text; any run of other characters counts as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint16)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, 32).astype(np.uint32)[keep]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.uint16)


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams and how often each occurs."""
    ordered = np.sort(grams)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], np.diff(starts, append=len(ordered)).astype(float)


def mixture(grams: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Each language's share of the text; zero for languages that the text does not need.

    The likelihood is concave in the shares, so its slope towards a language
    bounds what adding it can gain: most texts need no iteration at all.
    """
    present, n = _counted(grams)
    chances = model.chances[present]
    total, cost = n.sum(), PENALTY * np.log(len(grams) + 1)
    best = int(np.argmax(n @ np.log(chances)))
    chosen, shares, mixed = [best], np.array([1.0]), chances[:, best]
    while len(chosen) < len(model.languages):
        slope = (n / mixed) @ chances - total
        slope[chosen] = -np.inf
        candidate = int(np.argmax(slope))
        if slope[candidate] <= cost:
            break
        part = chances[:, [*chosen, candidate]]
        trial = np.append(shares * 0.9, 0.1)
        for _ in range(EM_STEPS):
            following = trial * ((n / (part @ trial)) @ part) / total
            moved = np.abs(following - trial).max()
            trial = following
            if moved < 1e-4:
                break
        if n @ np.log(part @ trial) - n @ np.log(mixed) <= cost:
            break
        chosen, shares, mixed = [*chosen, candidate], trial, part @ trial
    result = np.zeros(len(model.languages))
    result[chosen] = shares / shares.sum()
    return result


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``labelled`` from at most ``per_language`` documents of each.

    The sample is chosen by a hash of the text, so it is the same on every run.
    Rows without a text or label are left out. With no row left, the model knows
    no language and every text is undetermined.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    # Lots of each language are ranked first, so that no task ever ranks more than LOTS * per_language rows of it.
    in_lot, in_language = (Window.partitionBy("lang", *lot).orderBy("pick") for lot in ([F.pmod("pick", F.lit(LOTS))], []))
    picks = rows.select("lang", F.xxhash64("text").alias("pick")).distinct()
    for order in (in_lot, in_language):
        picks = picks.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    sample = rows.withColumn("pick", F.xxhash64("text")).join(F.broadcast(picks), ["lang", "pick"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in sums.items():
            present = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(present), pa.string()), pa.array(present, pa.int64()), pa.array(counts[present], pa.int64())], ["lang", "bucket", "n"])

    counted = map_batches(sample.select("lang", "text"), count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    return LanguageModel(languages, (counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * BUCKETS))


def _share_columns(texts: list[str | None], known: LanguageModel) -> list[pa.Array]:
    """The columns lang_pred, score and languages for a batch of texts."""
    labels, scores, all_shares = [], [], []
    for text in texts:
        grams = trigrams(text or "")
        if not len(grams) or not known.languages:
            labels.append(UNDETERMINED), scores.append(0.0), all_shares.append([])
            continue
        shares = mixture(grams, known)
        top = int(np.argmax(shares))
        labels.append(known.languages[top])
        scores.append(min(1.0, float(shares[top])))
        all_shares.append([(known.languages[i], float(shares[i])) for i in np.flatnonzero(shares)])
    return [pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(all_shares, pa.map_(pa.string(), pa.float64()))]


def label(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with ``lang_col`` set to the language found in each text, ``und`` without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != lang_col]
    schema = StructType([docs.schema[c] for c in names] + [StructField(lang_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = _share_columns(batch.column(names.index(text_col)).to_pylist(), shared.value)[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, labels], [*names, lang_col])

    return map_batches(docs.select(*names), run, schema)


def identify(texts: DataFrame, model: LanguageModel, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``texts``: the key, lang_pred, score, and languages (a map of shares).

    ``lang_pred`` has the largest share and ``score`` is that share. A text that
    is null or has no letter is ``und`` with score 0 and no languages.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _share_columns(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key_col, "lang_pred", "score", "languages"])

    key_type = texts.schema[key_col].dataType.simpleString()
    return map_batches(texts.select(key_col, text_col), predict, f"`{key_col}` {key_type}, lang_pred string, score double, languages map<string,double>")


def held_out(key: str = "doc_id"):
    """Whether a document is kept out of training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document, learnt from the labelled documents that are not held out.

    Columns: doc_id, held_out, lang_pred, score, languages.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score", "languages")
