"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage gets what the one before it kept, writes its result as Parquet below
the cluster's shared folder, and the next stage reads that. A lost executor or a
failed stage therefore never costs more than one stage's work.

A document's id may be missing or repeat, so the first stage numbers the rows.
The later ones read these numbers from its result and go by them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.llm import bpe, language_id, line_dedup, mixing, simhash
from mentionlake.storage import output_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
NUMBERED = ["row_id", *COLUMNS]
LETTER = r"\p{L}"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label documents with the language found in their text and number them; those without any letter go.

    If no document is labelled, no language can be learnt and all are ``und``.
    """
    found = language_id.label(docs, language_id.train(docs))
    return found.where(F.col("text").rlike(LETTER)).select(F.monotonically_increasing_id().alias("row_id"), *COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document or line has already, exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs, "row_id").withColumn("n_chars", F.length("text").cast("long")).select(*NUMBERED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4, key_col="row_id")
    return docs.join(groups.where("row_id = component_id"), "row_id", "left_semi").select(*NUMBERED)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice has two rows, one not taken has none."""
    mixed = mixing.mix(docs, F.array("source"), mixing.repeating_weights, share=1.5, key_col="row_id")
    copies = mixed.select("row_id", "copies").where("copies > 0")
    return docs.join(copies, "row_id").select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids (binary, little-endian uint32)."""
    encoded = bpe.encode(docs, bpe.build_lexicon(docs, bpe.default_tokenizer_file()))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's table."""
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
