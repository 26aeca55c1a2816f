"""Byte-level BPE: texts to token ids and back, for whole tables.

Encoding splits a text into words and replaces each word by the ids that the
tokenizer's merges give. Most words of a corpus are a few frequent ones, so
these are merged once: they are counted over all texts, compiled with their ids
into a minimal acyclic transducer (:mod:`mentionlake.llm.transducer`), and
every task memory-maps that file. A word that is not in it is merged in the
task, so ids never depend on which words the lexicon holds.

Token ids are stored as a binary column of little-endian unsigned 32-bit
integers, the form in which training jobs read them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from mentionlake.llm.batches import map_batches
from mentionlake.llm.transducer import compile_words, look_up
from mentionlake.storage import ensure_shared_root

#: How byte-level tokenizers cut a text into words; {L}, {N} and {S} are letters, numbers and white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"

LEXICON_WORDS = 100_000
MIN_COUNT = 8
PIECE_CHARS = 1 << 17  # texts are split into words in pieces of about this size, to bound memory
MEMO_WORDS = 500_000  # words whose ids a process remembers
LONG_WORD = 64
NO_MERGE = 1 << 62
ID_BITS = 32


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizer:
    """What a byte-level BPE vocabulary file says, ready for use in tasks."""

    pieces: dict[int, bytes]  # the bytes of each id
    merges: dict[tuple[int, int], int]  # pair of ids: its rank, followed by ID_BITS bits with the merged id
    specials: dict[str, int]
    young: str  # letters and numbers that the word pattern's library knows and the vocabulary's doesn't
    byte_ids: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        ids = {piece: i for i, piece in self.pieces.items() if len(piece) == 1}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the neighbouring pair of the lowest rank, leftmost first, is joined until none can be."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        ids = [self.byte_ids[b] for b in word]
        while len(ids) > 1:
            pairs = list(map(self.merges.get, zip(ids, ids[1:]), repeat(NO_MERGE)))
            best = min(pairs)
            if best == NO_MERGE:
                break
            at = pairs.index(best)
            ids[at : at + 2] = [best & ((1 << ID_BITS) - 1)]
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a heap of pairs, so that a word of a million letters is no problem."""
        ids: list[int | None] = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_of = self.merges.get
        heap = [(found, i, i + 1) for i, pair in enumerate(zip(ids, ids[1:])) if (found := rank_of(pair))]
        heapq.heapify(heap)
        while heap:
            found, left, right = heapq.heappop(heap)
            # A pair is out of date once either side has been joined to something else.
            if ids[left] is None or after[left] != right or rank_of((ids[left], ids[right])) != found:
                continue
            merged = found & ((1 << ID_BITS) - 1)
            ids[left], ids[right] = merged, None
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
                if found := rank_of((merged, ids[after[left]])):
                    heapq.heappush(heap, (found, left, after[left]))
            if before[left] >= 0 and (found := rank_of((ids[before[left]], merged))):
                heapq.heappush(heap, (found, before[left], left))
        return [i for i in ids if i is not None]


def load_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE file in the JSON form of the ``tokenizers`` library."""
    import tokenizers

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, vocab = _byte_letters(), spec["model"]["vocab"]
    pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[a], vocab[b]] = rank << ID_BITS | vocab[a + b]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces |= {i: content.encode() for content, i in specials.items()}

    # Letters of recent Unicode versions are letters to one library and symbols to the other.
    split = tokenizers.Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    unsure = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) == "Cn")
    young = "".join(c for c in regex.findall(r"[\p{L}\p{N}]", unsure) if len(split(c + "!")) == 1)
    return Tokenizer(pieces, merges, specials, young)


def _is_latin(text: str) -> bool:
    """Whether the text has only characters below 256, all of which every Unicode version knows."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class _Words:
    """Cuts texts into the words that the vocabulary's merges apply to."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        fill = lambda **names: regex.compile("(?V1)" + re.sub(r"\{([LNS])\}", lambda m: names[m[1]], WORD_PATTERN))
        self.usual = fill(L=r"\p{L}", N=r"\p{N}", S=r"\s").findall
        self.old = None
        if tokenizer.young:
            runs: list[list[int]] = []
            for code in map(ord, tokenizer.young):
                if runs and runs[-1][1] == code - 1:
                    runs[-1][1] = code
                else:
                    runs.append([code, code])
            self.old = re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs) + "]")
        self.specials = list(tokenizer.specials)
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")

    def _plain(self, text: str) -> list[str]:
        if self.old is None or _is_latin(text) or not self.old.search(text):
            return self.usual(text)
        # A symbol stands in for each young letter while the text is cut.
        words, at = [], 0
        for word in self.usual(self.old.sub("☃", text)):
            words.append(text[at : at + len(word)])
            at += len(word)
        return words

    def split(self, text: str) -> list[str]:
        """The text's words; special tokens are items of their own."""
        if not any(special in text for special in self.specials):
            return self._plain(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]


def _pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of about PIECE_CHARS characters."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= PIECE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def frequent_words(texts: DataFrame, text_col: str, tokenizer: Tokenizer, most: int = LEXICON_WORDS, min_count: int = MIN_COUNT) -> list[str]:
    """The most frequent words over all texts: at most ``most``, each seen ``min_count`` times or more.

    Every task counts its own words first. Ties at the cut are left out together,
    so the list is the same on every run.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _Words(shared.value), Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for run in _pieces(batch.column(0).to_pylist()):
                for text in run:
                    counts.update(words.split(text))
                if len(counts) >= MEMO_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    ensure_shared_root(texts.sparkSession)
    counted = map_batches(texts.select(F.col(text_col)), count, "word string, n long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()
    total, cut = 0, min_count
    for n, words in frequent.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most).collect():
        total += words
        if total > most:
            cut = n + 1
            break
    return [row.word for row in frequent.where(F.col("n") >= cut).select("word").collect()]


@dataclass
class Lexicon:
    """A tokenizer with its compiled frequent words; every executor fetches ``file`` from Spark."""

    tokenizer: Tokenizer
    file: str


def compile_lexicon(spark: SparkSession, tokenizer: Tokenizer, words: list[str]) -> Lexicon:
    """Merge ``words`` once and ship them with their ids as one file that tasks memory-map."""
    ordered = sorted({w.encode() for w in words if w and w not in tokenizer.specials})
    ids = [tokenizer.merge(word) for word in ordered]
    table = compile_words(ordered)
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter((i for word in ids for i in word), dtype=np.int64, count=int(ends[-1]))
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, np.concatenate([[len(table), len(ends)], table, ends, flat]).astype(np.int64))
    spark.sparkContext.addFile(path)
    return Lexicon(tokenizer, os.path.basename(path))


class _Encoder:
    """Encodes texts in one task."""

    def __init__(self, tokenizer: Tokenizer, file: str) -> None:
        stored = np.load(SparkFiles.get(file), mmap_mode="r")
        size, n_ends = int(stored[0]), int(stored[1])
        self.table, self.ends, self.flat = np.split(stored[2:], [size, size + n_ends])
        self.tokenizer, self.words = tokenizer, _Words(tokenizer)
        self.special_ids = {s: np.array([i], "<u4").tobytes() for s, i in tokenizer.specials.items()}
        self.memo: dict[str, bytes] = dict(self.special_ids)

    def _learn(self, new: list[str]) -> None:
        if len(self.memo) > MEMO_WORDS:
            self.memo = dict(self.special_ids)
        for word, place in zip(new, look_up(self.table, [w.encode() for w in new]).tolist()):
            ids = self.tokenizer.merge(word.encode()) if place < 0 else self.flat[self.ends[place] : self.ends[place + 1]]
            self.memo[word] = np.asarray(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for run in _pieces(texts):
            split = [self.words.split(text) for text in run]
            seen = set().union(*split)
            if len(self.memo) + len(seen) > MEMO_WORDS:
                self.memo = dict(self.special_ids)
            self._learn([w for w in seen if w not in self.memo])
            for words in split:
                yield b"".join(map(self.memo.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder_of(file: str) -> list:
    return []


def _encoder(tokenizer: Broadcast, file: str) -> _Encoder:
    """The process's encoder for a lexicon; it remembers words from one task to the next."""
    held = _encoder_of(file)
    if not held:
        held.append(_Encoder(tokenizer.value, file))
    return held[0]


def _replacing(df: DataFrame, old: str, new: StructField) -> StructType:
    """The schema of ``df`` without ``old`` and with ``new`` as its last column."""
    return StructType([f for f in df.schema.fields if f.name not in (old, new.name)] + [new])


def _mapped(df: DataFrame, old: str, new: StructField, kind: pa.DataType, make) -> DataFrame:
    """``df`` with column ``old`` turned into ``new``; ``make()`` gives each task its function of a list."""
    kept = [f.name for f in df.schema.fields if f.name not in (old, new.name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            made = pa.array(convert(batch.column(batch.schema.get_field_index(old)).to_pylist()), kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), made], [*kept, new.name])

    return map_batches(df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{old}`")), run, _replacing(df, old, new))


def encode(df: DataFrame, lexicon: Lexicon, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with its text column replaced by the token ids (binary, little-endian uint32).

    A null text counts as empty and has no ids. A column already named
    ``ids_col`` is replaced; all others stay, and so do repeated rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon.tokenizer)
    file = lexicon.file

    def make():
        encoder = _encoder(shared, file)
        return lambda texts: list(encoder.encode(texts))

    return _mapped(df, text_col, StructField(ids_col, BinaryType()), pa.binary(), make)


def decode(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``df`` with its token ids replaced by the text they stand for; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer.pieces)

    def make():
        piece = shared.value.__getitem__
        return lambda rows: [b"".join(map(piece, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in rows]

    return _mapped(df, ids_col, StructField(text_col, StringType()), pa.string(), make)


def build_lexicon(texts: DataFrame, tokenizer_file: str, text_col: str = "text") -> Lexicon:
    """The lexicon of a table's own frequent words."""
    tokenizer = load_tokenizer(tokenizer_file)
    return compile_lexicon(texts.sparkSession, tokenizer, frequent_words(texts, text_col, tokenizer))


def default_tokenizer_file() -> str:
    """The vocabulary used when none is named, in the folder of the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document and give digests of both, to compare runs or tokenizers.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian uint32),
    decoded_sha256 (of the decoded text in UTF-8). A null text counts as empty.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    lexicon = build_lexicon(docs, tokenizer_file or default_tokenizer_file())
    encoded = encode(docs, lexicon).withColumn("ids", F.col("token_ids"))
    return decode(encoded, lexicon.tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
