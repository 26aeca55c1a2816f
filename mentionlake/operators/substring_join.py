"""Exact substring join: every (text row, term row) where the term occurs in the text.

Catalyst cannot turn ``text.contains(term)`` into an equi-join, so a plain join
is a nested loop: |terms| x |texts| comparisons. Two strategies return the same
multiset of pairs:

``grams`` (default)
    Each distinct term gets one *signature*: of its runs of ``q`` characters
    without white space, the one that occurs in the fewest texts. A term without
    such a run takes any ``q`` characters, and a shorter one is its own signature.
    The first bytes of a signature, packed into a number, are its *key*. Every text
    is searched for keys, which are equi-joined to the signatures and confirmed with
    ``contains``. A term occurs in a text only if its key does, and each term has
    exactly one key, so every matching pair is found exactly once however often the
    term occurs.

    A text's own numbers are looked up in a filter of fixed size first, a batch of
    texts at a time. So a text becomes as many rows as it holds likely signatures,
    not as it has characters, and cost grows with total text length and with true
    matches, not with dictionary size.

``broadcast``
    A broadcast nested-loop join against the distinct terms, for very small
    dictionaries and as an independent check of ``grams``.

``auto`` uses ``broadcast`` up to ``AUTO_NESTED_LOOP_TERMS`` distinct terms,
where one pass of ``contains`` per term is cheaper than the two gram passes,
and ``grams`` beyond.

The term side is broadcast only when its rows are counted below
``broadcast_terms``; beyond that the signature join shuffles on the gram and
relies on adaptive skew handling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlake.storage import ensure_shared_root

DEFAULT_GRAM = 7
# Bytes of a signature that its key holds; the eighth says how many they are.
KEY_BYTES = 7
# Places of the filter that says which keys are wanted: 8 MB, however many there are.
FILTER_PLACES = 1 << 26
# A key's higher half is moved down by this many bits onto its lower one, where the letters' changing bits hardly overlap.
FOLD_BITS = 27
# Texts searched together, few enough for their numbers to stay in a core's cache.
TEXTS_AT_ONCE = 256
# Dictionary rows up to which the signature and term tables are broadcast. At
# about 100 bytes per term this stays well under a hundred megabytes.
BROADCAST_TERMS = 500_000
# Distinct terms up to which ``auto`` prefers the nested loop (measured
# crossover on 120-character titles is between 400 and 800 terms).
AUTO_NESTED_LOOP_TERMS = 500
# Share of the texts sampled to rank term grams by how common they are.
STATISTICS_SAMPLE = 0.01

_NAME = "_term_name"
_GRAM = "_term_gram"
_KEY = "_term_key"


def substrings_of_length(text: Column, length: int) -> Column:
    """All substrings of ``text`` with ``length`` characters, in order.

    A zero-width lookahead captures the ``length`` characters that start at every
    position, so one native regex pass yields all overlapping substrings.
    """
    if length == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)


def runs_of_length(text: Column, length: int) -> Column:
    """The substrings of ``text`` with ``length`` characters, none of them white space."""
    return F.regexp_extract_all(text, F.lit(rf"(?=(\S{{{length}}}))"), 1)


def sampled(texts: DataFrame) -> DataFrame:
    """The share of ``texts`` that is enough to rank term grams."""
    return texts.sample(fraction=STATISTICS_SAMPLE, seed=17)


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def grams_of_term(name: Column, length: int) -> Column:
    """What may be the signature of a term: its runs of ``length`` characters, or else what comes closest."""
    runs = runs_of_length(name, length)
    return F.when(F.length(name) < length, F.array(name)).when(F.size(runs) > 0, runs).otherwise(substrings_of_length(name, length))


def term_signatures(sample: DataFrame | None, text_col: str, names: DataFrame, gram: int, small: bool) -> DataFrame:
    """(signature gram, term) for every distinct term in ``names``."""
    name_grams = names.select(_NAME, F.explode(F.array_distinct(grams_of_term(F.col(_NAME), gram))).alias(_GRAM))
    if sample is None:
        # A stream's texts are not known in advance: rank grams by how many
        # terms share them instead, which still gives each term one signature.
        text_gram_counts = name_grams.groupBy(_GRAM).agg(F.count(F.lit(1)).alias("_texts"))
    else:
        # How often each gram that some term contains occurs in a sample of the
        # texts, filtered by the (bounded) set of term grams, combined map-side.
        # The counts only steer which gram becomes a term's signature; every
        # choice finds the same pairs, so a sample is enough.
        wanted = _maybe_broadcast(name_grams.select(_GRAM).distinct(), small)
        text_gram_counts = (
            sample.select(F.explode(F.array_distinct(substrings_of_length(F.col(text_col), gram))).alias(_GRAM))
            .join(wanted, _GRAM, "left_semi")
            .groupBy(_GRAM)
            .agg(F.count(F.lit(1)).alias("_texts"))
        )
    return (
        name_grams.join(text_gram_counts, _GRAM, "left")
        .groupBy(_NAME)
        .agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("n"), F.col(_GRAM).alias("g"))).alias("_best"))
        .select(F.col("_best.g").alias(_GRAM), _NAME)
    )


def signature_key(gram: Column) -> Column:
    """The first bytes of a signature as one number, below their count in the highest byte."""
    start = F.substring(gram.cast("binary"), 1, KEY_BYTES)
    number = F.coalesce(F.conv(F.hex(start), 16, 10).cast("long"), F.lit(0))
    return number + F.octet_length(start).cast("long") * (1 << 8 * KEY_BYTES)


def _key_filter(signatures: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for each place that a key falls on, in words of 64 that Spark puts together, and the lengths of all keys."""
    place = F.col(_KEY).bitwiseXOR(F.shiftright(_KEY, FOLD_BITS)).bitwiseAND(F.lit(FILTER_PLACES - 1))
    length = F.shiftright(_KEY, 8 * KEY_BYTES)
    placed = signatures.select(F.shiftright(place, 6).alias("word"), place.alias("place"), length.alias("length"))
    bits = [F.bit_or(F.expr(f"shiftleft(1L, int({at}))")).alias(name) for at, name in (("pmod(place, 64)", "bits"), ("length", "lengths"))]
    found = placed.groupBy("word").agg(*bits).toArrow()
    words = np.zeros(FILTER_PLACES // 64, np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    lengths = np.bitwise_or.reduce(found.column("lengths").to_numpy(), initial=0)
    return words, [length for length in range(KEY_BYTES + 1) if lengths >> length & 1]


def likely_keys(texts: pa.Array, words: np.ndarray, lengths: list[int]) -> pa.Array:
    """For each text (binary), a list of the keys in it that the filter lets through; a key may repeat."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    letters = np.frombuffer(data or b"", np.uint8)
    filled = words != 0  # small enough for a core's cache, and enough to rule out most keys
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        bounds = ends[first : first + TEXTS_AT_ONCE + 1]
        part = letters[bounds[0] : bounds[-1]].astype(np.int64)
        bounds = bounds - bounds[0]
        if 0 in lengths:  # the empty term is in every text
            rows.append(np.arange(first, first + len(bounds) - 1))
            keys.append(np.zeros(len(bounds) - 1, np.int64))
        numbers = np.zeros(len(part), np.int64)
        for length in range(1, min(max(lengths, default=0), len(part)) + 1):
            numbers = numbers[: len(part) - length + 1] << 8 | part[length - 1 :]
            if length in lengths:
                found = numbers + (length << 8 * KEY_BYTES)
                places = (found ^ found >> FOLD_BITS) & FILTER_PLACES - 1
                at = np.flatnonzero(filled.take(places >> 6))
                place = places[at]
                at = at[(words[place >> 6] >> (place & 63) & 1).astype(bool)]
                row = np.searchsorted(bounds, at, "right") - 1
                inside = at + length <= bounds[row + 1]  # not begun in one text and ended in the next
                rows.append(first + row[inside])
                keys.append(found[at[inside]])
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(key[order]))


def join_signatures(texts: DataFrame, text_col: str, names: DataFrame, gram: int, small: bool, sample: DataFrame | None = None) -> DataFrame:
    """``texts`` with each term of ``names`` whose signature's key occurs in them, once each."""
    if sample is None and not texts.isStreaming:
        sample = sampled(texts)
    ensure_shared_root(names.sparkSession)
    # Stored, since the filter and the join must see the same signatures.
    signatures = term_signatures(sample, text_col, names, gram, small).select(signature_key(F.col(_GRAM)).alias(_KEY), _NAME).checkpoint()
    words, lengths = _key_filter(signatures)
    wanted = names.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("array<bigint>")
    def keys_in(texts: pa.Array) -> pa.Array:
        return likely_keys(texts, wanted.value, lengths)

    exploded = texts.withColumn(_KEY, F.explode(F.array_distinct(keys_in(F.col(text_col).cast("binary")))))
    return exploded.join(_maybe_broadcast(signatures, small), _KEY).drop(_KEY)


def substring_join(
    texts: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    strategy: str = "auto",
    gram: int = DEFAULT_GRAM,
    broadcast_terms: int = BROADCAST_TERMS,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``texts`` joined to rows of ``terms`` whose ``term_col`` occurs in ``text_col``.

    Matching is literal and case-sensitive: normalise both columns first (for
    example with ``lower``). A null term or text matches nothing; the empty term
    matches every non-null text. Repeated rows on either side give repeated
    pairs. The output holds all columns of both inputs. ``sample`` may give some of
    the texts, to rank grams by; without it all texts are computed to draw some.
    """
    counted = terms.where(F.col(term_col).isNotNull()).groupBy(F.col(term_col).alias(_NAME)).agg(F.count(F.lit(1)).alias("rows"))
    names = counted.select(_NAME)
    # One small job over the dictionary: how many distinct names, and rows with them, there are.
    n_names, n_rows = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    small = n_rows <= broadcast_terms
    texts = texts.where(F.col(text_col).isNotNull())
    if strategy == "auto":
        strategy = "broadcast" if n_names <= AUTO_NESTED_LOOP_TERMS else "grams"

    if strategy == "broadcast":
        matched = texts.join(_maybe_broadcast(names, small), F.col(text_col).contains(F.col(_NAME)))
    elif strategy == "grams":
        matched = join_signatures(texts, text_col, names, gram, small, sample).where(F.col(text_col).contains(F.col(_NAME)))
    else:
        raise ValueError(f"unknown substring join strategy: {strategy!r}")

    return matched.join(_maybe_broadcast(terms, small), F.col(_NAME) == F.col(term_col)).drop(_NAME)
