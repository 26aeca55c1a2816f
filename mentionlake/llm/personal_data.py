"""Personal data in texts: email and IP addresses, card and phone numbers.

Spans in standard form are always reported. Others, such as ``name [at] host [dot] org``
or a phone number without its country code, are only candidates. Labelers (patterns,
lists of known beginnings and endings, words nearby) vote on every span, candidates
and numbers that fail their check included. Expectation-maximisation estimates how
far each labeler can be trusted, without any labelled text, and so how likely each
span is real. A classifier of the span's own form and surroundings learns from these
likelihoods and decides which candidates to report.

All work on texts and spans uses SQL functions. Only counts of vote patterns and of
hashed features, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, log, prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.storage import ensure_shared_root

NEARBY = 40  # characters before and after a span that labelers see
BLOCK = 128
FEATURES = 1_024  # buckets of the classifier's hashed features
ROUNDS = 50
NO, UNSURE, YES = 0, 1, 2


class Kind(NamedTuple):
    """How one kind of personal data is written, and what speaks for it."""

    name: str
    standard: str  # possessive, and anchored where a run begins, so that long runs are read once
    other: str
    endings: str  # of real ones, or beginnings: the gazetteer
    words: str  # that stand near real ones
    signs: tuple[tuple[str, ...], tuple[str, ...]]  # of which texts with the standard and the other form have at least one, if any are given


MAIL, PART = "A-Za-z0-9._%+-", "[A-Za-z0-9-]++"
KINDS = (
    Kind(
        "email",
        rf"(?:(?<![{MAIL}])|\G)[{MAIL}]++@{PART}(?:\.{PART})++",
        rf"(?<![{MAIL}])[{MAIL}]++(?: ?[\[({{]at[\])}}] ?{PART}(?: ?(?:\.|[\[({{]dot[\])}}]) ?{PART})++| at {PART}(?: dot {PART})++)",
        r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|us|ca|mx|ar|br)$",
        r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)",
        (("@",), ("at]", "at)", "at}", " dot ")),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"(?<![0-9])[0-9]{1,3}+(?:(?:\[\.\]|\(\.\)|\[dot\])[0-9]{1,3}+){3}(?![0-9])",
        r"^(?!0|127|22[4-9]|23|24|25[0-5])",
        r"(?i)\b(?:ip|host|server|client|address|adresse|servidor|serveur|login)\b",
        ((), ("[.]", "(.)", "[dot]")),
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?+[0-9]){13,}+",
        r"(?=[0-9]{4}[./_])(?<![0-9][ ./_-]?)[0-9]{4}(?:([./_])[0-9]{4})(?:\1[0-9]{4})\1[0-9]{2,7}+(?![ ./_-]?[0-9])",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
        r"(?i)\b(?:card|credit|visa|mastercard|payment|karte|carte|tarjeta)",
        ((), ()),
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"(?=[0-9]{2,4}[ -]|\([0-9])(?<![0-9A-Za-z+(.-])(?<!\+[ ().0-9-]{1,20})(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])(?:[0-9]{2,4}[ -]){1,4}[0-9]{2,4}(?![0-9A-Za-z]|[ ().-]*[0-9])",
        r"^\+?(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        r"(?i)\b(?:phone|call|tel|fax|mobile|cell|anruf|appel|llam|m[oó]vil)",
        (("+",), ()),
    ),
)
LABELERS = 4
PATTERNS = 3**LABELERS
SPAN = "struct<start:int,kind:int,end:int,value:string,before:string,after:string,valid:boolean,standard:boolean>"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` refers to it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def running_totals(numbers: Column) -> Column:
    """The sum up to each element of a non-empty array, itself included. Sums of blocks keep long arrays from costing the square of their length."""

    def totals(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        sums = F.transform(starts, lambda start: _total(F.slice(numbers, start, BLOCK)))
        before = _bind(sums, lambda sums: F.transform(sums, lambda _, i: _total(F.slice(sums, 1, i))))
        own = lambda i: _total(F.slice(numbers, i - i % BLOCK + 1, i % BLOCK + 1))
        return _bind(before, lambda before: F.transform(numbers, lambda _, i: F.get(before, F.floor(i / BLOCK).cast("int")) + own(i)))

    return _bind(numbers, totals)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's last digit fits the others."""
    places = F.regexp_extract_all(F.reverse(digits), F.lit("([0-9])"), 1)
    worth = F.transform(places, lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit > "4", 9).otherwise(0)))
    return _total(worth) % 10 == 0


def _valid(kind: Kind, value: Column) -> Column:
    """Whether a span passes what its kind demands beside the form."""
    n_digits = F.length(_digits(value))
    if kind.name == "ip":
        parts = F.regexp_extract_all(value, F.lit("0*+([0-9]*)"), 1)
        return ~F.exists(parts, lambda part: (F.length(part) > 3) | ((F.length(part) == 3) & (part > "255")))
    if kind.name == "card":
        return n_digits.between(14, 19) & passes_luhn(_digits(value))
    return n_digits.between(10, 15) if kind.name == "phone" else F.lit(True)


def spans_of(text: Column, number: int, standard: bool) -> Column:
    """The spans (see SPAN) of one kind in a text, with their places counted in characters."""
    kind = KINDS[number]
    pattern = kind.standard if standard else kind.other

    def placed(found: Column) -> Column:
        return _bind(F.split(text, pattern, -1), lambda gaps: _bind(
            running_totals(F.transform(found, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))),
            lambda ends: F.transform(found, lambda value, i: F.struct(
                (F.get(ends, i) - F.length(value)).alias("start"), F.lit(number).alias("kind"), F.get(ends, i).alias("end"), value.alias("value"),
                F.right(F.get(gaps, i), F.lit(NEARBY)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(NEARBY)).alias("after"),
                _valid(kind, value).alias("valid"), F.lit(standard).alias("standard"),
            )),
        ))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    spans = _bind(found, lambda found: F.when(F.size(found) > 0, placed(found).cast(f"array<{SPAN}>")).otherwise(none))
    signs = [text.contains(sign) for sign in kind.signs[not standard]]
    return F.when(reduce(Column.__or__, signs), spans).otherwise(none) if signs else spans


def _vote(against: Column, in_favour: Column) -> Column:
    return F.when(against, NO).when(in_favour, YES).otherwise(UNSURE)


def _of_kind(kind: Column, each: Callable[[Kind], Column]) -> Column:
    """``each`` for the kind whose number ``kind`` holds."""
    return reduce(lambda chosen, number: chosen.when(kind == number, each(KINDS[number])), range(1, len(KINDS)), F.when(kind == 0, each(KINDS[0])))


def vote_pattern(span: Column) -> Column:
    """One number for the span's kind and the votes of all labelers on it."""
    value, before, after = span["value"], span["before"], span["after"]
    longer = before.rlike(r"[\p{L}0-9_=/.-]$") | after.rlike(r"^[\p{L}0-9_=/-]")
    known = _of_kind(span["kind"], lambda kind: F.regexp_replace(value, r"^[+(]+", "").rlike(kind.endings))
    other_number = before.rlike(r"(?i)\b(?:version|v|release|isbn|issn|doi|order|invoice|section|id|no|nr)[.:# ]*$")
    votes = [
        _vote(~span["valid"], span["valid"]),
        _vote(~known, known),
        _vote(other_number, _of_kind(span["kind"], lambda kind: before.rlike(kind.words))),
        _vote(longer, ~longer),
    ]
    return reduce(lambda number, vote: number * 3 + vote, votes, span["kind"])


def likelihoods(counts: dict[int, int]) -> list[float]:
    """How likely spans with each vote pattern are real, given how many spans have each.

    Expectation-maximisation, for each kind on its own: each labeler's votes on real
    and on other spans follow from the likelihoods, and these from the votes. It
    starts from the balance of votes. Neither real nor other spans are taken to be
    commoner, so a kind found mostly in standard form lends no weight to odd forms.
    """
    votes = {pattern: [pattern // 3**place % 3 for place in reversed(range(LABELERS))] for pattern in range(len(KINDS) * PATTERNS)}
    likely = [1 / (1 + exp(-sum(vote - 1 for vote in votes[pattern]))) for pattern in votes]
    for kind in range(len(KINDS)):
        own = range(kind * PATTERNS, (kind + 1) * PATTERNS)
        for _ in range(ROUNDS if any(counts.get(pattern) for pattern in own) else 0):
            by_class = []
            for real in (True, False):
                weights = {pattern: counts.get(pattern, 0) * (likely[pattern] if real else 1 - likely[pattern]) for pattern in own}
                total = sum(weights.values())
                # A labeler is taken to be right more often than wrong unless the counts say otherwise.
                rates = [[(sum(w for p, w in weights.items() if votes[p][j] == vote) + (2 if vote == (YES if real else NO) else 1)) / (total + 4) for vote in (NO, UNSURE, YES)] for j in range(LABELERS)]
                by_class.append(rates)
            for pattern in own:
                real, other = (prod(rate[vote] for rate, vote in zip(rates, votes[pattern])) for rates in by_class)
                likely[pattern] = real / (real + other)
    return likely


def _features(span: Column) -> Column:
    """Buckets of what the classifier sees of a span: its form, the word before it, and what touches it."""
    form = F.regexp_replace(F.regexp_replace(F.left(span["value"], F.lit(NEARBY)), r"\p{L}+", "a"), "[0-9]", "9")
    word = F.lower(F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1))
    touching = F.concat(F.right(span["before"], F.lit(1)), F.lit("|"), F.left(span["after"], F.lit(1)))
    seen = [form, word, touching, span["valid"].cast("string"), (vote_pattern(span) % PATTERNS).cast("string")]
    return F.array(*[F.pmod(F.xxhash64(F.lit(place), span["kind"], value), F.lit(FEATURES)).cast("int") for place, value in enumerate(seen)])


def _lookup(values: list[float], at: Column) -> Column:
    return F.get(F.lit(values), at)


def train(spans: DataFrame) -> list[float]:
    """The classifier's weight for each bucket of features, learnt from all ``spans`` (column span)."""
    voted = spans.select("span", vote_pattern(F.col("span")).alias("pattern"))
    likely = likelihoods({row.pattern: row["count"] for row in voted.groupBy("pattern").count().collect()})
    real = _lookup(likely, F.col("pattern"))
    seen = voted.select(real.alias("real"), F.explode(_features(F.col("span"))).alias("bucket"))
    weights = [0.0] * FEATURES
    for row in seen.groupBy("bucket").agg(F.sum("real").alias("real"), F.count(F.lit(1)).alias("n")).collect():
        weights[row.bucket] = log((row.real + 0.5) / (row.n - row.real + 0.5))
    return weights


def find_personal_data(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, spans): all personal data in each text, one row for each row of ``docs``.

    Spans are structs of start, kind (its number in KINDS), end, value and standard,
    ordered by start and kind. ``end`` is exclusive and places count characters. Spans in
    standard form are all there if they pass their kind's checks; of the others,
    those that the classifier takes for real. A null text has no spans.
    """
    ensure_shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[spans_of(text, number, standard) for number in range(len(KINDS)) for standard in (True, False)])
    all_spans = docs.select(key_col, found.alias("spans")).checkpoint()
    weights = train(all_spans.select(F.explode("spans").alias("span")))

    def reported(span: Column) -> Column:
        score = F.aggregate(_features(span), F.lit(0.0), lambda total, bucket: total + _lookup(weights, bucket))
        return span["valid"] & (span["standard"] | (score > 0))

    kept = F.transform(F.filter("spans", reported), lambda span: F.struct(*[span[name].alias(name) for name in ("start", "kind", "end", "value", "standard")]))
    return all_spans.select(key_col, F.sort_array(kept).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.lit([kind.name for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: how many spans of each kind are in standard form, their digest, and all spans.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans (kind:start:end, with commas between).
    """
    found = find_personal_data(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
    found = found.withColumn("base", F.filter("spans", lambda span: span["standard"]))

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind.name}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
