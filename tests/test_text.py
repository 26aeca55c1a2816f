"""The text cleaning columns agree with the plain rules on built rows and real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import plain_rules as R
from mentionlake.functions.text import clean, cut_at_period, decode_escapes, fold_ascii, strip_quotes, trim_whitespace

# Hand-made values covering the awkward cases of each step.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "Plain title",
    "Café Ñandú façade naïve",
    "Straße œuvre æther Øre ™",
    "  \t Padded title   ",
    '"Quoted" journal',
    "30001234.0",
    "n.d.",
    ".starts with a period",
    "A 0.5 mg dose",
    "Escaped \\xc3\\xb1 text",
    "Unicode \\u00e9 and \\U0001F600",
    "Octal \\101\\7 and \\n newline \\t tab",
    "Unknown \\q escape",
    "Short hex \\x4 malformed",
    "Lone final backslash \\",
    "Double backslash \\\\ then \\x41",
    "Quoted escape \\\" and \\'",
    "Jo\\xc3\\xabl été",
    " \\x20 padded escape \\x20 ",
    "tab\\tinside.and period",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i int, t string")


def _apply(df, fn):
    return {r["i"]: r["v"] for r in df.select("i", fn(F.col("t")).alias("v")).collect()}


@pytest.mark.parametrize(
    "column_fn, rule",
    [
        (fold_ascii, R.fold),
        (decode_escapes, R.decode_or_keep),
        (trim_whitespace, R.trim),
        (strip_quotes, R.unquote),
        (cut_at_period, R.cut),
        (clean, R.clean),
    ],
)
def test_steps_on_odd_values(texts, column_fn, rule):
    got = _apply(texts, column_fn)
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == rule(t), (t, got[i], rule(t))


def test_clean_laws(texts):
    got = _apply(texts, clean)
    assert all(v is not None and "." not in v for v in got.values())


def test_fold_is_ascii_for_latin_text(spark):
    latin = "".join(chr(c) for c in range(0xC0, 0x250) if chr(c).isalpha())
    out = spark.createDataFrame([(latin,)], "t string").select(fold_ascii(F.col("t"))).first()[0]
    assert out.isascii()


def test_every_form_of_latin_text_becomes_ascii(spark):
    texts = {"été": "ete", "ﬁn": "fin", "1ª 2º": "1a 2o", "Ａｂ！": "Ab!", "m² ≥ 3": "m2 >= 3", "é́œ": "eoe"}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r.text: r.folded for r in rows.select("text", fold_ascii(F.col("text")).alias("folded")).collect()} == texts


def test_cleaning_transliterates_a_text_once(spark):
    """However many of the later steps refer to the transliterated text."""
    plan = spark.range(1).select(clean(F.col("id").cast("string")).alias("text"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("translate(") == 1
