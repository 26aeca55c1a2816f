"""Mention matching agrees with a brute-force scan of every (drug, title) pair."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain_rules as R
from mentionlake.operators import substring_join as joins
from mentionlake.operators.substring_join import substring_join
from mentionlake.plans import mention_reports, mentions

TERMS = [
    ("t1", "ethanol"), ("t2", "methanol"), ("t3", "eth"), ("t4", ""), ("t5", None), ("t6", "ethanol"),
    ("t7", "a"), ("t8", "nol"), ("t9", "xyzzy"), ("t10", "ethanolamine"), ("t11", "an"),
]
TEXTS = [
    (1, "methanol and ethanol"), (2, "ethanolamine"), (3, None), (4, ""), (5, "ethanol ethanol"),
    (6, "methanol and ethanol"), (7, "no match here"), (8, "a"), (9, "nolnolnol"),
]


def _brute(terms, texts):
    return Counter(
        (tid, name, xid, text)
        for tid, name in terms
        for xid, text in texts
        if name is not None and text is not None and name in text
    )


@pytest.mark.parametrize("strategy", ["grams", "broadcast", "auto"])
@pytest.mark.parametrize("gram", [2, 4])
def test_substring_join_matches_brute_force(spark, strategy, gram):
    terms = spark.createDataFrame(TERMS, "tid string, name string")
    texts = spark.createDataFrame(TEXTS, "xid int, text string")
    got = substring_join(texts, "text", terms, "name", strategy=strategy, gram=gram)
    assert Counter(tuple(r) for r in got.select("tid", "name", "xid", "text").collect()) == _brute(TERMS, TEXTS)


def test_substring_join_without_broadcast(spark):
    terms = spark.createDataFrame(TERMS, "tid string, name string")
    texts = spark.createDataFrame(TEXTS, "xid int, text string")
    got = substring_join(texts, "text", terms, "name", strategy="grams", broadcast_terms=0)
    assert Counter(tuple(r) for r in got.select("tid", "name", "xid", "text").collect()) == _brute(TERMS, TEXTS)


def test_many_short_terms_match_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "AUTO_NESTED_LOOP_TERMS", 2)
    made_up = TERMS + [("t12", "and eth"), ("t13", "l a"), ("t14", "methanol and"), ("t15", "o m")]
    terms = spark.createDataFrame(made_up, "tid string, name string")
    texts = spark.createDataFrame(TEXTS, "xid int, text string")
    got = substring_join(texts, "text", terms, "name", strategy="grams")
    assert Counter(tuple(r) for r in got.select("tid", "name", "xid", "text").collect()) == _brute(made_up, TEXTS)


def test_texts_meet_few_terms_that_they_do_not_hold(spark):
    """The terms are made up of the syllables that the texts consist of, as drug names are."""
    syllables = ["trae", "quou", "phio", "cyla", "brou", "stae", "vaxe", "gomu"]
    terms = spark.createDataFrame([(a + b + c,) for a in syllables for b in syllables for c in syllables], "_term_name string")
    texts = spark.createDataFrame([(" ".join(syllables[i:] + syllables[:i]),) for i in range(8)] + [("xtraequouphiox",)], "text string")
    found = joins.join_signatures(texts, "text", terms, joins.DEFAULT_GRAM, True)
    assert found.count() <= 8 and found.where("contains(text, _term_name)").count() == 1


def test_a_text_becomes_as_many_rows_as_it_holds_signatures(spark):
    """However long it is, and whatever the next text begins with; the terms are made up, one of them with letters of two bytes."""
    terms = ["ethanol", "nire", "étrétinate", "a b"]
    keyed = spark.createDataFrame([(term,) for term in terms], "gram string").select("gram", joins.signature_key(F.col("gram")).alias("_term_key"))
    words, lengths = joins._key_filter(keyed)
    texts = ["methanol, nire, nire", "x" * 5000 + " etha", "nol", "", "étrétinate", "a  b"]
    found = joins.likely_keys(pa.array([text.encode() for text in ["ethanol", *texts]])[1:], words, lengths).to_pylist()
    names = {row["_term_key"]: row["gram"] for row in keyed.collect()}
    assert [sorted(names[key] for key in keys) for keys in found] == [["ethanol", "nire", "nire"], [], [], [], [terms[2]], []]


def _raw(spark, folder, table, *cols):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*cols).collect()]


def _expected(spark, folder, table, source):
    drugs = _raw(spark, folder, "drug_terms", "atccode", "drug")
    pubs = _raw(spark, folder, table, "id", "title", "date", "journal")
    return Counter((code, source, journal, date, title) for code, journal, date, title in R.mentions(drugs, pubs))


def _got(df):
    return Counter(tuple(r) for r in df.select(*mentions.MENTION_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_article_and_trial_mentions(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert _got(mentions.article_mentions(spark, data)) == _expected(spark, data, "articles", "pubmed")
    assert _got(mentions.trial_mentions(spark, data)) == _expected(spark, data, "trials", "clinical_trials")


def test_large_dictionary_path_returns_same_mentions(spark, odd):
    assert _got(mentions.large_dictionary_mentions(spark, odd)) == _got(mentions.mentions(spark, odd))


def _all_expected(spark, folder):
    return _expected(spark, folder, "articles", "pubmed") + _expected(spark, folder, "trials", "clinical_trials")


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_distinct_drugs_and_top_journals(spark, request, folder):
    data = request.getfixturevalue(folder)
    per_journal = defaultdict(set)
    for code, _source, journal, _date, _title in _all_expected(spark, data):
        per_journal[journal].add(code)
    expected = {j: len(c) for j, c in per_journal.items()}
    got = {r["journal"]: r["distinct_drug_count"] for r in mention_reports.distinct_drugs_by_journal(spark, data).collect()}
    assert got == expected
    best = max(expected.values())
    top = {r["journal"]: r["distinct_drug_count"] for r in mention_reports.top_journals_by_distinct_drugs(spark, data).collect()}
    assert top == {j: n for j, n in expected.items() if n == best}
    assert mention_reports.max_distinct_drugs(spark, data).first()[0] == best
