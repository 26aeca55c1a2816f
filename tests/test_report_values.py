"""Values of reports on publications, names and mentions against plain Python, on the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import plain_rules as R
import pytest

from mentionlake.plans import mention_reports, quality
from mentionlake.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark, odd):
    """Raw rows of both tables, by source."""
    return {source: read_table(spark, odd, table).collect() for source, table in (("pubmed", "articles"), ("clinical_trials", "trials"))}


@pytest.fixture(scope="module")
def codes_of(spark, odd):
    """The codes of all dictionary rows that a title mentions."""
    drugs = [(R.clean(r.atccode), R.clean(r.drug).lower()) for r in read_table(spark, odd, "drug_terms").collect()]
    return lambda title: [code for code, name in drugs if name in R.clean(title).lower()]


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_article_versions(spark, odd, rows):
    latest = {}
    for r in rows["pubmed"]:
        order = (r.arrived_at, *[(text is not None, text or "") for text in (r.title, r.date, r.journal)])
        if R.clean(r.id) and order > latest.get(R.clean(r.id), ((dt.datetime.min,),))[0]:
            latest[R.clean(r.id)] = (order, r)
    expected = Counter((id_, R.clean(r.title), R.parse_date(r.date), R.clean(r.journal), r.arrived_at) for id_, (_, r) in latest.items())
    assert counted(quality.latest_article_versions(spark, odd)) == expected


def test_late_resent_rows(spark, odd, rows):
    by_id = defaultdict(list)
    for r in rows["pubmed"]:
        by_id[R.clean(r.id)].append(r)
    del by_id[""]
    expected = Counter()
    for id_, found in by_id.items():
        first = min(r.arrived_at for r in found)
        original = {(r.title, r.journal) for r in found if r.arrived_at == first}
        for r in found:
            if r.arrived_at - first > dt.timedelta(hours=24):
                expected[id_, r.arrived_at, first, (r.title, r.journal) not in original] += 1
    late = quality.late_resent_rows(spark, odd)
    assert counted(late.drop("lag_hours")) == expected and expected
    assert all(r.lag_hours == pytest.approx((r.arrived_at - r.first_arrival).total_seconds() / 3600) for r in late.collect())


def test_titles_dates_and_journals_of_both_sources(spark, odd, rows):
    titles = {source: Counter(R.clean(r.title).lower() for r in found) for source, found in rows.items()}
    shared = (titles["pubmed"].keys() & titles["clinical_trials"].keys()) - {""}
    assert counted(quality.cross_source_titles(spark, odd)) == Counter((t, titles["pubmed"][t], titles["clinical_trials"][t]) for t in shared)

    unread = Counter((source, r.date) for source, found in rows.items() for r in found if R.clean(r.date) and R.parse_date(r.date) is None)
    assert counted(quality.unparseable_dates(spark, odd)) == Counter((*key, n) for key, n in unread.items())

    names = Counter((R.clean(r.journal).lower(), r.journal) for found in rows.values() for r in found)
    assert counted(quality.journal_name_variants(spark, odd)) == Counter((*key, n) for key, n in names.items())

    repeated = Counter((source, *(r[c] for c in quality.PUBLICATION_COLUMNS)) for source, found in rows.items() for r in found)
    assert counted(quality.repeated_publication_rows(spark, odd)) == Counter((*key, n) for key, n in repeated.items() if n > 1)


def test_co_mentioned_pairs_and_top_journals(spark, odd, rows, codes_of):
    pairs, journals = Counter(), defaultdict(Counter)
    for r in (r for found in rows.values() for r in found):
        codes = codes_of(r.title)
        pairs.update(combinations(sorted(set(codes)), 2))
        for code in codes:
            journals[code][R.clean(r.journal).lower()] += 1
    assert counted(mention_reports.co_mentioned_drug_pairs(spark, odd)) == Counter((*pair, n) for pair, n in pairs.items())
    ranked = Counter((code, journal, n, 1 + sum(m > n for m in found.values())) for code, found in journals.items() for journal, n in found.items())
    assert counted(mention_reports.top_journals_per_drug(spark, odd)) == Counter({row: 1 for row in ranked if row[3] <= 3})
