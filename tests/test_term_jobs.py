"""Jobs on names, journals, files and exports against plain Python, on the odd tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from collections import Counter, defaultdict

import plain_rules as R

from mentionlake.plans import  journal_aliases, mention_reports, mentions, term_jobs
from mentionlake.sources.tables import read_table
from mentionlake.versions import published_versions


def full_clean(text):
    """The cleaning without its cut at the first period."""
    folded = R.fold(text or "")
    decoded = R.decode(folded)
    return R.unquote(folded if decoded is None else decoded.strip())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, before + (x != y))
    return row[-1]


def abbreviates(a, b):
    a, b = ([w for w in name.split() if w not in ("of", "the", "and", "in", "for", "de")] for name in (a, b))
    return len(a) == len(b) >= 2 and all(x.startswith(y) or y.startswith(x) for x, y in zip(a, b))


def test_alias_candidates_equal_comparing_all_pairs(spark, odd):
    made_up = ["J Clin Oncol", "Journal of Clinical Oncology", "The Journal of Clinical Oncologie", "journal clinical-oncology!", "Ann Med", "Annals of Medicine", "Annals of Medicina", "ab", "ac", None, "", "...", "Журнал наука", "Журнал наукы", "x" * 95, "x" * 87 + "y", "y" + "x" * 89]
    raw = [r.journal for t in ("articles", "trials") for r in read_table(spark, odd, t).select("journal").collect()] + made_up
    plain = lambda text: "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    names = Counter(" ".join(plain(full_clean(j).lower()).split()) for j in raw)
    del names[""]
    ordered, letters = sorted(names), {name: Counter(name) for name in names}
    expected = {}
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            longest = max(len(a), len(b))
            # Each edit changes the letters that two names don't have in common by two at most.
            different = (letters[a] - letters[b]).total() + (letters[b] - letters[a]).total()
            close = different * 10 <= 2 * longest and edits(a, b) * 10 <= longest
            if close or abbreviates(a, b):
                expected[a, b] = (edits(a, b), close, abbreviates(a, b), names[a], names[b])
    got = journal_aliases.alias_candidates(spark.createDataFrame([(j,) for j in raw], "journal string")).collect()
    assert {(r.name_a, r.name_b): tuple(r)[2:] for r in got} == expected and len(got) == len(expected) > 5


def test_match_audit_equals_a_plain_scan(spark, odd):
    rows = [(r.atccode, r.drug) for r in read_table(spark, odd, "drug_terms").collect()] + [("X1", "ethanol"), ("X2", "Ethanol"), ("X1", "a\\\\Eb"), ("X3", "")]
    titles = [r.title for t in ("articles", "trials") for r in read_table(spark, odd, t).collect()]
    titles += ["Methanol", "methanol and ethanol", "ethanolethanol", "None here. But ethanol", "x a\\\\Eb.", "ethanol2. Ethanol", None] * 2
    codes = defaultdict(set)
    for code, drug in rows:
        codes[R.clean(drug).lower()].add(R.clean(code))
    expected = {}
    for name in codes.keys() - {""}:
        counts = [0, 0, 0]
        for title in titles:
            cut, full = R.clean(title).lower(), full_clean(title).lower()
            if name in cut:
                counts[0] += 1
                places = [i for i in range(len(cut)) if cut.startswith(name, i)]
                counts[1] += all(cut[i - 1 : i].isalnum() or cut[i + len(name) : i + len(name) + 1].isalnum() for i in places)
            counts[2] += name in full and name not in cut
        expected[name] = (sorted(codes[name]), *counts)
    got = term_jobs.audit_matches(spark.createDataFrame(rows, "atccode string, drug string"), spark.createDataFrame([(t,) for t in titles], "title string"))
    assert {r["name"]: tuple(r)[1:] for r in got.collect()} == expected
    assert expected["ethanol"][1:] == (8, 6, 2)


def test_backfill_finds_what_the_full_join_gains(spark, odd, tmp_path):
    drugs, articles = read_table(spark, odd, "drug_terms"), read_table(spark, odd, "articles")
    title = next(t for r in articles.collect() if len(t := R.clean(r.title)) > 8)
    known = drugs.first()
    landed = spark.createDataFrame([(R.clean(known.atccode), R.clean(known.drug)), ("NEW1", R.clean(known.drug)), ("NEW2", title[:6]), ("NEW2", title[:6].upper()), ("NEW3", "")], "atccode string, drug string")
    terms = term_jobs.new_terms(landed, drugs)
    assert {(r.atccode, r._drug_key) for r in terms.collect()} == {("NEW1", R.clean(known.drug).lower()), ("NEW2", title[:6].lower()), ("NEW3", "")}
    publications = mentions.prepare_publications(articles, mentions.PUBMED)
    plain = [(R.clean(r.title), R.clean(r.journal).lower(), R.parse_date(r.date)) for r in articles.collect()]
    expected = Counter((r.atccode, "pubmed", journal, date, text) for r in terms.collect() for text, journal, date in plain if r._drug_key in text.lower())
    folder = str(tmp_path / "backfilled")
    for _ in range(2):
        got = Counter(tuple(r) for r in term_jobs.backfill(terms, publications, folder).collect())
        assert got == expected
    assert len(published_versions(spark, folder)) == 1


def test_growth_equals_counting_by_hand(spark, odd):
    found = mentions.mentions(spark, odd)
    counts = Counter((r.atccode, r.date.replace(day=1)) for r in found.where("date is not null").select("atccode", "date").collect())
    following = lambda day: (day + dt.timedelta(days=32)).replace(day=1)
    last = max(month for _, month in counts)
    rows = {}
    for code, month in {*counts, *((code, following(month)) for code, month in counts)}:
        if month <= last:
            before = counts[code, (month - dt.timedelta(days=1)).replace(day=1)]
            now = counts[code, month]
            rows[code, month] = (now, before, now - before, (now - before) / before if before else None)
    got = mention_reports.growth_by_month(found).collect()
    assert {(r.atccode, r.month): tuple(r)[2:6] for r in got} == rows
    for r in got:
        assert r.rise_rank == 1 + sum(change > r.change for (_, month), (_, _, change, _) in rows.items() if month == r.month)


ENTRY = {"J": {"date": "2020-01-31", "title": "it's \x85"}}
EXPORTS = [  # made-up export lines, in both written forms and deliberately broken
    (1, json.dumps({"A": {"pubmed": [ENTRY, ENTRY], "clinical_trials": []}})),
    (2, str({"A": {"pubmed": [ENTRY], "clinical_trials": [{"K": {"date": None, "title": "null"}}]}})),
    (3, "{'A': {'pubmed': [], 'clinical_trials': []}}"),
    (4, json.dumps({"A": {"pubmed": [ENTRY] * 3, "clinical_trials": []}})),
    (5, json.dumps({"A": {"pubmed": [ENTRY]}})),
    (5, json.dumps({"A": {"pubmed": [], "clinical_trials": []}}) + " x"),
    (5, json.dumps({code: {"pubmed": [], "clinical_trials": []} for code in "AB"})),
    (5, json.dumps({"A": {"pubmed": [{"J": {"date": "2019-02-30", "title": "t"}}], "clinical_trials": []}})),
    (5, json.dumps({"A": {"pubmed": [{"J": {"date": "2019-02-03", "title": "t"}, "K": {}}], "clinical_trials": []}})),
    (5, "{'A': {'pubmed': ["), (5, None), (5, ""),
]
