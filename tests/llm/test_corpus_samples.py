"""Importance resampling, the conversation trie and personal data, each against a plain statement of its rule.

All texts, conversations, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionlake.llm import importance, line_dedup, personal_data, prefix_trie

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, most_words, buckets):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [words[i : i + n] for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(" ".join(run).encode()) % buckets for run in runs]


@pytest.mark.parametrize("most_words", [1, 3])
def test_runs_of_words_get_the_checksum_of_their_text(most_words):
    texts = [None, "", "A", "Éa b2-c  É\nz " * 9, "x" * 3_000 + " y", "...", "a b", "c"]
    n_words, n_features, found = importance.text_buckets(texts, most_words, 10_000)
    for text, words, own in zip(texts, n_words, np.split(found, np.cumsum(n_features)[:-1])):
        count, expected = plain_features(text, most_words, 10_000)
        assert words == count and sorted(own.tolist()) == sorted(expected)


def test_documents_like_the_target_are_drawn_as_by_sorting_them_all(spark):
    rows = [(i, f"{'rare word' if i % 9 == 0 else 'common thing'} {i % 5} " * (i % 12)) for i in range(150)] + [(150, None), (151, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("weight", F.lit("x"))
    target = spark.createDataFrame([("rare word",), (None,)], "text string")
    got = {r.doc_id: r for r in importance.resample(docs, target, most_words=2, percent=20, least_words=8).collect()}
    found = {key: plain_features(text, 2, importance.BUCKETS) for key, text in rows}
    source, wanted = Counter(b for _, f in found.values() for b in f), Counter(plain_features("rare word", 2, importance.BUCKETS)[1])
    scores = {}
    for key, (n_words, features) in found.items():
        sizes = wanted.total() + importance.BUCKETS, source.total() + importance.BUCKETS
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[1] / ((source[b] + 1) * sizes[0]))) for b in features)
        draw = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        assert (got[key].n_features, got[key].weight) == (len(features), weight)
        assert got[key].score == weight + math.floor(-1000 * math.log(-math.log(draw)))
        if n_words >= 8:
            scores[key] = got[key].score
    best = sorted(scores, key=lambda key: (-scores[key], key))[: len(scores) * 20 // 100]
    assert {key: r.rank for key, r in got.items() if r.rank} == {key: at + 1 for at, key in enumerate(best)}


def test_resampling_takes_empty_tables_and_repeated_or_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b c")] * 3 + [(1, "a b c")] * 3, "doc_id long, text string")
    rows = importance.resample(docs, docs.limit(0), percent=50, least_words=1).collect()
    assert len(rows) == 6 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0


def plain_trie(conversations):
    """{(smallest conversation, depth): (parent, members, children, leaves, saved bytes, conversations ending here)}"""
    members = {}
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members.setdefault(conversations[key][:depth], []).append(key)
    out = {}
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = [key for key in own if conversations[key] == path]
        out[own[0], len(path)] = (members[path[:-1]][0] if path else None, len(own), len(children), len(leaves), saved, ends)
    return out


def test_trie_equals_grouping_by_every_prefix(spark):
    rng = np.random.default_rng(5)
    conversations = {key: tuple(("user" if t % 2 else "", "é" * int(rng.integers(3))) for t in range(int(rng.integers(1, 7)))) for key in range(150)}
    conversations |= {200: (("user", "long"),) * 70, 201: (("user", "long"),) * 40, 202: ()}
    rows = [(key, None if t == 0 else t, role or None, text or None) for key, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    got = prefix_trie.trie_with_digests(turns, ids).collect()
    expected = plain_trie(conversations)
    assert len(got) == len(expected)
    for r in got:
        *sums, ends = expected[r.conv_id, r.depth]
        assert [r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens] == sums
        assert r.ends_sha256 == hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
    assert prefix_trie.trie_with_digests(turns.limit(0)).count() == 0


STANDARD = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def passes(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            worth = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(worth) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(m.start(), number, m.end()) for number, kind in enumerate(STANDARD) for m in re.finditer(STANDARD[kind], text or "") if passes(kind, m[0])]
    return sorted(found)


def test_standard_spans_equal_the_plain_patterns(spark):
    texts = [
        None, "", "a@b.c@d.e x_y@h.i a@b ..@..", "a@b.c_x@d.e.f", "1.2.3.4.5.6.7.8 1.2.3.999 001.002.003.0255", "9" * 2_000, "a" * 2_000 + "@x.y",
        "4785 3805-9239 1139 4111111111111111 4111-1111-1111-1111-1", "+1 (743) 555-3824 +1234567890123456 +++1 222 333 4444 5",
        "é🙂 bob@exämple.org jo@ex.org🙂+1-222-333-4444", "1.1.1.1 " * 1_000, "9 9 " * 9,
    ]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, spans int")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.spans if s.standard] == plain_spans(texts[row.doc_id])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_documents_count_the_spans_of_each_kind(spark, tmp_path):
    texts = [None, "a@b.c", "1.2.3.4 5.6.7.8", "+1 222 333 4444 and x@y.z and +1 222 333 5555", "4111 1111 1111 1111, 4111111111111111, 1.2.3.4"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    counts = {row.doc_id: [row.n_email, row.n_ip, row.n_card, row.n_phone] for row in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert counts == {i: [sum(kind == number for _, kind, _ in plain_spans(text)) for number in range(4)] for i, text in enumerate(texts)}
    assert counts[4] == [0, 1, 2, 0]


def test_other_forms_are_reported_where_the_votes_speak_for_them(spark):
    texts = ["write to joe [at] mail [dot] com", "call 743-555-3824 now", "order no. 12-3456-7890-12", "version 4111.1111.1111.1112", "nothing at all. Not here"]
    docs = spark.createDataFrame([*enumerate(texts)] + [(9, f"mail x{i}@y.com or call +1 743 555 {i}") for i in range(1000, 1500)], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in personal_data.find_personal_data(docs).collect() if r.doc_id != 9}
    assert found == {0: ["joe [at] mail [dot] com"], 1: ["743-555-3824"], 2: [], 3: [], 4: []}


def test_labelers_that_err_lose_their_weight():
    """Three labelers agree on what is real; the last votes at random."""
    counts = {}
    for real in (0, 2):
        for last, n in ((0, 50), (2, 50)):
            counts[((real * 3 + real) * 3 + real) * 3 + last] = n
    likely = personal_data.likelihoods(counts)
    assert likely[78] > 0.9 and likely[80] > 0.9 and likely[0] < 0.1 and likely[2] < 0.1


def test_edited_lines_go_whatever_other_columns_are_called(spark):
    """Lines of made-up words: each is repeated with some words replaced, and many share one long ending."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), int(rng.integers(3, 10))))
    lines = [[word() for _ in range(20)] for _ in range(150)]
    edited = [[word() if i in (3, 11) else w for i, w in enumerate(line)] for line in lines]
    ending = " ".join(word() for _ in range(8))
    titles = [f"{' '.join(word() for _ in range(9))} {ending}" for _ in range(150)]
    texts = [" ".join(line) for line in lines] + titles + [" ".join(line) for line in edited] + ["", None]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, _key string, removed_lines int")
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(rows) == len(texts) and rows[0]._key == "x" and rows[0].removed_lines == 1
    assert all(rows[i].text == texts[i] for i in range(300)) and rows[451].text is None
    copies = [i for i in range(300, 450) if line_dedup.alike(texts[i], texts[i - 300])]
    assert len(copies) > 100 and sum(rows[i].text == "" for i in copies) >= 0.9 * len(copies)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
