"""Each corpus operator against a brute-force statement of its rule, on small rows that hold odd cases.

All texts, vectors, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionlake.llm import bpe, chunking, html_text, language_id, line_dedup, mixing, sharding, simhash, url_filter, vector_dedup
from mentionlake.llm.transducer import compile_words, look_up

ODD_TEXTS = [None, "", " \n\t", "a", "a" * 5_000, "it's  12 words\n\nhere ", "日本語 текст é 🙂", "<|endoftext|>x <|endoftext|>", "a", "\u0558b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, token_ids int")


def components(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_transducer_numbers_its_words_and_no_others():
    words = sorted({w.encode() for w in ["bake", "baker", "cake", "caker", "é", "b"]})
    table = compile_words(words)
    assert look_up(table, [*words, b"", b"ba", b"cakes"]).tolist() == [*range(len(words)), -1, -1, -1]
    assert look_up(compile_words([]), [b"a"]).tolist() == [-1]


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark, odd_docs):
    import tokenizers

    path = bpe.default_tokenizer_file()
    expected = tokenizers.Tokenizer.from_file(path)
    lexicon = bpe.compile_lexicon(spark, bpe.load_tokenizer(path), ["a", " words", "it"])
    encoded = bpe.encode(odd_docs, lexicon)
    for row in encoded.collect():
        ids = expected.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
    assert {r.doc_id: r.text for r in bpe.decode(encoded, lexicon.tokenizer).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_shards_fit_their_limit(spark):
    docs = spark.createDataFrame([(i % 40, "x" * (i % 90)) for i in range(400)] + [(7, "y" * 900), (None, None)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, max_bytes=500).collect()
    assert len(rows) == docs.count()
    sums: dict[str, list[int]] = {}
    for row in rows:
        sums.setdefault(row.shard, []).append(row.n_bytes)
    assert all(sum(sizes) <= 500 or len(sizes) == 1 for sizes in sums.values())
    assert all(sum(sums[row.shard]) == row.shard_bytes for row in rows)
    assert not any(a != b and b.startswith(a) for a in sums for b in sums)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_targets_reshare_what_a_source_cannot_take():
    assert mixing.targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 120) == {"a": 20, "b": pytest.approx(200 / 3), "c": pytest.approx(100 / 3)}


def test_flow_repeats_only_what_it_must():
    taken = mixing.route({"ab": 10, "a": 10}, {"ab": ["a", "b"], "a": ["a"]}, {"a": 15, "b": 10})
    assert taken == {"ab": 10, "a": 15} or taken == {"ab": 15, "a": 10}


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), None if i % 3 == 0 else f"s{i % 3}") for i in range(900)] + [(900, None, "s1")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, F.array("source"), mixing.repeating_weights, 1.5)
    rows = mixed.collect()
    assert len(rows) == 901 and all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source in {row.sources for row in rows}:
        part = [row for row in rows if row.sources == source]
        assert abs(sum(row.taken for row in part) - part[0].target) <= 7
    assert sorted(rows) == sorted(mixed.collect())
    assert mixing.mix(docs.limit(0), F.array("source"), mixing.repeating_weights, 1.5).count() == 0


def test_fingerprints_follow_each_document_to_the_next(spark, odd_docs):
    rows = sorted(chunking.compare_with_next(odd_docs).collect())
    texts = [t or "" for t in ODD_TEXTS]
    for i, row in enumerate(rows):
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert (row.doc_id, row.n_chars, row.fingerprint, row.edited_fingerprint) == (i, len(texts[i]), chunking.fingerprint(texts[i]), chunking.fingerprint(edited))
    data = os.urandom(5_000)
    assert b"".join(chunking.chunks(data)) == data
    words = " ".join(str(i * i) for i in range(2_000))
    assert chunking.likeness(chunking.fingerprint(words), chunking.fingerprint("inserted " + words)) > 0.95


def test_near_copies_are_linked_as_by_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    marks = {int(x) for base in rng.integers(-(2**62), 2**62, 12) for x in [base, *(int(base) ^ sum(1 << int(b) for b in rng.choice(62, 3)) for _ in range(6))]}
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    links = [(r.src, r.dst) for r in simhash.links(frame, 4).collect()]
    assert all(close(a, b) for a, b in links)
    both = set(links) | {(b, a) for a, b in links}
    assert components(sorted(marks), lambda a, b: (a, b) in both) == components(sorted(marks), close)


def test_texts_without_words_are_one_group(spark, odd_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs, 4, 4).collect()}
    assert len(groups) == len(ODD_TEXTS) and groups[0] == groups[1] == groups[2] == 0 and groups[3] == groups[8] == 3
    assert simhash.near_duplicates(odd_docs.limit(0), 4, 4).count() == 0


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    urls = [None, "", "no scheme", "http://Example.ORG/es/1?x", "https://a.example.org/en/19#t", "http://badexample.org/es/", "ftp://x.com/de/", "x://com", "http://x.com/DE/", "http://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(3, urls[3])], "page_id long, url string")
    rows = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        found = re.match(r".*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_many_rules_filter_as_exactly(spark):
    hosts = [(f"site{i}.example", "/a", "block" if i % 2 else "allow") for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://www.site{i}.example/{'a' if i % 3 else 'b'}") for i in range(4000)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, spark.createDataFrame(hosts, "host string, path string, verdict string")).collect()}
    listed = lambda i: i < 3000 and i % 3
    assert got == {i: (f"site{i}.example/a", hosts[i][2]) if listed(i) else (None, "allow") for i in range(4000)}


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = " ".join(f"word{i}" for i in range(60))
    texts = [f"{line}\nabc", f"{line.upper()}\n\nxyz", None, "", "abc", f"{line} more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    expected = {0: texts[0], 1: "\nxyz", 2: None, 3: "", 4: ""}
    assert {k: kept[k] for k in expected} == expected and kept[5] in ("", texts[5])


def test_edit_distance_equals_the_table_of_all_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = ("".join(rng.choice(list("abé"), rng.integers(12))) for _ in "ab")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, start=1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        assert line_dedup.edit_distance(a, b) == row[-1]


def test_close_lines_are_grouped_as_by_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i:03}" for i in range(400)]
    lines = []
    for _ in range(8):
        base = list(rng.choice(words, 80, replace=False))
        lines.append(" ".join(base))
        for _ in range(12):
            changed = list(base)
            changed[rng.integers(80)] = str(rng.choice(words))
            lines.append(" ".join(changed))
    lines += [" ".join(reversed(lines[0].split())), "ab", "ba"]
    lines = list(dict.fromkeys(lines))
    expected = components(list(range(len(lines))), lambda a, b: line_dedup.alike(lines[a], lines[b]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {row.doc_id for row in line_dedup.drop_repeated_lines(docs).where("n_removed = 0").collect()}
    assert kept == set(expected.values()) and len(kept) < len(lines)


def test_near_copies_meet_in_a_crowd_of_other_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 30)
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(30)]
    lines = [" ".join(rng.permutation(words)) for _ in range(100)]
    # The same words in another order draw the same, so all these lines meet.
    copies = [" ".join([*line.split()[1:], line.split()[0]]) for line in lines]
    docs = spark.createDataFrame(list(enumerate(lines + copies)), "doc_id long, text string")
    removed = {row.doc_id for row in line_dedup.drop_repeated_lines(docs).where("n_removed > 0").collect()}
    assert removed == set(range(100, 200))


def test_near_copies_of_ordinary_lines_go(spark):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10)))
    lines = [[word() for _ in range(rng.integers(10, 60))] for _ in range(200)]
    copies = []
    for number, line in enumerate(lines):
        copy = list(line)
        for at in rng.choice(len(copy), 1 + len(copy) // 20 * (number % 2), replace=False):
            copy[at] = word() if number % 4 else copy[at][:-1] + "é"
        copies.append(copy)
    texts = [" ".join(line) for line in lines + copies]
    alike = {200 + i for i in range(200) if line_dedup.alike(texts[i], texts[200 + i])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {row.doc_id for row in line_dedup.drop_repeated_lines(docs).where("n_removed > 0").collect()}
    assert removed <= alike and len(removed) >= 0.97 * len(alike) > 150


def test_one_long_word_does_not_bring_lines_together():
    lines = [f"{os.urandom(8).hex()} {os.urandom(8).hex()} {os.urandom(8).hex()} https://example.org/{'licence/' * 20}" for _ in range(500)]
    _, keys = line_dedup.line_keys(lines)
    assert np.unique(keys, return_counts=True)[1].max() < 25


def test_vectors_link_as_by_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)  # makes addresses crowded
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    vectors = [(centres[i % 6] + rng.standard_normal(16) * 0.15).tolist() for i in range(240)] + [centres[0].tolist()] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in vector_dedup.near_vectors(frame, 0.9).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = sum(rows[i].n_links for i in range(len(vectors)))
    assert 0.98 * (linked.sum() - len(vectors)) <= found <= linked.sum() - len(vectors)
    expected = components(list(range(len(vectors))), lambda a, b: linked[a, b])
    assert {i: rows[i].component_id for i in expected} == expected
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(vectors), len(frame.collect())))


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, small).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    model = language_id.train(spark.createDataFrame([("abc abd", "x"), (None, "x"), ("zzz zzy", "y")], "text string, lang string"))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd_docs, model).collect()}
    assert rows[0] == rows[1] == rows[2] == ("und", 0.0) and rows[3][0] in ("x", "y") and len(rows) == len(ODD_TEXTS)


def test_main_text_of_a_page():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body class='has-sidebar'><nav><ul><li>Menu</ul></nav><header>Site</header>"
        "<div class='cookie notice'>We use cookies</div><article><header><h1>A &amp; B</h1></header><p><b>One\n two<br><p>Three &lt;3"
        "<div class=ad>Buy</div><section id='comments'><p>First!</section></article><footer>&copy;</footer><script>'</p>'</script></body></html"
    )
    assert html_text.main_text(page) == "A & B\nOne two\nThree <3"
    assert html_text.main_text("") == "" and html_text.main_text("plain &amp; simple") == "plain & simple"


def test_class_names_do_not_hide_the_article():
    story = "<p>A story that is long enough to be most of its page</p>"
    told = "A story that is long enough to be most of its page"
    for page in (
        f"<div class='content-sidebar-wrap'><main>{story}</main><div class=sidebar><article>Card</article></div></div>",
        f"<div class='no-sidebar'><article>{story}</article></div><div id=comments><article>{story * 3}</article></div>",
        f"<div class='with-sidebar'><div>{story}</div></div>",
        f"<div class=story>{story}</div><section id=comments><article>First!</article></section>",
        f"<div class=story>{story}</div><article class='teaser wide'>Read on</article><article class=comment-body>First!</article>",
        f"<main><div class='sidebar-layout'><article class='post has-comments'>{story}</article></div><div class=comments>{story * 3}</div></main>",
    ):
        assert html_text.main_text(f"<html><body><nav>Menu</nav>{page}</body></html>") == told
    assert html_text.main_text(f"<div>{story}</div><div><article>One</article><article>Two</article></div>").startswith(told)


def test_quoted_attributes_and_telling_names_inside_an_article():
    assert html_text.main_text('<p>See <a title="a > b" href=x>link</a> and <b title=\'>\'>more</b></p>') == "See link and more"
    assert html_text.main_text('<p>One <a title="never ends>two</a></p><p>three</p>') == "One two\nthree"
    kept = "".join(f"<div class='{name}'>{name}</div>" for name in ("share-price", "search-history", "ad-hoc"))
    gone = "".join(f"<div class='{name}'>{name}</div>" for name in ("share", "share-buttons", "ad-slot wide", "comment-list"))
    assert html_text.main_text(f"<article><p>{'Story. ' * 20}</p>{kept}{gone}</article>").split("\n")[1:] == ["share-price", "search-history", "ad-hoc"]


def test_branches_that_a_site_repeats_go(spark):
    pages = [(i, "http://a.b/x", f"<body><div class=main><p>Text {i} of its own</p></div><div class=box><p>Same everywhere</p></div></body>") for i in range(8)]
    rows = html_text.extract(spark.createDataFrame([*pages, (8, None, None)], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Text {i} of its own" for i in range(8)} | {8: ""}


def test_copies_of_a_page_are_not_a_notice(spark):
    page = lambda text: f"<body><article><div class=entry-content><p>{text}</p></div></article></body>"
    texts = [("a.b", "Copied everywhere")] * 6 + [("c.d", "Copied often")] * 300 + [("c.d", f"Article {i}") for i in range(20)]
    pages = [(i, f"http://{host}/x", page(text)) for i, (host, text) in enumerate(texts)]
    rows = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: text for i, (_, text) in enumerate(texts)}
