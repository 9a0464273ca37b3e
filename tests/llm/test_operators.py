"""Corpus operators against brute force, on small texts made up here."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm import langmodel, language, leakage, licenses, mixing, neardup, pages, passages, quality, rules
from isotherm.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, source STRING, n_words STRING, score STRING"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "men", "sal"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def frame(spark, texts, source="a"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, source, "x", "y") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n\t", "one", "Two  words", "é ü ß", "a\x00b c", prose(30_000, 1), prose(80, 2), prose(80, 2)]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD).unionAll(frame(spark, ODD[8:9])).unionAll(
        spark.createDataFrame([(None, prose(80, 2), None, None, None), (None, None, None, None, None)], DOCS))


def operators(spark):
    bench = spark.createDataFrame([(1, prose(20, 9)), (2, None), (3, ""), (None, "x y")], "item_id BIGINT, text STRING")
    labels = spark.createDataFrame([(8, 1), (3, 0), (4, None)], "doc_id BIGINT, quality INT")
    return {
        "rules": lambda d: rules.apply_policy(rules.rule_ledger(d), rules.DEFAULT),
        "licenses": licenses.license_spans,
        "language": lambda d: language.predict_language(d, {"x": b"ba ko ri", "y": b"el la los"}),
        "neardup": neardup.near_duplicate_groups,
        "passages": passages.cut_repeated_passages,
        "mixing": mixing.mix_sources,
        "langmodel": lambda d: langmodel.score_texts(d, F.col("doc_id") % 2 == 0),
        "quality": lambda d: quality.score_quality(d, quality.train_quality(d, labels)),
        "leakage": lambda d: leakage.leaked_items(d, bench),
    }


@pytest.mark.parametrize("name", ["rules", "licenses", "language", "neardup", "passages", "mixing", "langmodel",
                                  "quality", "leakage"])
def test_odd_and_empty_tables(spark, odd, name):
    operator = operators(spark)[name]
    rows = operator(odd).collect()
    assert len(rows) == (0 if name == "leakage" else odd.count())
    assert operator(odd.limit(0)).count() == 0


def test_connected_components(spark):
    edges = [(5, 1), (5, 9), (9, 12), (3, 2), (2, 3), (7, 7), *((k, k + 1) for k in range(20, 40))]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()}
    assert got == {(1, 1), (5, 1), (9, 1), (12, 1), (2, 2), (3, 2), *((k, 20) for k in range(20, 41))}


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(4), []
    for family in range(6):
        words = prose(120, family).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy).upper())
    texts += ["a b", "A  b", "", None]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in neardup.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_pipeline_keeps_one_of_documents_that_share_four_fifths(spark):
    words = prose(200, 30).split()
    changed = [w if k not in (50, 100, 120, 150) else "other" for k, w in enumerate(words)]  # 176 of 216 runs shared
    docs = frame(spark, [" ".join(words), " ".join(changed), prose(200, 31)])
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").orderBy("doc_id").collect()] == [0, 2]
    assert neardup.bands_for(0.85) == 20 and (1 - 0.8 ** 5) ** neardup.bands_for(0.8) < 0.00001


def test_rule_measures_match_brute_force(spark):
    texts = ["a b c a b c", "x y z", "q q q q", "l one\nl one\n \nl two # $", prose(300, 3) + " " + prose(300, 3)]
    got = {r["doc_id"]: r for r in rules.rule_ledger(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        w = text.split()
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + d for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"], got[k]["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))


def test_ablations_count_single_causes(spark):
    ledger = rules.rule_ledger(frame(spark, ["short", "a b c " * 40, prose(100, 1)]))
    found = {r["rule"]: (r["n_failed"], r["n_only"]) for r in rules.ablations(ledger, rules.BASE).collect()}
    assert found == {"too_few_words": (1, 1), "repeated_phrases": (1, 1)}


def test_license_notice_with_changed_words():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.PHRASES, 3, 20, 0.8)
    text = licenses.TEMPLATES["mit"][1].replace("charge", "any charge") + " see the MIT License, not an Apache License"
    places, notices = scanner.scan(licenses.words(text))
    assert [label for _, label in places] == ["mit", "apache"]
    assert [n[0] for n in notices] == ["mit"] and notices[0][3] > 0.9
    assert scanner.scan(licenses.words("the terms of use and the work of others")) == ([], [])


def test_repeated_passage_is_cut_and_the_rest_kept(spark):
    passage = prose(60, 50)
    texts = [prose(90, 51) + " " + passage + " " + prose(40, 52), prose(45, 53) + " " + passage.upper() + " " + prose(30, 54),
             prose(200, 55)]
    got = {r["doc_id"]: r for r in passages.cut_repeated_passages(frame(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] == texts[2]
    assert got[1]["cut_words"] >= 30
    assert got[1]["text"].startswith(prose(45, 53)) and got[1]["text"].endswith(prose(30, 54))


def test_repeated_runs_are_cut_to_the_word(spark):
    runs, texts, own, seed = {17: 30, 20: 30, 25: 30, 30: 30, 50: 30}, [], [], itertools.count(1000)
    for n, times in runs.items():
        for _ in range(times):
            run = prose(n, next(seed))
            texts.append(" ".join((prose(60, next(seed)), run, prose(60, next(seed)))))
            own.append((n, prose(40, next(seed)), prose(50, next(seed))))
            texts.append(" ".join((own[-1][1], run.upper(), own[-1][2])))
    texts.append(" ".join((prose(30, 1), prose(40, 2), prose(9, 3), prose(40, 2), prose(9, 4))))
    got = {r["doc_id"]: r for r in passages.cut_repeated_passages(frame(spark, texts)).collect()}
    share = Counter()
    for k, (n, before, after) in enumerate(own):
        assert got[2 * k]["text"] == texts[2 * k]
        text, cut = got[2 * k + 1]["text"], got[2 * k + 1]["cut_words"]
        assert text in (texts[2 * k + 1], f"{before}  {after}") or abs(cut - n) <= 2
        share[n] += min(cut, n) / n / runs[n]
    assert share[25] > 0.8 and share[30] > 0.9 and share[50] > 0.99, share
    assert got[300]["text"] == " ".join((prose(30, 1), prose(40, 2), prose(9, 3), "", prose(9, 4)))


def test_blanks_between_words_do_not_move_chunks():
    np, text = passages.np, prose(400, 56)
    found = [passages.passages(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0].tolist()
             for t in (text, "\n  " + text.replace(" ", "  "), text.replace(" ", "\n\t\t"))]
    assert len(found[0]) > 50 and found[0] == found[1] == found[2]


def test_reordered_benchmark_item_is_found(spark):
    item = prose(40, 70)
    halves = " ".join(item.split()[20:]) + " " + prose(30, 71) + " " + " ".join(item.split()[:20])
    docs = frame(spark, [prose(100, 72), prose(50, 73) + " " + halves.upper(), prose(50, 74) + " " + " ".join(item.split()[:8])])
    bench = spark.createDataFrame([("q", item), ("r", prose(40, 75))], "item_id STRING, text STRING")
    got = leakage.leaked_items(docs, bench).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"]) for r in got] == [(1, "q", 1.0, 2)]


def plain_coverage(item: list[str], text: list[str]) -> float:
    """Greedy string tiling by trying every pair of places."""
    shortest, free_item, free_text, covered = min(5, len(item)), [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and free_item[i + n] and free_text[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered / len(item)
        free_item[i:i + n], free_text[j:j + n] = [False] * n, [False] * n
        covered += n


def test_leaks_match_brute_force(spark):
    rng, opening = random.Random(6), prose(6, 90)
    items = [opening + " " + prose(rng.randint(10, 24), 100 + k) for k in range(12)] + ["one two three", "four five six seven", "the", "of it"]
    texts = ["The", "of  it", "see one two three go", "four five six", prose(9, 91) + " four five six seven"]
    for k in range(60):
        parts = [prose(8, 200 + k), opening]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(items[:12]).split()
            start = rng.randrange(len(words))
            parts.append(" ".join(words[start:start + rng.randint(3, 20)]))
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    expected = set()
    for k, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = item.lower().split(), text.lower().split()
            if a == b or len(a) > 2 and plain_coverage(a, b) >= 0.5:
                expected.add((k, i))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id INT, text STRING")
    got = {(r["doc_id"], r["item_id"]) for r in leakage.leaked_items(frame(spark, texts), bench).collect()}
    assert got == expected and {(0, 14), (1, 15), (2, 12), (4, 13)} <= got and len(got) > 20


def test_labels_of_other_documents_do_not_thin_the_sample(spark, monkeypatch):
    docs = frame(spark, [prose(20, k) for k in range(60)])
    labels = spark.range(200_000).selectExpr("id doc_id", "cast(id % 2 as int) quality")
    drawn = []
    monkeypatch.setattr(quality, "fit", lambda x, y: drawn.append(len(y)))
    quality.train_quality(docs, labels, rows_per_label=100)
    assert drawn == [60]


def test_mix_meets_targets(spark):
    docs = frame(spark, [prose(50 + k, k) for k in range(60)], "a").unionAll(
        frame(spark, [prose(40, k) for k in range(4)], "b")).unionAll(frame(spark, [prose(70, 9)] * 30, "c"))
    rows = mixing.mix_sources(docs).collect()
    by_target = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_target.setdefault((r["source_size"], round(r["target"], 3)), []).append(r["taken"])
    total = sum(r["size"] for r in rows)
    left = (total - 3 * 160) / 4  # the small source b stops at three times its size
    assert {size: target for size, target in by_target} == pytest.approx({4770: left, 160: 480, 2100: 3 * left}, abs=0.01)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_target.items())


def test_base_score_and_known_words(spark):
    texts = ["A b a", "b c", "a zz"]
    got = {r["doc_id"]: r for r in langmodel.score_texts(frame(spark, texts), F.col("doc_id") < 2).collect()}
    seen = Counter({"a": 2, "b": 2, "c": 1, None: 2})
    for k, text in enumerate(texts):
        tokens = [*text.lower().split(), None]
        base = sum(math.log10((seen[t] + 0.5) / (7 + 0.5 * 5)) for t in tokens)
        assert (got[k]["n_tokens"], got[k]["train_tokens"]) == (len(tokens), 7)
        assert got[k]["n_known"] == sum(seen[t] > 0 for t in tokens)
        assert got[k]["base_score"] == pytest.approx(base)
        assert got[k]["score"] < 0


def test_byte_probabilities_add_up():
    np = langmodel.np
    runs = int.from_bytes(b"and th", "big") << 8 | np.arange(256)
    n = np.where(runs & 255 == ord("e"), 9, 0)
    mixer = langmodel.Mixer(runs & 0xFFFFFF, n)
    for _ in range(2):
        chances = 10 ** mixer.log10_probability(runs, n)
        assert chances.sum() == pytest.approx(1) and chances.argmax() == ord("e")
        mixer.refine(mixer.outcomes(runs, n))


def test_every_context_has_its_own_counts():
    np, text = langmodel.np, prose(3000, 21).encode() + b" "
    tally = Counter(text[k:k + 7] for k in range(len(text) - 6))
    runs, n = np.array([int.from_bytes(run, "big") for run in tally]), np.array([*tally.values()])
    for context in langmodel.PREDICTORS:
        before, whole = Counter(), Counter()
        for run, often in tally.items():
            before[run[6 - context:6]] += often
            whole[run[6 - context:]] += often
        got = langmodel.followed(runs, n, context)
        assert got[0].tolist() == [before[run[6 - context:6]] for run in tally]
        assert got[8].tolist() == [whole[run[6 - context:]] for run in tally]


def test_order_of_known_words_counts(spark):
    words = prose(60, 20).split()
    text = " ".join(words * 5)
    random.Random(1).shuffle(words)
    got = {r["doc_id"]: r for r in langmodel.score_texts(
        frame(spark, [text, text, " ".join(words * 5)]), F.col("doc_id") < 1).collect()}
    assert got[1]["base_score"] == pytest.approx(got[2]["base_score"])
    assert got[1]["score"] > got[2]["score"] + 20


def test_page_text_leaves_out_what_is_beside_the_article():
    body = "<h1>Tom &amp; Ann</h1><p>First <b>bold</b>  text, long enough to be read.</p><p>Second one.</p>"
    page = ('<html><head><title>t</title><script>var x = "<p>";</script></head><body><nav><ul><li><a href="/">Home</a></li>'
            f'</ul></nav><article>{body}</article><aside><p>More to read</p></aside><div class="comments"><p>I agree with it.</p>'
            "</div><footer>Legal</footer></body></html>")
    want = "Tom & Ann First bold text, long enough to be read. Second one."
    assert pages.default_model().main_text(page) == want
    assert pages.default_model().main_text(None) == pages.default_model().main_text("") == ""
    assert pages.default_model().main_text("<p <<a '\" ></") is not None


@pytest.mark.parametrize("kind", ["ad", "ads", "advert", "sidebar", "newsletter", "cookie", "related", "notice", "comments"])
def test_side_blocks_within_the_article_go(kind):
    body = "<h1>Title</h1><p>First text, long enough to be read by people.</p><p>Second one, also of some length.</p>"
    for article in ("<article>{}</article>", '<main><div class="post-content">{}</div></main>', '<div class="entry">{}</div>',
                    "<main>{}</main>"):
        for side in (f'<div class="{kind}"><p>Buy this thing today.</p></div>', f'<div class="{kind}">Buy this thing today.</div>'):
            for inside in (side + body, body + side):
                page = f'<body><nav><a href="/">Home</a></nav>{article.format(inside)}<footer>Legal</footer></body>'
                assert pages.default_model().main_text(page) == (
                    "Title First text, long enough to be read by people. Second one, also of some length.")


def test_unclosed_button_ends_at_the_next_block():
    for button in ("<button>Menu", "<button>Menu</button>", '<button class="a"><b>Menu</b></button>'):
        page = (f"<body><header>{button}<p>The site</p></header><article><h1>Title</h1><p>Text that is long enough to read."
                "</p></article><button>Go</button></body>")
        assert pages.default_model().main_text(page) == "Title Text that is long enough to read."


def test_text_after_custom_and_self_closed_elements_stays():
    for odd in ("<svg-icon></svg-icon>", "<button-group></button-group>", "<title-bar></title-bar>", '<svg class="a>b"/>', "<math />"):
        page = f"<body><article><p>Before it {odd} and after it.</p><p>The next one.</p></article></body>"
        assert pages.default_model().main_text(page) == "Before it and after it. The next one."
    assert pages.default_model().main_text("<p>Text <svg a='/'><text>no</text></svg> goes on.</p><script") == "Text goes on."


def test_bare_text_beside_longer_blocks_stays():
    links = "".join(f'<li><a href="/{k}">Another page of the site</a></li>' for k in range(20))
    page = (f"<html><body><nav><ul>{links}</ul></nav>A story set as <b>bare</b> text.<br><br>It has two parts."
            f'<footer><p>{"All rights reserved. " * 9}</p></footer></body></html>')
    assert pages.default_model().main_text(page) == "A story set as bare text. It has two parts."
    assert pages.default_model().main_text("Just <i>text</i>") == "Just text"


def test_language_and_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    kinds = {"x": ["the", "ing", "and", "ther"], "y": ["eau", "ont", "les", "que"]}
    rows = [(k, lang := "xy"[k % 2], " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(60)))
            for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, text STRING")
    samples = language.dictionaries(docs.where("doc_id < 40"))
    got = language.predict_language(docs.where("doc_id >= 40"), samples).collect()
    assert all(r["lang_pred"] == "xy"[r["doc_id"] % 2] and 0 <= r["score"] <= 1 for r in got)
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.upper(F.regexp_replace("text", " ", "!! ")))
                             .otherwise(F.col("text")))
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 != 0 as int) quality")
    network = quality.train_quality(marked.where("doc_id < 40"), labels)
    scores = quality.score_quality(marked.where("doc_id >= 40"), network).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 4 != 0) for r in scores)


def test_words_used_alike_get_similar_vectors(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(400):  # 'cat' and 'dog' stand among the same words, 'tax' among others
        animal, verbs, nouns = ("cat", "dog")[k % 2], ["eats", "sleeps", "purrs"], ["food", "mat", "sofa"]
        near = [str(rng.choice(verbs)), str(rng.choice(nouns))]
        rows.append((k, f"the {near[1]} {animal} {near[0]} quietly . every invoice {rng.choice(['raises', 'lowers'])} tax "
                        f"{rng.choice(['returns', 'refunds'])} yearly"))
    docs = spark.createDataFrame([*rows, (400, None), (401, ""), (402, "once")], "doc_id long, text string")
    words = quality.word_vectors(docs.repartition(5), min_share=1 / 1000)
    again = quality.word_vectors(docs.coalesce(1), min_share=1 / 1000)
    assert np.array_equal(words.hashes, again.hashes) and np.array_equal(words.vectors, again.vectors)

    def vector(word):
        data = np.frombuffer(word.encode(), np.uint8)
        place = words.places(quality.word_hashes(data, np.array([0]), np.array([len(data) - 1])))[0]
        found = words.vectors[place]
        return found / max(np.linalg.norm(found), 1e-9)

    assert vector("cat") @ vector("dog") > 0.8 > 0.3 > vector("cat") @ vector("tax")
    assert not vector("once").any()  # too rare


@pytest.mark.parametrize("text,labels", [
    (licenses.TEMPLATES["bsd-2-clause"][0], {"bsd-2-clause"}),
    (licenses.TEMPLATES["bsd-3-clause"][0].replace("the copyright holder", "Example Ltd."), {"bsd-3-clause"}),
    ("This program is free software: you can redistribute it under the terms of the GNU Affero General Public License",
     {"agpl"}),
    (licenses.TEMPLATES["bsd"][0] + ": none", {"bsd"}),
    ("Anyone is free to copy. " + licenses.TEMPLATES["unlicense"][0], {"unlicense"}),
    ("To the extent possible, this is licensed under CC0 1.0", {"cc0"}),
    ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("# SPDX-License-Identifier: LGPL-3.0-only", {"lgpl"}),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", {"cc-by-sa"}),
    ("SPDX-License-Identifier: LicenseRef-Own", set()),
    ("Redistribution in other forms needs our permission. Anyone is free to copy the list of conditions.", set()),
])
def test_licences_get_their_own_labels(text, labels):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.PHRASES, 3, 20, 0.8)
    prefix = prose(30, 4)
    _, notices = scanner.scan(licenses.words(f"{prefix} {text} {prose(30, 5)}"))
    assert {label for label, *_ in notices} == labels
    assert all(first >= 30 for _, first, _, _ in notices)


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "GNU", "the", "mit-license", "é"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    got = {r["doc_id"]: r for r in licenses.license_spans(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        own = licenses.words(text)
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
                        if own[i:i + len(phrase.split())] == phrase.encode().split())
        assert sorted((p["start"], p["label"]) for p in got[k]["phrases"]) == places
