"""Operators on text corpora against brute force, on small tables made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnkit.llm import language_profiles, near_copies, page_text, phrase_index, pseudonyms, quality_vote, repeated_passages, web_archive
from learnkit.llm.corpus import likely_among
from learnkit.llm.loser_tree import front_code, front_decode, merge_runs

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = prose(120), prose(200).split()
    rows = [(i, prose(rng.randint(1, 150))) for i in range(40)]
    rows += [(40 + i, prose(20) + "\n" + passage + "\n" + prose(20)) for i in range(6)]
    for i in range(12):
        edited = base[:]
        for _ in range(i % 6):
            edited[rng.randrange(200)] = rng.choice(vocabulary)
        rows.append((50 + i, " ".join(edited)))
    rows += [(70, None), (71, ""), (72, " \n\t"), (73, "ab " * 400), (74, "x\ny\nx\nx"), (75, rows[3][1]), (75, rows[3][1]), (76, rows[3][1].upper() + " ")]
    return rows + [(None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The same rows with extra columns named like outputs."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({"n_words": F.lit("x"), "key": F.lit("y"), "score": F.lit("z"), "spans": F.lit(1)})


def count(rows):
    return collections.Counter(tuple(r) for r in rows)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_passages(docs, texts, monkeypatch):
    width, strings, want = 400, collections.Counter(), collections.Counter()
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, b in data:
        strings.update(b[k:k + width] for k in range(len(b) - width + 1))
    for i, b in data:
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - width + 1):
            if strings[b[k:k + width]] > 1:
                gone[k + 1:k + 1 + width] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]])
        want[(i, len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())] += 1
    assert count(repeated_passages.without_repeats(docs).collect()) == want
    monkeypatch.setattr(repeated_passages, "CROWD", 0)  # every group counts as crowded
    assert count(repeated_passages.without_repeats(docs).collect()) == want


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, texts, width, percent):
    sets = []
    for _, t in texts:
        w = re.findall(SPACE, lowered(t))
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    part = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                part = [part[b] if p == part[a] else p for p in part]
    smallest = {p: min((i for (i, _), q in zip(texts, part) if q == p and i is not None), default=None) for p in part}
    want = collections.Counter((i, len(s), smallest[p]) for (i, _), s, p in zip(texts, sets, part))
    assert count(near_copies.near_copies(docs, width=width, percent=percent).collect()) == want


def test_phrases(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    items = [("a", texts[5][1]), ("b", " ".join((texts[42][1]).split()[30:45]).upper()), ("c", "x y"), ("d", None), ("e", ""), ("f", texts[51][1])]
    windows = collections.defaultdict(set)
    for name, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(name)
    want = collections.Counter()
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want[(i, len(w), len(hit), tuple(sorted(found)))] += 1
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = phrase_index.contamination(docs, bench).collect()
    assert collections.Counter((r[0], r[1], r[2], tuple(r[3])) for r in got) == want
    assert {r.n_hit for r in phrase_index.contamination(docs, bench.limit(0)).collect()} == {0}


def test_proximity_lets_words_stand_off():
    lists = [np.array([3, 20]), np.array([5, 21])]
    assert phrase_index.match_positions(lists).tolist() == [20]
    assert phrase_index.match_positions(lists, slop=1).tolist() == [3, 20]


def test_quality_statistics(docs, texts):
    want = collections.Counter()
    for i, t in texts:
        w, lines, seen = re.findall(SPACE, t or ""), (t or "").split("\n"), set()
        double = 0
        for line in lines:
            if re.search(SPACE, line):
                double += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + d for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for d in range(5)}
        want[(i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), double, len(again))] += 1
    got = quality_vote.assess(docs)
    assert count(got.select("doc_id", *quality_vote.STATISTICS).collect()) == want
    assert got.where("base_failed AND kept").count() == 0


def test_quality_finds_faults_of_different_kinds():
    clean, symbols, repeats = (1, 1, 1, 1), (1, -1, 1, 1), (1, 1, -1, -1)
    kinds = quality_vote.estimate({clean: 900, symbols: 50, repeats: 50})
    fit = lambda votes: [p + sum(s[v] for s, v in zip(seen, votes)) for p, seen in kinds]
    assert max(fit(clean)) == fit(clean)[0]
    assert fit(symbols)[0] < max(fit(symbols)) and fit(repeats)[0] < max(fit(repeats))


def test_pseudonyms_keep_format_and_links(spark):
    # All of these values are made up.
    values = ["4111 1111 1111 1111", "4111111111111111", "+1 (743) 555-0124", "10.1.200.7", "2024-02-29", "02/29/2024", "anna.b7@example.com"]
    rows = [(i, f"see {v}, and {v}!") for i, v in enumerate(values)] + [(90, "on 2023-02-30 v 1.2.3"), (91, None), (92, "")]
    got = {r[0]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = {}
    for i, v in enumerate(values):
        a, b = re.fullmatch(r"see (.*), and (.*)!", got[i].text).groups()
        assert a == b != v and got[i].n_replaced == 2
        new[v] = a
        if i < 3:
            assert re.sub(r"\d", "0", a) == re.sub(r"\d", "0", v)
    assert new[values[0]].replace(" ", "") == new[values[1]]
    digits = [int(c) for c in reversed(new[values[1]])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    y, m, d = new["2024-02-29"].split("-")
    assert new["02/29/2024"] == f"{m}/{d}/{y}"
    assert (got[90].text, got[91].text, got[92].text) == ("on 2023-02-30 v 1.2.3", None, "")


def test_pseudonyms_check_numbers_first(spark):
    # All of these numbers are made up, or published as examples.
    other = ["ISBN 9780306406157", "at 1700000000123 ms", "no 4111 1111 1111 1112", "DE88 3704 0044 0532 0130 00", "item 030 1234567"]
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"]
    rows = [*enumerate(other), *((10 + i, f"to {a}.") for i, a in enumerate(accounts)), (20, "Please call 030 1234567 now"), (21, "Tel.: 030/1234567")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert [(got[i].text, got[i].n_replaced) for i in range(len(other))] == [(t, 0) for t in other]
    new = [re.fullmatch(r"to (.*)\.", got[10 + i].text)[1] for i in range(len(accounts))]
    for old, value in zip(accounts, new):
        assert old != value and old[:2] == value[:2]
        assert re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)) == re.sub("[A-Z]", "A", re.sub(r"\d", "0", old))
        compact = value.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert new[0].replace(" ", "") == new[1]
    numbers = re.fullmatch(r"Please call (0.*) now", got[20].text)[1], re.fullmatch(r"Tel\.: (0.*)", got[21].text)[1]
    assert numbers[0] != "030 1234567" and numbers[0].replace(" ", "/") == numbers[1]


def test_phone_numbers_in_short_groups(spark):
    # All of these numbers are made up.
    numbers = ["+45 12 34 56 78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+36 (1) 234 5678", "+47 12 34 56 78"]
    rows = [(i, f"Ring {n} today") for i, n in enumerate(numbers)] + [(9, "Add +3 4 10 20 to it")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, n in enumerate(numbers):
        new = re.fullmatch("Ring (.*) today", got[i].text)[1]
        assert got[i].n_replaced == 1 and new != n and new[:3] == n[:3]
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", n)
    assert got[2].text.replace("(0)", "") == got[1].text
    assert got[9].text == rows[-1][1]


def test_short_numbers_are_permuted_one_to_one(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    assert spark.range(1000).select(pseudonyms.permute_digits(digits, "k").alias("p")).distinct().count() == 1000


def test_archive_round_trip(spark, monkeypatch):
    pages = [(i, f"http://www.h{i % 3}.org/p{i % 7}", f"<p>{i % 5}</p>\r\n\r\nWARC/1.1 é") for i in range(60)] + [(60, None, None), (61, "bad url", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured", F.lit("2026-01-01T00:00:00Z"))
    monkeypatch.setattr(web_archive.merge_index, "__defaults__", (9,))
    got = web_archive.archive_and_index(frame).collect()
    largest = {h or "": i for i, _, h in pages}
    for r in got:
        i, url, html = pages[int(r.record_id)]
        assert (r.url, r.payload_bytes) == (url, len((html or "").encode()))
        assert r.refers_to == (None if largest[html or ""] == i else str(largest[html or ""]))
    order = [(r.url_key, r.captured, int(r.record_id)) for r in sorted(got, key=lambda r: (r.range, r.position))]
    assert len(got) == len(pages) and order == sorted(order) and len({r.range for r in got}) > 1
    assert web_archive.archive_and_index(frame.limit(0)).count() == 0


def test_loser_tree_tracks_common_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(0, 12))) for _ in range(9)]
    merged = [(k, n) for k, n, _ in merge_runs([[(k, n, 0) for k, n in front_decode(*front_code(r))] for r in runs])]
    assert [k for k, _ in merged] == sorted(k for r in runs for k in r)
    for (a, _), (b, n) in zip(merged, merged[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_main_text_leaves_boilerplate_out():
    page = """<body><div id=header><h1>Site</h1></div><nav>a, b, c</nav><div class="content"><h2>T</h2><p>Fish &amp;
        chips,<br>twice</p><script>var a = "</p>"</script><div class="comments"><p>Nice, one, two, three</p></div>
        <p>Second <b>bold</b> one</div><aside>x</aside><form>Join, now</form><footer>f</footer>"""
    assert page_text.main_text(page) == "T\nFish & chips, twice\nSecond bold one"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>a</nav>") == ""


def test_icons_and_formulas_do_not_swallow_text():
    page = "<svg class='i'/><article><p>One, two <svg><text>x</text></svg>three<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds<button>Four</article>"
    assert page_text.main_text(page) == "One, two three\nSo a=2 holdsFour"
    assert page_text.main_text("<p>One, two<script>three") == "One, two"


def test_labelled_wrappers_keep_their_article():
    for label in ("site has-sidebar", "no-sidebar", "layout-sidebar-right"):
        page = f"<div class='{label}'><article><p>Fish, chips and peas</p></article><div class='comments'><article><p>Nice, one</p></article></div></div><footer>f</footer>"
        assert page_text.main_text(page) == "Fish, chips and peas"
        assert page_text.main_text(f"<div class='{label}'><p>Fish, chips and peas</p></div><div>Site</div>").startswith("Fish, chips and peas")
    assert page_text.main_text("<div class='ad'>Buy this, and that, and more of it</div><article><p>Fish</p></article>") == "Fish"
    widgets = "".join(f"<div class='text-widget widget'><p>Part {i}, of three</p></div>" for i in range(3))
    assert page_text.main_text(widgets).split("\n") == [f"Part {i}, of three" for i in range(3)]


def test_labelled_parts_of_an_article_stay():
    prose = "<p>Fish, chips and peas, and more of it.</p>"
    page = f"""<article>{prose}<section class='related-work'><h2 class='form'>Earlier work</h2><p>Others fried it, too.</p></section>
        <div class='footnotes'><p>Salt, to taste. <a href=x>Back</a></p></div><div class='related'><p>More: <a href=x>Ten ways to fry</a></p></div>
        <div class='ad'><p>Buy oil, now</p></div><div class='comments'><p>Nice, one</p></div><form>Join, now</form></article>"""
    assert page_text.main_text(page).split("\n") == [
        "Fish, chips and peas, and more of it.", "Earlier work", "Others fried it, too.", "Salt, to taste. Back"]


def test_deeply_nested_elements():
    page = "<article><p>One, two</p>" + "<div>" * 5000 + "<p>Three, four</p>" + "</div>" * 5000 + "<p>Five, six</p></article><footer>f</footer>"
    assert page_text.main_text(page).split("\n") == ["One, two", "Three, four", "Five, six"]


def test_split_articles_stay_whole():
    long = "<p>" + "Fish, chips, peas and more of it. " * 20 + "</p>"
    parts = f"<h2>One</h2><section>{long}</section><h2>Two</h2><section><p>The end.</p></section>"
    want = ["One", " ".join(("Fish, chips, peas and more of it. " * 20).split()), "Two", "The end."]
    for page in (f"<article>{parts}</article>", f"<main><div>{parts}</div></main>", f"<div>{parts}</div>", parts):
        links = "<div><a href=x>Home</a> <a href=y>News</a></div>"
        assert page_text.main_text(f"{links}{page}<footer>f</footer>").split("\n") == want
    assert page_text.main_text(f"<div>Before it <a href=x>all</a>,<div>{long}</div>after</div>").split("\n") == ["Before it all,", want[1], "after"]


def test_language_profiles(spark, docs):
    # Two made-up languages.
    rng = random.Random(3)
    prose = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, prose("aeiklm" if i % 2 else "oustrn"), "x" if i % 2 else "y") for i in range(80)] + [(90, None, "x"), (91, "12 !", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(frame.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_profiles.predict_language(frame, profiles).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[40:80])
    assert (got[90].lang_pred, got[91].lang_pred, got[90].score) == ("und", "und", 0.0)
    assert {r.lang_pred for r in language_profiles.predict_language(docs, profiles.limit(0)).collect()} == {"und"}


def test_likely_among_keeps_every_wanted_row(spark):
    rows = spark.createDataFrame([(i if i % 50 else None, f"t{i}") for i in range(2000)], "key long, text string")
    keys = rows.where("key % 7 = 0 or key is null").select("key")
    found = {r["text"] for r in likely_among(rows, "key", keys).collect()}
    wanted = {f"t{i}" for i in range(2000) if i % 7 == 0 or i % 50 == 0}
    assert wanted <= found and len(found) < len(wanted) + 20
    assert {r["text"] for r in likely_among(rows, "key", keys, bits=6).collect()} >= wanted  # a full map lets all pass
    assert likely_among(rows, "key", keys.limit(0)).count() == 0
