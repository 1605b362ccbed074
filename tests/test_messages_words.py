"""Message and word-vector jobs against brute-force Python and NumPy versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck, sf_dir
from learnkit.plans import words as wd


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _messages(d):
    rows, _ = duck("SELECT DISTINCT msg_id, text FROM short_messages", d)
    return rows


def _lexicon(d):
    rows, _ = duck("SELECT word, freq FROM lexicon", d)
    return rows


def test_masking_example(spark):
    from learnkit.functions.text import mask_patterns

    df = spark.createDataFrame([("1 12",), ("ab1Cd",)], "t string")
    got = [r[0] for r in df.select(mask_patterns(F.col("t"))).collect()]
    assert got == ["数字 数字", "小写字母数字C小写字母"]


def _greedy(text, words):
    out, i = [], 0
    maxw = max(len(w) for w in words)
    while i < len(text):
        for ln in range(min(maxw, len(text) - i), 0, -1):
            if ln == 1 or text[i : i + ln] in words:
                out.append(text[i : i + ln])
                i += ln
                break
    return out


def _all_cuts_best(text, counts, total):
    """Exhaustive search for short texts: best score, then longer first differing piece."""
    best = None
    maxw = max(len(w) for w in counts)

    def rec(i, acc, score):
        nonlocal best
        if i == len(text):
            key = (round(score, 9), [len(p) for p in acc])
            if best is None or key[0] > best[0][0] + 1e-9 or (abs(key[0] - best[0][0]) <= 1e-9 and key[1] > best[0][1]):
                best = (key, list(acc))
            return
        for ln in range(1, min(maxw, len(text) - i) + 1):
            p = text[i : i + ln]
            c = counts.get(p, 1 if ln == 1 else None)
            if c is None:
                continue
            acc.append(p)
            rec(i + ln, acc, score + math.log(c / total))
            acc.pop()

    rec(0, [], 0.0)
    return best[1]


def _vectors(d):
    rows, _ = duck("SELECT word, vector FROM word_vectors", d)
    return rows


def test_nearest_words_brute_force(spark):
    d = sf_dir("sf0.01")
    rows = [(w, np.array(v, dtype=np.float64)) for w, v in _vectors(d) if any(v)]
    got = {}
    for r in wd.nearest_words(spark, d).collect():
        got.setdefault(r["word"], []).append((r["rank"], r["neighbour"], r["similarity"]))
    words = [w for w, _ in rows]
    mat = np.stack([v for _, v in rows])
    mat = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = mat @ mat.T
    for i, w in enumerate(words):
        cands = sorted(((-sims[i, j], words[j]) for j in range(len(words)) if j != i))[:10]
        mine = sorted(got[w])
        assert [n for _, n, _ in mine] == [n for _, n in cands], w
        np.testing.assert_allclose([s for _, _, s in mine], [-s for s, _ in cands], atol=1e-9)


def test_oov_corrections_brute_force(spark):
    d = sf_dir("sf0.01")
    vocab = {w for w, _ in _vectors(d)}
    rows, _ = duck("SELECT DISTINCT review FROM reviews WHERE review IS NOT NULL", d)
    ws = re.compile("[ \t\n\x0b\f\r]+")
    toks = set()
    for (text,) in rows:
        t = text.replace('"', "").replace("\\", "").replace("<br />", "").lower()
        toks |= {x for x in ws.split(t) if x}
    oov = toks - vocab
    want = {(t, w) for t in oov for w in vocab if abs(len(t) - len(w)) <= 1 and lev(t, w) == 1}
    got = {(r[0], r[1]) for r in wd.oov_corrections(spark, d).collect()}
    assert got == want


def test_subword_vectors_cover_unseen_words(spark):
    d = sf_dir("sf0.001")
    out = wd.subword_vectors(spark, d)
    rows = out.collect()
    assert any(not r["in_vocabulary"] and r["vector"] is not None for r in rows)
    for r in rows:
        assert (r["vector"] is None) == (r["ngrams_used"] == 0)
