"""Click history and drift, new words, templates and phrases against reference SQL and plain loops."""

import re
from collections import Counter

import pytest

from helpers import duck, sf_dir
from learnkit.operators.word_discovery import new_words
from learnkit.plans import reviews as rv


def test_new_words_by_hand(spark):
    texts = spark.createDataFrame([("甲乙",)] * 3 + [("x甲乙y",)] * 2 + [(None,), ("",), ("丙丁",)], "text string")
    lexicon = spark.createDataFrame([("丙丁",)], "word string")
    row = new_words(texts, "text", lexicon, least=1).collect()
    assert [r["word"] for r in row] == ["甲乙"]
    # 12 characters; both parts occur only together.
    assert row[0]["cohesion"] == pytest.approx(0.8754687, abs=1e-6)
    assert row[0]["left_entropy"] == pytest.approx(0.6730117, abs=1e-6) == row[0]["right_entropy"]


def edits(word, alphabet):
    """Everything one insertion, deletion, substitution or swap of neighbours away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    found |= {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {word}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spelling_correction_brute_force(spark, folder):
    d = sf_dir(folder)
    vocabulary = {r[0] for r in duck("SELECT word FROM word_vectors", d)[0]}
    texts = {
        key: text.replace('"', "").replace("\\", "").replace("<br />", "").lower()
        for key, text in duck("SELECT DISTINCT review_id, review FROM reviews WHERE review IS NOT NULL", d)[0]}
    words = re.compile(r"[^\W\d_]+")
    counts = Counter(w for text in texts.values() for w in words.findall(text))
    alphabet = {c for w in vocabulary for c in w}
    best = {}
    for word in counts.keys() - vocabulary:
        if near := edits(word, alphabet) & vocabulary:
            best[word] = min(near, key=lambda w: (-counts[w], w))
    want = {k: (words.sub(lambda m: best.get(m[0], m[0]), t), sum(w in best for w in words.findall(t))) for k, t in texts.items()}
    assert {r[0]: (r[1], r[2]) for r in rv.spelling_correction(spark, d).collect()} == want
