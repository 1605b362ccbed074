"""Character language models: probabilities match a direct Python computation."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from learnkit.models.char_lm import fit_char_lm, score_char_lm


def _reference(train, text, label, n=4):
    counts = defaultdict(Counter)
    alphabet = set()
    for lab, t in train:
        for i, c in enumerate(t):
            alphabet.add(c)
            for o in range(n):
                if i >= o:
                    counts[(lab, o, t[i - o : i])][c] += 1
    v = len(alphabet) + 1
    lp = 0.0
    for i, c in enumerate(text):
        p = 1.0 / v
        for o in range(n):
            if i < o:
                continue
            cnt = counts.get((label, o, text[i - o : i]))
            if cnt:
                p = (cnt[c] + len(cnt) * p) / (sum(cnt.values()) + len(cnt))
        lp += math.log(p)
    return lp


def test_witten_bell_matches_python(spark):
    # Made-up short training texts and probes.
    train = [(1, "a fine film"), (1, "fine fun"), (0, "a dull film"), (0, "dull dull")]
    df = spark.createDataFrame([(i, lab, t) for i, (lab, t) in enumerate(train)], "id long, label int, text string")
    model = fit_char_lm(df, "id", F.col("text"), "label")
    probes = spark.createDataFrame([(10, "fine film"), (11, "dull fun!")], "id long, text string")
    got = {(r["id"], r["label"]): r["log_prob"] for r in score_char_lm(model, probes, "id", F.col("text")).collect()}
    for pid, t in [(10, "fine film"), (11, "dull fun!")]:
        for lab in (0, 1):
            assert abs(got[(pid, lab)] - _reference(train, t, lab)) < 1e-9
