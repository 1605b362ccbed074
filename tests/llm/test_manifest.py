"""The Merkle manifest, compared with trees built level by level."""

from hashlib import sha256

import pytest

from learnkit.llm import manifest as merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and each leaf's path of (siblings before, siblings after)."""
    paths, row = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(row) > 1:
        ahead = []
        for i in range(0, len(row), 2):
            run = row[i:i + 2]
            for k, (_, below) in enumerate(run):
                for n in below:
                    paths[n].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1:]]))
            ahead.append((h(*(d for d, _ in run)), [n for _, below in run for n in below]))
        row = ahead
    return row[0][0], paths


def plain(rows):
    """(id, leaf, subroot, root, proof digest, folded root) of rows (id, language, content, content now)."""
    parts = {}
    for key, lang, content, now in rows:
        parts.setdefault(lang, []).append((key is not None, key or 0, leaf(key, lang, content), leaf(key, lang, now), key))
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        parts[lang].sort()
        trees[lang] = tree([r[2] for r in parts[lang]])
    root, upper = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, last in zip(langs, upper):
        for (_, _, digest, now, key), path in zip(parts[lang], trees[lang][1]):
            steps, folded = path + last, now
            for before, after in steps:
                folded = h(*before, folded, *after)
            out.append((key, digest, trees[lang][0], root, h(*(d for s in steps for part in s for d in part)), folded))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, lang string, content string, now string, place int, part string")
    got = merkle.manifest(df, "id", "lang", ["id", "lang", "content"], ["id", "lang", "now"]).collect()
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)
    return sorted((tuple(r[c] for c in ("id", "leaf", "subroot", "root", "proof_sha256", "folded_root")) for r in got), key=repr)


@pytest.mark.parametrize("rise", [1, 3, 10])
def test_equals_plain_trees(spark, rise, monkeypatch):
    monkeypatch.setattr(merkle, "RISE", rise)
    rows = [(i * 7 % 41, "en", f"text {i}", f"text {i}") for i in range(41)] + [
        (1, "de", "einer allein", "changed"), (5, None, None, None), (6, None, "", ""), (7, "", "no language", "no language"),
        (9, "Zz", "ä", "ä"), (8, "é", "same", "same"), (8, "é", "same", "same"), (8, "é", "other", "other"), (None, "é", "no id", "no id")]
    got = found(spark, rows)
    assert got == plain(rows)
    assert [r[0] for r in got if r[5] != r[3]] == [1]


@pytest.mark.parametrize("n", [1, 2, 3, 8, 9])
def test_small_trees(spark, n):
    rows = [(i, "en", str(i), str(i)) for i in range(n)]
    assert found(spark, rows) == plain(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
