"""Removal of shared lines, compared with a plain loop over all documents."""

import hashlib
import os
from collections import defaultdict

import pytest

from helpers import sf_dir
from learnkit.llm.corpus import read
from learnkit.llm.repeated_lines import without_repeated_lines

BLANKS = " \t\n\x0b\f\r"


def plain(docs, least_chars=10, least_documents=2):
    """The same by definition: (key, lines, dropped, what is kept) of every row."""
    def normal(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for key, text in docs:
        for line in (text or "").split("\n"):
            holders[normal(line)].add(key)
    rows = []
    for key, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            held = holders[normal(line)]
            keeper = min((k for k in held if k is not None), default=None)
            if len(normal(line)) < least_chars or len(held) < least_documents or key == keeper:
                kept.append(line)
        rows.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows, key=repr)


def found(df, **options):
    rows = without_repeated_lines(df, keep_text=True, **options).collect()
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"].encode()).hexdigest() for r in rows)
    return sorted(((r["doc_id"], r["n_lines"], r["n_dropped"], r["kept"]) for r in rows), key=repr)


def test_odd_rows(spark):
    shared, long = "All rights reserved.", "\n".join(f"line number {i}" for i in range(60_000))
    docs = [
        (1, f"{shared}\nfirst own line here"), (2, f"  {shared.upper()}\r\nsecond own line\n{shared}"), (2, f"another text of two\n{shared}"),
        (3, None), (4, ""), (5, "\n\n"), (6, "short\nÉtoile du matin"), (7, "SHORT\nétoile du matin"), (8, "x\n " + shared),
        (None, f"{shared}\nno key for this"), (None, "no key for this"), (9, long), (10, long), (11, shared + "\n" + shared), (11, shared + "\n" + shared),
    ]
    # Columns named like those the operator works with.
    df = spark.createDataFrame([(k, t, "x", 0, 1) for k, t in docs], "doc_id long, text string, line string, at int, hash int")
    assert found(df) == plain(docs)
    assert found(df, least_documents=3, least_chars=1) == plain(docs, 1, 3)


def test_empty_table_and_text_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_lines(empty).collect() == []
    docs = [("b", "a line that two share"), ("a", "a line that two share")]
    assert found(spark.createDataFrame(docs, "doc_id string, text string")) == plain(docs)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_whole_table(spark, name):
    folder = sf_dir(name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    docs = read(spark, folder, "documents")
    assert found(docs) == plain([tuple(r) for r in docs.select("doc_id", "text").collect()])
