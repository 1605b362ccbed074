"""Language identification by rank-order n-gram profiles.

Every language is described by its most frequent letter n-grams (one to three
letters, with word edges), in order of frequency.  A text gets a profile of the
same kind, and the language whose profile ranks those n-grams most alike wins:
the out-of-place distance adds up how far each n-gram's rank is off, and counts
the full profile length for an n-gram that the language does not list.

Counting is vectorised over batches of whole texts.  N-grams are named by a
22-bit code derived from their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnkit.llm.corpus import text_chunks

PROFILE = 400
CODE_BITS = 22
_LETTERS: np.ndarray | None = None


def _is_letter(points: np.ndarray) -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _LETTERS[points]


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram code, count) for every distinct n-gram of every text."""
    joined = " ".join(t.lower() for t in texts)
    points = np.frombuffer(f" {joined} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    letter = _is_letter(points)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    text_no = np.searchsorted(ends, np.flatnonzero(keep), side="left") if len(texts) > 1 else np.zeros(keep.sum(), np.int64)
    symbol = np.where(letter, points, 32)[keep].astype(np.uint64)
    letter = letter[keep]
    text_no = np.minimum(text_no, len(texts) - 1).astype(np.uint64) << np.uint64(CODE_BITS)
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - CODE_BITS)
    one = symbol * mix
    two = (one[:-1] ^ (symbol[1:] << np.uint64(21))) * mix
    three = (two[:-1] ^ symbol[2:]) * mix
    keys = np.concatenate([
        (text_no | (one >> shift))[letter],
        (text_no[1:] | (two >> shift))[letter[1:] | letter[:-1]],
        (text_no[1:-1] | (three >> shift))[letter[1:-1]],
    ])
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(CODE_BITS)).astype(np.int64), (keys & np.uint64(2**CODE_BITS - 1)).astype(np.int64), count


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang``, ``code``, ``rank`` from 0.

    All rows with a text and a language count.  Ties go to the smaller code.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, texts = (c.to_pylist() for c in batch.columns)
            for first, chunk in text_chunks(texts):
                number, code, count = count_ngrams(chunk)
                names = np.array(languages[first:first + len(chunk)], object)[number]
                for name in set(languages[first:first + len(chunk)]):
                    own = names == name
                    held = total.setdefault(name, np.zeros(2**CODE_BITS, np.int64))
                    held += np.bincount(code[own], count[own], 2**CODE_BITS).astype(np.int64)
        for name, held in total.items():
            code = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(code), pa.string()), pa.array(code), pa.array(held[code])], names=["lang", "code", "n"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    return counts.withColumn("rank", rank - 1).where(F.col("rank") < size).select("lang", "code", "rank")


def out_of_place(texts: list[str], ranks: np.ndarray, size: int) -> np.ndarray:
    """Distance of each text (row) to each language (column), per n-gram and from 0 to 1.

    ``ranks[language, code]`` is an n-gram's rank, ``size`` where it has none.
    """
    number, code, count = count_ngrams(texts)
    order = np.argsort((number << 42) | ((2**20 - 1 - np.minimum(count, 2**20 - 1)) << 22) | code)
    number, code = number[order], code[order]
    starts = np.searchsorted(number, np.arange(len(texts)))
    own = np.arange(len(number)) - starts[number]
    top = own < size
    number, code, own = number[top], code[top], own[top]
    used = np.maximum(1, np.bincount(number, minlength=len(texts)))
    off = [
        np.bincount(number, np.where(r[code] < size, np.abs(own - r[code]), size), len(texts)) / used / size for r in ranks
    ]
    return np.stack(off, 1)


def predict_language(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE, dropped: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, reading whole texts.

    ``score`` is how far the runner-up is off compared with the winner: 0.5 when
    both fit alike, towards 1 the clearer the choice, and 1 if only one language is known.
    Null texts, texts without a letter, and all texts when no language is known
    get ``und`` and 0.  Equal distances go to the language first in the alphabet.
    Input columns of these names are replaced; those in ``dropped`` are not carried on.
    """
    table = profiles.collect()  # at most `size` rows per language
    languages = sorted({r["lang"] for r in table})
    ranks = np.full((len(languages), 2**CODE_BITS), size, np.int16)
    for r in table:
        ranks[languages.index(r["lang"]), r["code"]] = r["rank"]
    sent = docs.sparkSession.sparkContext.broadcast([(n, np.flatnonzero(r < size), r[r < size]) for n, r in zip(languages, ranks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.full((len(sent.value), 2**CODE_BITS), size, np.int16)
        for row, (_, code, rank) in zip(ranks, sent.value):
            row[code] = rank
        names = [n for n, _, _ in sent.value]
        for batch in batches:
            best, score = [], []
            for _, chunk in text_chunks(batch.column(batch.num_columns - 1).to_pylist()):
                lettered = [any(map(str.isalpha, t)) for t in chunk]
                far = out_of_place(chunk, ranks, size) if names else None
                for i, known in enumerate(lettered):
                    if not known or not names:
                        best.append("und")
                        score.append(0.0)
                        continue
                    order = np.argsort(far[i], kind="stable")
                    near, next_ = far[i][order[0]], far[i][order[1]] if len(names) > 1 else 1.0
                    best.append(names[order[0]])
                    score.append(1.0 if len(names) == 1 else float(next_ / (near + next_)) if next_ else 0.5)
            out = [*batch.columns[:-1], pa.array(best, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names[:-1], "lang_pred", "score"])

    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score", *dropped)], F.col(text).alias("_read"))
    schema = kept.drop("_read").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)
