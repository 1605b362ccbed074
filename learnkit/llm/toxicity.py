"""Toxicity scores for whole texts, robust to disguised spelling.

Disguised words ("1d10t", "i d i o t", "idiooot") are read as the output of a
noisy channel.  Every character offers the letters it may stand for, or none
where it may be padding or a repeat, and the Viterbi algorithm picks the
reading that the channel and a character trigram model of the whole corpus find
likeliest.  In a run of single letters every gap may be padding or the end of
a word, so the letters are cut into the likeliest words.  A sparse logistic
model over the restored words and their first letters then scores the text.

The trigram model counts every word of every document.  The classifier is
fitted on a sample of about ``max_labelled`` labelled rows at most; scoring reads whole texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnkit.llm.corpus import stage, text_chunks, tidy

FEATURE_BITS = 18
MAX_LABELLED = 20_000
INTERCEPT = 1 << FEATURE_BITS
MIN_TEXTS = 5  # labelled texts a feature must occur in
SPARSITY, RATE, PASSES = 6.0, 1.0, 6  # evidence a weight needs, step size, passes over the sample
CACHED_WORDS = 150_000
# Letters that digits and symbols commonly stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "li", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
SUBSTITUTE, DROP, DROP_REPEAT = -1.0, -6.0, -0.5  # log-probabilities of the channel
KNOWN_WORD, LONGEST_WORD = -9.0, 40  # log-probability of a word the classifier knows; letters in a word of a run
_EDGES = ".,;:?!\"'()[]{}<>*#%&|-_/\\~`^=…«»“”‘’¡¿"
_LEADING_EDGES = "".join(c for c in _EDGES if c not in LOOKALIKES)
_STRETCHED, _DOUBLED = re.compile(r"(.)\1{2,}"), re.compile(r"(.)\1")
_PADDING = set(" .-_*'~,/")
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+])(?:[ .\-_*~]+(?:[^\W_]|[@$!|+])){3,}(?![^\W_])")
_SYMBOLS = 64


def _symbol_table() -> np.ndarray:
    """0 for anything but a letter, 1 to 26 for a to z; other letters share 27 to 63."""
    table = np.zeros(0x110000, np.uint8)
    table[97:123] = np.arange(1, 27)
    other = np.fromiter((i > 127 and chr(i).isalpha() for i in range(0x30000)), bool, 0x30000)
    table[:0x30000][other] = 27 + np.flatnonzero(other) % 37
    return table


def _symbol(letter: str) -> int:
    point = ord(letter)
    return point - 96 if 97 <= point < 123 else 27 + point % 37 if letter.isalpha() else 0


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """log P(letter | two letters before it), from all words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _symbol_table(), np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for _, chunk in text_chunks(batch.column(0).to_pylist()):
                joined = " ".join(chunk).lower()
                s = table[np.frombuffer(f"  {joined}  ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
                total += np.bincount(s[:-2] * _SYMBOLS**2 + s[1:-1] * _SYMBOLS + s[2:], minlength=_SYMBOLS**3)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "n"])

    counts = np.full(_SYMBOLS**3, 0.05)
    found = docs.select(F.col(text).cast("string")).mapInArrow(tidy(run), "code long, n long")
    summed = found.groupBy("code").agg(F.sum("n").alias("n")).toArrow()  # at most 64^3 rows
    counts[summed["code"].to_numpy()] += summed["n"].to_numpy()
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def restore(token: str, model: np.ndarray, repeats: bool = False) -> str:
    """The likeliest word behind a lower-case token that may be disguised.

    A character that repeats the one before it may be left out, unless ``repeats``
    are meant.  A sign that can stand for a letter always does.
    """
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # words as nested pairs (all before, last letter)
    last = ""
    for char in token:
        options = [(char, 0.0)] if char.isalpha() else [(c, SUBSTITUTE) for c in LOOKALIKES.get(char, "")]
        if char in _PADDING:
            options.append(("", 0.0))
        elif char == last:
            if not repeats:
                options.append(("", DROP_REPEAT))
        elif not char.isalpha() and char not in LOOKALIKES:
            options.append(("", DROP))
        last = char
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        numbered = [(letter, _symbol(letter) if letter else 0, cost) for letter, cost in options]
        for (a, b), (score, word) in best.items():
            for letter, c, cost in numbered:
                if letter:
                    state, value = (b, c), score + cost + float(model[a, b, c])
                else:
                    state, value = (a, b), score + cost
                if state not in ahead or value > ahead[state][0]:
                    ahead[state] = (value, (word, letter) if letter else word)
        best = ahead
    word, letters = max(((s + float(model[a, b, 0]), w) for (a, b), (s, w) in best.items()), key=lambda found: found[0])[1], []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def single_letters(word: str, model: np.ndarray) -> str:
    """The likeliest spelling of a word whose doubled letters may be single ones.

    Each pair can be decided alone, as the letters around it are the same either way.
    """

    def likelier(pair: re.Match) -> str:
        at, end = pair.span()
        a, x, b = _symbol(word[at - 1]) if at else 0, _symbol(pair[1]), _symbol(word[end]) if end < len(word) else 0
        return pair[0] if model[a, x, x] + model[x, x, b] > DROP_REPEAT + model[a, x, b] else pair[1]

    return _DOUBLED.sub(likelier, word)


def cut_words(letters: str, model: np.ndarray, known: Callable[[str], bool]) -> list[str]:
    """The likeliest words that make up ``letters``, by the trigram model or as ``known`` ones."""
    s = [0, 0, *map(_symbol, letters)]
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(letters)
    for start in range(len(letters)):
        before, a, b, spelled = best[start][0], 0, 0, 0.0
        for end in range(start + 1, min(len(letters), start + LONGEST_WORD) + 1):
            c = s[end + 1]
            spelled += float(model[a, b, c])
            a, b = b, c
            value = spelled + float(model[a, b, 0])
            if value < KNOWN_WORD and known(letters[start:end]):
                value = KNOWN_WORD
            if before + value > best[end][0]:
                best[end] = (before + value, start)
    words, end = [], len(letters)
    while end:
        start = best[end][1]
        words.append(letters[start:end])
        end = start
    return words[::-1]


def readings(token: str, model: np.ndarray, known: Callable[[str], bool] = lambda word: False) -> set[str]:
    """Words that a token holds: as written, and restored where its spelling is odd.

    A run of single letters may hold several words; ``known`` tells which ones the classifier knows.
    """
    if _SPACED.fullmatch(token):
        signs = [c for c in token if c not in _PADDING]
        if sum(map(str.isalpha, signs)) * 5 < len(signs) * 2:
            return set()
        letters = restore(token, model)
        return {letters, *cut_words(letters, model, known)}
    plain = token.strip(_EDGES)
    odd = False
    if plain.isalpha():
        found = {plain}
        if _DOUBLED.search(plain):
            shorter = _STRETCHED.sub(r"\1\1", plain)
            found |= {shorter, single_letters(shorter, model)}
        if token.startswith(plain):
            return found
    else:
        found = {w for w in re.findall(r"[^\W\d_]+", plain) if len(w) > 2}
        letters = sum(map(str.isalpha, plain))
        odd = letters * 5 >= len(plain) * 2 or letters > 0 and all(c.isalpha() or c in LOOKALIKES for c in plain)
    disguised = token.rstrip(_EDGES).lstrip(_LEADING_EDGES)
    if odd and len(plain) >= 3:
        found |= {restore(plain, model), restore(disguised, model)}
        if _DOUBLED.search(plain):
            found.add(restore(plain, model, repeats=True))
    elif plain and disguised != plain:
        found.add(restore(disguised, model))
    return {w for w in found if w}


def _hashed(part: str) -> int:
    return zlib.crc32(part.encode("utf-8", "replace")) >> (32 - FEATURE_BITS)


class TokenFeatures(dict):
    """Features of a token, worked out once; only those in ``kept`` if given.

    Features are the hashes of its words and of their first four and five letters.
    """

    def __init__(self, model: np.ndarray, kept: dict[int, float] | None = None):
        super().__init__()
        self.model, self.kept, self.beginnings = model, kept, {}

    def _known(self, *parts: str) -> tuple[int, ...]:
        found = map(_hashed, parts)
        return tuple(found) if self.kept is None else tuple(f for f in found if f in self.kept)

    def _weighed(self, word: str) -> bool:
        """Whether the classifier has weights for a word and for its beginning."""
        return self.kept is not None and _hashed(word + " ") in self.kept and _hashed(word[:5]) in self.kept

    def __missing__(self, token: str) -> tuple[int, ...]:
        found: tuple[int, ...] = ()
        for word in readings(token, self.model, self._weighed):
            first = word[:5]
            if first not in self.beginnings:
                if len(self.beginnings) >= CACHED_WORDS:
                    self.beginnings.clear()
                self.beginnings[first] = self._known(word[:4], first)
            found += self._known(word + " ") + self.beginnings[first]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[token] = found
        return found


def text_features(text: str, known: TokenFeatures) -> set[int]:
    """Features of a whole text, words spelled with gaps included."""
    text = text.lower()
    tokens = set(text.split())
    tokens.update(m[0] for m in _SPACED.finditer(text))
    return set().union(*map(known.__getitem__, tokens))


def fit_logistic(labels: np.ndarray, features: np.ndarray, starts: np.ndarray) -> dict[int, float]:
    """Weights of a sparse logistic model over rows that list the features they have.

    Row i has ``features[starts[i]:starts[i + 1]]``; INTERCEPT is the constant term.
    The method is follow-the-regularised-leader: each row moves its own features'
    weights, and features with little evidence stay at 0.
    """
    if not 0 < labels.sum() < len(labels):
        return {INTERCEPT: 20.0 if labels.any() else -20.0}
    frequent = np.bincount(features, minlength=INTERCEPT + 1) >= MIN_TEXTS
    rows = [np.append(on[frequent[on]], INTERCEPT) for on in np.split(features, starts[1:-1])]
    slope, seen, least = np.zeros(INTERCEPT + 1), np.zeros(INTERCEPT + 1), np.full(INTERCEPT + 1, SPARSITY)
    least[INTERCEPT] = 0.0

    def weights(on: np.ndarray) -> np.ndarray:
        z = slope[on]
        return -np.sign(z) * np.maximum(np.abs(z) - least[on], 0.0) * RATE / (1.0 + np.sqrt(seen[on]))

    for _ in range(PASSES):
        for on, label in zip(rows, labels.tolist()):
            w, n = weights(on), seen[on]
            error = 1 / (1 + exp(-max(-30.0, min(30.0, float(w.sum()))))) - label
            seen[on] = n + error * error
            slope[on] += error - (np.sqrt(seen[on]) - np.sqrt(n)) / RATE * w
    found = weights(np.arange(INTERCEPT + 1))
    return {int(f): float(found[f]) for f in np.flatnonzero(found)}


def learn(docs: DataFrame, model: np.ndarray, text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> tuple[dict[int, float], float]:
    """Weights and intercept of a sparse logistic model, from labelled rows.

    Rows without a label are left out, null texts are empty.  Equal texts count
    once.  If only one class is present, the intercept alone states it.  All
    tasks find features; one fits the sample, which ``max_labelled`` bounds.
    """
    rows = docs.where(F.col(label).isNotNull()).select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_labelled / max(1, rows.count()))
    place = F.xxhash64("text")
    rows = rows.where(F.pmod(place, F.lit(2**20)) < share * 2**20).groupBy("text").agg(F.max("label").alias("label"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TokenFeatures(sent.value)
        for batch in batches:
            found = [sorted(text_features(t, known)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.int32()))], names=["label", "place", "on"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(b.num_rows for b in held):
            table = pa.Table.from_batches(held).sort_by("place").combine_chunks()
            on = table["on"].combine_chunks()
            starts = np.r_[0, np.cumsum(on.value_lengths().to_numpy())]
            found = fit_logistic(table["label"].to_numpy(), on.flatten().to_numpy(), starts)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.float64())], names=["feature", "weight"])

    sample = rows.select("text", "label", place.alias("place")).repartition(6).mapInArrow(tidy(run), "label double, place long, on array<int>")
    fitted = stage(sample, "toxicity_sample").coalesce(1).mapInArrow(fit, "feature int, weight double").toArrow()
    weights = dict(zip(fitted["feature"].to_pylist(), fitted["weight"].to_pylist()))  # at most 2^FEATURE_BITS + 1
    return weights, weights.pop(INTERCEPT, 0.0 if weights else -20.0)


def score(docs: DataFrame, model: np.ndarray, weights: dict[int, float], intercept: float, text: str = "text", dropped: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every row.

    Null and empty texts get the score of a text without words.  Input columns
    of these names are replaced; those in ``dropped`` are not carried on.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, weights))
    carried = [c for c in docs.columns if c not in ("score", "predicted", *dropped)]
    # Texts that are carried on anyway are sent to Python once.
    read = carried.index(text) if text in carried and docs.schema[text].dataType == T.StringType() else len(carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, weights = sent.value
        known = TokenFeatures(letters, weights)
        for batch in batches:
            total = [intercept + sum(map(weights.get, text_features(v.as_py() or "", known))) for v in batch.column(read)]
            value = [1 / (1 + exp(-max(-500.0, min(500.0, x)))) for x in total]
            out = [*batch.columns[:len(carried)], pa.array(value, pa.float64()), pa.array([int(v >= 0.5) for v in value], pa.int32())]
            yield pa.RecordBatch.from_arrays(out, names=[*carried, "score", "predicted"])

    kept = docs.select(*carried, *([F.col(text).cast("string").alias("_read")] if read == len(carried) else []))
    schema = kept.drop("_read").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return kept.mapInArrow(tidy(run), schema)
