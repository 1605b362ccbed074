"""Held-out accuracy, packing and the whole pipeline on small tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from learnkit.llm import jobs, sequence_packing, toxicity
from learnkit.llm.corpus import read


def test_toxicity_held_out(spark, data_dir):
    found = jobs.document_toxicity(spark, data_dir).join(read(spark, data_dir, "labels"), "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.9
    assert found.predicted[found.toxic == 0].mean() < 0.05


def test_disguised_words_are_restored(spark, data_dir):
    model = toxicity.letter_model(read(spark, data_dir, "documents"))
    for disguised, word in [("m0r0n", "moron"), ("tr@sh", "trash"), ("s.t.u.p.i.d", "stupid"), ("cloooown", "clown"), ("stuupid", "stupid"), ("m 0 r 0 n", "moron")]:
        assert word in toxicity.readings(disguised, model)


def test_signs_repeats_and_gaps(spark, data_dir):
    model = toxicity.letter_model(read(spark, data_dir, "documents"))
    for written, word in {"1d10t": "idiot", "id1ot": "idiot", "1d1o7": "idiot", "w0rthl3ss": "worthless", "5h17": "shit", "i   d   i   o   t": "idiot"}.items():
        assert word in toxicity.readings(written, model)
    assert toxicity.readings("2024", model) == set()


def test_insults_in_spaced_runs_are_scored(spark, data_dir):
    # These texts are made up.
    texts = {
        "a s t u p i d": "stupid", "y o u i d i o t": "idiot", "a stuupid thing": "stupid",
        "y o u a r e t h e m o s t p a t h e t i c c l o w n o f a l l": "pathetic clown",
    }
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.letter_model(docs)
    weights, intercept = toxicity.learn(docs.join(read(spark, data_dir, "labels"), "doc_id"), model)
    known = toxicity.TokenFeatures(model, weights)
    for disguised, insult in texts.items():
        found = toxicity.text_features(insult, known)
        assert found and found <= toxicity.text_features(disguised, known)
    for harmless in ("s t u d y  h a l l", "n o t h i n g  t o  s e e"):
        assert intercept + sum(map(weights.get, toxicity.text_features(harmless, known))) < 0


def test_single_class_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.letter_model(docs)
    for frame in (docs, docs.limit(0)):
        weights, intercept = toxicity.learn(frame, model)
        assert {r.predicted for r in toxicity.score(docs, model, weights, intercept).collect()} == {0}


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.tokenizer_json()


def test_word_cache_gives_the_tokenizers_ids(tokenizer):
    encode = sequence_packing.DocumentTokens(tokenizer)
    for text in ["", " ", "a  ", "a \n b", "x\n \ny", "a   b\n  c", "it's <|endoftext|> 12.5% é ü", " x 　 y", "déjà vu, l'été!"]:
        assert encode(text) == sequence_packing.encode_ids(encode.tokenizer, text)


def test_every_piece_has_its_own_place(spark, tokenizer):
    rows = [(i, "word " * (i * 37 % 3000)) for i in range(120)] + [(200, None), (200, None)]
    packed = sequence_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, keep_ids=True).toPandas()
    assert (packed.ids.map(len) == packed.length).all()
    for _, own in packed.groupby("doc_id"):
        assert own.doc_id.iloc[0] == 200 or list(own.sort_values("piece").length[1:]) == [2048] * (len(own) - 1)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence.length)
        assert ends.iloc[-1] <= 2048 and list(sequence.offset) == [0, *ends[:-1]]
    assert packed.sequence_id.nunique() <= 1.06 * packed.length.sum() / 2048 + 1


def test_plan_covers_every_length():
    rng = np.random.default_rng(0)
    demand = np.bincount(rng.integers(1, 2049, 3000), minlength=2049)
    plan, got = sequence_packing.plan_sequences(demand), np.zeros(2049, int)
    for chosen, times in plan:
        assert sum(s * n for s, n in chosen.items()) <= 2048
        for size, n in chosen.items():
            got[size] += n * times
    assert (got == demand).all()
    plain = sequence_packing.best_fit(demand, 2048)
    assert sum(times for _, times in plan) <= 1.01 * sum(times for _, times in plain) + 1


def test_edited_copies_leave_one_document(spark):
    words = [f"w{i}" for i in range(100)]
    edited = words[:30] + ["other"] + words[31:70] + ["other"] + words[71:]  # 81% of the five-word shingles, 88% of the three-word ones
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, "nothing like the others at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()} == {1, 3}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_stages(spark, data_dir, name):
    folder = os.path.join(os.path.dirname(data_dir), name)
    if not os.path.isdir(folder):
        pytest.skip("this data folder holds no such set")
    docs = read(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select(F.countDistinct("doc_id")).first()[0] < docs.count()
