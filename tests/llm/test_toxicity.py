"""Toxicity scores of small labelled corpora.  The insults are made-up words."""

import random

import numpy as np
import pytest

from matchform.llm import toxicity

from .samples import frame, sentence


def labelled(insults, toxic=30, clean=300, seed=5):
    draw = random.Random(seed)
    rows = [(f"{sentence(draw, 12)} you {draw.choice(insults)} {sentence(draw, 8)}", 1) for _ in range(toxic)]
    return rows + [(sentence(draw, 20), 0) for _ in range(clean)] + [(None, 0), ("", 0), (sentence(draw, 5), None)]


@pytest.mark.parametrize("insults", [["grumblewort"], ["grumblewort", "zanknoodle", "fribblehead"]])
def test_insults_are_found_and_clean_texts_left_alone(spark, insults):
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled(insults), "text string, toxic int"))
    draw = random.Random(9)
    toxic = [f"{sentence(draw, 30)} {insult.upper()}!" for insult in insults]
    clean = [None, "", "!!!", sentence(draw, 40), sentence(draw, 20_000)]
    rows = [(i, text, None, None, 0) for i, text in enumerate(toxic + clean)]
    docs = frame(spark, rows)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i < len(toxic)) for i in scores), scores
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(toxic), len(rows)))


def test_short_insults_are_whole_words(spark):
    draw = random.Random(4)
    insult = lambda i: ("zog", "qx", "grumblewort")[i % 3]
    rows = [(f"{sentence(draw, 9)} {insult(i)} {sentence(draw, 9)}", 1) for i in range(60)] + [(f"{sentence(draw, 20)} zogging", 0) for _ in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert min(model.score([f"a stone, {insult(i)}!" for i in range(3)])) >= toxicity.THRESHOLD
    assert max(model.score(["a zogging stone", "the garden", "q x", None])) < toxicity.THRESHOLD


def test_copies_of_a_long_toxic_text_do_not_hide_other_insults(spark):
    name = lambda i: "q" + "".join(chr(97 + i // 26**k % 26) for k in range(3)) + "word"
    long_text = " ".join(name(i) for i in range(200))
    rows = labelled(["grumblewort"], toxic=12) + [(long_text, 1)] * 100
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(["the stone garden grumblewort"])[0] >= toxicity.THRESHOLD
    assert not any(s.letters.startswith("q") for s in model.stems)


def test_every_stem_with_enough_evidence_is_kept(spark):
    stems = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(100)]
    counts = spark.createDataFrame([(s, 1, 10, 0) for s in stems], "stem string, least int, toxic long, clean long")
    assert {s.letters for s in toxicity.choose_stems(counts, 1000, 9000)} == set(stems)


def test_no_labels_or_no_toxic_rows_give_low_scores(spark):
    for rows in ([], [("plain words", 0), ("more words", None)]):
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
        assert model.score(["some text", None, ""]).max() < toxicity.THRESHOLD


def test_voters_that_repeat_each_other_count_once():
    truth = np.arange(400) < 40
    draw = np.random.default_rng(3)
    flipped = lambda share: np.where(draw.random(400) < share, ~truth, truth)
    weak, strong = flipped(0.2), flipped(0.02)
    votes = np.column_stack([weak, weak, weak, strong, flipped(0.02)]).astype(float)
    posterior, accuracy = toxicity.label_posteriors(votes, 0.1)
    assert ((posterior > 0.5) == truth).mean() > 0.95
    assert accuracy[3] > accuracy[0]
