"""Target shares of a mixture, and its choice of documents."""

import numpy as np

from matchform.llm import mixing

from .samples import corpus, frame


def test_fitting_meets_all_margins():
    draw = np.random.default_rng(1)
    tokens = draw.integers(500, 1500, 24).astype(float)
    levels = [np.repeat([0, 1], 12), np.tile(np.repeat([0, 1, 2], 4), 2), np.tile([0, 1, 2, 3], 6)]
    targets = [np.array([0.4, 0.6]), np.array([0.3, 0.3, 0.4]), np.array([0.25, 0.2, 0.3, 0.25])]
    weight = mixing.fit_margins(tokens, levels, targets)
    assert weight.max() <= 2
    for level, target in zip(levels, targets):
        assert np.allclose(np.bincount(level, tokens * weight) / tokens.sum(), target, atol=1e-6)


def test_documents_are_sampled_towards_the_targets(spark):
    rows = [(i, f"word {i} " * 5, "en", "big" if i % 4 else "small", 0) for i in range(4000)]
    mixed = mixing.mix(frame(spark, rows), {"source": {"big": 0.6, "small": 0.4}}).toPandas()
    assert set(mixed.probability.round(6)) == {0.5, 1.0}
    left = mixed[mixed.kept]
    assert abs(left[left.source == "small"].tokens.sum() / left.tokens.sum() - 0.4) < 0.04


def test_a_small_source_can_reach_half_of_the_tokens(spark):
    rows = [(i, f"word {i} " * 5, "en", "small" if i % 10 == 0 else "big", 0) for i in range(4000)]
    mixed = mixing.mix(frame(spark, rows), {"source": {"big": 0.5, "small": 0.5}}).toPandas()
    expected = mixed.tokens * mixed.probability
    assert abs(expected[mixed.source == "small"].sum() / expected.sum() - 0.5) < 1e-6
    assert mixed.probability.max() == 1


def test_equal_sources_are_treated_alike_however_many_they_are(spark):
    rows = [(i, "some words", "en", f"site {i % 300}", 0) for i in range(600)]
    assert {r.probability for r in mixing.mix(frame(spark, rows)).select("probability").collect()} == {1.0}


def test_sources_languages_and_topics_meet_their_targets_together(spark):
    draw = np.random.default_rng(2)
    rows = []
    for i in range(3000):
        source = int(draw.integers(0, 20) ** 2 // 20)
        lang = "en" if draw.random() < 0.5 + source / 50 else "de"
        rows.append((i, "a = b" if draw.random() < 0.2 + source / 40 else "plain words here", lang, f"s{source}", 0))
    targets = {"language": {"en": 0.4, "de": 0.6}, "topic": {"technical": 0.5, "general": 0.5}, "source": {"s0": 0.1}}
    mixed = mixing.mix(frame(spark, rows), targets).toPandas()
    mass = mixed.tokens * mixed.probability
    for margin, wanted in targets.items():
        for name, share in wanted.items():
            assert abs(mass[mixed[margin] == name].sum() / mass.sum() - share) < 1e-3


def test_topics_ignore_case_and_need_more_than_a_mark(spark):
    # Made-up texts.
    texts = {
        "COPYRIGHT 2020": "licences",
        "LICENSED UNDER terms": "licences",
        "license under terms": "licences",
        "copyrighted": "general",
        "a licence": "general",
        "two @ a pound": "general",
        "name@example": "contacts",
        "see HTTP://example": "web",
        "a = b": "technical",
    }
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r.text: r.topic for r in docs.select("text", mixing.topic_of(docs.text).alias("topic")).collect()}
    assert found == {**texts, None: "general"}


def test_odd_rows_and_empty_tables(spark):
    docs = frame(spark, corpus())
    mixed = mixing.mix(docs)
    assert mixed.count() == len(corpus())
    assert mixed.where("probability is null or probability > 1 or kept is null").count() == 0
    left = mixing.draw_mixture(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.row.doc_id for r in mixed.where("kept").collect())
    assert mixing.mix(docs.limit(0)).count() == 0
